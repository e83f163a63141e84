import pytest
from pyspark.sql.functions import spark_partition_id

from haysift.llm.joins import salted_join
from tests.helpers import assert_same_rows

N_ROWS = 24_000


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_skewed_tables(spark):
    """Build a fact table with hot key 7 in half its rows and some null keys, and a lookup. Both have unmatched keys."""
    fact_df = spark.range(N_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 501, 3)) AS key"
    )
    return fact_df, spark.range(-1, 400).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(unaided, how):
    fact_df, lookup_df = make_skewed_tables(unaided)

    salted = salted_join(fact_df, lookup_df, "key", "id", how)
    plain = fact_df.join(lookup_df, "key", how)

    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


def test_distributes_hot_key_across_partitions(unaided):
    fact_df, lookup_df = make_skewed_tables(unaided)

    def max_partition_fraction(joined):
        return (
            max(n for _, n in joined.groupBy(spark_partition_id()).count().collect())
            / N_ROWS
        )

    assert max_partition_fraction(fact_df.join(lookup_df, "key")) >= 0.5
    assert max_partition_fraction(salted_join(fact_df, lookup_df, "key", "id")) < 0.2


def test_handles_empty_inputs_and_rejects_unsupported_join_type(unaided):
    fact_df, lookup_df = make_skewed_tables(unaided)

    assert salted_join(fact_df.limit(0), lookup_df, "key", "id").isEmpty()
    assert (
        salted_join(fact_df, lookup_df.limit(0), "key", "id", "left").count() == N_ROWS
    )
    with pytest.raises(ValueError, match="inner or a left"):
        salted_join(fact_df, lookup_df, "key", "id", "full")
