"""Synthetic labelled payments at any scale, for testing models when real labels cannot be shared."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from haysift.cluster import core_count
from haysift.functions.draws import DEFAULT_SEED, RandomColumns
from haysift.operators.sampling import RandomOrder

_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class SpendingProfile:
    """Feature distributions for one class: log-normal amounts, active hours and merchant category weights."""

    log_amount_mean: float
    log_amount_deviation: float
    hours: Sequence[int]
    categories: Mapping[str, float]

    def columns(self, rng: RandomColumns) -> dict[str, Column]:
        """Return column expressions that sample each payment feature independently."""
        return {
            "amount": rng.lognormal(
                "amount", self.log_amount_mean, self.log_amount_deviation
            ),
            "hour_of_day": rng.choice("hour", self.hours),
            "day_of_week": rng.integer("day", 0, 7).cast("int"),
            "merchant_category": rng.weighted("category", self.categories),
        }


# Injected signal: fraud is biased towards large amounts, night hours, and online and travel merchants.
LEGITIMATE_PROFILE = SpendingProfile(
    3.5,
    1.2,
    range(24),
    {
        "grocery": 0.30,
        "restaurant": 0.25,
        "retail": 0.25,
        "online": 0.15,
        "travel": 0.05,
    },
)
FRAUD_PROFILE = SpendingProfile(
    5.5,
    1.5,
    (0, 1, 2, 3, 4, 5, 23),
    {
        "grocery": 0.05,
        "restaurant": 0.05,
        "retail": 0.10,
        "online": 0.60,
        "travel": 0.20,
    },
)


def generate_payments(
    spark: SparkSession,
    n_rows: int,
    fraud_ratio: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``n_rows`` payments keyed by ``row_no``, of which exactly ``int(n_rows * fraud_ratio)`` are fraud.

    Fraud labels are assigned to random rows, so the classes are interleaved without sorting the table.
    """
    if n_rows < 0 or not 0 <= fraud_ratio <= 1:
        raise ValueError(
            "n_rows must not be negative, and fraud_ratio must lie between 0 and 1"
        )
    n_partitions = max(core_count(spark), n_rows // _ROWS_PER_TASK)
    row_numbers = spark.range(0, n_rows, 1, n_partitions).toDF("row_no")
    is_fraud = RandomOrder(row_numbers, ["row_no"], "fraud", seed).first(
        int(n_rows * fraud_ratio)
    )
    rng = RandomColumns(["row_no"], seed)
    legit_columns = LEGITIMATE_PROFILE.columns(rng)
    fraud_columns = FRAUD_PROFILE.columns(rng)
    features = [
        when(col("is_fraud") == 1, fraud_columns[name])
        .otherwise(legit_columns[name])
        .alias(name)
        for name in legit_columns
    ]
    return row_numbers.withColumn("is_fraud", is_fraud.cast("int")).select(
        "row_no", *features, "is_fraud"
    )
