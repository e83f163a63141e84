"""Check jobs that can be expressed in SQL against their reference queries in DuckDB."""

import duckdb
import pytest

from haysift.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job", ["near_duplicate_groups", "repeated_passages", "archived_pages"]
)
def test_job_matches_reference_sql(spark, small_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'"
            )
        expected = conn.sql(queries.get_reference_sql(job))

        actual_df = getattr(queries, job)(spark, small_dir)

        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
