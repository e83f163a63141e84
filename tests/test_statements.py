"""Check that every job with a SQL statement matches that statement's result on edge-case data."""

import pytest

from haysift.cli import discover_jobs
from haysift.statements import get_statement
from tests.helpers import assert_same_rows, run_sql


def has_statement(name):
    try:
        return bool(get_statement(name))
    except KeyError:
        return False


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if has_statement(name)]
)
def test_job_matches_sql_statement(spark, awkward_dir, name):
    result = discover_jobs()[name](spark, awkward_dir)
    columns, expected = run_sql(get_statement(name), awkward_dir)

    assert result.columns == columns
    assert expected
    assert_same_rows(result.collect(), expected)
