import math

import numpy as np
import pandas as pd
import pytest
from haysift.operators.ordering import with_running_totals, estimate_bucket_boundaries
from haysift.operators.statistics import describe, estimate_quartiles
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def skewed():
    """Return data large enough to trigger quantile bracketing, with a hot group key, a dominant value and a binary column."""
    rng, n_rows = np.random.default_rng(0), 30_002
    return pd.DataFrame(
        {
            "group": np.where(rng.random(n_rows) < 0.6, 0, rng.integers(1, 40, n_rows)),
            "smooth": rng.standard_cauchy(n_rows),
            "spiky": np.where(
                rng.random(n_rows) < 0.34, 9.99, rng.lognormal(2, 1, n_rows)
            ),
            "halves": np.arange(n_rows) % 2,
        }
    )


def test_quartiles_are_interpolated_and_ignore_non_finite_values(table):
    rows = [
        (x, None, 5.0 if x == 1 else math.inf)
        for x in (1.0, 2.0, 3.0, 4.0, math.nan, None)
    ]

    assert_same_rows(
        describe(
            table(rows, "`a.b` double, none int, one double"), ["a.b", "none", "one"]
        ).collect(),
        [
            ("a.b", 2, 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("none", 6, 0, *[None] * 7),
            ("one", 0, 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ],
    )


def test_statistics_per_group_match_pandas(spark, skewed):
    columns = ["smooth", "spiky", "halves"]
    expected = [
        (group, name, 0, len(group_df), *group_df[name].describe().tolist()[1:])
        for group, group_df in skewed.groupby("group")
        for name in columns
    ]

    assert_same_rows(
        describe(spark.createDataFrame(skewed), columns, ["group"]).collect(), expected
    )


def test_estimated_quartiles_are_within_rank_error_bound(spark, skewed):
    for row in estimate_quartiles(
        spark.createDataFrame(skewed), ["smooth", "spiky", "halves"]
    ).collect():
        values = np.sort(skewed[row.feature])
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (
                values[int((quantile - 0.001) * len(values))]
                <= estimate
                <= values[int((quantile + 0.001) * len(values))]
            )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_independent_of_bucket_boundaries(table, descending):
    sizes = {"hot": 900, "tiny": 1, None: 40}
    rows = [
        (group, value / 7, value % 5)
        for group, size in sizes.items()
        for value in range(size)
    ]
    df = table(rows, "g string, v double, n int")
    sign = -1 if descending else 1
    expected = [
        (
            g,
            v,
            n,
            sum(m for h, w, m in rows if h == g and sign * w <= sign * v),
            sum(m for h, _, m in rows if h == g),
        )
        for g, v, n in rows
    ]

    for boundaries in (estimate_bucket_boundaries(df, "v"), [1.0]):
        assert_same_rows(
            with_running_totals(
                df, ["g"], "v", ["n"], boundaries, descending
            ).collect(),
            expected,
        )
