"""Summary statistics of numeric columns, with exact or approximate quartiles.

Spark's ``percentile`` collects all values of a group in one task, and ``summary`` does not interpolate. The exact
quartiles here take two scans instead: the first brackets each quartile with a quantile sketch, and the second computes
per-value counts only inside the brackets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, struct

from haysift.cluster import materialize
from haysift.functions.values import array_of, double, finite_or_null, quoted
from haysift.operators.ordering import with_running_totals, estimate_bucket_boundaries

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")

# The sketch's rank error is at most n / accuracy. With at least ``_BRACKET_MIN_VALUES`` values, the margin exceeds
# that error by more than the two ranks used to interpolate a quartile.
_SKETCH_ACCURACY = 2000
_BRACKET_MARGIN = 0.002
_BRACKET_MIN_VALUES = 4000
_MAX_BRACKETED_GROUPS = 10_000


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into a 0-based ``column_no``, a ``value`` (null unless finite) and ``is_missing``.

    Strings are treated like infinities: they do not count as missing, but their ``value`` is null.
    """
    id_cols, types = [quoted(name) for name in id_cols], dict(df.dtypes)
    values = array_of(
        (
            f"nvl2({quoted(name)}, double('inf'), NULL)"
            if types[name] == "string"
            else f"double({quoted(name)})"
        )
        for name in columns
    )
    return df.selectExpr(
        *id_cols, f"posexplode({values}) AS (column_no, _raw)"
    ).selectExpr(
        *id_cols,
        "column_no",
        f"{finite_or_null('_raw')} AS value",
        "_raw IS NULL OR isnan(_raw) AS is_missing",
    )


def column_name(columns: Sequence[str]) -> Column:
    """Look up the column name for ``column_no``."""
    return lit(list(columns))[col("column_no")]


def moment_aggregates(stddev_func: str) -> list[Column]:
    """Build one-pass aggregates over ``unpivot_columns``; ``stddev_func`` is ``stddev_samp`` or ``stddev_pop``."""
    return [
        expr("count_if(is_missing) AS n_missing"),
        expr("count(value) AS n_values"),
        expr("avg(value) AS mean_value"),
        expr(f"{stddev_func}(value) AS std_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    ]


def compute_scaling_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing and finite counts, mean, population standard deviation, min and max per ``feature``.

    ``df`` may be a streaming DataFrame.
    """
    statistics = (
        unpivot_columns(df, columns)
        .groupBy("column_no")
        .agg(*moment_aggregates("stddev_pop"))
    )
    return statistics.select(
        column_name(columns).alias("feature"), *statistics.columns[1:]
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_missing``, ``n_values`` and the ``STATISTICS`` of the finite values per group and ``column_name``.

    Uses the sample standard deviation, and interpolates quartiles linearly at position ``p * (n - 1)``. Without
    grouping columns, the result has one row per column even if the input is empty.
    """
    values = (
        unpivot_columns(df, columns, by)
        if by
        else _unpivot_with_placeholders(df, columns)
    )
    values = values.select(
        struct(*by, "column_no").alias("series"), "value", "is_missing"
    )
    probs = [
        prob + sign * _BRACKET_MARGIN for prob in QUARTILES.values() for sign in (-1, 1)
    ]
    brackets = expr(
        f"percentile_approx(value, {array_of(map(double, probs))}, {_SKETCH_ACCURACY}) AS brackets"
    )
    summary = materialize(
        values.groupBy("series").agg(*moment_aggregates("stddev_samp"), brackets)
    )
    counts = (
        _clamp_to_brackets(values.where("value IS NOT NULL"), summary)
        .groupBy("series", "value")
        .count()
    )
    return summary.join(
        _compute_quartiles(materialize(counts)), "series", "left"
    ).select(
        *(f"series.{quoted(name)}" for name in by),
        lit(list(columns))[col("series.column_no")].alias("column_name"),
        "n_missing",
        "n_values",
        *STATISTICS,
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles per ``feature`` in a single scan.

    Quartiles are accurate to within ``rank_error * n`` ranks.
    """
    sketch = f"percentile_approx(value, {array_of(map(double, QUARTILES.values()))}, {round(2 / rank_error)})"
    summary = (
        _unpivot_with_placeholders(df, columns)
        .groupBy("column_no")
        .agg(*moment_aggregates("stddev_samp"), expr(f"{sketch} AS quartiles"))
        .withColumn("feature", column_name(columns))
    )
    quartiles = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return summary.selectExpr(
        "feature", "n_values", "min_value", *quartiles, "max_value"
    )


def _unpivot_with_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` and add a placeholder row for each, so that an empty table still produces results.

    The placeholders do not affect the aggregates.
    """
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "double(NULL)", "false"
    )
    return unpivot_columns(df, columns).union(placeholders)


def _clamp_to_brackets(values: DataFrame, summary: DataFrame) -> DataFrame:
    """In the largest series, clamp values outside the brackets to a bracket boundary, leaving quartiles unchanged.

    All other series keep their original values, which costs more to shuffle but is equally exact.
    """
    largest_series = summary.where(f"n_values >= {_BRACKET_MIN_VALUES}").orderBy(
        desc("n_values"), "series"
    )
    brackets = broadcast(
        largest_series.limit(_MAX_BRACKETED_GROUPS).select("series", "brackets")
    )
    when_clauses = " ".join(
        f"WHEN value <= brackets[{2 * index + 1}] THEN greatest(value, brackets[{2 * index}])"
        for index in range(len(QUARTILES))
    )
    clamped = f"CASE WHEN brackets IS NULL THEN value {when_clauses} ELSE element_at(brackets, -1) END AS value"
    return values.join(brackets, "series", "left").selectExpr("series", clamped)


def _compute_quartiles(counts: DataFrame) -> DataFrame:
    ranked = with_running_totals(
        counts,
        ["series"],
        "value",
        ["count"],
        estimate_bucket_boundaries(counts, "value"),
    )

    def interpolate_quartile(name: str, prob: float) -> Column:
        position = f"{double(prob)} * (count_total - 1)"
        lower, upper = (
            f"min(if(count_so_far > {func}({position}), value, NULL))"
            for func in ("floor", "ceil")
        )
        return expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower}) AS {name}"
        )

    return ranked.groupBy("series").agg(
        *(interpolate_quartile(name, prob) for name, prob in QUARTILES.items())
    )
