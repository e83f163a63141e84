"""Table profiling: first rows, schema, missing value counts and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from haysift.functions.values import array_of, is_missing, quoted
from haysift.operators.ordering import bucket_by_range, with_row_numbers
from haysift.operators.statistics import column_name


def head(df: DataFrame, key: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows in ascending ``key`` order, with a 1-based ``row_no``."""
    non_key_cols = [name for name in df.columns if name not in key]
    rows = (
        df.orderBy(*key)
        .limit(n_rows)
        .agg(sort_array(collect_list(struct(*key, *non_key_cols))).alias("rows"))
    )
    return rows.selectExpr("posexplode(rows) AS (place, row)").selectExpr(
        "place + 1 AS row_no", "row.*"
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and type, along with the table's ``n_rows`` and ``n_columns``."""
    types = posexplode(lit([column_type for _, column_type in df.dtypes])).alias(
        "column_no", "column_type"
    )
    schema_df = df.selectExpr("count(*) AS n_rows").select("n_rows", types)
    return schema_df.select(
        column_name(df.columns).alias("column_name"),
        expr("column_no + 1 AS column_no"),
        "column_type",
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return ``n_missing`` (null or NaN) and ``n_present`` for each column."""
    counts = array_of(f"count_if({is_missing(field)})" for field in df.schema)
    return (
        df.selectExpr("count(*) AS n_rows", f"{counts} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (column_no, n_missing)")
        .select(
            column_name(df.columns).alias("column_name"),
            "n_missing",
            expr("n_rows - n_missing AS n_present"),
        )
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and frequency rank of each non-null value per column, breaking ties by string value.

    Cardinality is unbounded, so values are ranked using range buckets rather than a single window per column.
    """
    string_values = array_of(f"string({quoted(name)})" for name in columns)
    counts = (
        df.selectExpr(f"posexplode({string_values}) AS (column_no, value_text)")
        .where("value_text IS NOT NULL")
        .groupBy("column_no", "value_text")
        .agg(expr("count(*) AS n_rows"))
    )
    sort_keys = ["column_no", desc("n_rows"), "value_text"]
    bucketed = bucket_by_range(counts, sort_keys)
    n_values = [0] * len(columns)
    n_rows = [0.0] * len(columns)
    for column_no, n_distinct, total in (
        bucketed.groupBy("column_no").agg(count("*"), F.sum("n_rows")).collect()
    ):
        n_values[column_no], n_rows[column_no] = n_distinct, float(total)
    rank_offsets = lit([sum(n_values[:column_no]) for column_no in range(len(columns))])
    return with_row_numbers(bucketed, sort_keys, "place").select(
        column_name(columns).alias("column_name"),
        "value_text",
        "n_rows",
        (col("n_rows") / lit(n_rows)[col("column_no")]).alias("value_share"),
        (col("place") - rank_offsets[col("column_no")] + 1).alias("frequency_rank"),
    )


def compute_distribution_by_class(
    df: DataFrame, label: str, column: str, output_col: str = "share"
) -> DataFrame:
    """Return the row count and within-class share of each non-null value of ``column``, for classes 0 and 1."""
    counts = (
        df.where(col(label).isin(0, 1) & col(column).isNotNull())
        .groupBy(label, column)
        .count()
    )
    class_totals = counts.groupBy(label).agg(expr("sum(count) AS class_rows"))
    return counts.join(broadcast(class_totals), label).select(
        label,
        column,
        expr("count AS n_rows"),
        expr("count / class_rows").alias(output_col),
    )
