"""Compute row numbers and running totals without sorting a whole table or group in a single task.

Rows are first split into *buckets*: contiguous ranges of the sort order of roughly equal size. A window function runs
within each bucket and is offset by the totals of the preceding buckets, which form a small table. Results do not depend
on the bucket boundaries.
"""

import json
import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from haysift.cluster import materialize, shuffle_width
from haysift.functions.values import finite_or_null, quoted

BUCKET_COLUMN = "_band"
MAX_BUCKETS = 1 << 16

_SAMPLES_PER_BUCKET = 50


def choose_bucket_count(df: DataFrame) -> int:
    """Choose a count that gives several buckets per shuffle partition, so that hashing distributes them evenly."""
    return min(4 * shuffle_width(df.sparkSession), MAX_BUCKETS)


def estimate_bucket_boundaries(df: DataFrame, column: str) -> list[float]:
    """Estimate equal-frequency bucket boundaries for a numeric column from a bounded sample."""
    n_buckets = choose_bucket_count(df)
    fraction = min(n_buckets * _SAMPLES_PER_BUCKET / max(df.count(), 1), 1.0)
    sample = (
        df.selectExpr(f"{finite_or_null(column)} + 0D")
        .sample(fraction, seed=0)
        .toArrow()[0]
        .drop_null()
        .to_numpy()
    )
    if not len(sample):
        return [0.0]
    return np.unique(
        np.sort(sample)[np.arange(1, n_buckets) * len(sample) // n_buckets]
    ).tolist()


def bucket_by_value(
    df: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add a bucket id based on a numeric column, which must not contain null or NaN."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=column,
        outputCol=BUCKET_COLUMN,
    )
    return bucketizer.transform(df).withColumn(
        BUCKET_COLUMN, col(BUCKET_COLUMN).cast("int")
    )


def bucket_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a bucket id for any sort order. Spark picks the ranges by sampling, so a checkpoint keeps them stable."""
    partitioned_df = df.repartitionByRange(
        min(shuffle_width(df.sparkSession), MAX_BUCKETS), *order_by
    )
    return materialize(partitioned_df.withColumn(BUCKET_COLUMN, spark_partition_id()))


def with_row_numbers(
    bucketed_df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers, ordered by bucket and then by ``order_by``. Collects one count per bucket."""
    sizes = dict(bucketed_df.groupBy(BUCKET_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(bucket, 0) for bucket in range(max(sizes, default=0))), initial=0
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(BUCKET_COLUMN)]
    local_row_number = row_number().over(
        Window.partitionBy(BUCKET_COLUMN).orderBy(*order_by)
    )
    return bucketed_df.withColumn(output_col, offset + local_row_number - 1).drop(
        BUCKET_COLUMN
    )


def union_with_row_numbers(
    dfs: Sequence[DataFrame], sort_key: str, output_col: str = "row_no"
) -> DataFrame:
    """Union by column name and add zero-based row numbers, in input order and then by the numeric ``sort_key``."""
    bucketed_dfs, bucket_offset = [], 0
    for df in dfs:
        boundaries = estimate_bucket_boundaries(df, sort_key)
        bucketed_dfs.append(
            bucket_by_value(df, sort_key, boundaries).withColumn(
                BUCKET_COLUMN, col(BUCKET_COLUMN) + bucket_offset
            )
        )
        bucket_offset += len(boundaries) + 1
    return with_row_numbers(
        reduce(DataFrame.unionByName, bucketed_dfs), [sort_key], output_col
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    boundaries: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add ``X_so_far`` (inclusive) and ``X_total`` for each ``X`` in ``sum_cols``, per group, ordered by ``order_col``.

    ``df`` must have one row per group and ``order_col`` value. All groups share the same ``boundaries``: a window
    partition is never larger than its bucket, however skewed the groups are.
    """
    bucketed_df = bucket_by_value(df, order_col, boundaries)
    # A single struct key makes the join null-safe and lets it reuse the window's partitioning.
    keyed_df = bucketed_df.withColumn(
        "_slice", struct(*group_cols, BUCKET_COLUMN)
    ).drop(BUCKET_COLUMN)
    direction = "DESC" if descending else "ASC"
    group_window = (
        "PARTITION BY " + ", ".join(f"_slice.{quoted(name)}" for name in group_cols)
        if group_cols
        else ""
    )
    preceding_window = f"{group_window} ORDER BY _slice.{BUCKET_COLUMN} {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_window = f"PARTITION BY _slice ORDER BY {quoted(order_col)} {direction} ROWS UNBOUNDED PRECEDING"

    bucket_totals = keyed_df.groupBy("_slice").agg(
        *(expr(f"sum({name}) AS {name}") for name in sum_cols)
    )
    offsets = bucket_totals.selectExpr(
        "_slice",
        *(
            f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS {name}_before"
            for name in sum_cols
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in sum_cols),
    )
    partial_sums = keyed_df.selectExpr(
        "*",
        *(f"sum({name}) OVER ({bucket_window}) AS {name}_within" for name in sum_cols),
    )
    return partial_sums.join(offsets, "_slice").selectExpr(
        *map(quoted, df.columns),
        *(f"{name}_before + {name}_within AS {name}_so_far" for name in sum_cols),
        *(f"{name}_total" for name in sum_cols),
    )


def with_last_step(
    df: DataFrame, output_col: str, n_steps: int, predicate: Callable[[str], str]
) -> DataFrame:
    """Add the highest step below ``n_steps`` that satisfies ``predicate`` (0 if none does), using binary search.

    ``predicate`` maps the SQL for a step number to a SQL condition. It must be monotonic: true up to some step and
    false after it.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range((n_steps - 1).bit_length())):
        step = f"({output_col} + {1 << bit})"
        df = df.withColumn(
            output_col,
            expr(f"if({step} < {n_steps} AND {predicate(step)}, {step}, {output_col})"),
        )
    return df
