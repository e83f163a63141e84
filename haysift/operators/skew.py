"""A cogroup that mitigates data skew by salting hot keys."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, explode, expr, lit, pmod, sequence
from pyspark.sql.types import StructType

from haysift.cluster import broadcast_if_small, materialize, shuffle_width


def salted_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    *,
    salt: Column,
    max_load: int,
    known_load: int,
    load: Column | None = None,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` on an integer key and apply ``func``, salting keys that are skewed in ``left``.

    The size of ``right`` per key must be bounded. If a key's total ``load`` in ``left`` (1 per row by default) exceeds
    ``max_load``, its rows are split into slices by the hash column ``salt``, and its ``right`` rows are replicated to
    each slice. ``known_load`` is an upper bound on the load of any key; hot key detection is skipped if it does not
    exceed ``max_load``.
    """
    keys = [key]
    if known_load > max_load:
        left = materialize(left)
        n_slices = ceil(F.sum(lit(1) if load is None else load) / max_load).alias(
            "_slices"
        )
        hot_keys = materialize(left.groupBy(key).agg(n_slices).where("_slices > 1"))
        if n_hot_keys := hot_keys.count():
            hot_keys = broadcast_if_small(hot_keys, n_hot_keys, 16)
            slice_count = coalesce("_slices", lit(1))
            slice_ids = explode(sequence(lit(0), slice_count - 1))
            left = (
                left.join(hot_keys, key, "left")
                .withColumn("_slice", pmod(salt, slice_count))
                .drop("_slices")
            )
            right = (
                right.join(hot_keys, key, "left")
                .withColumn("_slice", slice_ids)
                .drop("_slices")
            )
            keys.append("_slice")
    # Assigning keys to partitions round-robin is more even than hash partitioning, and prevents Spark from coalescing
    # small but compute-heavy partitions.
    n_partitions = shuffle_width(left.sparkSession)
    partition_id = expr(f"int(pmod({' + '.join(keys)}, {n_partitions}))")
    # Re-alias the right side's columns to avoid ambiguous references when both sides derive from the same table.
    left_grouped, right_grouped = (
        side.withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .groupBy("_task", *keys)
        for side in (left, right.toDF(*right.columns))
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(func, schema)
