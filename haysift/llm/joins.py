"""Salted many-to-one join for skewed keys, such as a heavily duplicated text, common token or large component."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from haysift.cluster import broadcast_if_small, materialize, shuffle_width

MIN_SLICE_ROWS = 1000

_SAMPLES_PER_SLICE = 50
_HOT_KEY_BYTES = 128


def salted_join(
    df: DataFrame,
    entries: DataFrame,
    key: str,
    salt: str,
    how: str = "inner",
    similar: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``entries``, a lookup table with only a few rows per ``key``.

    Hot keys (those with more than one task's share of rows) are split into slices by hashing the ``salt`` column, which
    is deterministic across task retries. The key's entries are replicated to each slice. If given, ``similar`` is used
    to detect hot keys: a table with the same keys as ``df`` that is cheaper to scan. Salting never affects the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("copying entries is right only for an inner or a left join")
    hot_keys = _find_hot_keys(df if similar is None else similar, key)
    if hot_keys is None:
        return df.join(entries, key, how)
    n_slices = coalesce("_n_slices", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_slice", pmod(xxhash64(salt), n_slices)
    )
    replicated = entries.join(hot_keys, key, "left").withColumn(
        "_slice", explode(sequence(lit(0), n_slices - 1))
    )
    return (
        salted.drop("_n_slices")
        .join(replicated.drop("_n_slices"), [key, "_slice"], how)
        .drop("_slice")
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that need more than one slice, or None. Their number is bounded by the shuffle task count."""
    n_rows = df.count()
    rows_per_slice = max(n_rows / shuffle_width(df.sparkSession), MIN_SLICE_ROWS)
    if n_rows <= rows_per_slice:
        return None
    fraction = min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)
    n_slices = ceil(count("*") / (fraction * rows_per_slice)).alias("_n_slices")
    hot_keys = materialize(
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(n_slices)
        .where("_n_slices > 1")
    )
    return (
        broadcast_if_small(hot_keys, n_hot_keys, _HOT_KEY_BYTES)
        if (n_hot_keys := hot_keys.count())
        else None
    )
