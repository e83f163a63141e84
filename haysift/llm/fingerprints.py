"""Bottom-k fingerprints: the ``k`` smallest hashes of a text's distinct shingles (Broder, 1997).

A fingerprint is a sorted array of non-negative integers that uniformly samples the text's shingles. It is computed in
one pass without a shuffle. Merges and estimates use plain SQL on these arrays and are exact for sets smaller than
``k``. Fingerprints can only be combined if they were computed with the same ``k`` and shingle width.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    col,
    collect_list,
    explode_outer,
    get,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from haysift.llm.batches import as_lists, make_arrow_udf
from haysift.llm.words import SHINGLE_WORDS, Words, positions_in_runs

SKETCH_SIZE = 128

_MAX_HASH = (1 << 63) - 1


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the fingerprint of the full text, regardless of length, after lowercasing ASCII letters.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts get an empty fingerprint. The
    result depends only on the text, so duplicate rows get identical fingerprints, other columns are ignored, and an
    empty table produces no fingerprints.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, counts = Words.of(texts, fold_case=True).shingle_sets(shingle_words)
        bottom_k = hashes[positions_in_runs(counts) < k] >> np.uint64(1)
        return as_lists(bottom_k.view(np.int64), np.minimum(counts, k))

    return make_arrow_udf(compute_sketches, "array<bigint>")(text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the fingerprint of the union of two shingle sets.

    Merging chunks of a text gives the full text's fingerprint if they overlap by the shingle width minus one word.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_fingerprints(
    df: DataFrame, key: str, column: str = "fingerprint", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the fingerprints for each ``key``, such as a book or a source, into one row of ``key`` and ``column``.

    Null keys form their own group, and null fingerprints are treated as empty. For ``k`` up to Spark's window group
    limit (1,000), each task emits only its ``k`` smallest hashes per key, so a hot key does not become a bottleneck.
    """
    hashes = df.select(
        col(key).alias("key"), explode_outer(column).alias("hash")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("key").orderBy(col("hash").asc_nulls_last())
    )
    bottom_k = hashes.withColumn("place", rank).where(col("place") <= k)
    return (
        bottom_k.groupBy("key").agg(sort_array(collect_list("hash"))).toDF(key, column)
    )


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sets have similarity 1."""
    sample = merge(left, right, k)
    n_shared = size(array_intersect(sample, array_intersect(left, right)))
    return when(size(left) + size(right) == 0, 1.0).otherwise(n_shared / size(sample))


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``, or 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that its fingerprint's hash range covers no hash of ``query``.
    """
    max_hash = when(size(reference) < k, _MAX_HASH).otherwise(get(reference, k - 1))
    sample = F.filter(query, lambda value: value <= max_hash)
    shared = array_intersect(query, reference)
    return when(size(query) == 0, 1.0).otherwise(try_divide(size(shared), size(sample)))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, based on the ``k``-th smallest hash."""
    estimate = (k - 1) / ((get(sketch, k - 1) + 1.0) / _MAX_HASH)
    return when(size(sketch) < k, size(sketch).cast("double")).otherwise(estimate)


def as_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
