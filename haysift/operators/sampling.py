"""Reproducible, exact-size samples, splits, folds and shuffles.

Each row gets a *random key* derived from its key columns. A sample of exactly ``m`` rows consists of the ``m`` lowest
random keys, which is a simple filter once the threshold is known. Finding the threshold takes a few scans of the key
columns, without sorting or shuffling any rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from haysift.cluster import collect_bounded
from haysift.errors import DataError, TooFewRowsError
from haysift.functions.draws import DEFAULT_SEED, RandomColumns
from haysift.operators.ordering import (
    BUCKET_COLUMN,
    choose_bucket_count,
    with_row_numbers,
)

MAX_STRATA = 100

_RANDOM_KEY_BITS = 63
_BITS_PER_SCAN = 12
_FINAL_BUCKET_ROWS = 4096


@dataclass(frozen=True)
class _Bucket:
    """The ``size`` random keys in a stratum that share ``prefix``; ``rank`` is the target key's position among them."""

    stratum: Any
    prefix: int
    size: int
    rank: int


class RandomOrder:
    """A random ordering of the rows of ``df``, optionally within each value of ``stratum``.

    ``key`` must uniquely identify a row. Orderings with different purposes or seeds are independent.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        purpose: str,
        seed: int = DEFAULT_SEED,
        stratum: str | None = None,
    ):
        self._ticket = shiftrightunsigned(
            RandomColumns(key, seed).bits(purpose), 64 - _RANDOM_KEY_BITS
        )
        self._stratum = col(stratum) if stratum else lit(0)
        # The key columns break ties when random keys collide.
        self._entry = struct(self._ticket.alias("_ticket"), *key)
        self._entries = df.select(
            self._stratum.alias("stratum"), self._entry.alias("entry")
        )
        self._top_counts = self._count_prefixes(
            self._entries, _RANDOM_KEY_BITS - _BITS_PER_SCAN, MAX_STRATA
        )

    @property
    def sizes(self) -> dict[Any, int]:
        """The number of rows in each stratum, in ascending stratum order."""
        if None in self._top_counts:
            raise DataError("cannot stratify by a column that holds nulls")
        return {
            stratum: sum(self._top_counts[stratum].values())
            for stratum in sorted(self._top_counts)
        }

    def first(self, n_rows: int) -> Column:
        """Return a predicate that is true for the first ``n_rows`` rows of each stratum."""
        return self.deal({stratum: [n_rows] for stratum in self.sizes}) == 0

    def deal(self, splits: Mapping[Any, Sequence[int]]) -> Column:
        """Return each row's 0-based split index, given the split sizes per stratum.

        Any remaining rows go to one additional, final split.
        """
        sizes = self.sizes
        starts = [
            (stratum, rank)
            for stratum in splits
            for rank in accumulate(splits[stratum])
            if rank < sizes[stratum]
        ]
        entry_type = self._entries.schema["entry"].dataType
        split_index = lit(0)
        for (stratum, _), entry in zip(starts, self._entries_at(starts)):
            boundary = struct(*map(lit, entry)).cast(entry_type)
            at_or_after_boundary = (self._ticket > entry[0]) | (
                (self._ticket == entry[0]) & (self._entry >= boundary)
            )
            split_index += ((self._stratum == stratum) & at_or_after_boundary).cast(
                "int"
            )
        return split_index

    def _entries_at(self, positions: Sequence[tuple[Any, int]]) -> list[tuple]:
        """Find the entries at the given (stratum, rank) positions using radix selection.

        Each scan narrows every search to one of 4,096 buckets.
        """
        if not positions:
            return []
        shift = _RANDOM_KEY_BITS - _BITS_PER_SCAN
        buckets = [
            _find_bucket_at_rank(stratum, rank, self._top_counts[stratum])
            for stratum, rank in positions
        ]
        while max(bucket.size for bucket in buckets) > _FINAL_BUCKET_ROWS:
            if shift < _BITS_PER_SCAN:
                raise DataError(
                    "the key does not identify rows: thousands of them share one value"
                )
            counts = self._count_prefixes(
                self._within(buckets, shift), shift - _BITS_PER_SCAN, len(buckets)
            )
            buckets = [
                _find_bucket_at_rank(
                    bucket.stratum,
                    bucket.rank,
                    _get_child_bucket_counts(bucket, counts),
                )
                for bucket in buckets
            ]
            shift -= _BITS_PER_SCAN
        entries_by_bucket: dict[tuple, list[tuple]] = {}
        for stratum, entry in self._within(buckets, shift).collect():
            entries_by_bucket.setdefault((stratum, entry[0] >> shift), []).append(
                tuple(entry)
            )
        if any(
            len(set(entries)) < len(entries) for entries in entries_by_bucket.values()
        ):
            raise DataError(
                "the key does not identify rows: some of them share a value"
            )
        return [
            sorted(entries_by_bucket[bucket.stratum, bucket.prefix])[bucket.rank]
            for bucket in buckets
        ]

    def _within(self, buckets: Sequence[_Bucket], shift: int) -> DataFrame:
        prefix = shiftright("entry._ticket", shift)
        by_stratum = {
            bucket.stratum: [b.prefix for b in buckets if b.stratum == bucket.stratum]
            for bucket in buckets
        }
        filters = (
            (col("stratum") == stratum) & prefix.isin(prefixes)
            for stratum, prefixes in by_stratum.items()
        )
        return self._entries.where(reduce(or_, filters))

    @staticmethod
    def _count_prefixes(
        entries: DataFrame, shift: int, n_parents: int
    ) -> dict[Any, dict[int, int]]:
        grouped = entries.groupBy("stratum", shiftright("entry._ticket", shift)).count()
        counts: dict[Any, dict[int, int]] = {}
        for stratum, prefix, n_rows in collect_bounded(
            grouped, n_parents << _BITS_PER_SCAN, "buckets of strata"
        ):
            counts.setdefault(stratum, {})[prefix] = n_rows
        return counts


def _get_child_bucket_counts(
    bucket: _Bucket, counts: Mapping[Any, Mapping[int, int]]
) -> dict[int, int]:
    return {
        prefix: n
        for prefix, n in counts[bucket.stratum].items()
        if prefix >> _BITS_PER_SCAN == bucket.prefix
    }


def _find_bucket_at_rank(stratum: Any, rank: int, counts: Mapping[int, int]) -> _Bucket:
    for prefix in sorted(counts):
        if rank < counts[prefix]:
            return _Bucket(stratum, prefix, counts[prefix], rank)
        rank -= counts[prefix]
    raise DataError("the table changed while it was being sampled")


def exact_fraction_of(fraction: float, n_rows: int) -> Fraction:
    """Compute ``fraction * n_rows`` without floating-point error, so that 0.2 is treated as exactly 1/5."""
    return Fraction(str(fraction)) * n_rows


def with_sample_flag(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    seed: int = DEFAULT_SEED,
    output_col: str = "in_sample",
) -> DataFrame:
    """Flag exactly ``round(fraction * n)`` rows, sampled without replacement."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    ordering = RandomOrder(df, key, "sample", seed)
    return df.withColumn(
        output_col,
        ordering.first(
            round(exact_fraction_of(fraction, sum(ordering.sizes.values())))
        ),
    )


def random_split(
    df: DataFrame, key: Sequence[str], train_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an unstratified ``subset``: ``train`` for exactly ``round(train_fraction * n)`` rows, otherwise ``test``."""
    flagged = with_sample_flag(df, key, train_fraction, seed, "subset")
    return flagged.withColumn("subset", expr("if(subset, 'train', 'test')"))


def exclude_sample(df: DataFrame, sample: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``sample``. Sample keys are deduplicated first to avoid join skew."""
    return df.join(sample.select(*key).distinct(), list(key), "left_anti")


def allocate_test_rows(
    class_sizes: Mapping[Any, int], test_size: float | int
) -> dict[Any, int]:
    """Allocate test rows to classes proportionally by the largest remainder method, breaking ties by lowest label."""
    n_rows = sum(class_sizes.values())
    if not 0 < test_size < (n_rows if isinstance(test_size, int) else 1):
        raise ValueError(
            f"test_size must be a fraction in (0, 1) or a row count in (0, {n_rows}), not {test_size}"
        )
    n_test = (
        test_size
        if isinstance(test_size, int)
        else math.ceil(exact_fraction_of(test_size, n_rows))
    )
    quotas = {label: n_test * size // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % n_rows), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    test_size: float | int = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified ``subset`` (``train`` or ``test``) and ``class_test_rows``, the test row count per class.

    ``test_size`` is a row count if it is an integer, otherwise a fraction that is rounded up to whole rows.
    """
    ordering = RandomOrder(df, key, "split", seed, stratum=label)
    _require_min_class_size(ordering.sizes, 2, "a stratified split")
    quotas = allocate_test_rows(ordering.sizes, test_size)
    split_index = ordering.deal({value: [quota] for value, quota in quotas.items()})
    quota = coalesce(
        *(when(col(label) == value, quota) for value, quota in quotas.items()), lit(0)
    )
    return df.withColumns(
        {
            "subset": when(split_index == 0, "test").otherwise("train"),
            "class_test_rows": quota.cast("bigint"),
        }
    )


def compute_fold_sizes(
    class_sizes: Mapping[Any, int], n_folds: int
) -> dict[Any, list[int]]:
    """Compute the fold sizes per class. Remainders are assigned round-robin across classes to balance fold totals."""
    sizes, next_fold = {}, 0
    for label, n_rows in class_sizes.items():
        base_size, remainder = divmod(n_rows, n_folds)
        sizes[label] = [
            base_size + ((fold - next_fold) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        next_fold += remainder
    return sizes


def assign_stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a random 0-based fold index for each row. Fold sizes differ by at most one, per class and in total."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    ordering = RandomOrder(df, key, "fold", seed, stratum=label)
    return ordering.deal(compute_fold_sizes(ordering.sizes, n_folds))


def with_random_row_numbers(
    df: DataFrame,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    output_col: str = "row_no",
) -> DataFrame:
    """Add 0-based row numbers in random order."""
    randomized = df.withColumn("_place", RandomColumns(key, seed).uniform("shuffle"))
    bucketed = randomized.withColumn(
        BUCKET_COLUMN, expr(f"int(_place * {choose_bucket_count(df)})")
    )
    return with_row_numbers(bucketed, ["_place", *key], output_col).drop("_place")


def _require_min_class_size(
    class_sizes: Mapping[Any, int], min_rows: int, operation: str
) -> None:
    for label, n_rows in class_sizes.items():
        if n_rows < min_rows:
            raise TooFewRowsError(
                f"class {label} has too few rows: {n_rows}, where {operation} needs {min_rows}"
            )
