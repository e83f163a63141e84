"""Feature preprocessing: validation, one-hot encoding and standard scaling."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, lit, when

from haysift.cluster import collect_bounded
from haysift.errors import DataError, TooLargeError
from haysift.functions.values import (
    array_of,
    double,
    finite_or_null,
    is_finite,
    is_labelled,
    quoted,
    text,
)

# Default cardinality limit. One-hot vectors are dense, so columns above it are assumed to be identifiers and rejected.
MAX_CATEGORIES = 4096


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for a dataset: a unique integer ``id``, a 0/1 ``label`` and the feature columns.

    Fitting raises an error if a categorical column has more than ``max_levels`` levels.
    """

    id: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    max_levels: int = MAX_CATEGORIES

    def __post_init__(self):
        if not self.numeric and not self.categorical:
            raise DataError("there are no features to learn from")

    @property
    def columns(self) -> list[str]:
        """The id, label and feature column names."""
        return [self.id, self.label, *self.numeric, *self.categorical]

    def scorable(self, df: DataFrame) -> DataFrame:
        """Return rows whose numeric features are all finite."""
        return df.where(is_finite(*self.numeric))

    def trainable(self, df: DataFrame) -> DataFrame:
        """Return rows with finite numeric features and a label of 0 or 1."""
        return df.where(self._is_trainable())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return rows that are invalid for training, with the first applicable ``reject_reason``."""
        numeric_array = f"cast({array_of(map(quoted, self.numeric))} AS array<double>)"
        # array_contains returns null rather than false when there is no match and the array contains nulls.
        reason = f"""CASE
            WHEN array_contains({numeric_array}, double('nan')) IS NOT FALSE THEN 'missing_feature'
            WHEN arrays_overlap({numeric_array}, array(double('inf'), double('-inf'))) THEN 'infinite_feature'
            ELSE 'bad_label'
        END"""
        return df.where(f"({self._is_trainable()}) IS NOT TRUE").withColumn(
            "reject_reason", F.expr(reason)
        )

    def identity(self) -> list[Column]:
        """Return the id and label columns, aliased to the names models expect: ``row_id`` and ``label``."""
        return [
            F.expr(f"bigint({quoted(self.id)}) AS row_id"),
            F.expr(f"int({quoted(self.label)}) AS label"),
        ]

    def _is_trainable(self) -> str:
        return f"{is_finite(*self.numeric)} AND {is_labelled(self.label)}"


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for a single column. No level is dropped; null and unseen values encode as all zeros."""

    column: str
    levels: tuple[str, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, max_levels: int = MAX_CATEGORIES
    ) -> "OneHot":
        """Fit on the column's distinct non-null values, compared as exact strings and sorted by code point."""
        levels_df = (
            df.selectExpr(f"string({quoted(column)}) AS level")
            .where("level IS NOT NULL")
            .distinct()
        )
        rows = collect_bounded(levels_df, max_levels, f"levels in {column}")
        return cls(column, tuple(sorted(row.level for row in rows)))

    @property
    def names(self) -> list[str]:
        """The indicator column names, in level order."""
        return [f"{self.column}_{level}" for level in self.levels]

    def level_no(self) -> Column:
        """Return the zero-based index of the row's level. Null and unseen values map to ``len(levels)``."""
        levels = f"cast({array_of(map(text, self.levels))} AS array<string>)"
        position = (
            f"coalesce(array_position({levels}, string({quoted(self.column)})), 0)"
        )
        return F.expr(f"int(pmod({position} - 1, {len(self.levels) + 1}))")

    def indicators(self) -> Column:
        """Return a one-hot array with one 0/1 entry per level."""
        return self.either(
            *(array_repeat(lit(value), len(self.levels)) for value in (1, 0))
        )

    def either(self, on_values: Column, off_values: Column) -> Column:
        """Combine two per-level arrays, taking ``on_values`` at the row's level index and ``off_values`` elsewhere."""
        index = self.level_no()
        n_levels = len(self.levels)
        before = F.slice(off_values, 1, index)
        after = F.slice(off_values, index + 2, n_levels)
        return concat(before, F.slice(on_values, index + 1, 1), after)

    def indicator_name(self) -> Column:
        """Return the name of the active indicator, or null if there is none."""
        return when(
            self.level_no() < len(self.levels),
            concat(lit(f"{self.column}_"), self._text()),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Append one 0/1 column per level and drop the input column."""
        columns = {
            name: self._text().eqNullSafe(level).cast("int")
            for name, level in zip(self.names, self.levels)
        }
        return df.withColumns(columns).drop(self.column)

    def _text(self) -> Column:
        return F.expr(f"string({quoted(self.column)})")


@dataclass(frozen=True)
class Scaler:
    """Standard scaler: subtracts the mean and divides by the population standard deviation (1 if constant)."""

    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit on the finite values of the given columns."""
        return FeatureSummary.of(df, columns).scaler()

    def transform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Scale the given columns. Non-finite values become null."""
        scaled = self.applied_to(map(finite_or_null, columns))
        return df.withColumns(
            {name: F.expr(expr) for name, expr in zip(columns, scaled, strict=True)}
        )

    def applied_to(self, exprs: Iterable[str], offset: int = 0) -> list[str]:
        """Return SQL that scales ``exprs`` as consecutive features starting at index ``offset``."""
        features = zip(exprs, self.centers[offset:], self.spreads[offset:])
        return [
            f"({expr} - {double(mean)}) / {double(std)}" for expr, mean, std in features
        ]


@dataclass(frozen=True)
class Encoder:
    """Assembles feature vectors from the numeric columns followed by the one-hot encoded categorical columns."""

    spec: FeatureSpec
    one_hots: tuple[OneHot, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> "Encoder":
        """Fit a one-hot encoder on ``df`` for each categorical column."""
        return cls(
            spec,
            tuple(
                OneHot.fit(df, column, spec.max_levels) for column in spec.categorical
            ),
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            *self.spec.numeric,
            *(name for one_hot in self.one_hots for name in one_hot.names),
        ]

    def features(self, scaler: Scaler | None = None) -> Column:
        """Return the feature vector as an array of doubles, standardized if a ``scaler`` is given."""

        def build_segment(exprs: Sequence[str], offset: int) -> Column:
            scaled = scaler.applied_to(exprs, offset) if scaler else exprs
            return F.expr(f"cast({array_of(scaled)} AS array<double>)")

        segments = [
            build_segment([f"double({quoted(name)})" for name in self.spec.numeric], 0)
        ]
        n_features = len(self.spec.numeric)
        for one_hot in self.one_hots:
            ones, zeros = (
                build_segment([value] * len(one_hot.levels), n_features)
                for value in ("1D", "0D")
            )
            segments.append(one_hot.either(ones, zeros))
            n_features += len(one_hot.levels)
        return concat(*segments) if self.one_hots else segments[0]

    def examples(self, df: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        """Convert ``df`` to the model input schema: ``row_id``, ``label`` and ``features``."""
        return df.select(*self.spec.identity(), self.features(scaler).alias("features"))


@dataclass(frozen=True)
class FeatureSummary:
    """Per-group summary statistics: moments for numeric columns and level counts for categorical columns.

    Group statistics can be merged exactly, so one scan is enough to fit the encoder and scaler for every fold.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    entries: Sequence[Row]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        by: Sequence[str] = (),
        max_groups: int = 48,
        max_levels: int = MAX_CATEGORIES,
    ) -> "FeatureSummary":
        """Compute statistics for ``df`` grouped by the ``by`` columns, assuming at most ``max_groups`` groups."""
        cells = [("''", finite_or_null(name)) for name in numeric]
        cells += [
            (f"nvl(string({name}), '')", f"nvl2({name}, 1D, NULL)")
            for name in map(quoted, categorical)
        ]
        long_form = array_of(
            f"struct({level} AS level, {value} AS value)" for level, value in cells
        )
        summary_df = (
            df.selectExpr(*by, f"posexplode({long_form}) AS (column_no, cell)")
            .groupBy(*by, "column_no", "cell.level")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(cell.value) AS n_values"),
                F.expr("avg(cell.value) AS mean"),
                F.expr("stddev_pop(cell.value) AS deviation"),
                F.expr("min(cell.value) AS lowest"),
                F.expr("max(cell.value) AS highest"),
            )
        )
        max_entries = max_groups * (len(numeric) + len(categorical) * (max_levels + 1))
        result = cls(
            numeric,
            categorical,
            collect_bounded(summary_df, max_entries, "levels in all groups together"),
        )
        for column in categorical:
            if len(result._level_counts(column)) > max_levels:
                raise TooLargeError(
                    f"found more than {max_levels:,} levels in {column}"
                )
        return result

    def where(self, predicate: Callable[[Row], bool]) -> "FeatureSummary":
        """Filter the summary to groups matching ``predicate``, which receives rows containing the ``by`` columns."""
        return replace(
            self, entries=[entry for entry in self.entries if predicate(entry)]
        )

    @property
    def n_rows(self) -> int:
        """The number of input rows covered by the summary."""
        return sum(entry.n_rows for entry in self.entries if entry.column_no == 0)

    def one_hots(self) -> tuple[OneHot, ...]:
        """Build a one-hot encoder for each categorical column."""
        return tuple(
            OneHot(column, tuple(sorted(self._level_counts(column))))
            for column in self.categorical
        )

    def scaler(self, one_hots: Sequence[OneHot] = ()) -> Scaler:
        """Build a scaler for the numeric features followed by the given one-hot features."""
        stats = [
            _pooled_mean_and_std(self._entries_of(column_no))
            for column_no in range(len(self.numeric))
        ]
        n_rows = max(self.n_rows, 1)
        for one_hot in one_hots:
            counts = self._level_counts(one_hot.column)
            for count in (counts[level] for level in one_hot.levels):
                stats.append(
                    (
                        count / n_rows,
                        math.sqrt(count * (n_rows - count)) / n_rows or 1.0,
                    )
                )
        return Scaler(tuple(mean for mean, _ in stats), tuple(std for _, std in stats))

    def _entries_of(self, column_no: int) -> list[Row]:
        return [
            entry
            for entry in self.entries
            if entry.column_no == column_no and entry.n_values
        ]

    def _level_counts(self, column: str) -> Counter:
        counts = Counter()
        for entry in self._entries_of(
            len(self.numeric) + self.categorical.index(column)
        ):
            counts[entry.level] += entry.n_values
        return counts


def fit_preprocessors(df: DataFrame, spec: FeatureSpec) -> tuple[Encoder, Scaler]:
    """Fit the encoder and scaler in a single scan. ``df`` must contain only trainable rows."""
    summary = FeatureSummary.of(
        df, spec.numeric, spec.categorical, max_levels=spec.max_levels
    )
    encoder = Encoder(spec, summary.one_hots())
    return encoder, summary.scaler(encoder.one_hots)


def _pooled_mean_and_std(groups: Sequence[Row]) -> tuple[float, float]:
    if not groups:
        return 0.0, 1.0
    if (min_value := min(group.lowest for group in groups)) == max(
        group.highest for group in groups
    ):
        return min_value, 1.0
    n_values = sum(group.n_values for group in groups)
    mean = math.fsum(group.n_values / n_values * group.mean for group in groups)
    l2_norms = sorted(
        math.sqrt(group.n_values) * math.hypot(group.deviation, group.mean - mean)
        for group in groups
    )
    return mean, math.hypot(*l2_norms) / math.sqrt(n_values) or 1.0
