"""Prepare scaled and oversampled training data for multiple splits of one table, without data leakage.

Each split is standardised with statistics from its own training rows and oversampled from its own minority class. Its
held-out rows use the same scaler but are never oversampled. Each row is stored once, unscaled and with index-encoded
categories, regardless of the number of splits and ratios. Tasks encode, scale and interpolate on the fly.
"""

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haysift.cluster import core_count, materialize
from haysift.errors import DataError, TooFewRowsError
from haysift.functions.draws import DEFAULT_SEED
from haysift.functions.values import quoted
from haysift.learning.blocks import (
    BLOCK_SCHEMA,
    Batches,
    Block,
    Blocks,
    Sample,
    block_to_record_batch,
    map_blocks,
)
from haysift.learning.features import Encoder, FeatureSpec, FeatureSummary, Scaler
from haysift.learning.synthetic import interpolate, build_parent_blocks
from haysift.operators.arrays import from_matrix
from haysift.operators.oversampling import ClassCounts, Smote, get_minority_label

PART = "_part"

# Number of values per encoded block, chosen to fit in the CPU cache.
BLOCK_VALUES = 150_000

_SMALL_TABLE_ROWS_PER_CORE = 250_000
_SPLIT_ROWS_SCHEMA = "split_no int, row_id bigint, label int, features array<double>"
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Split:
    """The parts of a table to train on, and an optional held-out part to evaluate on.

    The training set must contain both classes. So must the held-out part, unless ``may_lack_a_class`` is set.
    """

    train_on: tuple[int, ...]
    held_out: int | None = None
    may_lack_a_class: bool = False


def fold_splits(n_folds: int, may_lack_a_class: bool = False) -> list[Split]:
    """Return the k-fold cross-validation splits, one per held-out fold."""
    folds = range(n_folds)
    return [
        Split(tuple(other for other in folds if other != fold), fold, may_lack_a_class)
        for fold in folds
    ]


class TrainingData:
    """Training data for the given splits of a table whose integer column ``PART`` assigns each trainable row to a part.

    ``smotes`` must list every SMOTE configuration that will be requested. The table is scanned twice. Use as a
    context manager to release the cache on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: FeatureSpec,
        splits: Sequence[Split],
        smotes: Iterable[Smote | None],
        seed: int = DEFAULT_SEED,
        block_values: int = BLOCK_VALUES,
        standardise: bool = True,
    ):
        self.spark = df.sparkSession
        self.splits = list(splits)
        self.seed = seed
        labeled_df = spec.trainable(df).withColumn(
            "_label", expr(f"int({quoted(spec.label)})")
        )
        parts = sorted(
            {part for split in splits for part in (*split.train_on, split.held_out)}
            - {None}
        )
        labeled_df = labeled_df.where(F.col(PART).isin(parts))
        group_cols = [PART, "_label"]
        self._summary = FeatureSummary.of(
            labeled_df,
            spec.numeric,
            spec.categorical,
            group_cols,
            2 * len(parts),
            spec.max_levels,
        )
        for split in splits:
            self._require_both_classes(split)
        self._training_rows = [self.class_rows(split.train_on) for split in splits]

        train_parts = {part for split in splits for part in split.train_on}
        self.encoder = Encoder(spec, self._summary_of(train_parts).one_hots())
        self.n_features = len(self.encoder.names)
        if standardise:
            self.scalers = [
                self._summary_of(split.train_on).scaler(self.encoder.one_hots)
                for split in splits
            ]
        else:
            self.scalers = [
                Scaler((0.0,) * self.n_features, (1.0,) * self.n_features)
            ] * len(splits)
        if not self.n_features:
            raise DataError("there are no features to learn from")

        smotes = set(smotes) - {None}
        self._recall, *other_recalls = {smote.recall for smote in smotes} or {1.0}
        if other_recalls:
            raise ValueError(
                "oversamplings that share their neighbours must ask for the same recall"
            )
        samples = [
            self.sample(split_no, smote)
            for smote in smotes
            for split_no in range(len(splits))
        ]
        rows_per_block = max(block_values // self.n_features, 1)
        self._views = [self._view(split_no) for split_no in range(len(splits))]
        self._originals = blocks_df = materialize(
            self._pack(labeled_df, rows_per_block)
        )
        if oversampled := [sample for sample in samples if sample.n_synthetic]:
            blocks_df = blocks_df.union(
                materialize(self._pack_parents(oversampled, rows_per_block))
            )
        self.blocks = Blocks(
            blocks_df,
            blocks_df.rdd.getNumPartitions(),
            _SampleMaterializer(self._views, seed),
        )

    def __enter__(self) -> "TrainingData":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.release()

    def class_rows(self, parts: Collection[int]) -> ClassCounts:
        """Return the row count per class in the given parts, before oversampling."""
        summary = self._summary_of(parts)
        n_positive = summary.where(lambda group: group["_label"] == 1).n_rows
        return summary.n_rows - n_positive, n_positive

    def sample(self, split_no: int, smote: Smote | None) -> Sample:
        """Return the ``Sample`` describing a split's training set after the given oversampling."""
        class_counts = list(self._training_rows[split_no])
        n_synthetic = smote.n_new_rows(class_counts) if smote else 0
        class_counts[get_minority_label(class_counts)] += n_synthetic
        return Sample(
            split_no, smote.k if n_synthetic else 0, n_synthetic, tuple(class_counts)
        )

    def rows_of(self, spaces: Sequence[Sequence[Sample]]) -> DataFrame:
        """Return the deduplicated rows of each numbered ``space``, a group of distinct samples from one split.

        Rows have ``id``, ``label``, ``features`` and ``subsets``, a bitmask of the samples that contain the row.
        Synthetic rows get the highest possible ids, so they sort after the original rows when breaking ties.
        """
        unfold = self.blocks.unfold

        def to_batches(block: Block) -> Batches:
            for space, samples in enumerate(spaces):
                for _, group in groupby(
                    unfold(block, samples), lambda item: item[1]["smote_k"]
                ):
                    rows_by_bit = {
                        1 << samples.index(sample): rows for sample, rows in group
                    }
                    superset = max(
                        rows_by_bit.values(), key=lambda rows: len(rows["ids"])
                    )
                    subsets = sum(
                        bit * np.isin(superset["ids"], rows["ids"])
                        for bit, rows in rows_by_bit.items()
                    )
                    yield _to_split_batch(space, superset).append_column(
                        "subsets", pa.array(subsets)
                    )

        rows_df = map_blocks(
            self.blocks.table, to_batches, f"{_SPLIT_ROWS_SCHEMA}, subsets bigint"
        )
        return rows_df.withColumnsRenamed({"split_no": "space", "row_id": "id"})

    def held_out(self) -> DataFrame:
        """Return the held-out rows, scaled per split, as ``split_no``, ``row_id``, ``label`` and ``features``."""
        parts_by_split = {
            i: [split.held_out]
            for i, split in enumerate(self.splits)
            if split.held_out is not None
        }
        return self._scaled_originals(parts_by_split)

    def _summary_of(self, parts: Collection[int]) -> FeatureSummary:
        return self._summary.where(lambda group: group[PART] in parts)

    def _require_both_classes(self, split: Split) -> None:
        parts_by_side = {"training": split.train_on}
        if split.held_out is not None and not split.may_lack_a_class:
            parts_by_side["held-out"] = [split.held_out]
        for side, parts in parts_by_side.items():
            if 0 in (class_counts := self.class_rows(parts)):
                raise TooFewRowsError(
                    f"class {class_counts.index(0)} has too few rows: a {side} set has none of them"
                )

    def _view(self, split_no: int) -> "_SplitView":
        scaler = self.scalers[split_no]
        return _SplitView(
            self.splits[split_no].train_on,
            get_minority_label(self._training_rows[split_no]),
            [len(one_hot.levels) for one_hot in self.encoder.one_hots],
            np.array(scaler.centers)[:, None],
            np.array(scaler.spreads)[:, None],
        )

    def _pack(self, df: DataFrame, rows_per_block: int) -> DataFrame:
        """Pack rows into blocks within each partition. Shuffle only if the table is too small to use every core."""
        spec = self.encoder.spec
        numeric_cols = {
            f"number_{i}": expr(f"double({quoted(name)})")
            for i, name in enumerate(spec.numeric)
        }
        level_cols = {
            f"level_{i}": one_hot.level_no()
            for i, one_hot in enumerate(self.encoder.one_hots)
        }
        numeric_names = list(numeric_cols)
        level_names = list(level_cols)
        level_dtype = np.min_scalar_type(spec.max_levels)

        def pack_batches(batches: Batches) -> Batches:
            for batch in batches:
                chunk_size = math.ceil(
                    len(batch) / math.ceil(len(batch) / rows_per_block)
                )
                for chunk in (
                    batch.slice(start, chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    yield block_to_record_batch(
                        {
                            "ids": chunk["row_id"].to_numpy(),
                            "labels": chunk["label"].to_numpy().astype(np.uint8),
                            "parts": chunk[PART].to_numpy().astype(np.int16),
                            "numbers": [
                                chunk[name].to_numpy() for name in numeric_names
                            ],
                            "levels": [
                                chunk[name].to_numpy().astype(level_dtype)
                                for name in level_names
                            ],
                        }
                    )

        projected_df = df.select(
            *spec.identity(),
            PART,
            *(col.alias(name) for name, col in (numeric_cols | level_cols).items()),
        )
        if self._summary.n_rows < _SMALL_TABLE_ROWS_PER_CORE * core_count(self.spark):
            projected_df = projected_df.repartition(core_count(self.spark), "row_id")
        return projected_df.mapInArrow(pack_batches, BLOCK_SCHEMA)

    def _pack_parents(
        self, samples: Sequence[Sample], rows_per_block: int
    ) -> DataFrame:
        synthetic_counts = dict(
            sorted((sample.split_no, sample.n_synthetic) for sample in samples)
        )
        minority_counts = {
            split_no: min(self._training_rows[split_no])
            for split_no in synthetic_counts
        }
        minority_df = self._scaled_originals(
            {i: self.splits[i].train_on for i in minority_counts}, only_minority=True
        )
        points_df = minority_df.selectExpr(
            "split_no AS space", "row_id AS id", "features"
        )
        smote = Smote(max(sample.smote_k for sample in samples), recall=self._recall)
        return build_parent_blocks(
            points_df,
            minority_counts,
            synthetic_counts,
            smote,
            self.seed,
            rows_per_block,
        )

    def _scaled_originals(
        self, parts_by_split: Mapping[int, Sequence[int]], only_minority: bool = False
    ) -> DataFrame:
        views = self._views

        def to_batches(block: Block) -> Batches:
            for split_no, parts in parts_by_split.items():
                mask = np.isin(block["parts"], parts)
                if only_minority:
                    mask &= block["labels"] == views[split_no].rare_label
                yield _to_split_batch(split_no, views[split_no].prepared(block, mask))

        return map_blocks(self._originals, to_batches, _SPLIT_ROWS_SCHEMA)


class _SplitView(NamedTuple):
    """The parameters a task needs to filter, encode and scale stored rows for one split."""

    train_on: Sequence[int]
    rare_label: int
    n_levels: Sequence[int]
    centers: np.ndarray
    spreads: np.ndarray

    def prepared(self, originals: Block, mask: np.ndarray) -> Block:
        """Return ``ids``, ``labels``, unscaled ``numbers`` and encoded, scaled ``features`` for the selected rows."""
        indices = np.flatnonzero(mask)
        numeric_values = [values.take(indices) for values in originals["numbers"]]
        indicators = [
            codes.take(indices) == np.arange(n)[:, None]
            for codes, n in zip(originals["levels"], self.n_levels)
        ]
        features = np.vstack([*numeric_values, *indicators], dtype=np.float64)
        features -= self.centers
        features /= self.spreads
        ids = originals["ids"].take(indices)
        labels = originals["labels"].take(indices)
        return {
            "smote_k": 0,
            "ids": ids,
            "labels": labels,
            "numbers": numeric_values,
            "features": features,
        }

    def synthetic(self, parents: Block, sample: Sample, seed: int) -> Block:
        """Generate the sample's synthetic rows from a parent block, in the ``prepared`` format without ``numbers``."""
        draw_indices, features = interpolate(parents, sample, seed)
        labels = np.full(len(draw_indices), self.rare_label, np.uint8)
        return {
            "smote_k": sample.smote_k,
            "ids": _MAX_ID - draw_indices,
            "labels": labels,
            "features": features,
        }


class _SampleMaterializer(NamedTuple):
    """Yields each sample's ``ids``, ``labels`` and ``features`` from a block of original rows or SMOTE parents."""

    views: Sequence[_SplitView]
    seed: int

    def __call__(
        self, block: Block, samples: Collection[Sample]
    ) -> Iterator[tuple[Sample, Block]]:
        for split_no, split_samples in groupby(
            sorted(samples), lambda sample: sample.split_no
        ):
            view = self.views[split_no]
            if "parts" in block:
                rows = view.prepared(block, np.isin(block["parts"], view.train_on))
                yield from (
                    (sample, rows) for sample in split_samples if len(rows["ids"])
                )
            elif block["split_no"] == split_no:
                generated = (
                    (sample, view.synthetic(block, sample, self.seed))
                    for sample in split_samples
                    if sample.n_synthetic
                )
                yield from (
                    (sample, rows) for sample, rows in generated if len(rows["ids"])
                )


def _to_split_batch(split_no: int, rows: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "split_no": np.full(len(rows["ids"]), split_no, np.int32),
            "row_id": rows["ids"],
            "label": rows["labels"].astype(np.int32),
            "features": from_matrix(rows["features"].T),
        }
    )
