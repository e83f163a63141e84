"""Discretise each feature into a one-byte bin index for histogram-based tree training.

Rows with the same bins and label are indistinguishable to a tree, so they are deduplicated into one row with a count
in ``copies``. A heavily duplicated record therefore costs no more than any other, and with few or discrete features
the work per tree stops growing with the table size.

A split's original rows are binned and stored once, as one *segment* shared by all of its samples. Each oversampling of
the split adds a segment containing only its synthetic rows. Column names and block keys call a segment a ``piece``.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit

from haysift.cluster import core_count, materialize, task_count
from haysift.functions.draws import RandomColumns
from haysift.functions.values import array_of, double
from haysift.learning.blocks import (
    BLOCK_SCHEMA,
    Batches,
    Block,
    Blocks,
    Sample,
    block_to_record_batch,
    map_blocks,
)
from haysift.learning.training import TrainingData
from haysift.learning.trees.edges import fit_bin_edges, to_bins
from haysift.learning.trees.histograms import describe_bins
from haysift.operators.arrays import from_byte_matrix, to_byte_matrix

# Number of binned values (rows x features) per block.
BLOCK_VALUES = 2_000_000

# The arrays of a block that have one entry per row.
ROW_ARRAYS = ("keys", "labels", "copies", "bins")

_BLOCKS_PER_TASK = 48
_MIN_BLOCKS_PER_TASK = 0.1

# (split_no, smote_k, n_synthetic). The last two are 0 for the segment of original rows.
_Segment = tuple[int, int, int]


@dataclass(frozen=True)
class BinnedSamples:
    """The deduplicated, binned rows of a set of samples. Use as a context manager to release the cache on exit.

    Each block holds the ``ROW_ARRAYS`` for rows of one segment, identified by ``piece``. A row's key is a hash of the
    seed and its content, and determines all of its random values. ``sizes`` holds the distinct row count per sample.
    """

    blocks: Blocks
    edges: Mapping[int, np.ndarray]
    sizes: Mapping[Sample, int]

    def __enter__(self) -> "BinnedSamples":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.release()

    def most_cells(self, n_features: int) -> int:
        """Return the maximum total bin count of any ``n_features`` features within one split."""
        return max(
            int(np.sort(np.isfinite(edges).sum(axis=1) + 1)[-n_features:].sum())
            for edges in self.edges.values()
        )


class _SegmentLayout(NamedTuple):
    """A segment's offset and length, in fractional tasks, and its number of blocks per task."""

    start: float
    length: float
    n_blocks: int


def bin_samples(
    data: TrainingData, samples: Sequence[Sample], max_bins: int
) -> BinnedSamples:
    """Bin, deduplicate and partition the samples. List each sample once per model that will train on it."""
    model_counts = Counter(
        segment for sample in samples for segment in _get_segments(sample)
    )
    segments = sorted(model_counts)
    edges = fit_bin_edges(
        data, sorted({sample.split_no for sample in samples}), max_bins
    )
    binned_df = materialize(
        _deduplicate_binned_rows(data.blocks, set(samples), segments, edges)
    )
    sizes = {
        segments[segment_no]: size
        for segment_no, size in sorted(binned_df.groupBy("piece_no").count().collect())
    }

    rows_per_block = max(BLOCK_VALUES // data.n_features, 1)
    total_cost = sum(size * model_counts[segment] for segment, size in sizes.items())
    n_tasks = task_count(
        data.spark, sum(sizes.values()), _BLOCKS_PER_TASK * rows_per_block
    )
    if n_tasks == core_count(data.spark):
        n_tasks = min(
            n_tasks, math.ceil(total_cost / (_MIN_BLOCKS_PER_TASK * rows_per_block))
        )
    layouts, start = {}, 0.0
    for segment, size in sizes.items():
        # Contiguous, cost-weighted ranges balance the load and keep the number of samples per task low.
        length = n_tasks * size * model_counts[segment] / total_cost
        layouts[segment] = _SegmentLayout(
            start, length, math.ceil(size / max(length, 1) / rows_per_block)
        )
        start += length

    def count_source_tasks(sample: Sample) -> int:
        first, last = (layouts[_get_segments(sample)[i]] for i in (0, -1))
        return math.floor(last.start + last.length) - math.floor(first.start) + 1

    blocks_df = materialize(_pack_into_blocks(binned_df, layouts, n_tasks, data.seed))
    blocks = Blocks(
        blocks_df,
        n_tasks,
        _iter_sample_blocks,
        {sample: count_source_tasks(sample) for sample in samples},
    )
    return BinnedSamples(
        blocks,
        edges,
        {sample: sum(map(sizes.get, _get_segments(sample))) for sample in samples},
    )


def _get_segments(sample: Sample) -> list[_Segment]:
    return sorted({(sample.split_no, 0, 0), sample[:3]})


def _iter_sample_blocks(
    block: Block, samples: Collection[Sample]
) -> Iterator[tuple[Sample, Block]]:
    return (
        (sample, block) for sample in samples if block["piece"] in _get_segments(sample)
    )


def _deduplicate_binned_rows(
    source: Blocks,
    samples: Collection[Sample],
    segments: Sequence[_Segment],
    edges: Mapping[int, np.ndarray],
) -> DataFrame:
    unfold = source.unfold

    def bin_block(block: Block) -> Batches:
        seen_segments = set()
        for sample, rows in unfold(block, samples):
            segment_no = segments.index(
                _get_segments(sample)[-1 if rows["smote_k"] else 0]
            )
            if segment_no not in seen_segments:
                seen_segments.add(segment_no)
                bins = from_byte_matrix(
                    to_bins(rows["features"], edges[sample.split_no]).T
                )
                segment_nos = np.full(len(bins), segment_no, np.int32)
                labels = rows["labels"].view(np.int8)
                yield pa.record_batch(
                    {"piece_no": segment_nos, "label": labels, "bins": bins}
                )

    binned_df = map_blocks(
        source.table, bin_block, "piece_no int, label tinyint, bins binary"
    )
    return binned_df.groupBy(*binned_df.columns).agg(expr("count(*) AS copies"))


def _pack_into_blocks(
    df: DataFrame, layouts: Mapping[_Segment, _SegmentLayout], n_tasks: int, seed: int
) -> DataFrame:
    segments = list(layouts)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("label", "ascending"), ("key", "ascending")])
        bins = np.ascontiguousarray(to_byte_matrix(group["bins"]).T)
        counts = group["copies"].to_numpy()
        block = {
            "piece": segments[group["piece_no"][0].as_py()],
            "shapes": describe_bins(bins),
            "keys": group["key"].to_numpy(),
            "labels": group["label"].to_numpy().astype(np.uint8),
            "copies": counts.astype(np.min_scalar_type(counts.max())),
            "bins": bins,
        }
        return pa.Table.from_batches([block_to_record_batch(block)])

    layouts_sql = array_of(
        f"struct({double(start)} AS start, {double(length)} AS length, {n_blocks} AS n_blocks, {k > 0} AS is_synthetic)"
        for (_, k, _), (start, length, n_blocks) in layouts.items()
    )
    random_cols = RandomColumns(["stretch.is_synthetic", "label", "bins"], seed)
    task_position = col("stretch.start") + col("stretch.length") * random_cols.uniform(
        "task"
    )
    return (
        df.withColumn("stretch", expr(f"{layouts_sql}[piece_no]"))
        .withColumns(
            {
                "key": random_cols.bits("row"),
                "task_no": least(task_position.cast("int"), lit(n_tasks - 1)),
                "block_no": random_cols.integer("block", 0, col("stretch.n_blocks")),
            }
        )
        .drop("stretch")
        .repartitionById(n_tasks, "task_no")
        .groupBy("piece_no", "task_no", "block_no")
        .applyInArrow(pack_group, BLOCK_SCHEMA)
    )
