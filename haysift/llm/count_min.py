"""A distributed count-min sketch. No process holds the whole sketch, so its width can scale with the corpus.

Each block counts its keys in a local sketch and emits the non-zero cells. The local sketches are summed one stripe
(range of cells) at a time, and each block receives only those of its cells whose total is above 1.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haysift.cluster import shuffle_width
from haysift.llm.batches import as_lists, flatten_lists, segment_sums, sizes
from haysift.llm.blocks import KeyExtractor, group_by_shard, with_block_id
from haysift.llm.words import mix64

_MAX_STRIPE_CELLS = 1 << 22


@dataclass(frozen=True)
class CountMin:
    """The dimensions of a sketch: ``depth`` rows of ``width`` counters, merged in stripes of ``stripe_cells``."""

    depth: int
    width: int
    stripe_cells: int

    @classmethod
    def sized_for(
        cls, blocks: DataFrame, depth: int, cells_per_byte: float
    ) -> "CountMin":
        """Size a sketch so that each row has ``cells_per_byte`` counters per byte of text."""
        width = max(
            math.ceil((blocks.agg(F.sum("n_bytes")).first()[0] or 0) * cells_per_byte),
            1,
        )
        return cls(
            depth,
            width,
            min(
                math.ceil(depth * width / shuffle_width(blocks.sparkSession)),
                _MAX_STRIPE_CELLS,
            ),
        )

    def merged_cells(self, blocks: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        """Count the 64-bit keys of all blocks and return, per ``block``, the merged cells that ``estimate`` needs."""

        def build_sketch(block: pa.Table) -> pa.Table:
            keys, row_tables = extract_keys(block), []
            for row in range(self.depth):
                cells, counts = np.unique(self._cells(keys, row), return_counts=True)
                stripes, cells = np.divmod(cells, self.stripe_cells)
                row_tables.append(
                    group_by_shard(
                        stripes,
                        cells=cells.astype(np.int32),
                        counts=counts.astype(np.int32),
                    )
                )
            return with_block_id(block, pa.concat_tables(row_tables))

        def merge_stripe(parts: pa.Table) -> pa.Table:
            cells = flatten_lists(parts["cells"])
            totals = np.bincount(cells, flatten_lists(parts["counts"]))[cells].astype(
                np.int64
            )
            is_repeated = totals > 1
            lengths = segment_sums(is_repeated, sizes(parts["cells"]))
            merged = {
                "cells": as_lists(cells[is_repeated], lengths),
                "counts": as_lists(totals[is_repeated], lengths),
            }
            return pa.table(
                {"shard": parts["shard"], **merged, "block": parts["block"]}
            ).filter(lengths > 0)

        schema = "shard bigint, cells array<int>, counts array<{}>, block bigint"
        sketches = (
            blocks.select("block", "text")
            .groupBy("block")
            .applyInArrow(build_sketch, schema.format("int"))
        )
        return sketches.groupBy("shard").applyInArrow(
            merge_stripe, schema.format("bigint")
        )

    def estimate(self, keys: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Estimate the corpus frequency of a block's keys. Estimates never undercount and agree across blocks."""
        cells = pa.array(
            np.repeat(
                merged["shard"].to_numpy() * self.stripe_cells, sizes(merged["cells"])
            )
        )
        cells = pc.add(cells, pa.array(flatten_lists(merged["cells"])))
        counts = np.append(flatten_lists(merged["counts"]), 1)
        indices_by_row = (
            pc.index_in(self._cells(keys, row), cells).fill_null(len(cells))
            for row in range(self.depth)
        )
        return np.minimum.reduce(
            [counts[indices.to_numpy()] for indices in indices_by_row]
        )

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix64(keys, row) % np.uint64(self.width)).view(
            np.int64
        ) + row * self.width
