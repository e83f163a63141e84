"""SMOTE for training that generates synthetic rows on the fly instead of materializing them.

Only the minority (parent) rows are stored, each with the difference vectors to its neighbours, and tasks interpolate
the rows they need on each scan. As in the original algorithm, parents are used round-robin so that all are used equally
often: draw number ``round_no * n_parents + parent_no`` starts from parent ``parent_no``. The neighbour and
interpolation factor come from a hash of the draw number, so the rows are deterministic across scans and task retries,
and the rows for a lower sampling ratio are a prefix of those for a higher one.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haysift.cluster import task_count
from haysift.learning.blocks import (
    BLOCK_SCHEMA,
    Batches,
    Block,
    Sample,
    block_to_record_batch,
)
from haysift.operators.arrays import grouped_positions, splitmix64, to_matrix
from haysift.operators.oversampling import Smote, find_minority_neighbours

_BLOCKS_PER_TASK = 200


def build_parent_blocks(
    minority_df: DataFrame,
    n_minority: Mapping[int, int],
    n_synthetic: Mapping[int, int],
    smote: Smote,
    seed: int,
    block_rows: int,
) -> DataFrame:
    """Build parent blocks that can generate up to ``n_synthetic[split_no]`` rows, at most ``block_rows`` per block.

    ``minority_df`` has ``id``, ``features`` and ``space`` (the split number), with ``n_minority[split_no]`` rows per
    split.
    """
    n_rounds = max(
        math.ceil(n_synthetic[split_no] / size) for split_no, size in n_minority.items()
    )
    rounds_per_block = min(n_rounds, block_rows)
    parents_per_block = block_rows // rounds_per_block

    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for indices in grouped_positions(
                batch["space"].to_numpy() * n_rounds + batch["lap"].to_numpy()
            ).values():
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / parents_per_block)
                ):
                    yield block_to_record_batch(
                        _build_parent_block(
                            batch.take(chunk), n_minority, rounds_per_block
                        )
                    )

    parents_df = find_minority_neighbours(
        minority_df, n_minority, smote.k, seed, smote.recall
    ).selectExpr(
        "bigint(space) AS space",
        "parent_no",
        "point",
        "neighbours.point AS ends",
        f"explode(sequence(0L, {n_rounds - 1}L, {rounds_per_block}L)) AS lap",
    )
    n_rows = sum(n_synthetic.values()) + smote.k * sum(n_minority.values())
    n_tasks = task_count(
        minority_df.sparkSession, n_rows, _BLOCKS_PER_TASK * block_rows
    )
    return parents_df.repartition(n_tasks, "parent_no", "lap").mapInArrow(
        pack_blocks, BLOCK_SCHEMA
    )


def interpolate(
    parents: Block, sample: Sample, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate the sample's synthetic rows from a parent block and return their draw numbers and features."""
    parent_points = parents["starts"]
    deltas = parents["steps"]
    n_parents = len(parents["parent_nos"])
    draw_nos = (parents["lap_starts"][:, None] + parents["parent_nos"]).ravel()
    selected = np.flatnonzero(draw_nos < sample.n_synthetic)
    parent_indices = selected % n_parents
    hashes = splitmix64(draw_nos[selected], seed)
    neighbour_indices = ((hashes & 0xFFFFFFFF) % sample.smote_k).astype(np.intp)
    factors = (hashes >> 32) * 2.0**-32
    features = deltas.take(
        parent_indices * (deltas.shape[1] // n_parents) + neighbour_indices, axis=1
    )
    features *= factors
    features += parent_points.take(parent_indices, axis=1)
    return draw_nos[selected], features


def _build_parent_block(
    parents: pa.RecordBatch, n_minority: Mapping[int, int], n_rounds: int
) -> Block:
    """Build a block from parent rows that have the same split and starting round."""
    split_no = parents["space"][0].as_py()
    first_round = parents["lap"][0].as_py()
    points = to_matrix(parents["point"])
    neighbours = to_matrix(parents["ends"].flatten())
    return {
        "split_no": split_no,
        "lap_starts": np.arange(first_round, first_round + n_rounds)
        * n_minority[split_no],
        "parent_nos": parents["parent_no"].to_numpy(),
        "starts": np.ascontiguousarray(points.T),
        "steps": np.ascontiguousarray(
            (neighbours - points.repeat(len(neighbours) // len(points), axis=0)).T
        ),
    }
