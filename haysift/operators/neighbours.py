"""Distributed k-nearest-neighbour join using Euclidean distance.

Points are partitioned into cells of bounded size. Each query first probes its home cell (the one containing it), which
yields ``k`` candidates and hence a search radius. It then probes the other cells within that radius, so no nearer point
is missed. With low intrinsic dimensionality there are usually none, and the cost scales with the row count. With dozens
of dimensions the radius overlaps most cells and the cost approaches brute force; use ``approximate`` in that case.

Both sides have the columns ``space`` (small integers from 0; rows are only matched within a space), ``id`` (unique
within a space) and ``features`` (finite doubles). Any other columns are passed through.

Overlapping point sets can share a space so that each point is shuffled only once. Each point then has a ``subsets``
bitmask, and a query only matches points whose bit at index ``subset`` is set. Ids are unique within a subset.

Points, queries and results are always stored and shuffled as compressed blocks (see ``parcels``).
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from haysift.cluster import (
    broadcast_if_small,
    collect_bounded,
    core_count,
    freeing_shuffles,
    materialize,
    shuffle_width,
)
from haysift.operators import parcels
from haysift.operators.arrays import (
    first_occurrences_mask,
    grouped_positions,
    positions_in_runs,
    to_lists,
    to_matrix,
)
from haysift.operators.cells import Cells, nearest_in_cell, scale_radius
from haysift.operators.skew import salted_cogroup

MAX_SPACES = 10_000
MAX_SUBSETS = 63

# Block key for settled queries (those whose neighbours are final), and the row limit for all other query blocks.
_SETTLED = -1
_QUERIES_PER_BLOCK = 2048

# Cell and task sizes; tuples are (min, max) row counts.
_UNCUT_ROWS = 20_000
_CELL_ROWS = (4096, 100_000)
_MAX_CELLS = 1_000_000
_QUERIES_PER_TASK = (30_000, 200_000)

# Maximum size and fraction of the sample used to split a cell, and the target sampled rows per child cell.
_SAMPLE_ROWS = 65_536
_SAMPLE_FRACTION = 0.25
_SAMPLE_CELL_ROWS = 128

# The number of cells a query may probe grows by this factor on each pass.
_PROBE_GROWTH_FACTOR = 64
_PAIRS_PER_BATCH = 4_000_000


class NeighbourIndex:
    """Spatial index of points partitioned into cells, reusable across query tables.

    Pass ``sizes``, the number of points in each space, to avoid a count.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int,
        sizes: Mapping[int, int] | None = None,
        cell_rows: int | None = None,
        queries_per_task: int | None = None,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        spark = points.sparkSession
        self.k = k
        self._queries_per_task = queries_per_task
        passthrough_cols = [
            name
            for name in points.columns
            if name not in ("space", "subsets", "id", "features")
        ]
        self._neighbour = points.selectExpr(
            "0D AS distance", "id", *passthrough_cols
        ).schema

        def pack_by_space(rows: pa.Table) -> Iterator[pa.Table]:
            rows = _drop_excess_duplicates(rows, k)
            yield parcels.pack_blocks(rows, rows["space"].to_numpy())

        point_blocks = parcels.map_row_batches(
            _with_default_column(points, "subsets", 1), pack_by_space
        )
        if sizes is None or max(sizes.values(), default=0) > _UNCUT_ROWS:
            point_blocks = materialize(point_blocks)
            sizes = dict(
                collect_bounded(
                    point_blocks.groupBy("key").sum("n_rows"), MAX_SPACES, "spaces"
                )
            )
        self._spaces = sorted(sizes)
        cells, self._most_cells = _partition_into_cells(
            point_blocks, sizes, cell_rows or _choose_cell_size(sizes, spark), k
        )
        self._cells = broadcast_cells = spark.sparkContext.broadcast(vars(cells))
        self._points = point_blocks
        if self._most_cells > 1:
            self._points = parcels.map_block_rows(
                point_blocks,
                lambda rows: [
                    parcels.pack_blocks(rows, _assign_cells(broadcast_cells, rows))
                ],
            )

    def search(
        self,
        queries: DataFrame,
        radius_scale: float = 1.0,
        n_queries: int | None = None,
        only: str | None = None,
    ) -> DataFrame:
        """Return the queries with ``features`` replaced by ``neighbours``.

        ``neighbours`` is an array of up to ``k`` structs (``distance``, ``id`` and the points' pass-through columns),
        sorted by ascending distance and id. Set ``only`` to keep a single field, which takes far less storage. Queries
        whose space has no points are dropped.

        A ``radius_scale`` below 1 skips cells beyond that fraction of the radius, so a neighbour may be up to
        ``1 / radius_scale`` times as far as the true one. At 0 a query only searches the few hundred points in its own
        tile. Pass ``n_queries``, the maximum number of queries in any space, to avoid a count.
        """
        n_queries = queries.count() if n_queries is None else n_queries
        max_load = self._queries_per_task or _choose_rows_per_task(
            n_queries, queries.sparkSession, *_QUERIES_PER_TASK
        )
        neighbours_type = ArrayType(
            self._neighbour[only].dataType if only else self._neighbour
        )
        schema = (
            StructType(queries.drop("features").schema.fields[:])
            .add("neighbours", neighbours_type)
            .toNullable()
        )
        block_rows = min(_QUERIES_PER_BLOCK, math.ceil(max_load / 4))
        steps = _Steps(
            self._cells,
            self.k,
            radius_scale,
            self._neighbour.names,
            only,
            to_arrow_schema(schema),
            block_rows,
        )

        valid_queries = _with_default_column(queries, "subset", 0).where(
            col("space").isin(self._spaces)
        )
        state = _probe_cells(
            parcels.map_row_batches(valid_queries, steps.send_home),
            self._points,
            steps.answer_at_home,
            max_load,
            n_queries,
        )
        settled, probe_budget = [], 1
        with freeing_shuffles(queries.sparkSession):
            while radius_scale and probe_budget < self._most_cells:
                # Give each block of pending queries a unique key so that probe results can be joined back to it.
                block_key = expr(
                    f"if(key = {_SETTLED}, key, monotonically_increasing_id())"
                )
                state = materialize(state.withColumn("key", block_key))
                settled.append(state.where(f"key = {_SETTLED}"))
                state = state.where(f"key != {_SETTLED}")
                if probe_budget > 1 and state.isEmpty():
                    break
                # A loose initial radius could overlap every cell, so probe the closest cells first to tighten it.
                probe_budget *= _PROBE_GROWTH_FACTOR
                state = self._widen(
                    state, steps._replace(budget=probe_budget), max_load, n_queries
                )
        return parcels.map_block_rows(
            reduce(DataFrame.union, [*settled, state]), lambda rows: [rows], schema
        )

    def _widen(
        self, state: DataFrame, steps: "_Steps", max_load: int, n_queries: int
    ) -> DataFrame:
        """Probe more cells within each query's radius, up to the probe budget, and merge in the results."""
        probed_cells = parcels.map_block_rows(
            state, steps.cells_to_visit, "key bigint"
        ).distinct()
        points = self._points.join(
            broadcast_if_small(probed_cells, len(self._cells.value["axis"]), 16),
            "key",
            "left_semi",
        )
        probes = state.mapInArrow(steps.send_away, parcels.BLOCK_SCHEMA)
        probe_results = _probe_cells(
            probes, points, steps.answer_visitors, max_load, n_queries
        )
        n_partitions = shuffle_width(state.sparkSession)
        grouped_queries, grouped_results = (
            df.repartition(n_partitions, "key").groupBy("key")
            for df in (state, probe_results)
        )
        return grouped_queries.cogroup(grouped_results).applyInArrow(
            lambda block, results: steps.merge(block, results), parcels.BLOCK_SCHEMA
        )


def find_nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, only: str | None = None
) -> DataFrame:
    """Find the exact ``k`` nearest points for each query. See ``NeighbourIndex.search`` for the output schema."""
    return NeighbourIndex(points, k).search(queries, only=only)


def nearest_others(
    df: DataFrame, k: int, sizes: Mapping[int, int] | None = None
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each row, excluding the row itself."""
    sizes = count_rows_by_space(df) if sizes is None else sizes
    neighbours_df = NeighbourIndex(df, k + 1, sizes).search(
        df, n_queries=max(sizes.values(), default=0)
    )
    return neighbours_df.withColumn(
        "neighbours",
        expr(f"slice(filter(neighbours, other -> other.id != id), 1, {k})"),
    )


def count_rows_by_space(df: DataFrame) -> dict[int, int]:
    """Return the number of rows in each space."""
    return dict(collect_bounded(df.groupBy("space").count(), MAX_SPACES, "spaces"))


def _with_default_column(df: DataFrame, column: str, value: int) -> DataFrame:
    return df if column in df.columns else df.withColumn(column, lit(value))


def _choose_rows_per_task(
    n_rows: int, spark: SparkSession, fewest: int, most: int
) -> int:
    """Choose a row count that gives about two tasks per core, clamped to ``[fewest, most]``."""
    return min(max(n_rows // (2 * core_count(spark)), fewest), most)


def _choose_cell_size(sizes: Mapping[int, int], spark: SparkSession) -> int:
    """Choose the target rows per cell. Small spaces are faster to search than to split."""
    if max(sizes.values(), default=0) <= _UNCUT_ROWS:
        return _UNCUT_ROWS
    n_points = sum(sizes.values())
    return max(
        _choose_rows_per_task(n_points, spark, *_CELL_ROWS), n_points // _MAX_CELLS
    )


def _partition_into_cells(
    points: DataFrame, sizes: Mapping[int, float], cell_rows: int, k: int
) -> tuple[Cells, int]:
    """Partition the points and return the cells and the maximum cell count of any space.

    Each oversized cell is split in its own task from a bounded sample; only the splits are collected to the driver.
    One pass divides a cell about 500 ways, so three passes are enough for any table.
    """
    cells = Cells.uncut(max(sizes, default=0) + 1)
    space_by_cell = {space: space for space in sizes}
    cell_counts = dict.fromkeys(sizes, 1)
    while oversized := {
        cell: size for cell, size in sizes.items() if size > 1.5 * cell_rows
    }:
        fractions = {
            cell: min(_SAMPLE_FRACTION, _SAMPLE_ROWS / size)
            for cell, size in oversized.items()
        }
        subtrees, sizes, next_node = {}, {}, len(cells.axis)
        for cell, *columns, size_estimates in sorted(
            _compute_sampled_splits(points, cells, fractions, cell_rows, k).collect()
        ):
            subtrees[cell] = Cells.of(*map(np.array, columns))
            new_nodes = range(next_node, next_node + len(size_estimates) - 1)
            sizes.update(zip(new_nodes, size_estimates[1:]))
            space_by_cell.update(dict.fromkeys(new_nodes, space_by_cell[cell]))
            cell_counts[space_by_cell[cell]] += len(new_nodes) // 2
            next_node = new_nodes.stop
        cells = cells.refined(subtrees)
    return cells, max(cell_counts.values(), default=1)


def _compute_sampled_splits(
    points: DataFrame, cells: Cells, fractions: dict[int, float], cell_rows: int, k: int
) -> DataFrame:
    """Sample each cell in ``fractions`` at its given rate and return its splits and estimated child cell sizes."""

    def split_cell(blocks: pa.Table) -> pa.Table:
        sample = parcels.unwrap(blocks)
        cell = blocks["key"][0].as_py()
        fraction = sample["share"][0].as_py()
        features = to_matrix(sample.sort_by("id")["features"])
        subtree = Cells.around(
            features,
            max(cell_rows * fraction, min(_SAMPLE_CELL_ROWS, len(features) / 4)),
            k,
        )
        size_estimates = (
            np.bincount(subtree.home(features), minlength=len(subtree.axis)) / fraction
        )
        columns = {
            "cell": cell,
            "axis": subtree.axis,
            "cut": subtree.cut,
            "left": subtree.left,
            "estimates": size_estimates,
        }
        return pa.table({name: [value] for name, value in columns.items()})

    def sample_rows(rows: pa.Table) -> Iterator[pa.Table]:
        scaled_hashes = hash_array(rows["id"].to_numpy()) * 2.0**-64
        candidates = np.flatnonzero(scaled_hashes < fraction_by_cell.max())
        if len(candidates):
            rows = rows.take(candidates)
            cell_ids = _assign_cells(broadcast_cells, rows)
            rows = pa.table(
                {
                    "id": rows["id"],
                    "features": rows["features"],
                    "share": fraction_by_cell[cell_ids],
                }
            )
            is_sampled = scaled_hashes[candidates] < fraction_by_cell[cell_ids]
            yield parcels.pack_blocks(rows.filter(is_sampled), cell_ids[is_sampled])

    broadcast_cells = points.sparkSession.sparkContext.broadcast(vars(cells))
    fraction_by_cell = np.zeros(len(cells.axis))
    fraction_by_cell[list(fractions)] = list(fractions.values())
    schema = "cell bigint, axis array<bigint>, cut array<double>, left array<bigint>, estimates array<double>"
    return (
        parcels.map_block_rows(points, sample_rows)
        .groupBy("key")
        .applyInArrow(split_cell, schema)
    )


def _drop_excess_duplicates(points: pa.Table, k: int) -> pa.Table:
    """Keep the ``k`` lowest ids among identical points. Ties are broken by id, so the rest can never be neighbours."""
    group_keys = (points[name].to_numpy() for name in ("space", "subsets"))
    keep_mask = first_occurrences_mask(
        to_matrix(points["features"]), points["id"].to_numpy(), k, *group_keys
    )
    return points if keep_mask.all() else points.filter(keep_mask)


def _assign_cells(cells: Broadcast, rows: pa.Table) -> np.ndarray:
    return Cells(**cells.value).home(
        to_matrix(rows["features"]), rows["space"].to_numpy()
    )


def _probe_cells(
    probes: DataFrame,
    points: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    max_load: int,
    n_queries: int,
) -> DataFrame:
    """Cogroup probes and points by cell and return the blocks produced by ``search_fn``."""

    def search_cell(cell_probes: pa.Table, cell_points: pa.Table) -> pa.Table:
        return parcels.concat_blocks(
            search_fn(*map(parcels.unwrap, (cell_probes, cell_points)))
            if len(cell_probes)
            else []
        )

    return salted_cogroup(
        probes,
        points,
        "key",
        search_cell,
        parcels.BLOCK_SCHEMA,
        salt=xxhash64("content"),
        max_load=max_load,
        known_load=n_queries,
        load=col("n_rows"),
    )


class _Steps(NamedTuple):
    """Executor-side steps of a search. A query keeps its features and full ``neighbours`` structs until settled."""

    cells: Broadcast
    k: int
    reach: float
    fields: list[str]
    only: str | None
    output: pa.Schema
    parcel_rows: int
    budget: int = 1

    def send_home(self, queries: pa.Table) -> Iterator[pa.Table]:
        """Pack the queries into blocks keyed by home cell."""
        yield parcels.pack_blocks(
            queries, _assign_cells(self.cells, queries), self.parcel_rows
        )

    def answer_at_home(self, queries: pa.Table, points: pa.Table) -> Iterator[pa.Table]:
        """Yield blocks of queries with the nearest neighbours from their home cell."""
        for subset_queries, query_idx, neighbours in self._nearest(
            queries, np.full(len(queries), np.inf), points
        ):
            results = subset_queries.append_column(
                "neighbours", to_lists(neighbours, query_idx, len(subset_queries))
            )
            yield self._sorted_out(
                results, self._is_within_budget(results) | (not self.reach)
            )

    def cells_to_visit(self, queries: pa.Table) -> Iterator[pa.Table]:
        """Yield the keys of the cells that ``send_away`` routes these queries to."""
        return (
            pa.table({"key": np.unique(cell_ids)})
            for _, cell_ids, _ in self._routes(queries)
        )

    def send_away(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield blocks of probes for other cells. Each probe records its source block key and row index."""

        def unpack_with_origin(key: pa.Scalar, content: pa.Scalar) -> pa.Table:
            rows = parcels.unpacked(content).select(
                ["space", "subset", "features", "neighbours"]
            )
            return rows.append_column(
                "origin", pa.repeat(key, len(rows))
            ).append_column("place", [np.arange(len(rows))])

        query_tables = (
            unpack_with_origin(*block)
            for batch in batches
            for block in zip(batch["key"], batch["content"])
        )
        for queries in parcels.rebatch_tables(query_tables):
            probes = queries.drop_columns(["space", "neighbours"]).append_column(
                "radius", [self._radii(queries)]
            )
            for query_idx, cell_ids, _ in self._routes(queries):
                for cell, pair_idx in grouped_positions(cell_ids).items():
                    yield from parcels.pack_blocks(
                        probes.take(query_idx[pair_idx]), cell, self.parcel_rows
                    ).to_batches()

    def answer_visitors(self, probes: pa.Table, points: pa.Table) -> Iterator[pa.Table]:
        """Yield the nearest points within each probe's radius, keyed by the probe's source block."""
        for subset_probes, probe_idx, neighbours in self._nearest(
            probes, probes["radius"].to_numpy(), points
        ):
            results = pa.table(
                {"place": subset_probes["place"].take(probe_idx), "found": neighbours}
            )
            yield parcels.pack_blocks(
                results, subset_probes["origin"].to_numpy()[probe_idx]
            )

    def merge(self, query_block: pa.Table, result_blocks: pa.Table) -> pa.Table:
        """Merge probe results into a query block, keeping the ``k`` nearest distinct neighbours per query."""
        queries = parcels.unwrap(query_block)
        existing = queries["neighbours"].combine_chunks()
        query_idx, candidates = (
            existing.value_parent_indices().to_numpy(),
            existing.flatten(),
        )
        for batch in parcels.rebatch_tables(
            map(parcels.unpacked, result_blocks["content"])
        ):
            query_idx, candidates = np.append(
                query_idx, batch["place"]
            ), pa.concat_arrays([candidates, *batch["found"].chunks])
            distances, ids = (
                candidates.field(name).to_numpy(zero_copy_only=False)
                for name in ("distance", "id")
            )
            order = np.lexsort((ids, distances, query_idx))
            order = order[
                np.append(
                    True,
                    (np.diff(query_idx[order]) != 0)
                    | (ids[order[1:]] != ids[order[:-1]]),
                )
            ]
            order = order[positions_in_runs(query_idx[order]) < self.k]
            query_idx, candidates = query_idx[order], candidates.take(order)
        merged = queries.drop_columns("neighbours").append_column(
            "neighbours", to_lists(candidates, query_idx, len(queries))
        )
        return self._sorted_out(merged, self._is_within_budget(queries))

    def _nearest(
        self, probes: pa.Table, radii: np.ndarray, points: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, pa.StructArray]]:
        """For each subset, yield its probes, the probe index of each neighbour, and the flattened neighbours."""
        points = _drop_excess_duplicates(points, self.k).sort_by("id")
        features = to_matrix(points["features"])
        subset_masks = points["subsets"].to_numpy()
        for subset, positions in grouped_positions(probes["subset"].to_numpy()).items():
            subset_probes, member_idx = probes.take(positions), np.flatnonzero(
                subset_masks >> subset & 1
            )
            query_idx, point_idx, distances = member_idx, member_idx, np.zeros(0)
            if len(member_idx):
                queries = to_matrix(subset_probes["features"])
                radius_scales = np.full(len(subset_probes), self.reach)
                query_idx, point_idx, distances = nearest_in_cell(
                    queries,
                    radii[positions],
                    radius_scales,
                    features[member_idx],
                    self.k,
                )
            point_columns = (
                points[name].combine_chunks().take(member_idx[point_idx])
                for name in self.fields[1:]
            )
            yield subset_probes, query_idx, pa.StructArray.from_arrays(
                [pa.array(distances), *point_columns], self.fields
            )

    def _radii(self, queries: pa.Table) -> np.ndarray:
        neighbours = queries["neighbours"].combine_chunks()
        lengths = neighbours.value_lengths().to_numpy()
        radii = np.full(len(queries), np.inf)
        is_full = lengths == self.k
        radii[is_full] = (
            neighbours.flatten()
            .field("distance")
            .to_numpy()[lengths.cumsum()[is_full] - 1]
        )
        return radii

    def _routes(
        self, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run ``Cells.near`` over the queries in batches of bounded size."""
        cells = Cells(**self.cells.value)
        points = to_matrix(queries["features"])
        roots = queries["space"].to_numpy()
        radii = scale_radius(self._radii(queries), self.reach)
        batch_size = max(_PAIRS_PER_BATCH // self.budget, 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        ):
            query_idx, cell_ids, is_complete = cells.near(
                points[batch], radii[batch], roots[batch], self.budget
            )
            yield query_idx + batch.start, cell_ids, is_complete

    def _is_within_budget(self, queries: pa.Table) -> np.ndarray:
        return np.concatenate(
            [is_complete for _, _, is_complete in self._routes(queries)]
        )

    def _sorted_out(self, queries: pa.Table, is_settled: np.ndarray) -> pa.Table:
        """Pack settled queries in the output schema, and pending queries unchanged, into separate blocks."""
        settled = queries.drop_columns("features")
        if self.only:
            neighbours = queries["neighbours"].combine_chunks()
            projected = pa.ListArray.from_arrays(
                neighbours.offsets, neighbours.values.field(self.only)
            )
            settled = settled.drop_columns("neighbours").append_column(
                "neighbours", projected
            )
        settled = settled.select(self.output.names).filter(is_settled).cast(self.output)
        pending_blocks = parcels.pack_blocks(
            queries.filter(~is_settled), 0, self.parcel_rows
        )
        return parcels.concat_blocks(
            [parcels.pack_blocks(settled, _SETTLED), pending_blocks]
        )
