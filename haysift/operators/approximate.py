"""High-dimensional approximate nearest-neighbour self-join using an inverted file index (Sivic and Zisserman, 2003).

Each row is assigned to the inverted list of its nearest centroid and compared only with rows in its nearest few lists.
Only the centroids are fitted on a bounded sample. The number of lists to search for the target recall is estimated from
probe rows with known exact neighbours, so one round is usually enough. Lists are grouped into shards of bounded size,
and each query is shuffled to a shard once, regardless of how many lists it searches there.

See ``neighbours`` for the input schema.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from haysift.cluster import core_count, materialize, run_concurrently, create_literal_df
from haysift.errors import NotConvergedError
from haysift.functions.draws import DEFAULT_SEED, RandomColumns
from haysift.operators import parcels
from haysift.operators.arrays import (
    first_occurrences_mask,
    from_matrix,
    grouped_positions,
    to_lists,
    to_matrix,
)
from haysift.operators.cells import nearest_in_cell, find_nearest_in_tiles
from haysift.operators.centres import Lists, find_nearest_centroids
from haysift.operators.neighbours import count_rows_by_space

N_PROBES = 500

# Maximum number of lists (per space, across all spaces), and rows sampled per list to fit the centroids.
MAX_LISTS = (16_384, 131_072)
SAMPLES_PER_LIST = 32

# Per-task budget of feature values (rows x features), applied separately to a shard's indexed rows and its queries.
SHARD_VALUES = 16_000_000

_MIN_ROWS_PER_LIST = 256
_MIN_LISTS_SEARCHED = 8
_MIN_QUERIES_PER_BATCH = 8192
_LIST_SEARCHES_PER_BATCH = 4_000_000
_ROW_KEY_COLUMNS = ["space", "id"]
_NEIGHBOURS_SCHEMA = (
    "space int, id bigint, neighbours array<struct<distance: double, id: bigint>>"
)


def find_approximate_neighbours(
    df: DataFrame,
    k: int,
    target_recall: float = 0.9,
    seed: int = DEFAULT_SEED,
    max_rounds: int = 20,
) -> DataFrame:
    """Find ``k`` approximate neighbours of each row, excluding itself, in the output format of ``nearest_others``.

    Distances are exact. Recall is the fraction of neighbours no farther than the true ``k``-th nearest, measured on
    ``N_PROBES`` random rows. The number of lists searched doubles each round until ``target_recall`` is reached.
    Raises ``NotConvergedError`` if it is not reached within ``max_rounds``.
    """
    spark, df = df.sparkSession, materialize(df)
    points = df.selectExpr(
        "int(space) AS space",
        "bigint(id) AS id",
        "cast(features AS array<double>) AS features",
    )
    row_counts = count_rows_by_space(points)
    ground_truth, lists_by_space = run_concurrently(
        spark,
        lambda: _find_ground_truth_pairs(points, k, seed),
        lambda: _build_inverted_lists(points, row_counts, k, seed),
    )
    radii = (
        ground_truth.groupBy(*_ROW_KEY_COLUMNS)
        .agg(expr("max(distance) AS radius"))
        .where("radius > 0")
    )
    n_search_lists = _estimate_lists_for_recall(
        ground_truth.join(radii, _ROW_KEY_COLUMNS).where("other != id").toArrow(),
        lists_by_space,
        target_recall,
    )
    n_rounds = 1
    while (
        recall := _recall(
            graph := materialize(
                _search(points, lists_by_space, n_search_lists, k + 1)
            ),
            radii,
            k,
        )
    ) < target_recall:
        if n_rounds >= max_rounds:
            raise NotConvergedError(
                f"the recall is only {recall:.3f} after {max_rounds} rounds"
            )
        n_search_lists = 2 * n_search_lists
        n_rounds = n_rounds + 1
    return _join_extra_columns(
        graph.selectExpr(*_ROW_KEY_COLUMNS, f"{_exclude_self_sql(k)} AS neighbours"), df
    )


def _group_by_space(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    return (
        (space, table.take(indices))
        for space, indices in grouped_positions(table["space"].to_numpy()).items()
    )


def _drop_excess_duplicates(points: pa.Table, max_copies: int) -> pa.Table:
    keep_mask = first_occurrences_mask(
        to_matrix(points["features"]), points["id"].to_numpy(), max_copies
    )
    return points if keep_mask.all() else points.filter(keep_mask)


def _build_inverted_lists(
    points: DataFrame, row_counts: Mapping[int, int], k: int, seed: int
) -> dict[int, Lists]:
    """Build the inverted lists for each space, sized so that every row has ``k`` candidate neighbours in its list."""
    max_lists = min(MAX_LISTS[0], MAX_LISTS[1] // max(len(row_counts), 1))
    min_list_rows = max(_MIN_ROWS_PER_LIST, 8 * k)
    n_lists = {
        space: max(min(n_rows // min_list_rows, 3 * math.isqrt(n_rows), max_lists), 1)
        for space, n_rows in row_counts.items()
    }
    sample_fractions = [
        (space, max(SAMPLES_PER_LIST, 4 * k) * n_lists[space] / n_rows)
        for space, n_rows in row_counts.items()
    ]

    def fit_centroids(sample: pa.Table) -> pa.Table:
        space = sample["space"][0].as_py()
        features = to_matrix(sample.sort_by("ticket")["features"])
        lists = Lists.around(
            features,
            row_counts[space],
            n_lists[space],
            k + 1,
            max(SHARD_VALUES // features.shape[1], 1),
        )
        columns = {
            "centre": from_matrix(lists.centres),
            "size": lists.sizes,
            "shard": lists.shards,
        }
        return pa.table(
            {
                "space": sample["space"][: len(lists.sizes)],
                "list_no": np.arange(len(lists.sizes)),
                **columns,
            }
        )

    centroids = (
        points.join(
            broadcast(
                create_literal_df(
                    points.sparkSession, sample_fractions, "space int, share double"
                )
            ),
            "space",
        )
        .withColumn("ticket", RandomColumns(_ROW_KEY_COLUMNS, seed).uniform("centres"))
        .where("ticket < share")
        .groupBy("space")
        .applyInArrow(
            fit_centroids,
            "space int, list_no bigint, centre array<double>, size double, shard bigint",
        )
    )
    return {
        space: Lists(
            to_matrix(group["centre"]),
            group["size"].to_numpy(),
            group["shard"].to_numpy(),
        )
        for space, group in _group_by_space(centroids.toArrow().sort_by("list_no"))
    }


def _find_ground_truth_pairs(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Pair each probe row with its exact ``k + 1`` nearest neighbours, searching ``points`` without shuffling it."""
    probes = materialize(
        points.orderBy(RandomColumns(_ROW_KEY_COLUMNS, seed).bits("probe")).limit(
            N_PROBES
        )
    )
    probes_by_space = dict(_group_by_space(probes.toArrow()))

    def search_batch(batch: pa.Table) -> Iterator[pa.Table]:
        for space, candidates in _group_by_space(batch):
            if space in probes_by_space:
                queries, candidates = probes_by_space[space], _drop_excess_duplicates(
                    candidates, k + 1
                ).sort_by("id")
                query_features = to_matrix(queries["features"])
                candidate_features = to_matrix(candidates["features"])
                ones = np.ones(len(queries))
                query_idx, point_idx, distances = nearest_in_cell(
                    query_features, ones * np.inf, ones, candidate_features, k + 1
                )
                neighbour_columns = {
                    "distance": distances,
                    "other": candidates["id"].take(point_idx),
                    "point": from_matrix(candidate_features[point_idx]),
                }
                yield pa.table(
                    {name: queries[name].take(query_idx) for name in _ROW_KEY_COLUMNS}
                    | neighbour_columns
                )

    schema = "space int, id bigint, distance double, other bigint, point array<double>"
    rank = expr("row_number() OVER (PARTITION BY space, id ORDER BY distance, other)")
    pairs = (
        parcels.map_row_batches(points, search_batch, schema)
        .withColumn("place", rank)
        .where(f"place <= {k + 1}")
    )
    return materialize(pairs.join(broadcast(probes), _ROW_KEY_COLUMNS))


def _estimate_lists_for_recall(
    pairs: pa.Table, lists_by_space: Mapping[int, Lists], target_recall: float
) -> int:
    """Estimate how many lists to search to reach ``target_recall``, with a margin of two standard errors."""
    list_ranks = []
    for space, group in _group_by_space(pairs):
        centroids = lists_by_space[space].centres
        ranked_lists = find_nearest_centroids(
            to_matrix(group["features"]), centroids, len(centroids)
        )
        list_ranks.extend(
            (
                ranked_lists
                == find_nearest_centroids(to_matrix(group["point"]), centroids)
            ).argmax(axis=1)
            + 1
        )
    if not list_ranks:
        return _MIN_LISTS_SEARCHED
    quantile = min(
        target_recall
        + 2 * math.sqrt(max(target_recall * (1 - target_recall), 0) / len(list_ranks)),
        1,
    )
    return max(
        int(np.quantile(list_ranks, quantile, method="higher")), _MIN_LISTS_SEARCHED
    )


def _search(
    points: DataFrame,
    lists_by_space: Mapping[int, Lists],
    n_search_lists: int,
    n_neighbours: int,
) -> DataFrame:
    """Find each row's ``n_neighbours`` nearest neighbours within its ``n_search_lists`` nearest lists."""
    if not lists_by_space:
        return create_literal_df(points.sparkSession, [], _NEIGHBOURS_SCHEMA)
    broadcast_lists = points.sparkSession.sparkContext.broadcast(
        {space: tuple(lists) for space, lists in lists_by_space.items()}
    )
    query_counts = [lists.visitors(n_search_lists) for lists in lists_by_space.values()]
    shard_offsets = dict(
        zip(lists_by_space, accumulate(map(len, query_counts), initial=0))
    )
    # Mitigate skew by splitting a hot shard's queries across tasks and replicating its rows to each task.
    query_counts = np.concatenate(query_counts)
    n_features = max(lists.centres.shape[1] for lists in lists_by_space.values())
    queries_per_task = min(
        max(
            query_counts.sum() / core_count(points.sparkSession), _MIN_QUERIES_PER_BATCH
        ),
        SHARD_VALUES / n_features,
    )
    n_tasks = np.maximum(np.rint(query_counts / queries_per_task), 1).astype(np.int64)
    task_offsets = n_tasks.cumsum() - n_tasks

    def route_to_shards(batch: pa.Table) -> Iterator[pa.Table]:
        for space, rows in _group_by_space(batch):
            lists, chunk_size = Lists(*broadcast_lists.value[space]), max(
                _LIST_SEARCHES_PER_BATCH // n_search_lists, 1
            )
            for chunk in (
                rows.slice(start, chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                nearest_lists = find_nearest_centroids(
                    to_matrix(chunk["features"]), lists.centres, n_search_lists
                )
                indexed_rows = _drop_excess_duplicates(
                    chunk.append_column("list_no", [nearest_lists[:, 0]]), n_neighbours
                )
                query_shards = lists.shards[nearest_lists]
                index_shards = lists.shards[indexed_rows["list_no"].to_numpy()]
                for shard, pair_idx in grouped_positions(
                    query_shards.astype(nearest_lists.dtype).ravel()
                ).items():
                    query_idx, inverse_idx = np.unique(
                        pair_idx // nearest_lists.shape[1], return_inverse=True
                    )
                    lists_in_shard = to_lists(
                        nearest_lists.take(pair_idx), inverse_idx, len(query_idx)
                    )
                    queries = chunk.take(query_idx).append_column(
                        "list_nos", lists_in_shard
                    )
                    global_shard = shard_offsets[space] + shard
                    tasks = task_offsets[global_shard] + np.arange(
                        n_tasks[global_shard]
                    )
                    yield _with_query_flag(
                        parcels.pack_blocks(queries, tasks[query_idx % len(tasks)]),
                        is_visit=True,
                    )
                    index_blocks = _with_query_flag(
                        parcels.pack_blocks(
                            indexed_rows.filter(index_shards == shard), 0
                        ),
                        is_visit=False,
                    )
                    yield from (
                        index_blocks.set_column(
                            0, "key", [np.full(len(index_blocks), task)]
                        )
                        for task in tasks
                    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(
            (
                parcels.unpacked(content)
                for batch in batches
                for content in batch["content"]
            ),
            n_neighbours,
        )

    blocks = parcels.map_row_batches(
        points, route_to_shards, f"{parcels.BLOCK_SCHEMA}, is_visit boolean"
    )
    partitioned = blocks.repartitionById(
        int(n_tasks.sum()), col("key").cast("int")
    ).sortWithinPartitions("is_visit")
    top_k_sql = f"slice(sort_array(flatten(collect_list(neighbours))), 1, {n_neighbours}) AS neighbours"
    return (
        partitioned.mapInArrow(search_partition, _NEIGHBOURS_SCHEMA)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(expr(top_k_sql))
    )


def _with_query_flag(blocks: pa.Table, is_visit: bool) -> pa.Table:
    return blocks.append_column("is_visit", [np.full(len(blocks), is_visit)])


def _search_shard(
    blocks: Iterator[pa.Table], n_neighbours: int
) -> Iterator[pa.RecordBatch]:
    """Load a shard's indexed rows, then search them for each query batch. Indexed rows must precede the queries."""
    tiles = {}
    for is_query, tables in groupby(
        blocks, lambda table: "list_nos" in table.column_names
    ):
        if not is_query:
            shard = pa.concat_tables(tables).sort_by("id")
            features, ids = to_matrix(shard["features"]), shard["id"].to_numpy()
            tiles = {
                list_no: indices[
                    first_occurrences_mask(
                        features[indices], ids[indices], n_neighbours
                    )
                ]
                for list_no, indices in grouped_positions(
                    shard["list_no"].to_numpy()
                ).items()
            }
        for queries in parcels.rebatch_tables(tables if tiles else []):
            search_lists = queries["list_nos"].combine_chunks()
            pairs = (
                search_lists.value_parent_indices().to_numpy(),
                search_lists.flatten().to_numpy(),
            )
            query_idx, point_idx, distances = find_nearest_in_tiles(
                to_matrix(queries["features"]), *pairs, features, tiles, n_neighbours
            )
            neighbours = to_lists(
                pa.StructArray.from_arrays(
                    [distances, ids[point_idx]], ["distance", "id"]
                ),
                query_idx,
                len(queries),
            )
            yield from queries.select(_ROW_KEY_COLUMNS).append_column(
                "neighbours", neighbours
            ).to_batches()


def _exclude_self_sql(k: int) -> str:
    return f"slice(filter(neighbours, other -> other.id != id), 1, {k})"


def _recall(graph: DataFrame, radii: DataFrame, k: int) -> float:
    pairs = graph.join(broadcast(radii), _ROW_KEY_COLUMNS).selectExpr(
        "radius", f"explode({_exclude_self_sql(k)}.distance) AS distance"
    )
    return pairs.selectExpr(
        "coalesce(avg(int(distance <= radius * (1 + 1e-9))), 1D)"
    ).first()[0]


def _join_extra_columns(graph: DataFrame, df: DataFrame) -> DataFrame:
    """Join the extra input columns onto each row and its neighbours."""
    if not (
        extra_columns := [
            name for name in df.columns if name not in (*_ROW_KEY_COLUMNS, "features")
        ]
    ):
        return graph
    neighbour_lookup = df.select("space", col("id").alias("_other"), *extra_columns)
    pairs = graph.selectExpr(
        *_ROW_KEY_COLUMNS, "inline(neighbours) AS (distance, _other)"
    ).join(neighbour_lookup, ["space", "_other"])
    neighbours = sort_array(
        collect_list(struct("distance", col("_other").alias("id"), *extra_columns))
    )
    joined = df.join(
        pairs.groupBy(*_ROW_KEY_COLUMNS).agg(neighbours.alias("neighbours")),
        _ROW_KEY_COLUMNS,
        "left",
    )
    return joined.selectExpr(
        *_ROW_KEY_COLUMNS, *extra_columns, "coalesce(neighbours, array()) AS neighbours"
    )
