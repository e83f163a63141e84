import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haysift.operators import cells, neighbours
from haysift.operators.approximate import find_approximate_neighbours
from haysift.operators.cells import Cells, nearest_in_cell
from haysift.operators.neighbours import (
    NeighbourIndex,
    find_nearest_neighbours,
    nearest_others,
)
from haysift.plans.similarity import approx_card_neighbours
from tests.disk import measure_bytes_written
from tests.helpers import (
    assert_same_rows,
    card_examples,
    brute_force_neighbours,
    standardise,
)

POINTS_SCHEMA = "space int, id bigint, features array<double>"


def make_edge_case_points(seed, n_rows):
    """Generate points with heavily tied, long-tailed and rare indicator features; about a third of the rows are identical."""
    rng = np.random.default_rng(seed)
    discrete = rng.integers(0, 6, n_rows) / 3
    long_tailed = rng.lognormal(0, 2, n_rows).round(1)
    points = np.column_stack([discrete, long_tailed, 30 * (rng.random(n_rows) < 0.01)])
    points[rng.random(n_rows) < 1 / 3] = (1, 1, 0)
    return points


def as_rows(points, space=0):
    return [(space, point_id, point.tolist()) for point_id, point in enumerate(points)]


@settings(max_examples=25, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 2500),
    st.integers(1, 9),
    st.sampled_from([0.0, 2.0**20]),
)
def test_nearest_in_cell_matches_brute_force(seed, n_points, k, offset):
    points, queries = (
        (make_edge_case_points(*args) * 30).round() + offset
        for args in ((seed, n_points), (seed + 1, 40))
    )

    query_ids, point_ids, distances = nearest_in_cell(
        queries, np.full(40, np.inf), np.ones(40), points, k
    )

    for query_id, query in enumerate(queries):
        expected_distances, expected_ids = zip(
            *brute_force_neighbours(query, points, np.arange(n_points), k)
        )
        assert point_ids[query_ids == query_id].tolist() == list(expected_ids)
        assert distances[query_ids == query_id] == pytest.approx(expected_distances)


def test_radius_search_covers_every_cell_with_points_in_range():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    coarse = Cells.around(points, 800, 5)
    cell_ids = coarse.home(points)
    cells = coarse.refined(
        {
            cell: Cells.around(points[cell_ids == cell], 40, 5)
            for cell in np.unique(cell_ids)
        }
    )
    cell_ids = cells.home(points)

    query_ids, cell, is_complete = cells.near(points[:200], np.full(200, 0.7))

    assert (
        is_complete.all()
        and np.bincount(cell_ids).max() <= 40
        and len(query_ids) < 200 * len(set(cell_ids)) / 3
    )
    for query_id in range(200):
        within_radius = np.linalg.norm(points - points[query_id], axis=1) <= 0.7
        assert set(cell_ids[within_radius]) <= {
            cell_ids[query_id],
            *cell[query_ids == query_id],
        }


def test_knn_join_is_exact_with_many_cells_and_skewed_data(table):
    spaces = {0: make_edge_case_points(1, 15_000), 2: make_edge_case_points(2, 3)}
    queries = np.vstack(
        [make_edge_case_points(3, 400), [(50, -50, 15), (1, 1e5, 0), (1, 1, -1e3)]]
    )
    points_df = table(
        [row for space, points in spaces.items() for row in as_rows(points, space)],
        POINTS_SCHEMA,
    )
    index = NeighbourIndex(
        points_df.selectExpr("*", "-id AS note"), 4, cell_rows=30, queries_per_task=60
    )

    result = index.search(
        table(
            [row for space in range(4) for row in as_rows(queries, space)],
            POINTS_SCHEMA,
        )
    )

    expected = [
        (
            space,
            query_id,
            [
                (distance, id, -id)
                for distance, id in brute_force_neighbours(
                    query, points, np.arange(len(points)), 4
                )
            ],
        )
        for space, points in spaces.items()
        for query_id, query in enumerate(queries)
    ]
    assert_same_rows(result.collect(), expected)


def test_query_matches_only_points_in_its_subset(table):
    points = make_edge_case_points(6, 3000)
    queries = make_edge_case_points(7, 150)
    ids = np.arange(len(points))
    subset_masks = [ids >= 0, ids % 2 == 1, ids % 500 == 499, ids < 0]
    bitmask_expr = "1 + 2 * (id % 2) + 4 * int(id % 500 = 499) AS subsets"
    index = NeighbourIndex(
        table(as_rows(points), POINTS_SCHEMA).selectExpr("*", bitmask_expr),
        4,
        cell_rows=30,
    )

    result = index.search(
        table(as_rows(queries), POINTS_SCHEMA).selectExpr(
            "*", "explode(sequence(0, 3)) AS subset"
        )
    )

    expected = [
        (0, query_id, subset, brute_force_neighbours(query, points[mask], ids[mask], 4))
        for subset, mask in enumerate(subset_masks)
        for query_id, query in enumerate(queries)
    ]
    assert_same_rows(result.collect(), expected)


def test_neighbours_exclude_self_but_include_duplicates(table):
    points = make_edge_case_points(4, 300)
    ids = np.arange(len(points))

    result = nearest_others(table(as_rows(points), POINTS_SCHEMA), 3)

    assert_same_rows(
        result.collect(),
        [
            (
                0,
                n,
                brute_force_neighbours(points[n], points[ids != n], ids[ids != n], 3),
            )
            for n in ids
        ],
    )


def test_knn_join_is_empty_without_reference_points(table):
    assert find_nearest_neighbours(
        table([(0, 1, [1.0])], POINTS_SCHEMA), table([], POINTS_SCHEMA), 5
    ).isEmpty()


def clustered_points(n_rows):
    rng = np.random.default_rng(5)
    return rng.normal(size=(8, 30))[rng.integers(8, size=n_rows)] + rng.standard_t(
        4, size=(n_rows, 30)
    )


def test_approximate_join_meets_recall_target_across_cells_with_skew(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "_UNCUT_ROWS", 100)
    monkeypatch.setattr(neighbours, "_CELL_ROWS", (1000, 1000))
    points = clustered_points(9000)
    points[6000:] = points[0]
    points_df = table(
        [*as_rows(points), *as_rows(points[:3], 1), *as_rows(points[:1], 3)],
        POINTS_SCHEMA,
    )

    rows_by_key = {
        row[:2]: row
        for row in find_approximate_neighbours(
            points_df.selectExpr("*", "-id AS note"), 5, 0.97
        ).collect()
    }

    radii = np.array(
        [
            brute_force_neighbours(points[id], points, np.arange(9000), 6)[-1][0]
            for id in range(1, 600)
        ]
    )
    ratios = (
        np.array(
            [
                [neighbour.distance for neighbour in rows_by_key[0, id].neighbours]
                for id in range(1, 600)
            ]
        )
        / radii[:, None]
    )
    assert 0.95 <= (ratios <= 1 + 1e-9).mean() < 1 and ratios.max() <= 1.5
    assert [
        len(rows_by_key[key].neighbours) for key in [(0, 8999), (1, 0), (3, 0)]
    ] == [5, 2, 0] and len(rows_by_key) == 9004
    for (_, id), row in rows_by_key.items():
        assert (
            len({id, *(neighbour.id for neighbour in row.neighbours)})
            == len(row.neighbours) + 1
        )
        assert row.neighbours == sorted(row.neighbours) and all(
            neighbour.note == -neighbour.id for neighbour in row.neighbours
        )
    assert {neighbour.distance for neighbour in rows_by_key[0, 8999].neighbours} == {0}


def test_scanned_pairs_scale_linearly_with_zero_search_radius_factor(monkeypatch):
    pair_counts = []
    original_scan = cells._TileSearch.scan

    def counting_scan(search, queries, tile):
        pair_counts[-1] += len(queries) * len(tile)
        original_scan(search, queries, tile)

    monkeypatch.setattr(cells._TileSearch, "scan", counting_scan)
    for points in map(clustered_points, (5000, 20_000)):
        pair_counts.append(0)
        nearest_in_cell(
            points, np.full(len(points), np.inf), np.zeros(len(points)), points, 16
        )

    assert pair_counts[1] < 4.5 * pair_counts[0] <= 4.5 * 5000 * 512


def test_approximate_join_is_empty_for_empty_input(table):
    assert find_approximate_neighbours(table([], POINTS_SCHEMA), 5).isEmpty()


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_each_card_txn_gets_five_near_neighbours_with_exact_distances(
    spark, request, folder
):
    ids, features, _ = card_examples(request.getfixturevalue(folder))
    points = standardise(features)
    points_by_id = dict(zip(ids, points))
    radii = {
        id: brute_force_neighbours(point, points, ids, 6)[-1][0]
        for id, point in zip(ids, points)
    }

    pairs = approx_card_neighbours(spark, request.getfixturevalue(folder)).collect()

    assert sorted(row[:2] for row in pairs) == [
        (id, rank) for id in ids for rank in range(1, 6)
    ]
    for row in pairs:
        assert row.distance == pytest.approx(
            np.linalg.norm(points_by_id[row.txn_id] - points_by_id[row.neighbour_id])
        )
    ratios = np.array([row.distance / radii[row.txn_id] for row in pairs])
    assert (ratios <= 1 + 1e-9).mean() >= 0.88 and (ratios <= 1.5).mean() >= 0.99


def test_approximate_join_has_bounded_write_amplification(spark, table):
    points = clustered_points(6000)
    points_df = table(as_rows(points), POINTS_SCHEMA)

    n_bytes, result = measure_bytes_written(
        spark, lambda: find_approximate_neighbours(points_df, 5).collect()
    )

    assert n_bytes < 8 * points.nbytes and [len(row.neighbours) for row in result] == [
        5
    ] * len(points)


def test_approximate_join_is_independent_of_shard_count(table, monkeypatch):
    points_df = table(as_rows(clustered_points(4000)), POINTS_SCHEMA)
    single_shard_result = find_approximate_neighbours(points_df, 5).collect()
    monkeypatch.setattr("haysift.operators.approximate.SHARD_VALUES", 40_000)

    assert_same_rows(
        find_approximate_neighbours(points_df, 5).collect(), single_shard_result
    )


def test_exact_join_writes_less_than_dense_size_for_one_hot_features(spark, table):
    rng = np.random.default_rng(8)
    points = np.column_stack(
        [rng.lognormal(size=20_000), 5 * np.eye(24)[rng.integers(24, size=20_000)]]
    )
    queries_df, points_df = (
        table(as_rows(vectors), POINTS_SCHEMA) for vectors in (points[:100], points)
    )

    n_bytes, result = measure_bytes_written(
        spark,
        lambda: NeighbourIndex(points_df, 5, cell_rows=500)
        .search(queries_df)
        .collect(),
    )

    assert n_bytes < points.nbytes / 8
    assert_same_rows(
        result,
        [
            (0, i, brute_force_neighbours(points[i], points, np.arange(len(points)), 5))
            for i in range(100)
        ],
    )


def test_search_can_project_single_neighbour_field(table):
    points = make_edge_case_points(9, 3000)
    queries = make_edge_case_points(10, 200)
    index = NeighbourIndex(
        table(as_rows(points), POINTS_SCHEMA).selectExpr("*", "int(id % 7) AS label"),
        6,
        cell_rows=30,
    )

    result = index.search(table(as_rows(queries), POINTS_SCHEMA), only="label")

    expected_labels = (
        [
            id % 7
            for _, id in brute_force_neighbours(
                query, points, np.arange(len(points)), 6
            )
        ]
        for query in queries
    )
    assert_same_rows(
        result.collect(),
        [(0, query_id, labels) for query_id, labels in enumerate(expected_labels)],
    )
