"""Partition a feature space into axis-aligned cells with a k-d tree and find the cells near a point.

The neighbour join uses cells both as shuffle keys and within each task to prune distant rows.
"""

from dataclasses import dataclass

import numpy as np

from haysift.operators.arrays import grouped_positions, positions_in_runs

_TILE_ROWS = 512
_QUERIES_PER_BATCH = 16_384
_PAIRS_PER_BATCH = 1 << 17
_SPLIT_SAMPLE_ROWS = 256

# Treat distances that differ only in their low-order bits as ties, so rounding error does not affect the ranking.
_TIE_BITS = 12
_DISTANCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaves are cells.

    Node ``i`` routes a point to ``left[i]`` if its coordinate on ``axis[i]`` is at most ``cut[i]``, otherwise to
    ``left[i] + 1``. The node's bounds on that axis are ``low[i]`` and ``high[i]``. Leaves have axis -1.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, axis: np.ndarray, threshold: np.ndarray, left: np.ndarray) -> "Cells":
        """Build a tree from its splits, deriving each node's bounds from its ancestors."""
        internal_nodes = np.flatnonzero(axis >= 0)
        parent = np.full(len(axis), -1)
        parent[left[internal_nodes]] = parent[left[internal_nodes] + 1] = internal_nodes
        low = np.full(len(axis), -np.inf)
        high = np.full(len(axis), np.inf)
        node = child = internal_nodes
        while (has_parent := parent[child] >= 0).any():
            node, child = node[has_parent], child[has_parent]
            ancestor = parent[child]
            same_axis = axis[ancestor] == axis[node]
            is_left = left[ancestor] == child
            high[node] = np.minimum(
                high[node], np.where(same_axis & is_left, threshold[ancestor], np.inf)
            )
            low[node] = np.maximum(
                low[node], np.where(same_axis & ~is_left, threshold[ancestor], -np.inf)
            )
            child = ancestor
        return cls(axis, threshold, left, low, high)

    @classmethod
    def uncut(cls, n_roots: int) -> "Cells":
        """Create ``n_roots`` independent spaces, each consisting of a single cell."""
        return cls.of(
            np.full(n_roots, -1), np.zeros(n_roots), np.zeros(n_roots, np.int64)
        )

    @classmethod
    def around(cls, points: np.ndarray, max_rows: float, min_rows: int) -> "Cells":
        """Build a tree by splitting cells with more than ``max_rows`` points, keeping at least ``min_rows`` in each."""
        points_by_node, nodes = [points], []
        for node, node_points in enumerate(points_by_node):
            axis, threshold = (
                _choose_split(node_points, min_rows)
                if len(node_points) > max_rows
                else (-1, 0.0)
            )
            nodes.append((axis, threshold, len(points_by_node)))
            points_by_node[node] = None
            if axis >= 0:
                is_right = node_points[:, axis] > threshold
                points_by_node += [node_points[~is_right], node_points[is_right]]
        return cls.of(*map(np.array, zip(*nodes)))

    def refined(self, subtrees: dict[int, "Cells"]) -> "Cells":
        """Return a tree with the given cells replaced by ``subtrees``. New nodes are appended in the order given."""
        axis = [self.axis.copy()]
        threshold = [self.cut.copy()]
        left = [self.left.copy()]
        offset = len(self.axis) - 1
        for cell, subtree in subtrees.items():
            for parts, values in (
                (axis, subtree.axis),
                (threshold, subtree.cut),
                (left, subtree.left + offset),
            ):
                parts[0][cell] = values[0]
                parts.append(values[1:])
            offset += len(subtree.axis) - 1
        return self.of(*map(np.concatenate, (axis, threshold, left)))

    def home(self, points: np.ndarray, roots: np.ndarray | int = 0) -> np.ndarray:
        """Return the index of the cell containing each point."""
        current_nodes = np.zeros(len(points), np.int64) + roots
        active_idx = np.flatnonzero(self.axis[current_nodes] >= 0)
        while active_idx.size:
            node = current_nodes[active_idx]
            current_nodes[active_idx] = self.left[node] + (
                points[active_idx, self.axis[node]] > self.cut[node]
            )
            active_idx = active_idx[self.axis[current_nodes[active_idx]] >= 0]
        return current_nodes

    def near(
        self,
        points: np.ndarray,
        radius: np.ndarray,
        roots: np.ndarray | int = 0,
        max_cells: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the cells within ``radius`` of each point, excluding the cell that contains it.

        Returns paired point and cell indices, sorted by point, and a per-point completeness flag. If ``max_cells`` is
        set, each point is limited to roughly that many nearest cells, and its flag is false if any were dropped.
        """
        max_sq_dist = radius**2 * (1 + _DISTANCE_TOLERANCE)
        is_complete = np.ones(len(points), bool)
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64) + roots
        sq_dist = np.zeros(len(points))
        while (is_internal := self.axis[node] >= 0).any():
            active_idx = point_idx[is_internal]
            parent = node[is_internal]
            near_sq_dist = sq_dist[is_internal]
            coord = points[active_idx, self.axis[parent]]
            is_right = coord > self.cut[parent]
            axis_dist = np.maximum(
                np.maximum(self.low[parent] - coord, coord - self.high[parent]), 0
            )
            far_sq_dist = near_sq_dist - axis_dist**2 + (coord - self.cut[parent]) ** 2
            crosses_split = ~(far_sq_dist > max_sq_dist[active_idx])
            point_idx = np.concatenate(
                [point_idx[~is_internal], active_idx, active_idx[crosses_split]]
            )
            node = np.concatenate(
                [
                    node[~is_internal],
                    self.left[parent] + is_right,
                    (self.left[parent] + ~is_right)[crosses_split],
                ]
            )
            sq_dist = np.concatenate(
                [sq_dist[~is_internal], near_sq_dist, far_sq_dist[crosses_split]]
            )
            if max_cells and np.bincount(point_idx).max() > max_cells:
                order = np.lexsort((sq_dist, point_idx))
                keep_mask = positions_in_runs(point_idx[order]) < max_cells
                is_complete[point_idx[order[~keep_mask]]] = False
                point_idx = point_idx[order[keep_mask]]
                node = node[order[keep_mask]]
                sq_dist = sq_dist[order[keep_mask]]
        other_cell_idx = np.flatnonzero(node != self.home(points, roots)[point_idx])
        other_cell_idx = other_cell_idx[
            np.argsort(point_idx[other_cell_idx], kind="stable")
        ]
        return point_idx[other_cell_idx], node[other_cell_idx], is_complete


def nearest_in_cell(
    queries: np.ndarray,
    radius: np.ndarray,
    radius_scale: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its ``radius``.

    Returns (query index, point index, distance) arrays sorted by query, then distance, with ties broken by point index.
    Tiles beyond ``radius_scale`` times the current distance bound are pruned; a scale of 1 gives an exact search.
    """
    # Most indicator features are constant within a cell, so exclude those axes when splitting it into tiles.
    varying_axes = np.flatnonzero((points != points[0]).any(axis=0))
    projected_points = points.take(varying_axes, axis=1)
    projected_queries = queries.take(varying_axes, axis=1)
    cells = (
        Cells.around(projected_points, max(_TILE_ROWS, 4 * k), k)
        if len(varying_axes)
        else Cells.uncut(1)
    )
    tiles = grouped_positions(cells.home(projected_points))
    query_tiles = cells.home(projected_queries)
    results = []
    for batch in np.array_split(
        np.argsort(query_tiles), -(-len(queries) // _QUERIES_PER_BATCH)
    ):
        search = _TileSearch(queries[batch], radius[batch], points, k)
        for tile_id, tile_query_idx in grouped_positions(query_tiles[batch]).items():
            search.scan(tile_query_idx, tiles[tile_id])
        query_idx, tile_ids, _ = cells.near(
            projected_queries[batch],
            scale_radius(np.sqrt(search.limit), radius_scale[batch]),
        )
        for tile_id, pair_idx in grouped_positions(tile_ids).items():
            search.scan(query_idx[pair_idx], tiles[tile_id])
        query_idx, point_idx, distances = search.result()
        results.append((batch[query_idx], point_idx, distances))
    query_idx, point_idx, distances = map(np.concatenate, zip(*results))
    order = np.argsort(query_idx, kind="stable")
    return query_idx[order], point_idx[order], distances[order]


def find_nearest_in_tiles(
    queries: np.ndarray,
    query_idx: np.ndarray,
    tile_ids: np.ndarray,
    points: np.ndarray,
    tiles: dict[int, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points in its assigned ``tiles``, in the output format of ``nearest_in_cell``.

    The pairs of ``query_idx`` and ``tile_ids`` must be sorted by query, with each query's most promising tile first.
    """
    search = _TileSearch(queries, np.full(len(queries), np.inf), points, k)
    is_first = positions_in_runs(query_idx) == 0
    for pass_query_idx, pass_tile_ids in (
        (query_idx[is_first], tile_ids[is_first]),
        (query_idx[~is_first], tile_ids[~is_first]),
    ):
        for tile_id, pair_idx in grouped_positions(pass_tile_ids).items():
            if tile_id in tiles:
                search.scan(pass_query_idx[pair_idx], tiles[tile_id])
    return (
        search.result()
        if search.candidates
        else (query_idx[:0], query_idx[:0], np.zeros(0))
    )


def scale_radius(radius: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Multiply each radius by its scale. A zero scale gives zero even for an infinite radius."""
    return np.where(scale > 0, radius, 0) * scale


class _TileSearch:
    """Prunes candidates with matrix products, allowing for rounding error, then computes exact distances for the rest.

    ``limit`` is the squared distance within which each query is known to have ``k`` points.
    """

    def __init__(
        self, queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
    ):
        self.queries = queries
        self.points = points
        self.k = k
        self.limit = radius**2 * (1 + _DISTANCE_TOLERANCE)
        self.candidates = []

    def scan(self, query_idx: np.ndarray, tile: np.ndarray) -> None:
        """Collect candidate points from the tile that may be within the limit of each query in ``query_idx``."""
        origin = self.points[tile[0]]
        points = self.points[tile] - origin
        queries = self.queries[query_idx] - origin
        point_norms = np.einsum("ij,ij->i", points, points)
        query_norms = np.einsum("ij,ij->i", queries, queries)
        error_bounds = _DISTANCE_TOLERANCE * (query_norms + point_norms.max())
        # The product of these two matrices gives a lower bound on each squared distance.
        left = np.column_stack(
            [queries, np.ones(len(query_idx)), query_norms - error_bounds]
        )
        right = np.column_stack([-2 * points, point_norms, np.ones(len(tile))]).T
        batch_size = max(_PAIRS_PER_BATCH // len(tile), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            self._screen(
                query_idx[batch], tile, left[batch] @ right, error_bounds[batch]
            )

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest candidates as (query index, point index, distance), sorted by query, then distance."""
        query_idx, point_idx, lower_bounds = map(np.concatenate, zip(*self.candidates))
        candidate_idx = np.flatnonzero(lower_bounds <= self.limit[query_idx])
        candidate_idx = candidate_idx[
            np.argsort(
                query_idx[candidate_idx] * len(self.points) + point_idx[candidate_idx]
            )
        ]
        query_idx, point_idx = query_idx[candidate_idx], point_idx[candidate_idx]
        distances = np.empty(len(query_idx))
        batch_size = max(_PAIRS_PER_BATCH // self.points.shape[1], 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            difference = self.queries.take(query_idx[batch], axis=0) - self.points.take(
                point_idx[batch], axis=0
            )
            distances[batch] = np.sqrt(np.einsum("ij,ij->i", difference, difference))
        distances = (
            (distances.view(np.int64) + (1 << _TIE_BITS - 1)) >> _TIE_BITS << _TIE_BITS
        ).view(np.float64)
        # Complex numbers sort by their real part first, and a stable sort is faster on partially sorted input.
        order = np.argsort(query_idx + 1j * distances, kind="stable")[
            positions_in_runs(query_idx) < self.k
        ]
        return query_idx[order], point_idx[order], distances[order]

    def _screen(
        self,
        query_idx: np.ndarray,
        tile: np.ndarray,
        lower_bounds: np.ndarray,
        error_bounds: np.ndarray,
    ) -> None:
        is_candidate = lower_bounds <= self.limit[query_idx, None]
        if np.count_nonzero(is_candidate) > self.k * len(query_idx):
            upper_bounds = (
                np.partition(lower_bounds, self.k - 1, axis=1)[:, self.k - 1]
                + 2 * error_bounds
            )
            self.limit[query_idx] = np.minimum(self.limit[query_idx], upper_bounds)
            is_candidate = lower_bounds <= self.limit[query_idx, None]
        candidate_idx = np.flatnonzero(is_candidate)
        row, column = np.divmod(candidate_idx, len(tile))
        self.candidates.append(
            (query_idx[row], tile[column], lower_bounds.take(candidate_idx))
        )


def _choose_split(points: np.ndarray, min_rows: int) -> tuple[int, float]:
    """Choose the best split from a sample, falling back to all points if the sample has no valid split."""
    stride = max(len(points) // max(_SPLIT_SAMPLE_ROWS, 4 * min_rows), 1)
    axis, threshold = _find_best_split(points[::stride], min_rows)
    return (
        (axis, threshold)
        if axis >= 0 or stride == 1
        else _find_best_split(points, min_rows)
    )


def _find_best_split(points: np.ndarray, min_rows: int) -> tuple[int, float]:
    """Evaluate splits just below and above each axis's median and return the one with the greatest separation."""
    columns = np.ascontiguousarray(points.T)
    n_rows = len(points)
    median = np.partition(columns, n_rows // 2, axis=1)[:, n_rows // 2, None]
    centred = columns - columns.mean(axis=1, keepdims=True)
    right_masks = np.stack([columns > median, columns >= median])
    n_right = right_masks.sum(axis=2)
    separation = np.einsum("sij,ij->si", right_masks, centred) ** 2 / np.maximum(
        n_right * (n_rows - n_right), 1
    )
    separation[np.minimum(n_right, n_rows - n_right) < min_rows] = -1
    mask_idx, axis = np.unravel_index(separation.argmax(), separation.shape)
    if separation[mask_idx, axis] < 0:
        return -1, 0.0
    left_max = columns[axis, ~right_masks[mask_idx, axis]].max()
    right_min = columns[axis, right_masks[mask_idx, axis]].min()
    midpoint = left_max / 2 + right_min / 2
    return int(axis), float(midpoint if left_max <= midpoint < right_min else left_max)
