"""Tree node histograms: built per block, summed across the cluster, and searched for the best splits.

``candidates`` has one row per node listing its candidate features, with -1 in unused slots. A histogram is a pair of
arrays: the non-empty *cells* in ascending order, and four sums per cell. A cell index encodes a slot in ``candidates``,
a node and a bin. The sums are the row counts of class 0 and class 1, followed by the two class weights for a forest,
or the gradient and Hessian for boosting.

Histograms are *packed* for transfer between tasks: a bitmap of the cells, downcast counts, and the other two sums.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_CELL_BYTES = 24

Histogram = tuple[np.ndarray, np.ndarray]
Packed = tuple[np.ndarray, np.ndarray, np.ndarray]
Compressed = tuple[int, bytes]

_BINS = 256
_POSITION_BITS = 28
_CELLS_PER_BATCH = 8192
_DOMINANT_BIN_FRACTION = 0.6
_MIN_HESSIAN = 1e-3
_EPSILON = 1e-300


class Splits(NamedTuple):
    """The best split of each node and the four sums on either side. The gain is -inf if there is no valid split.

    ``useless`` is the candidate matrix masked to the features that have no valid split.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray
    useless: np.ndarray


def features_per_split(strategy: str, n_features: int) -> int:
    """Return the number of candidate features per node for the strategy "sqrt", "log2" or "all"."""
    return max(
        {
            "sqrt": math.isqrt(n_features),
            "log2": n_features.bit_length() - 1,
            "all": n_features,
        }[strategy],
        1,
    )


def quantize(values: np.ndarray, bits: int = 30) -> np.ndarray:
    """Round to multiples of ``2 ** -bits``, so that sums up to ``2 ** (53 - bits)`` are exact in any order."""
    return np.rint(values * 2.0**bits) * 2.0**-bits


def build_bagged_histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    row_stats: np.ndarray,
) -> Iterator[Histogram]:
    """Yield a forest's histogram in chunks. Each of ``rows`` has a node, and a count and a weight in ``row_stats``.

    A node's unused slots in ``candidates`` must come last.
    """
    flat_bins, labels = bins.ravel(), labels.take(rows)
    for slot, features in enumerate(candidates.T):
        if features.min() < 0 and not (is_active := (features >= 0).take(nodes)).all():
            active = np.flatnonzero(is_active)
            rows, nodes, labels, row_stats = (
                values.take(active, axis=-1)
                for values in (rows, nodes, labels, row_stats)
            )
        if not len(rows):
            return
        min_node = nodes.min()
        n_cells = (nodes.max() + 1 - min_node) * _BINS
        keys = (nodes - min_node) * _BINS
        keys += flat_bins.take(
            (features.astype(np.intp) * bins.shape[1]).take(nodes) + rows
        )
        cells, keys = (
            (np.arange(n_cells), keys)
            if n_cells <= 2 * len(keys)
            else _unique_with_inverse(keys)
        )
        keys += labels * np.intp(len(cells))
        sums = np.stack(
            [np.bincount(keys, values, 2 * len(cells)) for values in row_stats]
        ).reshape(4, -1)
        occupied = np.flatnonzero(sums[0] + sums[1] > 0)
        yield cells.take(occupied) + (
            slot * len(candidates) + min_node
        ) * _BINS, sums.take(occupied, axis=1)


def describe_bins(bins: np.ndarray) -> list[tuple[int, int | None]]:
    """Return the number of bins and the dominant bin, if any, for each feature of a block."""
    bin_counts = map(np.bincount, bins)
    return [
        (
            len(counts),
            (
                int(counts.argmax())
                if counts.max() > _DOMINANT_BIN_FRACTION * bins.shape[1]
                else None
            ),
        )
        for counts in bin_counts
    ]


def build_node_histograms(
    bins: np.ndarray,
    shapes: Sequence[tuple[int, int | None]],
    nodes: np.ndarray,
    candidates: np.ndarray,
    sums: np.ndarray,
) -> Iterator[Histogram]:
    """Yield a block's histogram in chunks. Each row has a node in ``nodes`` (-1 for none) and four ``sums``.

    ``shapes`` comes from ``describe_bins``. A feature's slot in ``candidates`` must equal its feature index.
    """
    cells, sums = dense_to_sparse(
        build_dense_histogram(bins, shapes, nodes, candidates, sums), candidates
    )
    if len(cells):
        yield cells, sums


def build_dense_histogram(
    bins: np.ndarray,
    shapes: Sequence[tuple[int, int | None]],
    nodes: np.ndarray,
    candidates: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Build a block's histogram as a dense array indexed by (feature, node, bin, sum), which is additive across blocks.

    Takes the same arguments as ``build_node_histograms`` and covers every feature that is a candidate at any node.
    Rows in a dominant bin are skipped, since its sums are the node totals minus the other bins.
    """
    features = np.flatnonzero(candidates.max(axis=0) >= 0)
    row_stats = np.ascontiguousarray(sums.T, np.float64)
    if nodes.min(initial=0) < 0:
        rows = np.flatnonzero(nodes >= 0)
        bins = bins.take(rows, axis=1)
        nodes = nodes.take(rows)
        row_stats = row_stats.take(rows, axis=0)
    # View pairs of sums as complex numbers to accumulate both in one pass over the rows.
    pairs = row_stats.view(np.complex128)
    dense = np.zeros((len(features), len(candidates), _BINS, 2), np.complex128)
    node_offsets, node_totals = nodes * _BINS, None
    for feature, feature_hist in zip(features, dense):
        values, (n_bins, dominant_bin) = bins[feature], shapes[feature]
        if skip_dominant := dominant_bin is not None and node_totals is not None:
            other_rows = np.flatnonzero(values != dominant_bin)
            keys = node_offsets.take(other_rows) + values.take(other_rows)
            stats = pairs.take(other_rows, axis=0)
        else:
            keys, stats = node_offsets + values, pairs
        for total, increments in zip(feature_hist.reshape(-1, 2).T, stats.T):
            np.add.at(total, keys, increments)
        if skip_dominant:
            feature_hist[:, dominant_bin] = node_totals - feature_hist[:, :n_bins].sum(
                axis=1
            )
        elif node_totals is None:
            node_totals = feature_hist[:, :n_bins].sum(axis=1)
    return dense.view(np.float64)


def dense_to_sparse(dense: np.ndarray, candidates: np.ndarray) -> Histogram:
    """Convert a dense histogram to its non-empty cells and their sums."""
    features = np.flatnonzero(candidates.max(axis=0) >= 0)
    cells_per_feature = len(candidates) * _BINS
    occupied = np.flatnonzero(
        (dense[..., 0] + dense[..., 1] > 0) & (candidates.T[features, :, None] >= 0)
    )
    feature_offsets = (features - np.arange(len(features))) * cells_per_feature
    sums = np.ascontiguousarray(dense.reshape(-1, 4).take(occupied, axis=0).T)
    return occupied + feature_offsets.take(occupied // cells_per_feature), sums


def derive_sibling_histograms(
    computed: Histogram,
    n_nodes: int,
    parents: Histogram,
    n_parents: int,
    siblings: np.ndarray,
) -> Histogram:
    """Extend ``computed`` with each larger child's histogram, derived by subtracting the smaller child from the parent.

    ``siblings`` holds the node indices of the parents, the smaller children and the larger children.
    """
    parent_ids, smaller_ids, larger_ids = siblings

    def remap_to_larger_child(
        histogram: Histogram, n_source_nodes: int, nodes: np.ndarray
    ) -> Histogram:
        (cells, sums), target = histogram, np.full(n_source_nodes, -1)
        target[nodes] = larger_ids
        slot, node = np.divmod(cells // _BINS, n_source_nodes)
        selected = np.flatnonzero(target.take(node) >= 0)
        return ((slot * n_nodes + target.take(node)) * _BINS + cells % _BINS).take(
            selected
        ), sums.take(selected, axis=1)

    cells, sums = remap_to_larger_child(parents, n_parents, parent_ids)
    smaller_cells, smaller_sums = remap_to_larger_child(computed, n_nodes, smaller_ids)
    position = np.empty(cells.max() + 1, np.intp)
    position[cells] = np.arange(len(cells))
    for parent_stat, child_stat in zip(sums, smaller_sums):
        parent_stat[position[smaller_cells]] -= child_stat
    cells, sums = np.concatenate([computed[0], cells]), np.hstack([computed[1], sums])
    occupied = np.flatnonzero(sums[0] + sums[1] > 0)
    occupied = occupied.take(np.argsort(cells.take(occupied), kind="stable"))
    return cells.take(occupied), sums.take(occupied, axis=1)


def filter_nodes(histogram: Histogram, node_mask: np.ndarray) -> Histogram:
    """Keep only the cells of the nodes selected by ``node_mask``."""
    cells, sums = histogram
    selected = np.flatnonzero(node_mask.take(cells // _BINS % len(node_mask)))
    return cells.take(selected), sums.take(selected, axis=1)


def concat_histograms(chunks: Iterable[Histogram]) -> Histogram:
    """Concatenate histogram chunks that cover disjoint cell ranges."""
    cells, sums = zip(
        (np.zeros(0, np.intp), np.zeros((4, 0))),
        *sorted(chunks, key=lambda chunk: chunk[0][0]),
    )
    return np.concatenate(cells), np.concatenate(sums, axis=1)


def pack_histogram(histogram: Histogram, candidates: np.ndarray) -> Packed:
    """Pack a histogram for transfer between tasks."""
    cells, sums = histogram
    is_occupied = np.zeros(candidates.size * _BINS, bool)
    is_occupied[cells] = True
    return np.packbits(is_occupied), _downcast_counts(sums[:2]), sums[2:]


def unpack_histogram(histogram: Packed) -> Histogram:
    """Restore a histogram from the output of ``pack_histogram``."""
    bitmap, counts, stats = histogram
    return np.unpackbits(bitmap).view(bool).nonzero()[0], np.concatenate(
        [counts, stats], dtype=np.float64
    )


def compress_histogram(histogram: Histogram) -> Compressed:
    """Losslessly compress a histogram to about half its packed size. Byte shuffling improves the compression ratio."""
    cells, sums = histogram
    byte_planes = (
        np.vstack([np.diff(cells, prepend=0), sums])
        .ravel()
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return byte_planes.size, pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_histogram(histogram: Compressed) -> Histogram:
    """Restore a histogram from the output of ``compress_histogram``."""
    n_bytes, payload = histogram
    byte_planes = np.frombuffer(
        pa.decompress(payload, n_bytes, "zstd"), np.uint8
    ).reshape(8, -1)
    values = np.ascontiguousarray(byte_planes.T).view(np.float64).reshape(5, -1)
    return values[0].cumsum().astype(np.intp), values[1:]


def add(parts: Sequence[Packed]) -> Packed:
    """Sum packed histograms of the same nodes."""
    if len(parts) == 1:
        return parts[0]
    union = np.bitwise_or.reduce([bitmap for bitmap, _, _ in parts])
    cells = np.unpackbits(union).view(bool).nonzero()[0]
    counts = np.zeros((2, len(cells)), np.uint64)
    stats = np.zeros((2, len(cells)))
    for bitmap, part_counts, part_stats in parts:
        positions = np.unpackbits(bitmap).view(bool).take(cells).nonzero()[0]
        for total, values in zip((*counts, *stats), (*part_counts, *part_stats)):
            np.add.at(total, positions, values.astype(total.dtype))
    return union, _downcast_counts(counts), stats


def best_splits(
    histogram: Histogram, candidates: np.ndarray, criterion: str, min_leaf_rows: int
) -> Splits:
    """Find each node's highest-gain split that leaves at least ``min_leaf_rows`` rows on both sides."""
    cells, sums = histogram
    gain = np.full(candidates.size, -np.inf)
    cut = np.zeros(candidates.size, np.uint8)
    child_sums = np.zeros((2, 4, candidates.size))
    bounds = np.searchsorted(cells, cells[::_CELLS_PER_BATCH] // _BINS * _BINS)
    for start, stop in pairwise([*bounds, len(cells)]):
        indices, *best = _best_splits_per_feature(
            cells[start:stop], sums[:, start:stop], criterion, min_leaf_rows
        )
        (
            gain[indices],
            cut[indices],
            child_sums[0][:, indices],
            child_sums[1][:, indices],
        ) = best
    gain_by_node = gain.reshape(candidates.T.shape).T
    nodes = np.arange(len(candidates))
    best_slot = gain_by_node.argmax(axis=1)
    selected = best_slot * len(candidates) + nodes
    unsplittable = np.where(np.isfinite(gain_by_node), -1, candidates)
    return Splits(
        candidates[nodes, best_slot],
        cut[selected],
        gain[selected],
        *child_sums[:, :, selected],
        unsplittable,
    )


def _best_splits_per_feature(
    cells: np.ndarray, sums: np.ndarray, criterion: str, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the flat index of each (slot, node) in ``cells`` and its best split's gain, bin, left and right sums."""
    starts, lengths = _find_runs(cells // _BINS)
    ends = starts + lengths - 1
    left = sums.cumsum(axis=1)
    right = left[:, ends].repeat(lengths, axis=1) - left
    left -= (left[:, starts] - sums[:, starts]).repeat(lengths, axis=1)
    is_valid = np.minimum(left[0] + left[1], right[0] + right[1]) >= min_leaf_rows
    if criterion == "newton":
        is_valid &= np.minimum(left[3], right[3]) >= _MIN_HESSIAN
    scores = np.where(
        is_valid, _leaf_score(left, criterion) + _leaf_score(right, criterion), -np.inf
    )
    best_scores = np.maximum.reduceat(scores, starts)
    best_indices = (scores == best_scores.repeat(lengths)).nonzero()[0]
    best_indices = best_indices[np.searchsorted(best_indices, starts)]
    # Empty bins at the split point are divided evenly between the two children.
    cut = (
        (cells[best_indices] + cells[np.minimum(best_indices + 1, ends)] - 1)
        // 2
        % _BINS
    )
    return (
        cells[starts] // _BINS,
        best_scores - _leaf_score(left[:, ends], criterion),
        cut,
        left[:, best_indices],
        right[:, best_indices],
    )


def _leaf_score(sums: np.ndarray, criterion: str) -> np.ndarray:
    """Score a set of rows as a leaf. A split's gain is the sum of the child scores minus the parent score."""
    negatives, positives, stat_a, stat_b = sums
    if criterion == "squared_error":
        return stat_a**2 / np.maximum(negatives + positives, 1)
    if criterion == "newton":
        return stat_a**2 / np.maximum(stat_b, _MIN_HESSIAN)
    if criterion == "gini":
        return (stat_a**2 + stat_b**2) / np.maximum(
            np.abs(stat_a) + np.abs(stat_b), _EPSILON
        )
    stat_a = np.maximum(stat_a, _EPSILON)
    stat_b = np.maximum(stat_b, _EPSILON)
    return (
        stat_a * np.log(stat_a)
        + stat_b * np.log(stat_b)
        - (stat_a + stat_b) * np.log(stat_a + stat_b)
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    bounds = np.concatenate([[True], keys[1:] != keys[:-1], [True]]).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique(keys, return_inverse=True)``, but twice as fast by sorting key and position as one integer."""
    sorted_pairs = np.sort(keys << _POSITION_BITS | np.arange(len(keys)))
    keys = sorted_pairs >> _POSITION_BITS
    positions = sorted_pairs & (1 << _POSITION_BITS) - 1
    starts, lengths = _find_runs(keys)
    inverse = np.empty(len(keys), np.intp)
    inverse[positions] = np.arange(len(starts)).repeat(lengths)
    return keys[starts], inverse
