"""Compute bin edges at class-balanced quantiles of all original training rows, using a mergeable sketch.

The sketch buckets a feature's values by their leading bits, keeping as many bits as ``_MAX_BUCKETS`` allows. Merging
only combines whole buckets, so the result does not depend on how the rows are partitioned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from haysift.learning.blocks import Block, Sample
from haysift.learning.training import TrainingData

MAX_BINS = 255

_MAX_BUCKETS = 4096
_BUCKET_BYTES = 32

# The number of ignored trailing bits, then each bucket's minimum, maximum and row count per class.
_Buckets = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class _SketchRequest(NamedTuple):
    sample: Sample
    max_bins: int


def fit_bin_edges(
    data: TrainingData, split_ids: Sequence[int], max_bins: int
) -> dict[int, np.ndarray]:
    """Return the bin edges for each split: one ascending row per scaled feature, padded with infinity."""
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}, not {max_bins}")
    requests = {
        split_id: _SketchRequest(data.sample(split_id, None), max_bins)
        for split_id in split_ids
    }
    sketch_bytes = len(data.encoder.spec.numeric) * _MAX_BUCKETS * _BUCKET_BYTES
    cuts_by_split = data.blocks.total(
        requests,
        _build_sketches,
        _merge_sketches,
        _compute_cut_points,
        max_bytes=lambda request: sketch_bytes,
    )
    edges = {}
    for split_id, numeric_cuts in cuts_by_split.items():
        unscaled = np.full((data.n_features, MAX_BINS - 1), np.inf)
        scaler = data.scalers[split_id]
        unscaled[len(numeric_cuts) :, 0] = 0.5
        for row, cuts in zip(unscaled, numeric_cuts):
            row[: len(cuts)] = cuts
        edges[split_id] = (unscaled - np.array(scaler.centers)[:, None]) / np.array(
            scaler.spreads
        )[:, None]
    return edges


def to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, the number of edges below it. Inputs and output have one row per feature."""
    bins = np.empty(features.shape, np.uint8)
    for feature_bins, values, feature_edges in zip(bins, features, edges):
        feature_bins[:] = (
            values > feature_edges[0]
            if np.isinf(feature_edges[1])
            else feature_edges.searchsorted(values)
        )
    return bins


def _build_sketches(rows: Block, request: _SketchRequest) -> list[_Buckets]:
    counts = np.stack([rows["labels"] == 0, rows["labels"] == 1]).astype(np.int64)
    return [_compact_buckets(0, values, values, counts) for values in rows["numbers"]]


def _merge_sketches(parts: list[list[_Buckets]]) -> list[_Buckets]:
    features = (zip(*sketches) for sketches in zip(*parts))
    return [
        _compact_buckets(max(shifts), *map(np.hstack, columns))
        for shifts, *columns in features
    ]


def _compact_buckets(
    shift: int, mins: np.ndarray, maxs: np.ndarray, counts: np.ndarray
) -> _Buckets:
    order = np.argsort(mins)
    bits = (mins[order] + 0.0).view(np.uint64)
    bit_diffs = bits[1:] ^ bits[:-1]
    if len(bit_diffs) >= _MAX_BUCKETS:
        shift = max(
            shift,
            int(np.partition(bit_diffs, -_MAX_BUCKETS)[-_MAX_BUCKETS]).bit_length(),
        )
    starts = np.flatnonzero(np.append(True, bit_diffs >> np.uint64(shift) > 0))
    merged = np.maximum.reduceat(maxs[order], starts), np.add.reduceat(
        counts[:, order], starts, axis=1
    )
    return shift, mins[order[starts]], *merged


def _compute_cut_points(
    sketches: list[_Buckets], request: _SketchRequest
) -> list[np.ndarray]:
    """Place cut points midway between buckets so that each bin holds an equal class-balanced share of the rows."""
    cuts = []
    quantiles = np.arange(1, request.max_bins) / request.max_bins
    for _, mins, maxs, counts in sketches:
        cut_indices = np.arange(len(mins) - 1)
        if len(mins) > request.max_bins:
            balanced_cdf = (
                counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)
            ).mean(axis=0)
            cut_indices = np.unique(
                balanced_cdf.searchsorted(quantiles).clip(max=cut_indices[-1])
            )
        cuts.append(maxs[cut_indices] / 2 + mins[cut_indices + 1] / 2)
    return cuts
