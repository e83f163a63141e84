"""Partition a feature space into inverted lists with k-means and find the centroids nearest to a point."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from haysift.operators.cells import Cells

_KMEANS_ITERATIONS = 8
_PAIRS_PER_BATCH = 1 << 18
_LISTS_PER_BATCH = 8


class Lists(NamedTuple):
    """The centroid, estimated row count and shard id of each inverted list. Shard ids ascend from 0."""

    centres: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray

    @classmethod
    def around(
        cls,
        sample: np.ndarray,
        n_rows: int,
        n_lists: int,
        min_rows: int,
        rows_per_shard: int,
    ) -> "Lists":
        """Fit up to ``n_lists`` inverted lists for ``n_rows`` rows by running k-means on a shuffled ``sample``.

        Each list contains at least ``min_rows`` sampled rows.
        """
        centroids = sample[:n_lists]
        for _ in range(_KMEANS_ITERATIONS):
            _, labels, counts = np.unique(
                find_nearest_centroids(sample, centroids)[:, 0],
                return_inverse=True,
                return_counts=True,
            )
            centroids = np.column_stack(
                [np.bincount(labels, values) / counts for values in sample.T]
            )
        counts = np.bincount(
            find_nearest_centroids(sample, centroids)[:, 0], minlength=len(centroids)
        )
        centroids = centroids[counts >= min(min_rows, counts.max())]
        centroids = centroids[
            np.argsort(
                Cells.around(centroids, _LISTS_PER_BATCH, 1).home(centroids),
                kind="stable",
            )
        ]
        sizes = (
            np.bincount(
                find_nearest_centroids(sample, centroids)[:, 0],
                minlength=len(centroids),
            )
            * n_rows
            / len(sample)
        )
        return cls(
            centroids,
            sizes,
            (
                (sizes.cumsum() - sizes) / n_rows * math.ceil(n_rows / rows_per_shard)
            ).astype(np.intp),
        )

    def visitors(self, n_search_lists: int) -> np.ndarray:
        """Estimate the number of queries per shard when each row searches its ``n_search_lists`` nearest lists."""
        query_counts = np.zeros(self.shards[-1] + 1)
        for size, nearest_lists in zip(
            self.sizes,
            find_nearest_centroids(self.centres, self.centres, n_search_lists),
        ):
            query_counts[np.unique(self.shards[nearest_lists])] += size
        return query_counts


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n_nearest: int = 1
) -> np.ndarray:
    """Return the indices of up to ``n_nearest`` centroids for each point, nearest first."""
    results = []
    for distances in _iter_distance_batches(points, centroids):
        if n_nearest == 1:
            nearest = distances.argmin(axis=1, keepdims=True)
        else:
            nearest = distances.argpartition(
                min(n_nearest, len(centroids)) - 1, axis=1
            )[:, :n_nearest]
            nearest = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        results.append(nearest.astype(np.min_scalar_type(len(centroids))))
    return np.concatenate(results)


def _iter_distance_batches(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the squared distances from each batch of points to all centroids, offset by a per-point constant."""
    origin = np.median(centroids, axis=0)
    centroid_terms = np.vstack(
        [-2 * (centroids - origin).T, ((centroids - origin) ** 2).sum(axis=1)]
    )
    batch_size = max(_PAIRS_PER_BATCH // len(centroids), 1)
    for batch in (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ):
        yield np.column_stack([batch - origin, np.ones(len(batch))]) @ centroid_terms
