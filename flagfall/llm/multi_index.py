"""Codebooks and cell assignment for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and a cell is a pair of centroids. Two
codebooks of K centroids partition the space into K * K cells using 2 * K distance computations.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 2048
_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit k-means on each vector half of a non-empty sample, ignoring duplicate subvectors."""
        return cls(
            *(_k_means(half, n_centroids) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest(first, self.first) * len(self.second) + _nearest(
            second, self.second
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids by ascending squared distance from the query.

        A cell's squared distance is the sum over both halves. With both codebooks sorted by
        distance, the next pair is always adjacent to one already yielded, so a heap of at most K
        pairs avoids sorting all K * K cells.
        """
        (rows, row_distances), (columns, column_distances) = (
            _rank_centroids(subvector, centroids)
            for subvector, centroids in zip(
                np.array_split(query, 2), (self.first, self.second)
            )
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )
            if j + 1 < len(columns):
                heapq.heappush(
                    heap, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute each vector's Euclidean distance to the query from exact element-wise differences."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _rank_centroids(
    subvector: np.ndarray, centroids: np.ndarray
) -> tuple[list[int], list[float]]:
    squared_distances = euclidean_distances(centroids, subvector) ** 2
    order = np.argsort(squared_distances, kind="stable")
    return order.tolist(), squared_distances[order].tolist()


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
