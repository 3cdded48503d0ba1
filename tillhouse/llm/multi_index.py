"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook, and a cell is a pair of centroids.
Distance is the negative inner product, which equals the sum of the distances for the two halves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS, _ROWS_AT_ONCE = 12, 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means on each half of the vectors in ``sample``, which must not be empty."""
        return cls(
            *(_k_means(half, n_centroids) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell IDs, nearest first, using the multi-sequence algorithm.

        Each codebook is sorted by distance, and a heap holds the next pair for each first-half
        centroid reached so far, so unvisited cells add no cost.
        """
        first_half, second_half = np.array_split(query, 2)
        (rows, row_distances), (columns, column_distances) = (
            _sort_distances(-self.first @ first_half),
            _sort_distances(-self.second @ second_half),
        )
        n_columns = len(columns)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heap[0]
            yield rows[row] * n_columns + columns[column]
            if (next_column := column + 1) < n_columns:
                heapq.heapreplace(
                    heap,
                    (
                        row_distances[row] + column_distances[next_column],
                        row,
                        next_column,
                    ),
                )
            else:
                heapq.heappop(heap)
            if column == 0 and (next_row := row + 1) < len(rows):
                heapq.heappush(
                    heap, (row_distances[next_row] + column_distances[0], next_row, 0)
                )

    def probe(
        self, query: np.ndarray, cell_sizes: list[int], search_budget: int
    ) -> list[int]:
        """Return the nearest non-empty cells, stopping once they hold ``search_budget`` entries."""
        cells = []
        for cell in self.traverse(query):
            if size := cell_sizes[cell]:
                cells.append(cell)
                if (search_budget := search_budget - size) <= 0:
                    break
        return cells


def _sort_distances(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // _ROWS_AT_ONCE + 1)
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :n_centroids
    ]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        centroids = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
