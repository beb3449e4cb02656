"""The inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook. A cell is a pair of codewords, so ``k`` codewords per half
give a grid of ``k * k`` cells, and a vector's distance to a cell is the sum of two table lookups.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fxtally.llm.batches import explode_indices

_LLOYD_ITERATIONS = 12
_DISTANCE_BATCH_SIZE = 1 << 21


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in float64, leaving zero rows unchanged. Rows are scaled first to avoid overflow."""
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = vectors.astype(np.float64) / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def resize_and_normalise(dim: int, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Zero-pad or truncate each vector to ``dim`` dimensions, then L2-normalise it."""
    row, column = explode_indices(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dim))
    in_bounds = column < dim
    matrix[row[in_bounds], column[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return normalise_rows(matrix)


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, codebook_size: int, rng: np.random.Generator
    ) -> Self:
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_k_means(half, codebook_size, rng) for half in halves))

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the IDs of the ``n_probes`` nearest cells for each vector, nearest first."""
        return np.vstack(
            [
                self._traverse(chunk, n_probes)
                for chunk in split_into_chunks(vectors, len(self.first))
            ]
        )

    def cells_until(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to reach each of ``cells`` from ``vector``, including ties."""
        row_dists, col_dists = (half[0] for half in self._distances(vector[None]))
        thresholds = (
            row_dists[cells // len(col_dists)]
            + col_dists[cells % len(col_dists)]
            + 1e-12
        )
        return np.searchsorted(
            np.sort(col_dists), thresholds[:, None] - row_dists, "right"
        ).sum(axis=1)

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over all inputs.

        With both codebooks sorted by distance, each grid row is visited from left to right, so the
        next cell is always the nearest of the rows' first unvisited cells.
        """
        distances = self._distances(vectors)
        rows, columns = (
            np.argsort(half, axis=1, kind="stable")[:, :n_probes] for half in distances
        )
        row_dists = np.take_along_axis(distances[0], rows, axis=1)
        col_dists = np.take_along_axis(distances[1], columns, axis=1)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        vector_idx = np.arange(len(vectors))
        n_visited = np.zeros(row_dists.shape, int)
        frontier = row_dists + col_dists[:, :1]
        cells = np.empty((len(vectors), n_probes), np.int32)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                rows[vector_idx, row] * len(self.second)
                + columns[vector_idx, n_visited[vector_idx, row]]
            )
            n_visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row]
                + col_dists[vector_idx, n_visited[vector_idx, row]]
            )
        return cells

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.split(vectors, [self.first.shape[1]], axis=1)
        return _distances(left, self.first), _distances(right, self.second)


def split_into_chunks(rows: np.ndarray, n_targets: int) -> list[np.ndarray]:
    """Split ``rows`` to limit the memory used by each chunk's distance matrix to ``n_targets`` points."""
    return np.array_split(rows, len(rows) * n_targets // _DISTANCE_BATCH_SIZE + 1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(chunk, centroids).argmin(axis=1)
                for chunk in split_into_chunks(points, n_clusters)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
