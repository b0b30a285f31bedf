"""Codebooks and query-time cell traversal for an inverted multi-index."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12
_ROWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per vector half. A cell pairs one centroid from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means on each half of the sample vectors, which must be in random order."""
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_k_means(half, n_centroids) for half in halves))

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each vector."""
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.second) + second.argmin(1)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each vector half to its codebook's centroids."""
        first, second = np.split(vectors, [self.first.shape[1]], axis=1)
        return squared_distances(first, self.first), squared_distances(
            second, self.second
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, a pair is never closer than its predecessor along
        either axis. The heap therefore needs only one pair per first-half centroid reached so far.
        """
        halves = (distances[0].tolist() for distances in self.distances(query[None]))
        first, second = (sorted(zip(half, range(len(half)))) for half in halves)
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i][1] * len(second) + second[j][1]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subject to rounding error."""
    return (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:n_centroids].copy()
    chunks = np.array_split(points, len(points) // _ROWS_PER_CHUNK + 1)
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
        )
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(cluster_sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
