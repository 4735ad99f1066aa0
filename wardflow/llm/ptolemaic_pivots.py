"""Exact nearest-centroid search for integer vectors, using lower bounds to prune distance computations.

For any points x and c and pivots p and q, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

(Hetland, "Ptolemaic Indexing", 2009). The pivots are fixed, so a vector's distances to them are computed
once and reused to bound its distance to the centroids in every iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

# A bound accumulates about ten rounding errors of 2^-53 each. Lowering it by this fraction safely covers them.
ROUNDING_TOLERANCE = 2.0**-46


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, the squared distance to it, and the number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each vector to a single target, or to the target in the same row."""
    differences = vectors - targets
    return np.einsum("ij,ij->i", differences, differences)


@dataclass(frozen=True)
class PivotIndex:
    """A set of distinct pivots, each pair of which provides a lower bound on distances."""

    points: np.ndarray

    @classmethod
    def spread_over(cls, candidates: np.ndarray, num_pivots: int) -> PivotIndex:
        """Select up to ``num_pivots`` of the candidates by farthest-first traversal."""
        pivot_ids = []
        min_distances = np.full(len(candidates), np.iinfo(np.int64).max)
        while len(pivot_ids) < num_pivots and min_distances.any():
            pivot_ids.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances, squared_distances(candidates, candidates[pivot_ids[-1]])
            )
        return cls(candidates[pivot_ids])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance matrix with one row per vector and one column per pivot."""
        squared = [squared_distances(vectors, pivot) for pivot in self.points]
        return np.sqrt(
            np.array(squared, np.float64).reshape(len(self.points), len(vectors))
        ).T

    def lower_bounds(
        self, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return an integer lower bound on the squared distance between each vector and each centroid."""
        centroid_to_pivot = self.distances(centroids)
        pivot_to_pivot = self.distances(self.points)
        bounds = np.zeros((len(pivot_distances), len(centroids)))
        for p, q in combinations(range(len(self.points)), 2):
            xp_cq = np.outer(pivot_distances[:, p], centroid_to_pivot[:, q])
            xq_cp = np.outer(pivot_distances[:, q], centroid_to_pivot[:, p])
            np.maximum(
                bounds,
                (np.abs(xp_cq - xq_cp) - ROUNDING_TOLERANCE * (xp_cq + xq_cp))
                / pivot_to_pivot[p, q],
                out=bounds,
            )
        return np.floor(bounds**2 * (1 - ROUNDING_TOLERANCE)).astype(np.int64)

    def nearest(
        self, vectors: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find the nearest centroid for each vector, breaking ties by the lowest centroid index.

        Starts from the centroid with the lowest bound and prunes those whose bound exceeds the best distance so far.
        """
        bounds = self.lower_bounds(pivot_distances, centroids)
        initial_cluster = bounds.argmin(axis=1)
        cluster = initial_cluster.astype(np.int32)
        best_dist = squared_distances(vectors, centroids[initial_cluster])
        num_computed = np.ones(len(vectors), np.int32)
        for cluster_id, centroid in enumerate(centroids):
            rows = np.flatnonzero(
                (bounds[:, cluster_id] <= best_dist) & (initial_cluster != cluster_id)
            )
            dist = squared_distances(vectors[rows], centroid)
            is_better = (dist < best_dist[rows]) | (
                (dist == best_dist[rows]) & (cluster_id < cluster[rows])
            )
            cluster[rows[is_better]], best_dist[rows[is_better]] = (
                cluster_id,
                dist[is_better],
            )
            num_computed[rows] += 1
        return NearestCentroids(cluster, best_dist, num_computed)
