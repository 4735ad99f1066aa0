"""Routing layer of the index: a single random-projection tree whose leaves partition the vector space into cells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np

from wardflow.llm.projection_forest import ProjectionForest

ROUTING_PROBES = 256
# Approximate minimum number of sample vectors per cell. Raised if needed so that it exceeds the search's k.
SAMPLES_PER_CELL = 16
# Number of (query, cell) pairs routed per batch.
ROUTING_BATCH_SIZE = 1 << 14


def to_query_points(queries: np.ndarray) -> np.ndarray:
    """Normalize queries to unit length and append a zero coordinate to match the augmented indexed vectors."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    ).astype(np.float32)


def to_indexed_points(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors onto the unit sphere with an extra coordinate, so the nearest neighbour maximizes inner product."""
    norms = np.minimum(np.hypot.reduce(np.abs(vectors), axis=1) / radius, 1)
    points = to_query_points(vectors) * norms[:, None]
    points[:, -1] = np.sqrt(1 - norms**2)
    return points.astype(np.float32)


def compute_max_norm(vectors: np.ndarray) -> float:
    return min(
        float(np.hypot.reduce(np.abs(vectors), axis=1).max()), np.finfo(float).max
    )


@dataclass(frozen=True)
class Router:
    """Assigns each vector to one cell and routes each query to the first ``budget`` cells in priority queue order.

    ``probes`` are sample vectors used as calibration queries, and ``recall`` is the recall they reached on the sample.
    """

    planes: np.ndarray
    cuts: np.ndarray
    radius: float
    probes: np.ndarray
    budget: int = 1
    recall: float = 1.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_cells: int,
        k: int,
        target_recall: float,
        rng: np.random.Generator,
    ) -> Router:
        """Build a tree with about ``num_cells`` cells and tune the budget to reach ``target_recall`` on the sample.

        The estimate is conservative: neighbours are closer together in the full table, so they are easier to find.
        """
        sample = np.unique(sample, axis=0)
        radius = compute_max_norm(sample)
        probe_ids = rng.permutation(len(sample))[:ROUTING_PROBES]
        leaf_size = max(ceil(len(sample) / num_cells), SAMPLES_PER_CELL, 2 * (k + 1))
        tree = ProjectionForest.grow(
            to_indexed_points(sample, radius), 1, leaf_size, rng
        )
        router = cls(tree.planes, tree.cuts, radius, sample[probe_ids])
        cell_ids = router.homes(sample)
        neighbours = (
            np.argsort(-(sample @ sample[probe_id]))[: k + 1] for probe_id in probe_ids
        )
        expected_cells = [
            cell_ids[ids[ids != probe_id][:k]]
            for probe_id, ids in zip(probe_ids, neighbours)
        ]
        while True:
            routed_cells = np.vstack(
                [cells for _, cells in router.visits(router.probes)]
            )
            hits = np.concatenate(list(map(np.isin, expected_cells, routed_cells)))
            router = replace(router, recall=float(hits.mean()) if len(hits) else 1.0)
            if router.recall >= target_recall:
                return router
            router = replace(
                router, budget=min(ceil(1.2 * router.budget), tree.leaf_count)
            )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id assigned to each vector."""
        return self._tree().candidates(to_indexed_points(vectors, self.radius), 1)[:, 0]

    def visits(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route queries in batches, yielding their row indices and the cell ids to search for each query."""
        budget, tree = int(self.budget), self._tree()
        for rows in np.array_split(
            np.arange(len(queries)),
            ceil(len(queries) / (ROUTING_BATCH_SIZE // budget + 1)),
        ):
            yield rows, tree.candidates(
                to_query_points(queries[rows]), budget, pops_per_step=budget // 16 + 1
            )

    def _tree(self) -> ProjectionForest:
        return ProjectionForest(
            self.planes, self.cuts, np.arange(self.cuts.size).reshape(1, -1, 1)
        )
