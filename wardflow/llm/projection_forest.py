"""A forest of random-projection trees over one shard of vectors, searched through a shared priority queue."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np

# Queue entries popped per query per step, batched so that each step is a few large array operations.
POPS_PER_STEP = 32


@dataclass(frozen=True)
class ProjectionForest:
    """Balanced trees in heap order: the root is node 1, and node ``n`` has the children ``2n`` and ``2n + 1``.

    ``planes[tree, node]`` is a unit normal and ``cuts[tree, node]`` is the split threshold, the median projection
    onto it. ``leaves[tree, leaf]`` holds point indices, a few of which are duplicated to pad leaves to equal size.
    """

    planes: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, leaf_size: int, random: np.random.Generator
    ) -> ProjectionForest:
        depth = max(0, ceil(log2(len(points) / leaf_size)))
        num_leaves = 2**depth
        points_per_leaf = ceil(len(points) / 2**depth)
        planes = np.zeros((trees, num_leaves, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, num_leaves), np.float32)
        leaves = np.empty((trees, num_leaves, points_per_leaf), np.int32)
        for tree in range(trees):
            point_ids = np.resize(
                random.permutation(len(points)), num_leaves * points_per_leaf
            )
            for num_nodes in (2**level for level in range(depth)):
                point_ids = point_ids.reshape(num_nodes, -1)
                normals = _sample_split_directions(points, point_ids, random)
                projections = np.einsum("nmd,nd->nm", points[point_ids], normals)
                order = np.argsort(projections, axis=1)
                median_idx = order[:, point_ids.shape[1] // 2 - 1 :][:, :2]
                planes[tree, num_nodes : 2 * num_nodes] = normals
                thresholds[tree, num_nodes : 2 * num_nodes] = np.take_along_axis(
                    projections, median_idx, 1
                ).mean(axis=1)
                point_ids = np.take_along_axis(point_ids, order, 1)
            leaves[tree] = point_ids.reshape(num_leaves, points_per_leaf)
        return cls(planes, thresholds, leaves)

    @property
    def leaf_count(self) -> int:
        return self.cuts.size

    def candidates(
        self, queries: np.ndarray, budget: int, pops_per_step: int = POPS_PER_STEP
    ) -> np.ndarray:
        """Return the point indices in each query's ``budget`` best leaves across all trees, including duplicates.

        Each query has one priority queue for the whole forest, initialized with every root. A branch's cost is
        the sum of squared distances to the hyperplanes separating it from the query. The lowest-cost branches
        are followed down to a leaf, and each sibling skipped along the way is pushed onto the queue.
        """
        trees, num_leaves = self.cuts.shape
        budget = min(budget, self.leaf_count)
        branches = np.tile(2 * num_leaves * np.arange(trees) + 1, (len(queries), 1))
        costs = np.zeros(branches.shape, np.float32)
        results = []
        while budget > 0:
            best_idx = np.argsort(costs, axis=1)[:, :budget]
            branches = np.take_along_axis(branches, best_idx, 1)
            costs = np.take_along_axis(costs, best_idx, 1)
            num_pops = min(pops_per_step, int(np.isfinite(costs).sum(axis=1).min()))
            point_ids, siblings, sibling_costs = self._descend(
                queries, branches[:, :num_pops], costs[:, :num_pops]
            )
            results.append(point_ids.reshape(len(queries), -1))
            branches = np.hstack([branches[:, num_pops:], *siblings])
            costs = np.hstack([costs[:, num_pops:], *sibling_costs])
            budget -= num_pops
        return np.hstack(results)

    def _descend(
        self, queries: np.ndarray, branches: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        num_leaves = self.cuts.shape[1]
        tree, node = np.divmod(branches, 2 * num_leaves)
        siblings, sibling_costs = [], []
        while (is_internal := node < num_leaves).any():
            idx = tree[is_internal], node[is_internal]
            margin = np.full(node.shape, np.inf, np.float32)
            margin[is_internal] = (
                np.einsum(
                    "nd,nd->n", self.planes[idx], queries[np.nonzero(is_internal)[0]]
                )
                - self.cuts[idx]
            )
            node = np.where(is_internal, 2 * node + (margin > 0), node)
            siblings.append(2 * num_leaves * tree + (node ^ 1))
            sibling_costs.append(costs + margin**2)
        return self.leaves[tree, node - num_leaves], siblings, sibling_costs


def _sample_split_directions(
    points: np.ndarray, point_ids: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Return a unit normal per node: a random combination of a few of its points, favouring high-variance directions."""
    samples = points[
        np.take_along_axis(
            point_ids, random.integers(point_ids.shape[1], size=(len(point_ids), 8)), 1
        )
    ]
    weights = random.standard_normal(samples.shape[:2], np.float32)
    normals = np.einsum(
        "nmd,nm->nd", samples - samples.mean(axis=1, keepdims=True), weights
    )
    normals += 1e-6 * random.standard_normal(normals.shape, np.float32)
    return normals / np.linalg.norm(normals, axis=1, keepdims=True)
