"""Connected components by iterative graph contraction.

In each iteration, every task finds the local components of its edges and picks the vertex with the
lowest hash as each one's leader. Local components that share a vertex are linked by an edge in the
next, smaller graph, until no edges remain. Rehashing with a new salt eliminates a constant fraction of
the vertices per iteration, even on a long path, so the number of iterations is logarithmic
(see Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
A vertex is shuffled once per task that contains it, regardless of its degree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.sources.folders import ScratchDir, materialize
from wardflow.sources.shipping import ship_library

# Number of Arrow batches merged at a time, which bounds memory usage per task.
BATCHES_PER_MERGE = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``vertex`` in the edge list ``(a, b)`` with a ``component`` ID, one of that component's vertices.

    Vertices must be integers. Vertices with only self-loops are omitted from the result.
    """
    ship_library(edges_df.sparkSession)
    with ScratchDir(edges_df.sparkSession) as scratch:
        levels = [scratch.save(_merge_within_partitions(edges_df, salt=0))]
        while not (
            level_df := scratch.save(
                _merge_within_partitions(_build_leader_edges(levels[-1]), len(levels))
            )
        ).isEmpty():
            levels.append(level_df)

        labels_df = levels.pop().distinct().withColumnRenamed("leader", "component")
        for level_df in reversed(levels):
            leaders_df = level_df.groupBy("vertex").agg(F.min("leader").alias("leader"))
            joined_df = leaders_df.join(
                labels_df.withColumnRenamed("vertex", "leader"), "leader", "left"
            )
            labels_df = joined_df.select(
                "vertex", F.coalesce("component", "leader").alias("component")
            )
        return materialize(labels_df)


def _build_leader_edges(local_components_df: DataFrame) -> DataFrame:
    return local_components_df.selectExpr(
        "leader AS a", "min(leader) OVER (PARTITION BY vertex) AS b"
    )


def _merge_within_partitions(edges_df: DataFrame, salt: int) -> DataFrame:
    hashed_edges_df = edges_df.where("a <> b").selectExpr(
        "CAST(a AS bigint)",
        "CAST(b AS bigint)",
        f"xxhash64({salt}, a) AS a_hash",
        f"xxhash64({salt}, b) AS b_hash",
    )
    return hashed_edges_df.mapInArrow(
        _merge_edge_batches, "vertex bigint, leader bigint"
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_MERGE):
        a, b, a_hash, b_hash = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group).columns
        )
        vertices, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate([a_hash, b_hash])[first_indices])
        vertices = vertices[hash_order]
        endpoints = np.argsort(hash_order)[endpoints]
        leaders = vertices[
            _compute_component_labels(
                endpoints[: len(a)], endpoints[len(a) :], len(vertices)
            )
        ]
        yield pa.record_batch({"vertex": vertices, "leader": leaders})


def _compute_component_labels(
    a: np.ndarray, b: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the smallest vertex in its connected component."""
    roots = np.arange(num_vertices)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
