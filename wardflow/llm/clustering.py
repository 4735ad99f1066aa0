"""K-means clustering in integer arithmetic, so that results are independent of partitioning.

The quantized vectors are materialized once along with their pivot distances. Each iteration scans that table
once: every task computes partial sums per centroid, and only those sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import Batches, to_list_array, map_batches
from wardflow.llm.ptolemaic_pivots import NearestCentroids, PivotIndex
from wardflow.sources.folders import ScratchDir, materialize

# With squared norms below this limit, squared distances between vectors and their means fit in 63 bits.
MAX_SQUARED_NORM = 0.99 * 2**61
# Number of distance bounds held in memory at once, one per (vector, centroid) pair.
BOUNDS_PER_BLOCK = 1 << 16

_POINTS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "point": pa.list_(pa.int64()),
        "to_pivots": pa.list_(pa.float64()),
    }
)
_SUMS_SCHEMA = pa.schema(
    {"cluster": pa.int32(), "size": pa.int64(), "sums": pa.list_(pa.int64())}
)
_MEMBERS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "cluster": pa.int32(),
        "distance": pa.int64(),
        "measured": pa.int32(),
    }
)


class ClusteringResult(NamedTuple):
    """``members`` has one row per vector: ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, and
    ``measured``, the number of centroid distances computed. ``clusters`` has ``cluster``, ``centroid``, ``size``
    and ``inertia``.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 0,
    pivots: int = 8,
) -> ClusteringResult:
    """Run k-means on ``(vec_id, embedding)`` rows, quantizing each component as ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or to all
    vectors if there are fewer. Each round assigns every vector to its nearest centroid, breaking ties by lowest
    cluster id, and updates each non-empty cluster's centroid to the mean, rounded down. A final assignment
    follows the last round.

    Embeddings that are null, don't have ``dimensions`` components, or contain a null or infinite value are dropped.
    Duplicate rows and rows with a null id are included, and other columns are ignored. With no vectors, both
    outputs are empty. Inertia is null if it overflows 63 bits, and a vector whose norm is too large for exact
    distances raises an error.
    """
    if min(dimensions, k) < 1:
        raise ValueError("clustering needs at least one dimension and one centroid")
    points = _quantize(vectors, dimensions, scale)
    sample_order = F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256).asc_nulls_last()
    initial_centroids = [
        row.point for row in points.orderBy(sample_order, "point").limit(k).collect()
    ]
    centroids = np.array(initial_centroids, np.int64).reshape(-1, dimensions)
    pivot_index = PivotIndex.spread_over(centroids, pivots)

    with ScratchDir(vectors.sparkSession) as scratch:
        points = scratch.save(
            map_batches(
                points, partial(_with_pivot_distances, pivot_index), _POINTS_SCHEMA
            )
        )
        for _ in range(rounds):
            centroids = _update_centroids(
                centroids,
                map_batches(
                    points,
                    partial(_compute_partial_sums, pivot_index, centroids),
                    _SUMS_SCHEMA,
                ),
            )
        members = materialize(
            map_batches(
                points,
                partial(_assign_clusters, pivot_index, centroids),
                _MEMBERS_SCHEMA,
            )
        )

    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _matrix_to_list_array(centroids),
        }
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.try_sum("distance").alias("inertia")
    )
    clusters = vectors.sparkSession.createDataFrame(centroid_table).join(
        cluster_stats, "cluster", "left"
    )
    stat_exprs = "coalesce(size, 0) AS size", "if(size IS NULL, 0, inertia) AS inertia"
    return ClusteringResult(
        members, clusters.selectExpr("cluster", "centroid", *stat_exprs)
    )


def assign_vectors(
    vectors: DataFrame, clusters: DataFrame, scale: int = 256, pivots: int = 8
) -> DataFrame:
    """Assign new ``(vec_id, embedding)`` rows to the nearest of ``clusters`` in a single scan with no shuffle.

    ``clusters`` is any subset of the at most ``k`` rows returned by ``cluster_vectors`` with the same ``scale``.
    The result has the same schema as its ``members``, and invalid vectors and ties are handled the same way.
    The result is empty if either input is empty.
    """
    cluster_rows = sorted(clusters.select("cluster", "centroid").collect())
    if not cluster_rows:
        return vectors.sparkSession.createDataFrame(_MEMBERS_SCHEMA.empty_table())
    cluster_ids, centroids = (
        np.array(column, np.int64) for column in zip(*cluster_rows)
    )
    pivot_index = PivotIndex.spread_over(centroids, pivots)

    def assign(batches: Batches) -> Batches:
        for ids, _, nearest in _iter_nearest_centroids(
            pivot_index, centroids, _with_pivot_distances(pivot_index, batches)
        ):
            yield pa.record_batch(
                [
                    ids,
                    *nearest._replace(
                        cluster=cluster_ids[nearest.cluster].astype(np.int32)
                    ),
                ],
                _MEMBERS_SCHEMA,
            )

    return map_batches(
        _quantize(vectors, centroids.shape[1], scale), assign, _MEMBERS_SCHEMA
    )


def _quantize(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    return vectors.where(f"size(embedding) = {dimensions} AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS point",
    )


def _update_centroids(centroids: np.ndarray, partial_sums: DataFrame) -> np.ndarray:
    """Recompute each centroid as the mean of its vectors, collecting only one sum per centroid and dimension."""
    exploded_df = partial_sums.selectExpr(
        "cluster", "size", "posexplode(sums) AS (place, part)"
    )
    totals = exploded_df.groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast("decimal(38, 0)")), F.sum("size")
    )
    new_centroids = centroids.copy()
    for cluster, dim, total, size in totals.collect():
        new_centroids[cluster, dim] = int(total) // size
    return new_centroids


def _with_pivot_distances(pivots: PivotIndex, batches: Batches) -> Batches:
    for batch in batches:
        points = _to_matrix(batch["point"])
        if (points.astype(np.float64) ** 2).sum(axis=1).max(
            initial=0
        ) >= MAX_SQUARED_NORM:
            raise OverflowError(
                "a vector is too long for exact 64-bit distances; choose a smaller scale"
            )
        yield pa.record_batch(
            [
                batch["vec_id"],
                _matrix_to_list_array(points),
                _matrix_to_list_array(pivots.distances(points)),
            ],
            _POINTS_SCHEMA,
        )


def _compute_partial_sums(
    pivots: PivotIndex, centroids: np.ndarray, batches: Batches
) -> Batches:
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for _, points, nearest in _iter_nearest_centroids(pivots, centroids, batches):
        np.add.at(sums, nearest.cluster, points)
        sizes += np.bincount(nearest.cluster, minlength=len(centroids))
    non_empty = np.flatnonzero(sizes).astype(np.int32)
    yield pa.record_batch(
        [non_empty, sizes[non_empty], _matrix_to_list_array(sums[non_empty])],
        _SUMS_SCHEMA,
    )


def _assign_clusters(
    pivots: PivotIndex, centroids: np.ndarray, batches: Batches
) -> Batches:
    for ids, _, nearest in _iter_nearest_centroids(pivots, centroids, batches):
        yield pa.record_batch([ids, *nearest], _MEMBERS_SCHEMA)


def _iter_nearest_centroids(
    pivots: PivotIndex, centroids: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroids]]:
    block_size = BOUNDS_PER_BLOCK // max(len(centroids), 1) + 1
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            points = _to_matrix(block["point"])
            yield block["vec_id"], points, pivots.nearest(
                points, _to_matrix(block["to_pivots"]), centroids
            )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
