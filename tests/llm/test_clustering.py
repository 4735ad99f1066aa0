"""Test k-means with Ptolemaic bounds against a brute-force reference that uses exact Python integers."""

import hashlib
import math
import random

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import sort_rows, read_parquet_rows
from wardflow.llm import jobs, jobs_sql
from wardflow.llm.clustering import assign_vectors, cluster_vectors
from wardflow.llm.ptolemaic_pivots import PivotIndex


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, dimensions, k, rounds, seed):
    """Run brute-force k-means and return ``(vec_id, cluster, distance)`` for each valid vector, plus the centroids."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}"), point) for vec_id, point in points
    )
    centroids = [point for *_, point in shuffled[:k]]

    def find_nearest(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        labels = [find_nearest(point)[1] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [(vec_id, *find_nearest(point)[::-1]) for vec_id, point in points], centroids


def embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "'clash' AS point", "1 AS cluster", "2 AS `meta.url`")


def compute_squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize(
    "dimensions, spread", [(1, 4), (1, 10**9), (2, 6), (2, 10**9), (64, 300)]
)
def test_lower_bounds_never_exceed_exact_distance_even_when_tight(dimensions, spread):
    points = np.random.default_rng(1).integers(-spread, spread, (700, dimensions))
    vectors, centroids = points[:680], points[660:]
    index = PivotIndex.spread_over(centroids, 8)
    exact_distances = compute_squared_distances(vectors, centroids)
    assert (
        index.lower_bounds(index.distances(vectors), centroids) <= exact_distances
    ).all()
    actual = index.nearest(vectors, index.distances(vectors), centroids)
    assert (actual.cluster == exact_distances.argmin(axis=1)).all() and (
        actual.distance == exact_distances.min(axis=1)
    ).all()


def test_bounds_prune_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (40, 64))
    vectors = centroids[rng.integers(40, size=2000)] + rng.integers(-60, 60, (2000, 64))
    index = PivotIndex.spread_over(centroids, 8)
    assert (
        index.nearest(vectors, index.distances(vectors), centroids).measured.mean() < 3
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("k, pivots", [(7, 4), (7, 0), (500, 3)])
def test_handles_ties_duplicates_and_invalid_vectors(spark, k, pivots):
    rng = random.Random(k)
    rows = [(n, [rng.randint(-3, 3) / 256 for _ in range(2)]) for n in range(-20, 100)]
    rows += [(n, [0.5, -0.001]) for n in range(100, 160)] + [
        rows[0],
        (None, [9.0, 9.0]),
        (200, [0.0, 1e6]),
    ]
    rows += enumerate(
        [None, [], [1.0], [1.0] * 3, [1.0, None], [math.nan, 0.0], [-math.inf, 0.0]],
        300,
    )
    assignments_df, clusters_df = cluster_vectors(
        embeddings(spark, rows), 2, k, rounds=3, seed=5, pivots=pivots
    )
    expected, centroids = reference_kmeans(rows, 2, k, rounds=3, seed=5)
    assert sort_rows(assignments_df.drop("measured").collect()) == sort_rows(expected)
    cluster_distances = [
        [distance for _, label, distance in expected if label == i]
        for i in range(len(centroids))
    ]
    assert sorted(map(tuple, clusters_df.collect())) == [
        (i, centroid, len(distances), sum(distances))
        for i, (centroid, distances) in enumerate(zip(centroids, cluster_distances))
    ]


@pytest.mark.side_by_side
def test_returns_no_clusters_without_valid_vectors(spark):
    assert all(
        df.isEmpty()
        for df in cluster_vectors(embeddings(spark, [(1, None)]), 2, 3, rounds=1)
    )
    assert all(
        df.isEmpty() for df in cluster_vectors(embeddings(spark, []), 2, 3, rounds=1)
    )


@pytest.mark.side_by_side
def test_raises_on_distance_overflow(spark):
    with pytest.raises(Exception, match="too long for exact"):
        cluster_vectors(embeddings(spark, [(1, [1e30]), (2, [0.0])]), 1, 1)


@pytest.mark.side_by_side
def test_job_matches_reference_kmeans_and_sql(spark, medium):
    assignments, centroids = reference_kmeans(
        read_parquet_rows(medium, "embeddings", "vec_id", "embedding"),
        64,
        40,
        rounds=5,
        seed=2,
    )
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster_id)
        for cluster_id in range(40)
    ]
    expected = [
        (
            vec_id,
            label,
            distance,
            inertias[label],
            sum(inertias),
            sha256(",".join(map(str, centroids[label]))),
        )
        for vec_id, label, distance in assignments
    ]
    actual = sort_rows(
        jobs.embedding_clusters(spark, medium).drop("measured").collect()
    )
    assert actual == sort_rows(expected)
    conn = duckdb.connect()
    conn.read_parquet(f"{medium}/embeddings.parquet").create_view("embeddings")
    assert actual == sort_rows(conn.sql(jobs_sql.EMBEDDING_CLUSTERS).fetchall())


@pytest.mark.side_by_side
def test_assigns_new_vectors_to_nearest_centroid(spark):
    centroids = {9: [2, 0], 4: [-2, 0], 6: [0, 3], 7: [0, 3]}
    clusters_df = spark.createDataFrame(
        list(centroids.items()), "cluster int, centroid array<bigint>"
    )
    points = dict(enumerate((x, y) for x in range(-4, 5) for y in range(-4, 5)))
    rows = [(vec_id, [x / 256, y / 256]) for vec_id, (x, y) in points.items()]
    df = embeddings(spark, [*rows, (100, None), (101, [1.0]), (102, [math.nan, 0.0])])
    expected = [
        (
            vec_id,
            *min(
                ((x - a) ** 2 + (y - b) ** 2, cluster_id)
                for cluster_id, (a, b) in centroids.items()
            )[::-1],
        )
        for vec_id, (x, y) in points.items()
    ]
    assert sort_rows(
        assign_vectors(df, clusters_df).drop("measured").collect()
    ) == sort_rows(expected)
    assert (
        assign_vectors(df, clusters_df.limit(0)).isEmpty()
        and assign_vectors(df.limit(0), clusters_df).isEmpty()
    )
