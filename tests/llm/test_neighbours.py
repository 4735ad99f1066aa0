import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import read_parquet_rows
from wardflow.llm import jobs
from wardflow.llm.neighbours import build_index, route_queries, search_index
from wardflow.llm.projection_forest import ProjectionForest


def vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "'clash' AS score")


def recall(results, ids, matrix, k):
    """Validate ranks and scores, then return recall@k against the exact nearest neighbours."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    query_ids = {row.query_id for row in results}
    for query_id in query_ids:
        scores = matrix @ matrix[index_by_id[query_id]]
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[index_by_id[row.vec_id]] for row in neighbours], abs=1e-9
        )
        expected_ids = [ids[i] for i in np.argsort(-scores) if ids[i] != query_id][:k]
        hits += len(set(expected_ids) & {row.vec_id for row in neighbours})
    return hits / (k * len(query_ids))


def test_forest_search_visits_containing_leaves_first_and_all_leaves_eventually():
    points = np.random.default_rng(0).standard_normal((512, 8), np.float32)
    forest = ProjectionForest.grow(
        points, trees=3, leaf_size=16, random=np.random.default_rng(1)
    )
    assert (forest.candidates(points, budget=3) == np.arange(512)[:, None]).sum(
        axis=1
    ).tolist() == [3] * 512
    assert (
        np.bincount(forest.candidates(points[:1], budget=10**6)[0]).tolist()
        == [3] * 512
    )


@pytest.mark.side_by_side
def test_clustered_vectors_with_varying_norms_need_small_leaf_budget(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((40, 16))[
        rng.integers(40, size=6000)
    ] + 0.2 * rng.standard_normal((6000, 16))
    matrix *= rng.uniform(0.5, 2, (6000, 1))
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    index = build_index(vectors_df, k=10)
    results = search_index(
        index, vectors_df.where("vec_id % 50 = 0"), k=10, block_values=1000
    ).collect()
    assert recall(results, range(6000), matrix, 10) >= 0.9
    assert sum(row.n_vectors for row in index.collect()) == 6000
    assert all(row.recall >= 0.95 and row.leaf_budget < 200 for row in index.collect())


@pytest.mark.side_by_side
def test_fraction_of_cells_probed_decreases_with_table_size(spark):
    probed_fractions = []
    for size in (2000, 16_000):
        rng = np.random.default_rng(size)
        matrix = rng.standard_normal((size // 100, 16)).repeat(
            100, axis=0
        ) + 0.1 * rng.standard_normal((size, 16))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": range(size), "embedding": matrix.tolist()})
        )
        index = build_index(vectors_df, k=10, shard_values=6000, sample_values=100_000)
        queries_df = vectors_df.where("vec_id % 99 = 0")
        assert (
            recall(
                search_index(index, queries_df, k=10).collect(), range(size), matrix, 10
            )
            >= 0.9
        )
        n_cells = index.select("cell").dropna().distinct().count()
        probed_fractions.append(
            route_queries(index, queries_df).count() / queries_df.count() / n_cells
        )
    assert probed_fractions[1] < probed_fractions[0] / 2 and probed_fractions[1] < 0.2


@pytest.mark.side_by_side
def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 1.0]),
        (4, [1.0, 2.0, 3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = vectors(
        spark, rows + [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)]
    )
    results_df = search_index(
        build_index(vectors_df, k=3),
        vectors_df.where("vec_id IN (0, 3, 101) OR vec_id BETWEEN 10 AND 20"),
        k=3,
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 100, 1.0),
        (0, 3, 101, 1.0),
        (3, 1, 4, 6.0),
        (101, 1, 1, 3.0),
        (101, 2, 0, 1.0),
        (101, 3, 100, 1.0),
    ]


@pytest.mark.side_by_side
def test_empty_table_has_no_neighbours(spark):
    assert (
        search_index(build_index(vectors(spark, [])), vectors(spark, [])).collect()
        == []
    )


@pytest.mark.side_by_side
def test_job_queries_every_twentieth_vector_and_meets_recall_target(spark, data_dir):
    ids, embeddings = zip(
        *read_parquet_rows(data_dir / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    results = jobs.nearest_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert {row.query_id for row in results} == {
        vec_id for vec_id in ids if vec_id % 20 == 0
    }
    assert recall(results, ids, np.array(embeddings), 20) >= 0.95
