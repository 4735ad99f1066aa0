"""Approximate maximum inner product search using random projection forests.

The router is a single tree fitted on a bounded sample. It assigns each vector to a cell, and each query to
the first few cells reached by a priority-queue traversal. Each cell builds its own forest; a cell too large
for one task (e.g. with many duplicate vectors) is hash-partitioned into several shards. The number of cells
and leaves a search must visit depends on the data, so both levels measure recall against brute force and
store the budget that meets the target. The top results from the visited shards are merged per query.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.llm.batches import Batches, map_batches
from wardflow.llm.projection_forest import ProjectionForest
from wardflow.llm.routing import (
    Router,
    to_indexed_points,
    to_query_points,
    compute_max_norm,
)
from wardflow.sources.folders import materialize

# Number of values (rows times dimension) per index shard and per query block.
SHARD_VALUES = 1 << 19
# Number of values in the sample used to fit the routers.
SAMPLE_VALUES = 1 << 21
MIN_CELLS = 4
RECALL_PROBES = 96
QUERY_BATCH_SIZE = 64

_CELL_KEYS = ["dimension", "cell"]
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_CELL_KEYS, "shard", "n_vectors", "leaf_budget"], pa.int64()),
        "recall": pa.float64(),
        "forest": pa.binary(),
    }
)
_ROUTED_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        **dict.fromkeys(_CELL_KEYS, pa.int64()),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    trees: int = 32,
    leaf_size: int = 32,
    seed: int = 0,
    shard_values: int = SHARD_VALUES,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Index every valid ``embedding`` by ``vec_id``, tuned for searches of about ``k`` neighbours.

    The result can be stored as a table. It has one row per ``dimension``, ``cell`` and ``shard`` with ``n_vectors``,
    the search ``leaf_budget``, the ``recall`` measured at that budget, and the serialized ``forest``. A row with a
    null cell holds a router, which is fitted on a hash-based sample of at most ``sample_values`` values.

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Duplicate vectors are indexed once, under all their ids. Empty input produces an empty
    index, which returns no search results. Other columns are ignored, regardless of name.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    total_values, max_dimension = (
        vectors.selectExpr("sum(array_size(embedding))", "max(array_size(embedding))")
        .fillna(0)
        .first()
    )
    sampled_vectors = valid_vectors.orderBy(
        F.xxhash64(F.lit(seed), "vec_id"), "embedding"
    ).limit(sample_values // max(max_dimension, 1))
    sample = sampled_vectors.toArrow()
    rng = np.random.default_rng(seed)
    fitted_routers = {}
    for dimension, rows in _split_by_dimension(sample):
        # Size cells at 75% of a shard, since splits fitted on a sample don't partition the table evenly.
        n_cells = max(
            MIN_CELLS,
            ceil(total_values * len(rows) / len(sample) / (0.75 * shard_values)),
        )
        fitted_routers[dimension] = Router.fit(
            _to_ids_and_matrix(rows)[1], n_cells, k, (1 + target_recall) / 2, rng
        )
    routers = spark.sparkContext.broadcast(fitted_routers)

    def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
        dimension, cell, shard_id = (scalar.as_py() for scalar in key)
        rng = np.random.default_rng([seed, cell, shard_id])
        shard = _Shard.build(*_to_ids_and_matrix(rows), trees, leaf_size, rng)
        cell_probes = _get_cell_probes(routers.value.get(dimension), cell, dimension)
        record = (
            dimension,
            cell,
            shard_id,
            len(rows),
            *shard.calibrate(cell_probes, k, target_recall, rng),
            shard.pack(),
        )
        return pa.Table.from_pylist(
            [dict(zip(_INDEX_SCHEMA.names, record))], _INDEX_SCHEMA
        )

    routed = map_batches(
        valid_vectors,
        partial(_route_batches, routers=routers, as_queries=False),
        _ROUTED_SCHEMA,
    )
    shards = _partition_cells(routed, "shard", shard_values)[0].applyInArrow(
        index_shard, from_arrow_schema(_INDEX_SCHEMA)
    )
    router_rows = [
        dict(
            dimension=dimension,
            n_vectors=0,
            leaf_budget=router.budget,
            recall=router.recall,
            forest=_serialize_arrays(**vars(router)),
        )
        for dimension, router in fitted_routers.items()
    ]
    return materialize(
        shards.union(
            spark.createDataFrame(pa.Table.from_pylist(router_rows, _INDEX_SCHEMA))
        )
    )


def route_queries(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row for each valid query and each ``cell`` it is routed to."""
    router_rows = index.where("cell IS NULL").select("dimension", "forest").collect()
    routers = index.sparkSession.sparkContext.broadcast(
        {
            dimension: Router(**_deserialize_arrays(payload))
            for dimension, payload in router_rows
        }
    )
    return map_batches(
        _filter_valid_vectors(queries),
        partial(_route_batches, routers=routers, as_queries=True),
        _ROUTED_SCHEMA,
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, block_values: int = SHARD_VALUES
) -> DataFrame:
    """Return the top ``k`` neighbours found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact inner product in double precision, with ties broken by the smaller ``vec_id``.
    Queries use the same schema as indexed vectors, and invalid queries return no rows. A query is only
    compared with vectors of the same dimension, and never matches its own id. Rows that share an id, on
    either side, are deduplicated by keeping the highest score.
    """

    def serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
        ids, matrix = _to_ids_and_matrix(rows)
        key_columns = {
            name: [scalar] for name, scalar in zip([*_CELL_KEYS, "block"], key)
        }
        return pa.table(
            {**key_columns, "queries": [_serialize_arrays(ids=ids, matrix=matrix)]}
        )

    grouped_queries, block_counts, n_partitions = _partition_cells(
        route_queries(index, queries), "block", block_values
    )
    blocks = grouped_queries.applyInArrow(
        serialize_block, "dimension long, cell long, block long, queries binary"
    )
    # A cell has multiple tiles (shard-block pairs) only if it has too many vectors or queries for one task.
    shards = index.select(*_CELL_KEYS, "shard").join(block_counts, _CELL_KEYS)
    tiles = materialize(
        shards.selectExpr(
            *_CELL_KEYS, "shard", "explode(sequence(0L, parts - 1)) AS block"
        )
    )
    index_tiles = index.join(tiles, [*_CELL_KEYS, "shard"]).repartition(
        n_partitions, *tiles.columns
    )
    query_tiles = blocks.join(tiles, [*_CELL_KEYS, "block"]).repartition(
        n_partitions, *tiles.columns
    )
    joined = index_tiles.join(query_tiles.hint("merge"), tiles.columns).select(
        "forest", "leaf_budget", "queries"
    )
    scored = map_batches(joined, partial(_search_tiles, k=k), _SEARCH_RESULT_SCHEMA)
    best_scores = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best_scores.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "CAST(vec_id AS bigint)",
        "CAST(embedding AS array<double>)",
        "CAST(size(embedding) AS bigint) AS dimension",
    ).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )


def _split_by_dimension(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dimensions = rows["dimension"].to_numpy()
    return (
        (dimension, rows.filter(dimensions == dimension))
        for dimension in np.unique(dimensions).tolist()
    )


def _route_batches(
    batches: Batches, routers: Broadcast[dict[int, Router]], as_queries: bool
) -> Batches:
    """Assign rows to cells. Vectors whose dimension is too rare to appear in the sample share a single cell."""
    for batch in batches:
        for dimension, rows in _split_by_dimension(pa.Table.from_batches([batch])):
            router = routers.value.get(dimension)
            matrix = _to_ids_and_matrix(rows)[1]
            all_indices = np.arange(len(rows))
            if router and as_queries:
                routes = router.visits(matrix)
            else:
                routes = [
                    (
                        all_indices,
                        (
                            router.homes(matrix)
                            if router
                            else np.zeros_like(all_indices)
                        )[:, None],
                    )
                ]
            for row_indices, cells in routes:
                routed = rows.take(row_indices.repeat(cells.shape[1])).append_column(
                    "cell", pa.array(cells.ravel())
                )
                yield from routed.cast(_ROUTED_SCHEMA).to_batches()


def _get_cell_probes(router: Router | None, cell: int, dimension: int) -> np.ndarray:
    if router is None:
        return np.empty((0, dimension))
    return np.vstack(
        [
            router.probes[row_indices[(cells == cell).any(axis=1)]]
            for row_indices, cells in router.visits(router.probes)
        ]
    )


def _partition_cells(
    routed: DataFrame, part_col: str, values_per_part: int
) -> tuple[GroupedData, DataFrame, int]:
    """Split each cell into bounded groups. Return the grouped rows, the ``parts`` per cell, and the partition count."""
    routed = materialize(routed)
    part_counts = materialize(
        routed.groupBy(*_CELL_KEYS).agg(
            F.ceil(F.sum("dimension") / values_per_part).alias("parts")
        )
    )
    # These groups are small but CPU-intensive, so derive the partition count from their number, not their size.
    n_groups = part_counts.selectExpr("coalesce(sum(parts), 1)").first()[0]
    n_partitions = min(
        4 * n_groups, 64 * routed.sparkSession.sparkContext.defaultParallelism
    )
    bucketed = routed.join(part_counts, _CELL_KEYS).withColumn(
        part_col, F.pmod(F.xxhash64("vec_id"), "parts")
    )
    return (
        bucketed.repartition(n_partitions, *_CELL_KEYS, part_col).groupBy(
            *_CELL_KEYS, part_col
        ),
        part_counts,
        n_partitions,
    )


def _search_tiles(batches: Batches, k: int) -> Batches:
    for batch in batches:
        for forest, budget, block in zip(*batch.columns):
            shard = _Shard(**_deserialize_arrays(forest.as_py()))
            queries = _deserialize_arrays(block.as_py())
            best_scores: dict[tuple[int, int], float] = {}
            candidates = shard.visits(queries["matrix"], budget.as_py(), k)
            for query_id, query, points in zip(
                queries["ids"].tolist(), queries["matrix"], candidates
            ):
                for vec_id, score in shard.rerank(query_id, query, points, k):
                    best_scores[query_id, vec_id] = max(
                        score, best_scores.get((query_id, vec_id), score)
                    )
            yield pa.record_batch(
                [
                    [pair[0] for pair in best_scores],
                    [pair[1] for pair in best_scores],
                    list(best_scores.values()),
                ],
                _SEARCH_RESULT_SCHEMA,
            )


class _Shard:
    """A forest over distinct vectors. The ids of vector ``i`` are ``ids[bounds[i]:bounds[i + 1]]``, ascending."""

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        bounds: np.ndarray,
        **forest: np.ndarray,
    ) -> None:
        self.vectors = vectors
        self.ids = ids
        self.bounds = bounds
        self.forest = ProjectionForest(**forest)
        self._repeated_ids = len(ids) - len(np.unique(ids))
        self._largest = np.abs(vectors).max()

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        matrix: np.ndarray,
        trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Self:
        vectors, vector_indices = np.unique(matrix, axis=0, return_inverse=True)
        vector_indices, ids = np.unique(
            np.column_stack([vector_indices, ids]), axis=0
        ).T
        forest = ProjectionForest.grow(
            to_indexed_points(vectors, compute_max_norm(vectors)), trees, leaf_size, rng
        )
        return cls(
            vectors,
            ids,
            np.searchsorted(vector_indices, np.arange(len(vectors) + 1)),
            **vars(forest),
        )

    def pack(self) -> bytes:
        return _serialize_arrays(
            vectors=self.vectors, ids=self.ids, bounds=self.bounds, **vars(self.forest)
        )

    def calibrate(
        self,
        cell_probes: np.ndarray,
        k: int,
        target_recall: float,
        rng: np.random.Generator,
    ) -> tuple[int, float]:
        """Tune the leaf budget on this cell's probes and sampled shard vectors. Return the budget and its recall."""
        probes = np.vstack([cell_probes, rng.permutation(self.vectors)])[:RECALL_PROBES]
        nearest = [np.argsort(-(self.vectors @ probe))[: k + 1] for probe in probes]
        ground_truth = [
            neighbours[(self.vectors[neighbours] != probe).any(axis=1)][:k]
            for probe, neighbours in zip(probes, nearest)
        ]
        budget = len(self.forest.cuts)
        while True:
            candidates = self.visits(probes, budget, k)
            hits = np.concatenate(
                [
                    np.isin(expected, retrieved)
                    for expected, retrieved in zip(ground_truth, candidates)
                ]
            )
            recall = float(hits.mean()) if len(hits) else 1.0
            if recall >= target_recall or budget >= self.forest.leaf_count:
                return budget, recall
            budget = ceil(1.3 * budget)

    def visits(self, queries: np.ndarray, budget: int, k: int) -> Iterator[np.ndarray]:
        """Yield the distinct points in the leaves each query visits.

        The budget is doubled until more than ``k`` points are found or the shard is exhausted.
        """
        query_points = to_query_points(queries)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch_candidates = self.forest.candidates(
                query_points[start : start + QUERY_BATCH_SIZE], budget
            )
            for query, candidates in zip(queries[start:], batch_candidates):
                seen = np.zeros(len(self.vectors), bool)
                seen[candidates] = True
                points = np.flatnonzero(seen)
                has_enough = len(points) > k or len(points) == len(seen)
                yield (
                    points
                    if has_enough
                    else next(self.visits(query[None], 2 * budget, k))
                )

    def rerank(
        self, query_id: int, query: np.ndarray, points: np.ndarray, k: int
    ) -> list[tuple[int, float]]:
        """Return the top ids among ``points`` with exact scores, keeping enough results to cover ``k`` distinct ids."""
        limit = k + self._repeated_ids
        approx_scores = self.vectors.take(points, axis=0) @ query
        if len(points) > limit:
            tolerance = 1e-12 * np.abs(query).sum() * self._largest
            points = points[
                ~(
                    approx_scores
                    < np.partition(approx_scores, -limit - 1)[-limit - 1] - tolerance
                )
            ]
        # Sum strictly left to right so that identical vectors get identical scores regardless of position.
        scores = np.cumsum(self.vectors[points] * query, axis=1)[:, -1]
        ranked = sorted(
            (-score, vec_id)
            for point, score in zip(points.tolist(), scores.tolist())
            for vec_id in self.ids[self.bounds[point] : self.bounds[point + 1]][
                : k + 1
            ].tolist()
            if vec_id != query_id
        )
        return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:limit]]


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), rows[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _serialize_arrays(**arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.savez(stream, **arrays)
    return stream.getvalue()


def _deserialize_arrays(payload: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(payload)))
