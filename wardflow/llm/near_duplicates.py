"""Group near-duplicate documents using banded MinHash, odd sketches and exact verification.

Documents that share a band are candidates. Candidate pairs are filtered by their odd sketches, and
matches are verified on the full shingle sets. Pairs are never materialized as rows: documents are
shuffled into bounded blocks and compared there, and only edges that connect two groups are emitted.

1. Deduplicate documents with identical shingle sets.
2. Assign each document a *hub*, the most connected document it shares a band with, and compare it with
   that hub and a block of the hub's other members. This resolves a group of any size in linear work.
3. A band whose documents still span several groups may contain more matches. Documents with too many
   unique shingles cannot match, which prunes large buckets that only share a passage. The remaining
   blocks are paired whenever they share a band, so no candidate is missed. Sketches are compared first,
   with small hub groups from the same high-frequency band packed into shared blocks. A full shingle set
   is shuffled only to the block pairs where it has a likely match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    Batches,
    CheckpointManager,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    text_bytes,
)
from wardflow.llm.odd_sketches import JaccardSimilarity
from wardflow.llm.sieve import prefilter_by_keys
from wardflow.operators.components import connected_components
from wardflow.operators.keyed import aggregate_by_key
from wardflow.sources.folders import materialize

BLOCK_SHINGLES = 100_000
# Short documents count as this many shingles, which bounds the number of documents per block.
MIN_DOC_WEIGHT = 1000

_FINGERPRINT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "copy_of": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)
_SKETCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "group", "block", "n_shingles"), pa.int64()),
        **dict.fromkeys(("bands", "sketch"), pa.binary()),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component. Text that is null or has
    no words matches nothing. Neither does a row with a null id, which is kept and has a null component.
    Rows that share an id are treated as one document with the matches of all its texts, and every such
    row is returned. The threshold is inclusive, and texts are never truncated. Empty input returns no
    rows. Other columns are ignored, regardless of name. ``block_shingles`` sets the size of a task's
    unit of work and does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    with CheckpointManager(docs.sparkSession) as steps:
        fingerprints = steps.save(
            map_batches(
                texts,
                partial(_compute_fingerprints, similarity=similarity),
                _FINGERPRINT_SCHEMA,
            )
        )
        originals = fingerprints.where("digest IS NOT NULL")
        distinct_docs = originals.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands")),
        )
        distinct_docs = steps.save(distinct_docs)

        doc_bands = distinct_docs.select(
            "doc_id", "n_shingles", F.explode("bands").alias("band")
        )
        shared_bands = steps.save(
            doc_bands.join(
                aggregate_by_key(doc_bands, "band", count=F.count("*")).where(
                    "count > 1"
                ),
                "band",
            )
        )
        hub_members = steps.save(
            _replicate_hubs_to_blocks(
                _assign_blocks(
                    _assign_hubs(shared_bands), ["hub"], block_shingles, steps
                )
            )
        )
        candidate_texts = prefilter_by_keys(
            texts, F.col("doc_id"), hub_members.select("doc_id")
        ).suspected
        grouped_docs = steps.save(
            _compare_with_hubs(candidate_texts.join(hub_members, "doc_id"), similarity)
        )

        unresolved_docs = grouped_docs.join(
            steps.save(_find_unresolved_docs(grouped_docs, shared_bands)),
            "doc_id",
            "left_semi",
        )
        matchable_docs = steps.save(
            _filter_by_shingle_overlap(unresolved_docs, similarity)
        )
        blocked_docs = _assign_blocks(
            _assign_block_groups(matchable_docs, shared_bands, block_shingles),
            ["pack"],
            block_shingles,
            steps,
        )
        doc_blocks = steps.save(blocked_docs.select("doc_id", "group", "block"))
        shingle_sets = steps.save(
            grouped_docs.select("doc_id", "group", "shingles").join(
                doc_blocks.drop("group"), "doc_id"
            )
        )
        sketches = steps.save(
            map_batches(
                shingle_sets,
                partial(_compute_sketches, similarity=similarity),
                _SKETCH_SCHEMA,
            )
        )
        candidate_docs = steps.save(
            _find_candidate_docs(
                sketches,
                steps.save(_find_candidate_block_pairs(doc_blocks, shared_bands)),
                similarity,
            )
        )
        cross_group_edges = steps.save(
            _compare_blocks(shingle_sets.join(candidate_docs, "doc_id"), similarity)
        )

        exact_duplicates = originals.select("digest", "doc_id").join(
            distinct_docs.selectExpr("digest", "doc_id AS b"), "digest"
        )
        edges = [
            grouped_docs.select("doc_id", "group"),
            exact_duplicates.select("doc_id", "b"),
            fingerprints.select("doc_id", "copy_of"),
        ]
        components = connected_components(
            reduce(DataFrame.union, edges, cross_group_edges)
        )
        min_ids = aggregate_by_key(components, "component", smallest=F.min("vertex"))
        members = components.join(min_ids, "component").selectExpr(
            "vertex AS doc_id", "smallest"
        )
        groups = fingerprints.join(members, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
        )
        return materialize(groups.withColumn("kept", F.expr("doc_id <=> component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the rows with the smallest id in each group, preserving all columns regardless of name.

    Rows with the same id and text are deduplicated. Otherwise, rows with a null id or no words are all kept.
    Texts are never truncated, the threshold is inclusive, and empty input returns no rows.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    affected_ids = materialize(
        groups.groupBy("doc_id", "kept").count().where("count > 1 OR NOT kept")
    )
    candidate_docs, unaffected_docs = prefilter_by_keys(
        docs, F.col("doc_id"), affected_ids.select("doc_id")
    )
    retained_docs = candidate_docs.join(
        affected_ids.where("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    return unaffected_docs.unionByName(retained_docs.dropDuplicates(["doc_id", "text"]))


def _compute_fingerprints(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    """Compute each document's band keys and a ``digest`` that identifies its shingle set.

    A duplicate of an earlier document in the same slice references it in ``copy_of`` instead.
    """
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            doc_ids, shingle_sets = batch["doc_id"][row_slice], similarity.shingle_sets(
                batch["text"][row_slice].to_pylist()
            )
            first_id_by_digest, copy_of, digests = {}, [], []
            for doc_id, shingles in zip(doc_ids.to_pylist(), shingle_sets):
                digest = (
                    xxhash.xxh3_128_digest(shingles)
                    if len(shingles) and doc_id is not None
                    else None
                )
                copy_of.append(first_id_by_digest.get(digest) if digest else None)
                digests.append(None if digest in first_id_by_digest else digest)
                first_id_by_digest.setdefault(digest, doc_id)
            band_keys = similarity.band_keys(
                similarity.min_hashes(list(compress(shingle_sets, digests)))
            )
            bands = to_list_array(
                band_keys.ravel(),
                lengths_to_offsets(
                    [band_keys.shape[1] if digest else 0 for digest in digests]
                ),
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    [len(shingles) for shingles in shingle_sets],
                    copy_of,
                    digests,
                    bands,
                ],
                _FINGERPRINT_SCHEMA,
            )


def _assign_hubs(shared_bands: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``hub`` and ``n_shingles`` for each document that shares a band."""
    doc_ranks = shared_bands.groupBy("doc_id").agg(
        F.struct(F.sum("count").alias("reach"), "doc_id").alias("rank")
    )
    ranked = shared_bands.join(
        aggregate_by_key(
            shared_bands.join(doc_ranks, "doc_id"), "band", rank=F.max("rank")
        ),
        "band",
    )
    return ranked.groupBy("doc_id").agg(
        F.max("rank")["doc_id"].alias("hub"), F.max("n_shingles").alias("n_shingles")
    )


def _assign_blocks(
    docs: DataFrame, key_cols: list[str], block_shingles: int, steps: CheckpointManager
) -> DataFrame:
    """Add a ``block`` column that hash-partitions each key's documents into as many blocks as their weight requires."""
    docs = steps.save(docs)
    weight = F.sum(F.greatest("n_shingles", F.lit(MIN_DOC_WEIGHT)))
    oversized_keys = steps.save(
        docs.groupBy(*key_cols)
        .agg(F.ceil(weight / block_shingles).alias("parts"))
        .where("parts > 1")
    )
    block = F.xxhash64(
        *key_cols, F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    )
    return (
        docs.join(oversized_keys, key_cols, "left")
        .withColumn("block", block)
        .drop("parts")
    )


def _replicate_hubs_to_blocks(hub_members: DataFrame) -> DataFrame:
    """Return the members' block assignments, plus a ``guest`` row for the hub in each of its blocks."""
    hub_replicas = hub_members.selectExpr(
        "hub AS doc_id", "hub", "block", "true AS guest"
    ).distinct()
    return hub_members.selectExpr(
        "doc_id", "hub", "block", "false AS guest"
    ).unionByName(hub_replicas)


def _compare_with_hubs(
    hub_members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each hub member with its ``shingles`` and ``group``, the id of a document that matches connect it to."""

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("guest", "descending"), ("doc_id", "ascending")])
        rows = list(
            zip(*(block[name].to_pylist() for name in ("guest", "doc_id", "text")))
        )
        shingle_sets = similarity.shingle_sets([text for _, _, text in rows])
        group_indices = _merge_similar_groups(
            shingle_sets,
            np.arange(len(shingle_sets)),
            np.zeros(len(shingle_sets), bool),
            similarity,
        )
        result = {
            "doc_id": block["doc_id"],
            "hub": block["hub"],
            "group": block["doc_id"].take(group_indices),
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            ),
        }
        return pa.table(result).slice(sum(is_replica for is_replica, _, _ in rows))

    schema = "doc_id long, hub long, group long, n_shingles long, shingles array<long>"
    return (
        hub_members.repartition("block")
        .distinct()
        .groupBy("block")
        .applyInArrow(compare_block, schema)
    )


def _find_unresolved_docs(
    grouped_docs: DataFrame, shared_bands: DataFrame
) -> DataFrame:
    """Return the ids of documents that share a band with a document from another group."""
    doc_bands = shared_bands.select("doc_id", "band").join(
        grouped_docs.select("doc_id", "group"), "doc_id"
    )
    multi_group_bands = aggregate_by_key(
        doc_bands, "band", divided=F.expr("min(group) <> max(group)")
    ).where("divided")
    return (
        doc_bands.join(multi_group_bands, "band", "left_semi")
        .select("doc_id")
        .distinct()
    )


def _filter_by_shingle_overlap(
    unresolved_docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep documents that share enough shingles with the others for a match to be possible."""
    by_shingle = unresolved_docs.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("private"), F.max("doc_id").alias("doc_id")
    ).where("private = 1")
    sizes = unresolved_docs.selectExpr(
        "doc_id", "hub", "group", "n_shingles", "0L AS private"
    )
    doc_stats = sizes.unionByName(
        unique_shingles.drop("shingle"), allowMissingColumns=True
    ).groupBy("doc_id")
    doc_stats = doc_stats.agg(
        *(F.min(name).alias(name) for name in ("hub", "group")),
        *(F.sum(name).alias(name) for name in ("n_shingles", "private")),
        F.count("hub").alias("texts"),
    )
    has_enough_overlap = similarity.reaches(
        F.col("n_shingles") - F.col("private"), F.col("n_shingles")
    )
    # Members of the hub's own group are blocked separately so they need not be compared with each other.
    return doc_stats.where(has_enough_overlap | (F.col("texts") > 1)).withColumn(
        "with_hub", F.col("group") == F.col("hub")
    )


def _assign_block_groups(
    docs: DataFrame, shared_bands: DataFrame, block_shingles: int
) -> DataFrame:
    """Add ``pack``, the key used to assign blocks.

    A ``(hub, with_hub)`` group that can fill a block gets its own key. Smaller groups are keyed by their
    most frequent band. Documents in that band must all be compared anyway, so co-locating them saves
    block comparisons and adds few new ones.
    """
    key_cols = ["hub", "with_hub"]
    weights = aggregate_by_key(
        docs, key_cols, weight=F.sum(F.greatest("n_shingles", F.lit(MIN_DOC_WEIGHT)))
    )
    doc_bands = shared_bands.join(docs.select("doc_id", *key_cols), "doc_id")
    top_bands = aggregate_by_key(
        doc_bands, key_cols, top=F.max(F.struct("count", "band"))
    )
    pack_key = F.when(F.col("weight") < block_shingles, F.col("top.band")).otherwise(
        F.xxhash64(*key_cols)
    )
    return docs.join(
        weights.join(top_bands, key_cols).select(*key_cols, pack_key.alias("pack")),
        key_cols,
    )


def _find_candidate_block_pairs(
    doc_blocks: DataFrame, shared_bands: DataFrame
) -> DataFrame:
    """Return the ``(left, right)`` block pairs in which documents from different groups share a band."""
    band_blocks = shared_bands.join(doc_blocks, "doc_id").groupBy("band", "block")
    band_blocks = band_blocks.agg(
        F.expr("if(min(group) = max(group), min(group), NULL) AS only_group")
    )
    # Every pair has one side outside the band's largest group, which avoids self-joining that group's blocks.
    group_sizes = band_blocks.groupBy("band", "only_group").agg(
        F.count("only_group").alias("blocks")
    )
    largest_groups = group_sizes.groupBy("band").agg(
        F.expr("max(struct(blocks, only_group)).only_group AS largest")
    )
    outside_largest = band_blocks.join(largest_groups, "band").where(
        "coalesce(only_group <> largest, true)"
    )
    pairs = outside_largest.join(
        band_blocks.toDF("band", "other", "other_group"), "band"
    )
    pairs = pairs.where("block <> other AND coalesce(only_group <> other_group, true)")
    return pairs.selectExpr(
        "least(block, other) AS left", "greatest(block, other) AS right"
    ).distinct()


def _compute_sketches(batches: Batches, similarity: JaccardSimilarity) -> Batches:
    for batch in batches:
        shingle_sets = [
            shingles.values.to_numpy().view(np.uint64) for shingles in batch["shingles"]
        ]
        min_hashes = similarity.min_hashes(shingle_sets)
        binary_columns = (
            [row.tobytes() for row in encode(min_hashes)]
            for encode in (similarity.band_keys, similarity.sketches)
        )
        key_columns = (batch[name] for name in ("doc_id", "group", "block"))
        yield pa.record_batch(
            [*key_columns, list(map(len, shingle_sets)), *binary_columns],
            _SKETCH_SCHEMA,
        )


def _find_candidate_docs(
    doc_sketches: DataFrame, block_pairs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each ``doc_id`` that has a likely match, per block and per candidate block pair."""
    cross_block_rows = doc_sketches.join(
        block_pairs.withColumn("block", F.explode(F.array("left", "right"))), "block"
    )
    tiles = cross_block_rows.unionByName(
        doc_sketches.withColumns({"left": F.col("block"), "right": F.col("block")})
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        sizes, group, block, left = (
            tile[name].to_numpy() for name in ("n_shingles", "group", "block", "left")
        )
        bands, sketches = (
            np.frombuffer(b"".join(tile[name].to_pylist()), np.uint64).reshape(
                len(tile), -1
            )
            for name in ("bands", "sketch")
        )
        is_candidate = np.zeros(len(tile), bool)
        for i, candidates in _iter_candidate_pairs(
            sizes, bands, sketches, group, block != left, similarity
        ):
            is_candidate[i] = is_candidate[candidates] = True
        return tile.select(["doc_id", "left", "right"]).filter(is_candidate)

    return (
        tiles.groupBy("left", "right")
        .applyInArrow(filter_candidates, "doc_id long, left long, right long")
        .distinct()
    )


def _compare_blocks(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return edges ``(a, b)`` between groups by comparing full shingle sets within a block or across a block pair."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        group_ids, labels = np.unique(tile["group"].to_numpy(), return_inverse=True)
        is_right = tile["block"].to_numpy() != tile["left"].to_numpy()
        merged_labels = _merge_similar_groups(
            [
                shingles.values.to_numpy().view(np.uint64)
                for shingles in tile["shingles"]
            ],
            labels,
            is_right,
            similarity,
        )
        edges = np.unique(
            np.column_stack([labels, merged_labels])[labels != merged_labels], axis=0
        )
        return pa.table({"a": group_ids[edges[:, 0]], "b": group_ids[edges[:, 1]]})

    return tiles.groupBy("left", "right").applyInArrow(compare_tile, "a long, b long")


def _merge_similar_groups(
    shingle_sets: list[np.ndarray],
    group: np.ndarray,
    is_right: np.ndarray,
    similarity: JaccardSimilarity,
) -> np.ndarray:
    """Merge groups that contain matching shingle sets, assigning each merged group its smallest label.

    Sets flagged by ``is_right`` must come last. If there are any, only left-right pairs are compared.
    """
    group = group.copy()
    if (group == group[0]).all():
        return group
    min_hashes = similarity.min_hashes(shingle_sets)
    bands = similarity.band_keys(min_hashes)
    sketches = similarity.sketches(min_hashes)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for i, candidates in _iter_candidate_pairs(
        sizes, bands, sketches, group, is_right, similarity
    ):
        candidate_shingles = np.concatenate([shingle_sets[j] for j in candidates])
        is_common = (
            shingle_sets[i].take(
                np.searchsorted(shingle_sets[i], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection = np.add.reduceat(
            is_common, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.reaches(
                intersection, sizes[i] + sizes[candidates] - intersection
            )
        ]
        labels_to_merge = np.append(group[matches], group[i])
        group[np.isin(group, labels_to_merge)] = labels_to_merge.min()
    return group


def _iter_candidate_pairs(
    sizes: np.ndarray,
    bands: np.ndarray,
    sketches: np.ndarray,
    group: np.ndarray,
    is_right: np.ndarray,
    similarity: JaccardSimilarity,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with the later sets from other groups that pass the size, band and sketch filters."""
    n_left = np.count_nonzero(~is_right)
    for i in np.flatnonzero(sizes[:n_left]):
        candidates = np.arange(i + 1 if n_left == len(sizes) else n_left, len(sizes))
        has_similar_size = similarity.reaches(
            np.minimum(sizes[candidates], sizes[i]),
            np.maximum(sizes[candidates], sizes[i]),
        )
        candidates = candidates[has_similar_size & (group[candidates] != group[i])]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            candidates = candidates[
                similarity.estimates(sketches[i], sketches[candidates])
                >= similarity.lowest_estimate
            ]
        if len(candidates):
            yield i, candidates
