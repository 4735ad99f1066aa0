"""Job entry points for the corpus operators, called as ``job(spark, source)`` by ``python -m wardflow.llm``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_pairs import decode_ids, encode_texts, load_merges
from wardflow.llm.clustering import cluster_vectors
from wardflow.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from wardflow.llm.decontamination import get_item_groups, mark_contaminated
from wardflow.llm.derivatives import build_derivatives
from wardflow.llm.licenses import find_notices
from wardflow.llm.near_duplicates import find_near_duplicate_groups
from wardflow.llm.neighbours import build_index, search_index
from wardflow.llm.odd_sketches import JaccardSimilarity
from wardflow.llm.quality import rank_quality
from wardflow.llm.repeated_passages import with_repeated_spans
from wardflow.llm.segmentation import sample_segmentations
from wardflow.llm.tables import held_out, read_table, read_training_labels
from wardflow.llm.token_store import read_token_store, write_token_store
from wardflow.llm.toxicity import classify_toxicity
from wardflow.llm.vocabularies import vocabulary_file
from wardflow.llm.warc import list_archives, read_archives, write_archives
from wardflow.sources.folders import ScratchDir, generate_temp_path, materialize

BPE_VOCAB_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
QUERY_SAMPLE_INTERVAL = 20
QUALITY_PASS_SCORE = 0.3
# Phrases whose exact matches are also counted and located separately.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def token_checksums(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    output_dir = output or ScratchDir(spark).folder
    docs = read_table(spark, source, "documents")
    write_token_store(docs, output_dir, vocabulary_file(BPE_VOCAB_FILE), EOS_TOKEN_ID)
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the ``k`` nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, source, "embeddings")
    return search_index(
        build_index(vectors, k),
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        k,
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings, and a hash of the remainder."""
    deduped_df = with_repeated_spans(
        read_table(spark, source, "documents").select("doc_id", "text"), size=200
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Report whether and where each document overlaps groups of benchmark items."""
    flagged_df = mark_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_overlaps"), "overlaps"
    )


def benchmark_groups(spark: SparkSession, source: str) -> DataFrame:
    """List the items in each group that ``benchmark_overlaps`` can reference."""
    return get_item_groups(read_table(spark, source, "benchmark"))


def derive_archives(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert a directory of WARC files to metadata and plain-text archives. Returns one row per derived record."""
    derived_df = materialize(
        build_derivatives(read_archives(list_archives(spark, source)))
    )
    output_dir = output or generate_temp_path(spark, "output")
    for record_type in ("metadata", "conversion"):
        write_archives(
            derived_df.where(F.col("record_type") == record_type),
            f"{output_dir}/{record_type}",
        )
    return derived_df.drop("record")


def sampled_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each validated by a round-trip decode."""
    samples = sample_segmentations(
        read_table(spark, source, "documents"),
        vocabulary_file(SENTENCEPIECE_MODEL_FILE),
    )
    return samples.withColumn("n_pieces", F.size("ids"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, thresholded at 0.5 (``predicted``) and per language (``rejected``)."""
    scored_df = classify_toxicity(
        read_table(spark, source, "documents"), read_training_labels(spark, source)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out(), "score", predicted, "threshold", "rejected"
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's license labels, exact base phrase matches, and best match score."""
    notices_df = find_notices(read_table(spark, source, "documents"))
    base_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    similarities = F.transform(
        "notices", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return notices_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        "notices",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, scaled so that the corpus cutoff quantile maps to ``QUALITY_PASS_SCORE``."""
    docs = read_table(spark, source, "documents")
    ranked_df = rank_quality(
        docs, read_training_labels(spark, source), score_at_threshold=QUALITY_PASS_SCORE
    )
    predicted = (F.col("score") >= QUALITY_PASS_SCORE).cast("int").alias("predicted")
    return ranked_df.select(
        "doc_id", held_out(), "score", predicted, "merit", "quantile", "threshold"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.85 on 3-word shingles) and flag the one to keep."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"),
        JaccardSimilarity(shingle_words=3, threshold=0.85),
    )


def byte_pair_digests(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip every document through the streaming BPE and report hashes of the token ids and decoded text."""
    merges = load_merges(spark, vocabulary_file(BPE_VOCAB_FILE))
    encoded_df = encode_texts(
        read_table(spark, source, "documents").select("doc_id", "text"), merges
    )
    return decode_ids(encoded_df.drop("text"), merges).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(
    spark: SparkSession,
    source: str,
    dimensions: int = 64,
    k: int = 40,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """Report each embedding's cluster, squared distance, cluster and total inertia, and centroid hash."""
    assignments, clusters = cluster_vectors(
        read_table(spark, source, "embeddings"), dimensions, k, rounds, seed=seed
    )
    # At most k rows, so the unpartitioned window and the broadcast are safe.
    cluster_stats = clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "if(count(inertia) OVER () = count(*) OVER (), try_sum(inertia) OVER (), NULL) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "measured",
    )


def conversation_repairs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair. Writes the repaired turns to ``output``, if given."""
    blocks = repair_conversations(read_table(spark, source, "conversations"))
    if output:
        get_repaired_turns(blocks).write.parquet(output)
    return build_repair_report(blocks)
