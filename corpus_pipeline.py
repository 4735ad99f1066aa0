"""Five-stage pipeline from raw documents to training tokens. Each stage reads the full output of the previous one.

The pipeline assumes exclusive use of its SparkSession and tunes its configuration for corpus processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.batches import tune_session
from wardflow.llm.decontamination import drop_contaminated
from wardflow.llm.jobs import SENTENCEPIECE_MODEL_FILE
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.odd_sketches import JaccardSimilarity
from wardflow.llm.repeated_passages import remove_repeated_passages
from wardflow.llm.segmentation import sample_segmentations
from wardflow.llm.tables import read_table, read_training_labels
from wardflow.llm.toxicity import drop_toxic
from wardflow.llm.vocabularies import vocabulary_file
from wardflow.sources.folders import ScratchDir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    If ``labels`` has no toxic examples, all documents are kept. Null text is scored as empty, and long text is not
    truncated. A null or missing ``lang`` is treated as a separate language. Duplicate rows are kept or dropped
    together. Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each group. The similarity threshold is inclusive.

    Documents with no text, words or id are kept, and long text is not truncated. Duplicate rows are reduced to one.
    Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    tune_session(spark)
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and update ``n_chars``.

    Every document is kept, even if its text becomes empty. Null text stays null, and long text is not truncated.
    Substrings shared by duplicate rows count as repeated.
    Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    tune_session(spark)
    return remove_repeated_passages(docs, size=200, length_column="n_chars")


def without_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table.

    Documents with null or empty text are kept, and long text is not truncated. Duplicate rows are kept or dropped
    together. Empty input gives empty output, and extra columns are preserved regardless of name.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document.

    Null or empty text gives one encoding with no token ids, and long text is not truncated. Duplicate rows get
    identical samples. Empty input gives empty output, and extra columns are dropped regardless of name.
    """
    tune_session(spark)
    return sample_segmentations(docs, vocabulary_file(SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_overlap),
    ("sentencepiece", as_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchDir(spark)
        docs = scratch.save(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
