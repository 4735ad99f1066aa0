"""Readers for the Parquet tables of a corpus, which are stored in a single directory.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)``, ``embeddings(vec_id, embedding)`` and ``conversations(conv_id, turn, role, text)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.batches import tune_session


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. Also tunes the Spark session, which corpus jobs are assumed to own."""
    tune_session(spark)
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a boolean column that flags the 20% of documents whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").where(~held_out())
