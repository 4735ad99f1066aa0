"""Shuffle-free column operators for byte-level BPE encoding and decoding."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.batches import Item, apply_text_udf
from wardflow.llm.byte_pair_stream import MergeList, StreamDecoder, StreamEncoder

# Bytes fed to the encoder or decoder per call. Together with the merge list's lookahead, this bounds working memory.
CHUNK_BYTES = 1 << 16


def load_merges(spark: SparkSession, path: str) -> Broadcast[MergeList]:
    """Load a ``tokenizers`` or ``.tiktoken`` file, compute its lookahead, and broadcast it to the executors.

    A ``.tiktoken`` file defines no pre-tokenizer pattern or special tokens, so the standard byte-level pattern
    is used, with no special tokens.
    """
    return spark.sparkContext.broadcast(MergeList(path))


def encode_texts(docs: DataFrame, merges: Broadcast[MergeList]) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (packed little-endian unsigned 32-bit integers) and the count ``n_tokens``.

    The ids match the ``tokenizers`` library's output without adding special tokens, truncation or padding.
    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Texts and words of any length are
    encoded in full. All rows are preserved, including duplicates, and empty input yields empty output. Existing
    ``ids`` and ``n_tokens`` columns are overwritten.
    """

    def encode(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                b"".join(_feed_chunks(StreamEncoder(merges.value).feed, text))
                for text in texts
            ],
            pa.binary(),
        )

    encoded_df = docs.withColumn(
        "ids", apply_text_udf(docs.sparkSession, encode, pa.binary())
    )
    return encoded_df.withColumn("n_tokens", F.expr("length(ids) div 4"))


def decode_ids(encoded_df: DataFrame, merges: Broadcast[MergeList]) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null or empty ids yield an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    All rows are preserved, including long and duplicate rows, and empty input yields empty output. An existing
    ``decoded`` column is overwritten.
    """

    def decode(rows: list[bytes]) -> pa.Array:
        return pa.array(
            [
                "".join(_feed_chunks(StreamDecoder(merges.value).feed, ids))
                for ids in rows
            ],
            pa.string(),
        )

    return encoded_df.withColumn(
        "decoded",
        apply_text_udf(encoded_df.sparkSession, decode, pa.string(), column="ids"),
    )


def _feed_chunks(feed: Callable[[bytes, bool], Item], data: bytes) -> Iterator[Item]:
    for start in range(0, len(data), CHUNK_BYTES):
        yield feed(data[start : start + CHUNK_BYTES], start + CHUNK_BYTES >= len(data))
