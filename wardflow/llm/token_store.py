"""Store a corpus as a single stream of token ids, in binary shards with random access to every token.

A store is a directory with the shards in ``shards/`` and a Parquet table ``manifest`` that lists each
shard's offset in the stream. Every task attempt writes uniquely named files, and only files from
successful attempts are added to the manifest, so a lost executor can't corrupt a store. The directory
must be on a file system that both Spark and ``pyarrow.fs`` can open.

A shard is an array of little-endian 64-bit words::

    MAGIC; number of documents; number of leading documents with a null id;
    each document's id; each document's end offset in tokens; the tokens as a directly addressable code
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import addressable_codes
from wardflow.llm.addressable_codes import WORD_DTYPE
from wardflow.llm.batches import (
    Batches,
    CheckpointManager,
    to_binary_array,
    batch_by_size,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    text_bytes,
)
from wardflow.llm.vocabularies import TextEncoder
from wardflow.sources.folders import StoragePath

MAGIC = int.from_bytes(b"WFDAC001", "little")
HEADER_WORDS = 3
PAGE_WORDS = 512
# Positions are matched to shards with an equi-join on range buckets of this many tokens.
LOOKUP_RANGE_TOKENS = 1 << 18

_MANIFEST_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "n_docs": pa.int64(),
        "file": pa.string(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKEN_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})


def write_token_store(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 4 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the tokens in ``doc_id`` order, and return the manifest.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
    duplicate ids are ordered by text hash. A shard is closed once it reaches ``shard_tokens`` tokens;
    documents are never split across shards, regardless of length. Other columns are ignored. Empty input
    produces a store with no shards. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    if StoragePath(spark, f"{store_path}/manifest").exists():
        raise FileExistsError(f"{store_path} already holds a token store")
    broadcast_encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    root = str(StoragePath(spark, store_path))

    def write_partition(batches: Batches) -> Batches:
        return _write_shards(
            _encode_batches(batches, broadcast_encoder.value, end_id),
            root,
            shard_tokens,
        )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    with CheckpointManager(spark) as checkpoints:
        shards_df = checkpoints.save(
            map_batches(
                texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
                    *sort_keys
                ),
                write_partition,
                _MANIFEST_SCHEMA,
            )
        )
        # The unpartitioned window sees only one row per task, regardless of corpus size.
        task_totals_df = shards_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        task_offsets_df = task_totals_df.select(
            "task",
            (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias(
                "earlier"
            ),
        )
        manifest_df = shards_df.join(task_offsets_df, "task").selectExpr(
            "file", "earlier + start AS start", "n_tokens", "n_docs"
        )
        manifest_df.write.parquet(f"{store_path}/manifest")
    return read_manifest(spark, store_path)


def read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per shard: ``file``, its ``start`` offset in the stream, ``n_tokens`` and ``n_docs``."""
    return spark.read.parquet(f"{store_path}/manifest")


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` packed as little-endian uint32."""
    shards_df = read_manifest(spark, store_path).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        shards_df,
        partial(_read_shards, root=str(StoragePath(spark, store_path))),
        _DOCUMENT_SCHEMA,
    )


def lookup_tokens(positions_df: DataFrame, store_path: str) -> DataFrame:
    """Look up the ``token_id`` at each ``position`` in the stream, without decoding adjacent tokens.

    Null and out-of-range positions are dropped, and duplicate positions return one row per occurrence.
    An empty input or store returns no rows. Other columns are ignored.
    """
    spark = positions_df.sparkSession
    buckets_expr = f"sequence(start DIV {LOOKUP_RANGE_TOKENS}, (start + n_tokens - 1) DIV {LOOKUP_RANGE_TOKENS})"
    shards_df = read_manifest(spark, store_path).withColumn(
        "stretch", F.explode(F.expr(buckets_expr))
    )
    lookups_df = positions_df.selectExpr(
        "CAST(position AS bigint)", f"position DIV {LOOKUP_RANGE_TOKENS} AS stretch"
    )
    matched_df = lookups_df.join(shards_df, "stretch").where(
        "position >= start AND position < start + n_tokens"
    )
    by_file_df = (
        matched_df.hint("rebalance", "file")
        .sortWithinPartitions("position")
        .select("file", "start", "position")
    )
    return map_batches(
        by_file_df,
        partial(_lookup_token_batches, root=str(StoragePath(spark, store_path))),
        _TOKEN_SCHEMA,
    )


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _encode_batches(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[_EncodedBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            # Copy the doc ids so that the batch's buffer, which also holds the texts, can be freed.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            yield _EncodedBatch(
                doc_ids, np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)
            )


def _write_shards(
    encoded_batches: Iterator[_EncodedBatch], root: str, shard_tokens: int
) -> Batches:
    fs, store_path = _resolve_filesystem(root)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_batches in batch_by_size(
        encoded_batches, lambda batch: len(batch.ids), shard_tokens
    ):
        doc_ids = pa.concat_arrays([batch.doc_ids for batch in shard_batches])
        end_offsets = lengths_to_offsets(
            np.concatenate([batch.lengths for batch in shard_batches])
        )[1:]
        file_name = f"shards/{partition_id:05d}-{start:012d}-{uuid.uuid4().hex}.dac"
        fs.create_dir(f"{store_path}/shards")
        with fs.open_output_stream(f"{store_path}/{file_name}") as stream:
            stream.write(
                np.array([MAGIC, len(doc_ids), doc_ids.null_count], WORD_DTYPE)
            )
            stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            stream.write(end_offsets.astype(WORD_DTYPE))
            stream.write(
                addressable_codes.encode(
                    np.concatenate([batch.ids for batch in shard_batches])
                )
            )
        yield pa.record_batch(
            [[partition_id], [start], [end_offsets[-1]], [len(doc_ids)], [file_name]],
            _MANIFEST_SCHEMA,
        )
        start += int(end_offsets[-1])


def _read_shards(batches: Batches, root: str) -> Batches:
    fs, store_path = _resolve_filesystem(root)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{store_path}/{shard['file']}") as stream:
            words = np.frombuffer(stream.read(), WORD_DTYPE)
        doc_count, null_id_count = _parse_header(words, shard["file"])
        doc_ids, end_offsets, encoded_tokens = np.split(
            words[HEADER_WORDS:], [doc_count, 2 * doc_count]
        )
        offsets = np.append(0, end_offsets.astype(np.int64))
        doc_ids = pa.array(
            doc_ids.view("<i8"), mask=np.arange(doc_count) < null_id_count
        )
        ids = to_binary_array(
            addressable_codes.decode(encoded_tokens).astype("<u4", copy=False), offsets
        )
        yield pa.record_batch(
            [doc_ids, shard["start"] + offsets[:-1], np.diff(offsets), ids],
            _DOCUMENT_SCHEMA,
        )


def _lookup_token_batches(batches: Batches, root: str) -> Batches:
    fs, store_path = _resolve_filesystem(root)
    for batch in batches:
        shard_starts, first_rows = np.unique(
            batch["start"].to_numpy(), return_index=True
        )
        for shard_start, first_row, positions in zip(
            shard_starts,
            first_rows,
            np.split(batch["position"].to_numpy(), first_rows[1:]),
        ):
            file_name = batch["file"][first_row].as_py()
            with fs.open_input_file(f"{store_path}/{file_name}") as stream:
                reader = _PagedWordReader(stream)
                data_offset = HEADER_WORDS + 2 * _parse_header(reader, file_name)[0]
                ids = addressable_codes.decode_values_at(
                    reader, positions - shard_start, data_offset
                )
            yield pa.record_batch([positions, ids.astype(np.int64)], _TOKEN_SCHEMA)


class _PagedWordReader:
    """Random-access reader for a file's 64-bit words that reads only the pages it needs."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream

    def take(self, indices: np.ndarray) -> np.ndarray:
        page_ids, offsets_in_page = np.divmod(indices, PAGE_WORDS)
        unique_page_ids = np.unique(page_ids)
        page_data = b"".join(
            self._stream.read_at(8 * PAGE_WORDS, 8 * PAGE_WORDS * page_id)
            for page_id in unique_page_ids.tolist()
        )
        return np.frombuffer(page_data, WORD_DTYPE)[
            np.searchsorted(unique_page_ids, page_ids) * PAGE_WORDS + offsets_in_page
        ]


def _parse_header(
    words: addressable_codes.WordSource, file_name: str
) -> tuple[int, int]:
    magic, doc_count, null_id_count = words.take(np.arange(HEADER_WORDS)).tolist()
    if magic != MAGIC:
        raise ValueError(f"{file_name} is no token shard")
    return doc_count, null_id_count


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    # Spark doesn't URL-encode local paths, so they must be passed as plain paths rather than URIs.
    return FileSystem.from_uri(root.removeprefix("file:"))
