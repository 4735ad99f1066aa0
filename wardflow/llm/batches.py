"""Helpers for running NumPy code on size-bounded slices of Arrow batches and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wardflow.sources.folders import ScratchDir
from wardflow.sources.shipping import ship_library

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text, so this keeps worker memory near 100 MB.
SLICE_BYTES = 2 << 20

EARLY_SHUFFLE_CLEANUP_CONF = "spark.wardflow.releaseShufflesEarly"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def tune_session(spark: SparkSession) -> None:
    """Configure a session dedicated to corpus processing. Operators never change session config unless this was called.

    Caps Arrow batches at the slice size, because Spark's default lets a batch of documents reach 64 MB and each task
    holds several off-heap copies of it. Also allows ``CheckpointManager`` to clean up shuffle files early. Values
    already set on the session are preserved.
    """
    # A batch includes the row that exceeds the size limit, so leave headroom for that row.
    for key, value in {
        _ARROW_BATCH_BYTES_CONF: str(SLICE_BYTES * 15 // 16),
        EARLY_SHUFFLE_CLEANUP_CONF: "true",
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to the executors first."""
    ship_library(df.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused and would otherwise retain their peak memory through all later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run, from_arrow_schema(schema))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: pa.DataType,
    column: str = "text",
) -> Column:
    """Apply ``func`` to slices of a text or binary column as an Arrow UDF. Other columns never leave the JVM."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice].to_pylist()) for row_slice in iter_slices(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        text_bytes(column)
    )


def make_row_udf(
    spark: SparkSession, func: Callable[..., object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` row by row to small values, transferred in Arrow batches."""
    ship_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), return_type
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling up to ``limit`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class CheckpointManager(ScratchDir):
    """Checkpoint the intermediate tables of an operator with several corpus-sized shuffles.

    Once a step is checkpointed, its shuffle files are never read again. If ``EARLY_SHUFFLE_CLEANUP_CONF`` is enabled,
    they are removed immediately, so the operator needs disk space only for its largest step rather than all of them.
    This relies on a Spark setting that applies to the whole session while a checkpoint is being written.
    """

    def save(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        if conf.get(EARLY_SHUFFLE_CLEANUP_CONF, "false") != "true":
            return super().save(df)
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().save(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
