"""Exact substring deduplication: find and remove repeated passages using a depth-limited suffix sort.

Two suffixes match only if their first ``size`` bytes are equal, so the sort stops at that depth,
and groups of equal suffixes are exactly the repeated windows. Shuffling every suffix would move far
more data than the corpus itself, so candidates are pruned in stages, with no false negatives:

1. Suffixes are bucketed by minimizer. Only counts are shuffled, and a run of suffixes that is
   alone in its bucket is unique.
2. The remaining runs are shuffled with their bytes, with identical runs aggregated into one segment and
   a count. Skewed buckets are split using a longer minimizer, up to the whole window.
3. Each bucket is sorted with an MSD radix sort over the raw bytes.

Every stage outputs the *unique* ranges, and the repeated ranges are their complement. This avoids
joining a passage with a billion copies back to each of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardflow.llm.batches import (
    Batches,
    CheckpointManager,
    batch_by_size,
    map_batches,
    text_bytes,
)
from wardflow.llm.sieve import make_temp_column_name
from wardflow.llm.suffix_sort import (
    MAX_CHUNK_BYTES,
    compute_minimizer_runs,
    find_unique_windows,
)

MAX_WINDOW_BYTES = MAX_CHUNK_BYTES // 4
WINDOWS_PER_CHUNK = MAX_CHUNK_BYTES // 4
SUFFIXES_PER_SORT = 1 << 17

# ``variant`` is a hash of the text that distinguishes rows with the same id.
_DOC_KEY_FIELDS = {"doc_id": pa.int64(), "variant": pa.int32()}
_RANGE_SCHEMA = pa.schema({**_DOC_KEY_FIELDS, "start": pa.int32(), "count": pa.int32()})
_RUN_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "copies": pa.int64(),
        **_DOC_KEY_FIELDS,
        "start": pa.int32(),
        "count": pa.int32(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "copies": pa.int64(),
        **_DOC_KEY_FIELDS,
        "start": pa.int32(),
        "bytes": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"removed_spans": pa.list_(_SPAN_TYPE), "kept_bytes": pa.binary()}
)


def with_repeated_spans(
    docs: DataFrame,
    size: int = 200,
    whole_characters: bool = False,
    bucket_segments: int = 1000,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the text's UTF-8 bytes with all repeated windows removed.

    A window of ``size`` bytes is repeated if it also occurs at any other position, in the same row or another,
    including overlaps. All occurrences are removed. Spans are maximal, sorted byte ranges with an
    exclusive ``end``. With ``whole_characters``, they are widened so that the remaining bytes are valid UTF-8.
    Buckets with more than ``bucket_segments`` distinct segments are split further, which reduces
    skew without changing the result.

    Returns one row per input row, including rows with null or duplicate ids. Every window of a duplicate row
    counts as repeated. Nothing is removed from null texts or texts shorter than a window, and long texts are
    searched in full. Empty input gives empty output. Other columns pass through, unless their names collide
    with the two added columns.
    """
    if not 1 <= size <= MAX_WINDOW_BYTES:
        raise ValueError(f"size must lie between 1 and {MAX_WINDOW_BYTES}")
    spark = docs.sparkSession
    doc_key = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_bytes()).alias("variant"),
    ]
    texts = docs.select(
        *doc_key,
        text_bytes().alias("bytes"),
        F.lit(0).alias("start"),
        F.lit(1).alias("copies"),
    )
    texts = texts.where(F.length("bytes") >= size)
    gram, *longer_grams = _get_minimizer_lengths(size)

    with CheckpointManager(spark) as checkpoints:
        runs = map_batches(
            texts,
            partial(_emit_minimizer_runs, size=size, gram=gram, schema=_RUN_SCHEMA),
            _RUN_SCHEMA,
        )
        unique_by_minimizer = checkpoints.save(
            _merge_ranges_per_document(
                _sum_copies_by_key(runs, "key").where("copies = 1")
            )
        )

        candidates = _with_unique_ranges(
            texts, unique_by_minimizer, F.col("doc_id"), F.col("variant"), "unique"
        )
        segments, unskewed_dfs = (
            checkpoints.save(_build_segments(candidates, size, gram)),
            [],
        )
        for gram in longer_grams:
            skewed_keys = checkpoints.save(
                segments.groupBy("key").count().where(F.col("count") > bucket_segments)
            )
            if skewed_keys.isEmpty():
                break
            unskewed_dfs.append(segments.join(skewed_keys, "key", "left_anti"))
            segments = checkpoints.save(
                _build_segments(
                    segments.join(skewed_keys, "key", "left_semi"), size, gram
                )
            )

        buckets = (
            reduce(DataFrame.unionByName, [*unskewed_dfs, segments])
            .repartition("key")
            .sortWithinPartitions("key")
        )
        unique_by_sort = map_batches(
            buckets.select(_SEGMENT_SCHEMA.names),
            partial(_find_unique_ranges, size=size),
            _RANGE_SCHEMA,
        )
        minimizer_ranges = unique_by_minimizer.selectExpr(
            *_DOC_KEY_FIELDS, "inline(unique)"
        ).selectExpr(*_DOC_KEY_FIELDS, "start", "end - start AS count")
        unique_df = CheckpointManager(spark).save(
            _merge_ranges_per_document(minimizer_ranges.unionByName(unique_by_sort))
        )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, unique_ranges: pa.Array) -> pa.Array:
        return _remove_repeated_spans(texts, unique_ranges, size, whole_characters)

    temp_col = make_temp_column_name(docs)
    result_df = _with_unique_ranges(docs, unique_df, *doc_key, temp_col).withColumn(
        temp_col, remove_spans(text_bytes(), F.col(temp_col))
    )
    return result_df.withColumns(
        {field.name: F.col(temp_col)[field.name] for field in _REMOVAL_RESULT_TYPE}
    ).drop(temp_col)


def remove_repeated_passages(
    docs: DataFrame, size: int = 200, length_column: str | None = None
) -> DataFrame:
    """Remove repeated passages from ``text`` at character boundaries. Rows without any are unchanged.

    ``length_column`` names a character count column to update for modified rows. No rows are dropped, even if their
    text becomes empty, as it does for duplicate rows at least one window long. Null text stays null, long texts are
    searched in full, and empty input gives empty output. Other columns pass through, regardless of their names.
    """
    required_cols = ("doc_id", "text")
    aliased_df = docs.toDF(
        *(
            name if name in required_cols else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    deduped_df = with_repeated_spans(aliased_df, size, whole_characters=True)
    updates = {
        "text": F.col("kept_bytes").cast("string"),
        length_column: F.length(F.col("kept_bytes").cast("string")),
    }
    columns = (
        (
            F.when(F.size("removed_spans") > 0, updates[name]).otherwise(F.col(alias))
            if name in updates
            else F.col(alias)
        )
        for name, alias in zip(docs.columns, aliased_df.columns)
    )
    return deduped_df.select(*columns).toDF(*docs.columns)


def _get_minimizer_lengths(size: int) -> list[int]:
    """Return minimizer lengths from about a third of the window to its full size. Each makes runs about 5x shorter."""
    lengths = [max(1, size * 8 // 25)]
    while lengths[-1] < size:
        lengths.append(size - (size - lengths[-1]) // 5)
    return lengths


def _build_segments(df: DataFrame, size: int, gram: int) -> DataFrame:
    segments = map_batches(
        df,
        partial(_emit_minimizer_runs, size=size, gram=gram, schema=_SEGMENT_SCHEMA),
        _SEGMENT_SCHEMA,
    )
    return _sum_copies_by_key(segments, "key", "bytes")


def _sum_copies_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The other columns are only meaningful where the sum is 1."""
    other_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _merge_ranges_per_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint window ranges into the sorted array ``unique``, merging adjacent ranges."""
    endpoints = ranges.groupBy(*_DOC_KEY_FIELDS).agg(
        F.collect_list("start").alias("starts"),
        F.collect_list(F.col("start") + F.col("count")).alias("ends"),
    )
    starts = F.sort_array(F.array_except("starts", "ends"))
    ends = F.sort_array(F.array_except("ends", "starts"))
    return endpoints.select(
        *_DOC_KEY_FIELDS,
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("unique"),
    )


def _with_unique_ranges(
    df: DataFrame,
    unique_df: DataFrame,
    doc_id: Column,
    variant: Column,
    output_col: str,
) -> DataFrame:
    lookup_df = unique_df.toDF(f"{output_col}_id", f"{output_col}_variant", output_col)
    join_condition = doc_id.eqNullSafe(lookup_df[0]) & (variant == lookup_df[1])
    return df.join(lookup_df, join_condition, "left").drop(*lookup_df.columns[:2])


def _emit_minimizer_runs(
    batches: Batches, size: int, gram: int, schema: pa.Schema
) -> Batches:
    """Yield minimizer runs for windows not already marked ``unique``, including ``bytes`` if the schema has it."""
    for batch in batches:
        starts = batch["start"].to_numpy()
        copies = batch["copies"].to_numpy().astype(np.int64)
        for chunks in batch_by_size(
            _iter_candidate_chunks(batch, size),
            lambda chunk: len(chunk[2]),
            WINDOWS_PER_CHUNK // 2,
        ):
            rows, offsets, texts = zip(*chunks)
            runs = compute_minimizer_runs(texts, size, gram)
            row = np.array(rows)[runs.text]
            start = starts[row] + np.array(offsets)[runs.text] + runs.start
            location_cols = [
                *(batch[name].take(row) for name in _DOC_KEY_FIELDS),
                start,
            ]
            if "bytes" in schema.names:
                spans = zip(
                    runs.text.tolist(),
                    runs.start.tolist(),
                    (runs.start + runs.count + size - 1).tolist(),
                )
                yield pa.record_batch(
                    [
                        runs.key,
                        copies[row],
                        *location_cols,
                        [texts[i][a:b] for i, a, b in spans],
                    ],
                    schema,
                )
            else:
                yield pa.record_batch(
                    [runs.key, copies[row] * runs.places, *location_cols, runs.count],
                    schema,
                )


def _iter_candidate_chunks(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(row index, offset, bytes)`` for bounded-size chunks that cover each candidate window exactly once."""
    ranges_by_row = (
        batch["unique"].to_pylist()
        if "unique" in batch.schema.names
        else [None] * len(batch)
    )
    for row, (value, unique_ranges) in enumerate(zip(batch["bytes"], ranges_by_row)):
        text = value.as_py()
        for start, end in _iter_candidate_ranges(unique_ranges, len(text) - size + 1):
            for offset in range(start, end, WINDOWS_PER_CHUNK):
                yield row, offset, text[
                    offset : min(end, offset + WINDOWS_PER_CHUNK) + size - 1
                ]


def _iter_candidate_ranges(
    unique_ranges: list[dict] | None, num_windows: int
) -> Iterator[tuple[int, int]]:
    endpoints = [
        0,
        *(
            endpoint
            for span in unique_ranges or ()
            for endpoint in (span["start"], span["end"])
        ),
        num_windows,
    ]
    return (
        (start, end)
        for start, end in zip(endpoints[::2], endpoints[1::2])
        if start < end
    )


def _find_unique_ranges(batches: Batches, size: int) -> Batches:
    segments = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buckets = (list(bucket) for _, bucket in groupby(segments, itemgetter(0)))
    for bucket_batch in batch_by_size(
        buckets,
        lambda bucket: sum(len(row[-1]) - size + 1 for row in bucket),
        SUFFIXES_PER_SORT,
    ):
        keys, copies, doc_ids, variants, starts, texts = zip(
            *(row for bucket in bucket_batch for row in bucket)
        )
        segment, start, count = find_unique_windows(
            texts, np.array(keys), np.array(copies), size
        )
        doc_key = [
            pa.array(values, dtype).take(segment)
            for values, dtype in zip((doc_ids, variants), _DOC_KEY_FIELDS.values())
        ]
        yield pa.record_batch(
            [*doc_key, np.array(starts)[segment] + start, count], _RANGE_SCHEMA
        )


def _remove_repeated_spans(
    texts: pa.Array, ranges_by_row: pa.Array, size: int, whole_characters: bool
) -> pa.Array:
    results = []
    for value, unique_ranges in zip(texts, ranges_by_row.to_pylist()):
        text, endpoints = value.as_py(), []
        for start, range_end in _iter_candidate_ranges(
            unique_ranges, len(text) - size + 1
        ):
            end = range_end + size - 1
            while (
                whole_characters
                and start > 0
                and _is_utf8_continuation_byte(text[start])
            ):
                start -= 1
            while (
                whole_characters
                and end < len(text)
                and _is_utf8_continuation_byte(text[end])
            ):
                end += 1
            if endpoints and start <= endpoints[-1]:
                endpoints[-1] = end
            else:
                endpoints += [start, end]
        kept_bytes = b"".join(
            text[a:b]
            for a, b in zip([0, *endpoints[1::2]], [*endpoints[::2], len(text)])
        )
        results.append((list(zip(endpoints[::2], endpoints[1::2])), kept_bytes))
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _is_utf8_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80
