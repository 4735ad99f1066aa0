import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_text,
    read_parquet_rows,
)
from wardflow.llm import jobs
from wardflow.llm.repeated_passages import with_repeated_spans, remove_repeated_passages
from wardflow.llm.suffix_sort import compute_minimizer_runs, find_unique_windows


def get_sliding_windows(text, size):
    return [text[start : start + size] for start in range(len(text) - size + 1)]


def brute_force_repeated_passages(rows, size):
    """Yield each row's ID, removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in get_sliding_windows(text, size)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(get_sliding_windows(text, size)):
            if counts[window] > 1:
                removal_mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=20, max_size=70).map(str.encode),
        min_size=1,
        max_size=5,
    ),
    st.data(),
)
def test_minimizer_bucketing_and_suffix_sort_find_exactly_the_unique_windows(
    texts, data
):
    size = data.draw(st.integers(1, 20))
    runs = compute_minimizer_runs(texts, size, gram=data.draw(st.integers(1, size)))
    order = np.argsort(runs.key)
    segments = [
        texts[runs.text[run]][runs.start[run] :][: runs.count[run] + size - 1]
        for run in order
    ]
    counts = Counter(
        window for text in texts for window in get_sliding_windows(text, size)
    )
    assert (
        Counter(
            window
            for segment in segments
            for window in get_sliding_windows(segment, size)
        )
        == counts
    )

    unique_ranges = zip(
        *find_unique_windows(segments, runs.key[order], np.ones(len(order)), size)
    )
    unique_windows = [
        window
        for run, start, count in unique_ranges
        for window in get_sliding_windows(segments[run], size)[start : start + count]
    ]
    assert sorted(unique_windows) == sorted(
        window for window, count in counts.items() if count == 1
    )
    for run, segment in zip(order, segments):
        if runs.places[runs.key == runs.key[run]].sum() == 1:
            assert all(
                counts[window] == 1 for window in get_sliding_windows(segment, size)
            )


@pytest.mark.parametrize("size", [21, 200])
@pytest.mark.side_by_side
def test_skewed_buckets_and_edge_case_rows_match_brute_force(spark, size):
    passage = make_text(1, 90)
    rng = random.Random(size)
    full_window = rng.randbytes(size).hex()[:size]
    short_window = rng.randbytes(size).hex()[: size - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * (size + 1),
        "y" * size,
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{short_window}>",
        f"[{short_window}]",
    ]
    texts += [
        f"{make_text(seed, 30)} {passage[: rng.randrange(600)]} {make_text(-seed - 99, 30)}"
        for seed in range(10, 50)
    ]
    texts.append(
        f"{make_text(2, 9500)} {passage} {make_text(3, 12_000)} {make_text(2, 80)}"
    )
    rows = [
        *enumerate(texts),
        (None, make_text(4, 99)),
        (None, make_text(5, 99)),
        (3, make_text(6, 99)),
        *[(99, make_text(7, 60))] * 2,
    ]
    conflicting_columns = {
        "kept_bytes": 1,
        "variant": 2,
        "unique": 3,
        "bytes": 4,
        "start": 5,
    }
    results = with_repeated_spans(
        make_documents_df(spark, rows, **conflicting_columns), size, bucket_segments=3
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeated_passages(rows, size))
    assert {(row.variant, row.unique, row.bytes, row.start) for row in results} == {
        (2, 3, 4, 5)
    }


@pytest.mark.side_by_side
def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # In UTF-8, é and è share their first byte, and © and é share their last byte.
    rows = [
        (1, "one ©0123456789é two"),
        (2, "uno é0123456789è dos"),
        (3, None),
        (4, "untouched text"),
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows, others="kept", kept_bytes=7), size=10
    )
    expected = [(1, "one  two"), (2, "uno  dos"), (3, None), (4, "untouched text")]
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (*row, "kept", 7) for row in expected
    ]


@pytest.mark.side_by_side
def test_empty_table_returns_no_rows(spark):
    assert with_repeated_spans(make_documents_df(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_job_matches_brute_force(spark, small):
    rows = read_parquet_rows(small, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_repeated_passages(rows, 200)
        )
    ]
    assert sort_rows(jobs.repeated_passages(spark, small).collect()) == sort_rows(
        expected
    )
