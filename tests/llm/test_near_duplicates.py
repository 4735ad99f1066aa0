import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_text,
    words,
)
from wardflow.llm import jobs, jobs_sql, near_duplicates
from wardflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardflow.llm.odd_sketches import JaccardSimilarity


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        }
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows, width, threshold_percent):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if 100 * len(left & right) >= threshold_percent * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(original_words, seed, n_edits):
    rng = random.Random(seed)
    edited_words = list(original_words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = rng.choice(
            ["this", "that", f"new{seed}"]
        )
    return " ".join(edited_words)


def test_sketches_estimate_high_similarity_within_tolerance():
    similarity = JaccardSimilarity()
    rng = np.random.default_rng(0)
    for n_shared, tolerance in ((990, 0.01), (900, 0.025), (800, 0.04)):
        errors = []
        for _ in range(40):
            union = rng.integers(2**63, size=1000).astype(np.uint64)
            n_exclusive = (1000 - n_shared) // 2
            sketches = similarity.sketches(
                similarity.min_hashes([union[n_exclusive:], union[:-n_exclusive]])
            )
            errors.append(
                similarity.estimates(sketches[0], sketches[1:])[0] - n_shared / 1000
            )
        assert np.sqrt(np.mean(np.square(errors))) < tolerance
        assert min(errors) + n_shared / 1000 > similarity.lowest_estimate


def test_words_differing_in_any_byte_have_distinct_shingle_hashes():
    texts = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    texts += [b"b" + b"\0" * count for count in range(1, 20)]
    assert len(
        {shingles.item() for shingles in JaccardSimilarity().shingle_sets(texts)}
    ) == len(texts)


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 85, 9000), (5, 80, 100_000)]
)
@pytest.mark.side_by_side
def test_groups_match_brute_force(spark, width, percent, block_shingles):
    chain_words = [f"w{i}" for i in range(400)]
    threshold_words = [f"t{i}" for i in range(100 + width - 1)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "É",
        "é",
        make_text(1, 30_000),
        make_text(1, 29_000),
    ]
    texts += [apply_random_edits(words(2, 120), seed, seed % 7) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{make_text(3, 80)} {make_text(seed, seed % 30)}" for seed in range(100, 150)
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[100 - percent :]),
        " ".join(threshold_words[: percent - 101]),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -20),
        (None, make_text(4, 50)),
        (900, make_text(4, 50)),
        (901, make_text(5, 50)),
    ]
    rows += [
        (902, make_text(4, 50)),
        (902, make_text(5, 51)),
        (902, None),
        (903, "twice"),
        (903, "twice"),
    ]
    docs_df = make_documents_df(spark, rows, n_shingles="clash", kept="clash")
    groups_df = find_near_duplicate_groups(
        docs_df, JaccardSimilarity(width, percent / 100), block_shingles
    )
    assert sort_rows(groups_df.collect()) == sort_rows(
        brute_force_near_duplicates(rows, width, percent)
    )


@pytest.mark.side_by_side
def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    expected = [(1, make_text(1, 100)), (4, None), (5, ""), (None, "no id")]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            (1, make_text(1, 100)),
            (2, make_text(1, 100)),
            (3, make_text(1, 97)),
        ],
        kept="mine",
    )
    assert sort_rows(drop_near_duplicates(docs_df).collect()) == sort_rows(
        (*row, "mine") for row in expected
    )


@pytest.mark.side_by_side
def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_job_matches_reference_sql(spark, small):
    conn = duckdb.connect()
    conn.read_parquet(f"{small}/documents.parquet").create_view("documents")
    expected = conn.sql(jobs_sql.NEAR_DUPLICATES).fetchall()
    assert not all(kept for *_, kept in expected)
    assert sort_rows(jobs.near_duplicates(spark, small).collect()) == sort_rows(
        expected
    )


def test_sketches_prune_templated_text_comparisons_without_missing_duplicates(
    spark, monkeypatch
):
    def spy_compare_blocks(tiles, similarity, compare=near_duplicates._compare_blocks):
        tile_row_counts.append(tiles.count())
        return compare(tiles, similarity)

    rng = random.Random(5)
    paragraphs = [make_text(seed, 30) for seed in range(20)]
    tile_row_counts = []
    rows = [
        (n, " ".join(paragraphs[i] for i in sorted(rng.sample(range(20), 12))))
        for n in range(400)
    ]
    monkeypatch.setattr(near_duplicates, "_compare_blocks", spy_compare_blocks)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        JaccardSimilarity(3, 0.82),
        block_shingles=20_000,
    ).collect()
    assert sort_rows(groups) == sort_rows(brute_force_near_duplicates(rows, 3, 82))
    assert not all(row.kept for row in groups) and tile_row_counts[0] < 12 * len(rows)
