import random

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, sort_rows, make_text
from wardflow.llm import jobs, jobs_sql
from wardflow.llm.licenses import LICENSE_NOTICES, LicenseNotice, find_notices


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(phrase, seed):
    """Return the phrase with up to four random single-character edits."""
    rng, chars = random.Random(seed), list(phrase)
    for _ in range(seed % 5):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "l", " ", "é"])
    return "".join(chars)


@pytest.mark.side_by_side
def test_min_edit_distance_matches_brute_force(spark):
    notice = LicenseNotice("reserved", "All rights reserved", 2)
    rows = [
        (seed, f"a {add_typos(notice.phrase, seed)} d"[seed % 2 * 2 :])
        for seed in range(1500)
    ]
    for row in find_notices(make_documents_df(spark, rows), [notice]).collect():
        words = row.text.split()
        ngrams = (
            " ".join(words[start:end])
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        min_edits = min(
            distance(ngram, notice.phrase) for ngram in ngrams if len(ngram) > 12
        )
        assert [match.edits for match in row.notices] == [min_edits] * (
            min_edits <= 2
        ), row.text


def brute_force_matches(words, notice):
    """Yield each match's first word index and edit distance by comparing every word n-gram with the phrase."""
    ngrams = {
        (start, end): " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    }
    candidate_spans = (
        span
        for span, ngram in ngrams.items()
        if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits
    )
    matched_positions = set()
    for edits, (start, end) in sorted(
        (distance(ngrams[span], notice.phrase), span) for span in candidate_spans
    ):
        if (
            edits == 0
            or edits <= notice.max_edits
            and matched_positions.isdisjoint(range(start, end))
        ):
            matched_positions.update(range(start, end))
            yield start, edits


@pytest.mark.side_by_side
def test_all_license_notices_match_brute_force(spark):
    rng = random.Random(3)
    pairs = [
        (notice, rng.choice(LICENSE_NOTICES))
        for notice in LICENSE_NOTICES
        for _ in range(10)
    ]
    texts = [
        " ".join(add_typos(notice.phrase, rng.randrange(1000)) for notice in pair)
        for pair in pairs
    ]
    rows = find_notices(make_documents_df(spark, list(enumerate(texts)))).collect()
    for row in rows:
        expected = [
            (notice.phrase, *match)
            for notice in LICENSE_NOTICES
            for match in brute_force_matches(row.text.split(), notice)
        ]
        assert sorted(
            (match.phrase, match.first_word, match.edits) for match in row.notices
        ) == sorted(expected), row.text
    assert {match.phrase for row in rows for match in row.notices} == {
        notice.phrase for notice in LICENSE_NOTICES
    }


@pytest.mark.side_by_side
def test_match_offsets_refer_to_original_text(spark):
    text = "Über © – GNU  Generel\nPublic-Licence (v3); permit license; CC BY-NC, cc by"
    result = find_notices(
        make_documents_df(spark, [(1, text)], notices="clash", n_words="clash")
    ).first()
    assert [
        (match.first_word, match.label, match.edits, text[match.start : match.end])
        for match in result.notices
    ] == [
        (4, "gpl", 2, "Generel\nPublic-Licence"),
        (10, "cc-by", 0, "CC BY"),
        (10, "cc-by-nc", 0, "CC BY-NC"),
        (13, "cc-by", 0, "cc by"),
    ]
    assert result.n_words == 15


@pytest.mark.side_by_side
def test_rejects_short_phrases_and_handles_empty_inputs(spark):
    with pytest.raises(ValueError, match="too short"):
        LicenseNotice("none", "ab", 1)
    assert find_notices(make_documents_df(spark, [])).collect() == []
    assert (
        find_notices(make_documents_df(spark, [(1, "cc by")]), []).first().notices == []
    )


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.side_by_side
def test_job_base_phrase_counts_match_reference_sql(spark, medium, tmp_path, odd):
    source_dir = str(tmp_path) if odd else medium
    if odd:
        texts = [
            *EDGE_CASE_TEXTS,
            "cc by cc by_CC\0BY",
            "acc by cc bye cc byé",
            "all rights reservd",
            "All Rights, Reserved",
        ]
        rows = [
            *enumerate(texts),
            (None, "cc by"),
            (99, f"{make_text(1, 30_000)} general public license"),
        ]
        pq.write_table(
            make_documents_df(spark, rows).toArrow(), f"{source_dir}/documents.parquet"
        )
    conn = duckdb.connect()
    conn.read_parquet(f"{source_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(jobs_sql.BASE_PHRASE_POSITIONS)
    actual = jobs.license_notices(spark, source_dir).collect()
    assert sort_rows(
        [row[name] for name in expected.columns] for row in actual
    ) == sort_rows(expected.fetchall())
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in actual
    )
    assert any(row.labels and not row.base_labels for row in actual)
