import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    read_parquet_rows,
    copy_with_flipped_holdout_labels,
    words,
)
from wardflow.llm import jobs
from wardflow.llm.quality import (
    fit_bradley_terry,
    fit_ranker,
    build_preference_pairs,
    rank_quality,
    with_features,
)


def make_noisy_text(seed, noise_fraction):
    return " ".join(
        word + "###" * (i < 100 * noise_fraction)
        for i, word in enumerate(words(seed, 100))
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    assert fit_bradley_terry(
        differences * np.where(first_preferred, 1, -1)[:, None], 1e-6
    ) == pytest.approx(true_weights, abs=0.1)


@pytest.mark.side_by_side
def test_preference_pairs_are_ordered_by_quality_and_bounded_in_count(spark):
    rows = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(600)),
        (None, 1),
        (700, None),
        (701, 5),
    ]
    pairs = build_preference_pairs(labels(spark, rows)).collect()
    assert 600 < len(pairs) <= 1200
    assert all(
        better % 3 > 0 and worse % 3 == 0 and max(better, worse) < 600
        for better, worse in pairs
    )


@pytest.mark.side_by_side
def test_ranks_from_pairs_without_labels_and_applies_quantile_threshold(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, make_noisy_text(doc_id, 1 - doc_id / 200)) for doc_id in range(200)],
    )
    pairs_df = spark.createDataFrame(
        [*((n + 30, n) for n in range(170)), (5, 999), (None, 1)],
        "better long, worse long",
    )
    ranked = sorted(rank_quality(docs_df, pairs=pairs_df, drop_share=0.25).collect())
    assert np.corrcoef([row.merit for row in ranked], range(200))[0, 1] > 0.9
    assert [row.kept for row in sorted(ranked, key=lambda row: row.merit)] == [
        False
    ] * 50 + [True] * 150
    assert len({row.merit for row in ranked}) == 200
    assert all(row.kept == (row.score > 0.5) for row in ranked)


@pytest.mark.side_by_side
def test_fit_ranker_on_all_pairs_matches_gradient_descent(spark):
    features_df = with_features(
        make_documents_df(
            spark, [(n, make_noisy_text(n, n * 7 % 24 / 24)) for n in range(24)]
        )
    )
    pairs = [(better, worse) for better in range(0, 24, 2) for worse in range(1, 24, 2)]
    features = np.array([row.features for row in sorted(features_df.collect())])
    differences = np.array(
        [features[better] - features[worse] for better, worse in pairs]
    )
    scale = np.maximum(np.sqrt((differences**2).mean(axis=0)), 1e-3)
    weights = np.zeros(len(scale))
    for _ in range(3000):
        misrank_probs = 1 / (1 + np.exp(differences / scale @ weights))
        weights += 0.2 * (
            misrank_probs @ (differences / scale) / len(pairs) - 0.05 * weights
        )
    fitted_weights = fit_ranker(
        features_df,
        spark.createDataFrame(pairs, "better long, worse long"),
        penalty=0.05,
    )
    assert fitted_weights * scale == pytest.approx(weights, abs=1e-6)


@pytest.mark.side_by_side
def test_scores_all_edge_case_rows(spark):
    rows = [(doc_id, make_noisy_text(doc_id, doc_id % 2)) for doc_id in range(100, 160)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        rows[0],
        (100, "same id"),
        (50, make_noisy_text(1, 0) * 500),
    ]
    labels_df = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(102, 140)])
    ranked = rank_quality(
        make_documents_df(
            spark, rows + edge_case_rows, features="clash", score="clash"
        ),
        labels_df,
    ).collect()
    assert sort_rows(row[:1] for row in ranked) == sort_rows(
        row[:1] for row in rows + edge_case_rows
    )
    assert all(0 <= row.score <= 1 for row in ranked)
    assert all(
        row.kept == (row.doc_id % 2 == 0) for row in ranked if (row.doc_id or 0) > 100
    )


@pytest.mark.side_by_side
def test_handles_empty_labels_or_documents(spark):
    unlabelled_df = rank_quality(
        make_documents_df(spark, [(1, "a"), (2, None)]), labels(spark, [])
    )
    assert [row.kept for row in unlabelled_df.collect()] == [True, True]
    assert (
        rank_quality(
            make_documents_df(spark, []), labels(spark, [(1, 1), (2, 0)])
        ).collect()
        == []
    )


@pytest.mark.side_by_side
def test_job_is_accurate_on_held_out_documents(spark, medium):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_scores(spark, medium).collect()
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    held_out = [
        (i, quality)
        for i, quality in read_parquet_rows(medium, "labels", "doc_id", "quality")
        if rows_by_id[i].held_out
    ]
    assert (
        np.mean(
            [rows_by_id[doc_id].predicted == quality for doc_id, quality in held_out]
        )
        > 0.95
    )
    merits, (quantile, threshold) = (
        sorted(row.merit for row in rows_by_id.values()),
        next(iter(rows_by_id.values()))[-2:],
    )
    min_kept_merit = merits[round(quantile * len(merits))]
    assert all(
        row.predicted == (row.merit >= min_kept_merit) == (row.merit > threshold)
        for row in rows_by_id.values()
    )


@pytest.mark.side_by_side
def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    flipped_df = jobs.quality_scores(
        spark, copy_with_flipped_holdout_labels(small, tmp_path)
    )
    assert sorted(flipped_df.collect()) == sorted(
        jobs.quality_scores(spark, small).collect()
    )
