import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_toxic_text,
    make_text,
    read_parquet_rows,
    copy_with_flipped_holdout_labels,
)
from wardflow.llm import jobs
from wardflow.llm.convolution import ModelConfig, ConvolutionalClassifier
from wardflow.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            (seed, make_toxic_text(seed) if seed % 5 == 0 else make_text(seed, 40))
            for seed in range(400)
        ],
    )
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 1), (9999, 1)]
    return fit_toxicity(
        docs_df,
        labels(
            spark,
            [*((seed, int(seed % 5 == 0)) for seed in range(400)), *edge_case_labels],
        ),
    )


def test_gradients_match_finite_differences():
    config = ModelConfig(table_bits=10, filters=2, steps=3, label_noise=0.02)
    texts = [make_toxic_text(seed, 6).encode() for seed in range(6)]
    targets = np.arange(6) % 2
    keys, bounds = config.keys(texts)
    classifier = ConvolutionalClassifier.fit(
        np.split(keys, bounds[1:-1]), targets, config
    )
    classifier.table[1:] = 0.3 * np.random.default_rng(0).standard_normal(
        classifier.table[1:].shape
    )
    classifier.biases[:] = 0.5

    def compute_loss():
        noisy_probs = 0.02 + 0.96 * classifier.scores(texts)
        return -np.log(np.where(targets, noisy_probs, 1 - noisy_probs)).mean()

    gradients = classifier.gradients(
        np.split(keys, bounds[1:-1]), targets, sharpness=1e5
    )
    for param, gradient in zip(
        [
            classifier.kernels,
            classifier.biases,
            classifier.weights,
            classifier.intercept,
        ],
        gradients.dense,
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        param[index] -= 1e-3

    key_index, dim = np.unravel_index(
        np.abs(gradients.embeddings[1:]).argmax(), gradients.embeddings[1:].shape
    )
    base_loss = compute_loss()
    classifier.table[
        np.ravel(config.rows(gradients.keys[1:][[key_index]])), dim
    ] += 1e-3
    assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
        gradients.embeddings[1:][key_index, dim], rel=0.05
    )


def test_scores_match_reference_forward_pass(model):
    config = model.architecture
    for text in (
        b"",
        b"zorp",
        make_toxic_text(900).encode(),
        make_text(901, 40).encode(),
    ):
        embeddings = [
            [
                min(a, b)
                for rows in zip(*config.rows(keys))
                for a, b in zip(*model.table[list(rows)])
            ]
            for keys in np.pad(config.keys([text])[0], ((2, 0), (0, 0)))
        ]
        logit = model.intercept[0]
        for kernel, bias, weight, width in zip(
            model.kernels, model.biases, model.weights, config.reach.sum(axis=1)
        ):
            activations = [
                sum(
                    a * b
                    for offset in range(width)
                    for a, b in zip(kernel[offset], embeddings[start + offset])
                )
                for start in range(len(embeddings) - 2)
            ]
            logit += weight * max(max(activations) + bias, 0)
        assert model.scores([text])[0] == pytest.approx(
            1 / (1 + np.exp(-logit)), abs=1e-5
        )


@pytest.mark.parametrize("steps, caught", [(0, 0), (400, 20)])
def test_detects_toxic_texts_only_after_training_even_with_very_long_example(
    steps, caught
):
    config = ModelConfig(steps=steps)
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else make_text(seed, 40)
        for seed in range(300)
    ] + [make_toxic_text(1, 20_000)]
    keys, bounds = config.keys([text.encode() for text in texts])
    classifier = ConvolutionalClassifier.fit(
        np.split(keys, bounds[1:-1]), (np.arange(301) % 5 == 0).astype(int), config
    )
    assert (
        classifier.scores(
            [make_toxic_text(seed).encode() for seed in range(1000, 1020)]
        )
        >= 0.5
    ).sum() == caught
    assert (
        classifier.scores([make_text(seed, 40).encode() for seed in range(1000, 1020)])
        < 0.5
    ).all()


def test_scores_untruncated_texts_and_unseen_inflections(model):
    long_text = make_text(7, 30_000)
    texts = [
        make_text(500, 40),
        "",
        long_text,
        f"{long_text} ZORP!",
        "such a grumblewitted thing",
        make_toxic_text(501),
    ]
    scores = model.scores([text.encode() for text in texts])
    assert (scores >= 0.5).tolist() == [False, False, False, True, True, True]
    assert [model.scores([text.encode()])[0] for text in texts] == pytest.approx(
        scores.tolist(), abs=1e-6
    )


@pytest.mark.side_by_side
def test_drops_only_toxic_rows_with_null_or_duplicate_ids(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    docs_df = make_documents_df(
        spark,
        [*clean_rows, (None, make_toxic_text(1)), (3, make_toxic_text(2))],
        lang="xx",
        score=1,
        row=2,
        rejected=3,
    )
    filtered_df = drop_toxic(docs_df, labels(spark, []), model)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, "xx", 1, 2, 3) for row in clean_rows
    )


@pytest.mark.side_by_side
def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"mild": (0.12, 0.32), "harsh": (0.67, 0.9), None: (0.1, 0.9)}
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    scored_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], ["doc_id", "lang", "score", "toxic"]
    )
    assert dict(calibrate_thresholds(scored_df, scored_df).collect()) == {
        "mild": 0.3,
        "harsh": 0.7,
        None: 0.5,
    }


@pytest.mark.side_by_side
def test_rejects_nothing_without_usable_training_examples(spark):
    docs_df = make_documents_df(
        spark, [(1, make_toxic_text(1)), (2, make_text(2, 40))], lang="xx"
    )
    untrained_model = fit_toxicity(
        docs_df, labels(spark, [(1, 1), (2, 0)]), max_bytes=10
    )
    assert untrained_model.scores([make_toxic_text(1).encode()])[0] < 0.5
    assert (
        classify_toxicity(
            make_documents_df(spark, [], lang="xx"), labels(spark, [])
        ).collect()
        == []
    )


@pytest.mark.side_by_side
def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    source = str(data_dir / "sf0.1")
    scored_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, source).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_by_id.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_by_id.values()
    )
    ground_truth = read_parquet_rows(source, "labels", "doc_id", "toxic")
    pairs = [
        (toxic, scored_by_id[doc_id].predicted)
        for doc_id, toxic in ground_truth
        if scored_by_id[doc_id].held_out
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.9


@pytest.mark.side_by_side
def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    flipped_df = jobs.toxicity_scores(
        spark, copy_with_flipped_holdout_labels(small, tmp_path)
    )
    assert sorted(flipped_df.collect()) == sorted(
        jobs.toxicity_scores(spark, small).collect()
    )


@pytest.mark.side_by_side
def test_lang_column_is_optional_and_session_config_is_unchanged(spark, model):
    original_conf = spark.conf.getAll
    filtered_df = drop_toxic(
        make_documents_df(spark, [(1, make_toxic_text(1)), (2, make_text(2, 40))]),
        labels(spark, [(1, 1)]),
        model,
    )
    assert [row.doc_id for row in filtered_df.collect()] == [
        2
    ] and spark.conf.getAll == original_conf
