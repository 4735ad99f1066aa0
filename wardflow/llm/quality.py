"""Rank documents by quality with a Bradley-Terry model and keep those above a quantile threshold.

A document's ``merit`` is a linear score over its text features. One document is preferred to another with
probability ``sigmoid(merit difference)``, so the weights are fit to preference pairs by logistic regression
on feature differences. Merit is only defined up to a constant, so the threshold is a quantile of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import to_list_array, apply_text_udf
from wardflow.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from wardflow.operators.running import RunningLast, RunningSum, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets
from wardflow.sources.folders import materialize

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "dividers": "|/\\<>[]{}_-=",
    "symbols": "#$%&*+@^~`",
}
WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_lines",
)
# Each ratio and its square root, followed by the log-scaled word count and mean word length.
FEATURE_COUNT = 2 * (len(BYTE_CLASSES) + len(WORD_RATIO_FEATURES)) + 2

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column of language-agnostic statistics over the full text. Null is treated as empty."""
    return docs.withColumn(
        "features",
        apply_text_udf(docs.sparkSession, _extract_features, pa.list_(pa.float32())),
    )


def build_preference_pairs(
    labels: DataFrame, num_rounds: int = 8, group_size: int = 4
) -> DataFrame:
    """Build ``(better, worse)`` id pairs from ``labels(doc_id, quality)``. Output size is linear in the input.

    In each of ``num_rounds`` rounds, documents are hashed into small groups, and every group containing both
    labels yields one pair. Rows with a null id, or a label other than 0 or 1, are ignored.
    """
    valid_labels = _clean_labels(labels)
    num_groups = max(1, ceil(valid_labels.count() / group_size))
    replicated = valid_labels.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(num_rounds)))
    )
    row_hash = F.xxhash64("draw", "doc_id")
    pairs = replicated.groupBy("draw", F.pmod(row_hash, F.lit(num_groups))).agg(
        F.min_by("doc_id", F.when(F.col("quality") == 1, row_hash)).alias("better"),
        F.min_by("doc_id", F.when(F.col("quality") == 0, row_hash)).alias("worse"),
    )
    return pairs.select("better", "worse").dropna()


def fit_ranker(
    features_df: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-3,
) -> list[float]:
    """Fit feature weights on a hash-based sample of up to ``max_pairs`` pairs.

    Pairs that reference a missing document are ignored. If no pairs remain, every weight is 0. Documents
    that share an id are deduplicated by taking the minimum feature vector.
    """
    sampled_pairs = F.broadcast(
        pairs.select("better", "worse")
        .orderBy(F.xxhash64("better", "worse"))
        .limit(max_pairs)
    )
    sampled_ids = sampled_pairs.select(
        F.explode(F.array("better", "worse")).alias("doc_id")
    )
    doc_features = (
        features_df.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    pair_features = sampled_pairs.join(
        doc_features.toDF("better", "ahead"), "better"
    ).join(doc_features.toDF("worse", "behind"), "worse")
    table = pair_features.toArrow().sort_by(
        [("better", "ascending"), ("worse", "ascending")]
    )
    better_features, worse_features = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("ahead", "behind")
    )
    return fit_bradley_terry(
        (better_features.astype(float) - worse_features).reshape(-1, FEATURE_COUNT),
        penalty,
    ).tolist()


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the mean of ``-log sigmoid(differences @ weights)``, with a ridge penalty, by damped Newton steps."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    scale = np.maximum(np.sqrt((differences**2).mean(axis=0)), 1e-3)
    scaled = differences / scale

    def compute_loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -scaled @ w).mean() + penalty / 2 * w @ w

    for _ in range(100):
        error_prob = 0.5 - 0.5 * np.tanh(scaled @ weights / 2)
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / len(
            scaled
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_prob @ scaled / len(scaled) - penalty * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def rank_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    pairs: DataFrame | None = None,
    drop_share: float | None = None,
    score_at_threshold: float = 0.5,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``merit``, the corpus-wide ``quantile`` and ``threshold``, ``score`` and ``kept`` per row.

    The model is trained on ``pairs(better, worse)``, which default to the output of ``build_preference_pairs``.
    The threshold is the exact ``drop_share`` quantile of ``merit``. By default, ``drop_share`` is estimated from the
    fraction of labels that are 0, and nothing is dropped if there are none. Documents tied at the quantile are all
    kept. ``score`` increases with merit from 0 to 1 and equals ``score_at_threshold`` at the threshold. When that
    is 0.5, ``score`` is the probability of being preferred to a document at the threshold.

    Returns one row per input row, including rows with null or duplicate ids. Texts are never truncated,
    and null text is treated as empty. Empty input gives empty output. Other columns are ignored,
    regardless of their names.
    """
    if labels is None and (pairs is None or drop_share is None):
        raise ValueError("without labels, both pairs and drop_share are needed")
    features_df = materialize(with_features(docs).select("doc_id", "features"))
    weights = fit_ranker(
        features_df,
        build_preference_pairs(labels) if pairs is None else pairs,
        max_pairs,
    )
    scored_df = materialize(
        features_df.select("doc_id", _linear_score(weights).alias("merit"))
    )
    drop_share = (
        _estimate_low_quality_fraction(scored_df, labels)
        if drop_share is None
        else drop_share
    )
    threshold = _compute_quantile_threshold(scored_df, drop_share)
    odds_against = (1 - score_at_threshold) / score_at_threshold
    return scored_df.withColumns(
        {
            "quantile": F.lit(drop_share),
            "threshold": F.lit(threshold),
            "score": 1 / (1 + odds_against * F.exp(threshold - F.col("merit"))),
            "kept": F.col("merit") > threshold,
        }
    )


def _linear_score(weights: Sequence[float]) -> Column:
    return sum(weight * F.col("features")[i] for i, weight in enumerate(weights))


def _estimate_low_quality_fraction(scored_df: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of the corpus below the labelled documents' merit quantile at their negative-label rate.

    Mapping through the ranking corrects for a labelled sample that is better or worse than the corpus as a whole.
    """
    labelled_df = materialize(scored_df.join(_clean_labels(labels), "doc_id"))
    if not (negative_rate := labelled_df.selectExpr("avg(1 - quality)").first()[0]):
        return 0.0
    num_below, total = scored_df.select(
        F.count_if(
            F.col("merit") < _compute_quantile_threshold(labelled_df, negative_rate)
        ),
        F.count("*"),
    ).first()
    return num_below / total


def _compute_quantile_threshold(scored_df: DataFrame, quantile: float) -> float:
    """Return the midpoint between the highest merit in the bottom ``quantile`` of rows and the lowest merit above it."""
    total, max_merit = scored_df.selectExpr(
        "count(*)", "coalesce(max(merit), 0)"
    ).first()
    running_aggs = {"lower": RunningSum("count"), "previous": RunningLast("merit")}
    cumulative_df = with_running_aggregates(
        scored_df.groupBy("merit").count(),
        RangeBuckets.plan(scored_df, [], ["merit"], total),
        running_aggs,
    )
    above_quantile = cumulative_df.where(
        F.col("lower") + F.col("count") > round(quantile * total)
    )
    midpoint = above_quantile.selectExpr(
        "min((merit + coalesce(previous, merit - 1)) / 2)"
    ).first()[0]
    return max_merit + 0.5 if midpoint is None else midpoint


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr("doc_id", "CAST(quality AS int)").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _extract_features(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
    hashes = words.hashes()
    counts = np.zeros((len(texts), len(BYTE_CLASSES) + len(WORD_RATIO_FEATURES)))
    totals = np.zeros_like(counts)
    for row, (text, start, end) in enumerate(
        zip(texts, words.bounds.tolist(), words.bounds[1:].tolist())
    ):
        doc_hashes = hashes[start:end]
        lengths = words.lengths[start:end]
        lines = text.splitlines()
        sorted_hashes = np.sort(doc_hashes)
        masks = (
            lengths <= 3,
            lengths > 12,
            doc_hashes[1:] == doc_hashes[:-1],
            sorted_hashes[1:] == sorted_hashes[:-1],
        )
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
        )
        counts[row] = (
            *class_counts,
            *map(np.count_nonzero, masks),
            len(lines) - len(set(lines)),
        )
        totals[row] = (
            *[len(text)] * len(class_counts),
            *[len(doc_hashes)] * len(masks),
            len(lines),
        )
    ratios = counts / np.maximum(totals, 1)
    word_counts = np.diff(words.bounds)
    length_features = np.log1p(word_counts), np.log1p(
        totals[:, 0] / np.maximum(word_counts, 1)
    )
    features = np.column_stack([ratios, np.sqrt(ratios), *length_features]).astype(
        np.float32
    )
    return to_list_array(features.ravel(), np.arange(len(texts) + 1) * FEATURE_COUNT)
