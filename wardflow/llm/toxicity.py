"""Score documents for toxicity with a convolutional classifier and filter them by per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.batches import SLICE_BYTES, batch_by_size, apply_text_udf, text_bytes
from wardflow.llm.convolution import ModelConfig, ConvolutionalClassifier
from wardflow.llm.sieve import prefilter_by_keys, make_temp_column_name
from wardflow.sources.folders import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 20
# L1 penalty: a language's threshold deviates from the default only if that saves this many errors per unit of change.
THRESHOLD_REGULARIZATION = 10
# The sample is collected and hashed one partition at a time, so its texts are never all in driver memory at once.
SAMPLE_PARTS = 16
# One in this many labelled documents is held out from training for threshold calibration.
CALIBRATION_MODULUS = 10


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    model_config: ModelConfig = ModelConfig(),
) -> ConvolutionalClassifier:
    """Train a classifier on ``labels(doc_id, toxic)``, ignoring rows with a null id or a label other than 0 or 1.

    The training sample is bounded: up to ``max_rows`` labelled documents are selected by id hash, then
    limited to as many untruncated texts as fit in ``max_bytes``. Identical texts are deduplicated and count as
    toxic if any of their labels is toxic. With no toxic examples, or no labels at all, the model rejects nothing.
    """
    sampled_labels_df = F.broadcast(
        _clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts_df = (
        docs.select("doc_id", text_bytes().alias("text"))
        .where(F.length("text") <= max_bytes)
        .join(sampled_labels_df, "doc_id")
    )
    texts_df = (
        texts_df.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )
    # The unpartitioned window and the broadcast each handle at most max_rows narrow rows.
    sizes_df = (
        texts_df.select("draw", F.length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows)
    )
    within_budget_df = sizes_df.withColumn(
        "total", F.sum("size").over(Window.orderBy("draw"))
    ).where(F.col("total") <= max_bytes)
    sample_df = texts_df.join(
        F.broadcast(within_budget_df), "draw", "left_semi"
    ).repartition(SAMPLE_PARTS)

    examples = {}
    for rows in batch_by_size(
        sample_df.toLocalIterator(), lambda row: len(row.text), SLICE_BYTES // 4
    ):
        feature_keys, offsets = model_config.keys([row.text for row in rows])
        examples.update(
            ((row.draw, row.toxic), row_features)
            for row, row_features in zip(rows, np.split(feature_keys, offsets[1:-1]))
        )
    example_keys = sorted(examples)
    targets = np.array([toxic for _, toxic in example_keys])
    return ConvolutionalClassifier.fit(
        [examples[key] for key in example_keys], targets, model_config
    )


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] that depends only on the row's full text. Null text is treated as empty."""
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    # Round to hide floating-point differences that depend on how the texts were batched.
    score = apply_text_udf(
        spark,
        lambda texts: pa.array(broadcast_model.value.scores(texts).round(6)),
        pa.float64(),
    )
    return docs.withColumn("score", score)


def calibrate_thresholds(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` for each ``lang``, including null.

    The threshold minimizes the errors on all labelled rows plus a penalty for deviating from the default.
    """
    labelled_df = scored_df.select("doc_id", "lang", "score").join(
        _clean_labels(labels), "doc_id"
    )
    histogram_df = labelled_df.groupBy(
        "lang", "toxic", F.floor(F.col("score") * THRESHOLD_STEPS).alias("bin")
    ).count()
    candidates_df = histogram_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    errors_df = candidates_df.groupBy(
        "lang", (F.col("step") / THRESHOLD_STEPS).alias("threshold")
    ).agg(F.expr("sum(if((bin >= step) = (toxic = 1), 0, count)) AS errors"))
    cost = F.col("errors") + THRESHOLD_REGULARIZATION * F.abs(
        F.col("threshold") - DEFAULT_THRESHOLD
    )
    return errors_df.groupBy("lang").agg(
        F.min(F.struct(cost, "threshold"))["threshold"].alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ConvolutionalClassifier | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``rejected`` (score >= threshold).

    If ``model`` is None, one is trained on 90% of the labels and the thresholds are calibrated on the rest. If
    there is no ``lang`` column, the language is null for every row. Languages without labels use the default
    threshold, and null is treated as its own language. Ties between thresholds go to the one closest to the
    default. Each input row produces exactly one output row, even if its id is null or duplicated. Texts are
    never truncated, and null text is scored as empty. Empty input returns no rows. Other columns are
    ignored, whatever their names.
    """
    return _score_and_classify(docs, labels, model).drop("row")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ConvolutionalClassifier | None = None
) -> DataFrame:
    """Drop the rows that ``classify_toxicity`` rejects, preserving all columns of the rest regardless of name.

    Null text is scored as empty, and long texts are not truncated. Duplicate rows are either all kept or all
    dropped, even if their id is null. Empty input returns no rows.
    """
    rejected_df = materialize(
        _score_and_classify(docs, labels, model)
        .where("rejected")
        .select("doc_id", "row")
    )
    candidates_df, unmatched_df = prefilter_by_keys(
        docs, F.col("doc_id"), rejected_df.select("doc_id")
    )
    rejected_id_col, rejected_hash_col = (
        make_temp_column_name(docs) + name for name in rejected_df.columns
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(rejected_id_col)) & (
        _row_hash(docs) == F.col(rejected_hash_col)
    )
    return unmatched_df.union(
        candidates_df.join(
            rejected_df.toDF(rejected_id_col, rejected_hash_col),
            join_condition,
            "left_anti",
        )
    )


def _score_and_classify(
    docs: DataFrame, labels: DataFrame, model: ConvolutionalClassifier | None
) -> DataFrame:
    if model is None:
        is_calibration = (
            F.pmod(F.hash(F.col("doc_id").cast("long")), F.lit(CALIBRATION_MODULUS))
            == 0
        )
        model = fit_toxicity(docs, labels.where(~is_calibration))
        labels = labels.where(is_calibration)
    scored_df = materialize(
        score_toxicity(docs, model).select(
            "doc_id", _language_column(docs), "score", _row_hash(docs).alias("row")
        )
    )
    thresholds_df = calibrate_thresholds(scored_df, labels).toDF(
        "calibrated", "threshold"
    )
    joined_df = scored_df.join(
        materialize(thresholds_df), F.expr("lang <=> calibrated"), "left"
    ).drop("calibrated")
    return joined_df.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.expr("score >= threshold")
    )


def _language_column(docs: DataFrame) -> Column:
    return (
        F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    ).alias("lang")


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64("text", _language_column(docs))


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.selectExpr("doc_id", "CAST(toxic AS int)").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
