"""Jobs that analyse the full history of admissions and requests."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import estimates, forecasts, readiness, stays
from wardflow.changes.replay import ReplayAll
from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.operators.keyed import distinct_keys
from wardflow.session import wide_rows
from wardflow.sources.catalog import open_database, open_draft, get_pending_requests
from wardflow.sources.folders import materialize
from wardflow.sources.snapshots import DraftSnapshot

log = logging.getLogger(__name__)


def daily_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily admissions, discharges and midnight occupancy per hospital."""
    return stays.daily_occupancy(open_database(spark, source))


def readiness_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    log: str | None = None,
) -> DataFrame:
    """Compute end-of-day readiness per hospital for each day in the request log. Reruns overwrite those days.

    ``log`` is an alternative source to read ``request_log`` from.
    """
    db = open_database(spark, source)
    draft = open_draft(spark, source, output)
    if log:
        db = db.replace(
            request_log=get_pending_requests(
                open_database(spark, log).request_log, draft
            )
        )
    with wide_rows(spark):
        outcomes_df = materialize(
            readiness.select_relevant_outcomes(ReplayAll(policy).decide(db))
        )
        daily_df = materialize(readiness.build_readiness_history(db, outcomes_df))
    existing_df = (
        draft.read("readiness_history")
        if "readiness_history" in draft
        else daily_df.limit(0)
    )
    draft.replace(
        "readiness_history",
        existing_df.join(
            distinct_keys(daily_df, "day"), "day", "left_anti"
        ).unionByName(daily_df),
    )
    return draft.publish().read("readiness_history")


def length_of_stay(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the length of completed stays by hospital and triage rank."""
    return stays.summarize_length_of_stay(open_database(spark, source))


def readmissions(spark: SparkSession, source: str, within_days: int = 30) -> DataFrame:
    """Find readmissions within ``within_days`` days of a discharge."""
    return stays.find_readmissions(open_database(spark, source), within_days)


def overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find admissions assigned to a bed that was still occupied."""
    return stays.overlapping_stays(open_database(spark, source))


def approx_distinct_patients(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct patients ever admitted per doctor and per hospital."""
    return estimates.estimate_distinct_patients(open_database(spark, source))


def approx_stay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of length of stay per bed type."""
    return estimates.estimate_stay_quantiles(open_database(spark, source))


def approx_busiest_resources(
    spark: SparkSession, source: str, min_percent: float = 1.0
) -> DataFrame:
    """Find the resources that account for the largest shares of stock usage requests."""
    return estimates.find_frequent_resources(open_database(spark, source), min_percent)


def predict_length_of_stay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut_off: date = date(2025, 5, 1),
) -> DataFrame:
    """Train on stays before ``cut_off`` and predict the length of later ones. Publishes model and baseline errors."""
    db = open_database(spark, source)
    model = forecasts.StayModel.fit(db, before=cut_off)
    draft = open_draft(spark, source, output)
    draft.replace("stay_prediction", model.predict(db, since=cut_off))
    predictions_df = draft.read("stay_prediction")
    _publish_and_log_metrics(
        draft, "stay_prediction_error", model.errors(predictions_df)
    )
    return predictions_df.select("admission_id", "predicted_days")


def forecast_admissions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_from: date = date(2025, 1, 1),
    forecast_from: date = date(2025, 6, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast each hospital's daily admissions from historical data. Publishes model and baseline errors."""
    db = open_database(spark, source)
    draft = open_draft(spark, source, output)
    draft.replace(
        "admission_forecast",
        forecasts.forecast_admissions(db, train_from, forecast_from, days),
    )
    forecast_df = draft.read("admission_forecast")
    _publish_and_log_metrics(
        draft,
        "admission_forecast_error",
        forecasts.compute_forecast_errors(forecast_df),
    )
    return forecast_df.drop("baseline")


def _publish_and_log_metrics(
    draft: DraftSnapshot, name: str, errors: DataFrame
) -> None:
    draft.replace(name, errors, "json")
    log.info("%s: %s", name, draft.publish().read(name).first().asDict())
