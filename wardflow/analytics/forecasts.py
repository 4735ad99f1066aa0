"""Length-of-stay prediction and daily admission forecasting.

Both models are fitted using only aggregations, so training is single-pass and deterministic, and
model size is independent of data volume.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.stays import get_hospital_admissions
from wardflow.functions.measures import finished_stay_days, triage_rank
from wardflow.functions.text import enum_ordinal
from wardflow.model.database import Database
from wardflow.sources.folders import checkpoint_to_shared_storage

# Features used to segment stays, most predictive first, each mapped to its possible values.
_FEATURES = {"urgency": range(1, 6), "age_band": range(-1, 10), "bed_class": range(4)}
_BED_CLASSES = ("ICU", "Emergency", "General")


@dataclass(frozen=True)
class StayModel:
    """Median length of stay per admission segment, keyed by a prefix of the feature values.

    The median minimizes the absolute error. Segments with too few stays are omitted, so their
    admissions fall back to the next coarser segment, and ultimately to the global median.
    """

    medians: dict[tuple[int, ...], float]

    @classmethod
    def fit(cls, db: Database, before: date, min_stays: int = 30) -> StayModel:
        """Fit the model on completed stays with an admission date earlier than ``before``."""
        stays = (
            _build_stay_features(db)
            .where(F.to_date("admission_date") < before)
            .where("days IS NOT NULL")
        )
        histogram = stays.groupBy(*_FEATURES, "days").count()
        segment_stats = histogram.rollup(*_FEATURES).agg(
            F.sum("count"), F.percentile("days", 0.5, F.col("count"))
        )
        medians = {(): 0.0}
        for *features, stay_count, median in segment_stats.collect():
            prefix = tuple(value for value in features if value is not None)
            if stay_count >= min_stays or not prefix:
                medians[prefix] = median
        return cls(medians)

    def predict(self, db: Database, since: date) -> DataFrame:
        """Return ``predicted_days``, and the actual ``days`` if known, for admissions on or after ``since``."""
        rows = [
            dict(zip(_FEATURES, key), predicted_days=self._lookup(key))
            for key in product(*_FEATURES.values())
        ]
        lookup_df = db.admission.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows)
        )
        admissions = _build_stay_features(db).where(
            F.to_date("admission_date") >= since
        )
        return admissions.join(F.broadcast(lookup_df), list(_FEATURES)).select(
            "admission_id", "predicted_days", "days"
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return the mean absolute error on completed stays for the model and for a global-median baseline."""
        return predictions.select(
            F.count("days").alias("stays"),
            F.avg(F.abs(F.col("days") - F.col("predicted_days"))).alias("model_error"),
            F.avg(F.abs(F.col("days") - self.medians[()])).alias("baseline_error"),
        )

    def _lookup(self, key: tuple[int, ...]) -> float:
        return self.medians[key] if key in self.medians else self._lookup(key[:-1])


def _build_stay_features(db: Database) -> DataFrame:
    patients = db.patient.select(
        "patient_id",
        triage_rank().alias("urgency"),
        F.expr("if(age >= 0, least(age DIV 10, 9), NULL)").alias("age_band"),
    )
    beds = db.bed.select(
        "bed_id", enum_ordinal("bed_type", _BED_CLASSES).alias("bed_class")
    )
    stays = db.admission.withColumn("days", finished_stay_days())
    fill_values = {"urgency": 5, "age_band": -1, "bed_class": 0}
    return (
        stays.join(patients, "patient_id", "left")
        .join(beds, "bed_id", "left")
        .fillna(fill_values)
    )


def forecast_admissions(
    db: Database, train_from: date, forecast_from: date, days: int = 28
) -> DataFrame:
    """Return the ``forecast``, ``actual`` admissions and ``baseline`` mean per hospital and day.

    The forecast is the hospital's daily mean over the training period, scaled by a network-wide
    day-of-week factor. Pooling the weekly seasonality keeps it stable for small hospitals.
    """
    training_days = [
        train_from + timedelta(offset)
        for offset in range((forecast_from - train_from).days)
    ]
    if not training_days or days < 1:
        raise ValueError("need at least one day to train on and one to forecast")
    last_day = forecast_from + timedelta(days - 1)
    admissions = get_hospital_admissions(db).select(
        "hospital_id", F.to_date("admission_date").alias("day")
    )
    daily_counts = checkpoint_to_shared_storage(
        admissions.where(F.col("day").between(train_from, last_day))
        .groupBy("hospital_id", "day")
        .count()
    )
    train_df = daily_counts.where(F.col("day") < forecast_from)

    weekday_totals = Counter(
        dict(train_df.groupBy(F.weekday("day")).sum("count").collect())
    )
    weekday_occurrences = Counter(day.weekday() for day in training_days)
    daily_mean = weekday_totals.total() / len(training_days)
    weekday_factors = [
        (
            weekday_totals[day] / weekday_occurrences[day] / daily_mean
            if weekday_occurrences[day] and daily_mean
            else 1.0
        )
        for day in range(7)
    ]

    baselines = train_df.groupBy("hospital_id").agg(
        (F.sum("count") / len(training_days)).alias("baseline")
    )
    date_spine = db.hospital.join(baselines, "hospital_id", "left").select(
        "hospital_id",
        F.explode(
            F.lit([forecast_from + timedelta(offset) for offset in range(days)])
        ).alias("day"),
        F.expr("coalesce(baseline, 0)").alias("baseline"),
    )
    return date_spine.join(daily_counts, ["hospital_id", "day"], "left").select(
        "hospital_id",
        "day",
        F.expr("coalesce(count, 0)").alias("actual"),
        (F.col("baseline") * F.get(F.lit(weekday_factors), F.weekday("day"))).alias(
            "forecast"
        ),
        "baseline",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean squared error of the forecasts and of the baseline (each hospital's training mean)."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "avg(pow(forecast - actual, 2)) AS model_error",
        "avg(pow(baseline - actual, 2)) AS baseline_error",
    )
