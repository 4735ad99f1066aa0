"""Admission analytics: length of stay, readmissions, overlapping stays and daily bed occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.measures import finished_stay_days, percent, triage_rank
from wardflow.model.database import Database
from wardflow.operators.keyed import union_by_name
from wardflow.operators.running import (
    RunningMax,
    RunningLast,
    RunningSum,
    with_running_aggregates,
)
from wardflow.operators.slabs import RangeBuckets
from wardflow.reports.beds import get_beds_with_location
from wardflow.session import estimate_num_partitions

_ADMISSION_DAY_EXPR = "CAST(admission_date AS date)"
_MAX_DATE = "DATE '+99999-12-31'"

# Exclusive end date of a stay's bed occupancy; null if the bed is never occupied overnight.
_OCCUPIED_UNTIL_EXPR = f"""
    CASE WHEN discharge_date > {_ADMISSION_DAY_EXPR} THEN discharge_date
         WHEN discharge_date IS NULL AND status = 'Active' THEN {_MAX_DATE} END
"""


def get_hospital_admissions(db: Database) -> DataFrame:
    """Return the admissions whose bed belongs to an existing hospital, with its ``hospital_id``."""
    return db.admission.join(
        get_beds_with_location(db).select("bed_id", "hospital_id"), "bed_id"
    )


def summarize_length_of_stay(db: Database) -> DataFrame:
    """Return the count and the mean, exact median and maximum days of finished stays, by hospital and triage rank.

    Stays are pre-aggregated into a histogram of lengths, so the median scales to large groups.
    """
    stays = (
        get_hospital_admissions(db)
        .withColumn("days", finished_stay_days())
        .where("days IS NOT NULL")
    )
    triage_ranks = db.patient.select("patient_id", triage_rank().alias("triage_rank"))
    histogram = (
        stays.join(triage_ranks, "patient_id")
        .groupBy("hospital_id", "triage_rank", "days")
        .count()
    )
    return histogram.groupBy("hospital_id", "triage_rank").agg(
        F.sum("count").alias("stays"),
        F.expr("sum(days * count) / sum(count)").alias("mean_days"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def find_readmissions(db: Database, within_days: int = 30) -> DataFrame:
    """Return admissions that began at most ``within_days`` after the patient's previous admission was discharged."""
    buckets = RangeBuckets.plan(
        db.admission, ["patient_id"], ["admission_date", "admission_id"]
    )
    previous_stay = RunningLast(
        "struct(admission_id, doctor_id, if(status = 'Discharged', discharge_date, NULL) AS left_on)"
    )
    pairs = with_running_aggregates(
        db.admission, buckets, {"previous": previous_stay}
    ).selectExpr(
        "admission_id",
        "patient_id",
        "previous.admission_id AS previous_admission_id",
        f"datediff({_ADMISSION_DAY_EXPR}, previous.left_on) AS gap_days",
        "doctor_id = previous.doctor_id AS same_doctor",
    )
    return pairs.where(F.col("gap_days").between(0, within_days))


def overlapping_stays(db: Database) -> DataFrame:
    """Return admissions to a bed that was still occupied, with the number of occupants and the earliest one.

    Avoids a self-join by counting occupants with a running sum of arrivals and departures. A stay can become
    the *earliest* occupant only if it ends after all earlier stays, and it does so once they have all ended.
    """
    order_by = ["moment", "step", "admission_id"]
    stays = db.admission.selectExpr(
        "admission_id", "bed_id", "admission_date", f"{_OCCUPIED_UNTIL_EXPR} AS until"
    )
    arrivals = stays.selectExpr("*", "admission_date AS moment", "'2 arrives' AS step")
    buckets = RangeBuckets.plan(arrivals, ["bed_id"], order_by)
    arrivals = with_running_aggregates(
        arrivals, buckets, {"others_until": RunningMax("until")}
    )

    overlaps_earlier = f"others_until > {_ADMISSION_DAY_EXPR}"
    earliest_occupant_from = (
        f"if({overlaps_earlier} AND until > others_until, others_until, NULL)"
    )
    events_expr = f"""stack(3,
        CAST(nullif(until, {_MAX_DATE}) AS timestamp_ntz), '0 leaves',
        CAST({earliest_occupant_from} AS timestamp_ntz), '1 takes over',
        admission_date, '2 arrives') AS (moment, step)"""
    events = arrivals.selectExpr(
        *stays.columns, f"({overlaps_earlier}) IS TRUE AS waits", events_expr
    ).where("moment IS NOT NULL")
    bed_state = {
        "holders": RunningSum(
            "CASE step WHEN '0 leaves' THEN -1 WHEN '2 arrives' THEN int(until IS NOT NULL) END"
        ),
        "first_holder_id": RunningLast(
            "if(step = if(waits, '1 takes over', '2 arrives'), admission_id, NULL)"
        ),
    }
    overlaps = with_running_aggregates(events, buckets, bed_state).where(
        "step = '2 arrives' AND holders > 0"
    )
    return overlaps.select("admission_id", "bed_id", "admission_date", *bed_state)


def daily_occupancy(db: Database) -> DataFrame:
    """Return each hospital's admissions, discharges and midnight census for every day on which any stay began.

    Stays are pre-aggregated into net changes per hospital and day, so the running sum processes one row per day.
    """
    stays = get_hospital_admissions(db).withColumn(
        "overnight", F.expr(f"int({_OCCUPIED_UNTIL_EXPR} IS NOT NULL)")
    )
    deltas = stays.selectExpr(
        "hospital_id",
        f"stack(2, {_ADMISSION_DAY_EXPR}, 1, 0, overnight, discharge_date, 0, 1, -overnight)"
        " AS (day, admissions, discharges, change)",
    ).where("day IS NOT NULL")

    days = (
        db.admission.selectExpr(f"{_ADMISSION_DAY_EXPR} AS day")
        .distinct()
        .select(F.collect_list("day"))
        .scalar()
    )
    bed_counts = (
        get_beds_with_location(db)
        .groupBy("hospital_id")
        .agg(F.count("*").alias("beds"))
    )
    hospitals = db.hospital.join(bed_counts, "hospital_id", "left").withColumn(
        "days", days
    )
    calendar = hospitals.selectExpr(
        "hospital_id", "coalesce(beds, 0) AS beds", "explode(days) AS day"
    )

    # These rows compress too well for size-based partitioning, so derive the partition count from the row count.
    stay_count, day_count = db.admission.selectExpr(
        "count(*)", f"count(DISTINCT {_ADMISSION_DAY_EXPR})"
    ).first()
    spark = stays.sparkSession
    calendar_count = db.hospital.count() * day_count
    events = union_by_name([deltas, calendar]).repartition(
        estimate_num_partitions(spark, 2 * stay_count + calendar_count),
        "hospital_id",
        "day",
    )

    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("admissions", "discharges", "change")
    ]
    daily = events.groupBy("hospital_id", "day").agg(*sums, F.max("beds").alias("beds"))
    daily = daily.repartition(
        estimate_num_partitions(spark, calendar_count), "hospital_id"
    )
    in_house = F.sum("change").over(Window.partitionBy("hospital_id").orderBy("day"))
    occupancy = daily.withColumn("in_house", in_house).where("beds IS NOT NULL")
    return occupancy.withColumn("occupancy_pct", percent("in_house", "beds")).drop(
        "change", "beds"
    )
