"""Approximate aggregations that trade some accuracy for a small, fixed-size state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import finished_stay_days
from wardflow.model.database import Database
from wardflow.operators.keyed import union_by_name
from wardflow.operators.slabs import RangeBuckets
from wardflow.session import estimate_num_partitions
from wardflow.sources.folders import checkpoint_to_shared_storage


def estimate_distinct_patients(db: Database, relative_error: float = 0.02) -> DataFrame:
    """Return the admission count and a HyperLogLog estimate of distinct patients per doctor and per hospital.

    A sketch takes kilobytes regardless of cardinality, and each task holds one for every group it processes.
    Only the few hot keys are therefore pre-aggregated map-side. All other rows are repartitioned by key first.
    """
    by_doctor = db.admission.selectExpr(
        "'doctor' AS scope", "doctor_id AS scope_id", "patient_id"
    )
    with_hospital = db.admission.join(db.bed.join(db.ward, "ward_id"), "bed_id")
    by_hospital = with_hospital.selectExpr(
        "'hospital' AS scope", "hospital_id AS scope_id", "patient_id"
    )
    stays = union_by_name([by_doctor, by_hospital])
    group_keys = ["scope", "scope_id"]
    row_count = 2 * db.admission.count()
    buckets = RangeBuckets.plan(stays, group_keys, [], row_count)
    non_hot_df = stays.where(~buckets.hot).repartition(
        estimate_num_partitions(stays.sparkSession, row_count), "scope_id"
    )
    aggregates = F.count("*").alias("admissions"), F.approx_count_distinct(
        "patient_id", relative_error
    ).alias("patients")
    return union_by_name(
        df.groupBy(*group_keys).agg(*aggregates)
        for df in (non_hot_df, stays.where(buckets.hot))
    )


def estimate_stay_quantiles(db: Database, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 length of completed stays per bed type, with a rank error of 1 / accuracy."""
    stays = db.admission.select("bed_id", finished_stay_days().alias("days")).where(
        "days IS NOT NULL"
    )
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    summary = (
        stays.join(db.bed, "bed_id")
        .groupBy("bed_type")
        .agg(F.count("*").alias("stays"), quantiles.alias("days"))
    )
    return summary.selectExpr(
        "bed_type",
        "stays",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def find_frequent_resources(db: Database, min_percent: float = 1.0) -> DataFrame:
    """Return the resources that account for at least ``min_percent`` of all usage requests, accepted or not.

    Once redelivered requests are deduplicated, counting per item costs no more than a sketch would, so the
    counts are exact.
    """
    usage_requests = (
        db.deliveries("move_stock")
        .where("action = 'use'")
        .select("seq", "inventory_id")
        .distinct()
    )
    item_counts = (
        usage_requests.groupBy("inventory_id")
        .count()
        .join(db.inventory, "inventory_id")
    )
    counts = checkpoint_to_shared_storage(
        item_counts.groupBy("resource_id").agg(F.sum("count").alias("requests"))
    )
    return counts.where(
        F.col("requests") * 100
        >= counts.select(F.sum("requests")).scalar() * min_percent
    )
