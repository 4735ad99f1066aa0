"""Bed reports and aggregates by ward and hospital."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import percent
from wardflow.functions.text import enum_ordinal
from wardflow.model.database import Database
from wardflow.model.schema import BED_STATUSES
from wardflow.operators.keyed import union_by_name

ALL_STATUSES = "all"

_BED_COUNT_COLUMNS = [
    "total_beds",
    "available_beds",
    "occupied_beds",
    "maintenance_beds",
]


def get_beds_with_location(db: Database) -> DataFrame:
    """Join beds to their ward and hospital details, dropping unmatched beds."""
    hospitals = db.hospital.selectExpr(
        "hospital_id", "name AS hospital_name", "location AS hospital_location"
    )
    return db.bed.join(db.ward.join(hospitals, "hospital_id"), "ward_id").select(
        "bed_id", "bed_type", "status", "ward_id", "ward_type", *hospitals.columns
    )


def bed_directory(db: Database) -> DataFrame:
    """Return beds with a known location, sorted in status enum order with unknown statuses first."""
    ranked_beds = get_beds_with_location(db).withColumn(
        "status_rank", enum_ordinal("status", BED_STATUSES)
    )
    return ranked_beds.orderBy("status_rank", "bed_id")


def explode_by_status_filter(df: DataFrame, status_filters: Sequence[str]) -> DataFrame:
    """Emit each row once per matching ``status_filter``. A row matches its own ``status`` and ``all``."""
    candidate_filters = F.explode(
        F.array_distinct(F.array(F.lit(ALL_STATUSES), "status"))
    )
    return df.select(candidate_filters.alias("status_filter"), "*").where(
        F.col("status_filter").isin(*status_filters)
    )


def get_free_beds(db: Database) -> DataFrame:
    """Return beds that are marked Available, belong to an existing ward and have no active admission."""
    unassigned_beds = db.bed.where("status = 'Available'").join(
        db.active_admissions.select("bed_id").distinct(), "bed_id", "left_anti"
    )
    return unassigned_beds.join(db.ward, "ward_id").select(
        "bed_id", "bed_type", "ward_type"
    )


def available_beds(db: Database) -> DataFrame:
    """Return beds available for a new admission, sorted by ID."""
    return get_free_beds(db).orderBy("bed_id")


def ward_summary(db: Database) -> DataFrame:
    """Return each ward's capacity and bed counts."""
    columns = [
        "ward_id",
        "ward_type",
        "capacity",
        "total_beds",
        "available_beds",
        "occupied_beds",
    ]
    return _count_beds_per_ward(db).select(*columns).orderBy("ward_id")


def hospital_summary(db: Database) -> DataFrame:
    """Return each hospital with its counts of wards, total beds and available beds."""
    count_columns = ["total_wards", "total_beds", "available_beds"]
    return _sum_per_hospital(db, _count_beds_per_ward(db), count_columns).orderBy(
        "hospital_id"
    )


def emergency_readiness(db: Database) -> DataFrame:
    """Return each hospital's occupancy and counts of beds, stock items at or below threshold, and active admissions."""
    admission_counts = db.active_admissions.groupBy("bed_id").count()
    wards = _count_beds_per_ward(
        db.replace(bed=db.bed.join(admission_counts, "bed_id", "left")),
        F.sum("count").alias("active_admissions"),
    )
    low_stock = db.inventory.where("quantity <= threshold_level").selectExpr(
        "hospital_id", "1 AS low_stock_count"
    )
    capacity_columns = ["total_wards", *_BED_COUNT_COLUMNS]
    load_columns = ["low_stock_count", "active_admissions"]
    totals = _sum_per_hospital(
        db, union_by_name([wards, low_stock]), capacity_columns + load_columns
    )
    occupancy = percent("occupied_beds", "total_beds").alias("occupancy_pct")
    return totals.select(
        "hospital_id", *capacity_columns, occupancy, *load_columns
    ).orderBy("hospital_id")


def _count_beds_per_ward(db: Database, *extra_aggs: Column) -> DataFrame:
    status_aggs = [
        F.expr(f"count_if(status = '{status}') AS {status.lower()}_beds")
        for status in BED_STATUSES
    ]
    bed_counts = db.bed.groupBy("ward_id").agg(
        F.count("*").alias("total_beds"), *status_aggs, *extra_aggs
    )
    return (
        db.ward.join(bed_counts, "ward_id", "left")
        .fillna(0, _BED_COUNT_COLUMNS)
        .withColumn("total_wards", F.lit(1))
    )


def _sum_per_hospital(
    db: Database, df: DataFrame, count_columns: list[str]
) -> DataFrame:
    totals = df.groupBy("hospital_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return db.hospital.join(totals, "hospital_id", "left").fillna(0, count_columns)
