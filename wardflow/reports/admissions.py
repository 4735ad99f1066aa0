"""Admission reports with patient, doctor and location details, plus daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import collate_ci_ai
from wardflow.model.database import Database
from wardflow.reports.beds import get_beds_with_location

RECENT_DAYS = 30


def get_enriched_admissions(db: Database) -> DataFrame:
    """Join admissions to their doctor, bed, ward and hospital details, dropping unmatched admissions."""
    bed_locations = get_beds_with_location(db).select(
        "bed_id", "bed_type", "ward_type", "hospital_name"
    )
    doctors = db.doctor.selectExpr(
        "doctor_id", "name AS doctor_name", "specialization", "availability_status"
    )
    return db.admission.join(bed_locations, "bed_id").join(doctors, "doctor_id")


def admission_details(db: Database) -> DataFrame:
    """Return admissions with patient, doctor and location details, sorted active first, then newest first."""
    details = get_enriched_admissions(db).join(db.patient, "patient_id")
    return details.selectExpr(
        "admission_id",
        "admission_date",
        "discharge_date",
        "status",
        "patient_id",
        "name AS patient_name",
        "age AS patient_age",
        "emergency_level",
        "doctor_id",
        "doctor_name",
        "specialization",
        "bed_id",
        "bed_type",
        "ward_type",
        "hospital_name",
    ).orderBy(
        F.expr("status <=> 'Active'").desc(), F.desc("admission_date"), "admission_id"
    )


def doctor_patient_report(db: Database) -> DataFrame:
    """Return each doctor's current patients and their locations. Emergency levels sort alphabetically (Low before Medium)."""
    active_admissions = (
        get_enriched_admissions(db)
        .where("status = 'Active'")
        .join(db.patient, "patient_id")
    )
    return active_admissions.selectExpr(
        "doctor_id",
        "doctor_name",
        "specialization",
        "availability_status",
        "patient_id",
        "name AS patient_name",
        "age",
        "emergency_level",
        "admission_id",
        "admission_date",
        "bed_type",
        "ward_type",
        "hospital_name",
    ).orderBy("doctor_id", collate_ci_ai("emergency_level"), "admission_id")


def compute_daily_counts(admissions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute admissions, discharges and net change for each day with activity. Supports streaming input."""
    events = admissions.selectExpr(
        *by,
        "stack(2, CAST(admission_date AS date), true, discharge_date, false) AS (day, begins)",
    )
    counts = (
        events.where("day IS NOT NULL")
        .groupBy(*by, "day")
        .agg(
            F.count_if("begins").alias("admissions"),
            F.count_if(~F.col("begins")).alias("discharges"),
        )
    )
    return counts.selectExpr("*", "admissions - discharges AS net_change")


def daily_stats(db: Database, days: int = RECENT_DAYS) -> DataFrame:
    """Return counts for the most recent days with activity, newest first. Date gaps are not filled."""
    return compute_daily_counts(db.admission).orderBy(F.desc("day")).limit(days)
