"""Doctor availability and workload reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.model.database import Database


def available_doctors(db: Database) -> DataFrame:
    """Return doctors available for a new admission, sorted by ID."""
    available = db.doctor.where("availability_status = 'Available'")
    return available.select("doctor_id", "name", "specialization").orderBy("doctor_id")


def doctor_workload(db: Database) -> DataFrame:
    """Return each doctor with their active admission count."""
    admission_counts = db.active_admissions.groupBy("doctor_id").agg(
        F.count("*").alias("active_patients")
    )
    doctors = db.doctor.drop("fatigued_until").join(
        admission_counts, "doctor_id", "left"
    )
    return doctors.fillna(0, ["active_patients"]).orderBy("doctor_id")
