"""Lookup tables that expose stored data under the request rules' column names. The first column is the join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.model.database import Database
from wardflow.operators.keyed import aggregate_by_key, union_by_name


def join_facts(requests: DataFrame, *facts: DataFrame) -> DataFrame:
    """Left-join each lookup table to the requests. Boolean columns default to false when there is no match."""
    for lookup_df in facts:
        boolean_columns = [
            name for name, dtype in lookup_df.dtypes if dtype == "boolean"
        ]
        requests = requests.join(lookup_df, lookup_df.columns[0], "left").fillna(
            False, boolean_columns
        )
    return requests


def merge_facts(*facts: DataFrame) -> DataFrame:
    """Merge lookup tables that share a join key into one row per key, so that only one join is needed."""
    combined_df = union_by_name(facts)
    key, *value_columns = combined_df.columns
    return aggregate_by_key(
        combined_df, key, **{name: F.max(name) for name in value_columns}
    )


def get_patient_facts(db: Database) -> DataFrame:
    return db.patient.selectExpr(
        "patient_id", "true AS patient_found", "emergency_level AS patient_level"
    )


def get_doctor_facts(db: Database) -> DataFrame:
    return db.doctor.selectExpr(
        "doctor_id",
        "true AS doctor_found",
        "specialization",
        "availability_status AS doctor_status",
        "fatigued_until AS rest_until",
    )


def get_bed_facts(db: Database) -> DataFrame:
    return db.bed.selectExpr(
        "bed_id",
        "true AS bed_found",
        "bed_type AS bed_kind",
        "status AS bed_status",
        "ward_id AS bed_ward",
    )


def get_admission_facts(db: Database) -> DataFrame:
    """Return admission facts, including the patient, doctor and bed that a request for the admission also affects."""
    return db.admission.selectExpr(
        "admission_id",
        "true AS stay_found",
        "admission_date AS stay_began",
        "status AS stay_status",
        "patient_id",
        "doctor_id",
        "bed_id",
    )


def get_ward_facts(db: Database) -> DataFrame:
    return db.ward.selectExpr("ward_id", "true AS ward_found")


def get_hospital_facts(db: Database) -> DataFrame:
    return db.hospital.selectExpr("hospital_id", "true AS hospital_found")


def get_admitted_patient_facts(db: Database) -> DataFrame:
    """Return one row per Active admission, to be combined with other patient facts using ``merge_facts``."""
    return db.active_admissions.selectExpr("patient_id", "1L AS patient_active")


def get_referenced_bed_facts(db: Database) -> DataFrame:
    return db.admission.selectExpr("bed_id", "1L AS bed_stays").distinct()
