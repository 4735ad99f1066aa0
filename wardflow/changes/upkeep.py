"""Bulk maintenance: reset, rebuild and populate the census, consolidate hospitals, and find missing accounts."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.fatigue import get_critical_admissions
from wardflow.changes.patients import RegisterPatients
from wardflow.changes.placement import auto_assign, assign_in_order
from wardflow.changes.screening import ID_FLOORS
from wardflow.changes.triggers import occupy_on_admission
from wardflow.functions.measures import triage_rank
from wardflow.functions.sql import (
    interval_literal,
    timestamp_ntz_literal,
    with_expressions,
)
from wardflow.functions.text import collate_ci_ai
from wardflow.functions.validation import constraint_violation_expr
from wardflow.model.database import Changes, Database, mark_as_upserts
from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.model.schema import ADMISSION, PATIENT, STAFF_ACCOUNT
from wardflow.operators.ids import last_id, with_new_ids
from wardflow.operators.keyed import first_row_per_key, union_by_name
from wardflow.operators.running import with_row_number
from wardflow.sources.files import empty_table
from wardflow.sources.folders import checkpoint_to_shared_storage

log = logging.getLogger(__name__)

CENSUS_TABLES = ("admission", "patient", "bed", "doctor")
# The default admin accounts are admin1 through adminN, where N is this count.
ADMIN_ACCOUNT_COUNT = 10


def reset_census(db: Database) -> Database:
    """Return the database with no patients or admissions and with every bed and doctor Available."""
    available = F.lit("Available")
    doctor_updates = {
        "availability_status": available,
        "fatigued_until": F.lit(None).cast("timestamp_ntz"),
    }
    return db.replace(
        admission=empty_table(db.bed.sparkSession, ADMISSION),
        patient=empty_table(db.bed.sparkSession, PATIENT),
        bed=db.bed.withColumn("status", available),
        doctor=db.doctor.withColumns(doctor_updates),
    )


def rebuild_census(
    db: Database, policy: Policy = DEFAULT_POLICY
) -> tuple[Database, DataFrame]:
    """Reset the census, replay patient registrations and admit patients in arrival order, subject to capacity.

    Returns the new database and one row per registered patient with their doctor and bed.
    """
    db, outcomes = RegisterPatients(policy).apply(reset_census(db))
    arrivals = outcomes.where("accepted").select(
        "patient_id", "seq", "ts", "emergency_level"
    )
    placements = checkpoint_to_shared_storage(
        assign_in_order(db, arrivals, ["seq"], policy)
    )
    admitted = placements.where("bed_id IS NOT NULL").selectExpr(
        "*",
        "ts AS admission_date",
        "CAST(NULL AS date) AS discharge_date",
        "'Active' AS status",
    )
    _, id_floor = ID_FLOORS["admit"]
    admissions = with_new_ids(admitted, "admission_id", F.lit(id_floor)).select(
        *ADMISSION.columns
    )
    return db.apply(occupy_on_admission(db, admitted)).replace(
        admission=admissions
    ), placements.drop("ts")


def admit_waiting_patients(
    db: Database, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> Changes:
    """Admit every waiting patient placed by ``auto_assign``, at time ``as_of``. Ids follow its assignment order."""
    now = timestamp_ntz_literal(as_of)
    fatigue_rule = policy.fatigue
    placements = (
        auto_assign(db, policy)
        .where("bed_id IS NOT NULL")
        .withColumn("rank", triage_rank())
    )
    _, id_floor = ID_FLOORS["admit"]
    admissions = with_row_number(
        checkpoint_to_shared_storage(placements), "place", ["rank", "patient_id"]
    )
    admissions = with_expressions(
        admissions, admission_date=now, discharge_date="date(NULL)", status="'Active'"
    )
    admissions = admissions.withColumn(
        "admission_id", last_id(db.admission, id_floor) + F.col("place")
    )

    # Each doctor gets at most one of these patients, so only stored admissions count toward their prior load.
    recent_admissions = db.admission.where(
        f"admission_date >= {now} - {interval_literal(fatigue_rule.window)}"
    )
    loads = (
        get_critical_admissions(db.replace(admission=recent_admissions))
        .groupBy("doctor_id")
        .count()
    )
    doctors = db.doctor.join(
        admissions.select("doctor_id", "emergency_level"), "doctor_id"
    ).join(loads, "doctor_id", "left")
    becomes_fatigued = f"emergency_level = 'Critical' AND coalesce(count, 0) + 1 >= {fatigue_rule.limit}"
    doctors = with_expressions(
        doctors,
        availability_status=f"if({becomes_fatigued}, 'Fatigued', 'Busy')",
        fatigued_until=f"if({becomes_fatigued}, {now} + {interval_literal(fatigue_rule.rest)}, fatigued_until)",
    )
    return {
        "admission": mark_as_upserts(admissions.select(*ADMISSION.columns)),
        "bed": occupy_on_admission(db, admissions)["bed"],
        "doctor": mark_as_upserts(doctors.select(*db.doctor.columns)),
    }


def consolidate_hospitals(db: Database, target_id: int) -> Database:
    """Move all wards and inventory to the target hospital and drop the others. No-op if the target doesn't exist."""
    target = db.hospital.where(F.col("hospital_id") == target_id)
    if target.isEmpty():
        log.warning("hospital %d doesn't exist, so nothing is consolidated", target_id)
        return db
    new_id = F.lit(target_id).cast("bigint")
    reassigned_tables = {
        name: db[name].withColumn("hospital_id", new_id)
        for name in ("ward", "inventory")
    }
    return db.replace(hospital=target, **reassigned_tables)


def find_missing_accounts(db: Database, as_of: datetime) -> DataFrame:
    """Return the default admin accounts and doctor accounts that don't exist yet. No passwords are generated.

    Usernames are compared case- and accent-insensitively. If doctors' usernames collide, the lowest id is kept.
    """
    admins = db.doctor.sparkSession.range(1, ADMIN_ACCOUNT_COUNT + 1, numPartitions=1)
    normalized_name = (
        "lower(replace(replace(coalesce(name, 'none'), 'Dr. ', ''), ' ', ''))"
    )
    candidates = union_by_name(
        [
            admins.selectExpr("concat('admin', id) AS username", "'Admin' AS role"),
            db.doctor.selectExpr(
                f"concat('dr', {normalized_name}, doctor_id) AS username",
                "'Doctor' AS role",
                "doctor_id",
            ),
        ]
    )
    login_key = collate_ci_ai("username").alias("_login")
    valid = candidates.where(
        f"NOT {constraint_violation_expr(STAFF_ACCOUNT, 'username')}"
    ).select(login_key, "*")
    missing = first_row_per_key(valid, ["_login"], ["doctor_id"]).join(
        db.staff_account.select(login_key), "_login", "left_anti"
    )
    created_at = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    return missing.withColumn("created_at", created_at).select(*STAFF_ACCOUNT.columns)
