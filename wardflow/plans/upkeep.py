"""Maintenance jobs. Time is always passed in, never read from the system clock, so reruns are deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.changes import upkeep
from wardflow.changes.triggers import STATUS_COLUMNS, end_rests
from wardflow.changes.upkeep import CENSUS_TABLES
from wardflow.functions.sql import timestamp_ntz_literal
from wardflow.model.database import Database, mark_as_upserts
from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.model.schema import TABLES
from wardflow.operators.keyed import union_by_name
from wardflow.reports.patients import get_waiting_patients
from wardflow.session import map_concurrently
from wardflow.sources.catalog import database_of, open_database, open_draft
from wardflow.sources.snapshots import DraftSnapshot


def reset_census(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete all patients and admissions and mark every bed and doctor available. Return the new row counts."""
    draft = open_draft(spark, source, output)
    _stage_tables(draft, upkeep.reset_census(database_of(draft)), CENSUS_TABLES)
    return _count_census_rows(database_of(draft.publish()))


def rehearse_census_reset(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Demonstrate that a census reset commits atomically by aborting one midway on a copy of the data.

    Return the row counts a new reader sees before the reset, after the aborted run, and after a retry.
    """
    copy_draft = open_draft(spark, source, output)
    _stage_tables(copy_draft, open_database(spark, source), CENSUS_TABLES)
    output = copy_draft.publish().root
    counts_by_phase = {"before": _count_census_rows(open_database(spark, output))}

    aborted_draft = open_draft(spark, source, output)
    _stage_tables(
        aborted_draft,
        upkeep.reset_census(database_of(aborted_draft)),
        ["admission", "bed"],
    )
    counts_by_phase["stopped"] = _count_census_rows(open_database(spark, output))

    reset_census(spark, source, output)
    counts_by_phase["restarted"] = _count_census_rows(open_database(spark, output))
    return union_by_name(
        counts.select(F.lit(phase).alias("moment"), "*")
        for phase, counts in counts_by_phase.items()
    )


def rebuild_census(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reset the census, then register the patients in the request log and admit them as capacity allows."""
    draft = open_draft(spark, source, output)
    db = database_of(draft).replace(
        request_log=open_database(spark, source).request_log
    )
    rebuilt_db, placements = upkeep.rebuild_census(db, policy)
    _stage_tables(draft, rebuilt_db, CENSUS_TABLES)
    draft.publish()
    return placements


def admit_waiting_patients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = datetime(2025, 7, 1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Admit waiting patients in triage order as capacity allows. Return each with their placement, if any."""
    waiting_patients = get_waiting_patients(open_database(spark, source)).select(
        "patient_id", "emergency_level"
    )
    draft = open_draft(spark, source, output)
    db_before = database_of(draft)
    changes = upkeep.admit_waiting_patients(db_before, as_of, policy)
    map_concurrently(
        spark,
        lambda name: draft.merge(name, changes[name], initial=db_before[name]),
        changes,
    )
    db_after = database_of(draft.publish())

    doctors = db_after.doctor.selectExpr(
        "doctor_id", "availability_status AS doctor_status"
    )
    beds = db_after.bed.selectExpr("bed_id", "status AS bed_status")
    admissions = db_after.active_admissions.join(doctors, "doctor_id").join(
        beds, "bed_id"
    )
    detail_columns = (
        "admission_id",
        "admission_date",
        "doctor_id",
        "bed_id",
        "doctor_status",
        "bed_status",
    )
    return waiting_patients.join(
        admissions.select("patient_id", *detail_columns), "patient_id", "left"
    )


def consolidate_hospitals(
    spark: SparkSession, source: str, output: str | None = None, target_id: int = 1
) -> DataFrame:
    """Reassign all wards and inventory to one hospital and delete the others. Return each row's old and new hospital ID."""
    table_names = ("hospital", "ward", "inventory")
    draft = open_draft(spark, source, output)
    db_before = database_of(draft)
    _stage_tables(
        draft, upkeep.consolidate_hospitals(db_before, target_id), table_names
    )
    db_after = database_of(draft.publish())

    def compare_hospital_ids(table_name: str) -> DataFrame:
        key_expr = f"{TABLES[table_name].key} AS row_key"
        old_rows = db_before[table_name].selectExpr(
            key_expr, "hospital_id AS old_hospital_id"
        )
        new_rows = db_after[table_name].selectExpr(key_expr, "hospital_id")
        return old_rows.join(new_rows, "row_key").selectExpr(
            f"'{table_name}' AS table_name", "*"
        )

    return union_by_name(map(compare_hospital_ids, table_names))


def expire_fatigue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = datetime(2025, 7, 1, 4),
) -> DataFrame:
    """Mark fatigued doctors available if their rest period has ended by ``as_of``."""
    draft = open_draft(spark, source, output)
    doctors = end_rests(database_of(draft).doctor, F.expr(timestamp_ntz_literal(as_of)))
    draft.replace("doctor", doctors.drop("cleared"))
    draft.publish()
    return doctors.select(
        "doctor_id", "availability_status", "fatigued_until", "cleared"
    )


def provision_accounts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Create any missing standard admin and per-doctor accounts. Return all accounts."""
    draft = open_draft(spark, source, output)
    db = database_of(draft)
    draft.merge(
        "staff_account",
        mark_as_upserts(upkeep.find_missing_accounts(db, as_of)),
        initial=db.staff_account,
    )
    existing_accounts = db.staff_account.selectExpr("username", "false AS added")
    return (
        draft.publish()
        .read("staff_account")
        .join(existing_accounts, "username", "left")
        .fillna(True, ["added"])
    )


def _stage_tables(
    draft: DraftSnapshot, db: Database, table_names: Sequence[str]
) -> None:
    draft.replace_all({name: db[name] for name in table_names})


def _count_census_rows(db: Database) -> DataFrame:
    available_predicates = {
        name: f"{STATUS_COLUMNS[name]} = 'Available'" for name in ("bed", "doctor")
    }
    resting_predicates = {"doctor": "fatigued_until IS NOT NULL"}
    return union_by_name(
        db[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({available_predicates.get(name, 'false')}) AS available_rows",
            f"count_if({resting_predicates.get(name, 'false')}) AS resting_rows",
        )
        for name in CENSUS_TABLES
    )
