"""Cascading bed and doctor status updates for changes that bypass request processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.model.database import Changes, Database, mark_as_upserts
from wardflow.model.schema import TABLES
from wardflow.operators.keyed import semi_join, union_by_name

STATUS_COLUMNS = {
    "admission": "status",
    "bed": "status",
    "doctor": "availability_status",
}


def occupy_on_admission(db: Database, new_admissions: DataFrame) -> Changes:
    """Set the beds of new admissions to Occupied and their doctors to Busy, regardless of current status."""
    return {
        "bed": _set_status(db, "bed", new_admissions, "Occupied"),
        "doctor": _set_status(db, "doctor", new_admissions, "Busy"),
    }


def release_on_discharge(db: Database, discharged: DataFrame) -> Changes:
    """Release the beds and doctors of the stored admissions whose ids appear in ``discharged``.

    Admissions that are already Discharged or have a null status are ignored. For the rest, the bed
    always becomes Available; the doctor does only if they have no remaining Active admissions.
    """
    discharged_ids = discharged.selectExpr("admission_id", "true AS closed").distinct()
    open_admissions = db.admission.where("status <> 'Discharged'").join(
        discharged_ids, "admission_id", "left"
    )
    doctor_flags = open_admissions.groupBy("doctor_id").agg(
        F.expr(
            "bool_or(closed) AND NOT bool_or(status = 'Active' AND closed IS NULL)"
        ).alias("freed")
    )
    return {
        "bed": _set_status(db, "bed", open_admissions.where("closed"), "Available"),
        "doctor": _set_status(db, "doctor", doctor_flags.where("freed"), "Available"),
    }


def end_rests(doctors: DataFrame, now: Column) -> DataFrame:
    """Set Fatigued doctors whose rest period has ended to Available and flag them as ``cleared``."""
    rest_ended = (F.col("availability_status") == "Fatigued") & (
        F.col("fatigued_until") <= now
    )
    return doctors.withColumn(
        "cleared", F.coalesce(rest_ended, F.lit(False))
    ).withColumns(
        {
            "availability_status": F.expr(
                "if(cleared, 'Available', availability_status)"
            ),
            "fatigued_until": F.expr("if(cleared, NULL, fatigued_until)"),
        }
    )


def select_statuses(df: DataFrame, table: str, alias: str = "status") -> DataFrame:
    """Project a table's rows to ``table_name``, ``row_key`` and the status column, renamed to ``alias``."""
    key_col = TABLES[table].key
    status_col = STATUS_COLUMNS[table]
    return df.selectExpr(
        f"'{table}' AS table_name", f"{key_col} AS row_key", f"{status_col} AS {alias}"
    )


def get_status_changes(db: Database, changes: Changes) -> DataFrame:
    """Return every row of the changed tables with its old and new status."""
    comparisons = (
        select_statuses(db[table], table, "old_status").join(
            select_statuses(changes_df, table, "new_status").drop("table_name"),
            "row_key",
            "left",
        )
        for table, changes_df in changes.items()
    )
    return union_by_name(comparisons).selectExpr(
        "table_name",
        "row_key",
        "old_status",
        "coalesce(new_status, old_status) AS new_status",
    )


def _set_status(db: Database, table: str, keys_df: DataFrame, status: str) -> DataFrame:
    matched_df = semi_join(db[table], keys_df, TABLES[table].key)
    return mark_as_upserts(matched_df.withColumn(STATUS_COLUMNS[table], F.lit(status)))
