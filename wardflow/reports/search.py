"""Free-text search over the displayed columns of the staff-facing lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import build_search_text
from wardflow.model.database import Database
from wardflow.operators.keyed import union_by_name
from wardflow.reports.admissions import get_enriched_admissions
from wardflow.reports.stock import get_stock_levels

# List name -> (key column, displayed columns).
_SEARCHABLE_LISTS = {
    "admission_details": (
        "admission_id",
        ("name", "emergency_level", "bed_id", "status"),
    ),
    "doctor_workload": ("doctor_id", ("name", "specialization", "availability_status")),
    "inventory_status": (
        "inventory_id",
        ("resource_name", "quantity", "threshold_level"),
    ),
    "doctor_patient_report": (
        "admission_id",
        (
            "doctor_name",
            "specialization",
            "name",
            "age",
            "patient_id",
            "emergency_level",
        ),
    ),
}


def search_rows(
    df: DataFrame, terms: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each row once per matching ``term``, using a literal, case-insensitive substring match."""
    text_df = df.withColumn("_text", F.lower(build_search_text(columns or df.columns)))
    distinct_terms = F.lit(list(dict.fromkeys(terms))).cast("array<string>")
    candidates_df = text_df.select(F.explode(distinct_terms).alias("term"), "*")
    return candidates_df.where(F.contains("_text", F.lower("term"))).drop("_text")


def search_lists(db: Database, terms: Sequence[str]) -> DataFrame:
    """Return the key and display text of each match, per list and term. Both admission lists share their joins."""
    active_entry = F.when(
        F.col("status") == "Active", _build_search_entry("doctor_patient_report")
    )
    entry_dfs = [
        get_enriched_admissions(db)
        .join(db.patient, "patient_id")
        .select(
            _explode_entries(_build_search_entry("admission_details"), active_entry)
        ),
        db.doctor.select(_explode_entries(_build_search_entry("doctor_workload"))),
        get_stock_levels(db).select(
            _explode_entries(_build_search_entry("inventory_status"))
        ),
    ]
    return search_rows(union_by_name(entry_dfs), terms, ["row_text"]).select(
        "list_name", "term", "row_key", "row_text"
    )


def _build_search_entry(list_name: str) -> Column:
    key_column, display_columns = _SEARCHABLE_LISTS[list_name]
    row_text = build_search_text(display_columns).alias("row_text")
    return F.struct(
        F.lit(list_name).alias("list_name"),
        F.col(key_column).alias("row_key"),
        row_text,
    )


def _explode_entries(*entries: Column) -> Column:
    return F.inline(F.array_compact(F.array(*entries)))
