"""Jobs that report on the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.model.database import Database
from wardflow.model.schema import BED_STATUSES
from wardflow.operators.keyed import lookup_by_key, union_by_name
from wardflow.reports import (
    access,
    admissions,
    beds,
    dashboards,
    doctors,
    patients,
    search,
    stock,
)
from wardflow.sources.catalog import open_database, open_draft
from wardflow.sources.files import should_compress

# Default terms for the search jobs.
SEARCH_TERMS = ("VOR", "o'", "é", "female critical", "%", "")
LIST_SEARCH_TERMS = ("VOR", "o'", "é", "surgery busy", "%", "")

MANAGEMENT_REPORTS = (
    dashboards.dashboard,
    beds.emergency_readiness,
    admissions.doctor_patient_report,
    admissions.daily_stats,
    stock.resource_shortage,
)


def emergency_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Summarize beds, occupancy, low stock and current patients per hospital."""
    return beds.emergency_readiness(open_database(spark, source))


def dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Return the nine summary counts for the hospital network."""
    return dashboards.dashboard(open_database(spark, source))


def doctor_dashboard(
    spark: SparkSession, source: str, viewer: str | None = None
) -> DataFrame:
    """Return the summary counts per doctor, optionally restricted to those ``viewer`` can access."""
    return _run_report_for_viewer(
        viewer, dashboards.doctor_dashboard, open_database(spark, source)
    )


def hospital_summary(spark: SparkSession, source: str) -> DataFrame:
    """List hospitals with their counts of wards, beds and available beds."""
    return beds.hospital_summary(open_database(spark, source))


def ward_summary(spark: SparkSession, source: str) -> DataFrame:
    """List wards with their capacity and bed counts."""
    return beds.ward_summary(open_database(spark, source))


def bed_directory(spark: SparkSession, source: str) -> DataFrame:
    """List beds with their ward and hospital, sorted by the declared status order."""
    return beds.bed_directory(open_database(spark, source))


def filter_beds_by_status(
    spark: SparkSession,
    source: str,
    filters: Sequence[str] = (beds.ALL_STATUSES, *BED_STATUSES),
) -> DataFrame:
    """Return the bed directory rows that match each status filter."""
    filtered_df = beds.explode_by_status_filter(
        beds.get_beds_with_location(open_database(spark, source)), filters
    )
    return filtered_df.select(
        "status_filter", "bed_id", "bed_type", "status", "ward_type", "hospital_name"
    )


def available_beds(spark: SparkSession, source: str) -> DataFrame:
    """List beds that are marked available and have no active admission."""
    return beds.available_beds(open_database(spark, source))


def available_doctors(spark: SparkSession, source: str) -> DataFrame:
    """List doctors available for a new admission."""
    return doctors.available_doctors(open_database(spark, source))


def doctor_workload(spark: SparkSession, source: str) -> DataFrame:
    """List doctors with their current patient count."""
    return doctors.doctor_workload(open_database(spark, source))


def admission_details(
    spark: SparkSession,
    source: str,
    viewer: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """List admissions with patient, doctor and location, active first, optionally filtered by viewer or status."""
    details_df = _run_report_for_viewer(
        viewer, admissions.admission_details, open_database(spark, source)
    )
    return details_df if status is None else details_df.where(F.col("status") == status)


def doctor_patient_report(spark: SparkSession, source: str) -> DataFrame:
    """List each doctor's current patients and their locations."""
    return admissions.doctor_patient_report(open_database(spark, source))


def daily_stats(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Return admissions, discharges and net change for the most recent days with activity."""
    return admissions.daily_stats(open_database(spark, source), days)


def lookup_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Look up each admission ID referenced in the request log, flagging unknown IDs."""
    db = open_database(spark, source)
    return lookup_by_key(db.request_log, db.admission)


def patient_roster(spark: SparkSession, source: str) -> DataFrame:
    """List all patients in triage order, flagging those currently admitted."""
    return patients.patient_roster(open_database(spark, source))


def doctor_roster(
    spark: SparkSession, source: str, viewer: str | None = None
) -> DataFrame:
    """List each doctor's current patients in triage order, optionally restricted to those ``viewer`` can access."""
    return _run_report_for_viewer(
        viewer, patients.doctor_roster, open_database(spark, source)
    )


def unadmitted_patients(spark: SparkSession, source: str) -> DataFrame:
    """Return patients without an active admission as a numbered triage queue."""
    return patients.unadmitted_patients(open_database(spark, source))


def patient_history(
    spark: SparkSession, source: str, patient_ids: Sequence[int] = ()
) -> DataFrame:
    """List patients with a nested array of their stays, newest first, optionally filtered by ``patient_ids``."""
    history_df = patients.patient_history(open_database(spark, source))
    return (
        history_df.where(F.col("patient_id").isin(*patient_ids))
        if patient_ids
        else history_df
    )


def search_patients(
    spark: SparkSession, source: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Search patients' displayed values for each term, using a case-insensitive substring match."""
    return search.search_rows(open_database(spark, source).patient, terms).select(
        "term", "patient_id", "name"
    )


def search_lists(
    spark: SparkSession, source: str, terms: Sequence[str] = LIST_SEARCH_TERMS
) -> DataFrame:
    """Find admissions, doctors, inventory rows and assignments whose displayed values contain each term, ignoring case."""
    return search.search_lists(open_database(spark, source), terms)


def viewer_scope(spark: SparkSession, source: str) -> DataFrame:
    """Count the admissions and patients that each user can access."""
    return access.viewer_scope(open_database(spark, source))


def inventory_status(spark: SparkSession, source: str) -> DataFrame:
    """List all inventory with a low-stock flag and the stock level relative to its threshold."""
    return stock.inventory_status(open_database(spark, source))


def resource_shortage(spark: SparkSession, source: str) -> DataFrame:
    """List inventory below its threshold, largest shortage first."""
    return stock.resource_shortage(open_database(spark, source))


def stock_bands(spark: SparkSession, source: str) -> DataFrame:
    """Classify each inventory row as ok, warn or low."""
    return stock.stock_bands(open_database(spark, source))


def unread_notifications(spark: SparkSession, source: str) -> DataFrame:
    """List all unread notifications, newest first, with their total count."""
    return stock.unread_notifications(open_database(spark, source))


def recent_notifications(
    spark: SparkSession, source: str, limit: int = 50
) -> DataFrame:
    """List the most recent notifications, both read and unread."""
    return stock.recent_notifications(open_database(spark, source), limit)


def export_patient_json(
    spark: SparkSession, source: str, output: str | None = None, plain: bool = False
) -> DataFrame:
    """Write each patient and their stays to the ``patient_record`` table as one line of nested JSON.

    Large exports are gzip-compressed unless ``plain`` is set. Returns the records read back from the files.
    """
    db = open_database(spark, source)
    draft = open_draft(spark, source, output)
    records_df = patients.build_patient_records(db).select("record")
    draft.replace(
        "patient_record",
        records_df,
        "text",
        compress=not plain and should_compress(db.patient),
    )
    return patients.extract_record_metadata(draft.publish().read("patient_record"))


def publish_reports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard and management reports as JSON from one snapshot, and return their record counts."""
    db = open_database(spark, source)
    reports = {report_fn.__name__: report_fn(db) for report_fn in MANAGEMENT_REPORTS}
    draft = open_draft(spark, source, output)
    draft.replace_all(reports, "json")
    snapshot = draft.publish()
    return union_by_name(
        snapshot.read(name).selectExpr(
            f"'{name}' AS report", "count(*) AS record_count"
        )
        for name in reports
    )


def _run_report_for_viewer(
    viewer: str | None, report_fn: Callable[[Database], DataFrame], db: Database
) -> DataFrame:
    return (
        report_fn(db)
        if viewer is None
        else access.scope_to_viewer(report_fn(db), db, viewer)
    )
