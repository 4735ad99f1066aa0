"""Jobs that apply logged requests to the stored tables.

Each job publishes the changed tables together with ``request_outcome`` and ``refused_request``.
Reruns are incremental: given the same output, or that output as its source, a job applies only
requests with no recorded outcome. The optional ``log`` is an alternative source for ``request_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.changes import stock
from wardflow.changes.beds import AddBeds, RemoveBeds, SetBedStatus
from wardflow.changes.census import rest_end_expr
from wardflow.changes.deletions import DELETION_OUTCOMES, record_deletions
from wardflow.changes.doctors import SetDoctorStatus
from wardflow.changes.handler import RequestHandler, record
from wardflow.changes.mixed import AdmitPatients, BedLifecycle, PatientFlow
from wardflow.changes.patients import DischargePatients, PurgeRecords, RegisterPatients
from wardflow.changes.replay import ReplayAll, with_results
from wardflow.model.database import mark_as_upserts
from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.model.schema import DELETION_REQUEST
from wardflow.session import wide_rows
from wardflow.sources.catalog import (
    OUTCOMES_TABLE,
    database_of,
    open_database,
    open_draft,
    get_pending_requests,
)
from wardflow.sources.files import find_table
from wardflow.sources.snapshots import Snapshot


def run_handler(
    handler: RequestHandler,
    spark: SparkSession,
    source: str,
    output: str | None = None,
    log: str | None = None,
) -> tuple[DataFrame, Snapshot]:
    """Apply pending requests and return the output's recorded outcomes and the published snapshot.

    The outcomes cover all of the handler's request kinds, including those from previous runs.
    ``log`` is an alternative source for ``request_log``.
    """
    draft = open_draft(spark, source, output)
    pending_df = get_pending_requests(
        open_database(spark, log or source).deliveries(*handler.kinds), draft
    )
    with wide_rows(spark):
        new_outcomes_df = record(
            handler, database_of(draft).replace(request_log=pending_df), draft
        )
    snapshot = draft.publish()
    return (
        snapshot.read(OUTCOMES_TABLE, new_outcomes_df.schema).where(
            F.col("kind").isin(*handler.kinds)
        ),
        snapshot,
    )


def register_patients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Register new patients, rejecting duplicate IDs and invalid values."""
    outcomes_df, _ = run_handler(RegisterPatients(), spark, source, output)
    return outcomes_df.select("seq", "patient_id", "accepted", "reason")


def admit_patients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Admit patients with sequential semantics, updating bed status, doctor status and fatigue."""
    outcomes_df, _ = run_handler(AdmitPatients(policy), spark, source, output)
    return outcomes_df.select("seq", "accepted", "reason", "caused_fatigue")


def discharge_patients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Discharge patients, releasing their beds and any doctors with no remaining patients."""
    outcomes_df, _ = run_handler(DischargePatients(policy), spark, source, output)
    return outcomes_df.selectExpr(
        "seq",
        "admission_id",
        "accepted",
        "reason",
        "if(accepted AND stay_status IS NOT NULL, bed_id, NULL) AS freed_bed_id",
        "if(frees_doctor, doctor_id, NULL) AS freed_doctor_id",
    )


def patient_flow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    log: str | None = None,
) -> DataFrame:
    """Apply registrations, admissions and discharges in a single sequence, so each sees earlier changes."""
    outcomes_df, _ = run_handler(PatientFlow(policy), spark, source, output, log)
    return outcomes_df.select("seq", "kind", "accepted", "reason")


def purge_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete admissions and patients, ensuring no remaining admission references a deleted patient."""
    outcomes_df, _ = run_handler(PurgeRecords(), spark, source, output)
    return outcomes_df.selectExpr(
        "seq",
        "kind",
        "if(kind = 'delete_admission', admission_id, patient_id) AS row_key",
        "accepted",
        "reason",
        "accepted AND if(kind = 'delete_admission', stay_found, patient_found) AS deleted",
    )


def delete_rows(
    spark: SparkSession, source: str, output: str | None = None, log: str | None = None
) -> DataFrame:
    """Delete rows from any stored table in sequence order, rejecting deletes of rows that are still referenced.

    Requests are read from ``deletion_request(seq, table_name, row_key)`` in the ``log`` directory, or in ``source``.
    """
    draft = open_draft(spark, source, output)
    record_deletions(find_table(spark, log or source, DELETION_REQUEST), draft)
    return draft.publish().read(DELETION_OUTCOMES)


def set_doctor_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply manual doctor availability updates, rejecting any that would end a rest period early."""
    outcomes_df, _ = run_handler(SetDoctorStatus(policy), spark, source, output)
    fatigued_until = F.expr(
        f"if(accepted AND status = 'Fatigued', {rest_end_expr(policy)}, NULL)"
    )
    return outcomes_df.select(
        "seq", "doctor_id", "accepted", "reason", fatigued_until.alias("fatigued_until")
    )


def add_beds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add beds to wards, rejecting invalid bed types, duplicate IDs and unknown wards."""
    outcomes_df, _ = run_handler(AddBeds(policy), spark, source, output)
    return outcomes_df.select("seq", "bed_id", "accepted", "reason")


def remove_beds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove beds unless they are occupied or referenced by any admission."""
    outcomes_df, _ = run_handler(RemoveBeds(), spark, source, output)
    return outcomes_df.select("seq", "bed_id", "accepted", "reason")


def set_bed_status(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply manual bed status updates."""
    outcomes_df, _ = run_handler(SetBedStatus(), spark, source, output)
    return outcomes_df.selectExpr(
        "seq",
        "bed_id",
        "accepted",
        "reason",
        "if(accepted, bed_status, NULL) AS old_status",
        "if(accepted, status, NULL) AS new_status",
    )


def bed_lifecycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply bed inserts, deletes and status updates in order. Return each bed with its last accepted ``seq``."""
    outcomes_df, snapshot = run_handler(BedLifecycle(policy), spark, source, output)
    last_seq_df = (
        outcomes_df.where("accepted")
        .groupBy("bed_id")
        .agg(F.max("seq").alias("last_seq"))
    )
    return snapshot.read("bed").join(last_seq_df, "bed_id", "left")


def apply_stock_movements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply stock usage and restocks in order, enforcing role permissions and non-negative quantities."""
    outcomes_df, _ = run_handler(stock.MoveStock(), spark, source, output)
    return outcomes_df.select(
        "seq",
        "inventory_id",
        "accepted",
        "reason",
        "old_quantity",
        "new_quantity",
        "alerted",
    )


def low_stock_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply stock movements and return the resulting low-stock notifications with their assigned IDs."""
    _, snapshot = run_handler(stock.MoveStock(), spark, source, output)
    return snapshot.read(stock.ALERT_LOG).select(
        "seq",
        "notification_id",
        "inventory_id",
        "quantity",
        "message",
        "type",
        "is_read",
        "created_at",
    )


def closing_stock(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each item's opening stock, movements and closing stock. Nothing is published."""
    db = open_database(spark, source)
    return stock.closing_stock(db, stock.LenientStock().decide(db))


def register_inventory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Register inventory items at hospitals, adding unknown resources to the catalogue."""
    outcomes_df, _ = run_handler(stock.RegisterInventory(), spark, source, output)
    return outcomes_df.select(
        "seq", "accepted", "reason", "resource_id", "inventory_id"
    )


def dismiss_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Mark alerts as read. This is idempotent, so no outcomes are recorded."""
    draft = open_draft(spark, source, output)
    notifications_df = database_of(draft).notification
    updated_df = stock.dismiss_alerts(
        notifications_df, open_database(spark, source).deliveries("dismiss_alert")
    )
    draft.merge(
        "notification",
        mark_as_upserts(updated_df.where("changed")),
        initial=notifications_df,
    )
    draft.publish()
    return updated_df.select("notification_id", "is_read", "changed")


def replay_all_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    log: str | None = None,
) -> DataFrame:
    """Replay all twelve request kinds against the database in a single restartable run.

    ``new_quantity`` is the quantity after a stock movement; ``new_id`` is the key of a new inventory row or alert.
    """
    outcomes_df, snapshot = run_handler(ReplayAll(policy), spark, source, output, log)
    return with_results(outcomes_df, snapshot.read(stock.ALERT_LOG))
