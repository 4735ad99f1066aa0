"""Live tables whose contents are independent of arrival order.

Each is a streaming aggregation without a watermark, so late rows are never dropped. Each micro-batch
writes only the keys it updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.model.database import DELETED_COLUMN, mark_as_upserts
from wardflow.model.schema import BED_STATUSES
from wardflow.operators.keyed import union_by_name
from wardflow.reports.admissions import compute_daily_counts
from wardflow.session import run_concurrently
from wardflow.sources.catalog import database_of
from wardflow.sources.snapshots import DraftSnapshot
from wardflow.streaming.target import Target

BED_BOARD_TABLE = "bed_board"
DAILY_COUNTS_TABLE = "daily_count"
UNREAD_ALERTS_TABLE = "unread_alert"


def start_bed_board_stream(requests: DataFrame, target: Target) -> StreamingQuery:
    """Maintain each stored bed's status, ``last_seq`` and change time from its latest valid request by ``seq``."""
    valid_requests = requests.where(
        (F.col("kind") == "set_bed_status") & F.col("status").isin(*BED_STATUSES)
    )
    latest_changes = valid_requests.groupBy("bed_id").agg(
        F.max(F.struct("seq", "status", "ts")).alias("change")
    )

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        beds = database_of(draft).bed
        status_changes = batch_df.selectExpr(
            "bed_id",
            "change.status",
            "change.seq AS last_seq",
            "change.ts AS changed_at",
        )
        updates = mark_as_upserts(beds.drop("status").join(status_changes, "bed_id"))
        initial_board = beds.selectExpr(
            "*", "bigint(NULL) AS last_seq", "CAST(NULL AS timestamp_ntz) AS changed_at"
        )
        run_concurrently(
            draft.spark,
            lambda: draft.merge(BED_BOARD_TABLE, updates, initial=initial_board),
            lambda: draft.merge("bed", updates, initial=beds),
        )

    return target.publish_batches(
        latest_changes, BED_BOARD_TABLE, process_batch, mode="update"
    )


def start_daily_counts_stream(admissions: DataFrame, target: Target) -> StreamingQuery:
    """Maintain daily admission and discharge counts. Backdated stays are counted by event date."""

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        draft.merge(DAILY_COUNTS_TABLE, mark_as_upserts(batch_df))

    return target.publish_batches(
        compute_daily_counts(admissions),
        DAILY_COUNTS_TABLE,
        process_batch,
        mode="update",
    )


def start_unread_alerts_stream(
    notifications: DataFrame, requests: DataFrame, target: Target
) -> StreamingQuery:
    """Maintain the table of unread, undismissed alerts. A dismissal may arrive before or after its alert."""
    unread_notifications = notifications.where("NOT is_read")
    alerts = unread_notifications.selectExpr(
        "notification_id", "struct(message, type, created_at) AS alert"
    )
    dismissals = requests.where(
        "kind = 'dismiss_alert' AND notification_id IS NOT NULL"
    )
    events = union_by_name(
        [alerts, dismissals.selectExpr("notification_id", "true AS dismissal")]
    )
    alert_states = events.groupBy("notification_id").agg(
        F.max("alert").alias("alert"),
        F.expr("count(dismissal) > 0").alias(DELETED_COLUMN),
    )

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        draft.merge(
            UNREAD_ALERTS_TABLE,
            batch_df.where("alert IS NOT NULL").select(
                "notification_id", "alert.*", DELETED_COLUMN
            ),
        )

    return target.publish_batches(
        alert_states, UNREAD_ALERTS_TABLE, process_batch, mode="update"
    )
