"""Change data capture (CDC) and low-stock alerts for ``inventory`` changes made by any job.

The job streams the manifests published to the source directory and diffs each version against the previous
one. If a version wrote only a delta, the diff is limited to the keys in that delta.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.measures import crosses_low_stock_threshold, low_stock_message
from wardflow.model.database import mark_as_upserts
from wardflow.operators.differences import row_images
from wardflow.operators.ids import last_id
from wardflow.operators.keyed import semi_join, union_by_name
from wardflow.operators.running import with_row_number
from wardflow.session import run_concurrently
from wardflow.sources.catalog import database_of, load_initial_snapshot, load_version
from wardflow.sources.folders import ScratchDir
from wardflow.sources.snapshots import DraftSnapshot, Snapshot, get_manifest_path
from wardflow.streaming.target import Target

CHANGE_FEED_TABLE = "inventory_change"
QUARANTINED_CHANGES_TABLE = "quarantined_inventory_change"
# Number of versions per micro-batch when catching up on a backlog.
VERSIONS_PER_BATCH = 16

_LAST_VERSION_KEY = "followed_version"
_CHANGE_KEY_COLUMNS = ["version", "inventory_id"]


def start_inventory_cdc_stream(spark: SparkSession, target: Target) -> StreamingQuery:
    """Append the changed inventory rows from each version of ``target.source`` to ``inventory_change``.

    An update that takes the quantity from above the new threshold to at or below it also adds an unread
    notification to the output, with IDs assigned in version and ``inventory_id`` order. Versions have no timestamp,
    so ``created_at`` is null. If the resource has no name, the update is quarantined instead of raising an alert.
    """

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        processed_version = draft.marks.get(_LAST_VERSION_KEY)
        latest_version = batch_df.select(F.max("version")).first()[0]
        base_snapshot = (
            load_initial_snapshot(spark, target.source)
            if processed_version is None
            else load_version(spark, target.source, processed_version)
        )
        snapshots = [
            load_version(spark, target.source, version)
            for version in range(base_snapshot.version + 1, latest_version + 1)
        ]
        notifications = (
            draft.read("notification")
            if "notification" in draft
            else database_of(base_snapshot).notification
        )
        with ScratchDir(spark) as scratch:
            changes = scratch.save(
                union_by_name(
                    _diff_inventory(*pair)
                    for pair in pairwise(
                        [base_snapshot, *(snapshots or [base_snapshot])]
                    )
                )
            )
            new_alerts = changes.where("message IS NOT NULL").select(
                *_CHANGE_KEY_COLUMNS, "message"
            )
            numbered_alerts = with_row_number(new_alerts, "place", _CHANGE_KEY_COLUMNS)
            alerts = scratch.save(
                numbered_alerts.withColumn(
                    "notification_id", last_id(notifications) + F.col("place")
                )
            )
            change_feed = changes.join(
                alerts.select(*_CHANGE_KEY_COLUMNS, "notification_id"),
                _CHANGE_KEY_COLUMNS,
                "left",
            )
            new_notifications = alerts.selectExpr(
                "*",
                "'Critical' AS type",
                "false AS is_read",
                "CAST(NULL AS timestamp_ntz) AS created_at",
            )
            quarantined_changes = changes.where("falls AND message IS NULL").select(
                *_CHANGE_KEY_COLUMNS, "old", "new"
            )
            run_concurrently(
                spark,
                lambda: draft.append(
                    CHANGE_FEED_TABLE,
                    change_feed.select(
                        *_CHANGE_KEY_COLUMNS,
                        "change",
                        "old",
                        "new",
                        "notification_id",
                        "message",
                    ),
                ),
                lambda: draft.append(QUARANTINED_CHANGES_TABLE, quarantined_changes),
                lambda: draft.merge(
                    "notification",
                    mark_as_upserts(new_notifications),
                    initial=notifications,
                ),
            )
        draft.marks[_LAST_VERSION_KEY] = max(base_snapshot.version, latest_version)

    manifest_reader = spark.readStream.schema("version int").option(
        "maxFilesPerTrigger", VERSIONS_PER_BATCH
    )
    return target.publish_batches(
        manifest_reader.json(get_manifest_path(target.source)),
        "inventory_changes",
        process_batch,
    )


def _diff_inventory(previous: Snapshot, current: Snapshot) -> DataFrame:
    """Return the changed inventory rows, flagging low-stock threshold crossings with ``falls`` and an alert ``message``."""
    db = database_of(current)
    inventory_dfs = database_of(previous).inventory, db.inventory
    if previous.tables.get("inventory") == current.tables.get("inventory"):
        inventory_dfs = (df.limit(0) for df in inventory_dfs)
    elif (changes := current.changes_since(previous, "inventory")) is not None:
        inventory_dfs = (semi_join(df, changes, "inventory_id") for df in inventory_dfs)
    diff_df = row_images(*inventory_dfs).select(
        "*", "new.threshold_level", "new.resource_id"
    )
    crosses_threshold = crosses_low_stock_threshold("old.quantity", "new.quantity")
    return diff_df.join(db.medical_resource, "resource_id", "left").select(
        F.lit(current.version).alias("version"),
        *("inventory_id", "change", "old", "new"),
        crosses_threshold.alias("falls"),
        F.when(crosses_threshold, low_stock_message("new.quantity")).alias("message"),
    )
