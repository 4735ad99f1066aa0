"""Maintain stock levels and alerts from a stream of out-of-order movements.

A *reorder buffer* holds movements for a configurable delay, so most late arrivals are put in order without
republishing anything. A movement that arrives after the delay affects only its own item. That item's subsequent
movements are replayed from the balance before the first of them, and its outcomes and alerts are corrected in
place. Other items and data from before the stream's base (see ``ordering``) are left unchanged.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.changes.handler import REJECTED_REQUESTS, record, get_rejected_requests
from wardflow.changes.stock import ALERT_LOG, moved_items, raised_alerts
from wardflow.functions.sql import interval_literal, timestamp_ntz_literal
from wardflow.model.database import Database, upsert_rows, mark_as_upserts
from wardflow.model.schema import INVENTORY
from wardflow.operators.differences import as_changes, row_images
from wardflow.operators.keyed import aggregate_by_key
from wardflow.operators.pruning import near_keys
from wardflow.session import run_concurrently
from wardflow.sources.catalog import OUTCOMES_TABLE, database_of
from wardflow.sources.folders import ScratchDir
from wardflow.sources.snapshots import DraftSnapshot
from wardflow.streaming.ordering import LAST_SEQ, new_requests, own_outcomes, take_over
from wardflow.streaming.requests import LiveStock
from wardflow.streaming.target import Target

PENDING_MOVEMENTS_TABLE = "waiting_movement"
CORRECTED_ALERTS_TABLE = "corrected_stock_alert"
_EVENT_TIME_KEY = "stock_time"


def start_stock_stream(
    requests: DataFrame, target: Target, delay: timedelta = timedelta(0)
) -> StreamingQuery:
    """Apply streaming ``move_stock`` requests in ``seq`` order to maintain ``inventory`` and ``stock_alert``.

    A movement is buffered in ``waiting_movement`` until event time is at least ``delay`` past its ``ts``. Late
    movements are never dropped. Updates and retractions of published alerts are logged in ``corrected_stock_alert``.
    """

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        take_over(draft, "stock", LiveStock.kinds)
        _apply_movements(
            (
                _buffer_and_release_movements(batch_df, draft, delay)
                if delay or PENDING_MOVEMENTS_TABLE in draft
                else batch_df
            ),
            draft,
        )

    return target.publish_batches(
        Database.of(request_log=requests).deliveries("move_stock"),
        "requests",
        process_batch,
    )


def flush_pending_movements(spark: SparkSession, target: Target) -> None:
    """Apply all buffered movements. The stream must be stopped first and can be resumed afterwards."""
    draft = target.draft(spark)
    if PENDING_MOVEMENTS_TABLE in draft:
        take_over(draft, "stock", LiveStock.kinds)
        _apply_movements(draft.read(PENDING_MOVEMENTS_TABLE), draft)
        del draft.tables[PENDING_MOVEMENTS_TABLE]
        draft.publish()


def _buffer_and_release_movements(
    batch_df: DataFrame, draft: DraftSnapshot, delay: timedelta
) -> DataFrame:
    """Buffer the batch, then release all movements up to the highest ``seq`` whose delay has elapsed."""
    buffered_movements = (
        batch_df.unionByName(draft.read(PENDING_MOVEMENTS_TABLE))
        if PENDING_MOVEMENTS_TABLE in draft
        else batch_df
    )
    previous_event_time = datetime.fromisoformat(
        draft.marks.get(_EVENT_TIME_KEY, datetime.min.isoformat())
    )
    max_event_time = max(
        previous_event_time,
        batch_df.select(F.max("ts")).first()[0] or previous_event_time,
    )
    draft.marks[_EVENT_TIME_KEY] = max_event_time.isoformat()
    max_ready_seq = (
        buffered_movements.where(
            f"ts + {interval_literal(delay)} <= {timestamp_ntz_literal(max_event_time)}"
        )
        .select(F.max("seq"))
        .first()[0]
    )
    is_ready = F.lit(False) if max_ready_seq is None else F.col("seq") <= max_ready_seq
    draft.replace(PENDING_MOVEMENTS_TABLE, buffered_movements.where(~is_ready))
    return buffered_movements.where(is_ready)


def _apply_movements(released_movements: DataFrame, draft: DraftSnapshot) -> None:
    movements, min_seq, max_seq = new_requests(released_movements, draft)
    last_applied_seq = draft.marks.get(LAST_SEQ)
    draft.marks[LAST_SEQ] = max(
        (seq for seq in (last_applied_seq, max_seq) if seq is not None), default=None
    )
    if min_seq is None or last_applied_seq is None or min_seq > last_applied_seq:
        record(LiveStock(), database_of(draft).replace(request_log=movements), draft)
    else:
        _replay_affected_items(movements, min_seq, draft)


def _replay_affected_items(
    movements: DataFrame, min_seq: int, draft: DraftSnapshot
) -> None:
    """Apply the new movements and replay each affected item's already processed movements that follow them by ``seq``."""
    key_filter = near_keys(movements, "inventory_id")
    start_seq_by_item = aggregate_by_key(movements, "inventory_id", _start=F.min("seq"))
    db = database_of(draft).narrowed("inventory_id", key_filter)
    with ScratchDir(draft.spark) as scratch:
        logged_outcomes = (
            own_outcomes(draft)
            .where(f"kind = 'move_stock' AND seq > {min_seq}")
            .where(key_filter)
        )
        old_outcomes = scratch.save(
            logged_outcomes.join(start_seq_by_item, "inventory_id")
            .where("seq > _start")
            .select(*logged_outcomes.columns)
        )
        opening_balances = aggregate_by_key(
            old_outcomes,
            "inventory_id",
            quantity=F.min_by("balance", "seq").cast("int"),
        )
        rolled_back_inventory = (
            db.inventory.drop("quantity")
            .join(opening_balances, "inventory_id")
            .select(*INVENTORY.columns)
        )
        db = db.replace(
            inventory=upsert_rows(db.inventory, rolled_back_inventory),
            request_log=movements.unionByName(old_outcomes.select(*movements.columns)),
        )
        new_outcomes = scratch.save(LiveStock().decide(db))

        alert_diff = scratch.save(
            row_images(raised_alerts(db, old_outcomes), raised_alerts(db, new_outcomes))
        )
        corrected_alerts = alert_diff.where("old IS NOT NULL").withColumn(
            "version", F.lit(draft.version + 1)
        )
        run_concurrently(
            draft.spark,
            partial(
                draft.merge,
                "inventory",
                mark_as_upserts(
                    upsert_rows(rolled_back_inventory, moved_items(db, new_outcomes))
                ),
            ),
            partial(draft.merge, OUTCOMES_TABLE, mark_as_upserts(new_outcomes)),
            partial(
                draft.merge,
                REJECTED_REQUESTS,
                as_changes(
                    row_images(
                        get_rejected_requests(old_outcomes),
                        get_rejected_requests(new_outcomes),
                    )
                ),
            ),
            partial(draft.merge, ALERT_LOG, as_changes(alert_diff)),
            partial(draft.append, CORRECTED_ALERTS_TABLE, corrected_alerts),
        )
