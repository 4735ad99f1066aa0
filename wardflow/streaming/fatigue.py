"""Emit events when doctors become fatigued and when their rest periods end, using event time only.

The *watermark* is the latest ``admission_date`` seen minus the allowed lateness, and never decreases. Each
event derived from the admissions so far is stored as a *timer* and emitted once the watermark reaches it.

An admission affects only its doctor's events at or after its date, and those depend on a lookback of one
window plus one rest period, so each micro-batch recomputes only those events. Within the allowed lateness,
this just resets timers. For an admission behind the watermark, invalidated events are retracted and missing
ones are emitted, so late admissions are never dropped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.analytics.fatigue import get_critical_admissions, with_critical_count
from wardflow.functions.sql import (
    interval_literal,
    descending_time_key,
    timestamp_ntz_literal,
)
from wardflow.model.policy import DEFAULT_POLICY, FatigueRule
from wardflow.operators.keyed import aggregate_by_key, union_by_name
from wardflow.operators.running import RunningLast, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets
from wardflow.session import run_concurrently
from wardflow.sources.catalog import database_of
from wardflow.sources.folders import ScratchDir
from wardflow.sources.snapshots import DraftSnapshot, Snapshot
from wardflow.streaming.target import Target

# Append-only changelog: ``sign`` is 1 for an emitted event and -1 for a retraction.
EVENTS_TABLE = "fatigue_event"
TIMERS_TABLE = "fatigue_timer"
_HISTORY_TABLE = "critical_admission"
_WATERMARK_KEY = "fatigue_watermark"
_EVENT_COLUMNS = ["admission_id", "event", "doctor_id", "event_time"]


def start_fatigue_stream(
    admissions: DataFrame,
    target: Target,
    allowed_lateness: timedelta = timedelta(0),
    rule: FatigueRule = DEFAULT_POLICY.fatigue,
) -> StreamingQuery:
    """Append ``fatigued`` and ``cleared`` events, each delayed by ``allowed_lateness`` in event time."""

    def process_batch(batch_df: DataFrame, draft: DraftSnapshot) -> None:
        new_admissions = draft.append(
            _HISTORY_TABLE,
            get_critical_admissions(database_of(draft).replace(admission=batch_df)),
        )
        min_time, max_time = batch_df.select(
            F.min("admission_date"), F.max("admission_date")
        ).first()
        batch_start = timestamp_ntz_literal(min_time or datetime.max)
        with ScratchDir(draft.spark) as scratch:
            start_by_doctor = scratch.save(
                aggregate_by_key(
                    new_admissions, "doctor_id", start=F.min("admission_date")
                )
            )

            def filter_events(events: DataFrame, affected: bool = True) -> DataFrame:
                events_with_start = events.join(start_by_doctor, "doctor_id", "left")
                return events_with_start.where(
                    f"((event_time >= start) IS TRUE) = {affected}"
                ).drop("start")

            lookback = interval_literal(rule.window + rule.rest)
            recent_admissions = (
                draft.read(_HISTORY_TABLE)
                .where(f"admission_date >= {batch_start} - {lookback}")
                .join(start_by_doctor, "doctor_id")
            )
            recent_admissions = (
                recent_admissions.where(f"admission_date >= start - {lookback}")
                .drop("start")
                .distinct()
            )
            timers = [
                filter_events(
                    _build_fatigue_events(
                        scratch.save(recent_admissions), rule, scratch
                    )
                )
            ]
            events_to_retract = []
            if TIMERS_TABLE in draft:
                timers.append(filter_events(draft.read(TIMERS_TABLE), affected=False))
                events_to_retract.append(
                    filter_events(
                        draft.read(EVENTS_TABLE).where(f"event_time >= {batch_start}")
                    )
                )
            _fire_due_timers(
                draft,
                union_by_name(timers),
                events_to_retract,
                max_time - allowed_lateness if max_time else datetime.min,
            )

    input_df = admissions.select(
        "admission_id", "admission_date", "patient_id", "doctor_id"
    )
    return target.publish_batches(input_df, "fatigue", process_batch)


def flush_fatigue_timers(spark: SparkSession, target: Target) -> None:
    """Fire all pending timers. Call this after the stream has ended."""
    draft = target.draft(spark)
    if TIMERS_TABLE in draft:
        _fire_due_timers(draft, draft.read(TIMERS_TABLE), [], datetime.max)
        draft.publish()


def get_unretracted_events(snapshot: Snapshot) -> DataFrame:
    """Return the emitted events that haven't been retracted."""
    return _compute_net_changes(snapshot.read(EVENTS_TABLE)).drop("sign")


def get_expected_events(snapshot: Snapshot) -> DataFrame:
    """Return the unretracted events plus the pending events expected if no more admissions arrive."""
    return union_by_name(
        [get_unretracted_events(snapshot), snapshot.read(TIMERS_TABLE)]
    )


def _fire_due_timers(
    draft: DraftSnapshot,
    timers: DataFrame,
    events_to_retract: list[DataFrame],
    candidate_watermark: datetime,
) -> None:
    """Advance the watermark and emit due events. An event that is both retracted and due again isn't re-emitted."""
    watermark = max(
        candidate_watermark,
        datetime.fromisoformat(
            draft.marks.get(_WATERMARK_KEY, datetime.min.isoformat())
        ),
    )
    draft.marks[_WATERMARK_KEY] = watermark.isoformat()
    # Admissions timestamped exactly at the watermark may still arrive, but can't extend a rest period ending then.
    is_due = f"event_time < {timestamp_ntz_literal(watermark)} OR event_time = {timestamp_ntz_literal(watermark)} AND event = 'cleared'"
    signed_events = [timers.where(is_due).withColumn("sign", F.lit(1))]
    signed_events += [
        events.withColumn("sign", -F.col("sign")) for events in events_to_retract
    ]
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            EVENTS_TABLE,
            _compute_net_changes(union_by_name(signed_events)).withColumn(
                "version", F.lit(draft.version + 1)
            ),
        ),
        lambda: draft.replace(
            TIMERS_TABLE, timers.where(f"NOT ({is_due})").select(*_EVENT_COLUMNS)
        ),
    )


def _compute_net_changes(signed_events: DataFrame) -> DataFrame:
    return (
        signed_events.groupBy(*_EVENT_COLUMNS)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .where("sign <> 0")
    )


def _build_fatigue_events(
    critical_admissions: DataFrame, rule: FatigueRule, scratch: ScratchDir
) -> DataFrame:
    """Build a ``fatigued`` event per trigger, plus ``cleared`` unless the doctor's next trigger restarts the rest period."""
    triggers = scratch.save(
        with_critical_count(critical_admissions, rule).where(
            F.col("critical_count") >= rule.limit
        )
    )
    buckets = RangeBuckets.plan(
        triggers,
        ["doctor_id"],
        [descending_time_key("admission_date"), "~admission_id"],
    )
    rest_end = f"admission_date + {interval_literal(rule.rest)}"
    stack_expr = f"stack(2, 'fatigued', admission_date, 'cleared', if(next_trigger < {rest_end}, NULL, {rest_end}))"
    triggers_with_next = with_running_aggregates(
        triggers, buckets, {"next_trigger": RunningLast("admission_date")}
    )
    return (
        triggers_with_next.selectExpr("*", f"{stack_expr} AS (event, event_time)")
        .where("event_time IS NOT NULL")
        .select(*_EVENT_COLUMNS)
    )
