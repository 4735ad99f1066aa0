"""Apply the fatigue rule to stored admissions. Each doctor's admissions are ordered by date, then id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import is_critical
from wardflow.functions.sql import interval_literal
from wardflow.model.database import Database
from wardflow.model.policy import DEFAULT_POLICY, FatigueRule
from wardflow.operators.running import RunningLast, RunningSum, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets

_ADMISSION_COLUMNS = ("admission_id", "doctor_id", "admission_date")


def get_critical_admissions(db: Database) -> DataFrame:
    """Return the admissions of Critical patients, regardless of admission status."""
    return db.admission.join(
        db.patient.where(is_critical()), "patient_id", "left_semi"
    ).select(*_ADMISSION_COLUMNS)


def with_critical_count(
    critical_admissions: DataFrame, rule: FatigueRule, like: DataFrame | None = None
) -> DataFrame:
    """Add ``critical_count``, the doctor's number of critical admissions in the trailing window ending at each row."""
    buckets = _plan_slabs(critical_admissions if like is None else like)
    with_counts = _with_running_load(
        critical_admissions.withColumn("critical", F.lit(True)), buckets, rule
    )
    return with_counts.select(*critical_admissions.columns, "critical_count")


def compute_critical_load(
    db: Database, rule: FatigueRule = DEFAULT_POLICY.fatigue
) -> DataFrame:
    """Return every critical admission with its ``critical_count``. Both window bounds are inclusive."""
    return with_critical_count(get_critical_admissions(db), rule, like=db.admission)


def flag_fatigue(db: Database, rule: FatigueRule = DEFAULT_POLICY.fatigue) -> DataFrame:
    """Add ``trigger_count`` to doctors and mark any who reached the limit as fatigued, resting from their last trigger."""
    triggers = compute_critical_load(db, rule).where(
        F.col("critical_count") >= rule.limit
    )
    rest_periods = triggers.groupBy("doctor_id").agg(
        F.count("*").alias("trigger_count"),
        F.expr(f"max(admission_date) + {interval_literal(rule.rest)}").alias(
            "rest_until"
        ),
    )
    flagged = db.doctor.join(rest_periods, "doctor_id", "left").withColumns(
        {
            "trigger_count": F.expr("coalesce(trigger_count, 0)"),
            "availability_status": F.expr(
                "if(rest_until IS NULL, availability_status, 'Fatigued')"
            ),
            "fatigued_until": F.coalesce("rest_until", "fatigued_until"),
        }
    )
    return flagged.drop("rest_until")


def fatigue_breaches(
    db: Database, rule: FatigueRule = DEFAULT_POLICY.fatigue
) -> DataFrame:
    """Return admissions of any level assigned to a doctor during a rest period triggered by an earlier admission."""
    buckets = _plan_slabs(db.admission)
    critical_patients = db.patient.where(is_critical()).selectExpr(
        "patient_id", "true AS critical"
    )
    with_counts = _with_running_load(
        db.admission.join(critical_patients, "patient_id", "left").select(
            *_ADMISSION_COLUMNS, "critical"
        ),
        buckets,
        rule,
    )
    is_trigger = f"critical AND critical_count >= {rule.limit}"
    last_trigger_aggs = {
        "trigger_id": RunningLast(f"if({is_trigger}, admission_id, NULL)"),
        "rest_until": RunningLast(
            f"if({is_trigger}, admission_date + {interval_literal(rule.rest)}, NULL)"
        ),
    }
    return (
        with_running_aggregates(with_counts, buckets, last_trigger_aggs)
        .where("admission_date < rest_until")
        .select(*_ADMISSION_COLUMNS, *last_trigger_aggs)
    )


def _plan_slabs(admissions: DataFrame) -> RangeBuckets:
    entry_events = admissions.selectExpr(
        "doctor_id", "admission_date AS moment", "false AS leaves", "admission_id"
    )
    return RangeBuckets.plan(
        entry_events, ["doctor_id"], ["moment", "leaves", "admission_id"]
    )


def _with_running_load(
    admissions: DataFrame, buckets: RangeBuckets, rule: FatigueRule
) -> DataFrame:
    """Add ``critical_count`` as a running sum: +1 when a critical admission enters the window, -1 when it leaves.

    A sliding window frame would re-aggregate the whole frame for every row, and couldn't be split into range buckets.
    """
    events_expr = f"stack(2, admission_date, false, admission_date + {interval_literal(rule.window)}, true) AS (moment, leaves)"
    events = admissions.selectExpr("*", events_expr).where("critical OR NOT leaves")
    with_counts = with_running_aggregates(
        events,
        buckets,
        {"critical_count": RunningSum("if(critical, if(leaves, -1, 1), 0)")},
    )
    return with_counts.where("NOT leaves").withColumn(
        "critical_count", F.expr("critical_count + if(critical, 1, 0)")
    )
