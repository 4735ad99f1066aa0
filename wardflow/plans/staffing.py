"""Read-only jobs that match patients with doctors and beds, or preview the effects of requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import fatigue
from wardflow.changes import placement, screening, triggers
from wardflow.model.policy import DEFAULT_POLICY, FatigueRule, Policy
from wardflow.sources.catalog import open_database


def eligible_resources(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the available doctors and beds eligible for each emergency level."""
    return placement.eligible_resources(open_database(spark, source), policy)


def triage_capacity_gap(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the shortfall of available doctors and beds against waiting patients, per emergency level."""
    return placement.triage_capacity_gap(open_database(spark, source), policy)


def auto_assign(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Propose an eligible, available doctor and bed for each waiting patient, most urgent first."""
    return placement.auto_assign(open_database(spark, source), policy)


def validate_admissions(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate each admission request independently against the stored tables."""
    return screening.validate_admissions(open_database(spark, source), policy).select(
        "seq", "accepted", "reason"
    )


def resolve_bed_claims(spark: SparkSession, source: str) -> DataFrame:
    """Resolve competing admission requests for beds so that no bed is double-booked."""
    db = open_database(spark, source)
    return screening.resolve_bed_claims(
        db, db.deliveries("admit").select("seq", "bed_id").dropna().distinct()
    )


def admission_conflict_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group admission requests that conflict directly or transitively, so they can be processed together."""
    requests_df = open_database(spark, source).deliveries("admit")
    return screening.find_conflict_groups(
        requests_df.select("seq", "patient_id", "bed_id", "admission_id").distinct()
    )


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign the next available IDs to requested admissions, beds and inventory rows."""
    return screening.assign_ids(open_database(spark, source))


def occupy_on_admission(spark: SparkSession, source: str) -> DataFrame:
    """Preview bed and doctor statuses after inserting every complete admission request without validation."""
    db = open_database(spark, source)
    return triggers.get_status_changes(
        db, triggers.occupy_on_admission(db, db.deliveries("admit").dropna())
    )


def release_on_discharge(spark: SparkSession, source: str) -> DataFrame:
    """Preview bed and doctor statuses after applying every discharge request without validation."""
    db = open_database(spark, source)
    return triggers.get_status_changes(
        db, triggers.release_on_discharge(db, db.deliveries("discharge"))
    )


def critical_load(
    spark: SparkSession, source: str, window_hours: float = 12
) -> DataFrame:
    """For each critical admission, count the doctor's critical admissions in the trailing window."""
    return fatigue.compute_critical_load(
        open_database(spark, source), FatigueRule(window=timedelta(hours=window_hours))
    )


def flag_fatigue(
    spark: SparkSession,
    source: str,
    limit: int = 5,
    window_hours: float = 12,
    rest_hours: float = 8,
) -> DataFrame:
    """Return doctor statuses after flagging as fatigued those with ``limit`` critical admissions in one window."""
    rule = FatigueRule(
        limit, timedelta(hours=window_hours), timedelta(hours=rest_hours)
    )
    flagged_df = fatigue.flag_fatigue(open_database(spark, source), rule)
    return flagged_df.select(
        "doctor_id", "trigger_count", "availability_status", "fatigued_until"
    )


def fatigue_breaches(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find past admissions assigned to a doctor during a required rest period."""
    return fatigue.fatigue_breaches(open_database(spark, source), policy.fatigue)
