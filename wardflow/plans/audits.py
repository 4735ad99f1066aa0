"""Jobs that run data quality checks on the stored tables and the site backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.quality import backups, stored
from wardflow.sources.catalog import open_database
from wardflow.sources.dumps import parse_dump_tuples
from wardflow.sources.landing import get_feed_lines


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """Find stored rows whose foreign keys reference a missing row."""
    return stored.check_references(open_database(spark, source))


def check_stored_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return stored.check_stored_rows(open_database(spark, source))


def audit_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Find active admissions that are double-booked or have a mismatched doctor specialization or bed type."""
    return stored.audit_assignments(open_database(spark, source))


def status_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find beds and doctors whose stored status is inconsistent with the active admissions."""
    return stored.status_drift(open_database(spark, source))


def check_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate primary keys in the backups."""
    return backups.check_keys(
        parse_dump_tuples(get_feed_lines(open_database(spark, source), *backups.FEEDS))
    )


def check_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find values in the current backups that violate a type, NOT NULL, enum, length or CHECK constraint."""
    return backups.check_rows(
        parse_dump_tuples(get_feed_lines(open_database(spark, source), "dump_new"))
    )


def dump_changes(spark: SparkSession, source: str) -> DataFrame:
    """Diff each site's old and new backups, ignoring schema changes."""
    return backups.dump_changes(
        get_feed_lines(open_database(spark, source), *backups.FEEDS)
    )


def dump_stock_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return low-stock alerts for items that fell to or below their threshold between a site's two backups."""
    return backups.detect_backup_stock_alerts(
        get_feed_lines(open_database(spark, source), *backups.FEEDS)
    )
