"""Reports on stock levels, shortages and low-stock notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import percent
from wardflow.functions.sql import descending_time_key
from wardflow.model.database import Database

# Inclusive lower bounds of the "ok" and "warn" bands, as a percentage of the item's threshold.
OK_PERCENT = 80
WARN_PERCENT = 40


def inventory_status(db: Database) -> DataFrame:
    """Return all stock levels, with low-stock items first and then by ascending quantity."""
    return get_stock_levels(db).orderBy(F.desc("low_stock"), "quantity", "inventory_id")


def resource_shortage(db: Database) -> DataFrame:
    """Return the items strictly below their threshold, largest shortage first."""
    shortages_df = get_stock_levels(db).where("low_stock")
    return shortages_df.selectExpr(
        "inventory_id",
        "hospital_name",
        "location",
        "resource_name",
        "quantity",
        "threshold_level",
        "bigint(threshold_level) - quantity AS shortage_amount",
        "stock_percent AS stock_pct",
    ).orderBy(F.desc("shortage_amount"), "inventory_id")


def stock_bands(db: Database) -> DataFrame:
    """Classify each item as ok, warn or low by its stock percentage (capped at 100, or 0 without a threshold)."""
    capped_df = get_stock_levels(db).selectExpr(
        "inventory_id", "least(coalesce(stock_percent, 0), 100) AS pct"
    )
    band = (
        F.when(F.col("pct") >= OK_PERCENT, "ok")
        .when(F.col("pct") >= WARN_PERCENT, "warn")
        .otherwise("low")
    )
    return capped_df.withColumn("band", band)


def unread_notifications(db: Database) -> DataFrame:
    """Return unread notifications, newest first, with the total unread count for the UI badge."""
    unread_df = db.notification.where("NOT is_read")
    unread_count = unread_df.select(F.count("*")).scalar()
    return unread_df.withColumn("unread_count", unread_count).orderBy(
        F.desc("created_at"), "notification_id"
    )


def recent_notifications(db: Database, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` notifications, read or unread, with their 1-based list position."""
    latest_df = db.notification.orderBy(F.desc("created_at"), "notification_id").limit(
        limit
    )
    sort_struct = F.struct(
        F.isnull("created_at"),
        F.expr(descending_time_key("created_at")),
        F.struct(*latest_df.columns).alias("alert"),
    )
    collected_df = latest_df.select(
        F.sort_array(F.collect_list(sort_struct))["alert"].alias("alerts")
    )
    return collected_df.select(F.posexplode("alerts")).selectExpr(
        "col.*", "pos + 1 AS list_position"
    )


def get_stock_levels(db: Database) -> DataFrame:
    """Inner-join inventory to resources and hospitals, and compare each quantity with its threshold."""
    joined_df = db.inventory.join(db.medical_resource, "resource_id").join(
        db.hospital, "hospital_id"
    )
    return joined_df.select(
        "inventory_id",
        "resource_name",
        "quantity",
        "threshold_level",
        F.col("name").alias("hospital_name"),
        "location",
        F.expr("quantity < threshold_level").alias("low_stock"),
        percent("quantity", "threshold_level").alias("stock_percent"),
    )
