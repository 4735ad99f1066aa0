"""Restore site tables and build composite keys that keep sites isolated in the standard operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import with_expressions
from wardflow.model.database import Database
from wardflow.model.schema import BACKUP_LAYOUTS, CURRENT_BACKUP_LAYOUT
from wardflow.operators.keyed import distinct_keys, aggregate_by_key, union_by_name
from wardflow.operators.running import RunningSum, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets
from wardflow.quality.backups import TYPED_KEY
from wardflow.quality.restore import validate_backup_rows
from wardflow.sources.dumps import POSITION_COLUMNS
from wardflow.sources.folders import ScratchDir, materialize

SITE_TABLES = tuple(table.name for table in CURRENT_BACKUP_LAYOUT.values())


def restore_sites(lines_df: DataFrame) -> tuple[Database, DataFrame]:
    """Restore each site's latest backup. Return the tables, with a trailing ``site`` column, and the rejected rows.

    A site without a current backup is restored from its legacy backup, upgraded to the current schema. Valid
    rows are deduplicated by site, table and key, keeping the first. Foreign keys aren't validated.
    """
    current_df = lines_df.where("feed = 'dump_new'")
    legacy_df = lines_df.where("feed = 'dump_old'").join(
        distinct_keys(current_df, "site"), "site", "left_anti"
    )
    feeds = [
        (current_df, BACKUP_LAYOUTS["dump_new"]),
        (legacy_df, BACKUP_LAYOUTS["dump_old"]),
    ]
    normalized_columns = {
        "admission_date": F.col("admission_date").cast("timestamp_ntz"),
        "row_key": F.expr(TYPED_KEY),
        "cells": F.expr("if(size(violations) > 0, cells, NULL)"),
    }
    dedup_keys = ["site", "table_name", "row_key"]
    position_expr = f"struct({', '.join(POSITION_COLUMNS)})"
    with ScratchDir(lines_df.sparkSession) as scratch:
        validated_df = scratch.save(
            union_by_name(
                validate_backup_rows(feed_df, layout).withColumns(normalized_columns)
                for feed_df, layout in feeds
            )
        )
        key_stats_df = aggregate_by_key(
            validated_df.where("reason IS NULL"),
            dedup_keys,
            first=F.min(F.expr(position_expr)),
            copies=F.count("*"),
        )
        reason_expr = (
            f"coalesce(reason, if({position_expr} > first, 'duplicate', NULL))"
        )
        flagged_df = with_expressions(
            validated_df.join(key_stats_df.where("copies > 1"), dedup_keys, "left"),
            reason=reason_expr,
        )
        flagged_df = materialize(
            flagged_df.drop("first", "copies").sortWithinPartitions("table_name")
        )

    tables = {
        table.name: flagged_df.where(
            f"table_name = '{name}' AND reason IS NULL"
        ).select(*table.columns, "site")
        for name, table in CURRENT_BACKUP_LAYOUT.items()
    }
    rejected_df = flagged_df.where("reason IS NOT NULL")
    return Database.of(**tables), rejected_df.select(
        *dedup_keys, *POSITION_COLUMNS, "reason", "violations", "cells", "line"
    )


def with_site_keys(df: DataFrame) -> DataFrame:
    """Move ``site`` into each ID column as ``struct(site, id)``, so joins and aggregations on IDs are site-scoped."""
    id_columns = [name for name in df.columns if name.endswith("_id")]
    composite_keys = {
        name: F.when(F.col(name).isNotNull(), F.struct("site", F.col(name).alias("id")))
        for name in id_columns
    }
    return df.withColumns(composite_keys).drop("site")


def with_plain_keys(df: DataFrame) -> DataFrame:
    """Split composite keys into plain IDs and a ``site`` column, reversing ``with_site_keys``."""
    id_columns = [name for name in df.columns if name.endswith("_id")]
    return df.withColumns(
        {
            "site": F.col(id_columns[0])["site"],
            **{name: F.col(name)["id"] for name in id_columns},
        }
    )


def key_tables_by_site(sites: Database) -> Database:
    return Database(lambda name: with_site_keys(sites[name]))


def with_new_site_keys(
    df: DataFrame,
    id_column: str,
    existing_df: DataFrame,
    site: Column,
    condition: str = "true",
) -> DataFrame:
    """Assign each site's next sequential keys, in ``seq`` order, to rows matching ``condition``. Others get null."""
    max_ids_df = aggregate_by_key(
        existing_df.select(f"{existing_df.columns[0]}.*"), "site", _last=F.max("id")
    )
    df = df.withColumn("site", site)
    numbered_df = with_running_aggregates(
        df,
        RangeBuckets.plan(df, ["site"], ["seq"]),
        {id_column: RunningSum(f"if({condition}, 1, 0)")},
    )
    new_key = F.expr(
        f"if({condition}, struct(site, coalesce(_last, 0) + {id_column} + 1 AS id), NULL)"
    )
    return (
        numbered_df.join(max_ids_df, "site", "left")
        .withColumn(id_column, new_key)
        .drop("site", "_last")
    )
