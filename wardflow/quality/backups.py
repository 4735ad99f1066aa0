"""Validation and comparison of backup tuples before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import crosses_low_stock_threshold, low_stock_message
from wardflow.functions.sql import first_match_expr, quoted, switch_expr
from wardflow.functions.validation import strict_cast_expr, build_validation_rules
from wardflow.model.schema import (
    BACKUP_LAYOUTS,
    CURRENT_BACKUP_LAYOUT,
    OLD_BACKUP_LAYOUT,
    Table,
)
from wardflow.operators.keyed import first_row_per_key, aggregate_by_key
from wardflow.sources.dumps import (
    POSITION_COLUMNS,
    parse_dump_tuples,
    build_cell_count_check,
    cast_tuples,
)
from wardflow.sources.folders import checkpoint_to_shared_storage

FEEDS = tuple(BACKUP_LAYOUTS)
TYPED_KEY = strict_cast_expr("cells[0]", "bigint")

# Convert the cells of an old-schema tuple to the current schema's format.
_UPGRADED_CELLS_SQL = """
    CASE table_name
        WHEN 'admission' THEN transform(cells, (cell, i) -> if(i = 1, concat(cell, ' 00:00:00'), cell))
        WHEN 'doctor' THEN array_append(cells, string(NULL))
        ELSE cells END
"""


def check_keys(tuples: DataFrame) -> DataFrame:
    """Return every occurrence of a null or duplicate key within a file and table. Keys are compared as strings."""
    keys = checkpoint_to_shared_storage(
        tuples.selectExpr(*POSITION_COLUMNS, "table_name", "cells[0] AS row_key")
    )
    key_columns = ["file_name", "table_name", "row_key"]
    duplicate_keys = aggregate_by_key(keys, key_columns, copies=F.count("*")).where(
        "copies > 1"
    )
    rule_expr = first_match_expr(
        [("null_key", "row_key IS NULL"), ("duplicate_key", "copies IS NOT NULL")]
    )
    checked_keys = keys.join(duplicate_keys, key_columns, "left").selectExpr(
        *keys.columns, f"{rule_expr} AS rule", "copies"
    )
    return checked_keys.where("rule IS NOT NULL")


def with_violations(tuples: DataFrame, layout: Mapping[str, Table]) -> DataFrame:
    """Cast tuples and add ``violations``: each column's first failed rule, or only ``arity`` for a wrong cell count."""
    column_checks = switch_expr(
        "table_name",
        {name: _build_column_violations_sql(table) for name, table in layout.items()},
    )
    arity_violation = "array(struct('*' AS column_name, 'arity' AS rule))"
    violations_expr = f"if({build_cell_count_check(layout)}, filter({column_checks}, v -> v.rule IS NOT NULL), {arity_violation})"
    return cast_tuples(tuples, layout).withColumn("violations", F.expr(violations_expr))


def check_rows(
    tuples: DataFrame, layout: Mapping[str, Table] = CURRENT_BACKUP_LAYOUT
) -> DataFrame:
    """Return one row per tuple and column that violates a NOT NULL, type, enum, length or check constraint."""
    violations = with_violations(tuples, layout).select(
        *POSITION_COLUMNS, "table_name", F.inline_outer("violations")
    )
    return violations.where("rule IS NOT NULL")


def dump_changes(lines: DataFrame) -> DataFrame:
    """Return inserts, deletes and updates between each site's two backups, ignoring schema migration changes."""
    paired_sites = aggregate_by_key(
        lines, "site", paired=F.min("feed") != F.max("feed")
    ).where("paired")
    has_valid_arity = switch_expr(
        "feed",
        {
            feed: build_cell_count_check(layout)
            for feed, layout in BACKUP_LAYOUTS.items()
        },
    )
    tuples = (
        parse_dump_tuples(lines)
        .where(F.col("table_name").isin(*OLD_BACKUP_LAYOUT))
        .where(has_valid_arity)
    )
    rows = tuples.withColumn("row_key", F.expr(TYPED_KEY)).where("row_key IS NOT NULL")
    row_versions = _pair_old_and_new_values(
        rows, ["site", "table_name", "row_key"], _UPGRADED_CELLS_SQL, "cells"
    )

    columns_by_table = {
        name: f"array({', '.join(map(quoted, CURRENT_BACKUP_LAYOUT[name].columns))})"
        for name in OLD_BACKUP_LAYOUT
    }
    changed_columns_expr = f"filter({switch_expr('table_name', columns_by_table)}, (name, i) -> NOT old[i] <=> new[i])"
    change_type_expr = first_match_expr(
        [("inserted", "old IS NULL"), ("deleted", "new IS NULL"), ("updated", "true")]
    )
    changed_rows = row_versions.where("NOT old <=> new").join(
        paired_sites, "site", "left_semi"
    )
    return changed_rows.selectExpr(
        "site",
        "table_name",
        "row_key",
        f"{change_type_expr} AS change",
        f"if(old IS NULL OR new IS NULL, array(), {changed_columns_expr}) AS changed_columns",
    )


def detect_backup_stock_alerts(lines: DataFrame) -> DataFrame:
    """Return inventory rows that fell to or below their low-stock threshold between a site's two backups.

    Both quantities are compared with the new threshold, so a threshold change alone never triggers an alert.
    """
    inventory = _get_well_typed_rows(lines, "inventory")
    row_versions = _pair_old_and_new_values(
        inventory,
        ["site", "inventory_id"],
        "quantity",
        "struct(quantity, threshold_level, resource_id)",
    )
    threshold_crossings = row_versions.selectExpr(
        "site", "inventory_id", "old AS old_quantity", "new.*"
    ).where(crosses_low_stock_threshold("old_quantity", "quantity"))
    resources = _get_well_typed_rows(lines.where("feed = 'dump_new'"), "resource")
    resource_lookup = first_row_per_key(
        resources, ["site", "resource_id"], POSITION_COLUMNS
    )
    return threshold_crossings.join(
        resource_lookup, ["site", "resource_id"], "left"
    ).select(
        *threshold_crossings.drop("resource_id").columns,
        low_stock_message("quantity").alias("message"),
    )


def _build_column_violations_sql(table: Table) -> str:
    column_checks = []
    for position, field in enumerate(table.fields):
        cell = f"get(cells, {position})"
        rules = [("not_null", f"{cell} IS NULL")] if field.required else []
        if field.type != "string":
            rules.append(("type", f"{cell} IS NOT NULL AND {field.name} IS NULL"))
        column_checks.append(
            f"struct('{field.name}' AS column_name, {first_match_expr(rules + build_validation_rules(field))} AS rule)"
        )
    return f"array({', '.join(column_checks)})"


def _get_well_typed_rows(lines: DataFrame, table_name: str) -> DataFrame:
    """Return a table's rows that have a non-null value of the declared type in every column."""
    layout = {table_name: CURRENT_BACKUP_LAYOUT[table_name]}
    typed_rows = cast_tuples(parse_dump_tuples(lines), layout).where(
        build_cell_count_check(layout)
    )
    return typed_rows.select(
        "site", "feed", *POSITION_COLUMNS, *layout[table_name].columns
    ).dropna()


def _pair_old_and_new_values(
    df: DataFrame, key_columns: list[str], old_expr: str, new_expr: str
) -> DataFrame:
    """Evaluate ``old_expr`` and ``new_expr`` on each key's first row in the old and new backup, respectively."""
    position_expr = f"struct({', '.join(POSITION_COLUMNS)})"
    return df.groupBy(*key_columns).agg(
        F.expr(
            f"min_by({old_expr}, {position_expr}) FILTER (WHERE feed = 'dump_old')"
        ).alias("old"),
        F.expr(
            f"min_by({new_expr}, {position_expr}) FILTER (WHERE feed = 'dump_new')"
        ).alias("new"),
    )
