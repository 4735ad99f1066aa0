"""Load backups into typed tables. IDs are scoped to a site, so multi-site loads keep each row's site and source position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.sql import (
    first_match_expr,
    quoted,
    switch_expr,
    with_expressions,
)
from wardflow.functions.text import normalize_enum_expr
from wardflow.model.database import Database
from wardflow.model.schema import (
    CURRENT_BACKUP_LAYOUT,
    FULL_BACKUP_LAYOUT,
    NOTIFICATION,
    OLD_BACKUP_LAYOUT,
    STAFF_ACCOUNT,
    Table,
)
from wardflow.operators.keyed import aggregate_by_key, union_by_name
from wardflow.quality.backups import TYPED_KEY, with_violations
from wardflow.quality.migration import conform_to_schema, upgrade_tables
from wardflow.sources.dumps import (
    POSITION_COLUMNS,
    build_cell_count_check,
    parse_tuples_and_truncated_lines,
    cast_tuples,
)
from wardflow.sources.files import empty_table
from wardflow.sources.folders import ScratchDir, materialize
from wardflow.sources.landing import overwrite_by_source_file
from wardflow.sources.snapshots import DraftSnapshot

QUARANTINE_TABLE = "quarantined_row"

_ROW_COUNT_CATEGORIES = ("read", "invalid", "duplicate", "loaded")
_ORIGIN_COLUMNS = ["site", *POSITION_COLUMNS]
_TRUNCATED_LINE_RULE = "cut_off", "cells IS NULL"


def restore_backups(lines: DataFrame, draft: DraftSnapshot) -> DataFrame:
    """Load current-schema backups into a draft and return reconciliation row counts per file and table.

    Invalid rows, duplicates of an earlier key in the same file and table, and truncated lines are
    quarantined. Foreign keys are not validated. Enum values are normalized to their declared spelling.
    """
    key_columns = ["file_name", "table_name", "row_key"]
    with ScratchDir(draft.spark) as scratch:
        rows = scratch.save(
            validate_backup_rows(lines, CURRENT_BACKUP_LAYOUT).withColumn(
                "row_key", F.expr(TYPED_KEY)
            )
        )
        valid_rows = rows.where("reason IS NULL")
        key_stats = aggregate_by_key(
            valid_rows,
            key_columns,
            first=F.min(F.struct("line_no", "tuple_no")),
            copies=F.count("*"),
        )
        reason_expr = (
            "coalesce(reason, if(struct(line_no, tuple_no) > first, 'duplicate', NULL))"
        )
        checked_rows = with_expressions(
            rows.join(key_stats.where("copies > 1"), key_columns, "left"),
            reason=reason_expr,
        )
        _load_or_quarantine(
            draft, lines, checked_rows, CURRENT_BACKUP_LAYOUT, details=["violations"]
        )
        read_counts = materialize(
            rows.where("tuple_no IS NOT NULL")
            .groupBy("file_name", "table_name")
            .count()
        )

    quarantined_rows = draft.read(QUARANTINE_TABLE).where("reason <> 'cut_off'")
    category_dfs = [
        read_counts.withColumn("fate", F.lit("read")),
        quarantined_rows.selectExpr("file_name", "table_name", "reason AS fate"),
        *(
            draft.read(table.name).selectExpr(
                "file_name", f"'{name}' AS table_name", "'loaded' AS fate"
            )
            for name, table in CURRENT_BACKUP_LAYOUT.items()
        ),
    ]
    count_exprs = [
        F.expr(
            f"sum(if(fate = '{category}', coalesce(count, 1), 0)) AS rows_{category}"
        )
        for category in _ROW_COUNT_CATEGORIES
    ]
    return (
        union_by_name(category_dfs)
        .groupBy("file_name", "table_name")
        .agg(*count_exprs)
        .where("rows_read > 0")
    )


def upgrade_backups(lines: DataFrame, draft: DraftSnapshot) -> None:
    """Load old backups into a draft using the current schema. Missing tables are created empty.

    Values are not validated; those that fail to cast become null. Only tuples with the wrong cell count
    and truncated lines are quarantined.
    """
    layout = {name: CURRENT_BACKUP_LAYOUT[name] for name in OLD_BACKUP_LAYOUT}
    old_rows = cast_tuples(parse_tuples_and_truncated_lines(lines), OLD_BACKUP_LAYOUT)
    checked_rows = with_expressions(
        old_rows,
        reason=first_match_expr(
            [
                _TRUNCATED_LINE_RULE,
                ("invalid", f"NOT {build_cell_count_check(OLD_BACKUP_LAYOUT)}"),
            ]
        ),
    )
    _load_or_quarantine(
        draft,
        lines,
        conform_to_schema(
            checked_rows, (field for table in layout.values() for field in table.fields)
        ),
        layout,
    )
    missing_tables = (
        table for table in (NOTIFICATION, STAFF_ACCOUNT) if table.name not in draft
    )
    draft.replace_all(
        {table.name: empty_table(draft.spark, table) for table in missing_tables}
    )


def read_backup(
    spark: SparkSession, path: str, layout: Mapping[str, Table] = FULL_BACKUP_LAYOUT
) -> Database:
    """Read one installation's backup as a current-schema ``Database`` that any job can use.

    Nothing is quarantined: any truncated line or invalid row fails the entire read with ``ValueError``.
    """
    lines = spark.read.text(path).toDF("line")
    rows = materialize(
        validate_backup_rows(lines, layout).drop("line", "cells", "password_hash")
    )
    truncated_lines = rows.where("reason = 'cut_off'").selectExpr(
        "table_name", "reason AS rule"
    )
    if violation := union_by_name(
        [rows.selectExpr("table_name", "inline(violations)"), truncated_lines]
    ).first():
        raise ValueError(f"the backup at {path} is damaged: {violation.asDict()}")
    tables = {
        table.name: rows.where(F.col("table_name") == name)
        for name, table in layout.items()
    }
    return upgrade_tables(spark, tables)


def validate_backup_rows(lines: DataFrame, layout: Mapping[str, Table]) -> DataFrame:
    """Return typed tuples and truncated lines for the layout's tables, with ``reason`` set on rejected rows."""
    return with_expressions(
        _normalize_enum_values(
            with_violations(parse_tuples_and_truncated_lines(lines), layout), layout
        ),
        violations="if(cells IS NULL, NULL, violations)",
        reason=first_match_expr(
            [_TRUNCATED_LINE_RULE, ("invalid", "size(violations) > 0")]
        ),
    )


def _load_or_quarantine(
    draft: DraftSnapshot,
    lines: DataFrame,
    checked_rows: DataFrame,
    layout: Mapping[str, Table],
    details: Iterable[str] = (),
) -> None:
    """Write rows with a null ``reason`` to their target tables and the rest to the quarantine table."""
    target_table_expr = switch_expr(
        "table_name", {name: quoted(table.name) for name, table in layout.items()}
    )
    routed_rows = checked_rows.withColumns(
        {
            "destination": F.expr(
                f"if(reason IS NULL, {target_table_expr}, '{QUARANTINE_TABLE}')"
            ),
            "cells": F.expr("if(reason IS NULL, NULL, cells)"),
        }
    )
    columns_by_table = {
        table.name: table.columns + _ORIGIN_COLUMNS for table in layout.values()
    }
    columns_by_table[QUARANTINE_TABLE] = [
        *_ORIGIN_COLUMNS,
        "table_name",
        "reason",
        *details,
        "cells",
        "line",
    ]
    output_columns = dict.fromkeys(
        column for columns in columns_by_table.values() for column in columns
    )
    overwrite_by_source_file(
        draft,
        lines,
        routed_rows.select("destination", *output_columns),
        columns_by_table,
    )


def _normalize_enum_values(df: DataFrame, layout: Mapping[str, Table]) -> DataFrame:
    """Normalize enum values in typed tuples to their declared spelling."""
    exprs_by_column: dict[str, dict[str, str]] = {}
    for name, table in layout.items():
        for field in (field for field in table.fields if field.values):
            exprs_by_column.setdefault(field.name, {})[name] = normalize_enum_expr(
                field.name, field.values
            )
    return df.withColumns(
        {
            column: F.expr(switch_expr("table_name", exprs_by_table))
            for column, exprs_by_table in exprs_by_column.items()
        }
    )
