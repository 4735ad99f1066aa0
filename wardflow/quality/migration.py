"""Migration of rows and tables with missing columns to the current schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.sql import (
    timestamp_ntz_literal,
    quoted,
    switch_expr,
    with_expressions,
)
from wardflow.model.database import Database
from wardflow.model.schema import (
    CURRENT_BACKUP_LAYOUT,
    DOCTOR_USER_MAP,
    RUN_TIME,
    STORED_TABLES,
    Field,
)
from wardflow.sources.dumps import POSITION_COLUMNS, parse_tuples_with_column_names
from wardflow.sources.files import empty_table


def conform_to_schema(
    df: DataFrame, fields: Iterable[Field], as_of: datetime | None = None
) -> DataFrame:
    """Cast existing columns to their declared types and add missing columns with their defaults.

    Nulls in existing columns are preserved. Timezone-naive values are interpreted as UTC when the target
    type requires a time zone. This operation is idempotent.
    """
    source_types, column_exprs = dict(df.dtypes), {}
    for field in fields:
        value_expr = (
            field.name if field.name in source_types else _get_default_sql(field, as_of)
        )
        if field.type == "timestamp" and source_types.get(field.name) != "timestamp":
            value_expr = f"concat(string({value_expr}), 'Z')"
        column_exprs[field.name] = f"CAST({value_expr} AS {field.type})"
    return with_expressions(df, **column_exprs)


def upgrade_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime | None = None
) -> Database:
    """Migrate tables from any earlier schema to the current one. Missing tables are created empty."""
    upgraded_tables = {
        table.name: (
            conform_to_schema(tables[table.name], table.fields, as_of).select(
                *table.columns
            )
            if table.name in tables
            else empty_table(spark, table)
        )
        for table in (*STORED_TABLES, DOCTOR_USER_MAP)
    }
    return Database.of(**upgraded_tables)


def resolve_defaults(lines: DataFrame, as_of: datetime) -> DataFrame:
    """For inserts with an explicit column list, return the effective value of each column that has a default."""
    defaults_by_table = {}
    for name, table in CURRENT_BACKUP_LAYOUT.items():
        column_defaults = {
            field.name: _get_default_sql(field, as_of)
            for field in table.fields
            if field.default
        }
        default_structs = [
            f"struct('{column}' AS column_name, {value} AS fallback)"
            for column, value in column_defaults.items()
        ]
        if default_structs:
            defaults_by_table[name] = f"array({', '.join(default_structs)})"
    tuples = parse_tuples_with_column_names(lines).where("size(cells) = size(names)")
    position_expr = "int(array_position(names, column_name))"
    return tuples.selectExpr(
        "*", f"inline({switch_expr('table_name', defaults_by_table)})"
    ).selectExpr(
        *POSITION_COLUMNS,
        "table_name",
        "column_name",
        f"if({position_expr} = 0, fallback, cells[{position_expr} - 1]) AS value",
        f"{position_expr} = 0 AS defaulted",
    )


def _get_default_sql(field: Field, as_of: datetime | None) -> str:
    """Return a SQL expression that yields the column's default value as a string."""
    if field.default != RUN_TIME:
        return "NULL" if field.default is None else quoted(field.default)
    if as_of is None:
        raise ValueError(
            f"column {field.name} defaults to the time of the run, so as_of is needed"
        )
    return f"string({timestamp_ntz_literal(as_of)})"
