"""Parse rows from SQL backups. The files are read as text; no statements are executed.

A line is parsed only if the whole line is a *complete INSERT statement*, such as
``INSERT INTO `table` VALUES (1,'a',NULL),(2,'b',3);``. Comments, DDL, trigger bodies and truncated
lines produce no data rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import switch_expr
from wardflow.functions.validation import strict_cast_expr
from wardflow.model.schema import Table

# Columns that locate a tuple in the backup files.
POSITION_COLUMNS = ("file_name", "line_no", "tuple_no")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_STRING_PATTERN = r"'(?:[^'\\]++|\\.|'')*+'"
_VALUE_PATTERN = rf"(?s:NULL|-?[0-9]++|{_STRING_PATTERN})"
_TUPLE_PATTERN = rf"\({_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+\)"
_TUPLE_LIST_PATTERN = rf"{_TUPLE_PATTERN}(?:,{_TUPLE_PATTERN})*+;\z"
_INSERT_PREFIX = "INSERT INTO `"
_TABLE_PATTERN = rf"\A{_INSERT_PREFIX}([^`]++)` "
_COLUMN_LIST_PATTERN = r"\((`[^`]++`(?:,`[^`]++`)*+)\) "
_PLAIN_INSERT_PATTERN = f"{_TABLE_PATTERN}VALUES "
_INSERT_WITH_COLUMNS_PATTERN = f"{_TABLE_PATTERN}{_COLUMN_LIST_PATTERN}VALUES "

# Escape sequences for control characters. Any other backslash-escaped character decodes to itself.
_ESCAPES = {r"\n": "\n", r"\r": "\r", r"\t": "\t"}


def parse_dump_tuples(lines_df: DataFrame) -> DataFrame:
    """Return one row per tuple, replacing ``line`` with ``table_name``, ``tuple_no`` and the decoded ``cells``."""
    return _parse_tuples(lines_df, _PLAIN_INSERT_PATTERN, tuple_group=2)


def extract_raw_tuples(lines_df: DataFrame) -> DataFrame:
    """Return ``table_name`` and the raw ``tuple_text``, including parentheses, for each tuple in a complete INSERT."""
    line = F.col("line")
    inserts_df = _with_table_name(
        lines_df.where(
            line.startswith(_INSERT_PREFIX)
            & line.rlike(_PLAIN_INSERT_PATTERN + _TUPLE_LIST_PATTERN)
        )
    )
    tuples = F.regexp_extract_all(
        F.regexp_replace(line, _PLAIN_INSERT_PATTERN, ""), F.lit(_TUPLE_PATTERN), 0
    )
    return inserts_df.select("table_name", F.explode(tuples).alias("tuple_text"))


def parse_tuples_with_column_names(lines_df: DataFrame) -> DataFrame:
    """Like ``parse_dump_tuples``, but for INSERTs with a column list, which is returned as ``names``."""
    column_list = F.regexp_extract("line", _INSERT_WITH_COLUMNS_PATTERN, 2)
    with_names_df = lines_df.withColumn(
        "names", F.regexp_extract_all(column_list, F.lit("`([^`]++)`"), 1)
    )
    return _parse_tuples(with_names_df, _INSERT_WITH_COLUMNS_PATTERN, tuple_group=3)


def parse_tuples_and_truncated_lines(lines_df: DataFrame) -> DataFrame:
    """Like ``parse_dump_tuples``, but also return a row with null ``cells`` for each truncated or malformed INSERT.

    Only those rows keep their ``line``. Both kinds of row are produced in a single pass over the text.
    """
    line = F.col("line")
    inserts_df = _with_table_name(
        lines_df.where(
            line.startswith(_INSERT_PREFIX) & line.rlike(_PLAIN_INSERT_PATTERN)
        )
    )
    tuples = F.when(
        line.rlike(_PLAIN_INSERT_PATTERN + _TUPLE_LIST_PATTERN),
        _decode_tuples(_PLAIN_INSERT_PATTERN, tuple_group=2),
    )
    return _explode_tuples(inserts_df, tuples).withColumn(
        "line", F.when(F.col("cells").isNull(), line)
    )


def build_cell_count_check(layout: Mapping[str, Table]) -> str:
    """Build an SQL predicate that checks for one cell per table column. It is null for tables outside the layout."""
    return f"size(cells) = {switch_expr('table_name', {name: str(len(table.fields)) for name, table in layout.items()})}"


def cast_tuples(tuples_df: DataFrame, layout: Mapping[str, Table]) -> DataFrame:
    """Filter tuples to the layout's tables and add typed columns for the union of their schemas.

    A column is null if it isn't in the tuple's table, or if the cell is NULL or can't be cast.
    Keeping all tables in one DataFrame lets a single pass over the backups validate and load them all.
    """
    positions_by_field: dict[tuple[str, str], dict[str, str]] = {}
    for name, table in layout.items():
        for position, field in enumerate(table.fields):
            positions_by_field.setdefault((field.name, field.type), {})[name] = str(
                position
            )
    filtered_df = tuples_df.where(F.col("table_name").isin(*layout))
    raw_values_df = filtered_df.selectExpr(
        "*",
        *(
            f"get(cells, {switch_expr('table_name', position_by_table)}) AS {name}"
            for (name, _), position_by_table in positions_by_field.items()
        ),
    )
    return raw_values_df.selectExpr(
        *tuples_df.columns,
        *(
            f"{strict_cast_expr(name, data_type)} AS {name}"
            for name, data_type in positions_by_field
        ),
    )


def _with_table_name(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "table_name", F.regexp_extract("line", _TABLE_PATTERN, 1)
    )


def _parse_tuples(
    lines_df: DataFrame, prefix_pattern: str, tuple_group: int
) -> DataFrame:
    line = F.col("line")
    inserts_df = _with_table_name(
        lines_df.where(
            line.startswith(_INSERT_PREFIX)
            & line.rlike(prefix_pattern + _TUPLE_LIST_PATTERN)
        )
    )
    return _explode_tuples(
        inserts_df, _decode_tuples(prefix_pattern, tuple_group)
    ).drop("line")


def _decode_tuples(prefix_pattern: str, tuple_group: int) -> Column:
    raw_tuples = F.regexp_extract_all(
        "line", F.lit(rf"(?:{prefix_pattern}|\G,)({_TUPLE_PATTERN})"), tuple_group
    )
    return F.transform(
        raw_tuples,
        lambda text: F.transform(
            F.regexp_extract_all(text, F.lit(_VALUE_PATTERN), 0), _decode_value
        ),
    )


def _explode_tuples(lines_df: DataFrame, tuples: Column) -> DataFrame:
    exploded_df = lines_df.select(
        "*", F.posexplode_outer(tuples).alias("tuple_no", "cells")
    )
    return exploded_df.withColumn("tuple_no", F.col("tuple_no") + 1)


def _decode_value(value: Column) -> Column:
    unquoted = value.substr(F.lit(2), F.length(value) - 2)
    # Split on escaped backslashes first so they aren't read as the start of another escape sequence.
    unescaped = F.array_join(
        F.transform(F.split(unquoted, r"\\\\"), _unescape_sql_string), "\\"
    )
    return (
        F.when(~value.startswith("'"), F.when(value != "NULL", value))
        .when(value.contains("\\"), unescaped)
        .otherwise(F.replace(unquoted, F.lit("''"), F.lit("'")))
    )


def _unescape_sql_string(text: Column) -> Column:
    for escape, character in _ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(character))
    return F.regexp_replace(text, r"(?s)['\\](.)", "$1")
