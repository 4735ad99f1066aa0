"""Expressions for comparing and searching free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.sql import quoted, switch_expr

CI_AI_COLLATION = "UNICODE_CI_AI"


def collate_ci_ai(column: str | Column) -> Column:
    """Apply a case- and accent-insensitive collation. Spaces remain significant."""
    return F.collate(column, CI_AI_COLLATION)


def normalize_enum_expr(expression: str, values: Sequence[str]) -> str:
    """Return SQL that maps text to its canonical enum value, ignoring case, or to null if none matches."""
    return switch_expr(
        f"lower({expression})", {value.lower(): quoted(value) for value in values}
    )


def enum_ordinal(column: str, values: Sequence[str]) -> Column:
    """Return the 1-based position of the column's value in ``values``, for sorting. Null and unknown values map to 0."""
    ordinals = {value: str(ordinal) for ordinal, value in enumerate(values, 1)}
    return F.expr(f"coalesce({switch_expr(column, ordinals)}, 0)")


def build_search_text(columns: Sequence[str]) -> Column:
    """Concatenate the non-null column values into a space-separated string for text search."""
    return F.concat_ws(" ", *(F.col(column).cast("string") for column in columns))


def format_backup_value(column: str, type_name: str) -> Column:
    """Format a value for a backup, unquoted: booleans as 1 or 0, timestamps truncated to seconds, nulls preserved."""
    value = F.col(column).cast("int") if type_name == "boolean" else F.col(column)
    return (
        F.substring_index(value.cast("string"), ".", 1)
        if type_name == "timestamp_ntz"
        else value.cast("string")
    )
