"""Helpers that build SQL expression strings for declarative rules."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Matches a string literal, or an identifier that isn't preceded by a dot (a field access).
_SQL_TOKEN_PATTERN = re.compile(r"'(?:[^'\\]|\\.)*'|(?<![\w.])[A-Za-z_]\w*")


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or overwrite columns using SQL expressions, each evaluated against the original input columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def extract_identifiers(*expressions: str) -> set[str]:
    """Return the column names, function names and keywords used in the expressions."""
    return {
        token
        for expression in expressions
        for token in _SQL_TOKEN_PATTERN.findall(expression)
        if not token.startswith("'")
    }


def substitute_columns(expression: str, replacements: Mapping[str, str]) -> str:
    """Replace column names in the expression with the SQL given in ``replacements``."""
    return _SQL_TOKEN_PATTERN.sub(
        lambda match: replacements.get(match[0], match[0]), expression
    )


def let_expr(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in let bindings that are each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        # Aggregating an empty array passes the initial value to the finish lambda. Unlike transform, it doesn't copy the result.
        body = f"aggregate(array(), {value}, (kept, none) -> kept, {name} -> {body})"
    return body


def quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in_expr(expression: str, values: Iterable[str]) -> str:
    """Return SQL that checks whether the expression exactly matches one of the values. Never null."""
    in_list = ", ".join(map(quoted, values))
    return f"coalesce({expression} IN ({in_list}), false)" if in_list else "false"


def first_match_expr(conditions: Iterable[tuple[str, str]]) -> str:
    """Return SQL for the label of the first matching ``(label, condition)`` pair, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for label, condition in conditions
    )
    return f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS string)"


def switch_expr(operand: str, branches: Mapping[str, str]) -> str:
    """Return a CASE expression that selects the branch for the operand's value, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN {quoted(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {operand} {when_clauses} END"


def interval_literal(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def descending_time_key(timestamp_expr: str) -> str:
    """Return SQL for a sort key whose ascending order is the timestamp's descending order."""
    return f"TIMESTAMP_NTZ '1970-01-01' - {timestamp_expr}"


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Return a timestamp literal independent of the session time zone. Timezone-aware values are converted to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
