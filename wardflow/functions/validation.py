"""SQL expressions for column constraints and the doctor and bed assignment matrix."""

from __future__ import annotations

from wardflow.functions.sql import is_in_expr, quoted, switch_expr
from wardflow.model.policy import Policy
from wardflow.model.schema import Field, Table

# Required string format for each type. A cast alone would also accept "1.5", " 7" or "2025-1".
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "boolean": r"[01]",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def strict_cast_expr(expression: str, type_name: str) -> str:
    """Return SQL that casts a string expression to the given type, or yields null if the value is invalid."""
    if type_name == "string":
        return expression
    pattern = quoted(rf"\A{_TYPE_PATTERNS[type_name]}\z")
    return f"CASE WHEN {expression} RLIKE {pattern} THEN try_cast({expression} AS {type_name}) END"


def build_validation_rules(field: Field) -> list[tuple[str, str]]:
    """Return ``(rule name, violation condition)`` pairs for a typed column. Null values never violate a rule."""
    rules = []
    if field.values:
        allowed_values = ", ".join(quoted(value.lower()) for value in field.values)
        rules.append(("value_list", f"lower({field.name}) NOT IN ({allowed_values})"))
    if field.max_length:
        rules.append(("length", f"length({field.name}) > {field.max_length}"))
    if field.check:
        rules.append(("check", f"NOT ({field.check})"))
    return rules


def constraint_violation_expr(table: Table, *columns: str) -> str:
    """Return SQL that is true if any of ``columns`` (default: all) violates an enum, length or check constraint."""
    fields = [field for field in table.fields if not columns or field.name in columns]
    return " OR ".join(
        condition for field in fields for _, condition in build_validation_rules(field)
    )


def specialization_allowed_expr(level: str, specialization: str, policy: Policy) -> str:
    """Return SQL that checks whether the care level allows the specialization. Both match exactly; never null."""
    allowed = {
        care_level.name: is_in_expr(specialization, care_level.specializations)
        for care_level in policy.levels
    }
    return f"coalesce({switch_expr(level, allowed)}, false)"


def bed_type_allowed_expr(level: str, bed_type: str, policy: Policy) -> str:
    """Return SQL that checks whether the care level allows the bed type. Both match exactly; never null."""
    allowed = {
        care_level.name: is_in_expr(bed_type, care_level.bed_types)
        for care_level in policy.levels
    }
    return f"coalesce({switch_expr(level, allowed)}, false)"
