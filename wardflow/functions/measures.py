"""Shared metric and classification expressions that must be consistent across reports and jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.sql import quoted
from wardflow.functions.text import CI_AI_COLLATION
from wardflow.model.policy import CARE_LEVELS


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` rounded half up to one decimal place, or null if the denominator is 0.

    Decimal arithmetic keeps ties exact: in floating point, 23 of 80 would round to 28.7.
    """
    return F.expr(
        f"CAST(round(try_divide(CAST({numerator} AS decimal(19, 0)) * 100, {denominator}), 1) AS double)"
    )


def triage_rank(level: str = "emergency_level") -> Column:
    """Rank emergency levels from 1 (Critical) to 4 (Low), ignoring case and accents. Any other value ranks 5.

    Exact matches are checked first, so only nonstandard spellings incur the cost of a collated comparison.
    """
    when_clauses = [
        f"WHEN {operand} = {quoted(care_level.name)} THEN {rank}"
        for operand in (level, f"{level} COLLATE {CI_AI_COLLATION}")
        for rank, care_level in enumerate(CARE_LEVELS, 1)
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE {len(CARE_LEVELS) + 1} END")


def is_critical(level: str = "emergency_level") -> Column:
    return triage_rank(level) == 1


def finished_stay_days() -> Column:
    """Return a Discharged admission's length of stay in days, or null if a date is missing or the length is negative."""
    days = "datediff(discharge_date, CAST(admission_date AS date))"
    return F.expr(f"CASE WHEN status = 'Discharged' AND {days} >= 0 THEN {days} END")


def crosses_low_stock_threshold(old_quantity: str, new_quantity: str) -> Column:
    """Return whether a quantity dropped from above ``threshold_level`` to at or below it. Never null."""
    return F.expr(
        f"coalesce({new_quantity} <= threshold_level AND threshold_level < {old_quantity}, false)"
    )


def low_stock_message(quantity: str) -> Column:
    """Return the low-stock alert message, or null if ``resource_name`` is null."""
    # User-facing text, shown to staff in the alert list.
    template = 'Low Stock Alert: "%s" is at %s (Threshold: %s)'
    message = F.format_string(template, "resource_name", quantity, "threshold_level")
    return F.when(F.col("resource_name").isNotNull(), message)
