"""Row-level access control: admins see all rows, doctors see their own, and other users see none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import first_match_expr
from wardflow.functions.text import collate_ci_ai
from wardflow.model.database import Database
from wardflow.operators.keyed import aggregate_by_key

_VIEWER_SCOPE_EXPR = first_match_expr(
    [
        ("all", "lower(role) = 'admin'"),
        ("own", "lower(role) = 'doctor' AND doctor_id IS NOT NULL"),
        ("none", "true"),
    ]
)


def scope_to_viewer(report: DataFrame, db: Database, username: str) -> DataFrame:
    """Filter a report with a ``doctor_id`` column to the rows the user may see. Unknown users get no rows.

    Username matching is case- and accent-insensitive, but an exact match takes precedence. The account is
    collected first so that its doctor ID can be pushed down to the report's scans as a literal filter.
    """
    matches = db.staff_account.where(collate_ci_ai("username") == username)
    ranked_matches = matches.orderBy(F.col("username") != username, "username")
    scope, doctor_id = ranked_matches.selectExpr(
        _VIEWER_SCOPE_EXPR, "doctor_id"
    ).first() or ("none", None)
    if scope == "all":
        return report
    return report.where(
        F.col("doctor_id") == doctor_id if scope == "own" else F.lit(False)
    )


def viewer_scope(db: Database) -> DataFrame:
    """Return each account's access scope and its counts of visible admissions and patients."""
    count_exprs = {
        "visible_admissions": F.count("*"),
        "visible_active": F.count_if(F.col("status") == "Active"),
        "visible_patients": F.count_distinct("patient_id"),
    }
    counts_struct = F.struct(
        *(count_expr.alias(name) for name, count_expr in count_exprs.items())
    )
    accounts = db.staff_account.withColumn("scope", F.expr(_VIEWER_SCOPE_EXPR)).join(
        aggregate_by_key(db.admission, "doctor_id", own=counts_struct),
        "doctor_id",
        "left",
    )
    accounts = accounts.withColumn(
        "everything", db.admission.select(counts_struct).scalar()
    )
    visible_count_exprs = (
        f"coalesce(CASE scope WHEN 'all' THEN everything.{name} WHEN 'own' THEN own.{name} END, 0) AS {name}"
        for name in count_exprs
    )
    return accounts.selectExpr("username", "scope", *visible_count_exprs)
