"""End-of-day readiness metrics per hospital for every day in the request log.

Requests are evaluated once. Their effects are aggregated into deltas per hospital and day, and a
running sum over the days gives each day's state, so daily table snapshots are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.changes.census import build_bed_images
from wardflow.functions.measures import percent
from wardflow.model.database import DELETED_COLUMN, Database
from wardflow.model.schema import BED_STATUSES
from wardflow.operators.keyed import union_by_name

_CAPACITY_COLUMNS = (
    "total_wards",
    "total_beds",
    *(f"{status.lower()}_beds" for status in BED_STATUSES),
)
_LOAD_COLUMNS = ("low_stock_count", "active_admissions")
# The stored tables are the initial state, treated as deltas on the day before the first.
_INITIAL_DAY_EXPR = "-1 AS day_no"
_LOW_STOCK_DELTA_EXPR = (
    "int(new_quantity <= threshold_level) - int(old_quantity <= threshold_level)"
)


def select_relevant_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep only the outcome rows and columns that can affect the readiness history."""
    return outcomes.where(
        f"accepted AND (kind <> 'move_stock' OR {_LOW_STOCK_DELTA_EXPR} <> 0)"
    ).select(
        *("seq", "kind", "accepted", "stay_found", "stay_status"),
        *(
            "bed_id",
            "bed_type",
            "status",
            "ward_id",
            "bed_found",
            "bed_kind",
            "bed_ward",
        ),
        *(
            "inventory_id",
            "hospital_id",
            "quantity",
            "threshold_level",
            "old_quantity",
            "new_quantity",
        ),
    )


def build_readiness_history(db: Database, outcomes: DataFrame) -> DataFrame:
    """Return each hospital's readiness for every day with a request, as of that day's ``last_seq``.

    ``last_seq`` is the highest ``seq`` timestamped on or before the day. ``outcomes`` must cover all requests.
    """
    # Safe to collect: one row per calendar day, regardless of log size.
    daily_max_seqs = sorted(
        db.request_log.groupBy(F.col("ts").cast("date")).agg(F.max("seq")).collect()
    )
    days = [day for day, _ in daily_max_seqs]
    last_seqs = list(accumulate((seq for _, seq in daily_max_seqs), max))
    day_no_expr = f"{_effective_day_expr(last_seqs, 0, len(days) - 1)} AS day_no"

    accepted = outcomes.where("accepted")
    date_spine = F.posexplode(F.lit(days).cast("array<date>")).alias("day_no", "day")
    deltas = [
        db.hospital.select("hospital_id", date_spine),
        db.ward.selectExpr("hospital_id", _INITIAL_DAY_EXPR, "1 AS total_wards"),
        _compute_bed_deltas(db, accepted, day_no_expr),
        _compute_stock_deltas(db, accepted, day_no_expr),
    ]
    count_columns = (*_CAPACITY_COLUMNS, *_LOAD_COLUMNS)
    daily_deltas = (
        union_by_name(deltas)
        .groupBy("hospital_id", "day_no")
        .agg(F.max("day").alias("day"), *map(_sum, count_columns))
    )
    running_totals = (
        f"coalesce(sum({name}) OVER (PARTITION BY hospital_id ORDER BY day_no), 0) AS {name}"
        for name in count_columns
    )
    states = daily_deltas.selectExpr(
        "day", "day_no", "hospital_id", *running_totals
    ).where("day IS NOT NULL")
    last_seq = F.get(F.lit(last_seqs).cast("array<bigint>"), "day_no").alias("last_seq")
    occupancy = percent("occupied_beds", "total_beds").alias("occupancy_pct")
    return states.select(
        "day", "hospital_id", last_seq, *_CAPACITY_COLUMNS, occupancy, *_LOAD_COLUMNS
    )


def _effective_day_expr(last_seqs: Sequence[int], low: int, high: int) -> str:
    """Build a SQL expression that binary-searches for the index of the first day whose state includes the row's ``seq``."""
    if low >= high:
        return str(low)
    middle = (low + high) // 2
    branches = _effective_day_expr(last_seqs, low, middle), _effective_day_expr(
        last_seqs, middle + 1, high
    )
    return f"if(seq <= {last_seqs[middle]}, {', '.join(branches)})"


def _compute_bed_deltas(
    db: Database, accepted: DataFrame, day_no_expr: str
) -> DataFrame:
    """Compute daily deltas by adding each bed's end-of-day state to its hospital and retracting it on the next change."""
    ends_active_stay = "kind IN ('discharge', 'delete_admission') AND stay_found AND stay_status = 'Active'"
    bed_state_expr = f"struct(if(image.{DELETED_COLUMN}, NULL, image.ward_id) AS ward_id, image.status AS status) AS bed"
    events = [
        db.bed.selectExpr(
            "bed_id", _INITIAL_DAY_EXPR, "0L AS seq", "struct(ward_id, status) AS bed"
        ),
        db.active_admissions.selectExpr("bed_id", _INITIAL_DAY_EXPR, "1 AS patients"),
        build_bed_images(db, accepted).selectExpr(
            "bed_id", day_no_expr, "seq", bed_state_expr
        ),
        accepted.where(f"kind = 'admit' OR {ends_active_stay}").selectExpr(
            "bed_id", day_no_expr, "if(kind = 'admit', 1, -1) AS patients"
        ),
    ]
    daily_changes = (
        union_by_name(events)
        .groupBy("bed_id", "day_no")
        .agg(F.max_by("bed", "seq").alias("bed"), _sum("patients"))
    )
    bed_window = "OVER (PARTITION BY bed_id ORDER BY day_no)"
    states = daily_changes.selectExpr(
        "day_no AS since",
        f"lead(day_no) {bed_window} AS until",
        f"last(bed, true) {bed_window} AS bed",
        f"sum(patients) {bed_window} AS patients",
    )
    signed_states = states.selectExpr(
        "bed.*", "patients", "stack(2, since, 1, until, -1) AS (day_no, sign)"
    )
    by_ward = signed_states.dropna(subset=["ward_id", "day_no"]).groupBy(
        "ward_id", "day_no"
    )
    return by_ward.agg(
        F.expr("sum(sign) AS total_beds"),
        *(
            F.expr(f"sum(if(status = '{status}', sign, 0)) AS {status.lower()}_beds")
            for status in BED_STATUSES
        ),
        F.expr("sum(sign * patients) AS active_admissions"),
    ).join(db.ward.select("ward_id", "hospital_id"), "ward_id")


def _compute_stock_deltas(
    db: Database, accepted: DataFrame, day_no_expr: str
) -> DataFrame:
    columns = (
        "inventory_id",
        "hospital_id",
        "int(quantity <= threshold_level) AS low_stock_count",
    )
    new_items = accepted.where("kind = 'add_stock_item'").selectExpr(
        *columns, day_no_expr
    )
    items = union_by_name(
        [db.inventory.selectExpr(*columns, _INITIAL_DAY_EXPR), new_items]
    )
    delta_expr = f"{_LOW_STOCK_DELTA_EXPR} AS low_stock_count"
    threshold_crossings = accepted.selectExpr(
        "inventory_id", day_no_expr, delta_expr
    ).where("low_stock_count <> 0")
    net_deltas = threshold_crossings.groupBy("inventory_id", "day_no").agg(
        _sum("low_stock_count")
    )
    return union_by_name(
        [
            items,
            net_deltas.join(
                items.select("inventory_id", "hospital_id"), "inventory_id"
            ),
        ]
    )


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)
