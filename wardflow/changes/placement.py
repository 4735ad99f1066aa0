"""Assign each queued patient an eligible doctor and bed, using each resource at most once.

Doctors with the same specialization are interchangeable, as are beds of the same type; each such set is a
*pool*. Until a pool is exhausted, all patients of an emergency level use the same two pools, so the queue
splits into at most as many segments as the policy has pools. Only the segment boundaries are computed
sequentially. Patients, doctors and beds are then given row numbers and matched with equi-joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import quoted, switch_expr
from wardflow.functions.validation import (
    bed_type_allowed_expr,
    specialization_allowed_expr,
)
from wardflow.model.database import Database
from wardflow.model.policy import DEFAULT_POLICY, CareLevel, Policy
from wardflow.operators.keyed import union_by_name
from wardflow.operators.running import (
    RunningSum,
    with_row_number,
    with_running_aggregates,
)
from wardflow.operators.slabs import RangeBuckets
from wardflow.reports.beds import get_free_beds
from wardflow.reports.patients import get_waiting_patients
from wardflow.session import run_concurrently
from wardflow.sources.folders import checkpoint_to_shared_storage


class _ResourcePool(NamedTuple):
    kind: str
    name: str


class _Allocation(NamedTuple):
    """Maps a level's patients, up to row number ``last_turn``, to the pool members at ``turn + offset``."""

    level: str
    last_turn: int
    pool: _ResourcePool
    offset: int


class _PoolAllocator:
    """Allocates pools using only their sizes. No doctor, bed or patient rows are collected to the driver."""

    def __init__(self, db: Database, policy: Policy) -> None:
        self.sharing = Counter(
            pool
            for level in policy.levels
            for pools in _get_eligible_pools(level)
            for pool in pools
        )
        members = _get_available_resources(db).where(
            F.col("pool").isin([pool.name for pool in self.sharing])
        )
        self.members = with_row_number(members, "turn", ["id"], keys=["kind", "pool"])
        sizes = members.groupBy("kind", "pool").count().collect()
        self.sizes = Counter(
            {_ResourcePool(kind, name): size for kind, name, size in sizes}
        )
        self.taken: Counter[_ResourcePool] = Counter()
        self.served: Counter[str] = Counter()
        self.draws: list[_Allocation] = []

    def left(self, pool: _ResourcePool) -> int:
        return self.sizes[pool] - self.taken[pool]

    def next_pools(self, level: CareLevel) -> list[_ResourcePool]:
        """Return the non-empty doctor and bed pools shared by the fewest levels, or ``[]`` if either is unavailable."""
        selected_pools = [
            min(filter(self.left, pools), key=self.sharing.get, default=None)
            for pools in _get_eligible_pools(level)
        ]
        return selected_pools if all(selected_pools) else []

    def serve(
        self, level: CareLevel, pools: Sequence[_ResourcePool], last_position: int
    ) -> None:
        for pool in pools:
            self.draws.append(
                _Allocation(
                    level.name,
                    last_position,
                    pool,
                    self.taken[pool] - self.served[level.name],
                )
            )
            self.taken[pool] += last_position - self.served[level.name]
        self.served[level.name] = last_position


def eligible_resources(db: Database, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the doctors and beds that are marked Available and eligible for each emergency level."""
    return _expand_by_level(_get_available_resources(db), policy).select(
        "emergency_level", "kind", "id"
    )


def triage_capacity_gap(db: Database, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compare waiting patients with free doctors and beds per level. Each level is counted independently."""
    free_beds_db = db.replace(
        bed=get_free_beds(db).withColumn("status", F.lit("Available"))
    )
    supply = _get_available_resources(free_beds_db).groupBy("kind", "pool").count()
    demand = get_waiting_patients(db).selectExpr(
        "emergency_level", "'patient' AS kind", "1L AS count"
    )
    level_names = [level.name for level in policy.levels]
    all_levels = db.patient.sparkSession.range(1).select(
        F.explode(F.lit(level_names)).alias("emergency_level")
    )
    kind_by_column = {
        "waiting": "patient",
        "free_doctors": "doctor",
        "free_beds": "bed",
    }
    totals = (
        union_by_name([all_levels, demand, _expand_by_level(supply, policy)])
        .where(F.col("emergency_level").isin(level_names))
        .groupBy("emergency_level")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{kind}', count, 0)) AS {name}")
                for name, kind in kind_by_column.items()
            )
        )
    )
    return totals.selectExpr(
        "*", "greatest(waiting - least(free_doctors, free_beds), 0) AS shortfall"
    )


def auto_assign(db: Database, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assign doctors and beds to patients with no Active admission, most urgent first and then by id."""
    waiting = get_waiting_patients(db).select("patient_id", "emergency_level")
    with_known_level = waiting.where(
        F.col("emergency_level").isin([level.name for level in policy.levels])
    )
    queue, queue_lengths, allocator = run_concurrently(
        waiting.sparkSession,
        lambda: with_row_number(
            waiting, "turn", ["patient_id"], ["emergency_level"], like=db.patient
        ),
        lambda: Counter(
            dict(with_known_level.groupBy("emergency_level").count().collect())
        ),
        lambda: _PoolAllocator(db, policy),
    )
    for level in policy.levels:
        while allocator.served[level.name] < queue_lengths[level.name] and (
            pools := allocator.next_pools(level)
        ):
            capacity = min(map(allocator.left, pools))
            allocator.serve(
                level,
                pools,
                min(allocator.served[level.name] + capacity, queue_lengths[level.name]),
            )
    return _assign_resources(queue, allocator)


def assign_in_order(
    db: Database,
    patients: DataFrame,
    order_by: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add ``doctor_id`` and ``bed_id`` to patients of mixed levels, assigning in ``order_by`` order."""
    level_flags = [
        f"if(emergency_level = {quoted(level.name)}, 1, 0)" for level in policy.levels
    ]
    preceding_counts = {
        f"turn_{index}": RunningSum(flag) for index, flag in enumerate(level_flags)
    }
    with_counts = with_running_aggregates(
        patients, RangeBuckets.plan(patients, [], order_by), preceding_counts
    )
    inclusive_counts = (
        f"{column} + {flag} AS {column}"
        for column, flag in zip(preceding_counts, level_flags)
    )
    queue = checkpoint_to_shared_storage(
        with_counts.selectExpr(*patients.columns, *inclusive_counts)
    )
    position_columns = dict(zip(policy.levels, preceding_counts))

    allocator = _PoolAllocator(db, policy)
    finished = False
    while not finished and (
        pools_by_level := {
            level: pools
            for level in position_columns
            if (pools := allocator.next_pools(level))
        }
    ):
        # A segment ends at the first patient who exhausts a pool, or at the end of the queue.
        pool_exhausted = " OR ".join(
            " + ".join(
                f"{position_columns[level]} - {allocator.served[level.name]}"
                for level in pools_by_level
                if pool in pools_by_level[level]
            )
            + f" >= {allocator.left(pool)}"
            for pools in pools_by_level.values()
            for pool in pools
        )
        segment_end_exprs = (
            f"coalesce(min(if(dry, {position_columns[level]}, NULL)), max({position_columns[level]}), 0)"
            for level in pools_by_level
        )
        finished, *last_positions = (
            queue.withColumn("dry", F.expr(pool_exhausted))
            .selectExpr("count_if(dry) = 0", *segment_end_exprs)
            .first()
        )
        for (level, pools), last_position in zip(
            pools_by_level.items(), last_positions
        ):
            allocator.serve(level, pools, last_position)
    position_expr = switch_expr(
        "emergency_level",
        {level.name: column for level, column in position_columns.items()},
    )
    return _assign_resources(
        queue.selectExpr(*patients.columns, f"{position_expr} AS turn"), allocator
    )


def _assign_resources(queue: DataFrame, allocator: _PoolAllocator) -> DataFrame:
    """Replace each patient's per-level row number (``turn``) with a doctor and a bed; both are null if unassigned."""
    slot_exprs = {
        kind: _pool_slot_expr(
            [
                allocation
                for allocation in allocator.draws
                if allocation.pool.kind == kind
            ]
        )
        for kind in ("doctor", "bed")
    }
    queue = queue.selectExpr(
        "* EXCEPT (turn)",
        *(f"{slot_expr} AS {kind}" for kind, slot_expr in slot_exprs.items()),
    )
    members = allocator.members
    assigned = queue.where("doctor IS NOT NULL")
    for kind in slot_exprs:
        resources = members.where(F.col("kind") == kind).selectExpr(
            f"struct(pool, turn) AS {kind}", f"id AS {kind}_id"
        )
        assigned = assigned.join(resources, kind)
    return union_by_name([assigned, queue.where("doctor IS NULL")]).drop(*slot_exprs)


def _get_available_resources(db: Database) -> DataFrame:
    doctors = db.doctor.where("availability_status = 'Available'")
    beds = db.bed.where("status = 'Available'")
    return doctors.selectExpr(
        "'doctor' AS kind", "specialization AS pool", "doctor_id AS id"
    ).unionByName(beds.selectExpr("'bed' AS kind", "bed_type AS pool", "bed_id AS id"))


def _expand_by_level(resources: DataFrame, policy: Policy) -> DataFrame:
    """Explode each resource into one row per ``emergency_level`` that allows its ``kind`` and ``pool``."""
    doctor_allowed = specialization_allowed_expr("emergency_level", "pool", policy)
    bed_allowed = bed_type_allowed_expr("emergency_level", "pool", policy)
    candidates = resources.withColumn(
        "emergency_level", F.explode(F.lit([level.name for level in policy.levels]))
    )
    return candidates.where(f"if(kind = 'doctor', {doctor_allowed}, {bed_allowed})")


def _get_eligible_pools(
    level: CareLevel,
) -> tuple[list[_ResourcePool], list[_ResourcePool]]:
    return [_ResourcePool("doctor", name) for name in level.specializations], [
        _ResourcePool("bed", name) for name in level.bed_types
    ]


def _pool_slot_expr(allocations: Sequence[_Allocation]) -> str:
    """Return SQL for the ``(pool, turn)`` slot allocated to a queued patient, or null if unassigned."""
    when_clauses = [
        f"WHEN emergency_level = {quoted(allocation.level)} AND turn <= {allocation.last_turn} "
        f"THEN named_struct('pool', {quoted(allocation.pool.name)}, 'turn', turn + {allocation.offset})"
        for allocation in allocations
    ]
    return (
        f"CASE {' '.join(when_clauses)} END"
        if when_clauses
        else "CAST(NULL AS struct<pool: string, turn: bigint>)"
    )
