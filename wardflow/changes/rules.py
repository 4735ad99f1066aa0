"""Rejection rules for each request kind.

Rules read the request's own fields and *facts*: columns that describe the database state just
before the request. Each handler is responsible for supplying the facts.

===========  ==================================================================================
patient      ``patient_found``, ``patient_level``, ``patient_active``, ``patient_stays``
doctor       ``doctor_found``, ``specialization``, ``doctor_status``, ``rest_until``
bed          ``bed_found``, ``bed_kind``, ``bed_status``, ``bed_ward``, ``bed_stays``, ``bed_active``
admission    ``stay_found``, ``stay_began``, ``stay_status``
stock        ``balance``, ``delta``, ``barrier`` (exclusive lower bound), ``already_tracked``
locations    ``ward_found``, ``hospital_found``
===========  ==================================================================================

A null ``*_found`` fact means "not known yet", so no rule on that entity rejects the request. For
the counts of Active admissions and of all admissions, the rules only check whether they are positive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardflow.functions.sql import (
    first_match_expr,
    is_in_expr,
    switch_expr,
    with_expressions,
)
from wardflow.functions.validation import (
    bed_type_allowed_expr,
    constraint_violation_expr,
    specialization_allowed_expr,
)
from wardflow.model.policy import Policy
from wardflow.model.schema import (
    BED_STATUSES,
    DOCTOR_STATUSES,
    INT_MAX,
    INVENTORY,
    MEDICAL_RESOURCE,
    PATIENT,
    REQUEST_FIELDS,
)
from wardflow.operators.keyed import with_first_seq
from wardflow.sources.folders import checkpoint_to_shared_storage

IS_RESTING = (
    "(doctor_status <=> 'Fatigued' AND (rest_until IS NULL OR rest_until > ts))"
)
IS_SENT_BY_DOCTOR = "(lower(role) <=> 'doctor')"
NAME_TOO_LONG = constraint_violation_expr(MEDICAL_RESOURCE)


def _build_rejection_rules(policy: Policy) -> dict[str, list[tuple[str, str]]]:
    """Return the ``(reason, condition)`` rules per request kind, in evaluation order after the ``malformed`` check."""
    specialization_allowed = specialization_allowed_expr(
        "patient_level", "specialization", policy
    )
    bed_type_allowed = bed_type_allowed_expr("patient_level", "bed_kind", policy)
    return {
        "register_patient": [
            ("duplicate_id", "patient_found"),
            ("constraint", constraint_violation_expr(PATIENT)),
        ],
        "admit": [
            ("patient_not_found", "NOT patient_found"),
            ("doctor_not_found", "NOT doctor_found"),
            ("doctor_fatigued", IS_RESTING),
            (
                "specialization_mismatch",
                f"doctor_found AND NOT {specialization_allowed}",
            ),
            ("already_admitted", "patient_active > 0"),
            ("bed_not_found", "NOT bed_found"),
            ("bed_unavailable", "bed_found AND NOT bed_status <=> 'Available'"),
            ("bed_type_mismatch", f"bed_found AND NOT {bed_type_allowed}"),
            ("duplicate_id", "stay_found"),
        ],
        "discharge": [
            ("not_found", "NOT stay_found"),
            ("already_discharged", "stay_status = 'Discharged'"),
            (
                "constraint",
                early_discharge_expr("discharge_date", "stay_began", policy),
            ),
        ],
        "set_doctor_status": [
            ("invalid_status", f"NOT {is_in_expr('status', DOCTOR_STATUSES)}"),
            ("not_found", "NOT doctor_found"),
            ("fatigue_locked", f"status <> 'Fatigued' AND {IS_RESTING}"),
        ],
        "add_bed": [
            ("invalid_type", f"NOT {is_in_expr('bed_type', policy.new_bed_types)}"),
            ("duplicate_id", "bed_found"),
            ("ward_not_found", "NOT ward_found"),
        ],
        "remove_bed": [
            ("not_found", "NOT bed_found"),
            ("occupied", "bed_status = 'Occupied'"),
            ("referenced", "bed_stays > 0"),
        ],
        "set_bed_status": [
            ("invalid_status", f"NOT {is_in_expr('status', BED_STATUSES)}"),
            ("not_found", "NOT bed_found"),
        ],
        "delete_admission": [],
        "delete_patient": [
            ("referenced", "patient_found AND patient_stays > 0"),
        ],
        "move_stock": [
            ("forbidden", f"action = if({IS_SENT_BY_DOCTOR}, 'add', 'use')"),
            ("not_found", "balance IS NULL"),
            ("invalid_action", "action NOT IN ('use', 'add')"),
            ("insufficient_stock", "action = 'use' AND amount > balance"),
            ("constraint", f"balance + delta NOT BETWEEN 0 AND {INT_MAX}"),
            ("constraint", "balance > barrier AND balance + delta <= barrier"),
        ],
        "add_stock_item": [
            ("constraint", NAME_TOO_LONG),
            ("already_tracked", "already_tracked"),
            (
                "constraint",
                f"NOT hospital_found OR {constraint_violation_expr(INVENTORY)}",
            ),
        ],
        "dismiss_alert": [],
    }


def early_discharge_expr(discharge_date: str, admitted_at: str, policy: Policy) -> str:
    """Return SQL that checks whether the discharge date precedes the start of the admission."""
    return (
        f"{discharge_date} < {admitted_at}"
        if policy.strict_dates
        else f"{discharge_date} < CAST({admitted_at} AS date)"
    )


def malformed_expr(kind: str) -> str:
    """Return SQL that checks whether any required field of this request kind is null."""
    return " OR ".join(f"{field} IS NULL" for field in REQUEST_FIELDS[kind])


def rejection_reason_expr(kinds: Sequence[str], policy: Policy) -> str:
    """Return SQL for a request's first matching rejection reason, or null if the request is accepted."""
    rules = _build_rejection_rules(policy)
    return switch_expr(
        "kind",
        {
            kind: first_match_expr([("malformed", malformed_expr(kind)), *rules[kind]])
            for kind in kinds
        },
    )


def with_decision(requests: DataFrame, reason_expr: str) -> DataFrame:
    """Add ``reason`` and ``accepted`` columns to requests already joined with their facts."""
    return requests.selectExpr(
        "*", f"{reason_expr} AS reason", "reason IS NULL AS accepted"
    )


def accept_first_per_key(
    requests: DataFrame, key: str, reason_expr: str, fact_overrides: Mapping[str, str]
) -> DataFrame:
    """Accept or reject requests where at most one per key can succeed.

    ``requests`` must include the stored facts. The first request that is valid against them is accepted,
    and later requests for the same key are evaluated with ``fact_overrides`` applied.
    """
    ranked = with_first_seq(
        checkpoint_to_shared_storage(requests),
        [key],
        "_winner",
        eligible=f"{reason_expr} IS NULL",
    )
    facts = {
        fact: f"if(seq > _winner, {value}, {fact})"
        for fact, value in fact_overrides.items()
    }
    return with_decision(with_expressions(ranked, **facts).drop("_winner"), reason_expr)
