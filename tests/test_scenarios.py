"""Common scenarios and edge cases, with hand-computed expected results."""

import logging
from datetime import date, datetime, timedelta
from math import ceil

import pytest

from tests.support.clinic import CLINIC_TABLES, NOON, request_log
from tests.support.tables import (
    collect_column,
    make_database,
    collect_tuples,
    write_tables,
)
from wardflow import Policy, open_database
from wardflow.analytics.fatigue import compute_critical_load
from wardflow.changes.patients import DischargePatients
from wardflow.plans import reports, requests, upkeep

DOCTOR_ROLE = {"role": "Doctor"}


def apply(spark, handler, *request_specs, **tables):
    db, outcomes = handler.apply(
        make_database(
            spark, **CLINIC_TABLES | tables, request_log=request_log(*request_specs)
        )
    )
    return db, outcomes.orderBy("seq")


def at(**offset):
    return {"ts": NOON + timedelta(**offset)}


@pytest.mark.side_by_side
def test_strict_dates_reject_same_day_discharge(spark):
    request_specs = ("discharge", 62, date(2026, 2, 3)), (
        "discharge",
        62,
        date(2026, 2, 4),
    )
    _, outcomes = apply(
        spark, DischargePatients(Policy(strict_dates=True)), *request_specs
    )
    assert collect_column(outcomes, "reason") == ["constraint", None]


@pytest.mark.side_by_side
def test_doctor_is_freed_only_after_last_discharge(spark):
    _, outcomes = apply(
        spark,
        DischargePatients(),
        ("discharge", 62, NOON.date()),
        ("discharge", 63, NOON.date()),
    )
    assert collect_column(outcomes, "frees_doctor") == [False, True]


@pytest.mark.side_by_side
def test_critical_load_window_is_inclusive_and_breaks_ties_by_id(spark):
    offsets = [
        timedelta(seconds=-1),
        timedelta(0),
        timedelta(hours=12),
        timedelta(hours=12),
    ]
    admissions = [
        (n, NOON + offset, None, None, 32, 21, 101) for n, offset in enumerate(offsets)
    ]
    loads = compute_critical_load(
        make_database(spark, **CLINIC_TABLES | {"admission": admissions})
    )
    assert collect_column(loads.orderBy("admission_id"), "critical_count") == [
        1,
        2,
        2,
        3,
    ]


@pytest.mark.side_by_side
def test_request_is_applied_exactly_once_across_chained_runs(spark, tmp_path):
    source = write_tables(
        tmp_path / "a",
        **CLINIC_TABLES,
        request_log=request_log(("move_stock", 51, "use", 20, DOCTOR_ROLE)),
    )
    for name in "bcd":
        requests.apply_stock_movements(spark, source, source := str(tmp_path / name))
        assert collect_column(
            open_database(spark, source).inventory.where("inventory_id = 51"),
            "quantity",
        ) == [30]
    assert collect_column(
        requests.closing_stock(spark, source).where("inventory_id = 51"),
        "closing_quantity",
    ) == [30]


@pytest.mark.side_by_side
def test_admit_waiting_patients_is_idempotent(spark, tmp_path, output):
    upkeep.admit_waiting_patients(
        spark, write_tables(tmp_path / "source", **CLINIC_TABLES), output
    )
    rerun_result = upkeep.admit_waiting_patients(spark, output, output)
    assert sorted(collect_tuples(rerun_result, "patient_id", "admission_id")) == [
        (32, None),
        (35, None),
        (36, None),
    ]
    assert sorted(
        collect_column(open_database(spark, output).admission, "admission_id")
    ) == [61, 62, 63, 64, 601]


@pytest.mark.side_by_side
def test_late_request_is_applied_on_next_run_and_visible_in_reports(
    spark, tmp_path, output
):
    late, on_time = request_log(
        ("add_bed", 107, 13, "ICU"), ("add_bed", 108, 13, "ICU")
    )
    requests.add_beds(
        spark,
        write_tables(tmp_path / "first", **CLINIC_TABLES, request_log=[on_time]),
        output,
    )
    outcomes = requests.add_beds(
        spark, write_tables(tmp_path / "second", request_log=[on_time, late]), output
    )
    assert sorted(collect_tuples(outcomes, "seq", "accepted")) == [(1, True), (2, True)]
    assert collect_column(reports.ward_summary(spark, output), "total_beds") == [
        3,
        3,
        2,
    ]


@pytest.mark.parametrize(
    "job, flag",
    [
        (upkeep.provision_accounts, "added"),
        (upkeep.expire_fatigue, "cleared"),
        (requests.dismiss_alerts, "changed"),
    ],
)
@pytest.mark.side_by_side
def test_job_is_idempotent(spark, tmp_path, output, job, flag):
    fatigued_doctors = [(24, "Dr. Elm", "ICU", "Fatigued", datetime(2025, 7, 1, 4))]
    tables = CLINIC_TABLES | {
        "doctor": fatigued_doctors,
        "request_log": request_log(("dismiss_alert", 1)),
    }
    source = write_tables(tmp_path / "source", **tables)
    first, second = (collect_column(job(spark, source, output), flag) for _ in range(2))
    assert any(first) and second == [False] * len(first)
