"""Tests for report contents and row order, on a dataset small enough to verify by hand."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from tests.support.clinic import CLINIC_TABLES
from tests.support.tables import collect_column, make_database, collect_tuples
from wardflow.reports import access, admissions, beds, doctors, patients, search, stock
from wardflow.sources.snapshots import Snapshot


@pytest.fixture(scope="module")
def db(spark):
    return make_database(spark, **CLINIC_TABLES)


def test_readiness_counts_stock_at_threshold_as_low(db):
    assert collect_tuples(beds.emergency_readiness(db)) == [
        (1, 3, 6, 3, 1, 1, 16.7, 3, 2),
        (2, 0, 0, 0, 0, 0, None, 0, 0),
    ]


def test_percentages_round_half_up_and_skip_zero_thresholds(db):
    levels = collect_tuples(stock.inventory_status(db), "inventory_id", "stock_percent")
    assert levels == [(55, 50.0), (52, 28.8), (53, 100.0), (54, None), (51, 500.0)]
    bands = sorted(collect_tuples(stock.stock_bands(db)))
    assert bands == [
        (51, 100.0, "ok"),
        (52, 28.8, "low"),
        (53, 100.0, "ok"),
        (54, 0.0, "low"),
        (55, 50.0, "warn"),
    ]


@pytest.mark.parametrize(
    "report, name, expected",
    [
        (beds.bed_directory, "bed_id", [105, 102, 103, 106, 101, 104]),
        (beds.available_beds, "bed_id", [102, 106]),
        (beds.ward_summary, "total_beds", [3, 3, 0]),
        (beds.hospital_summary, "total_wards", [3, 0]),
        (doctors.available_doctors, "doctor_id", [22, 23]),
        (doctors.doctor_workload, "active_patients", [2, 0, 0]),
        (admissions.admission_details, "admission_id", [62, 63, 64, 61]),
        (admissions.doctor_patient_report, "emergency_level", ["Low", "Medium"]),
        (patients.patient_roster, "patient_id", [32, 34, 35, 31, 33, 36]),
        (patients.doctor_roster, "emergency_level", ["Medium", "Low"]),
        (patients.unadmitted_patients, "patient_id", [32, 34, 35, 36]),
        (stock.resource_shortage, "shortage_amount", [57, 1]),
        (stock.unread_notifications, "message", ["old", "undated"]),
        (stock.recent_notifications, "notification_id", [3, 4, 1, 2]),
    ],
)
def test_row_order(db, report, name, expected):
    assert collect_column(report(db), name) == expected


def test_daily_stats_use_latest_active_days_not_calendar_days(db):
    assert collect_tuples(admissions.daily_stats(db, days=2)) == [
        (date(2026, 3, 1), 1, 1, 0),
        (date(2026, 2, 3), 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "username, expected",
    [
        ("Boss", [62, 63, 64, 61]),
        ("ÄSH", [62, 63, 64]),
        ("locum", []),
        ("nobody", []),
        ("' OR true --", []),
    ],
)
def test_rows_are_filtered_by_viewer_access(db, username, expected):
    assert (
        collect_column(
            access.scope_to_viewer(admissions.admission_details(db), db, username),
            "admission_id",
        )
        == expected
    )


def test_search_is_literal_and_spans_columns(db):
    matches = search.search_rows(
        db.patient, ["MALE CRI", "_", "í", "flo critical ", "í"]
    )
    expected = [("MALE CRI", 34), ("MALE CRI", 35), ("flo critical ", 36), ("í", 32)]
    assert sorted(collect_tuples(matches, "term", "patient_id")) == expected


def read_output_lines(spark, output, table):
    (folder,) = Snapshot.open(spark, output).paths(table)
    return [
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().split("\n")
        if line
    ]
