"""Job tests on small synthetic tables, with hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from tests.support.clinic import CLINIC_TABLES, NOON, request_log
from wardflow import FatigueRule, Policy
from wardflow.plans import requests

DOCTOR_ROLE = {"role": "doctor"}
NEXT_DAY = {"ts": NOON + timedelta(days=1)}
SAMPLE_REQUEST_LOG = request_log(
    ("admit", 71, 34, 22, 102),
    ("admit", 72, 35, 22, 102),
    ("admit", 73, 33, 23, 103),
    ("admit", 61, 34, 23, 101),
    ("admit", 61, 34, 22, 999),
    ("discharge", 62, NOON.date(), NEXT_DAY),
    ("discharge", 61, NOON.date(), NEXT_DAY),
    ("add_bed", 107, 13, "ICU", NEXT_DAY),
    ("add_stock_item", "Gauze", 1, 5, 1, NEXT_DAY),
    ("move_stock", 51, "use", 40, DOCTOR_ROLE | NEXT_DAY),
    ("move_stock", 51, "use", 40, DOCTOR_ROLE | NEXT_DAY),
    ("move_stock", 52, "add", 7, NEXT_DAY),
    ("move_stock", 52, "use", 1, NEXT_DAY),
)
LANDING_FILES = {
    "dump_old": [
        "INSERT INTO `inventory` VALUES (1,20,5,1,1),(2,8,5,1,1),(3,9,9,1,1);",
        "INSERT INTO `doctor` VALUES (1,'Dr. A','ENT','Busy');",
    ],
    "dump_new": [
        "INSERT INTO `inventory` VALUES (1,5,5,1,1),(2,8,10,1,1),(4,-1,0,1,1),(4,'x',0,1,1),(NULL,1,1,1,1);",
        "INSERT INTO `doctor` VALUES (1,'Dr. A','ENT','Busy',NULL),(2,'Dr. B');",
        "INSERT INTO `resource` VALUES (1,'Gauze');",
    ],
    "patch": [
        "INSERT INTO `bed` (`bed_id`,`ward_id`) VALUES (1,2);",
        "INSERT INTO `notification` (`is_read`,`type`) VALUES (NULL,'Info');",
    ],
}
QUIET_WEEK_TABLES = CLINIC_TABLES | {
    "request_log": SAMPLE_REQUEST_LOG + SAMPLE_REQUEST_LOG[9:10],
    "landing_line": [
        (feed, n, "site", feed, line)
        for feed, lines in LANDING_FILES.items()
        for n, line in enumerate(lines, 1)
    ],
}


def make_admission(
    admission_id, offset_hours, discharge_offset_days, status, patient=32, bed=101
):
    discharge_date = (
        None
        if discharge_offset_days is None
        else NOON.date() + timedelta(discharge_offset_days)
    )
    return (
        admission_id,
        NOON + timedelta(hours=offset_hours),
        discharge_date,
        status,
        patient,
        22,
        bed,
    )


# Dr. Birch admits five critical patients in five hours, then two non-critical ones 7 and 8 hours later.
SURGE_TABLES = CLINIC_TABLES | {
    "admission": [
        make_admission(1, 0, None, "Active"),
        make_admission(2, 1, 0, "Discharged"),
        make_admission(3, 2, 1, "Discharged"),
        make_admission(4, 3, None, "Transferred"),
        make_admission(5, 4, None, "Active"),
        make_admission(6, 11, 3, "Discharged", patient=33, bed=102),
        make_admission(7, 12, None, "Active", patient=33),
    ]
}
MIDNIGHT = NOON + timedelta(hours=12)
DAYS = [date(2026, 2, 1), date(2026, 2, 2), date(2026, 2, 3), date(2026, 3, 1)]


def test_default_policy_values():
    assert [
        (level.name, {*level.specializations}, {*level.bed_types})
        for level in Policy().levels
    ] == [
        (
            "Critical",
            {"ICU", "Emergency", "Surgery", "Cardiology", "Neurology"},
            {"ICU"},
        ),
        (
            "High",
            {"Emergency", "Surgery", "Orthopedics", "Cardiology", "Neurology"},
            {"Emergency", "ICU"},
        ),
        (
            "Medium",
            {"General", "Orthopedics", "Pediatrics", "ENT"},
            {"General", "Emergency"},
        ),
        ("Low", {"General", "Dermatology", "ENT", "Pediatrics"}, {"General"}),
    ]
    assert Policy().fatigue == FatigueRule(5, timedelta(hours=12), timedelta(hours=8))
    assert Policy().new_bed_types == ("General", "ICU", "Private", "Semi-Private")
