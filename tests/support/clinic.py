"""A hospital network dataset small enough to verify reports by hand. All personal data is synthetic."""

from datetime import date, datetime, timedelta

from wardflow.model.schema import REQUEST_FIELDS

NOON = datetime(2026, 4, 10, 12)

CLINIC_TABLES = {
    "hospital": [(1, "Hillside", "Northtown", "0001"), (2, "Unbuilt", None, None)],
    "ward": [(11, "ICU", 2, 1), (12, "General", 1, 1), (13, "Emergency", 5, 1)],
    "bed": [
        (101, "ICU", "Occupied", 11),
        (102, "ICU", "Available", 11),
        (103, "General", "Available", 12),
        (104, "General", "Maintenance", 12),
        (105, "General", None, 12),
        (106, "ICU", "Available", 11),
    ],
    "doctor": [
        (21, "Dr. Ash", "Cardiology", "Busy", None),
        (22, "Dr. Birch", "Neurology", "Available", None),
        (23, "Dr. Cedar", "General", "Available", None),
    ],
    "patient": [
        (31, "Ana", 25, "Female", "Medium"),
        (32, "Bo", 60, "Male", "crítical"),
        (33, "Cy", 40, "Other", "Low"),
        (34, "Di", 70, "Female", "Critical"),
        (35, "Ed", 18, "Male", "Critical"),
        (36, "Flo", None, None, "Critical "),
    ],
    "admission": [
        (61, datetime(2026, 2, 1, 9), date(2026, 2, 3), "Discharged", 31, 22, 101),
        (62, datetime(2026, 2, 3, 9), None, "Active", 31, 21, 101),
        (63, datetime(2026, 2, 2, 9), None, "Active", 33, 21, 103),
        (64, datetime(2026, 3, 1, 9), date(2026, 3, 1), "Transferred", 32, 21, 104),
    ],
    "medical_resource": [(41, "Oxygen Cylinder"), (42, "Gloves")],
    "inventory": [
        (51, 50, 10, 1, 41),
        (52, 23, 80, 1, 42),
        (53, 5, 5, 1, 41),
        (54, 7, 0, 1, 42),
        (55, 1, 2, 1, 41),
    ],
    "notification": [
        (1, "old", "Info", False, NOON - timedelta(days=1)),
        (2, "undated", "Info", False, None),
        (3, "seen", "Critical", True, NOON),
        (4, "unknown", "Warning", None, NOON),
    ],
    "staff_account": [
        ("Boss", None, "Admin", 22),
        ("ash", None, "doctor", 21),
        ("locum", None, "Doctor", None),
    ],
}


def request_log(*requests):
    """Build request log rows from ``(kind, *fields)`` tuples, each optionally ending in a dict of extra columns."""
    log = []
    for seq, (kind, *values) in enumerate(requests, 1):
        extra_columns = values.pop() if isinstance(values[-1], dict) else {}
        fields = dict(zip(REQUEST_FIELDS[kind], values, strict=True))
        log.append(
            {"seq": seq, "ts": NOON, "logged_at": NOON, "kind": kind}
            | fields
            | extra_columns
        )
    return log
