"""A small, high-contention dataset with dirty values. All data, including the corrupted lines, is synthetic.

Keys have low cardinality, so requests conflict frequently; each entity has one hot key; and
nulls and edge-case values appear in every column that allows them.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from wardflow.model.schema import CURRENT_BACKUP_LAYOUT, REQUEST_FIELDS

START = datetime(2025, 7, 1)
EDGE_CASE_TEXTS = [
    *("", " ", "NULL", " O'Vor ", 'a "b", c', "back\\slash\\n", "two\nlines\r\n"),
    *("Élodie 100%", "ラリ😀", "x" * 100),
]
EDGE_CASE_LITERALS = [
    "NULL",
    "NULL",
    "'7'",
    "007",
    "-4",
    "'1.5'",
    "' 3'",
    "3000000000",
    "'2025-02-30'",
    "''",
    "'  '",
]
LEVELS = (
    ["Critical"] * 8
    + ["High", "Medium", "Low"] * 2
    + ["critical", "Crïtïcál", "Critical ", "Urgent", ""]
)
SUPPLIES = [
    "Gauze",
    "GAUZE",
    "Gaüze",
    "Gauze ",
    "Splint",
    "Crêpe Wrap",
    "crepe wrap",
    "Mask",
    "Drain",
    "",
    "y" * 101,
]
# IDs of enough critical patients and available ICU beds to repeatedly trigger fatigue for the first two doctors.
SURGE_IDS = range(100, 130)
KIND_WEIGHTS = {
    "admit": 12,
    "discharge": 8,
    "move_stock": 10,
    "set_bed_status": 3,
    "set_doctor_status": 3,
}


class RandomGenerator(random.Random):
    def key(self, max_id):
        """Return hot key 1 a third of the time, otherwise a random ID that may exceed ``max_id`` and not exist yet."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + max_id // 5 + 1)

    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def pick(self, *values):
        return self.choice(values)


def with_out_of_order_timestamps(tables):
    for request in {row["seq"]: row for row in tables["request_log"]}.values():
        request["ts"] += timedelta(hours=random.Random(request["seq"]).randint(-20, 20))
    return tables


def _generate_tables(rng):
    def make_text():
        return rng.maybe(rng.choice(EDGE_CASE_TEXTS))

    def make_admission(key):
        admitted_at = START - timedelta(
            hours=rng.choice(
                [rng.randint(0, 14), rng.randint(0, 60), rng.randint(0, 1500)]
            )
        )
        discharge_date = rng.maybe(
            admitted_at.date() + timedelta(rng.randint(-1, 6)), 0.3
        )
        status = rng.maybe(rng.pick("Active", "Transferred", *["Discharged"] * 7))
        return (
            key,
            admitted_at,
            discharge_date,
            status,
            rng.key(40),
            rng.key(8),
            rng.key(14),
        )

    def make_doctor(key):
        name = rng.maybe(
            rng.pick("Dr. Vor", "Dr. Vör Dr. 1", "Dr. " + "z" * 48, *EDGE_CASE_TEXTS)
        )
        specialization = (
            "Emergency"
            if key < 3
            else rng.maybe(rng.pick("ICU", "Surgery", "General", "ENT", "icu"))
        )
        status = rng.maybe(
            rng.pick("Available", "Available", "Busy", "On Leave", "Fatigued")
        )
        return (
            key,
            name,
            specialization,
            status,
            rng.maybe(START + timedelta(hours=rng.randint(0, 8)), 0.3),
        )

    def make_bed(key):
        bed_type = rng.pick(
            "ICU", "ICU", "ICU", "General", "Emergency", "general", "Private"
        )
        return (
            key,
            bed_type,
            rng.maybe(rng.pick("Available", "Available", "Occupied", "Maintenance")),
            rng.key(5),
        )

    def make_patient(key):
        level = "Critical" if key in (1, *SURGE_IDS) else rng.maybe(rng.choice(LEVELS))
        return (
            key,
            make_text(),
            rng.maybe(rng.randint(0, 120)),
            rng.maybe(rng.pick("Male", "Female", "Other")),
            level,
        )

    def make_inventory_item(key):
        return (
            key,
            rng.pick(0, 10, 23, 50, 80, 2**31 - 5),
            rng.pick(0, 10, 10, 80),
            rng.key(4),
            rng.key(5),
        )

    def make_notification(key):
        created_at = rng.maybe(START - timedelta(hours=rng.randint(0, 20)))
        return (
            key,
            rng.choice(EDGE_CASE_TEXTS),
            rng.maybe("Info"),
            rng.maybe(rng.pick(True, False)),
            created_at,
        )

    def make_account(username):
        role = rng.maybe(rng.pick("admin", "Admin", "doctor", "Doctor", "doctor "))
        return (
            username,
            rng.maybe(START.replace(tzinfo=timezone.utc)),
            role,
            rng.maybe(rng.key(8), 0.2),
        )

    return {
        "hospital": [
            (key, rng.choice(EDGE_CASE_TEXTS), make_text(), rng.maybe("555"))
            for key in range(1, 5)
        ],
        "ward": [
            (key, make_text(), rng.randint(1, 9), rng.key(3))
            for key in (1, 2, 3, 4, 5, 9)
        ]
        + [(6, "ICU", 1, 99)],
        "bed": [make_bed(key) for key in range(1, 25)]
        + [(key, "ICU", "Available", 1) for key in SURGE_IDS],
        "doctor": [make_doctor(key) for key in (*range(1, 9), 11)],
        "patient": [make_patient(key) for key in (*range(1, 41), *SURGE_IDS)],
        "admission": [make_admission(key) for key in range(1, 151)],
        "medical_resource": list(
            enumerate(["Gaüze", "gauze", "Splint", 'Tape 4"', "100% Cotton"], 1)
        ),
        "inventory": [make_inventory_item(key) for key in range(1, 13)],
        "notification": [make_notification(key) for key in range(1, 61)],
        "staff_account": [
            make_account(name)
            for name in ("ADMIN1", "ädmin2", "drvor1", "DrVör2", *"abcdefgh")
        ],
    }


def _generate_request_log(rng, num_requests):
    kinds = rng.choices(
        list(REQUEST_FIELDS),
        [KIND_WEIGHTS.get(kind, 2) for kind in REQUEST_FIELDS],
        k=num_requests,
    )
    log, now, next_admission_id = [], START, 151
    for index, kind in enumerate(kinds):
        now += timedelta(minutes=rng.pick(0, 0, 0, 5, 30))
        next_admission_id += kind == "admit"
        recent_admission_id = rng.pick(
            next_admission_id - rng.randint(0, 6),
            next_admission_id - rng.randint(0, 20),
            rng.key(150),
        )
        values = {
            "admission_id": (
                next_admission_id
                if kind == "admit" and rng.random() < 0.85
                else recent_admission_id
            ),
            "patient_id": rng.key(50),
            "doctor_id": rng.key(8),
            "bed_id": rng.randint(20, 30) if kind == "add_bed" else rng.key(24),
            "ward_id": rng.key(8),
            "hospital_id": rng.key(4),
            "inventory_id": rng.key(14),
            "notification_id": rng.randint(50, 75),
            "name": rng.pick("x" * 101, *EDGE_CASE_TEXTS),
            "age": rng.pick(-1, 121, *[0, 40, 120] * 4),
            "gender": rng.pick("Male", "Female", "other", "FEMALE", "M"),
            "emergency_level": rng.pick("l" * 21, *LEVELS),
            "discharge_date": now.date() - timedelta(rng.pick(0, 0, 0, 0, 1, 90)),
            "status": rng.pick(
                *["Available"] * 4,
                "Occupied",
                "Maintenance",
                "Fatigued",
                "Fatigued",
                "Busy",
                "busy",
            ),
            "bed_type": rng.pick("ICU", "ICU", "General", "Private", "Emergency"),
            "action": rng.pick("use", "use", "use", "add", "add", "USE"),
            "amount": rng.pick(0, -7, 2**31 - 1, -(2**31), *range(1, 60, 3)),
            "resource_name": rng.choice(SUPPLIES),
            "quantity": rng.pick(-1, 0, 30, 30, 60),
            "threshold_level": rng.pick(-1, 0, 10, 10, 20),
        }
        if kind == "admit" and rng.random() < 0.3:
            values |= {
                "patient_id": rng.choice(SURGE_IDS),
                "bed_id": rng.choice(SURGE_IDS),
                "doctor_id": rng.key(1),
            }
        authorized_role = "Doctor" if values["action"] == "use" else "admin"
        request = {
            name: rng.maybe(values[name], 0.02) for name in REQUEST_FIELDS[kind]
        } | {
            "seq": 7 * index - 50,
            "ts": now,
            "logged_at": now + timedelta(hours=rng.pick(0, 0, 0, 50)),
            "kind": kind,
            "role": rng.maybe(rng.pick("doctor", "Admin", *[authorized_role] * 6)),
        }
        log += [request] * rng.pick(*[1] * 15, 2, 3)
    rng.shuffle(log)
    return log


def _generate_literal(rng, field):
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_LITERALS)
    if field.values:
        return f"'{rng.pick(*field.values, *field.values, field.values[0].upper(), 'Lost')}'"
    day = f"2025-03-0{rng.randint(1, 3)}"
    string_literals = (
        r"'O''Vor\'s'",
        r"'a),(b;\\n\n\t\q'",
        "'NULL'",
        "'Crêpe 😀'",
        "'Plain'",
        f"'{'é' * rng.pick(15, 50, 101)}'",
    )
    return {
        "bigint": str(rng.randint(1, 6)),
        "int": str(rng.pick(0, 5, 10, 20, 40, 121)),
        "boolean": rng.pick("0", "1", "2"),
        "date": f"'{day}'",
        "timestamp_ntz": f"'{day} {rng.pick('00', '00', '09', '24')}:00:00'",
        "string": rng.choice(string_literals),
    }[field.type]


def _generate_insert(rng, target, fields):
    def generate_tuple():
        values = [_generate_literal(rng, field) for field in fields]
        return f"({','.join(rng.pick(*[values] * 12, values[:-1] or values, [*values, '1']))})"

    line = f"INSERT INTO {target} VALUES {','.join(generate_tuple() for _ in range(rng.randint(1, 7)))};"
    truncated_line = line[: rng.randint(len(line) // 2, len(line) - 1)]
    return rng.pick(
        *[line] * 20,
        truncated_line,
        f"  {line}",
        f"-- {line}",
        line.replace("),(", "), ("),
    )


def _generate_backup(rng, layout):
    lines = [
        "-- made up for the tests",
        "",
        "INSERT INTO `other (1)` VALUES (1,'a'),(1,'b');",
    ]
    return lines + [
        _generate_insert(rng, f"`{name}`", table.fields)
        for name, table in layout.items()
        for _ in range(2)
    ]


def _generate_patch(rng):
    table_name = rng.pick("admission", "bed", "doctor", "notification", "ward")
    fields = rng.sample(CURRENT_BACKUP_LAYOUT[table_name].fields, rng.randint(2, 4))
    return _generate_insert(
        rng,
        f"`{table_name}` ({','.join(f'`{field.name}`' for field in fields)})",
        fields,
    )
