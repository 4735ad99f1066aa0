"""Test parsing of backups and request bodies. All input lines, valid or corrupted, are synthetic."""

import json
import re
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tests.support.tables import collect_column, make_database, collect_tuples
from wardflow.model.schema import NOTIFICATION, OLD_BACKUP_LAYOUT, STORED_TABLES
from wardflow.quality import migration, restore
from wardflow.sources.dumps import parse_dump_tuples


def make_landing_rows(lines, feed, site="north"):
    return [
        (f"{site}/{feed}", line_no, site, feed, line)
        for line_no, line in enumerate(lines, 1)
    ]


def parse_cells(spark, *lines):
    tuples_df = parse_dump_tuples(
        make_database(
            spark, landing_line=make_landing_rows(lines, "dump_new")
        ).landing_line
    )
    return collect_column(tuples_df.orderBy("line_no", "tuple_no"), "cells")


def test_unescapes_strings_and_ignores_quoted_delimiters(spark):
    line = r"INSERT INTO `t` VALUES (1,NULL,'NULL','',''''),(-07,'a),(b;','\\n\n\q\'','it''s \\','\'''');"
    assert parse_cells(spark, line) == [
        ["1", None, "NULL", "", "'"],
        ["-07", "a),(b;", "\\n\nq'", "it's \\", "''"],
    ]


def test_truncated_or_malformed_lines_yield_no_rows(spark):
    valid_line = "INSERT INTO `t` VALUES (1,'a'),(2,'b');"
    malformed_lines = [
        valid_line[:-1],
        valid_line[:-4],
        f" {valid_line}",
        f"{valid_line} ",
        f"{valid_line}\n",
        f"-- {valid_line}",
        valid_line.lower(),
        valid_line * 2,
    ]
    malformed_lines += [
        valid_line.replace(",", ", "),
        valid_line.replace("2", "2.5"),
        valid_line.replace("'b'", r"'b\'"),
    ]
    assert parse_cells(spark, *malformed_lines) == []


def test_parses_very_long_lines_without_truncation(spark):
    many_tuples = ",".join(f"({n})" for n in range(30_000))
    long_text = r"a\'''" * 40_000
    assert (
        len(
            parse_cells(
                spark,
                f"INSERT INTO `t` VALUES {many_tuples};",
                f"INSERT INTO `t` VALUES {many_tuples}",
            )
        )
        == 30_000
    )
    assert parse_cells(spark, f"INSERT INTO `t` VALUES ('{long_text}');") == [
        ["a''" * 40_000]
    ]


@examples(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.none() | st.text("'\\nrt\n\r\t(),;é😀\u2028 "), min_size=1),
        min_size=1,
    ),
    st.booleans(),
)
def test_arbitrary_text_round_trips_through_backup(spark, rows, use_doubled_quotes):
    escapes = {
        "\\": r"\\",
        "\n": r"\n",
        "\r": r"\r",
        "\t": r"\t",
        "'": "''" if use_doubled_quotes else r"\'",
    }

    def to_sql_literal(value):
        return (
            "NULL" if value is None else f"'{value.translate(str.maketrans(escapes))}'"
        )

    values = ",".join(f"({','.join(map(to_sql_literal, row))})" for row in rows)
    assert parse_cells(spark, f"INSERT INTO `t` VALUES {values};") == rows


def format_backup(tables):
    def to_sql_literal(value):
        return (
            "NULL"
            if value is None
            else str(int(value)) if isinstance(value, int) else f"'{value}'"
        )

    values_by_table = {
        name: ",".join(f"({','.join(map(to_sql_literal, row))})" for row in rows)
        for name, rows in tables.items()
    }
    return "".join(
        f"-- table {name}\r\nINSERT INTO `{name}` VALUES {values};\r\n"
        for name, values in values_by_table.items()
    )


@pytest.mark.side_by_side
def test_old_backup_is_migrated_on_import_and_rejected_under_current_layout(
    spark, tmp_path
):
    path = tmp_path / "backup.sql"
    path.write_text(format_backup({"doctor": [(21, "Dr. Ash", "ICU", "Busy")]}))
    assert collect_tuples(
        restore.read_backup(spark, str(path), OLD_BACKUP_LAYOUT).doctor
    ) == [(21, "Dr. Ash", "ICU", "Busy", None)]
    with pytest.raises(ValueError, match="damaged.*doctor.*arity"):
        restore.read_backup(spark, str(path))


def test_upgrade_tables_is_idempotent(spark):
    legacy_tables = {
        "admission": spark.createDataFrame(
            [(1, date(2024, 5, 6))], "admission_id int, admission_date date"
        ),
        "staff_account": spark.createDataFrame(
            [("ash", None)], "username string, created_at timestamp"
        ),
    }
    upgraded_once = migration.upgrade_tables(spark, legacy_tables)
    upgraded_twice = migration.upgrade_tables(
        spark, {table.name: upgraded_once[table.name] for table in STORED_TABLES}
    )
    for db in (upgraded_once, upgraded_twice):
        assert collect_tuples(db.admission, "admission_date", "status") == [
            (datetime(2024, 5, 6), "Active")
        ]
        assert collect_tuples(db.staff_account) == [("ash", None, "admin", None)]
        assert db.notification.isEmpty()


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.createDataFrame(
        [(1, "low", None)], "notification_id bigint, message string, type string"
    )
    as_of = datetime(2025, 7, 1, 3)
    assert collect_tuples(
        migration.conform_to_schema(df, NOTIFICATION.fields, as_of)
    ) == [(1, "low", None, False, as_of)]
    with pytest.raises(ValueError, match="as_of"):
        migration.conform_to_schema(df, NOTIFICATION.fields)


JSON_BODY_CASES = {
    ' {"bed_id": 7, "status": "a\\"\\u00e9", "note": {"k": 1, "k": 2}} ': (
        "ok",
        7,
        'a"é',
    ),
    '{"bed\\u005fid": "-007", "status": "12"}': ("ok", -7, "12"),
    '{"bed_id": null, "bed_id": 9223372036854775807, "status": ""}': (
        "ok",
        2**63 - 1,
        "",
    ),
    '{"bed_id": 7, "status": "x", "status": null}': "missing_field",
    '{"BED_ID": 7, "status": 5}': "missing_field",
    '{"bed_id": 7, "status": 12}': "wrong_type",
    '{"bed_id": 7, "status": {"k": 1, "k": 2}}': "wrong_type",
    '{"bed_id": 7.0, "status": "x"}': "wrong_type",
    '{"bed_id": 1e2, "status": "x"}': "wrong_type",
    '{"bed_id": "7\\n", "status": "x"}': "wrong_type",
    '{"bed_id": "+7", "status": "x"}': "wrong_type",
    '{"bed_id": 9223372036854775808, "status": "x"}': "wrong_type",
    '{"bed_id": 7, "status": "x"} x': "bad_json",
    '{"bed_id": 7, "status": "x"}]': "bad_json",
    '{"bed_id": 7, "status": "x"},{"reached":true}]': "bad_json",
    '{"bed_id": 7, "status": "x",}': "bad_json",
    '{"bed_id": 07, "status": "x"}': "bad_json",
    '{"bed_id": NaN, "status": "x"}': "bad_json",
    '{"bed_id": 7, "status": "x", "note": "\\q"}': "bad_json",
    "{'bed_id': 7, 'status': 'x'}": "bad_json",
    '""': "bad_json",
    "  ": "bad_json",
}
