"""Tests for file, relational database and snapshot storage."""

import csv
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.clinic import CLINIC_TABLES
from tests.support.crowded import EDGE_CASE_TEXTS
from tests.support.tables import (
    assert_same_rows,
    make_database,
    collect_dicts,
    settings,
    collect_tuples,
    write_tables,
)
from wardflow import open_database
from wardflow.model.database import DELETED_COLUMN
from wardflow.model.database import mark_as_upserts
from wardflow.model.schema import (
    ADMISSION,
    DOCTOR,
    DOCTOR_USER_MAP,
    NOTIFICATION,
    STAFF_ACCOUNT,
    WARD,
)
from wardflow.plans import requests, upkeep
from wardflow.sources import files, snapshots
from wardflow.sources.folders import ScratchDir, generate_temp_path, get_shared_folder
from wardflow.sources.snapshots import DraftSnapshot, Snapshot

TEXTS = [
    *EDGE_CASE_TEXTS,
    None,
    "%",
    "%0A",
    '"',
    '""',
    "\\",
    "\\N",
    "#1",
    "\t",
    "a\0b",
    "\ufeff",
    ",",
    '\\"',
]
SAMPLE_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 1, 123456)
EDGE_CASE_ROWS = {
    DOCTOR: [
        (2**63 - 1 - n, text, text, None, SAMPLE_TIMESTAMP)
        for n, text in enumerate(TEXTS)
    ],
    STAFF_ACCOUNT: [
        (text, SAMPLE_TIMESTAMP.replace(tzinfo=timezone.utc), text, n or None)
        for n, text in enumerate(TEXTS)
    ],
    ADMISSION: [(-(2**63), datetime(2025, 1, 1), date(2025, 1, 2), None, 1, 2, 3)],
    NOTIFICATION: [
        (n, "", None, flag, None) for n, flag in enumerate([True, False, None])
    ],
    DOCTOR_USER_MAP: [("ash", 21)],
    WARD: [],
}


@pytest.fixture(scope="module")
def awkward(spark):
    return make_database(
        spark, **{table.name: rows for table, rows in EDGE_CASE_ROWS.items()}
    )


@pytest.mark.parametrize(
    "file_format", ["csv", "escaped_csv", "json", "parquet", "orc"]
)
def test_file_round_trip_preserves_all_values(spark, awkward, output, file_format):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        for table in EDGE_CASE_ROWS:
            files.write_table(
                awkward[table.name],
                files.table_path(output, table.name, file_format),
                file_format,
            )
            loaded = open_database(spark, output)[table.name]
            assert_same_rows(collect_dicts(loaded), collect_dicts(awkward[table.name]))


def test_csv_is_compatible_with_standard_reader_and_writer(spark, tmp_path, output):
    names = [
        "%",
        "Lot%25A",
        "Saline 0.9%",
        'two\nlines, "quoted"',
        " back\\slash ",
        None,
    ]
    lines = [
        WARD.columns,
        *([str(key), name or "", "1", "1"] for key, name in enumerate(names)),
    ]
    with (tmp_path / "ward.csv").open("w", newline="") as file:
        csv.writer(file).writerows(lines)
    wards = open_database(spark, str(tmp_path)).ward
    assert sorted(collect_tuples(wards, "ward_id", "ward_type")) == list(
        enumerate(names)
    )

    files.write_table(wards, output, "csv")
    assert [
        line
        for part in Path(output).glob("part-*")
        for line in csv.reader(part.open(newline=""))
    ] == lines


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(FileNotFoundError, match="table ward is missing"):
        files.read_tables(spark, output)["ward"]


@pytest.mark.parametrize(
    "file_format, text",
    # Intentionally malformed: capacity is not numeric.
    [
        ("csv", "ward_id,ward_type,capacity,hospital_id\n1,ICU,many,1\n"),
        ("json", '{"ward_id": 1, "capacity": "many"}\n'),
    ],
)
def test_malformed_record_fails_the_read(spark, tmp_path, file_format, text):
    (tmp_path / f"ward.{file_format}").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        files.read_tables(spark, str(tmp_path), file_format).ward.collect()


def test_active_admissions_are_written_to_separate_partition(spark, output):
    draft = DraftSnapshot.open(spark, output)
    draft.replace(
        "admission", make_database(spark, **CLINIC_TABLES).admission.coalesce(1)
    )
    statuses = (
        set(pq.read_table(part)["status"].to_pylist())
        for part in Path(output).rglob("part-*")
    )
    assert sorted(statuses, key=len) == [{"Active"}, {"Discharged", "Transferred"}]


def test_active_admissions_scan_prunes_other_partitions(spark, output):
    admissions = make_database(spark, **CLINIC_TABLES).admission
    draft = DraftSnapshot.open(spark, output)
    draft.replace("admission", admissions)
    draft.merge(
        "admission",
        mark_as_upserts(
            admissions.where("admission_id = 62").replace("Active", "Discharged")
        ),
    )
    assert draft.publish().read("admission").count() == 4
    for part in Path(output).glob("admission/*/apart=false/part-*"):
        # Deliberately corrupt the file so that the scan fails if it isn't pruned.
        part.write_bytes(b"not parquet")
    assert [
        row.admission_id
        for row in open_database(spark, output).active_admissions.collect()
    ] == [63]


def test_partitioned_table_supports_empty_writes_and_appends(spark, output):
    admissions = make_database(spark, **CLINIC_TABLES).admission.replace(
        "Transferred", None
    )
    draft = DraftSnapshot.open(spark, output)
    draft.replace("admission", admissions.limit(0))
    assert (
        draft.read("admission").dtypes == admissions.dtypes
        and draft.read("admission").isEmpty()
    )
    draft.replace("admission", admissions.where("admission_id > 62"))
    assert_same_rows(
        collect_dicts(draft.read("admission")),
        collect_dicts(admissions.where("admission_id > 62")),
    )
    draft.append("admission", admissions.where("admission_id <= 62"))
    assert_same_rows(collect_dicts(draft.read("admission")), collect_dicts(admissions))


def test_readers_have_snapshot_isolation(spark, output):
    first_draft = DraftSnapshot.open(spark, output)
    first_draft.replace_all({"a": spark.range(1), "b": spark.range(2)})
    pinned = first_draft.publish()

    DraftSnapshot.open(spark, output).replace("a", spark.range(10))
    assert Snapshot.open(spark, output).read("a").count() == 1

    second_draft = DraftSnapshot.open(spark, output)
    second_draft.append("a", spark.range(5))
    second_draft.publish(note="done")
    latest = Snapshot.open(spark, output)
    assert (latest.version, latest.marks) == (2, {"note": "done"})
    assert (
        latest.read("a").count(),
        latest.read("b").count(),
        pinned.read("a").count(),
    ) == (6, 2, 1)


def test_second_concurrent_writer_fails_to_publish(spark, output):
    first_draft = DraftSnapshot.open(spark, output)
    second_draft = DraftSnapshot.open(spark, output)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_job_can_publish_in_place_but_not_upstream_of_its_source(
    spark, tmp_path, output
):
    source = write_tables(tmp_path / "source", **CLINIC_TABLES)
    upkeep.expire_fatigue(spark, source, output)
    with pytest.raises(ValueError, match="is built on"):
        upkeep.reset_census(spark, output, source)
    upkeep.reset_census(spark, source, source)
    db = open_database(spark, source)
    assert (db.patient.count(), db.ward.count()) == (0, 3)


def test_merge_compacts_large_table_only_after_many_changes(spark, output):
    def merge_and_publish(changes):
        draft = DraftSnapshot.open(spark, output)
        draft.merge(
            "t", changes, initial=spark.range(20_000).selectExpr("id", "id AS value")
        )
        return draft.publish()

    def make_changes(*rows):
        return spark.createDataFrame(
            rows, f"id bigint, value bigint, {DELETED_COLUMN} boolean"
        ).coalesce(1)

    base_paths = merge_and_publish(make_changes((0, -1, False))).paths("t")
    merge_and_publish(make_changes((1, None, True), (2, None, True), (-1, 7, False)))
    patched = merge_and_publish(make_changes((2, 22, False), (-1, None, True)))
    assert patched.paths("t") == base_paths
    assert [
        pq.read_table(f"{output}/{folder}").num_rows
        for folder in patched.tables["t"].changes
    ] == [3, 2]
    assert sorted(collect_tuples(patched.read("t").where("id < 4"))) == [
        (0, -1),
        (2, 22),
        (3, 3),
    ]

    merge_and_publish(
        spark.range(4, 15_000).selectExpr(
            "id", "-id AS value", f"false AS {DELETED_COLUMN}"
        )
    )
    compacted = merge_and_publish(make_changes((3, None, True)))
    assert compacted.paths("t") != base_paths and compacted.tables["t"].changes == []
    assert sorted(collect_tuples(compacted.read("t").where("id < 5"))) == [
        (0, -1),
        (2, 22),
        (4, -4),
    ]


def test_append_compaction_preserves_rows_and_columns(spark, output, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS", 4)
    draft = DraftSnapshot.open(spark, output)
    draft.append("log", spark.range(1).selectExpr("id", "'first' AS note"))
    for row_id in range(1, 9):
        draft.append("log", spark.range(row_id, row_id + 1))
    log_df = draft.read("log", spark.range(0).selectExpr("id", "'' AS note").schema)
    assert len(draft.paths("log")) <= 4
    assert sorted(collect_tuples(log_df)) == [
        (0, "first"),
        *((row_id, None) for row_id in range(1, 9)),
    ]


def test_temp_paths_use_shared_folder_and_scratch_dir_discards_only_its_own_files(
    spark,
):
    assert generate_temp_path(spark, "output").startswith(get_shared_folder(spark))
    retained_dir = ScratchDir(spark)
    discarded_dir = ScratchDir(spark)
    paths = [
        Path(scratch.save(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        for scratch in (retained_dir, discarded_dir)
    ]
    discarded_dir.discard()
    assert [path.exists() for path in paths] == [True, False]
