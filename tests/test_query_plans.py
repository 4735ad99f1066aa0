"""Check the physical plan properties that the jobs need in order to scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.clinic import CLINIC_TABLES, request_log
from tests.support.tables import collect_column, settings, write_tables
from wardflow import open_database
from wardflow.cli import discover_jobs
from wardflow.model.schema import CURRENT_BACKUP_LAYOUT
from wardflow.operators.keyed import aggregate_by_key
from wardflow.operators.running import with_row_number
from wardflow.plans import reports, requests
from wardflow.quality.restore import validate_backup_rows
from wardflow.session import ROWS_PER_TASK_KEY

READ_ONLY_JOBS = [
    *(
        "emergency_readiness",
        "dashboard",
        "doctor_dashboard",
        "admission_details",
        "patient_history",
    ),
    *(
        "unadmitted_patients",
        "viewer_scope",
        "search_patients",
        "unread_notifications",
        "recent_notifications",
    ),
    *(
        "eligible_resources",
        "triage_capacity_gap",
        "validate_admissions",
        "assign_ids",
        "fatigue_breaches",
    ),
    *(
        "daily_occupancy",
        "overlapping_stays",
        "check_references",
        "check_rows",
        "dump_changes",
    ),
]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, small, capsys, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(discover_jobs()[name](spark, small), capsys)
    assert not re.findall("Cartesian|Broadcast|Python|InArrow|InPandas", plan)


def test_readiness_prunes_columns_and_pushes_down_status_filter(spark, small, capsys):
    plan_nodes = get_query_plan(
        reports.emergency_readiness(spark, small), capsys
    ).split("\n\n")
    (scan,) = [node for node in plan_nodes if "admission.parquet" in node]
    assert "EqualTo(status,Active)" in scan
    assert "ReadSchema: struct<status:string,bed_id:bigint>" in scan


@pytest.mark.parametrize(
    "job, options, pushed",
    [
        (reports.patient_history, {"patient_ids": [3, 5]}, "In(patient_id, [3,5])"),
        (reports.admission_details, {"viewer": "ash"}, "EqualTo(doctor_id,21)"),
        (reports.admission_details, {"status": "Active"}, "EqualTo(status,Active)"),
        (reports.doctor_dashboard, {"viewer": "ash"}, "EqualTo(doctor_id,21)"),
    ],
)
def test_report_filters_are_pushed_down_to_admission_scan(
    spark, tmp_path, capsys, job, options, pushed
):
    plan_nodes = get_query_plan(
        job(spark, write_tables(tmp_path, **CLINIC_TABLES), **options), capsys
    ).split("\n\n")
    scans = [node for node in plan_nodes if "admission.parquet" in node]
    assert scans and all(pushed in scan for scan in scans)


def test_reads_tuples_and_truncated_lines_in_single_scan(spark, small, capsys):
    validated_df = validate_backup_rows(
        open_database(spark, small).landing_line, CURRENT_BACKUP_LAYOUT
    )
    plan = get_query_plan(validated_df, capsys)
    assert plan.count("landing_line.parquet") == 1 and "Exchange" not in plan
    null_patterns = (
        validated_df.selectExpr(
            "reason", "line IS NULL", "cells IS NULL", "violations IS NULL"
        )
        .distinct()
        .collect()
    )
    assert set(null_patterns) == {
        (None, True, False, False),
        ("invalid", True, False, False),
        ("cut_off", False, True, True),
    }


def test_join_to_per_key_aggregate_uses_skew_join_optimization(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS seq"
    )
    with settings(spark, skew_join_conf):
        joined_df = df.join(
            aggregate_by_key(df, "key", first=F.min("seq")), "key", "left"
        )
        joined_df.toArrow()
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_running_totals_materialize_only_hot_key_rows(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS seq")
    with settings(spark, {"spark.wardflow.rowsPerTask": 1000}):
        numbered_df = with_row_number(df, "place", ["seq"], ["key"])
    assert (
        spark.read.schema("seq bigint")
        .parquet(*numbered_df.inputFiles())
        .dropna()
        .count()
        == 3000
    )


def test_low_stock_alerts_process_movements_in_bounded_partitions(
    spark, tmp_path, output
):
    inventory_rows = [(inventory_id, 50, 10, 1, 41) for inventory_id in range(6000)]
    log = request_log(
        *(("move_stock", n % 6000, "use", 4, {"role": "doctor"}) for n in range(60_000))
    )
    source = write_tables(
        tmp_path / "source",
        **{**CLINIC_TABLES, "inventory": inventory_rows},
        request_log=log,
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 4000}):
        alerts_df = requests.low_stock_alerts(spark, source, output)
    assert collect_column(alerts_df.orderBy("notification_id"), "seq") == list(
        range(54_001, 60_001)
    )
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in Path(output).glob("request_outcome/*/part-*")
        )
        < 6000
    )
