"""A single large CSV file with quoted newlines must load losslessly across multiple tasks."""

import csv
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.crowded import EDGE_CASE_TEXTS
from tests.support.tables import (
    assert_same_rows,
    make_database,
    collect_dicts,
    collect_tuples,
)
from wardflow.model.schema import DOCTOR, WARD
from wardflow.sources import files

pytestmark = pytest.mark.side_by_side

CSV_FRAGMENTS = [
    "ICU",
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    '"\n"',
    "7,looks like,1,1\n",
    "é😀",
    " ",
    "\\",
    "#",
]


def in_small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_loads_losslessly_across_partitions(spark, tmp_path, line_end):
    in_small_splits(spark)
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 6))), n % 9, None)
        for n in range(3000)
    ]
    rows.insert(1500, (-1, "a value\nthat spans\nseveral splits " * 500, 1, 1))
    with (tmp_path / "ward.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([WARD.columns, *rows])
    wards = files.read_tables(spark, str(tmp_path)).ward
    assert_same_rows(collect_tuples(wards), rows)
    assert len(set(collect_tuples(wards, F.spark_partition_id()))) > 4


def test_multi_file_round_trip_preserves_null_empty_and_typed_values(spark, output):
    texts = [*EDGE_CASE_TEXTS, *CSV_FRAGMENTS, None, "a\0b", "﻿"]
    rows = [
        (n, text, text, None, datetime(2025, 3, 30, 2, 30))
        for n, text in enumerate(texts)
    ]
    db = make_database(spark, doctor=rows)
    files.write_table(db.doctor.repartition(3), output, "csv")
    assert_same_rows(
        collect_dicts(files.read_csv_in_splits(spark, output, DOCTOR)),
        collect_dicts(db.doctor),
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            'ward_id,ward_type,capacity,hospital_id\n1,"open\n2,ICU,1,1\n',
            "ends inside a quoted value",
        ),
        ("ward_id,capacity,ward_type,hospital_id\n1,2,3,1\n", "has another header"),
        ("ward_id,ward_type,capacity,hospital_id\n1,ICU,many,1\n", "MALFORMED"),
    ],
)
def test_malformed_csv_raises_descriptive_error(spark, tmp_path, content, complaint):
    (tmp_path / "ward.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        files.read_csv_in_splits(spark, str(tmp_path / "ward.csv"), WARD).collect()
