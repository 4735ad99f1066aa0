"""Split standard CSV files into records in parallel, even when quoted values contain line breaks.

Quotes inside a value are escaped by doubling, so a line break ends a record if and only if an even number of
quotes precedes it. Quote parity is computed per file split and propagated by a running sum over the splits.
Only the lines of multiline records are grouped and reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.sql import quoted

_SPLIT_KEY_COLUMNS = ["file", "split"]


def read_csv_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read UTF-8 CSV files as raw ``record`` strings, dropping line terminators, empty lines and header rows.

    The job fails if a file's header doesn't match ``header`` or the file ends inside a quoted value.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
    )
    split_counts = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.sum("toggles").alias("toggles")
    )
    split_offsets = split_counts.selectExpr(
        *_SPLIT_KEY_COLUMNS,
        "sum(toggles) OVER (PARTITION BY file ORDER BY split) - toggles AS carried",
    )
    split_window = "OVER (PARTITION BY file, split ORDER BY place)"
    lines_with_counts = lines.join(split_offsets, _SPLIT_KEY_COLUMNS).selectExpr(
        "*",
        f"carried + sum(toggles) {split_window} - toggles AS earlier",
        f"split = 0 AND row_number() {split_window} = 1 AS heads",
    )

    is_single_line = "earlier % 2 = 0 AND toggles = 0"
    # Every line of the n-th multiline record is preceded by 2n or 2n + 1 lines with an odd quote count.
    multiline_groups = lines_with_counts.where(f"NOT ({is_single_line})").groupBy(
        "file", F.expr("earlier div 2")
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(split, place, line))).line, '\\n')"
    )
    multiline_records = multiline_groups.agg(
        F.expr(concat_expr).alias("line"),
        F.max("heads").alias("heads"),
        F.sum("toggles").alias("toggles"),
    )
    columns = "file", "line", "heads", "toggles"
    records = (
        lines_with_counts.where(is_single_line)
        .select(*columns)
        .unionByName(multiline_records.select(*columns))
    )
    records = records.withColumn(
        "record",
        F.expr("if(endswith(line, '\\r'), left(line, length(line) - 1), line)"),
    )

    normalized_header = """lower(translate(record, '"\\uFEFF', ''))"""
    is_data = (
        F.when(
            F.col("toggles") % 2 == 1, _raise_csv_error("ends inside a quoted value")
        )
        .when(
            F.expr(f"heads AND {normalized_header} <> {quoted(','.join(header))}"),
            _raise_csv_error("has another header"),
        )
        .otherwise(F.expr("NOT heads AND record <> ''"))
    )
    return records.where(is_data).select("record")


def _raise_csv_error(reason: str) -> Column:
    return F.raise_error(F.concat(F.lit("the CSV file "), "file", F.lit(f" {reason}")))
