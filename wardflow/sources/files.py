"""Read and write tables as Parquet, ORC, JSON or CSV files, always using their declared schemas.

``csv`` is standard quoted CSV, where an empty field is null and ``""`` is the empty string. Quoted values may
contain line breaks, so Spark reads each file in a single task. Files larger than one input split are therefore
split into records by ``quoted_csv``, which requires a shuffle. ``escaped_csv`` avoids that shuffle by
percent-encoding line breaks, but only this library can read it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wardflow.model.database import Database
from wardflow.model.schema import TABLES, Table
from wardflow.session import get_rows_per_task
from wardflow.sources.folders import StoragePath
from wardflow.sources.quoted_csv import read_csv_records

_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}
JSON_OPTIONS = {**_TIME_OPTIONS, "ignoreNullFields": "false"}
_CSV_OPTIONS = {
    **_TIME_OPTIONS,
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COLUMNAR_FORMATS = ("parquet", "orc")
TABLE_FORMATS = (*_COLUMNAR_FORMATS, "json", "csv", "escaped_csv")
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "text": {},
    "json": JSON_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": "true"},
    "escaped_csv": _CSV_OPTIONS,
}
# The parser substitutes this sentinel for unquoted empty fields. It must differ from "", or quoted
# empty strings would also be read as null.
_CSV_NULL_OPTIONS = {"nullValue": "\uffff\ufffenull"}

_CSV_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00"}
# An empty field is read as null, so the empty string needs its own sentinel.
_CSV_EMPTY_STRING = "%"


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder}/{name}.{file_format}"


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", compress: bool = False
) -> None:
    """Write a DataFrame to a new folder so that its values round-trip exactly through ``read_table``.

    With ``compress``, text formats are gzipped. Gzip isn't splittable, so the row count per file is capped.
    """
    if file_format == "escaped_csv":
        df = df.withColumns(
            {name: _escape_csv_column(name) for name in _get_string_columns(df)}
        )
    writer = df.write.format(file_format.removeprefix("escaped_")).options(
        **_options(file_format)
    )
    if compress and file_format not in _COLUMNAR_FORMATS:
        writer.options(
            compression="gzip", maxRecordsPerFile=get_rows_per_task(df.sparkSession)
        )
    writer.save(path)


def should_compress(df: DataFrame) -> bool:
    """Return whether the row count exceeds the per-task limit. Smaller outputs are more convenient as plain text."""
    return df.count() > get_rows_per_task(df.sparkSession)


def read_table(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read one table. A malformed record fails the job that reads it."""
    if file_format == "csv" and _exceeds_split_size(spark, path):
        return read_csv_in_splits(spark, path, table)
    return read_files(spark.read.schema(table.ddl), [path], file_format)


def read_csv_in_splits(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read standard CSV with one task per input split, even if values contain line breaks."""
    options = {**_CSV_OPTIONS, **_CSV_NULL_OPTIONS, "mode": "FAILFAST"}
    return read_csv_records(spark, path, table.columns).select(
        F.inline(F.array(F.from_csv("record", table.ddl, options)))
    )


def read_files(
    reader: DataFrameReader, paths: list[str], file_format: str
) -> DataFrame:
    """Read files written by ``write_table``, using a reader already configured with their schema."""
    options = {
        **_options(file_format),
        **(_CSV_NULL_OPTIONS if file_format == "csv" else {}),
        "mode": "FAILFAST",
    }
    df = reader.options(**options).load(paths, file_format.removeprefix("escaped_"))
    if file_format == "escaped_csv":
        df = df.withColumns(
            {name: _unescape_csv_column(name) for name in _get_string_columns(df)}
        )
    return df


def read_tables(spark: SparkSession, folder: str, *formats: str) -> Database:
    """Open the tables stored in ``folder`` as ``<table>.<format>``, optionally restricted to ``formats``."""
    return Database(lambda name: find_table(spark, folder, TABLES[name], *formats))


def find_table(
    spark: SparkSession, folder: str, table: Table, *formats: str
) -> DataFrame:
    """Read ``<folder>/<table>.<format>`` in the first of ``formats`` that exists, trying all formats by default."""
    for file_format in formats or TABLE_FORMATS:
        path = table_path(folder, table.name, file_format)
        if StoragePath(spark, path).exists():
            return read_table(spark, path, table, file_format)
    raise FileNotFoundError(f"table {table.name} is missing from {folder}")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {f.type}) AS {f.name}" for f in table.fields)
    )


def to_json_record(*columns: str | Column) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def _exceeds_split_size(spark: SparkSession, path: str) -> bool:
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if StoragePath(spark, path).size() <= max_split_bytes:
        return False
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .select("length")
        .where(F.col("length") > max_split_bytes)
        .isEmpty()
    )


def _options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def _escape_csv_column(name: str) -> Column:
    text = F.col(name)
    for character, escape in _CSV_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.when(F.col(name) == "", _CSV_EMPTY_STRING).otherwise(text)


def _unescape_csv_column(name: str) -> Column:
    text = F.col(name)
    for character, escape in reversed(_CSV_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return F.when(F.col(name) == _CSV_EMPTY_STRING, "").otherwise(text)
