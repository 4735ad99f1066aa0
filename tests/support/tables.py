"""Helpers for comparing small tables and converting them between Python, Parquet, Spark and DuckDB."""

from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardflow import Database
from wardflow.model.schema import DOCTOR_USER_MAP, TABLES

TABLE_NAMES = [name for name in TABLES if name != DOCTOR_USER_MAP.name]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in schema order, or from dicts that may omit columns."""
    table = TABLES[table_name]
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(directory, **tables):
    """Write every database table to Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_NAMES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_tables(directory):
    return {
        name: pq.read_table(f"{directory}/{name}.parquet").to_pylist()
        for name in TABLE_NAMES
    }


def make_database(spark, **tables):
    """Create an in-memory database; omitted tables are empty."""
    return Database(
        lambda name: spark.createDataFrame(
            to_arrow_table(name, tables.get(name, [])), TABLES[name].ddl
        )
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def collect_column(df, column):
    return [row[column] for row in collect_dicts(df)]


def get_max_partition_size(df):
    return max(
        Counter(
            collect_column(df.selectExpr("*", "spark_partition_id() AS task"), "task")
        ).values()
    )


def run_sql(directory, sql, tables=TABLE_NAMES):
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalize_value(value[key])) for key in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets: order is ignored, but duplicate counts must match."""
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    summary = f"{len(unexpected)} unexpected, e.g. {unexpected[:2]}; {len(missing)} missing, e.g. {missing[:2]}"
    assert len(unexpected) + len(missing) == 0, summary


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
