"""The collection of tables that operators read, and the row-level change sets they return."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.model.schema import REQUEST_FIELDS, TABLES

DELETED_COLUMN = "_deleted"

# Changed rows by table name: all of the table's columns plus ``DELETED_COLUMN``, at most one row per primary key.
Changes = dict[str, DataFrame]


def mark_as_upserts(df: DataFrame) -> DataFrame:
    """Mark full rows as upserts by setting the deletion flag to false."""
    return df.withColumn(DELETED_COLUMN, F.lit(False))


def upsert_rows(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, using the target's first column as the primary key."""
    primary_key = target_df.columns[0]
    return target_df.join(
        updates_df.select(primary_key), primary_key, "left_anti"
    ).unionByName(updates_df)


def apply_table_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the table with the inserts, updates and deletes applied."""
    return (
        upsert_rows(mark_as_upserts(target_df), changes_df)
        .where(f"NOT {DELETED_COLUMN}")
        .drop(DELETED_COLUMN)
    )


class Database:
    """An immutable collection of the declared tables, loaded lazily on access: ``db.bed`` or ``db["bed"]``."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Database:
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"no table is declared as {name!r}")
        return self[name]

    def replace(self, **tables: DataFrame) -> Database:
        return Database(lambda name: tables[name] if name in tables else self[name])

    def narrowed(self, column: str, condition: Column) -> Database:
        """Filter every table that has ``column`` by ``condition``, leaving the other tables unchanged."""
        return Database(
            lambda name: (
                self[name].where(condition)
                if column in self[name].columns
                else self[name]
            )
        )

    def apply(self, changes: Mapping[str, DataFrame]) -> Database:
        """Return a new database with the changes applied. Nothing is written to storage."""
        return self.replace(
            **{
                name: apply_table_changes(self[name], changes_df)
                for name, changes_df in changes.items()
            }
        )

    @property
    def active_admissions(self) -> DataFrame:
        return self.admission.where("status = 'Active'")

    def deliveries(self, *kinds: str) -> DataFrame:
        """Return logged requests of the given kinds with their kind-specific fields, including duplicate deliveries."""
        fields = [field for kind in kinds for field in REQUEST_FIELDS[kind]]
        if "move_stock" in kinds:
            fields.append("role")
        return self.request_log.where(F.col("kind").isin(*kinds)).select(
            "seq", "ts", "kind", *dict.fromkeys(fields)
        )

    def requests(self, *kinds: str) -> DataFrame:
        """Return deduplicated requests of the given kinds. Partial aggregation drops duplicates before the shuffle."""
        return self.deliveries(*kinds).distinct()
