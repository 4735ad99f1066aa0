"""Versioned snapshots with atomic multi-table commits.

Spark writes table data to immutable directories. A small manifest, written last, lists the
directories that make up a version::

    <root>/versions/0000000007.json
    <root>/<table>/<unique name>/part-*.parquet

Readers use the latest manifest, so they never see the partial output of a failed run, and no
cleanup is needed before the next run. Each root supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.model.database import DELETED_COLUMN, apply_table_changes
from wardflow.operators.keyed import first_row_per_key, union_by_name
from wardflow.session import map_concurrently
from wardflow.sources.files import read_files, write_table
from wardflow.sources.folders import StoragePath, write_and_reopen

# Rewrite a table once its accumulated deltas exceed this fraction of its base size.
COMPACTION_THRESHOLD = 0.2
# When a table that gains a directory per run reaches this many, compact the smaller half of them.
MAX_FOLDERS = 32
# Predicates for the few rows that most jobs query. A separate partition lets readers prune the rest.
PARTITION_PREDICATES = {"admission": "status <=> 'Active'"}
_PARTITION_COLUMN = "apart"


def get_manifest_path(root: str, version: int | None = None) -> str:
    """Return the manifest path for a version, or a glob for all manifests if no version is given."""
    return f"{root}/versions/{'*' if version is None else f'{version:010d}'}.json"


@dataclass(frozen=True)
class TableFiles:
    """A table's data directories, relative to the root. Each delta in ``changes`` overrides all earlier data.

    ``split_by`` is the predicate, if any, that partitions the table's single base directory.
    """

    schema: dict[str, Any]
    folders: list[str]
    changes: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    split_by: str | None = None


class Snapshot:
    """One version of the tables under a root. ``marks`` tracks the progress of the jobs that wrote it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: Mapping[str, TableFiles],
        marks: Mapping[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest version, or an empty version 0 if nothing has been published."""
        return cls._read(
            spark, root, StoragePath(spark, get_manifest_path(root)).last_match()
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str, version: int) -> Self:
        """Load a specific version. Its tables stay readable as long as their directories are retained."""
        return cls._read(
            spark,
            root,
            StoragePath(spark, get_manifest_path(root, version)) if version else None,
        )

    @classmethod
    def _read(
        cls, spark: SparkSession, root: str, location: StoragePath | None
    ) -> Self:
        if location is None:
            return cls(spark, root, 0, {}, {})
        manifest = json.loads(location.read_text())
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return cls(spark, root, manifest["version"], tables, manifest["marks"])

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, defaulting to the schema it was last written with."""
        files = self.tables[name]
        schema = schema or StructType.fromJson(files.schema)
        if files.split_by:
            partitioned_df = self.spark.read.schema(
                StructType([*schema]).add(_PARTITION_COLUMN, "boolean")
            ).parquet(*self.paths(name))
            # Always true, but lets the optimizer turn a filter on the predicate into partition pruning.
            df = partitioned_df.where(f"{_PARTITION_COLUMN} = ({files.split_by})").drop(
                _PARTITION_COLUMN
            )
        else:
            reader = self.spark.read.schema(schema).option(
                "recursiveFileLookup", "true"
            )
            df = read_files(reader, self.paths(name), files.file_format)
        return (
            apply_table_changes(df, self._read_changes(files)) if files.changes else df
        )

    def changes_since(self, previous: Snapshot, name: str) -> DataFrame | None:
        """Return a table's deltas since ``previous``, or None if there are none or it changed in any other way."""
        old = previous.tables.get(name)
        new = self.tables.get(name)
        if (
            old
            and new
            and old != new
            and old == replace(new, changes=new.changes[: len(old.changes)])
        ):
            return self._read_changes(
                replace(new, changes=new.changes[len(old.changes) :])
            )
        return None

    def frozen(self) -> Snapshot:
        """Return a copy of the current state that is unaffected by later writes."""
        return Snapshot(self.spark, self.root, self.version, self.tables, self.marks)

    def folders(self) -> set[str]:
        """Return all directories referenced by this version, relative to the root."""
        return {
            folder
            for files in self.tables.values()
            for folder in (*files.folders, *files.changes)
        }

    def _read_changes(self, files: TableFiles) -> DataFrame:
        schema = StructType.fromJson(files.schema).add(DELETED_COLUMN, "boolean")
        deltas = [
            self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
            for folder in files.changes
        ]
        changes_with_age = union_by_name(
            delta.withColumn("_age", F.lit(age))
            for age, delta in enumerate(reversed(deltas))
        )
        return (
            first_row_per_key(changes_with_age, schema.names[:1], ["_age"]).drop("_age")
            if deltas[1:]
            else deltas[0]
        )


class DraftSnapshot(Snapshot):
    """The uncommitted next version. It reads its own writes; other readers see them after ``publish``."""

    def __init__(self, *version: Any) -> None:
        super().__init__(*version)
        self.made: list[str] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        compress: bool = False,
    ) -> None:
        """Overwrite a table. If ``compress`` is set, text formats are gzipped."""
        folder = self._new_folder(name)
        partition_predicate = (
            PARTITION_PREDICATES.get(name) if file_format == "parquet" else None
        )
        if partition_predicate:
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, F.expr(partition_predicate)
            ).sortWithinPartitions(_PARTITION_COLUMN, df.columns[0])
            partitioned_df.write.parquet(
                f"{self.root}/{folder}", partitionBy=_PARTITION_COLUMN
            )
        else:
            write_table(df, f"{self.root}/{folder}", file_format, compress)
        self.tables[name] = TableFiles(
            df.schema.jsonValue(),
            [folder],
            file_format=file_format,
            split_by=partition_predicate,
        )

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        map_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name], file_format),
            tables,
        )

    def append(
        self, name: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add rows to an append-only table and return a DataFrame that reads just the new rows.

        If ``columns`` is given, the table exposes only those; the returned DataFrame keeps all columns.
        """
        folder = self._new_folder(name)
        appended_df = write_and_reopen(self.spark, df, f"{self.root}/{folder}")
        self._add_folder(name, (df.select(*columns) if columns else df).schema, folder)
        return appended_df

    def append_routed(
        self, df: DataFrame, route_column: str, columns: Mapping[str, list[str]]
    ) -> None:
        """In one pass, append each row to the table named in ``route_column``, using that table's columns."""
        folder = self._new_folder("routed")
        df.write.parquet(f"{self.root}/{folder}", partitionBy=route_column)
        for name, table_columns in columns.items():
            partition_dir = f"{folder}/{route_column}={name}"
            schema = StructType([df.schema[column] for column in table_columns])
            has_rows = StoragePath(self.spark, f"{self.root}/{partition_dir}").exists()
            self._add_folder(name, schema, partition_dir if has_rows else None)

    def merge(
        self, name: str, changes: DataFrame, initial: DataFrame | None = None
    ) -> None:
        """Merge upserts and deletes into a table. A new table starts from ``initial``, or empty.

        The first merge writes the full table. Later merges write only a delta until compaction is due,
        so a small batch rewrites neither a large table nor earlier deltas. Deltas are sorted by key
        within partitions, which enables data skipping for selective reads.
        """
        files = self.tables.get(name)
        if files:
            current_df = self.read(name)
        else:
            current_df = (
                changes.drop(DELETED_COLUMN).limit(0) if initial is None else initial
            )
        changes = changes.select(
            *current_df.columns, DELETED_COLUMN
        ).sortWithinPartitions(current_df.columns[0])
        if files is None or self._needs_rewrite(files):
            self.replace(name, apply_table_changes(current_df, changes))
            return
        if len(files.changes) >= MAX_FOLDERS:
            files = replace(
                files, changes=[self._write(name, self._read_changes(files))]
            )
        self.tables[name] = replace(
            files, changes=[*files.changes, self._write(name, changes)]
        )

    def publish(self, **marks: Any) -> Snapshot:
        """Atomically commit all pending writes as a new version."""
        snapshot = Snapshot(
            self.spark, self.root, self.version + 1, self.tables, self.marks | marks
        )
        manifest = {
            "version": snapshot.version,
            "tables": {
                name: asdict(files) for name, files in sorted(snapshot.tables.items())
            },
            "marks": snapshot.marks,
        }
        StoragePath(self.spark, get_manifest_path(self.root, snapshot.version)).publish(
            json.dumps(manifest).encode()
        )
        return snapshot

    def _new_folder(self, name: str) -> str:
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        self.made.append(folder)
        return folder

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        write_table(df, f"{self.root}/{folder}")
        return folder

    def _add_folder(self, name: str, schema: StructType, folder: str | None) -> None:
        existing_files = self.tables.get(name, TableFiles({}, []))
        folders = (
            self._merge_smallest(name)
            if len(existing_files.folders) >= MAX_FOLDERS
            else existing_files.folders
        )
        folders = [*folders, folder] if folder else folders
        self.tables[name] = replace(
            existing_files, schema=schema.jsonValue(), folders=folders, split_by=None
        )

    def _merge_smallest(self, name: str) -> list[str]:
        folders_by_size = sorted(self.tables[name].folders, key=self._size)
        small_folders = folders_by_size[: MAX_FOLDERS // 2]
        large_folders = folders_by_size[MAX_FOLDERS // 2 :]
        paths = (f"{self.root}/{folder}" for folder in small_folders)
        df = self.spark.read.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)
        return [*large_folders, self._write(name, df)]

    def _needs_rewrite(self, files: TableFiles) -> bool:
        return sum(map(self._size, files.changes)) > COMPACTION_THRESHOLD * sum(
            map(self._size, files.folders)
        )

    def _size(self, folder: str) -> int:
        return StoragePath(self.spark, f"{self.root}/{folder}").size()
