"""Open a database from a folder containing either plain table files or a job's output."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.model.database import Database
from wardflow.model.schema import (
    DOCTOR_USER_MAP,
    LANDING_LINE,
    REQUEST_LOG,
    STORED_TABLES,
    TABLES,
    Table,
)
from wardflow.operators.keyed import first_row_per_key, union_by_name
from wardflow.sources.dumps import POSITION_COLUMNS
from wardflow.sources.files import empty_table, read_tables
from wardflow.sources.folders import StoragePath, generate_temp_path
from wardflow.sources.snapshots import DraftSnapshot, Snapshot

OUTCOMES_TABLE = "request_outcome"

_SOURCE_KEY = "source"
_SITE_PARTITION_PREFIX = "/site="


def open_database(spark: SparkSession, folder: str) -> Database:
    """Open the tables in ``folder`` at the current version. Later versions are not visible.

    A job's output stores the tables it changed and inherits the rest from its source, so it can be the input
    to any report or downstream job. Its ``request_log`` contains only pending requests. A multi-site
    output must be opened with a path from ``get_site_source``.
    """
    root, _, site = folder.rpartition(_SITE_PARTITION_PREFIX)
    if root and "/" not in site and (snapshot := Snapshot.open(spark, root)).version:
        return Database(lambda name: _read_site_table(snapshot, unquote(site), name))
    return database_of(Snapshot.open(spark, folder))


def get_site_source(folder: str, site: str) -> str:
    """Return the source path that selects one site from an output of restored backups."""
    return f"{folder.rstrip('/')}{_SITE_PARTITION_PREFIX}{quote(site, safe='')}"


def database_of(snapshot: Snapshot) -> Database:
    snapshot = snapshot.frozen()
    source = snapshot.marks.get(_SOURCE_KEY)
    base_db = (
        open_database(snapshot.spark, source) if source else _read_root_tables(snapshot)
    )

    def open_table(name: str) -> DataFrame:
        df = snapshot.read(name) if name in snapshot else base_db[name]
        if name != LANDING_LINE.name and "site" in df.columns:
            raise ValueError(
                f"ids recur between the sites in this output; choose one as {snapshot.root}{_SITE_PARTITION_PREFIX}NAME"
            )
        if name == REQUEST_LOG.name and OUTCOMES_TABLE in snapshot:
            return df.join(
                snapshot.read(OUTCOMES_TABLE).select("seq"), "seq", "left_anti"
            )
        return df

    return Database(open_table)


def load_version(spark: SparkSession, root: str, version: int) -> Snapshot:
    """Load a version of an output for use with ``database_of``. Version 0 represents the output's initial tables."""
    if version:
        return Snapshot.at(spark, root, version)
    return Snapshot(spark, root, 0, {}, Snapshot.open(spark, root).marks)


def load_initial_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Load the earliest version of an output that has the stored tables: 0, or 1 if they were imported."""
    base_snapshot = load_version(spark, root, 0)
    has_tables = (
        _SOURCE_KEY in base_snapshot.marks
        or StoragePath(spark, f"{root}/{STORED_TABLES[0].name}.*").last_match()
    )
    return base_snapshot if has_tables else load_version(spark, root, 1)


def get_stored_tables(db: Database) -> tuple[Table, ...]:
    """Return the stored table definitions, including the optional doctor-user mapping table if present."""
    try:
        db[DOCTOR_USER_MAP.name]
    except (FileNotFoundError, LookupError):
        return STORED_TABLES
    return (*STORED_TABLES, DOCTOR_USER_MAP)


def get_pending_requests(
    requests_df: DataFrame, snapshot: Snapshot, outcomes_table: str = OUTCOMES_TABLE
) -> DataFrame:
    """Return the requests with no outcome in the snapshot or its ancestors, including late-arriving requests."""
    outcome_dfs = [
        ancestor.read(outcomes_table).select("seq")
        for ancestor in iter_lineage(snapshot)
        if outcomes_table in ancestor
    ]
    if not outcome_dfs:
        return requests_df
    min_seq = requests_df.select(F.min("seq")).scalar()
    return requests_df.join(
        union_by_name(outcome_dfs).where(F.col("seq") >= min_seq), "seq", "left_anti"
    )


def iter_lineage(snapshot: Snapshot) -> Iterator[Snapshot]:
    """Yield the snapshot followed by its ancestors, nearest first."""
    yield snapshot
    while source := snapshot.marks.get(_SOURCE_KEY):
        yield (snapshot := Snapshot.open(snapshot.spark, source))


def open_draft(
    spark: SparkSession, source: str, output: str | None = None
) -> DraftSnapshot:
    """Open a draft of the next version of ``output``, which defaults to a new folder in shared storage.

    A new output starts from the tables of ``source``. A previously published output continues from
    its own state.
    """
    draft = DraftSnapshot.open(spark, output or generate_temp_path(spark, "output"))
    source_path = str(StoragePath(spark, source))
    target_path = str(StoragePath(spark, draft.root))
    if draft.version == 0 and source_path != target_path:
        if any(
            target_path
            in (ancestor.root, ancestor.root.rpartition(_SITE_PARTITION_PREFIX)[0])
            for ancestor in iter_lineage(Snapshot.open(spark, source_path))
        ):
            raise ValueError(
                f"{source} is built on {output}, so it can't be published there"
            )
        draft.marks[_SOURCE_KEY] = source_path
    return draft


def _read_root_tables(snapshot: Snapshot) -> Database:
    """Read the plain table files in the root. An imported database has an empty request log until one is added."""
    db = read_tables(snapshot.spark, snapshot.root)
    is_log_missing = (
        snapshot.version
        and not StoragePath(
            snapshot.spark, f"{snapshot.root}/{REQUEST_LOG.name}.*"
        ).last_match()
    )
    return (
        db.replace(request_log=empty_table(snapshot.spark, REQUEST_LOG))
        if is_log_missing
        else db
    )


def _read_site_table(snapshot: Snapshot, site: str, table_name: str) -> DataFrame:
    """Read one site's rows, keeping the first per key. Network rows are excluded, as they use a different ID space."""
    table = TABLES[table_name]
    if (
        table_name not in snapshot
        or "site" not in (df := snapshot.read(table_name)).columns
    ):
        return empty_table(snapshot.spark, table)
    df = df.where(F.col("site") == site)
    if set(POSITION_COLUMNS) <= set(df.columns):
        df = first_row_per_key(df, [table.key], POSITION_COLUMNS)
    return df.select(*table.columns)
