"""Apply an ordered sequence of deletes across all stored tables while preserving referential integrity.

Whether a row can be deleted depends only on the rows that reference it. Tables are therefore processed in reverse
topological order, one generation at a time, from unreferenced tables up to hospitals. Each generation passes the
``seq`` of its deletes to the next. The number of steps is set by the longest foreign key chain, regardless of how
the requests interleave. Each request is shuffled, sorted and written once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import first_match_expr, is_in_expr
from wardflow.model.database import DELETED_COLUMN, Changes, Database
from wardflow.model.references import generations
from wardflow.model.schema import DELETION_REQUEST, STORED_TABLES, Table
from wardflow.operators.keyed import union_by_name
from wardflow.operators.running import RunningLast, RunningSum, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets
from wardflow.session import (
    get_rows_per_task,
    run_concurrently,
    estimate_num_partitions,
)
from wardflow.sources.catalog import (
    database_of,
    get_stored_tables,
    get_pending_requests,
)
from wardflow.sources.folders import ScratchDir
from wardflow.sources.snapshots import DraftSnapshot

DELETION_OUTCOMES = "deletion_outcome"
REJECTED_DELETIONS = "refused_deletion"

# row_key comes first because its high cardinality resolves most sort comparisons on the first column.
_ROW_KEY_COLUMNS = ["row_key", "table_name"]
_OUTCOME_COLUMNS = (
    *DELETION_REQUEST.columns,
    "accepted",
    "reason",
    "blocking_rows",
    "deleted",
)


def decide_deletions(
    db: Database,
    requests: DataFrame,
    tables: Sequence[Table] = STORED_TABLES,
    save: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate the requests ``(seq, table_name, row_key)`` and decide them in ``seq`` order.

    ``row_key`` is the primary key as a string, and ``seq`` can be any orderable type. Each outcome has
    ``blocking_rows`` (the number of rows still referencing the target), ``accepted``, and ``deleted``
    (whether a row was removed). The rejection ``reason`` is ``malformed``, ``unknown_table`` or ``referenced``.
    Deleting an unknown or already deleted key is accepted as a no-op. Deletes do not cascade, and
    statuses are neither checked nor updated.

    The requests are scanned for each generation. ``save`` writes each batch of outcomes and reads it back.
    """
    save = save or ScratchDir(requests.sparkSession).save
    is_unknown_table = (
        f"NOT {is_in_expr('table_name', (table.name for table in tables))}"
    )
    rejection_rules = [
        ("malformed", "table_name IS NULL OR row_key IS NULL"),
        ("unknown_table", is_unknown_table),
    ]
    all_requests = requests.select(*DELETION_REQUEST.columns)
    invalid_requests = all_requests.where(
        " OR ".join(condition for _, condition in rejection_rules)
    ).distinct()
    rejection_exprs = (
        "false AS accepted",
        f"{first_match_expr(rejection_rules)} AS reason",
        "0L AS blocking_rows",
        "false AS deleted",
    )
    outcome_batches = [save(invalid_requests.selectExpr("*", *rejection_exprs))]
    deleted_by_table = {}
    for generation in reversed(generations(tables)):
        table_names = {table.name for table in generation}
        generation_requests = all_requests.where(
            f"row_key IS NOT NULL AND {is_in_expr('table_name', table_names)}"
        )
        row_events = [_get_rows_with_parent_keys(db, table) for table in generation]
        child_counts = []
        for table in tables:
            for index, field in enumerate(table.references):
                if field.refers_to in table_names:
                    children = db[table.name].groupBy(field.name).count()
                    child_counts.append(
                        _to_row_events(
                            children, field.refers_to, field.name, "count AS children"
                        )
                    )
                    row_events.append(
                        _to_row_events(
                            deleted_by_table[table.name],
                            field.refers_to,
                            _parent_key_column(index),
                            "seq",
                            "-1L AS children",
                        )
                    )
        parent_columns = [
            _parent_key_column(index)
            for index in range(max(len(table.references) for table in generation))
        ]
        outcome_batches.append(
            outcomes := save(
                _decide_in_order(
                    *_build_events(generation_requests, row_events, child_counts),
                    parent_columns,
                )
            )
        )
        deleted_by_table |= {
            name: outcomes.where(F.col("deleted") & (F.col("table_name") == name))
            for name in table_names
        }
    return union_by_name(
        outcomes.select(*_OUTCOME_COLUMNS) for outcomes in outcome_batches
    )


def build_deletion_changes(
    db: Database, outcomes: DataFrame, tables: Sequence[Table] = STORED_TABLES
) -> Changes:
    """Return the rows marked as deleted, by table. Tables without deletes are omitted."""
    deleted = outcomes.where("deleted")
    affected_tables = set(deleted.select(F.collect_set("table_name")).first()[0])
    changes = {}
    for table in (table for table in tables if table.name in affected_tables):
        keys = deleted.where(F.col("table_name") == table.name)
        deleted_rows = db[table.name].join(
            keys, F.expr(f"string({table.key}) = row_key"), "left_semi"
        )
        changes[table.name] = deleted_rows.withColumn(DELETED_COLUMN, F.lit(True))
    return changes


def record_deletions(requests: DataFrame, draft: DraftSnapshot) -> None:
    """Apply pending deletion requests to a draft snapshot, and append their outcomes and rejections to it."""
    db = database_of(draft)
    tables = get_stored_tables(db)
    pending = get_pending_requests(requests, draft, DELETION_OUTCOMES)
    with ScratchDir(draft.spark) as scratch:
        # Materialize the pending requests so that each scan doesn't repeat the join with earlier outcomes.
        pending = requests if pending is requests else scratch.save(pending)
        outcomes = decide_deletions(
            db,
            pending,
            tables,
            partial(draft.append, DELETION_OUTCOMES, columns=_OUTCOME_COLUMNS),
        )
    rejected = outcomes.where("NOT accepted").drop("accepted", "deleted")
    changes = build_deletion_changes(db, outcomes, tables)
    writes = [
        partial(draft.merge, name, rows, initial=db[name])
        for name, rows in changes.items()
    ]
    run_concurrently(
        draft.spark, partial(draft.append, REJECTED_DELETIONS, rejected), *writes
    )


def _parent_key_column(index: int) -> str:
    """Return the name of the column that holds a row's foreign key at this index."""
    return f"_parent_{index}"


def _to_row_events(
    df: DataFrame, table_name: str, key_column: str, *columns: str
) -> DataFrame:
    """Convert rows to events keyed by ``table_name`` and the value of ``key_column``, dropping null keys."""
    return df.dropna(subset=[key_column]).selectExpr(
        f"'{table_name}' AS table_name", f"string({key_column}) AS row_key", *columns
    )


def _get_rows_with_parent_keys(db: Database, table: Table) -> DataFrame:
    """Return one ``stored`` event per existing row, with the row's foreign keys."""
    parent_key_exprs = (
        f"{field.name} AS {_parent_key_column(index)}"
        for index, field in enumerate(table.references)
    )
    return _to_row_events(
        db[table.name],
        table.name,
        table.key,
        "true AS stored",
        "0L AS children",
        *parent_key_exprs,
    )


def _build_events(
    requests: DataFrame,
    row_events: Sequence[DataFrame],
    child_counts: Sequence[DataFrame],
) -> tuple[DataFrame, RangeBuckets]:
    """Union requests, stored rows, child deletes and child counts, and repartition them by row key."""
    spark = requests.sparkSession
    planning_df = union_by_name([requests, *row_events])
    row_count, request_count = planning_df.selectExpr(
        "count(*)", "count_if(children IS NULL)"
    ).first()
    buckets = RangeBuckets.plan(
        planning_df, _ROW_KEY_COLUMNS, ["seq", "asks"], row_count
    )
    facts = union_by_name([*row_events, *child_counts])
    if request_count <= get_rows_per_task(spark):
        # For a small batch, semi-join first so that only the targeted rows are sorted.
        facts = facts.join(
            requests.select(*_ROW_KEY_COLUMNS).distinct(), _ROW_KEY_COLUMNS, "left_semi"
        )
    events = union_by_name([requests, facts]).repartition(
        estimate_num_partitions(spark, row_count), *_ROW_KEY_COLUMNS
    )
    return events.withColumn("asks", F.col("children").isNull()), buckets


def _decide_in_order(
    events: DataFrame, buckets: RangeBuckets, parent_columns: Sequence[str]
) -> DataFrame:
    """Decide each row's requests from its ordered events: stored state, then requests and child deletes by ``seq``.

    The child count only decreases, so a row with no children is already deleted if and only if
    the previous event was a request.
    """
    aggregates = {
        **{name: RunningLast(name) for name in ("stored", *parent_columns)},
        "remaining": RunningSum("children"),
        "follows_request": RunningLast("asks"),
        "last_request": RunningLast("if(asks, struct(seq), NULL)"),
    }
    requests = with_running_aggregates(events, buckets, aggregates).where(
        "asks AND NOT last_request <=> struct(seq)"
    )
    return requests.selectExpr(
        *DELETION_REQUEST.columns,
        "if(stored, remaining, 0) AS blocking_rows",
        "blocking_rows = 0 AS accepted",
        "if(accepted, NULL, 'referenced') AS reason",
        "stored IS TRUE AND accepted AND NOT follows_request AS deleted",
        *(f"if(deleted, {name}, NULL) AS {name}" for name in parent_columns),
    )
