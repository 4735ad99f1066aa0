"""The request handler base class, and helpers that record a handler's results exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame

from wardflow.model.database import Changes, Database
from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.model.schema import REQUEST_LOG, TABLES
from wardflow.session import run_concurrently
from wardflow.sources.catalog import OUTCOMES_TABLE
from wardflow.sources.folders import checkpoint_to_shared_storage
from wardflow.sources.snapshots import DraftSnapshot

REJECTED_REQUESTS = "refused_request"


class RequestHandler(ABC):
    """Applies the requests in ``db.request_log`` that match ``kinds``, as if sequentially in ``seq`` order."""

    kinds: tuple[str, ...]

    def __init__(self, policy: Policy = DEFAULT_POLICY) -> None:
        self.policy = policy

    @abstractmethod
    def decide(self, db: Database) -> DataFrame:
        """Return one row per request with its fields, ``accepted``, ``reason``, and the facts used to decide it."""

    @abstractmethod
    def effects(self, db: Database, outcomes: DataFrame) -> Changes:
        """Return the row changes for the outcomes, by table. Entries not in ``TABLES`` are append-only logs."""

    def apply(self, db: Database) -> tuple[Database, DataFrame]:
        """Return the updated database and the request outcomes, without publishing a snapshot."""
        outcomes = checkpoint_to_shared_storage(self.decide(db))
        changes = {
            name: rows
            for name, rows in self.effects(db, outcomes).items()
            if name in TABLES
        }
        return db.apply(changes), outcomes


def record(
    handler: RequestHandler,
    db: Database,
    draft: DraftSnapshot,
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Write the outcomes, rejected requests and table changes to a draft snapshot, and return the outcomes.

    The draft is published atomically, so a request has been applied if and only if its outcome is recorded.
    If ``outcomes`` is not given, it is computed with ``handler.decide``.
    """
    outcomes = draft.append(
        OUTCOMES_TABLE, handler.decide(db) if outcomes is None else outcomes
    )
    writes = [partial(draft.append, REJECTED_REQUESTS, get_rejected_requests(outcomes))]
    for name, rows in handler.effects(db, outcomes).items():
        if name in TABLES:
            writes.append(partial(draft.merge, name, rows, initial=db[name]))
        else:
            writes.append(partial(draft.append, name, rows))
    run_concurrently(draft.spark, *writes)
    return outcomes


def get_rejected_requests(outcomes: DataFrame) -> DataFrame:
    """Return the rejected requests with their request log fields and ``reason``."""
    field_exprs = (
        (
            field.name
            if field.name in outcomes.columns
            else f"CAST(NULL AS {field.type}) AS {field.name}"
        )
        for field in REQUEST_LOG.without("logged_at").fields
    )
    return outcomes.where("NOT accepted").selectExpr(*field_exprs, "reason")
