"""Apply each site's request bodies to its own tables, reusing the network's request handlers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.changes.mixed import MixedRequests
from wardflow.changes.replay import with_results
from wardflow.changes.stock import (
    MoveStock,
    RegisterInventory,
    moved_items,
    unread_alerts,
)
from wardflow.changes.triggers import end_rests
from wardflow.changes.upkeep import CENSUS_TABLES
from wardflow.functions.sql import timestamp_ntz_literal, with_expressions
from wardflow.functions.text import enum_ordinal, collate_ci_ai
from wardflow.functions.validation import strict_cast_expr
from wardflow.model.database import Database, mark_as_upserts
from wardflow.model.policy import Policy
from wardflow.model.schema import NOTIFICATION
from wardflow.operators.keyed import union_by_name
from wardflow.operators.running import with_row_number
from wardflow.session import run_concurrently
from wardflow.sites.tables import (
    key_tables_by_site,
    with_new_site_keys,
    with_plain_keys,
    with_site_keys,
)
from wardflow.sources.bodies import parse_bodies
from wardflow.sources.folders import materialize

# Each site's feeds are applied in dependency order, so the rows a request references already exist.
FEED_ORDER = (
    *("register_patient", "add_bed", "add_stock_item", "set_bed_status"),
    *("set_doctor_status", "admit", "discharge", "move_stock"),
)


class _SiteCensusHandler(MixedRequests):
    kinds = tuple(kind for kind in MixedRequests.kinds if kind in FEED_ORDER)


class _SiteInventoryHandler(RegisterInventory):
    """Inventory registration with a separate resource catalogue and ID sequences for each site."""

    def catalogue_entry(self, id_column: str) -> Column:
        return F.struct(
            F.col(id_column)["site"].alias("site"),
            collate_ci_ai("resource_name").alias("name"),
        )

    def with_ids(
        self, df: DataFrame, id_column: str, existing_df: DataFrame, condition: str
    ) -> DataFrame:
        return with_new_site_keys(
            df, id_column, existing_df, F.col("_entry.site"), condition
        )


def apply_request_bodies(
    sites: Database, lines_df: DataFrame, as_of: datetime, policy: Policy
) -> tuple[Database, DataFrame]:
    """Apply all valid request bodies at ``as_of``. Return the updated site tables and each line with its outcome."""
    ranked_df = lines_df.withColumn("turn", enum_ordinal("feed", FEED_ORDER))
    bodies_df = materialize(
        parse_bodies(
            with_row_number(ranked_df, "seq", ["site", "turn", "file_name", "line_no"])
        )
    )
    db = key_tables_by_site(sites)
    doctors_df = end_rests(db.doctor, F.expr(timestamp_ntz_literal(as_of))).drop(
        "cleared"
    )
    db = db.replace(
        doctor=doctors_df,
        request_log=with_site_keys(_convert_bodies_to_requests(bodies_df, as_of)),
    )

    (census_db, census_outcomes_df), (
        inventory_db,
        inventory_outcomes_df,
        alerts_df,
    ) = run_concurrently(
        lines_df.sparkSession,
        lambda: _SiteCensusHandler(policy).apply(db),
        lambda: _apply_inventory_requests(db, policy),
    )
    updated_db = Database(
        lambda name: with_plain_keys(
            (census_db if name in CENSUS_TABLES else inventory_db)[name]
        )
    )
    outcomes_df = bodies_df.join(
        with_results(
            union_by_name([census_outcomes_df, inventory_outcomes_df]), alerts_df
        ),
        "seq",
        "left",
    ).selectExpr(
        *("file_name", "line_no", "site", "feed"),
        "accepted IS TRUE AS accepted",
        "if(verdict = 'ok', reason, verdict) AS reason",
        "new_quantity",
        "new_id.id AS new_id",
        "line",
    )
    return updated_db, outcomes_df


def _convert_bodies_to_requests(bodies_df: DataFrame, as_of: datetime) -> DataFrame:
    """Convert valid bodies to request log rows.

    Bodies have no role, so each is assigned the role it requires. An unparseable discharge date
    defaults to a date earlier than any admission.
    """
    return with_expressions(
        bodies_df.where("verdict = 'ok'"),
        kind="feed",
        ts=timestamp_ntz_literal(as_of),
        role="if(action = 'use', 'doctor', 'admin')",
        status="coalesce(status, availability_status)",
        discharge_date=f"coalesce({strict_cast_expr('discharge_date', 'date')}, make_date(0, 1, 1))",
    )


def _apply_inventory_requests(
    db: Database, policy: Policy
) -> tuple[Database, DataFrame, DataFrame]:
    registered_db, registrations_df = _SiteInventoryHandler(policy).apply(db)
    movements_df = materialize(MoveStock(policy).decide(registered_db))
    new_alerts_df = unread_alerts(registered_db, movements_df)
    alerts_df = materialize(
        with_new_site_keys(
            new_alerts_df,
            "notification_id",
            db.notification,
            F.col("inventory_id.site"),
        )
    )
    upserts = {
        "inventory": moved_items(registered_db, movements_df),
        "notification": alerts_df.select(*NOTIFICATION.columns),
    }
    return (
        registered_db.apply(
            {name: mark_as_upserts(df) for name, df in upserts.items()}
        ),
        union_by_name([registrations_df, movements_df]),
        alerts_df,
    )
