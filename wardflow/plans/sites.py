"""Jobs for standalone sites, whose backups and request bodies are stored in ``landing_line``.

When an output contains the site tables, ``<output>/site=<name>`` can be used as the source for any other job.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.operators.keyed import distinct_keys, union_by_name
from wardflow.quality.backups import FEEDS
from wardflow.quality.restore import QUARANTINE_TABLE
from wardflow.session import run_concurrently
from wardflow.sites import merging
from wardflow.sites.reports import build_site_reports
from wardflow.sites.requests import FEED_ORDER, apply_request_bodies
from wardflow.sites.tables import SITE_TABLES, restore_sites
from wardflow.sources.catalog import (
    database_of,
    iter_lineage,
    open_database,
    open_draft,
)
from wardflow.sources.landing import get_feed_lines
from wardflow.sources.snapshots import Snapshot

LINE_OUTCOMES_TABLE = "line_outcome"
REJECTED_LINES_TABLE = "refused_line"
KEY_MAP_TABLE = "site_key"
ORPHANS_TABLE = "orphaned_row"


def publish_site_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    only_site: str | None = None,
) -> DataFrame:
    """Restore each site from its latest backup, write its five reports as JSON and return the readiness report."""
    lines_df = get_feed_lines(open_database(spark, source), *FEEDS)
    if only_site is not None:
        lines_df = lines_df.where(F.col("site") == only_site)
    sites, quarantine_df = restore_sites(lines_df)
    draft = open_draft(spark, source, output)
    run_concurrently(
        spark,
        lambda: draft.replace_all(
            {
                QUARANTINE_TABLE: quarantine_df,
                **{name: sites[name] for name in SITE_TABLES},
            }
        ),
        lambda: draft.replace_all(
            build_site_reports(sites, distinct_keys(lines_df, "site")), "json"
        ),
    )
    return (
        draft.publish()
        .read("emergency_readiness")
        .selectExpr("site", "* EXCEPT (site)")
    )


def apply_site_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime = datetime(2025, 7, 1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Restore each site, apply its valid request bodies and return the outcome of every line.

    Every run starts from the backups, so reruns are idempotent.
    """
    db = open_database(spark, source)
    restored_sites, quarantine_df = restore_sites(get_feed_lines(db, *FEEDS))
    sites, outcomes_df = apply_request_bodies(
        restored_sites, get_feed_lines(db, *FEED_ORDER), as_of, policy
    )
    audit_tables = {
        QUARANTINE_TABLE: quarantine_df,
        LINE_OUTCOMES_TABLE: outcomes_df.drop("line"),
        REJECTED_LINES_TABLE: outcomes_df.where("NOT accepted").drop(
            "accepted", "new_quantity", "new_id"
        ),
    }
    draft = open_draft(spark, source, output)
    draft.replace_all(audit_tables | {name: sites[name] for name in SITE_TABLES})
    return draft.publish().read(LINE_OUTCOMES_TABLE)


def merge_sites(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    backups: str | None = None,
) -> DataFrame:
    """Merge site rows into the network's tables under new keys and return the old-to-new key map.

    ``backups`` is an alternative source for ``landing_line``. Sites already in the key map are skipped.
    """
    draft = open_draft(spark, source, output)
    db = database_of(draft)
    lines_df = get_feed_lines(open_database(spark, backups or source), *FEEDS)
    for key_map_df in _read_key_maps(draft):
        lines_df = lines_df.join(distinct_keys(key_map_df, "site"), "site", "left_anti")
    merge_result = merging.merge_sites(db, restore_sites(lines_df)[0])
    run_concurrently(
        spark,
        partial(draft.append, KEY_MAP_TABLE, merge_result.key_map),
        partial(draft.append, ORPHANS_TABLE, merge_result.orphans),
        *(
            partial(draft.merge, name, df, initial=db[name])
            for name, df in merge_result.additions.items()
        ),
    )
    return union_by_name(_read_key_maps(draft.publish()))


def _read_key_maps(snapshot: Snapshot) -> list[DataFrame]:
    return [
        base.read(KEY_MAP_TABLE)
        for base in iter_lineage(snapshot)
        if KEY_MAP_TABLE in base
    ]
