"""Per-site management reports, each computed only from that site's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.model.database import Database
from wardflow.reports.admissions import (
    RECENT_DAYS,
    compute_daily_counts,
    doctor_patient_report,
)
from wardflow.reports.beds import emergency_readiness
from wardflow.reports.dashboards import dashboard
from wardflow.reports.stock import resource_shortage
from wardflow.sites.tables import key_tables_by_site, with_plain_keys


def build_site_reports(
    sites: Database, site_names_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the five reports with a ``site`` column. Every site in ``site_names_df`` gets a dashboard, even if empty."""
    site_keyed_db = key_tables_by_site(sites)
    detail_reports = (emergency_readiness, doctor_patient_report, resource_shortage)
    recency_rank = F.expr("row_number() OVER (PARTITION BY site ORDER BY day DESC)")
    daily_counts_df = compute_daily_counts(sites.admission, by=["site"]).withColumn(
        "recency", recency_rank
    )
    return {
        "dashboard": site_names_df.join(
            dashboard(sites, by=["site"]), "site", "left"
        ).fillna(0),
        "daily_stats": daily_counts_df.where(F.col("recency") <= RECENT_DAYS).drop(
            "recency"
        ),
        **{
            report.__name__: with_plain_keys(report(site_keyed_db))
            for report in detail_reports
        },
    }
