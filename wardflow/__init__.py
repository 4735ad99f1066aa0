"""Hospital operations on Spark: reports, bulk changes, data quality, analytics and streaming."""

from wardflow.model.database import Database
from wardflow.model.policy import CareLevel, FatigueRule, Policy
from wardflow.session import build_session
from wardflow.sources.catalog import open_database

__all__ = [
    "CareLevel",
    "Database",
    "FatigueRule",
    "Policy",
    "build_session",
    "open_database",
]
