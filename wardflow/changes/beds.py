"""Handlers that add beds, remove beds and set bed status, each for a single request kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.changes import facts
from wardflow.changes.census import CensusHandler
from wardflow.changes.facts import join_facts
from wardflow.changes.rules import (
    with_decision,
    accept_first_per_key,
    rejection_reason_expr,
)
from wardflow.model.database import Database
from wardflow.operators.running import RunningLast, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets


class AddBeds(CensusHandler):
    """Adds Available beds to existing wards. Ward capacity is not enforced."""

    kinds = ("add_bed",)

    def decide(self, db: Database) -> DataFrame:
        existing_beds = facts.get_bed_facts(db).select("bed_id", "bed_found")
        requests = join_facts(
            db.requests(*self.kinds), existing_beds, facts.get_ward_facts(db)
        )
        return accept_first_per_key(
            requests,
            "bed_id",
            rejection_reason_expr(self.kinds, self.policy),
            {"bed_found": "true"},
        )


class RemoveBeds(CensusHandler):
    """Deletes beds that are neither Occupied nor referenced by any admission."""

    kinds = ("remove_bed",)

    def decide(self, db: Database) -> DataFrame:
        requests = join_facts(
            db.requests(*self.kinds),
            facts.merge_facts(
                facts.get_bed_facts(db), facts.get_referenced_bed_facts(db)
            ),
        )
        return accept_first_per_key(
            requests,
            "bed_id",
            rejection_reason_expr(self.kinds, self.policy),
            {"bed_found": "false"},
        )


class SetBedStatus(CensusHandler):
    """Overwrites bed statuses, even for beds with an Active admission."""

    kinds = ("set_bed_status",)

    def decide(self, db: Database) -> DataFrame:
        requests = join_facts(db.requests(*self.kinds), facts.get_bed_facts(db))
        outcomes = with_decision(
            requests, rejection_reason_expr(self.kinds, self.policy)
        )
        buckets = RangeBuckets.plan(db.deliveries(*self.kinds), ["bed_id"], ["seq"])
        outcomes = with_running_aggregates(
            outcomes, buckets, {"last_set": RunningLast("if(accepted, status, NULL)")}
        )
        return outcomes.withColumn(
            "bed_status", F.coalesce("last_set", "bed_status")
        ).drop("last_set")
