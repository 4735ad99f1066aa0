"""Handler for manual updates to doctor availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.changes import facts
from wardflow.changes.census import CensusHandler, rest_end_expr
from wardflow.changes.facts import join_facts
from wardflow.changes.rules import with_decision, rejection_reason_expr
from wardflow.model.database import Database
from wardflow.operators.running import RunningLast, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets


class SetDoctorStatus(CensusHandler):
    """Overwrites availability. Fatigued starts a rest period, during which other statuses are rejected."""

    kinds = ("set_doctor_status",)

    def decide(self, db: Database) -> DataFrame:
        reason = rejection_reason_expr(self.kinds, self.policy)
        buckets = RangeBuckets.plan(db.deliveries(*self.kinds), ["doctor_id"], ["seq"])
        requests = join_facts(db.requests(*self.kinds), facts.get_doctor_facts(db))

        # Setting Fatigued is always allowed, so the latest rest period doesn't depend on other outcomes.
        last_rest_end = RunningLast(
            f"if(status = 'Fatigued', {rest_end_expr(self.policy)}, NULL)"
        )
        requests = with_running_aggregates(
            requests, buckets, {"granted": last_rest_end}
        ).withColumns(
            {
                "doctor_status": F.expr(
                    "if(granted IS NULL, doctor_status, 'Fatigued')"
                ),
                "rest_until": F.coalesce("granted", "rest_until"),
            }
        )
        # The first request accepted after the rest period expires ends it for all later requests.
        last_status = RunningLast(f"if({reason} IS NULL, status, NULL)")
        requests = with_running_aggregates(requests, buckets, {"last_set": last_status})
        requests = requests.withColumn(
            "doctor_status", F.coalesce("last_set", "doctor_status")
        )
        return with_decision(requests.drop("granted", "last_set"), reason)
