"""Handlers for registrations, discharges and deletes, whose outcomes can be derived from a few aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.changes import facts
from wardflow.changes.census import CensusHandler
from wardflow.changes.facts import join_facts
from wardflow.changes.rules import accept_first_per_key, rejection_reason_expr
from wardflow.model.database import Database
from wardflow.model.schema import BIGINT_MAX
from wardflow.operators.keyed import semi_join, aggregate_by_key, union_by_name


class RegisterPatients(CensusHandler):
    """Adds patients, rejecting duplicate ids and invalid values. A rejected request does not reserve its id."""

    kinds = ("register_patient",)

    def decide(self, db: Database) -> DataFrame:
        requests = join_facts(
            db.requests(*self.kinds), facts.get_patient_facts(db).drop("patient_level")
        )
        return accept_first_per_key(
            requests,
            "patient_id",
            rejection_reason_expr(self.kinds, self.policy),
            {"patient_found": "true"},
        )


class DischargePatients(CensusHandler):
    """Closes admissions, releasing their beds and any doctors with no remaining Active admissions."""

    kinds = ("discharge",)

    def decide(self, db: Database) -> DataFrame:
        requests = join_facts(
            db.requests(*self.kinds),
            facts.get_admission_facts(db),
            facts.get_bed_facts(db),
        )
        reason = rejection_reason_expr(self.kinds, self.policy)
        outcomes = accept_first_per_key(
            requests, "admission_id", reason, {"stay_status": "'Discharged'"}
        )
        release_seqs = _get_release_seqs(
            db.active_admissions, outcomes.where("accepted"), "doctor_id"
        )
        frees_doctor = (
            "accepted AND stay_status IS NOT NULL AND coalesce(seq >= held_until, true)"
        )
        return (
            outcomes.join(release_seqs, "doctor_id", "left")
            .withColumn("frees_doctor", F.expr(frees_doctor))
            .drop("held_until")
        )


class PurgeRecords(CensusHandler):
    """Deletes admissions, and patients that no admission references. Beds and doctors are not released."""

    kinds = ("delete_admission", "delete_patient")

    def decide(self, db: Database) -> DataFrame:
        admission_deletes = join_facts(
            db.requests("delete_admission"),
            facts.get_admission_facts(db).select("admission_id", "stay_found"),
        )
        admission_deletes = accept_first_per_key(
            admission_deletes,
            "admission_id",
            rejection_reason_expr(["delete_admission"], self.policy),
            {"stay_found": "false"},
        )

        requests = db.requests("delete_patient")
        patient_admissions = semi_join(
            db.admission, db.deliveries("delete_patient"), "patient_id"
        )
        release_seqs = _get_release_seqs(
            patient_admissions, admission_deletes.where("stay_found"), "patient_id"
        )
        patient_facts = facts.merge_facts(
            facts.get_patient_facts(db).drop("patient_level"), release_seqs
        )
        patient_deletes = join_facts(requests, patient_facts).selectExpr(
            "* EXCEPT (held_until)", "bigint(seq <= held_until) AS patient_stays"
        )
        reason = rejection_reason_expr(["delete_patient"], self.policy)
        return union_by_name(
            [
                admission_deletes,
                accept_first_per_key(
                    patient_deletes, "patient_id", reason, {"patient_found": "false"}
                ),
            ]
        )


def _get_release_seqs(
    admissions: DataFrame, closing_requests: DataFrame, key: str
) -> DataFrame:
    """Return, per key, the ``seq`` of the request that ends its last admission, or ``BIGINT_MAX`` if any remain."""
    admissions_with_seq = admissions.join(
        closing_requests.select("admission_id", "seq"), "admission_id", "left"
    )
    return aggregate_by_key(
        admissions_with_seq, key, held_until=F.max(F.coalesce("seq", F.lit(BIGINT_MAX)))
    )
