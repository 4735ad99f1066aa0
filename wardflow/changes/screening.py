"""Dry-run checks that evaluate admission requests without applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.changes import facts
from wardflow.changes.facts import join_facts
from wardflow.changes.rules import with_decision, rejection_reason_expr
from wardflow.functions.sql import first_match_expr
from wardflow.model.database import Database
from wardflow.model.policy import DEFAULT_POLICY, Policy
from wardflow.operators.components import connected_components
from wardflow.operators.ids import last_id
from wardflow.operators.keyed import aggregate_by_key, with_first_seq
from wardflow.operators.running import with_row_number

# Maps each request kind to the table it inserts into and the lower bound for generated ids.
ID_FLOORS = {
    "admit": ("admission", 600),
    "add_bed": ("bed", 100),
    "add_stock_item": ("inventory", 0),
}


def validate_admissions(db: Database, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate each admission request independently of the others."""
    requests = join_facts(
        db.requests("admit"),
        facts.merge_facts(
            facts.get_patient_facts(db), facts.get_admitted_patient_facts(db)
        ),
        facts.get_doctor_facts(db),
        facts.get_bed_facts(db),
        facts.get_admission_facts(db).select("admission_id", "stay_found"),
    )
    return with_decision(requests, rejection_reason_expr(["admit"], policy))


def resolve_bed_claims(db: Database, claims: DataFrame) -> DataFrame:
    """Assign each Available bed to its earliest claim ``(seq, bed_id)`` and reject all other claims."""
    first_claims = claims.groupBy("bed_id").agg(F.min("seq").alias("first_seq"))
    beds = facts.merge_facts(
        facts.get_bed_facts(db).select("bed_id", "bed_found", "bed_status"),
        first_claims,
    )
    claims = join_facts(claims, beds).withColumn(
        "winner_seq", F.expr("if(bed_status = 'Available', first_seq, NULL)")
    )
    reason_expr = first_match_expr(
        [
            ("bed_not_found", "NOT bed_found"),
            ("bed_unavailable", "NOT seq <=> winner_seq"),
        ]
    )
    return with_decision(claims, reason_expr).select(
        "seq", "bed_id", "accepted", "reason", "winner_seq"
    )


def find_conflict_groups(requests: DataFrame) -> DataFrame:
    """Group requests that share a patient, bed or admission id, directly or transitively.

    Each request gets an edge only to the first request with the same id, so the edge count for a
    hot key is linear in its number of requests rather than quadratic.
    """
    request_keys = requests.select(
        "seq",
        F.posexplode(F.array("patient_id", "bed_id", "admission_id")).alias(
            "what", "id"
        ),
    )
    edges = with_first_seq(
        request_keys.where("id IS NOT NULL"), ["what", "id"], "first_seq"
    )
    components = connected_components(edges.selectExpr("seq AS a", "first_seq AS b"))
    groups = aggregate_by_key(
        components, "component", group_id=F.min("vertex"), group_size=F.count("*")
    )
    memberships = components.join(groups, "component").withColumnRenamed(
        "vertex", "seq"
    )
    return requests.join(memberships, "seq", "left").selectExpr(
        "seq",
        "coalesce(group_id, seq) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def assign_ids(db: Database) -> DataFrame:
    """Assign the next unused id to every insert request, valid or not, in ``seq`` order."""
    deliveries = db.deliveries(*ID_FLOORS).select("seq", "kind")
    numbered = with_row_number(
        deliveries.distinct(), "place", ["seq"], keys=["kind"], like=deliveries
    )
    table_by_kind = F.create_map(
        *(
            F.lit(name)
            for kind, (table, _) in ID_FLOORS.items()
            for name in (kind, table)
        )
    )
    base_ids = [
        F.when(F.col("kind") == kind, last_id(db[table], floor))
        for kind, (table, floor) in ID_FLOORS.items()
    ]
    new_id = F.coalesce(*base_ids) + F.col("place")
    return numbered.select(
        "seq", table_by_kind[F.col("kind")].alias("table_name"), new_id.alias("new_id")
    )
