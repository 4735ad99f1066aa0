"""Derive row changes to the census tables (patients, admissions, beds and doctors) from accepted requests."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.changes.handler import RequestHandler
from wardflow.changes.triggers import end_rests
from wardflow.functions.sql import interval_literal, switch_expr
from wardflow.functions.text import normalize_enum_expr
from wardflow.model.database import DELETED_COLUMN, Changes, Database, mark_as_upserts
from wardflow.model.policy import Policy
from wardflow.model.schema import GENDERS


class _WriteSpec(NamedTuple):
    """SQL expressions for a row's non-key columns, or ``None`` for a delete; applied only if ``condition`` holds."""

    values: tuple[str, ...] | None
    condition: str = "true"


_ADMISSION_FOREIGN_KEYS = ("patient_id", "doctor_id", "bed_id")

_WRITE_SPECS = {
    "patient": {
        "register_patient": _WriteSpec(
            ("name", "age", normalize_enum_expr("gender", GENDERS), "emergency_level")
        ),
        "delete_patient": _WriteSpec(None, "patient_found"),
    },
    "admission": {
        "admit": _WriteSpec(("ts", "NULL", "'Active'", *_ADMISSION_FOREIGN_KEYS)),
        "discharge": _WriteSpec(
            ("stay_began", "discharge_date", "'Discharged'", *_ADMISSION_FOREIGN_KEYS)
        ),
        "delete_admission": _WriteSpec(None, "stay_found"),
    },
    "bed": {
        "add_bed": _WriteSpec(("bed_type", "'Available'", "ward_id")),
        "remove_bed": _WriteSpec(None),
        "set_bed_status": _WriteSpec(("bed_kind", "status", "bed_ward")),
        "admit": _WriteSpec(("bed_kind", "'Occupied'", "bed_ward")),
        "discharge": _WriteSpec(
            ("bed_kind", "'Available'", "bed_ward"),
            "bed_found AND stay_status IS NOT NULL",
        ),
    },
}

# The doctor's status after an accepted request, by request kind; null leaves it unchanged.
NEW_DOCTOR_STATUS = {
    "admit": "if(caused_fatigue, 'Fatigued', 'Busy')",
    "discharge": "if(frees_doctor, 'Available', NULL)",
    "set_doctor_status": "status",
}


def rest_end_expr(policy: Policy) -> str:
    """Return SQL for the end of a rest period that starts at the request's timestamp."""
    return f"ts + {interval_literal(policy.fatigue.rest)}"


class CensusHandler(RequestHandler):
    """Base class for handlers that change the census tables. Subclasses only need to implement ``decide``."""

    # Whether to clear ``fatigued_until`` if the rest period expired before the doctor's next status change.
    forgets_past_rests = False
    # Whether to also end the rest periods that have expired as of the latest request.
    runs_rest_timer = False

    def effects(self, db: Database, outcomes: DataFrame) -> Changes:
        accepted = outcomes.where("accepted")
        changes = {}
        for table_name, specs in _WRITE_SPECS.items():
            if handled_specs := {
                kind: spec for kind, spec in specs.items() if kind in self.kinds
            }:
                changes[table_name] = _get_latest_writes(
                    accepted, db[table_name], handled_specs
                )
        if status_exprs := {
            kind: status
            for kind, status in NEW_DOCTOR_STATUS.items()
            if kind in self.kinds
        }:
            changes["doctor"] = self._doctor_changes(db, outcomes, status_exprs)
        return changes

    def _doctor_changes(
        self, db: Database, outcomes: DataFrame, status_exprs: Mapping[str, str]
    ) -> DataFrame:
        updates_rest = "new_status = 'Fatigued' OR kind = 'set_doctor_status'"
        if self.forgets_past_rests:
            updates_rest += " OR (doctor_status = 'Fatigued' AND rest_until <= ts)"
        rest_expr = f"named_struct('until', if(new_status = 'Fatigued', {rest_end_expr(self.policy)}, NULL))"
        accepted = outcomes.where(F.col("accepted") & F.col("kind").isin(*status_exprs))
        updates = accepted.selectExpr(
            "*", f"{switch_expr('kind', status_exprs)} AS new_status"
        ).where("new_status IS NOT NULL")
        latest_updates = updates.groupBy("doctor_id").agg(
            F.max_by("new_status", "seq").alias("new_status"),
            F.expr(f"max_by({rest_expr}, if({updates_rest}, seq, NULL))").alias("rest"),
        )
        doctors = db.doctor.join(
            latest_updates, "doctor_id", "left" if self.runs_rest_timer else "inner"
        ).withColumns(
            {
                "availability_status": F.coalesce("new_status", "availability_status"),
                "fatigued_until": F.expr(
                    "if(rest IS NULL, fatigued_until, rest.until)"
                ),
            }
        )
        if self.runs_rest_timer:
            doctors = end_rests(doctors, outcomes.select(F.max("ts")).scalar())
            doctors = doctors.where("cleared OR new_status IS NOT NULL")
        return mark_as_upserts(doctors.select(*db.doctor.columns))


def build_bed_images(
    db: Database, accepted: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``bed_id``, ``seq``, the extra columns and the row ``image`` for each bed upsert or delete."""
    return _build_row_images(accepted, db.bed, _WRITE_SPECS["bed"], *extra_columns)


def _get_latest_writes(
    accepted: DataFrame, table: DataFrame, specs: Mapping[str, _WriteSpec]
) -> DataFrame:
    key = table.columns[0]
    latest_images = (
        _build_row_images(accepted, table, specs)
        .groupBy(key)
        .agg(F.max_by("image", "seq").alias("image"))
    )
    return latest_images.select(key, "image.*")


def _build_row_images(
    accepted: DataFrame,
    table: DataFrame,
    specs: Mapping[str, _WriteSpec],
    *extra_columns: str,
) -> DataFrame:
    image_expr = switch_expr(
        "kind", {kind: _row_image_expr(table, spec) for kind, spec in specs.items()}
    )
    # The filter on kind is pushed down to the scan, which skips files that contain only other kinds.
    matching_requests = accepted.where(F.col("kind").isin(*specs))
    return matching_requests.selectExpr(
        table.columns[0], "seq", *extra_columns, f"{image_expr} AS image"
    ).where("image IS NOT NULL")


def _row_image_expr(table: DataFrame, spec: _WriteSpec) -> str:
    fields = table.dtypes[1:]
    values = spec.values or ["NULL"] * len(fields)
    field_exprs = [
        f"CAST({value} AS {dtype}) AS {name}"
        for value, (name, dtype) in zip(values, fields, strict=True)
    ]
    return f"if({spec.condition}, struct({', '.join(field_exprs)}, {spec.values is None} AS {DELETED_COLUMN}), NULL)"
