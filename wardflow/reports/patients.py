"""Patient rosters and admission histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import triage_rank
from wardflow.functions.sql import descending_time_key
from wardflow.model.database import Database
from wardflow.model.schema import PATIENT
from wardflow.operators.running import with_row_number
from wardflow.reports.admissions import get_enriched_admissions
from wardflow.sources.files import to_json_record

_ADMISSION_DETAIL_COLUMNS = (
    "discharge_date",
    "status",
    "doctor_name",
    "specialization",
    "bed_type",
    "ward_type",
    "hospital_name",
)


def patient_roster(db: Database) -> DataFrame:
    """Return all patients in triage order, with one row per active admission or a single row if they have none."""
    return (
        _build_roster(db, "left")
        .drop("doctor_id")
        .orderBy("triage_rank", "patient_id", "admission_id")
    )


def doctor_roster(db: Database) -> DataFrame:
    """Return each doctor's current patients in triage order."""
    return _build_roster(db, "inner").orderBy(
        "doctor_id", "triage_rank", "admission_id"
    )


def get_waiting_patients(db: Database) -> DataFrame:
    """Return patients without an active admission."""
    return db.patient.join(
        db.active_admissions.select("patient_id").distinct(), "patient_id", "left_anti"
    )


def unadmitted_patients(db: Database) -> DataFrame:
    """Return waiting patients with their queue positions, most urgent first."""
    sort_columns = ["triage_rank", "patient_id"]
    ranked_db = db.replace(
        patient=db.patient.drop("gender").withColumn("triage_rank", triage_rank())
    )
    queue = with_row_number(
        get_waiting_patients(ranked_db),
        "queue_position",
        sort_columns,
        like=ranked_db.patient,
    )
    return queue.orderBy("queue_position")


def patient_history(db: Database) -> DataFrame:
    """Return each patient with an array of all their admissions, newest first.

    A patient's entire history must fit in one row; ``get_enriched_admissions`` returns the same admissions unnested.
    """
    return _with_admission_history(db, began=F.col("admission_date"))


def build_patient_records(db: Database) -> DataFrame:
    """Serialize each patient and their admission history as one nested JSON record."""
    record = to_json_record(
        F.struct(*PATIENT.columns).alias("patient"), "admission_history"
    )
    admission_count = F.size("admission_history").cast("bigint")
    # A fixed timestamp format would either zero-pad whole seconds or truncate fractional seconds.
    histories = _with_admission_history(
        db, began=F.expr("replace(string(admission_date), ' ', 'T')")
    )
    return histories.select(
        "patient_id", admission_count.alias("stays"), record.alias("record")
    )


def extract_record_metadata(records: DataFrame) -> DataFrame:
    """Return each exported JSON ``record`` with its ``patient_id`` and admission count (``stays``)."""
    parsed = F.from_json(
        "record",
        "patient struct<patient_id: bigint>, admission_history array<struct<>>",
    )
    return records.select("record", F.inline(F.array(parsed))).selectExpr(
        "patient.patient_id", "bigint(size(admission_history)) AS stays", "record"
    )


def _with_admission_history(db: Database, began: Column) -> DataFrame:
    admission_struct = F.struct(
        "admission_id", began.alias("admission_date"), *_ADMISSION_DETAIL_COLUMNS
    )
    sortable_struct = F.struct(
        F.expr(descending_time_key("admission_date")), admission_struct.alias("stay")
    )
    history_agg = F.sort_array(F.collect_list(sortable_struct))["stay"].alias(
        "admission_history"
    )
    # Partial aggregation with collect_list doesn't reduce shuffle size, so repartition before aggregating.
    histories = (
        get_enriched_admissions(db)
        .repartition("patient_id")
        .groupBy("patient_id")
        .agg(history_agg)
    )
    patients = db.patient.join(histories, "patient_id", "left")
    return patients.withColumn(
        "admission_history", F.coalesce("admission_history", F.array())
    )


def _build_roster(db: Database, join_type: str) -> DataFrame:
    active_admissions = db.active_admissions.select(
        "patient_id", "admission_id", "doctor_id"
    )
    return db.patient.join(active_admissions, "patient_id", join_type).select(
        "doctor_id",
        *PATIENT.columns,
        F.expr("if(admission_id IS NULL, 'Not Admitted', 'Admitted')").alias(
            "current_status"
        ),
        "admission_id",
        triage_rank().alias("triage_rank"),
    )
