"""Independent reference implementations of the staffing jobs in DuckDB SQL."""

from wardflow.model.policy import CARE_LEVELS
from wardflow.plans.reports_sql import AVAILABLE_BEDS, IS_CRITICAL
from wardflow.plans.requests_sql import requests

_MATRIX_ROWS = (
    f"('{level.name}', {list(level.specializations)}, {list(level.bed_types)})"
    for level in CARE_LEVELS
)
ASSIGNMENT_MATRIX = (
    f"(VALUES {', '.join(_MATRIX_ROWS)}) matrix(level, specializations, bed_types)"
)

ELIGIBLE_RESOURCES = f"""
SELECT level AS emergency_level, 'doctor' AS kind, doctor_id AS id
FROM doctor JOIN {ASSIGNMENT_MATRIX} ON list_contains(specializations, specialization)
WHERE availability_status = 'Available'
UNION ALL
SELECT level, 'bed', bed_id FROM bed JOIN {ASSIGNMENT_MATRIX} ON list_contains(bed_types, bed_type)
WHERE status = 'Available'
"""

TRIAGE_CAPACITY_GAP = f"""
SELECT *, greatest(waiting - least(free_doctors, free_beds), 0) AS shortfall FROM (
    SELECT level AS emergency_level,
           (SELECT count(*) FROM patient ANTI JOIN (FROM admission WHERE status = 'Active') USING (patient_id)
            WHERE patient.emergency_level = level) AS waiting,
           (SELECT count(*) FROM doctor
            WHERE availability_status = 'Available' AND list_contains(specializations, specialization)) AS free_doctors,
           (SELECT count(*) FROM ({AVAILABLE_BEDS}) WHERE list_contains(bed_types, bed_type)) AS free_beds
    FROM {ASSIGNMENT_MATRIX})
"""

VALIDATE_ADMISSIONS = f"""
SELECT seq, reason IS NULL AS accepted, reason FROM (
    SELECT seq, CASE
        WHEN r.admission_id IS NULL OR r.patient_id IS NULL OR r.doctor_id IS NULL OR r.bed_id IS NULL THEN 'malformed'
        WHEN p.patient_id IS NULL THEN 'patient_not_found'
        WHEN d.doctor_id IS NULL THEN 'doctor_not_found'
        WHEN availability_status = 'Fatigued' AND coalesce(fatigued_until > ts, true) THEN 'doctor_fatigued'
        WHEN list_contains(specializations, specialization) IS NOT TRUE THEN 'specialization_mismatch'
        WHEN r.patient_id IN (SELECT patient_id FROM admission WHERE status = 'Active') THEN 'already_admitted'
        WHEN b.bed_id IS NULL THEN 'bed_not_found'
        WHEN b.status IS DISTINCT FROM 'Available' THEN 'bed_unavailable'
        WHEN list_contains(bed_types, b.bed_type) IS NOT TRUE THEN 'bed_type_mismatch'
        WHEN r.admission_id IN (SELECT admission_id FROM admission) THEN 'duplicate_id' END AS reason
    FROM {requests("admit")} r
    LEFT JOIN patient p ON p.patient_id = r.patient_id
    LEFT JOIN doctor d ON d.doctor_id = r.doctor_id
    LEFT JOIN bed b ON b.bed_id = r.bed_id
    LEFT JOIN {ASSIGNMENT_MATRIX} ON level = p.emergency_level)
"""

RESOLVE_BED_CLAIMS = f"""
SELECT seq, bed_id, seq IS NOT DISTINCT FROM winner_seq AS accepted,
       CASE WHEN NOT stored THEN 'bed_not_found' WHEN NOT accepted THEN 'bed_unavailable' END AS reason, winner_seq
FROM (
    SELECT seq, r.bed_id, b.bed_id IS NOT NULL AS stored,
           min(seq) FILTER (b.status = 'Available') OVER (PARTITION BY r.bed_id) AS winner_seq
    FROM {requests("admit")} r LEFT JOIN bed b ON b.bed_id = r.bed_id
    WHERE r.bed_id IS NOT NULL)
"""

ASSIGN_IDS = " UNION ALL ".join(
    f"""
    SELECT seq, '{table}' AS table_name,
           (SELECT greatest(max({table}_id), {id_floor}) FROM {table}) + row_number() OVER (ORDER BY seq) AS new_id
    FROM {requests(kind)}
    """
    for kind, table, id_floor in [
        ("admit", "admission", 600),
        ("add_bed", "bed", 100),
        ("add_stock_item", "inventory", 0),
    ]
)

OCCUPY_ON_ADMISSION = f"""
WITH inserted AS (
    FROM {requests("admit")}
    WHERE admission_id IS NOT NULL AND patient_id IS NOT NULL AND doctor_id IS NOT NULL AND bed_id IS NOT NULL
)
SELECT 'bed' AS table_name, bed_id AS row_key, status AS old_status,
       if(bed_id IN (SELECT bed_id FROM inserted), 'Occupied', status) AS new_status
FROM bed
UNION ALL
SELECT 'doctor', doctor_id, availability_status,
       if(doctor_id IN (SELECT doctor_id FROM inserted), 'Busy', availability_status)
FROM doctor
"""

RELEASE_ON_DISCHARGE = f"""
WITH releasing AS (
    FROM admission a SEMI JOIN {requests("discharge")} USING (admission_id) WHERE a.status <> 'Discharged'
), remaining AS (
    FROM admission a ANTI JOIN releasing USING (admission_id) WHERE a.status = 'Active'
)
SELECT 'bed' AS table_name, bed_id AS row_key, status AS old_status,
       if(bed_id IN (SELECT bed_id FROM releasing), 'Available', status) AS new_status
FROM bed
UNION ALL
SELECT 'doctor', doctor_id, availability_status,
       if(doctor_id IN (SELECT doctor_id FROM releasing EXCEPT SELECT doctor_id FROM remaining),
          'Available', availability_status)
FROM doctor
"""

_FATIGUE_CTES = f"""
WITH critical AS (
    SELECT admission_id, doctor_id, admission_date FROM admission JOIN patient USING (patient_id) WHERE {IS_CRITICAL}
), loads AS (
    SELECT a.*, count(*) AS critical_count
    FROM critical a JOIN critical e
        ON e.doctor_id = a.doctor_id AND e.admission_date >= a.admission_date - INTERVAL 12 HOUR
        AND (e.admission_date, e.admission_id) <= (a.admission_date, a.admission_id)
    GROUP BY ALL
), triggers AS (
    SELECT *, admission_date + INTERVAL 8 HOUR AS rest_until FROM loads WHERE critical_count >= 5
)
"""

CRITICAL_LOAD = f"{_FATIGUE_CTES} FROM loads"

FLAG_FATIGUE = f"""{_FATIGUE_CTES}
SELECT doctor_id, count(admission_id) AS trigger_count,
       if(trigger_count > 0, 'Fatigued', any_value(d.availability_status)) AS availability_status,
       coalesce(max(rest_until), any_value(d.fatigued_until)) AS fatigued_until
FROM doctor d LEFT JOIN triggers USING (doctor_id)
GROUP BY doctor_id
"""

FATIGUE_BREACHES = f"""{_FATIGUE_CTES}
SELECT a.admission_id, a.doctor_id, a.admission_date, t.admission_id AS trigger_id, rest_until
FROM admission a JOIN triggers t
    ON t.doctor_id = a.doctor_id AND a.admission_date < rest_until
    AND (t.admission_date, t.admission_id) < (a.admission_date, a.admission_id)
QUALIFY row_number() OVER (PARTITION BY a.admission_id ORDER BY t.admission_date DESC, t.admission_id DESC) = 1
"""

FATIGUE_EVENTS = f"""{_FATIGUE_CTES}
SELECT admission_id, 'fatigued' AS event, doctor_id, admission_date AS event_time FROM triggers
UNION ALL
SELECT admission_id, 'cleared', doctor_id, rest_until FROM triggers t
WHERE NOT EXISTS (
    FROM triggers later WHERE later.doctor_id = t.doctor_id AND later.admission_date < t.rest_until
    AND (later.admission_date, later.admission_id) > (t.admission_date, t.admission_id))
"""
