"""Independent DuckDB SQL implementations of the report jobs, querying views named after the tables."""


def fold_case_and_accents(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place, using integer arithmetic."""
    return f"((2000 * ({numerator})::HUGEINT + {denominator}) // nullif(2 * ({denominator})::HUGEINT, 0))::DOUBLE / 10"


TRIAGE_RANK = f"coalesce(list_position(['critical', 'high', 'medium', 'low'], {fold_case_and_accents('emergency_level')}), 5)"
IS_CRITICAL = f"{fold_case_and_accents('emergency_level')} = 'critical'"

_BED_LOCATION_JOIN = (
    "bed b JOIN ward w USING (ward_id) JOIN hospital h USING (hospital_id)"
)
_ADMISSION_JOIN = f"{_BED_LOCATION_JOIN} JOIN admission a USING (bed_id) JOIN doctor d USING (doctor_id)"
_INVENTORY_JOIN = "inventory JOIN medical_resource USING (resource_id) JOIN hospital h USING (hospital_id)"

EMERGENCY_READINESS = f"""
SELECT h.hospital_id,
       count(DISTINCT w.ward_id) AS total_wards,
       count(b.bed_id) AS total_beds,
       count(*) FILTER (b.status = 'Available') AS available_beds,
       count(*) FILTER (b.status = 'Occupied') AS occupied_beds,
       count(*) FILTER (b.status = 'Maintenance') AS maintenance_beds,
       {percent_sql("occupied_beds", "total_beds")} AS occupancy_pct,
       coalesce(any_value(low.items), 0) AS low_stock_count,
       coalesce(sum(active.stays), 0)::BIGINT AS active_admissions
FROM hospital h
LEFT JOIN ward w USING (hospital_id)
LEFT JOIN bed b USING (ward_id)
LEFT JOIN (SELECT bed_id, count(*) AS stays FROM admission WHERE status = 'Active' GROUP BY ALL) active
    USING (bed_id)
LEFT JOIN (SELECT hospital_id, count(*) AS items FROM inventory WHERE quantity <= threshold_level GROUP BY ALL) low
    USING (hospital_id)
GROUP BY h.hospital_id
"""

DASHBOARD = f"""
SELECT (SELECT count(*) FROM patient) AS total_patients,
       (SELECT count(*) FROM admission WHERE status = 'Active') AS active_admissions,
       (SELECT count(*) FROM bed WHERE status = 'Available') AS available_beds,
       (SELECT count(*) FROM bed WHERE status = 'Occupied') AS occupied_beds,
       (SELECT count(*) FROM doctor WHERE availability_status = 'Available') AS available_doctors,
       (SELECT count(*) FROM doctor WHERE availability_status = 'Fatigued') AS fatigued_doctors,
       (SELECT count(*) FROM inventory WHERE quantity < threshold_level) AS low_stock_items,
       (SELECT count(*) FROM admission JOIN patient USING (patient_id)
        WHERE status = 'Active' AND {IS_CRITICAL}) AS critical_patients,
       (SELECT count(*) FROM hospital) AS total_hospitals
"""

DOCTOR_DASHBOARD = f"""
SELECT doctor_id,
       count(DISTINCT patient_id) AS total_patients,
       count(*) FILTER (status = 'Active') AS active_admissions,
       0::BIGINT AS available_beds,
       0::BIGINT AS occupied_beds,
       0::BIGINT AS available_doctors,
       count(DISTINCT doctor_id) FILTER (availability_status = 'Fatigued') AS fatigued_doctors,
       0::BIGINT AS low_stock_items,
       count(*) FILTER (status = 'Active' AND {IS_CRITICAL}) AS critical_patients,
       0::BIGINT AS total_hospitals
FROM doctor LEFT JOIN admission USING (doctor_id) LEFT JOIN patient USING (patient_id)
GROUP BY doctor_id
"""

HOSPITAL_SUMMARY = """
SELECT hospital_id, name, location, contact_no,
       count(DISTINCT ward_id) AS total_wards,
       count(bed_id) AS total_beds,
       count(*) FILTER (status = 'Available') AS available_beds
FROM hospital LEFT JOIN ward USING (hospital_id) LEFT JOIN bed USING (ward_id)
GROUP BY ALL
"""

WARD_SUMMARY = """
SELECT ward_id, ward_type, capacity,
       count(bed_id) AS total_beds,
       count(*) FILTER (status = 'Available') AS available_beds,
       count(*) FILTER (status = 'Occupied') AS occupied_beds
FROM ward LEFT JOIN bed USING (ward_id)
GROUP BY ALL
"""

BED_DIRECTORY = f"""
SELECT bed_id, bed_type, status, ward_id, ward_type, hospital_id,
       name AS hospital_name, location AS hospital_location,
       coalesce(list_position(['Available', 'Occupied', 'Maintenance'], status), 0) AS status_rank
FROM {_BED_LOCATION_JOIN}
"""

FILTER_BEDS_BY_STATUS = f"""
SELECT status_filter, bed_id, bed_type, status, ward_type, name AS hospital_name
FROM {_BED_LOCATION_JOIN}
JOIN (VALUES ('all'), ('Available'), ('Occupied'), ('Maintenance')) filters(status_filter)
    ON status_filter = 'all' OR status_filter = status
"""

AVAILABLE_BEDS = """
SELECT bed_id, bed_type, ward_type
FROM bed JOIN ward USING (ward_id) ANTI JOIN (FROM admission WHERE status = 'Active') USING (bed_id)
WHERE status = 'Available'
"""

AVAILABLE_DOCTORS = "SELECT doctor_id, name, specialization FROM doctor WHERE availability_status = 'Available'"

DOCTOR_WORKLOAD = """
SELECT doctor_id, name, specialization, availability_status, count(*) FILTER (status = 'Active') AS active_patients
FROM doctor LEFT JOIN admission USING (doctor_id)
GROUP BY ALL
"""

ADMISSION_DETAILS = f"""
SELECT admission_id, admission_date, discharge_date, a.status,
       patient_id, p.name AS patient_name, age AS patient_age, emergency_level,
       doctor_id, d.name AS doctor_name, specialization, bed_id, bed_type, ward_type, h.name AS hospital_name
FROM {_ADMISSION_JOIN} JOIN patient p USING (patient_id)
"""

DOCTOR_PATIENT_REPORT = f"""
SELECT doctor_id, d.name AS doctor_name, specialization, availability_status,
       patient_id, p.name AS patient_name, age, emergency_level,
       admission_id, admission_date, bed_type, ward_type, h.name AS hospital_name
FROM {_ADMISSION_JOIN} JOIN patient p USING (patient_id)
WHERE a.status = 'Active'
"""

DAILY_COUNTS = """
SELECT day, count(*) FILTER (sign > 0) AS admissions, count(*) FILTER (sign < 0) AS discharges,
       sum(sign)::BIGINT AS net_change
FROM (SELECT admission_date::DATE AS day, 1 AS sign FROM admission
      UNION ALL SELECT discharge_date, -1 FROM admission)
WHERE day IS NOT NULL
GROUP BY day
"""

DAILY_STATS = f"{DAILY_COUNTS} ORDER BY day DESC LIMIT 30"

LOOKUP_ADMISSIONS = """
SELECT wanted.admission_id, a.admission_id IS NOT NULL AS found, a.* EXCLUDE (admission_id)
FROM (SELECT DISTINCT admission_id FROM request_log WHERE admission_id IS NOT NULL) wanted
LEFT JOIN admission a ON a.admission_id = wanted.admission_id
"""

PATIENT_ROSTER = f"""
SELECT p.*, if(admission_id IS NULL, 'Not Admitted', 'Admitted') AS current_status, admission_id,
       {TRIAGE_RANK} AS triage_rank
FROM patient p LEFT JOIN (FROM admission WHERE status = 'Active') USING (patient_id)
"""

DOCTOR_ROSTER = f"""
SELECT doctor_id, p.*, 'Admitted' AS current_status, admission_id, {TRIAGE_RANK} AS triage_rank
FROM patient p JOIN admission USING (patient_id)
WHERE status = 'Active'
"""

UNADMITTED_PATIENTS = f"""
SELECT patient_id, name, age, emergency_level, {TRIAGE_RANK} AS triage_rank,
       row_number() OVER (ORDER BY {TRIAGE_RANK}, patient_id) AS queue_position
FROM patient ANTI JOIN (FROM admission WHERE status = 'Active') USING (patient_id)
"""

PATIENT_HISTORY = f"""
SELECT p.*, coalesce(history, []) AS admission_history
FROM patient p LEFT JOIN (
    SELECT patient_id,
           list(struct_pack(admission_id, admission_date, discharge_date, a.status, doctor_name := d.name,
                            specialization, bed_type, ward_type, hospital_name := h.name)
                ORDER BY admission_date DESC, admission_id) AS history
    FROM {_ADMISSION_JOIN}
    GROUP BY patient_id
) USING (patient_id)
"""

SEARCH_PATIENTS = """
SELECT term, patient_id, name
FROM patient JOIN (VALUES ('VOR'), ('o'''), ('é'), ('female critical'), ('%'), ('')) terms(term)
    ON contains(lower(concat_ws(' ', patient_id, name, age, gender, emergency_level)), lower(term))
"""

VIEWER_SCOPE = """
WITH scopes AS (
    SELECT username, doctor_id AS own_id,
           CASE WHEN lower(role) = 'admin' THEN 'all'
                WHEN lower(role) = 'doctor' AND doctor_id IS NOT NULL THEN 'own' ELSE 'none' END AS scope
    FROM staff_account
), seen AS (
    SELECT if(grouping(doctor_id) = 1, 'all', 'own') AS scope, doctor_id, count(*) AS admissions,
           count(*) FILTER (status = 'Active') AS active, count(DISTINCT patient_id) AS patients
    FROM admission GROUP BY ROLLUP (doctor_id)
)
SELECT username, s.scope, coalesce(admissions, 0) AS visible_admissions, coalesce(active, 0) AS visible_active,
       coalesce(patients, 0) AS visible_patients
FROM scopes s
LEFT JOIN seen ON seen.scope = s.scope AND doctor_id IS NOT DISTINCT FROM if(s.scope = 'own', own_id, NULL)
"""

INVENTORY_STATUS = f"""
SELECT inventory_id, resource_name, quantity, threshold_level, name AS hospital_name, location,
       quantity < threshold_level AS low_stock, {percent_sql("quantity", "threshold_level")} AS stock_percent
FROM {_INVENTORY_JOIN}
"""

SEARCH_LISTS = f"""
WITH shown(list_name, row_key, row_text) AS (
    SELECT 'admission_details', admission_id, concat_ws(' ', patient_name, emergency_level, bed_id, status)
    FROM ({ADMISSION_DETAILS})
    UNION ALL
    SELECT 'doctor_workload', doctor_id, concat_ws(' ', name, specialization, availability_status) FROM doctor
    UNION ALL
    SELECT 'inventory_status', inventory_id, concat_ws(' ', resource_name, quantity, threshold_level) FROM {_INVENTORY_JOIN}
    UNION ALL
    SELECT 'doctor_patient_report', admission_id,
           concat_ws(' ', doctor_name, specialization, patient_name, age, patient_id, emergency_level)
    FROM ({DOCTOR_PATIENT_REPORT})
)
SELECT list_name, term, row_key, row_text
FROM shown JOIN (VALUES ('VOR'), ('o'''), ('é'), ('surgery busy'), ('%'), ('')) terms(term)
    ON contains(lower(row_text), lower(term))
"""

RESOURCE_SHORTAGE = f"""
SELECT inventory_id, name AS hospital_name, location, resource_name, quantity, threshold_level,
       threshold_level::BIGINT - quantity AS shortage_amount, {percent_sql("quantity", "threshold_level")} AS stock_pct
FROM {_INVENTORY_JOIN}
WHERE quantity < threshold_level
"""

STOCK_BANDS = f"""
SELECT inventory_id, least(coalesce({percent_sql("quantity", "threshold_level")}, 0), 100) AS pct,
       CASE WHEN pct >= 80 THEN 'ok' WHEN pct >= 40 THEN 'warn' ELSE 'low' END AS band
FROM {_INVENTORY_JOIN}
"""

UNREAD_NOTIFICATIONS = (
    "SELECT *, count(*) OVER () AS unread_count FROM notification WHERE NOT is_read"
)

RECENT_NOTIFICATIONS = """
SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, notification_id)::INT AS list_position
FROM notification
QUALIFY list_position <= 50
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{report_name}' AS report, count(*) AS record_count FROM ({query})"
    for report_name, query in {
        "dashboard": DASHBOARD,
        "emergency_readiness": EMERGENCY_READINESS,
        "doctor_patient_report": DOCTOR_PATIENT_REPORT,
        "daily_stats": DAILY_STATS,
        "resource_shortage": RESOURCE_SHORTAGE,
    }.items()
)
