"""Independent reference implementations of the maintenance jobs in DuckDB SQL, using their default arguments."""

from wardflow.plans.reports_sql import fold_case_and_accents

REHEARSE_CENSUS_RESET = """
WITH stored(table_name, row_count, available_rows, resting_rows) AS (
    SELECT 'admission', count(*), 0, 0 FROM admission
    UNION ALL SELECT 'patient', count(*), 0, 0 FROM patient
    UNION ALL SELECT 'bed', count(*), count(*) FILTER (status = 'Available'), 0 FROM bed
    UNION ALL SELECT 'doctor', count(*), count(*) FILTER (availability_status = 'Available'), count(fatigued_until)
    FROM doctor
)
SELECT unnest(['before', 'stopped']) AS moment, * FROM stored
UNION ALL
SELECT 'restarted', table_name, if(table_name IN ('bed', 'doctor'), row_count, 0) AS kept, kept, 0 FROM stored
"""

CONSOLIDATE_HOSPITALS = """
SELECT table_name, row_key, old_hospital_id, coalesce(target, old_hospital_id) AS hospital_id FROM (
    SELECT *, (SELECT hospital_id FROM hospital WHERE hospital_id = 1) AS target FROM (
        SELECT 'hospital' AS table_name, hospital_id AS row_key, hospital_id AS old_hospital_id FROM hospital
        UNION ALL SELECT 'ward', ward_id, hospital_id FROM ward
        UNION ALL SELECT 'inventory', inventory_id, hospital_id FROM inventory))
WHERE table_name <> 'hospital' OR row_key = coalesce(target, row_key)
"""

EXPIRE_FATIGUE = """
SELECT doctor_id, if(cleared, 'Available', status) AS availability_status, if(cleared, NULL, rest) AS fatigued_until,
       cleared
FROM (SELECT doctor_id, availability_status AS status, fatigued_until AS rest,
             (status = 'Fatigued' AND rest <= TIMESTAMP '2025-07-01 04:00:00') IS TRUE AS cleared
      FROM doctor)
"""

PROVISION_ACCOUNTS = f"""
WITH candidates AS (
    SELECT 'admin' || range AS username, 'Admin' AS role, NULL::BIGINT AS doctor_id FROM range(1, 11)
    UNION ALL
    SELECT 'dr' || coalesce(lower(replace(replace(name, 'Dr. ', ''), ' ', '')), 'none') || doctor_id,
           'Doctor', doctor_id
    FROM doctor
)
SELECT *, false AS added FROM staff_account
UNION ALL
SELECT username, TIMESTAMPTZ '2025-07-01 00:00:00+00', role, doctor_id, true
FROM candidates
WHERE length(username) <= 50 AND {fold_case_and_accents("username")} NOT IN (SELECT {fold_case_and_accents("username")} FROM staff_account)
QUALIFY row_number() OVER (PARTITION BY {fold_case_and_accents("username")} ORDER BY doctor_id) = 1
"""
