"""Independent reference implementations of the history jobs in DuckDB SQL, using all-pairs joins where simplest."""

from wardflow.plans.reports_sql import TRIAGE_RANK, percent_sql
from wardflow.plans.requests_sql import requests

DAILY_OCCUPANCY = f"""
WITH calendar AS (
    SELECT hospital_id, count(bed_id) AS beds,
           unnest((SELECT list(DISTINCT admission_date::DATE) FROM admission)) AS day
    FROM hospital LEFT JOIN ward USING (hospital_id) LEFT JOIN bed USING (ward_id)
    GROUP BY hospital_id
), stays AS (
    SELECT hospital_id, admission_date::DATE AS first_day, discharge_date, a.status
    FROM admission a JOIN bed USING (bed_id) JOIN ward USING (ward_id)
)
SELECT hospital_id, day,
       count(*) FILTER (first_day = day) AS admissions,
       count(*) FILTER (discharge_date = day) AS discharges,
       count(*) FILTER (first_day <= day AND coalesce(discharge_date > day, status = 'Active')) AS in_house,
       {percent_sql("in_house", "beds")} AS occupancy_pct
FROM calendar LEFT JOIN stays USING (hospital_id)
GROUP BY hospital_id, day, beds
"""

LENGTH_OF_STAY = f"""
SELECT hospital_id, {TRIAGE_RANK} AS triage_rank, count(*) AS stays, avg(days) AS mean_days,
       median(days)::DOUBLE AS median_days, max(days)::INT AS max_days
FROM (SELECT *, discharge_date - admission_date::DATE AS days FROM admission WHERE status = 'Discharged')
JOIN patient USING (patient_id) JOIN bed USING (bed_id) JOIN ward USING (ward_id) JOIN hospital USING (hospital_id)
WHERE days >= 0
GROUP BY ALL
"""

READMISSIONS = """
SELECT admission_id, patient_id, lag(admission_id) OVER visits AS previous_admission_id,
       (admission_date::DATE - lag(discharge_date) OVER visits)::INT AS gap_days,
       doctor_id = lag(doctor_id) OVER visits AS same_doctor
FROM admission
WINDOW visits AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)
QUALIFY lag(status) OVER visits = 'Discharged' AND gap_days BETWEEN 0 AND 30
"""

OVERLAPPING_STAYS = """
SELECT a.admission_id, a.bed_id, a.admission_date, count(*) AS holders,
       first(h.admission_id ORDER BY h.admission_date, h.admission_id) AS first_holder_id
FROM admission a JOIN admission h
    ON h.bed_id = a.bed_id AND (h.admission_date, h.admission_id) < (a.admission_date, a.admission_id)
    AND coalesce(h.discharge_date > a.admission_date::DATE, h.status = 'Active')
GROUP BY ALL
"""

APPROX_BUSIEST_RESOURCES = f"""
SELECT resource_id, count(*) AS requests
FROM {requests("move_stock")} JOIN inventory USING (inventory_id)
WHERE action = 'use'
GROUP BY resource_id
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
