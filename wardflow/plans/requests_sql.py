"""Independent DuckDB SQL implementations of the request jobs. Sequential state updates use recursive CTEs."""

from wardflow.plans.reports_sql import fold_case_and_accents


def requests(kind: str) -> str:
    return f"(SELECT DISTINCT * FROM request_log WHERE kind = '{kind}')"


ALERT_MESSAGE = """
'Low Stock Alert: "' || resource_name || '" is at ' || quantity || ' (Threshold: ' || threshold_level || ')'
"""

REGISTER_PATIENTS = f"""
WITH r AS (
    SELECT *, patient_id IS NULL OR name IS NULL OR age IS NULL OR gender IS NULL OR emergency_level IS NULL AS empty,
           age BETWEEN 0 AND 120 AND lower(gender) IN ('male', 'female', 'other')
               AND length(name) <= 100 AND length(emergency_level) <= 20 AS valid
    FROM {requests("register_patient")}
)
SELECT seq, patient_id, reason IS NULL AS accepted, reason FROM (
    SELECT *, CASE WHEN empty THEN 'malformed'
                   WHEN patient_id IN (SELECT patient_id FROM patient)
                     OR seq > min(seq) FILTER (valid) OVER (PARTITION BY patient_id) THEN 'duplicate_id'
                   WHEN NOT valid THEN 'constraint' END AS reason
    FROM r)
"""

DISCHARGE_PATIENTS = f"""
WITH outcomes AS (
    SELECT seq, r.admission_id, a.status, a.bed_id, a.doctor_id,
           r.discharge_date >= admission_date::DATE AS in_time,
           CASE WHEN r.admission_id IS NULL OR r.discharge_date IS NULL THEN 'malformed'
                WHEN a.admission_id IS NULL THEN 'not_found'
                WHEN a.status = 'Discharged'
                  OR seq > min(seq) FILTER (in_time) OVER (PARTITION BY r.admission_id) THEN 'already_discharged'
                WHEN NOT in_time THEN 'constraint' END AS reason
    FROM {requests("discharge")} r LEFT JOIN admission a ON a.admission_id = r.admission_id
), active AS (
    SELECT a.doctor_id, seq AS closed_at
    FROM admission a LEFT JOIN (FROM outcomes WHERE reason IS NULL) USING (admission_id)
    WHERE a.status = 'Active'
)
SELECT seq, admission_id, reason IS NULL AS accepted, reason,
       if(reason IS NULL AND status IS NOT NULL, bed_id, NULL) AS freed_bed_id,
       if(reason IS NULL AND status IS NOT NULL AND NOT EXISTS (
              FROM active WHERE active.doctor_id = o.doctor_id AND (closed_at IS NULL OR closed_at > o.seq)),
          doctor_id, NULL) AS freed_doctor_id
FROM outcomes o
"""

PURGE_RECORDS = f"""
WITH stays AS (
    SELECT patient_id,
           (SELECT min(seq) FROM {requests("delete_admission")} d WHERE d.admission_id = a.admission_id) AS gone
    FROM admission a
), outcomes AS (
    SELECT seq, kind, admission_id AS row_key, admission_id IN (SELECT admission_id FROM admission) AS stored,
           if(admission_id IS NULL, 'malformed', NULL) AS reason
    FROM {requests("delete_admission")}
    UNION ALL
    SELECT seq, kind, patient_id, patient_id IN (SELECT patient_id FROM patient),
           CASE WHEN patient_id IS NULL THEN 'malformed'
                WHEN EXISTS (FROM stays JOIN patient USING (patient_id)
                             WHERE patient_id = r.patient_id AND (gone IS NULL OR gone > r.seq)) THEN 'referenced' END
    FROM {requests("delete_patient")} r
)
SELECT seq, kind, row_key, reason IS NULL AS accepted, reason,
       coalesce(stored AND seq = min(seq) FILTER (reason IS NULL) OVER (PARTITION BY kind, row_key), false) AS deleted
FROM outcomes
"""

SET_DOCTOR_STATUS = f"""
WITH RECURSIVE screened AS (
    SELECT seq, ts, doctor_id, status,
           CASE WHEN doctor_id IS NULL OR status IS NULL THEN 'malformed'
                WHEN status NOT IN ('Available', 'Busy', 'On Leave', 'Fatigued') THEN 'invalid_status'
                WHEN doctor_id NOT IN (SELECT doctor_id FROM doctor) THEN 'not_found' END AS fault
    FROM {requests("set_doctor_status")}
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY doctor_id ORDER BY seq) AS n FROM screened WHERE fault IS NULL
), states(doctor_id, n, seq, locked, status, rest) AS (
    SELECT doctor_id, 0::BIGINT, NULL::BIGINT, false, availability_status, fatigued_until FROM doctor
    UNION ALL
    SELECT r.doctor_id, r.n, r.seq,
           coalesce(r.status <> 'Fatigued' AND s.status = 'Fatigued' AND coalesce(s.rest > ts, true), false) AS held,
           if(held, s.status, r.status), if(held, s.rest, if(r.status = 'Fatigued', ts + INTERVAL 8 HOUR, NULL))
    FROM states s JOIN numbered r ON r.doctor_id = s.doctor_id AND r.n = s.n + 1
)
SELECT seq, r.doctor_id, fault IS NULL AND NOT locked AS accepted,
       coalesce(fault, if(locked, 'fatigue_locked', NULL)) AS reason, if(locked, NULL, rest) AS fatigued_until
FROM screened r LEFT JOIN states USING (seq)
"""

_IS_VALID_NEW_BED_TYPE = "bed_type IN ('General', 'ICU', 'Private', 'Semi-Private')"
_IS_VALID_BED_STATUS = "status IN ('Available', 'Occupied', 'Maintenance')"

ADD_BEDS = f"""
WITH r AS (
    SELECT *, {_IS_VALID_NEW_BED_TYPE} AS typed, ward_id IN (SELECT ward_id FROM ward) AS housed FROM {requests("add_bed")}
)
SELECT seq, bed_id, reason IS NULL AS accepted, reason FROM (
    SELECT *, CASE WHEN bed_id IS NULL OR ward_id IS NULL OR bed_type IS NULL THEN 'malformed'
                   WHEN NOT typed THEN 'invalid_type'
                   WHEN bed_id IN (SELECT bed_id FROM bed)
                     OR seq > min(seq) FILTER (typed AND housed) OVER (PARTITION BY bed_id) THEN 'duplicate_id'
                   WHEN NOT housed THEN 'ward_not_found' END AS reason
    FROM r)
"""

REMOVE_BEDS = f"""
SELECT seq, bed_id, reason IS NULL AS accepted, reason FROM (
    SELECT seq, r.bed_id,
           CASE WHEN r.bed_id IS NULL THEN 'malformed'
                WHEN b.bed_id IS NULL THEN 'not_found'
                WHEN b.status = 'Occupied' THEN 'occupied'
                WHEN r.bed_id IN (SELECT bed_id FROM admission) THEN 'referenced'
                WHEN seq > min(seq) OVER (PARTITION BY r.bed_id) THEN 'not_found' END AS reason
    FROM {requests("remove_bed")} r LEFT JOIN bed b ON b.bed_id = r.bed_id)
"""

SET_BED_STATUS = f"""
SELECT seq, bed_id, reason IS NULL AS accepted, reason,
       if(reason IS NULL, lag(status, 1, stored) OVER (PARTITION BY bed_id, reason ORDER BY seq), NULL) AS old_status,
       if(reason IS NULL, status, NULL) AS new_status
FROM (
    SELECT seq, r.bed_id, r.status, b.status AS stored,
           CASE WHEN r.bed_id IS NULL OR r.status IS NULL THEN 'malformed'
                WHEN NOT r.{_IS_VALID_BED_STATUS} THEN 'invalid_status'
                WHEN b.bed_id IS NULL THEN 'not_found' END AS reason
    FROM {requests("set_bed_status")} r LEFT JOIN bed b ON b.bed_id = r.bed_id)
"""

BED_LIFECYCLE = f"""
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY bed_id ORDER BY seq) AS n FROM (
        FROM {requests("add_bed")} WHERE {_IS_VALID_NEW_BED_TYPE} AND ward_id IN (SELECT ward_id FROM ward)
        UNION ALL FROM {requests("remove_bed")} WHERE bed_id NOT IN (SELECT bed_id FROM admission)
        UNION ALL FROM {requests("set_bed_status")} WHERE {_IS_VALID_BED_STATUS})
    WHERE bed_id IS NOT NULL
), states(bed_id, n, image) AS (
    SELECT bed_id, 0::BIGINT,
           if(bed_type IS NULL, NULL, struct_pack(bed_type, status, ward_id, last_seq := NULL::BIGINT))
    FROM bed FULL JOIN (SELECT DISTINCT bed_id FROM steps) USING (bed_id)
    UNION ALL
    SELECT r.bed_id, r.n,
           CASE WHEN kind = 'add_bed' AND image IS NULL
                    THEN struct_pack(r.bed_type, status := 'Available', r.ward_id, last_seq := seq)
                WHEN kind = 'remove_bed' AND image.status IS DISTINCT FROM 'Occupied' THEN NULL
                WHEN kind = 'set_bed_status' AND image IS NOT NULL
                    THEN struct_pack(bed_type := image.bed_type, r.status, ward_id := image.ward_id, last_seq := seq)
                ELSE image END
    FROM states s JOIN steps r ON r.bed_id = s.bed_id AND r.n = s.n + 1
)
SELECT bed_id, image.* FROM (FROM states QUALIFY n = max(n) OVER (PARTITION BY bed_id)) WHERE image IS NOT NULL
"""

# Requires a preceding ``guarded`` CTE listing the items whose quantity must not drop to or below ``guarded_level``.
_MOVEMENT_PROCESSING_CTES = f"""
screened AS (
    SELECT seq, ts, inventory_id, action, amount, if(action = 'use', -amount::BIGINT, amount) AS change,
           CASE WHEN inventory_id IS NULL OR action IS NULL OR amount IS NULL THEN 'malformed'
                WHEN action = 'use' AND lower(coalesce(role, 'admin')) <> 'doctor'
                  OR action = 'add' AND lower(role) = 'doctor' THEN 'forbidden'
                WHEN inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'not_found'
                WHEN action NOT IN ('use', 'add') THEN 'invalid_action' END AS fault
    FROM {requests("move_stock")}
), numbered AS MATERIALIZED (
    SELECT inventory_id, seq, change, row_number() OVER (PARTITION BY inventory_id ORDER BY seq) AS n, guarded_level
    FROM screened LEFT JOIN guarded USING (inventory_id) WHERE fault IS NULL
), levels(inventory_id, n, seq, before, after) AS (
    SELECT inventory_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, quantity::BIGINT FROM inventory
    UNION ALL
    SELECT r.inventory_id, r.n, r.seq, after,
           CASE WHEN after > guarded_level AND after + change <= guarded_level THEN after
                WHEN after + change BETWEEN 0 AND 2147483647 THEN after + change ELSE after END
    FROM levels l JOIN numbered r ON r.inventory_id = l.inventory_id AND r.n = l.n + 1
), movements AS (
    SELECT r.*, threshold_level, resource_id,
           coalesce(fault, CASE WHEN action = 'use' AND amount > before THEN 'insufficient_stock'
                                WHEN before + change NOT BETWEEN 0 AND 2147483647 OR before + change <> after
                                    THEN 'constraint' END) AS reason,
           reason IS NULL AS accepted,
           if(accepted, before, NULL)::INT AS old_quantity,
           if(accepted, after, NULL)::INT AS new_quantity,
           accepted AND after <= threshold_level AND before > threshold_level AS alerted
    FROM screened r LEFT JOIN inventory USING (inventory_id) LEFT JOIN levels USING (seq)
), alerts AS (
    SELECT seq, inventory_id, new_quantity AS quantity, {ALERT_MESSAGE} AS message, ts AS created_at
    FROM movements LEFT JOIN medical_resource USING (resource_id)
    WHERE alerted
)
"""

_MOVEMENT_CTES = f"""
WITH RECURSIVE guarded AS (SELECT inventory_id, threshold_level AS guarded_level FROM inventory WHERE false),
{_MOVEMENT_PROCESSING_CTES}"""

_NAME_CHECKED_MOVEMENT_CTES = f"""
WITH RECURSIVE guarded AS (
    SELECT inventory_id, threshold_level AS guarded_level FROM inventory ANTI JOIN medical_resource USING (resource_id)
), {_MOVEMENT_PROCESSING_CTES}"""

APPLY_STOCK_MOVEMENTS = f"""{_NAME_CHECKED_MOVEMENT_CTES}
SELECT seq, inventory_id, accepted, reason, old_quantity, new_quantity, alerted FROM movements
"""

STOCK_ALERTS = f"{_MOVEMENT_CTES} FROM alerts"

LOW_STOCK_ALERTS = f"""{_NAME_CHECKED_MOVEMENT_CTES}
SELECT seq,
       (SELECT coalesce(max(notification_id), 0) FROM notification)
           + row_number() OVER (ORDER BY seq) AS notification_id,
       inventory_id, quantity, message, 'Critical' AS type, false AS is_read, created_at
FROM alerts
"""

CLOSING_STOCK = f"""{_MOVEMENT_CTES}
SELECT inventory_id, quantity AS opening_quantity,
       coalesce(sum(amount) FILTER (accepted AND action = 'add'), 0)::BIGINT AS units_added,
       coalesce(sum(amount) FILTER (accepted AND action = 'use'), 0)::BIGINT AS units_used,
       count(reason) AS refused,
       coalesce(arg_max(new_quantity, seq), quantity) AS closing_quantity,
       greatest(i.threshold_level::BIGINT - closing_quantity, 0) AS shortage_amount
FROM inventory i LEFT JOIN movements USING (inventory_id)
GROUP BY inventory_id, quantity, i.threshold_level
"""

REGISTER_INVENTORY = f"""
WITH screened AS (
    SELECT seq, hospital_id,
           CASE WHEN resource_name IS NULL OR hospital_id IS NULL OR quantity IS NULL OR threshold_level IS NULL
                    THEN 'malformed'
                WHEN length(resource_name) > 100 THEN 'constraint' END AS fault,
           if(fault IS NULL, {fold_case_and_accents("resource_name")}, NULL) AS label,
           hospital_id IN (SELECT hospital_id FROM hospital) AND quantity >= 0 AND threshold_level >= 0 AS valid
    FROM {requests("add_stock_item")}
), known AS (
    SELECT {fold_case_and_accents("resource_name")} AS label, min(resource_id) AS resource_id FROM medical_resource GROUP BY ALL
), catalogue AS (
    FROM known
    UNION ALL
    SELECT label, (SELECT coalesce(max(resource_id), 0) FROM medical_resource) + row_number() OVER (ORDER BY min(seq))
    FROM screened ANTI JOIN known USING (label) WHERE label IS NOT NULL GROUP BY label
), outcomes AS (
    SELECT seq, resource_id,
           coalesce(fault, CASE WHEN tracked
                                  OR seq > min(seq) FILTER (valid) OVER (PARTITION BY hospital_id, resource_id)
                                    THEN 'already_tracked'
                                WHEN NOT valid THEN 'constraint' END) AS reason
    FROM screened LEFT JOIN catalogue USING (label)
    LEFT JOIN (SELECT DISTINCT hospital_id, resource_id, true AS tracked FROM inventory)
        USING (hospital_id, resource_id)
)
SELECT seq, reason IS NULL AS accepted, reason, resource_id,
       if(reason IS NULL,
          (SELECT coalesce(max(inventory_id), 0) FROM inventory) + row_number() OVER (PARTITION BY reason ORDER BY seq),
          NULL) AS inventory_id
FROM outcomes
"""

DISMISS_ALERTS = """
SELECT notification_id, if(named, true, was_read) AS is_read, named AND was_read IS NOT TRUE AS changed FROM (
    SELECT notification_id, is_read AS was_read,
           EXISTS (FROM request_log r WHERE kind = 'dismiss_alert' AND r.notification_id = n.notification_id) AS named
    FROM notification n)
"""
