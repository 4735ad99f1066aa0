"""Independent reference implementations of the audit jobs in DuckDB SQL."""

from wardflow.model.schema import CURRENT_BACKUP_LAYOUT, OLD_BACKUP_LAYOUT
from wardflow.plans.loading_sql import BACKUP_TUPLES, VIOLATIONS_CTE, strict_cast_sql
from wardflow.plans.requests_sql import ALERT_MESSAGE
from wardflow.plans.staffing_sql import ASSIGNMENT_MATRIX

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {primary_key}::VARCHAR AS row_key, '{foreign_key}' AS column_name, {foreign_key} AS missing_id
    FROM {table} ANTI JOIN {parent_table} USING ({foreign_key}) WHERE {foreign_key} IS NOT NULL
    """
    for table, primary_key, foreign_key, parent_table in [
        ("admission", "admission_id", "patient_id", "patient"),
        ("admission", "admission_id", "doctor_id", "doctor"),
        ("admission", "admission_id", "bed_id", "bed"),
        ("bed", "bed_id", "ward_id", "ward"),
        ("ward", "ward_id", "hospital_id", "hospital"),
        ("inventory", "inventory_id", "hospital_id", "hospital"),
        ("inventory", "inventory_id", "resource_id", "medical_resource"),
        ("staff_account", "username", "doctor_id", "doctor"),
    ]
)

AUDIT_ASSIGNMENTS = f"""
FROM (
    SELECT admission_id, unnest(rules) AS rule FROM (
        SELECT admission_id, [
            if(count(*) OVER (PARTITION BY a.bed_id) > 1, 'bed_booked_twice', NULL),
            if(count(*) OVER (PARTITION BY a.patient_id) > 1, 'patient_booked_twice', NULL),
            if(p.patient_id IS NOT NULL AND d.doctor_id IS NOT NULL
               AND list_contains(specializations, specialization) IS NOT TRUE, 'specialization_mismatch', NULL),
            if(p.patient_id IS NOT NULL AND b.bed_id IS NOT NULL
               AND list_contains(bed_types, bed_type) IS NOT TRUE, 'bed_type_mismatch', NULL)] AS rules
        FROM admission a
        LEFT JOIN patient p ON p.patient_id = a.patient_id
        LEFT JOIN doctor d ON d.doctor_id = a.doctor_id
        LEFT JOIN bed b ON b.bed_id = a.bed_id
        LEFT JOIN {ASSIGNMENT_MATRIX} ON level = emergency_level
        WHERE a.status = 'Active'))
WHERE rule IS NOT NULL
"""

STATUS_DRIFT = """
WITH loads AS (
    SELECT 'bed' AS table_name, bed_id AS row_key, b.status AS stored_status,
           count(*) FILTER (a.status = 'Active') AS active_admissions, ['Occupied'] AS in_use
    FROM bed b LEFT JOIN admission a USING (bed_id) GROUP BY ALL
    UNION ALL
    SELECT 'doctor', doctor_id, availability_status, count(*) FILTER (status = 'Active'), ['Busy', 'Fatigued']
    FROM doctor LEFT JOIN admission USING (doctor_id) GROUP BY ALL
)
SELECT * EXCLUDE (in_use), if(active_admissions = 0, 'marked_but_idle', 'in_use_but_unmarked') AS issue
FROM loads
WHERE if(active_admissions = 0, stored_status = in_use[1], list_contains(in_use, stored_status) IS NOT TRUE)
"""

CHECK_KEYS = f"""
SELECT file_name, line_no, tuple_no, table_name, cells[1] AS row_key,
       if(row_key IS NULL, 'null_key', 'duplicate_key') AS rule,
       nullif(count(cells[1]) OVER (PARTITION BY file_name, table_name, cells[1]), 0) AS copies
FROM {BACKUP_TUPLES}
QUALIFY copies IS DISTINCT FROM 1
"""

CHECK_ROWS = f"{VIOLATIONS_CTE} FROM violations"

_LAYOUTS = ", ".join(
    f"('{name}', {len(old_table.fields)}, {CURRENT_BACKUP_LAYOUT[name].columns})"
    for name, old_table in OLD_BACKUP_LAYOUT.items()
)
_IS_FIRST_OCCURRENCE = "row_number() OVER (PARTITION BY site, feed, table_name, row_key ORDER BY file_name, line_no, tuple_no) = 1"

DUMP_CHANGES = f"""
WITH firsts AS (
    SELECT *, {strict_cast_sql("cells[1]", "bigint")} AS row_key
    FROM {BACKUP_TUPLES} JOIN (VALUES {_LAYOUTS}) layouts(table_name, old_length, names) USING (table_name)
    WHERE row_key IS NOT NULL AND len(cells) = if(feed = 'dump_old', old_length, len(names))
      AND site IN (SELECT site FROM landing_line WHERE feed = 'dump_old'
                   INTERSECT SELECT site FROM landing_line WHERE feed = 'dump_new')
    QUALIFY {_IS_FIRST_OCCURRENCE}
), pairs AS (
    SELECT site, table_name, row_key, n.names, o.cells AS earlier, n.cells AS later
    FROM (FROM firsts WHERE feed = 'dump_old') o
    FULL JOIN (FROM firsts WHERE feed = 'dump_new') n USING (site, table_name, row_key)
)
FROM (
    SELECT site, table_name, row_key,
           CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted' ELSE 'updated' END AS change,
           if(earlier IS NULL OR later IS NULL, [], list_filter(names, lambda name, i:
              (earlier[i] || if(name = 'admission_date', ' 00:00:00', '')) IS DISTINCT FROM later[i]
           )) AS changed_columns
    FROM pairs)
WHERE change <> 'updated' OR len(changed_columns) > 0
"""

DUMP_STOCK_ALERTS = f"""
WITH firsts AS (
    SELECT *, {strict_cast_sql("cells[1]", "bigint")} AS row_key, cells[2] AS resource_name,
           {strict_cast_sql("cells[2]", "int")} AS quantity, {strict_cast_sql("cells[3]", "int")} AS threshold_level,
           {strict_cast_sql("cells[4]", "bigint")} AS hospital_id, {strict_cast_sql("cells[5]", "bigint")} AS resource_id
    FROM {BACKUP_TUPLES}
    WHERE row_key IS NOT NULL AND CASE table_name
        WHEN 'resource' THEN len(cells) = 2 AND resource_name IS NOT NULL
        WHEN 'inventory' THEN len(cells) = 5 AND list_count([quantity, threshold_level, hospital_id, resource_id]) = 4
    END
    QUALIFY {_IS_FIRST_OCCURRENCE}
)
SELECT * EXCLUDE (resource_name), {ALERT_MESSAGE} AS message FROM (
    SELECT n.site, n.row_key AS inventory_id, o.quantity AS old_quantity, n.quantity, n.threshold_level, r.resource_name
    FROM firsts n JOIN firsts o USING (site, table_name, row_key)
    LEFT JOIN firsts r ON (r.site, r.feed, r.table_name, r.row_key) = (n.site, n.feed, 'resource', n.resource_id)
    WHERE n.table_name = 'inventory' AND n.feed = 'dump_new' AND o.feed = 'dump_old'
      AND n.quantity <= n.threshold_level AND o.quantity > n.threshold_level)
"""
