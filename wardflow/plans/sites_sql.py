"""Independent DuckDB SQL implementations of the standalone site jobs."""

from wardflow.model.schema import BACKUP_LAYOUTS, CURRENT_BACKUP_LAYOUT
from wardflow.plans.loading_sql import BACKUP_TUPLES, table_violations_sql
from wardflow.plans.reports_sql import fold_case_and_accents, percent_sql

_VIOLATIONS_SQL = " UNION ALL ".join(
    table_violations_sql(name, table, f"(FROM latest WHERE feed = '{feed}')")
    for feed, layout in BACKUP_LAYOUTS.items()
    for name, table in layout.items()
)

_SITE_ROWS_CTES = f"""
WITH latest AS MATERIALIZED (
    FROM {BACKUP_TUPLES}
    WHERE feed = 'dump_new' OR site NOT IN (SELECT site FROM landing_line WHERE feed = 'dump_new')
), valid AS (
    SELECT file_name, line_no, tuple_no FROM ({_VIOLATIONS_SQL}) GROUP BY ALL HAVING count(rule) = 0
), kept AS MATERIALIZED (
    SELECT site, table_name, cells, [try_cast(cell AS BIGINT) FOR cell IN cells] AS numbers, numbers[1] AS id
    FROM latest SEMI JOIN valid USING (file_name, line_no, tuple_no)
    QUALIFY row_number() OVER (PARTITION BY site, table_name, id ORDER BY file_name, line_no, tuple_no) = 1
)"""

PUBLISH_SITE_REPORTS = f"""{_SITE_ROWS_CTES}, beds AS (
    SELECT site, numbers[4] AS ward_id, lower(cells[3]) AS status,
           (SELECT count(*) FROM kept a
            WHERE a.table_name = 'admission' AND a.site = b.site AND a.numbers[7] = b.id
              AND lower(a.cells[4]) = 'active') AS patients
    FROM kept b WHERE table_name = 'bed'
), totals AS (
    SELECT h.site, h.id AS hospital_id, count(DISTINCT w.id) AS total_wards, count(b.ward_id) AS total_beds,
           count(*) FILTER (status = 'available') AS available_beds,
           count(*) FILTER (status = 'occupied') AS occupied_beds,
           count(*) FILTER (status = 'maintenance') AS maintenance_beds,
           coalesce(sum(patients), 0)::BIGINT AS active_admissions
    FROM kept h
    LEFT JOIN kept w ON w.table_name = 'ward' AND w.site = h.site AND w.numbers[4] = h.id
    LEFT JOIN beds b ON b.site = w.site AND b.ward_id = w.id
    WHERE h.table_name = 'hospital' GROUP BY ALL
)
SELECT * EXCLUDE (active_admissions), {percent_sql("occupied_beds", "total_beds")} AS occupancy_pct,
       (SELECT count(*) FROM kept i
        WHERE i.table_name = 'inventory' AND i.site = totals.site AND i.numbers[4] = hospital_id
          AND i.numbers[2] <= i.numbers[3]) AS low_stock_count,
       active_admissions
FROM totals
"""

_MAX_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, coalesce(max({table.key}), 0) AS base FROM {table.name}"
    for name, table in CURRENT_BACKUP_LAYOUT.items()
)

MERGE_SITES = f"""{_SITE_ROWS_CTES}, links AS (
    SELECT site, table_name, id, place, parent, numbers[place] AS parent_id
    FROM kept JOIN (VALUES ('ward', 4, 'hospital'), ('bed', 4, 'ward'), ('admission', 5, 'patient'),
                           ('admission', 6, 'doctor'), ('admission', 7, 'bed'), ('inventory', 4, 'hospital'),
                           ('inventory', 5, 'resource')) declared(table_name, place, parent) USING (table_name)
), orphans AS (
    WITH RECURSIVE lost AS (
        SELECT l.site, l.table_name, l.id
        FROM links l ANTI JOIN kept p ON p.site = l.site AND p.table_name = parent AND p.id = parent_id
        UNION
        SELECT l.site, l.table_name, l.id
        FROM links l JOIN lost p ON p.site = l.site AND p.table_name = parent AND p.id = parent_id)
    SELECT *, true AS orphan FROM lost
), labelled AS (
    SELECT site, table_name, id, if(table_name = 'resource', {fold_case_and_accents("cells[2]")}, NULL) AS label FROM kept
), rated AS (
    SELECT site, table_name, id, label, stored_id,
           CASE WHEN orphan THEN 'orphan'
                WHEN stored_id IS NOT NULL
                  OR label IS NOT NULL AND row_number() OVER (PARTITION BY label ORDER BY site, id) > 1 THEN 'matched'
                ELSE 'added' END AS outcome
    FROM labelled LEFT JOIN orphans USING (site, table_name, id)
    LEFT JOIN (SELECT {fold_case_and_accents("resource_name")} AS label, min(resource_id) AS stored_id
               FROM medical_resource GROUP BY ALL) USING (label)
), counted AS (
    SELECT *, if(outcome = 'added', base + row_number() OVER (PARTITION BY table_name, outcome ORDER BY site, id),
                 stored_id) AS own_id
    FROM rated JOIN ({_MAX_KEYS_SQL}) USING (table_name)
), keys AS (
    SELECT *, if(label IS NULL, own_id, min(own_id) OVER (PARTITION BY label)) AS new_id FROM counted
), rewritten AS (
    SELECT l.site, l.table_name, l.id, list(p.new_id ORDER BY place) AS parents
    FROM links l JOIN keys p ON p.site = l.site AND p.table_name = parent AND p.id = parent_id GROUP BY ALL
)
SELECT site, table_name, id AS old_id, outcome, new_id,
       if(outcome = 'added', coalesce(parents, []), []) AS new_references
FROM keys LEFT JOIN rewritten USING (site, table_name, id)
"""
