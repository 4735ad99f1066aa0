"""Independent reference implementations of the loading jobs in DuckDB SQL. Rules come from the declared schemas."""

from wardflow.model.schema import CURRENT_BACKUP_LAYOUT, STORED_TABLES, Field, Table

_VALUE_PATTERN = r"NULL|-?[0-9]+|''(?:[^''\\]|\\.|'''')*''"
_TUPLE_PATTERN = rf"\((?:{_VALUE_PATTERN})(?:,(?:{_VALUE_PATTERN}))*\)"

_DECODE_VALUE_SQL = r"""
CASE WHEN v = 'NULL' THEN NULL
     WHEN v[1] <> '''' THEN v
     ELSE coalesce(array_to_string([
         CASE c WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9)
                ELSE if(c[1] IN ('\', ''''), c[2:], c) END
         FOR c IN regexp_extract_all(v[2:-2], '(?s)\\.|''''|[^''\\]+')], ''), '') END
"""


def dump_tuples_sql(feeds: str, column_list_pattern: str = "") -> str:
    """Return a subquery that parses the feeds' complete INSERT lines into tuples with decoded cells."""
    insert_prefix = rf"^INSERT INTO `([^`]+)` {column_list_pattern}VALUES "
    return f"""(
    SELECT * EXCLUDE (text), [{_DECODE_VALUE_SQL} FOR v IN regexp_extract_all(text, '(?s){_VALUE_PATTERN}')] AS cells FROM (
        SELECT * EXCLUDE (texts), generate_subscripts(texts, 1)::INT AS tuple_no, unnest(texts) AS text FROM (
            SELECT site, feed, file_name, line_no, regexp_extract(line, '{insert_prefix}') AS opening,
                   regexp_extract(line, '{insert_prefix}', 1) AS table_name,
                   regexp_extract_all(line[length(opening) + 1:], '(?s){_TUPLE_PATTERN}') AS texts
            FROM landing_line
            WHERE feed IN ({feeds}) AND regexp_full_match(line, '(?s){insert_prefix}{_TUPLE_PATTERN}(?:,{_TUPLE_PATTERN})*;'))))"""


def strict_cast_sql(expr: str, type_name: str) -> str:
    """Return SQL that casts a string to the type, or null if invalid. Dates and timestamps must round-trip exactly."""
    if type_name == "string":
        return expr
    if type_name in ("date", "timestamp_ntz"):
        cast_expr = f"try_cast({expr} AS {type_name.removesuffix('_ntz')})"
        return f"if(length({expr}) IN (10, 19) AND {cast_expr}::VARCHAR = {expr}, {cast_expr}, NULL)"
    pattern = "[01]" if type_name == "boolean" else "-?[0-9]+"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {type_name}), NULL)"


def _violated_rule_sql(field: Field, cell: str) -> str:
    is_allowed_value = (
        f"lower({cell}) IN {[value.lower() for value in field.values]}"
        if field.values
        else "true"
    )
    return f"""CASE WHEN {cell} IS NULL THEN if({field.required}, 'not_null', NULL)
                    WHEN {field.name} IS NULL THEN 'type'
                    WHEN NOT {is_allowed_value} THEN 'value_list'
                    WHEN length({cell}) > {field.max_length or "NULL"} THEN 'length'
                    WHEN NOT ({field.check or "true"}) THEN 'check' END"""


def table_violations_sql(table_name: str, table: Table, source: str = "current") -> str:
    """Return a query giving the violated rule, or null, for each tuple and column of the table."""
    cells = {
        field: f"cells[{position}]" for position, field in enumerate(table.fields, 1)
    }
    casts_sql = ", ".join(
        f"{strict_cast_sql(cell, field.type)} AS {field.name}"
        for field, cell in cells.items()
    )
    rules_sql = ", ".join(
        _violated_rule_sql(field, cell) for field, cell in cells.items()
    )
    return f"""
    SELECT file_name, line_no, tuple_no, table_name,
           unnest(if(len(cells) = {len(cells)}, {table.columns}, ['*'])) AS column_name,
           unnest(if(len(cells) = {len(cells)}, [{rules_sql}], ['arity'])) AS rule
    FROM (SELECT *, {casts_sql} FROM {source} WHERE table_name = '{table_name}')"""


BACKUP_TUPLES = dump_tuples_sql("'dump_old', 'dump_new'")

VIOLATIONS_CTE = f"""
WITH current AS MATERIALIZED {dump_tuples_sql("'dump_new'")},
violations AS (
    FROM ({" UNION ALL ".join(table_violations_sql(name, table) for name, table in CURRENT_BACKUP_LAYOUT.items())})
    WHERE rule IS NOT NULL
)
"""

READ_DUMP_ROWS = (
    f"SELECT file_name, line_no, tuple_no, table_name, cells FROM {BACKUP_TUPLES}"
)

RESTORE_DUMPS = f"""{VIOLATIONS_CTE}
SELECT file_name, table_name, rows_read, rows_invalid,
       rows_read - rows_invalid - rows_loaded AS rows_duplicate, rows_loaded
FROM (
    SELECT file_name, table_name, count(*) AS rows_read, count(invalid) AS rows_invalid,
           count(DISTINCT try_cast(cells[1] AS BIGINT)) FILTER (invalid IS NULL) AS rows_loaded
    FROM current LEFT JOIN (SELECT DISTINCT file_name, line_no, tuple_no, true AS invalid FROM violations)
        USING (file_name, line_no, tuple_no)
    WHERE table_name IN {list(CURRENT_BACKUP_LAYOUT)}
    GROUP BY ALL)
"""

UPGRADE_SCHEMA = f"""
SELECT file_name, line_no, tuple_no, table_name, {strict_cast_sql("cells[1]", "bigint")} AS row_key,
       if(table_name = 'admission', {strict_cast_sql("cells[2]", "date")}, NULL)::TIMESTAMP AS admission_date,
       cells[4] AS status, NULL::TIMESTAMP AS fatigued_until
FROM {dump_tuples_sql("'dump_old'")}
WHERE len(cells) = CASE table_name WHEN 'admission' THEN 7 WHEN 'doctor' THEN 4 END
"""

_PATCH_TUPLES = dump_tuples_sql("'patch'", r"\(`[^`]+`(?:,`[^`]+`)*\) ")

APPLY_DEFAULTS = f"""
SELECT file_name, line_no, tuple_no, table_name, column_name,
       if(column_name IN names, cells[list_position(names, column_name)], fallback) AS value,
       column_name NOT IN names AS defaulted
FROM (SELECT *, regexp_extract_all(opening, '`([^`]+)`', 1)[2:] AS names FROM {_PATCH_TUPLES})
JOIN (VALUES ('admission', 'status', 'Active'), ('bed', 'status', 'Available'),
             ('doctor', 'availability_status', 'Available'), ('notification', 'type', 'Warning'),
             ('notification', 'is_read', '0'), ('notification', 'created_at', '2025-07-01 00:00:00'))
    defaults(table_name, column_name, fallback) USING (table_name)
WHERE len(cells) = len(names)
"""


def _table_profile_sql(table: Table) -> str:
    null_count_sql = " + ".join(f"count(*) - count({name})" for name in table.columns)
    string_columns_sql = ", ".join(
        ["''", *(field.name for field in table.fields if field.type == "string")]
    )
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count, {null_count_sql} AS null_cells,
           coalesce(sum(length(concat({string_columns_sql}))), 0)::BIGINT AS text_chars
    FROM {table.name}"""


TRANSFER_DATABASE = " UNION ALL ".join(map(_table_profile_sql, STORED_TABLES))

LOAD_TABLE_FILES = (
    f"SELECT unnest(['csv', 'json', 'parquet']) AS format, * FROM ({TRANSFER_DATABASE})"
)

_CHECKSUM_EXPRESSIONS = {
    "string": "length({})",
    "date": "{} - DATE '1970-01-01'",
    "timestamp": "floor(epoch({}))",
    "timestamp_ntz": "floor(epoch({}))",
}

IMPORT_DATABASE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           coalesce(sum(({_CHECKSUM_EXPRESSIONS.get(field.type, "{}").format(field.name)})::HUGEINT), 0)::DECIMAL(38, 0) AS total
    FROM {table.name}""" for table in STORED_TABLES for field in table.fields)


def _literal_sql(field: Field) -> str:
    escaped = rf"""regexp_replace({field.name}, '[\\''"]', '\\\0', 'g')"""
    format_exprs = {
        "string": rf"replace(replace({escaped}, chr(10), '\n'), chr(13), '\r')",
        "date": f"strftime({field.name}, '%Y-%m-%d')",
        "timestamp_ntz": f"strftime({field.name}, '%Y-%m-%d %H:%M:%S')",
    }
    literal = (
        f"chr(39) || {format_exprs[field.type]} || chr(39)"
        if field.type in format_exprs
        else f"{field.name}::BIGINT::VARCHAR"
    )
    return f"coalesce({literal}, 'NULL')"


WRITE_BACKUP = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, {table.key} AS row_key,
       '(' || concat_ws(',', {", ".join(map(_literal_sql, table.fields))}) || ')' AS tuple_text
FROM {table.name}""" for name, table in CURRENT_BACKUP_LAYOUT.items())
