"""Write tables as an SQL backup. See ``dumps`` for the corresponding parser.

A backup is a folder of text files that can be loaded in any order or in parallel. Each file disables foreign
key checks, creates any missing tables, and then loads its data with multi-row INSERT statements.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import format_backup_value
from wardflow.model.database import Database
from wardflow.model.schema import CURRENT_BACKUP_LAYOUT, Field, Table
from wardflow.operators.keyed import union_by_name
from wardflow.session import map_concurrently, get_rows_per_task
from wardflow.sources.definitions import backup_definition

ROWS_PER_INSERT = 200

# Escapes for SQL string literals. The backslash must come first, as the other replacements add backslashes.
_ESCAPES = {"\\": r"\\", "'": r"\'", '"': r"\"", "\n": r"\n", "\r": r"\r"}
_DUMP_HEADER = "SET NAMES utf8mb4;\nSET FOREIGN_KEY_CHECKS=0;"
_DUMP_FOOTER = "SET FOREIGN_KEY_CHECKS=1;"


def render_backup_sql(
    db: Database, layout: Mapping[str, Table] = CURRENT_BACKUP_LAYOUT
) -> DataFrame:
    """Return the backup statements in one column, partitioned and sorted to write one text file per task.

    Every row is included exactly once, even if it violates a constraint. Rows are assigned to INSERT statements
    by key hash, so statements and files are evenly sized for any key distribution. The text is shuffled once.
    """
    spark = db[next(iter(layout.values())).name].sparkSession
    row_counts = map_concurrently(
        spark, lambda table: db[table.name].count(), layout.values()
    )
    num_files = max(
        ceil(sum(row_counts) / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    tuples_df = union_by_name(
        db[table.name].select(
            F.lit(name).alias("table_name"),
            F.pmod(
                F.xxhash64(table.key), F.lit(row_count // ROWS_PER_INSERT + 1)
            ).alias("line"),
            F.concat(
                F.lit("("),
                F.concat_ws(",", *map(_to_sql_literal, table.fields)),
                F.lit(")"),
            ).alias("tuple"),
        )
        for (name, table), row_count in zip(layout.items(), row_counts)
    ).selectExpr(
        "*", f"pmod(xxhash64(table_name, line), {num_files}) AS file", "1 AS section"
    )

    backup_names = {table.name: name for name, table in layout.items()}
    header = "\n".join(
        [
            _DUMP_HEADER,
            *(backup_definition(table, backup_names) for table in layout.values()),
        ]
    )
    header_footer_df = spark.range(num_files).selectExpr(
        "id AS file", "explode(array(0, 2)) AS section"
    )
    values_list = F.array_join(F.sort_array(F.collect_list("tuple")), ",")
    insert_statement = F.format_string(
        "INSERT INTO `%s` VALUES %s;", "table_name", values_list
    )
    statement = F.get(
        F.array(F.lit(header), insert_statement, F.lit(_DUMP_FOOTER)), "section"
    )
    statement_keys = ["file", "section", "table_name", "line"]
    statements_df = (
        union_by_name([tuples_df, header_footer_df])
        .repartition(num_files, "file")
        .groupBy(*statement_keys)
        .agg(statement.alias("value"))
    )
    return statements_df.sortWithinPartitions(*statement_keys).select("value")


def _to_sql_literal(field: Field) -> Column:
    text = format_backup_value(field.name, field.type)
    if field.type == "string":
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    if field.type not in ("bigint", "int", "boolean"):
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))
