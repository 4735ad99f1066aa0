"""Merge sites into the network database, assigning new keys and preserving referential integrity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import switch_expr
from wardflow.functions.text import collate_ci_ai
from wardflow.model.database import Changes, Database, mark_as_upserts
from wardflow.model.schema import CURRENT_BACKUP_LAYOUT, Field, Table
from wardflow.operators.keyed import aggregate_by_key, union_by_name
from wardflow.operators.running import with_row_number
from wardflow.session import map_concurrently, run_concurrently
from wardflow.sources.folders import ScratchDir, materialize

_SITE_KEY_COLUMNS = ["site", "table_name", "old_id"]
_BACKUP_NAME_BY_TABLE = {
    table.name: name for name, table in CURRENT_BACKUP_LAYOUT.items()
}


class MergeResult(NamedTuple):
    """The rows to add per table, a key map with each site row's ``outcome`` and ``new_id``, and orphans as JSON."""

    additions: Changes
    key_map: DataFrame
    orphans: DataFrame


def merge_sites(db: Database, sites: Database) -> MergeResult:
    """Assign site rows sequential keys after each network table's maximum key, ordered by site and old key.

    A row is excluded as an *orphan* if it references another orphan or a row missing from its site. A
    resource is *matched* to an existing or earlier resource with the same name, ignoring case and accents.
    """
    spark = db.hospital.sparkSession
    max_ids_df = union_by_name(
        db[table.name].selectExpr(
            f"'{name}' AS name", f"string(coalesce(max({table.key}), 0)) AS id"
        )
        for name, table in CURRENT_BACKUP_LAYOUT.items()
    )
    with ScratchDir(spark) as scratch:
        matches_df, id_offsets = run_concurrently(
            spark,
            lambda: scratch.save(_match_resources_by_name(db, sites)),
            max_ids_df.collect,
        )
        unmatched_df = scratch.save(
            _get_non_orphan_keys(sites).join(matches_df, _SITE_KEY_COLUMNS, "left_anti")
        )
        numbered_df = with_row_number(
            unmatched_df, "place", ["site", "old_id"], keys=["table_name"]
        )
        new_id_expr = f"{switch_expr('table_name', dict(id_offsets))} + place AS new_id"
        added_keys_df = scratch.save(
            numbered_df.selectExpr(
                *_SITE_KEY_COLUMNS, "'added' AS outcome", new_id_expr
            )
        )

        added_resources_df = added_keys_df.where("table_name = 'resource'").selectExpr(
            "struct(site, old_id) AS first", "new_id"
        )
        matched_keys_df = matches_df.join(added_resources_df, "first", "left")
        matched_keys_df = matched_keys_df.selectExpr(
            *_SITE_KEY_COLUMNS,
            "'matched' AS outcome",
            "coalesce(stored_id, new_id) AS new_id",
        )
        key_map_df = added_keys_df.unionByName(scratch.save(matched_keys_df))
        tables = list(CURRENT_BACKUP_LAYOUT.values())
        remapped_dfs = map_concurrently(
            spark,
            lambda table: materialize(
                _remap_keys(sites[table.name], table, key_map_df)
            ),
            tables,
        )

    addition_dfs = (
        df.where("outcome = 'added'").select("row.*") for df in remapped_dfs
    )
    outcomes_df = union_by_name(df.drop("row") for df in remapped_dfs)
    return MergeResult(
        {table.name: mark_as_upserts(df) for table, df in zip(tables, addition_dfs)},
        outcomes_df.drop("record"),
        outcomes_df.where("outcome = 'orphan'").select(*_SITE_KEY_COLUMNS, "record"),
    )


def _get_foreign_keys(table: Table) -> list[Field]:
    return [field for field in table.fields if field.refers_to]


def _get_non_orphan_keys(sites: Database) -> DataFrame:
    """Return the keys of all non-orphan rows. Relies on parent tables being declared before their children."""
    valid_keys_by_table: dict[str, DataFrame] = {}
    for name, table in CURRENT_BACKUP_LAYOUT.items():
        df = sites[table.name]
        for field in _get_foreign_keys(table):
            parent_keys_df = valid_keys_by_table[field.refers_to].withColumnRenamed(
                "old_id", field.name
            )
            df = df.join(parent_keys_df, ["site", field.name], "left_semi")
        valid_keys_by_table[table.name] = df.selectExpr(
            "site", f"'{name}' AS table_name", f"{table.key} AS old_id"
        )
    return union_by_name(valid_keys_by_table.values())


def _match_resources_by_name(db: Database, sites: Database) -> DataFrame:
    """Return site resources with a duplicate name, with the network's ``stored_id`` (if any) and ``first`` site key."""
    collated_name = collate_ci_ai("resource_name").alias("label")
    site_resources_df = sites.medical_resource.select(
        collated_name, F.expr("struct(site, resource_id AS old_id) AS origin")
    )
    all_resources_df = union_by_name(
        [db.medical_resource.select(collated_name, "resource_id"), site_resources_df]
    )
    canonical_keys_df = aggregate_by_key(
        all_resources_df, "label", stored_id=F.min("resource_id"), first=F.min("origin")
    )
    duplicates_df = site_resources_df.join(canonical_keys_df, "label").where(
        "stored_id IS NOT NULL OR origin <> first"
    )
    return duplicates_df.selectExpr(
        "origin.*", "'resource' AS table_name", "stored_id", "first"
    )


def _remap_keys(df: DataFrame, table: Table, key_map_df: DataFrame) -> DataFrame:
    """Return each site row's key map entry, the ``row`` remapped to network keys, and a JSON ``record`` for orphans."""
    table_keys_df = key_map_df.where(
        F.col("table_name") == _BACKUP_NAME_BY_TABLE[table.name]
    ).drop("table_name")
    df = df.withColumn("old_id", F.col(table.key)).join(
        table_keys_df, ["site", "old_id"], "left"
    )
    remapped_columns = {table.key: "new_id"}
    for field in _get_foreign_keys(table):
        remapped_columns[field.name] = f"new_{field.name}"
        parent_keys_df = key_map_df.where(
            F.col("table_name") == _BACKUP_NAME_BY_TABLE[field.refers_to]
        ).select("site", "old_id", "new_id")
        df = df.join(
            parent_keys_df.toDF("site", field.name, remapped_columns[field.name]),
            ["site", field.name],
            "left",
        )
    foreign_keys_sql = ", ".join(
        remapped_columns[field.name] for field in _get_foreign_keys(table)
    )
    return df.selectExpr(
        "site",
        f"'{_BACKUP_NAME_BY_TABLE[table.name]}' AS table_name",
        "old_id",
        "coalesce(outcome, 'orphan') AS outcome",
        "new_id",
        f"CAST(if(outcome = 'added', array({foreign_keys_sql}), array()) AS array<bigint>) AS new_references",
        f"struct({', '.join(f'{remapped_columns.get(name, name)} AS {name}' for name in table.columns)}) AS row",
        f"if(outcome IS NULL, to_json(struct({', '.join(table.columns)})), NULL) AS record",
    )
