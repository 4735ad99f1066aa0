"""Read the text files delivered by sites and load their contents idempotently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.model.database import Database
from wardflow.model.schema import LANDING_LINE
from wardflow.operators.keyed import distinct_keys
from wardflow.operators.running import with_row_number
from wardflow.session import map_concurrently
from wardflow.sources.snapshots import DraftSnapshot


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read ``<landing_dir>/<site>/<feed>.*`` as ``landing_line`` rows. Large files are read in splits."""
    raw_df = spark.read.option("recursiveFileLookup", "true").text(landing_dir)
    file_name_expr = (
        "url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B'))"
    )
    lines = raw_df.selectExpr(
        f"{file_name_expr} AS file_name",
        "value AS line",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
    )
    numbered_lines = with_row_number(
        lines, "line_no", ["split_start", "place_in_split"], keys=["file_name"]
    )
    return numbered_lines.withColumns(
        {
            "line_no": F.col("line_no").cast("int"),
            "site": F.substring_index("file_name", "/", 1),
            "feed": F.regexp_extract("file_name", r"/([^./]*)", 1),
        }
    ).select(*LANDING_LINE.columns)


def get_feed_lines(db: Database, *feeds: str) -> DataFrame:
    """Return the lines of the given feeds without repartitioning, so parsing uses Spark's configured split size."""
    return db.landing_line.where(F.col("feed").isin(*feeds))


def overwrite_by_source_file(
    draft: DraftSnapshot,
    lines: DataFrame,
    df: DataFrame,
    columns_by_table: Mapping[str, list[str]],
) -> None:
    """Append each row to its ``destination`` table, replacing rows previously loaded from the same files.

    A table is rewritten only if it contains rows from a file that is being reloaded.
    """
    source_files = distinct_keys(lines, "file_name")

    def delete_previous_load(name: str) -> None:
        existing_df = draft.read(name)
        if not existing_df.join(source_files, "file_name", "left_semi").isEmpty():
            draft.replace(
                name, existing_df.join(source_files, "file_name", "left_anti")
            )

    map_concurrently(
        draft.spark,
        delete_previous_load,
        [name for name in columns_by_table if name in draft],
    )
    draft.append_routed(df, "destination", columns_by_table)
