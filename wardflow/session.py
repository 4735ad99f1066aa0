"""Spark session settings and helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
ROWS_PER_TASK_KEY = "spark.wardflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
MAX_CONCURRENT_ACTIONS = 10
# Fewer rows than this don't justify the overhead of a task, even when the per-row cost is high.
MIN_ROWS_PER_TASK = 4000

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs use more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen can produce for wide rows.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results don't depend on these settings."""
    builder = SparkSession.builder.appName("wardflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the codegen method size so that the JVM can JIT-compile the code for wide rows.

    An explicitly configured limit is left unchanged. Otherwise, the limit is unset again on exit.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, RECOMMENDED_SETTINGS[HUGE_METHOD_LIMIT_KEY])
    try:
        yield
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is considered too large for a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for small but compute-heavy rows, which AQE would coalesce too aggressively.

    The result exceeds the shuffle partition count if partitions would otherwise exceed ``get_rows_per_task`` rows.
    """
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // get_rows_per_task(spark) + 1,
    )
    return min(row_count // MIN_ROWS_PER_TASK + 1, max_partitions)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't wait for large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the given Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
