"""Range partitioning of ordered groups that are too large for one task into consecutive buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import get_rows_per_task

BUCKET_COLUMN = "_slab"

# Minimum size for a group to count as hot based on its share of the rows.
MIN_HOT_GROUP_ROWS = 1000
# Expected number of sampled rows for a group right at the hot threshold.
SAMPLE_SIZE = 200


@dataclass(frozen=True)
class RangeBuckets:
    """A partitioning plan for rows grouped by the columns ``keys`` and sorted by the expressions ``order``.

    A group is ``hot`` if it exceeds two cores' share of the rows or the per-task row limit; without
    keys, the single group is always hot. Hot rows are split into ``count`` buckets, by default at
    least one per core. The plan affects only load balancing, never results.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: Column
    count: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        min_buckets: int | None = None,
    ) -> RangeBuckets:
        """Detect hot groups by sampling ``df``, which may be a cheaper superset of the actual input.

        ``min_buckets`` overrides the default minimum of one bucket per core.
        """
        spark = df.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        rows_per_task = get_rows_per_task(spark)
        row_count = df.count() if row_count is None else row_count

        def get_bucket_count(hot_row_count: float) -> int:
            return max(min_buckets or num_cores, ceil(hot_row_count / rows_per_task))

        if not keys:
            return cls((), tuple(order_by), F.lit(True), get_bucket_count(row_count))

        hot_threshold = min(
            rows_per_task, max(2 * row_count / num_cores, MIN_HOT_GROUP_ROWS)
        )
        group_hash = F.xxhash64(*keys)
        sample_fraction = min(1.0, SAMPLE_SIZE / hot_threshold)
        sample_counts_df = (
            df.select(group_hash.alias("group"))
            .sample(fraction=sample_fraction, seed=1)
            .groupBy("group")
            .count()
        )
        # Any group ranked beyond this is under a quarter of an average shuffle partition and needs no splitting.
        max_hot_groups = 4 * max(
            num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        hot_counts = dict(
            sample_counts_df.where(F.col("count") > sample_fraction * hot_threshold)
            .orderBy(F.desc("count"))
            .limit(max_hot_groups)
            .collect()
        )
        bucket_count = (
            get_bucket_count(sum(hot_counts.values()) / sample_fraction)
            if hot_counts
            else 0
        )
        return cls(
            tuple(keys),
            tuple(order_by),
            group_hash.isin(list(hot_counts)),
            bucket_count,
        )

    def spread(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Repartition ``df`` by key, or return it unchanged if a hot group must be split first."""
        return df if self.count else df.repartition(num_partitions, *self.keys)

    def cut(self, df: DataFrame) -> DataFrame:
        """Return the hot rows with a positive bucket ID that follows the sort order within each group.

        Each query samples its own range boundaries, so materialize the result before reusing it.
        """
        partitioned_df = df.where(self.hot).repartitionByRange(
            self.count, *self.keys, *map(F.expr, self.order)
        )
        return partitioned_df.withColumn(BUCKET_COLUMN, F.spark_partition_id() + 1)
