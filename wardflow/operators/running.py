"""Running aggregates over the preceding rows of a group, for groups of any size.

Regular groups use a single window. A hot group is range-partitioned into buckets: each bucket runs
its own window, and a table with one row per bucket carries forward the totals of preceding buckets.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.sql import with_expressions
from wardflow.operators.keyed import union_by_name
from wardflow.operators.slabs import BUCKET_COLUMN, RangeBuckets
from wardflow.sources.folders import ScratchDir


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate of a SQL expression that can be merged from consecutive partial aggregates. Ignores nulls."""

    value: str

    @abstractmethod
    def over_pieces(self, partial: str, frame: str) -> str:
        """Return SQL that merges the partial aggregates in the window frame."""

    @abstractmethod
    def combine(self, earlier: str, later: str) -> str:
        """Return SQL that merges two consecutive partial aggregates, either of which may be null."""

    def as_piece(self) -> str:
        """Return SQL for the partial aggregate of the current row alone."""
        return self.value

    def helpers(self, name: str, frame: str) -> list[tuple[str, str]]:
        """Return (name, SQL) for each helper column that ``over_rows`` needs. Each may reference earlier ones."""
        return []

    def over_rows(self, name: str, frame: str) -> str:
        return self.over_pieces(self.as_piece(), frame)


class RunningSum(RunningAggregate):
    """Running sum, starting from 0."""

    def over_pieces(self, partial: str, frame: str) -> str:
        return f"coalesce(sum({partial}) {frame}, 0)"

    def combine(self, earlier: str, later: str) -> str:
        return f"coalesce({earlier} + {later}, {earlier}, {later})"


class RunningLast(RunningAggregate):
    """Most recent non-null value."""

    def over_pieces(self, partial: str, frame: str) -> str:
        return f"last({partial}, true) {frame}"

    def combine(self, earlier: str, later: str) -> str:
        return f"coalesce({later}, {earlier})"


class RunningMax(RunningAggregate):
    """Running maximum."""

    def over_pieces(self, partial: str, frame: str) -> str:
        return f"max({partial}) {frame}"

    def combine(self, earlier: str, later: str) -> str:
        return f"greatest({earlier}, {later})"


@dataclass(frozen=True)
class RunningTopK(RunningAggregate):
    """The top ``size`` values, including duplicates, as a descending array. Intended for small sizes."""

    size: int

    def as_piece(self) -> str:
        return f"array_compact(array({self.value}))"

    def helpers(self, name: str, frame: str) -> list[tuple[str, str]]:
        return self._places(name, frame)[:-1]

    def over_rows(self, name: str, frame: str) -> str:
        *higher_ranks, (_, last_rank_sql) = self._places(name, frame)
        return (
            f"array_compact(array({', '.join([*dict(higher_ranks), last_rank_sql])}))"
        )

    def _places(self, name: str, frame: str) -> list[tuple[str, str]]:
        # A row's candidate for the next rank is the smaller of its own value and this rank's value
        # over the preceding rows. Each rank is therefore a running maximum and needs constant memory.
        ranks, candidate = [], self.value
        for rank_column in (f"_{name}_{i}" for i in range(self.size)):
            ranks.append((rank_column, f"max({candidate}) {frame}"))
            candidate = f"if({self.value} IS NULL OR {rank_column} IS NULL, NULL, least({self.value}, {rank_column}))"
        return ranks

    def over_pieces(self, partial: str, frame: str) -> str:
        return self._best(f"collect_list({partial}) {frame}")

    def combine(self, earlier: str, later: str) -> str:
        return self._best(f"array_compact(array({earlier}, {later}))")

    def _best(self, partials: str) -> str:
        return f"slice(sort_array(flatten({partials}), false), 1, {self.size})"


def with_running_aggregates(
    df: DataFrame,
    buckets: RangeBuckets,
    aggregates: Mapping[str, RunningAggregate],
    checkpoint_dir: ScratchDir | None = None,
) -> DataFrame:
    """Add or overwrite one column per aggregate, computed over the group's rows before the current row.

    Only the rows of hot groups are materialized, so ``df`` is computed once for them and once for the
    rest. When chaining many calls, pass ``checkpoint_dir`` to materialize both and avoid recomputation.
    """
    if not buckets.count:
        return _aggregate_within_partitions(df, buckets.keys, buckets.order, aggregates)
    hot_df = buckets.cut(df)
    cold_df = df.where(~buckets.hot)
    if checkpoint_dir:
        return _aggregate_across_buckets(
            hot_df.unionByName(cold_df.withColumn(BUCKET_COLUMN, F.lit(0))),
            buckets,
            aggregates,
            checkpoint_dir,
        )
    hot_df = _aggregate_across_buckets(
        hot_df, buckets, aggregates, ScratchDir(df.sparkSession)
    )
    return (
        hot_df.unionByName(
            _aggregate_within_partitions(
                cold_df, buckets.keys, buckets.order, aggregates
            )
        )
        if buckets.keys
        else hot_df
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table. ``order_by`` must have no ties.

    ``like`` is a superset of ``df`` that is cheaper to compute, used to plan the buckets.
    """
    buckets = RangeBuckets.plan(df if like is None else like, keys, order_by)
    numbered_dfs = (
        [_number_across_buckets(df, buckets, output_column)] if buckets.count else []
    )
    if keys:
        row_number_sql = f"bigint(row_number() OVER ({_window_spec(keys, order_by)}))"
        numbered_dfs.append(
            with_expressions(df.where(~buckets.hot), **{output_column: row_number_sql})
        )
    return union_by_name(numbered_dfs)


def _number_across_buckets(
    df: DataFrame, buckets: RangeBuckets, output_column: str
) -> DataFrame:
    """Number rows within each sorted bucket and add per-bucket offsets, avoiding a second shuffle for a window."""
    scratch = ScratchDir(df.sparkSession)
    bucket_keys = ["_group", BUCKET_COLUMN]
    sorted_df = buckets.cut(df).sortWithinPartitions(
        *buckets.keys, *map(F.expr, buckets.order)
    )
    local_ids_df = scratch.save(
        sorted_df.withColumns(
            {
                "_group": _group_key(buckets),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    bucket_stats_df = local_ids_df.groupBy(*bucket_keys).agg(
        F.count("*").alias("size"), F.min(output_column).alias("first")
    )
    offset_sql = f"sum(size) OVER ({_window_spec(['_group'], [BUCKET_COLUMN])}) - size - first + 1 AS _shift"
    # Materialize the offsets (one row per bucket) so Spark knows they are small enough to broadcast.
    joined_df = local_ids_df.join(
        scratch.save(bucket_stats_df.selectExpr(*bucket_keys, offset_sql)), bucket_keys
    )
    return joined_df.withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    ).drop("_shift", *bucket_keys)


def _group_key(buckets: RangeBuckets) -> Column:
    return F.expr(f"struct({', '.join(buckets.keys or ['0'])})")


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"


def _over_preceding_rows(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"OVER ({_window_spec(keys, order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _aggregate_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    **extra_exprs: str,
) -> DataFrame:
    frame = _over_preceding_rows(keys, order_by)
    helper_exprs = dict(
        helper
        for name, aggregate in aggregates.items()
        for helper in aggregate.helpers(name, frame)
    )
    for column, sql in helper_exprs.items():
        df = df.withColumn(column, F.expr(sql))
    agg_exprs = {
        name: aggregate.over_rows(name, frame) for name, aggregate in aggregates.items()
    }
    return with_expressions(df, **agg_exprs, **extra_exprs).drop(*helper_exprs)


def _aggregate_across_buckets(
    df: DataFrame,
    buckets: RangeBuckets,
    aggregates: Mapping[str, RunningAggregate],
    scratch: ScratchDir,
) -> DataFrame:
    keyed_df = df.withColumn("_group", _group_key(buckets))
    bucket_keys = ["_group", BUCKET_COLUMN]
    is_last_in_bucket = f"{BUCKET_COLUMN} > 0 AND lead({BUCKET_COLUMN}) OVER ({_window_spec(bucket_keys, buckets.order)}) IS NULL"
    row_partials_sql = ", ".join(
        f"{aggregate.as_piece()} AS {name}" for name, aggregate in aggregates.items()
    )
    last_row_sql = f"if({is_last_in_bucket}, struct({row_partials_sql}), NULL)"
    partials_df = scratch.save(
        _aggregate_within_partitions(
            keyed_df, bucket_keys, buckets.order, aggregates, _closing=last_row_sql
        )
    )

    preceding_buckets_frame = _over_preceding_rows(["_group"], [BUCKET_COLUMN])
    carry_sql = ", ".join(
        f"{aggregate.over_pieces(aggregate.combine(name, f'_closing.{name}'), preceding_buckets_frame)} AS {name}"
        for name, aggregate in aggregates.items()
    )
    # Materialize the carried totals (one row per bucket) so Spark knows they are small enough to broadcast.
    carry_df = scratch.save(
        partials_df.where("_closing IS NOT NULL").selectExpr(
            *bucket_keys, f"struct({carry_sql}) AS _carry"
        )
    )
    merged_exprs = {
        name: aggregate.combine(f"_carry.{name}", name)
        for name, aggregate in aggregates.items()
    }
    return with_expressions(
        partials_df.join(carry_df, bucket_keys, "left"), **merged_exprs
    ).drop("_carry", "_closing", *bucket_keys)
