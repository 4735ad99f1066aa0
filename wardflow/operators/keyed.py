"""Per-key aggregations and lookups that stay compatible with Spark's skew join optimization."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate_by_key(
    df: DataFrame, keys: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row of aggregates per key, suitable for joining to a skewed DataFrame.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
    plain ``groupBy`` is already partitioned by its key, so it gets no shuffle before the join and all
    rows of a hot key would go to one task. Grouping by a struct of the keys prevents that, at the
    cost of one extra shuffle of the aggregated result, never of the input rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(F.struct(*keys).alias("_key"))
        .agg(*agg_exprs)
        .select("_key.*", *aggregates)
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a column. Like ``aggregate_by_key``, suitable for skewed joins."""
    return df.select(F.struct(key).alias("_key")).distinct().select("_key.*")


def semi_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose ``key`` occurs in ``right_df``."""
    return left_df.join(distinct_keys(right_df, key), key, "left_semi")


def left_join_salting_nulls(
    requests_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join on ``key``, salting null keys with ``seq`` so they don't all go to one task."""
    # Spark shuffles on an equality only if it references both tables, so the lookup side's 0 can't be a literal.
    join_condition = F.expr(
        f"{key} = _matched AND if({key} IS NULL, seq, 0) = (xxhash64(_matched) & 0)"
    )
    return requests_df.join(
        lookup_df.withColumnRenamed(key, "_matched"), join_condition, "left"
    ).drop("_matched")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Uses an aggregate rather than a window to reduce data before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    return aggregate_by_key(
        df, keys, _first=F.min_by(F.struct(*value_columns), F.struct(*order_by))
    ).select(*keys, "_first.*")


def with_first_seq(
    df: DataFrame, keys: list[str], output_column: str, eligible: str = "true"
) -> DataFrame:
    """Add the minimum ``seq`` among each key's eligible rows, or null if there are none."""
    return df.join(
        aggregate_by_key(df.where(eligible), keys, **{output_column: F.min("seq")}),
        keys,
        "left",
    )


def lookup_by_key(keys: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Look up each distinct non-null key by the first column of ``lookup_df`` and add a ``found`` flag."""
    key, *value_columns = lookup_df.columns
    distinct_keys_df = keys.select(key).dropna().distinct()
    joined_df = distinct_keys_df.join(
        lookup_df.withColumn("found", F.lit(True)), key, "left"
    )
    return joined_df.select(
        key, F.col("found").isNotNull().alias("found"), *value_columns
    )
