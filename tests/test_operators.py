"""Compare operators with pure-Python reference results, with and without hot-key splitting."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    settings,
    collect_tuples,
)
from wardflow.changes.screening import find_conflict_groups
from wardflow.operators.running import (
    RunningMax,
    RunningLast,
    RunningTopK,
    RunningSum,
    with_row_number,
    with_running_aggregates,
)
from wardflow.operators.slabs import BUCKET_COLUMN, RangeBuckets
from wardflow.session import ROWS_PER_TASK_KEY


@pytest.fixture(params=[10, 100_000], ids=["split", "whole"])
def any_slabs(request, spark):
    with settings(
        spark,
        {
            ROWS_PER_TASK_KEY: request.param,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        yield


def test_splits_only_hot_keys_into_balanced_contiguous_buckets(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id AS seq"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 3000}):
        buckets = RangeBuckets.plan(df, ["key"], ["seq"])
    bucketed_rows = sorted(collect_tuples(buckets.cut(df), "seq", "key", BUCKET_COLUMN))
    bucket_ids = [bucket_id for *_, bucket_id in bucketed_rows]
    assert Counter(key for _, key, _ in bucketed_rows) == {-1: 30_000}
    assert bucket_ids == sorted(bucket_ids) and bucket_ids[0] > 0
    assert max(Counter(bucket_ids).values()) < 6000


def test_small_table_bucket_count_matches_default_parallelism(spark):
    df = spark.range(2000, numPartitions=1)
    bucket_sizes = Counter(
        collect_tuples(RangeBuckets.plan(df, [], ["id"]).cut(df), BUCKET_COLUMN)
    )
    assert len(bucket_sizes) == spark.sparkContext.defaultParallelism


def test_running_aggregates_cover_exactly_the_preceding_rows(spark, any_slabs):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", None, str(seq % 40)]),
            seq,
            rng.choice([None, None, seq % 37]),
        )
        for seq in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, seq bigint, value bigint")
    aggregates = dict(
        total=RunningSum("value"),
        latest=RunningLast("value"),
        highest=RunningMax("value"),
        value=RunningTopK("value", 3),
    )

    values_by_key, expected = defaultdict(list), []
    for key, seq, value in rows:
        preceding = values_by_key[key]
        summary = dict(
            total=sum(preceding),
            latest=preceding[-1] if preceding else None,
            highest=max(preceding, default=None),
        )
        expected.append(
            dict(key=key, seq=seq, value=sorted(preceding, reverse=True)[:3], **summary)
        )
        preceding += [] if value is None else [value]
    assert_same_rows(
        collect_dicts(
            with_running_aggregates(
                df, RangeBuckets.plan(df, ["key"], ["seq"]), aggregates
            )
        ),
        expected,
    )


def test_row_numbers_are_consecutive_with_ties_on_first_sort_column(spark, any_slabs):
    df = spark.range(300).selectExpr("int(id % 10 = 0) AS rank", "-id AS tie")
    numbered_rows = collect_tuples(with_row_number(df, "place", ["rank", "tie"]))
    assert [row_number for *_, row_number in sorted(numbered_rows)] == list(
        range(1, 301)
    )


def test_conflict_groups_match_connected_components(spark, any_slabs):
    rng = random.Random(7)
    chain = [((n + 1) // 2, n // 2, None) for n in range(150)]
    star = [(None, 5000, 5000 + n) for n in range(100)]
    random_ids = [
        tuple(rng.choice([None, rng.randint(1000, 1100)]) for _ in range(3))
        for _ in range(100)
    ]
    ids_by_seq = dict(zip(rng.sample(range(-500, 500), 350), chain + star + random_ids))

    expected, unvisited = [], set(ids_by_seq)
    while unvisited:
        component = [unvisited.pop()]
        for seq in component:
            neighbors = {
                other
                for other in unvisited
                if any(
                    a == b is not None
                    for a, b in zip(ids_by_seq[seq], ids_by_seq[other])
                )
            }
            unvisited -= neighbors
            component += neighbors
        expected += [(seq, min(component), len(component)) for seq in component]
    schema = "seq bigint, patient_id bigint, bed_id bigint, admission_id bigint"
    df = spark.createDataFrame([(seq, *ids) for seq, ids in ids_by_seq.items()], schema)
    assert_same_rows(collect_tuples(find_conflict_groups(df)), expected)
