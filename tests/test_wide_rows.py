"""Requests are wide, mostly null rows. These tests check that this doesn't slow down processing."""

import re

import pytest

from tests.support.clinic import CLINIC_TABLES, request_log
from tests.support.tables import get_max_partition_size, settings, write_tables
from wardflow.changes.patients import RegisterPatients
from wardflow.operators.keyed import left_join_salting_nulls
from wardflow.operators.running import RunningTopK, with_running_aggregates
from wardflow.operators.slabs import RangeBuckets
from wardflow.plans.requests import run_handler
from wardflow.session import HUGE_METHOD_LIMIT_KEY


@pytest.mark.parametrize("own, in_force", [(None, "8000"), ("20000", "20000")])
def test_run_handler_applies_huge_method_limit_and_restores_session_conf(
    spark, tmp_path, own, in_force
):
    class SpyHandler(RegisterPatients):
        def decide(self, db):
            observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY))
            return super().decide(db)

    observed_limits, session = [], spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if own:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own)
    run_handler(
        SpyHandler(),
        session,
        write_tables(tmp_path, **CLINIC_TABLES, request_log=request_log()),
    )
    assert (
        observed_limits == [in_force]
        and session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own
    )


def test_null_join_keys_do_not_skew_partitions(spark):
    requests = spark.range(8000).selectExpr(
        "id AS seq", "if(id % 10 = 0, id, NULL) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = left_join_salting_nulls(requests, lookup_df, "key")
        assert get_max_partition_size(joined_df) < 1500
        assert (
            joined_df.where("value <=> if(key < 4000, -key, NULL)").count()
            == joined_df.count()
            == 8000
        )


def test_running_top_k_computes_each_rank_once(spark, capsys):
    df = spark.range(100).selectExpr("id % 10 AS key", "id AS seq", "id AS value")
    with_running_aggregates(
        df, RangeBuckets.plan(df, ["key"], ["seq"]), {"best": RunningTopK("value", 4)}
    ).explain()
    assert len(re.findall(r"\bmax\(", capsys.readouterr().out)) == 4
