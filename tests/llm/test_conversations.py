"""Test conversation repair against a reference search over edit sequences. All chat turns here are synthetic."""

import itertools
import random

import pytest

from tests.llm.corpora import sort_rows, read_parquet_rows
from tests.llm.dialogues import (
    find_best_repair,
    group_by_conversation,
    build_report_row,
)
from wardflow.llm import jobs
from wardflow.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from wardflow.llm.turn_edits import EditCosts, cheapest_repair
from wardflow.session import ROWS_PER_TASK_KEY

ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turns(pattern):
    texts = (
        "" if symbol == "x" else f"{n}{'' if symbol.isupper() else '.'}"
        for n, symbol in enumerate(pattern)
    )
    return [(ROLE_NAMES[symbol.lower()], text) for symbol, text in zip(pattern, texts)]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return df.selectExpr("*", "'clash' AS place", "1 AS block", "2 AS `meta.url`")


def generate_noisy_turns(seed, conv_id, num_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "User", "", None]
    for n in range(num_turns):
        text = rng.choice(
            [f"Line {n}."] * 6
            + [f"Why {n}? \n\v", f"cut {n}", "Again!", " \t", "", None, "é. "]
        )
        yield conv_id, rng.choice([n] * 8 + [n + 3, None]), rng.choice(roles), text


def test_search_finds_first_minimum_cost_repair_for_all_short_patterns():
    patterns = (
        "".join(symbols)
        for size in range(4)
        for symbols in itertools.product("suaoSUAx", repeat=size)
    )
    for pattern in patterns:
        repair = cheapest_repair(EditCosts(), pattern)
        assert (repair.cost, repair.audit) == find_best_repair(
            make_turns(pattern), keep_all=len(pattern) < 3
        )[:2], pattern


@pytest.mark.parametrize("seed", range(4))
def test_search_matches_reference_on_long_patterns(seed):
    rng = random.Random(seed)
    for size in range(4, 60):
        pattern = "".join(rng.choices("uuuaaasoUAx", k=size))
        repair = cheapest_repair(EditCosts(), pattern)
        assert (repair.cost, repair.audit) == find_best_repair(
            make_turns(pattern), keep_all=size < 5
        )[:2], pattern


def test_edit_costs_determine_repair():
    assert cheapest_repair(EditCosts(), "uua").audit == "KIKK"
    assert cheapest_repair(EditCosts(insert=9), "uua").audit == "DKK"
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.side_by_side
def test_repaired_turns_match_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "user", "Hello."),
    ]
    blocks_df = repair_conversations(
        make_turns_df(spark, [*rows, (1, 5, "user", "Bye!")])
    )
    assert sorted(map(tuple, get_repaired_turns(blocks_df).collect())) == [
        (1, 0, "system", "Be brief.", "keep", 0),
        (1, 1, "user", "Hi.", "keep", 1),
        (1, 2, "assistant", "", "insert", None),
        (1, 3, "user", "Hello.", "keep", 4),
        (1, 4, "assistant", "Bye!", "rerole", 5),
    ]
    assert tuple(build_repair_report(blocks_df).first())[:8] == (
        1,
        2,
        0,
        1,
        0,
        3,
        10,
        "KKDIKR",
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "block_size, rows_per_task", [(32, 250_000), (3, 250_000), (5, 40)]
)
def test_repair_is_independent_of_block_size_and_rows_per_task(
    spark, block_size, rows_per_task
):
    spark.conf.set(ROWS_PER_TASK_KEY, rows_per_task)
    sizes = {
        **{conv_id: conv_id for conv_id in range(1, 12)},
        20: 32,
        21: 33,
        22: 150,
        None: 40,
    }
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in generate_noisy_turns(size, conv_id, size)
    ]
    rows += [(30, 1, "user", "Same.")] * 70 + [(31, n, "user", None) for n in range(40)]
    rows += [(32, None, "user", "word " * 200_000 + "end.")]
    expected = [
        build_report_row(conv_id, turns)
        for conv_id, turns in group_by_conversation(rows).items()
    ] + [build_report_row(99, [])]
    blocks_df = repair_conversations(make_turns_df(spark, rows), block_size=block_size)
    report_df = build_repair_report(
        blocks_df, expected=spark.createDataFrame([(99,), (99,), (1,)], "conv_id int")
    )
    assert sort_rows(report_df.collect()) == sort_rows(expected)


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    blocks_df = repair_conversations(make_turns_df(spark, []))
    assert (
        build_repair_report(blocks_df).isEmpty()
        and get_repaired_turns(blocks_df).isEmpty()
    )


@pytest.mark.side_by_side
def test_job_report_and_written_turns_match_reference(spark, medium, output):
    conversations = group_by_conversation(
        read_parquet_rows(medium, "conversations", "conv_id", "turn", "role", "text")
    )
    report_df = jobs.conversation_repairs(spark, medium, output)
    assert sort_rows(report_df.collect()) == sort_rows(
        build_report_row(conv_id, turns) for conv_id, turns in conversations.items()
    )
    written = group_by_conversation(
        spark.read.parquet(output).select("conv_id", "turn", "role", "text").collect()
    )
    for conv_id, turns in conversations.items():
        assert (
            tuple(row[1:] for row in written.get(conv_id, []))
            == find_best_repair([row[1:] for row in turns])[2]
        )
