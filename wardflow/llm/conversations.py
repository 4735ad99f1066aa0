"""Detect faults in chat transcripts and repair their role sequence at minimum edit cost.

Conversations are split into *blocks* of a few dozen turns, and most fit in a single block. For longer ones, the
cheapest transition between each pair of states is computed per block, and the results are grouped into blocks and
combined recursively until one block remains. The boundary states chosen at the root are then propagated back down.
This keeps every search short, and no task has to hold an entire conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import Batches, map_batches, make_row_udf
from wardflow.llm.deepening_search import (
    Transition,
    IterativeDeepeningSearch,
    Step,
    transitions_to_step,
    find_cheapest_transitions,
)
from wardflow.llm.turn_edits import (
    END,
    MUST_GO,
    OTHER_ROLE,
    START,
    STATES,
    EditCosts,
    cheapest_repair,
    pattern_crossings,
)
from wardflow.operators.keyed import union_by_name
from wardflow.operators.running import (
    RunningLast,
    RunningSum,
    with_row_number,
    with_running_aggregates,
)
from wardflow.operators.slabs import RangeBuckets
from wardflow.sources.folders import materialize

FAULTS = ("blank", "duplicate", "truncated")

_BLOCK_KEYS = ["conversation", "block"]
_WHITESPACE = r"' \t\n\u000B\u000C\r'"
_BOUNDARY_STATES_TYPE = pa.struct({"entry": pa.int32(), "exit": pa.int32()})
_TRANSITIONS_TYPE = pa.list_(pa.struct([*_BOUNDARY_STATES_TYPE, ("cost", pa.int64())]))
_REPAIR_TYPE = pa.struct(
    {
        "audit": pa.string(),
        "cost": pa.int64(),
        "turns": pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()})),
    }
)
_DIGESTS_SCHEMA = pa.schema({"conv_id": pa.int64(), "digest": pa.string()})


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_size: int = 32
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows into blocks for ``get_repaired_turns`` and ``build_repair_report``.

    A turn is ``blank`` if it contains only whitespace, else a ``duplicate`` if the same role and text occurred
    earlier, else ``truncated`` unless it ends in one of ``.!?``. Blank and duplicate turns are deleted. Other turns
    are kept, assigned a different role or deleted, and empty turns are inserted, so that the conversation is either
    empty or its role initials match ``s?(ua)+``. Ties between minimum-cost repairs are broken by the ASCII order
    of their edit codes D, I, K and R.

    Turns are ordered by ``turn`` (nulls first), then by role and text, so a repeated row counts as a duplicate.
    A null role or text is treated as empty, rows with a null id form one conversation, other columns are ignored,
    and empty input yields no blocks. Texts and conversations may be of any length; ``block_size`` only affects
    how the work is distributed.
    """
    if block_size < 2:
        raise ValueError("a block must hold at least two turns")
    spark = turns.sparkSession
    fault_counts = (
        F.expr(f"count_if(fault = '{fault}')").alias(fault) for fault in FAULTS
    )
    blocks = (
        _with_faults(turns)
        .groupBy("conversation", F.expr(f"place div {block_size}").alias("block"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, symbol, turn, role, text))) AS parts"
            ),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.count_if("new_number").alias("numbers"),
            F.count_if("out_of_turn").alias("illegal"),
            *fault_counts,
        )
    )
    pattern = F.array_join("parts.symbol", "")
    blocks = _with_boundary_states(
        blocks,
        make_row_udf(spark, partial(pattern_crossings, costs), _TRANSITIONS_TYPE)(
            pattern
        ),
        block_size,
    )
    repair_udf = make_row_udf(spark, partial(cheapest_repair, costs), _REPAIR_TYPE)
    repaired_expr = """transform(repair.turns, own -> struct(
        get(parts, own.place).turn AS old_turn,
        CASE WHEN own.place IS NULL THEN 'insert' WHEN own.role IS NULL THEN 'keep' ELSE 'rerole' END AS edit,
        coalesce(own.role, get(parts, own.place).role) AS role,
        coalesce(get(parts, own.place).text, '') AS text))"""
    return blocks.withColumn("repair", repair_udf(pattern, "entry", "exit")).selectExpr(
        "conversation.conv_id",
        "* EXCEPT (conversation, parts, entry, exit, repair)",
        "repair.audit",
        "repair.cost",
        f"{repaired_expr} AS repaired",
    )


def get_repaired_turns(blocks: DataFrame) -> DataFrame:
    """Return one row per repaired turn, numbered from 0 within each conversation, with ``edit`` and ``old_turn``."""
    turns = blocks.selectExpr(
        "conv_id", "block", "posexplode(repaired) AS (place, own)"
    )
    numbered_df = with_row_number(turns, "number", ["block", "place"], ["conv_id"])
    return numbered_df.selectExpr(
        "conv_id",
        "number - 1 AS turn",
        "own.role",
        "own.text",
        "own.edit",
        "own.old_turn",
    )


def build_repair_report(
    blocks: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's fault counts, repair ``cost`` and ``audit``, and a hash of the repaired transcript.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts adjacent role pairs
    whose initials aren't su, ua or au. The transcript consists of ``role:text`` lines. Every ``conv_id`` in
    ``expected`` gets a row even if it has no turns, with zero counts, an empty audit and the empty string's hash.
    """
    transcript_expr = (
        "array_join(transform(repaired, own -> own.role || ':' || own.text), '\\n')"
    )
    # Hashing is sequential, so multi-block transcripts are streamed through the hash in block order.
    multi_block_df = blocks.where("NOT alone AND size(repaired) > 0")
    multi_block_df = multi_block_df.selectExpr(
        "conv_id", "block", f"binary({transcript_expr}) AS text"
    )
    report_dfs = [
        blocks.selectExpr(
            "* EXCEPT (repaired)",
            f"if(alone, sha2({transcript_expr}, 256), NULL) AS digest",
        ),
        map_batches(
            multi_block_df.repartition("conv_id").sortWithinPartitions(
                "conv_id", "block"
            ),
            _compute_digests,
            _DIGESTS_SCHEMA,
        ),
        *(
            []
            if expected is None
            else [expected.selectExpr("bigint(conv_id) AS conv_id")]
        ),
    ]
    span_expr = "CAST(max(last_turn) AS decimal(20, 0)) - min(first_turn) + 1"
    audits_expr = (
        "sort_array(collect_list(if(block IS NULL, NULL, struct(block, audit))))"
    )
    return (
        union_by_name(report_dfs)
        .groupBy("conv_id")
        .agg(
            F.expr(
                f"try_cast(coalesce({span_expr} - sum(numbers), 0) AS bigint) AS gaps"
            ),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*FAULTS, "illegal", "cost")
            ),
            F.expr(f"array_join({audits_expr}.audit, '') AS audit"),
            F.expr("coalesce(max(digest), sha2('', 256)) AS repaired_sha256"),
        )
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's position in the conversation (``place``), its ``fault``, and its ``symbol`` for the search."""
    turns = turns.selectExpr(
        # Wrapping the id in a struct makes it a null-safe join key, consistent with grouping.
        "struct(bigint(conv_id) AS conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        # Tiebreaker that lets identical rows be split across buckets. Their relative order doesn't matter.
        "monotonically_increasing_id() AS copy",
    )
    order_buckets = RangeBuckets.plan(
        turns, ["conversation"], ["turn", "role", "text", "copy"]
    )
    preceding_aggs = {
        "place": RunningSum("1"),
        "turn_before": RunningLast("turn"),
        "initial_before": RunningLast("left(role, 1)"),
    }
    content_buckets = RangeBuckets(
        ("conversation", "role", "text"),
        ("place",),
        order_buckets.hot,
        order_buckets.count,
    )
    indexed_df = with_running_aggregates(
        with_running_aggregates(turns, order_buckets, preceding_aggs),
        content_buckets,
        {"seen": RunningSum("1")},
    )
    role_initial = (
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}')"
    )
    return indexed_df.selectExpr(
        "*", f"trim(TRAILING {_WHITESPACE} FROM text) AS visible"
    ).selectExpr(
        *("conversation", "place", "turn", "role", "text"),
        "turn IS NOT NULL AND NOT turn <=> turn_before AS new_number",
        "initial_before || left(role, 1) NOT IN ('su', 'ua', 'au') AS out_of_turn",
        """CASE WHEN visible = '' THEN 'blank' WHEN seen > 0 THEN 'duplicate'
                WHEN NOT (endswith(visible, '.') OR endswith(visible, '!') OR endswith(visible, '?')) THEN 'truncated'
           END AS fault""",
        f"CASE WHEN fault IS NULL THEN {role_initial} WHEN fault = 'truncated' THEN upper({role_initial}) "
        f"ELSE '{MUST_GO}' END AS symbol",
    )


def _with_boundary_states(
    blocks: DataFrame, transitions: Column, size: int
) -> DataFrame:
    """Add the single-block flag ``alone`` and each block's ``entry`` and ``exit`` states in the cheapest repair.

    ``transitions`` computes a block's state transitions from its ``parts``.
    """
    spark = blocks.sparkSession
    blocks = materialize(
        blocks.selectExpr("*", f"block = 0 AND size(parts) < {size} AS alone")
    )
    single_block_df = blocks.where("alone").selectExpr(
        "*", f"{START} AS entry", f"{END} AS exit"
    )
    if (multi_block_df := blocks.where("NOT alone")).isEmpty():
        return single_block_df
    parents = (
        multi_block_df.select(
            "conversation", F.col("block").alias("place"), transitions.alias("ways")
        )
        .groupBy("conversation", F.expr(f"place div {size}").alias("block"))
        .agg(F.expr("sort_array(collect_list(struct(place, ways))).ways AS parts"))
    )
    parents = _with_boundary_states(
        parents,
        make_row_udf(spark, _compose_transitions, _TRANSITIONS_TYPE)("parts"),
        size,
    )
    child_states = make_row_udf(
        spark, _find_boundary_states, pa.list_(_BOUNDARY_STATES_TYPE)
    )("parts", "entry", "exit")
    boundaries_df = parents.select(
        *_BLOCK_KEYS, F.posexplode(child_states).alias("place", "own")
    )
    boundaries_df = boundaries_df.selectExpr(
        "conversation", f"block * {size} + place AS block", "own.*"
    )
    return single_block_df.unionByName(
        multi_block_df.join(materialize(boundaries_df), _BLOCK_KEYS)
    )


def _to_steps(parts: list[list[dict]]) -> list[Step]:
    return [
        transitions_to_step(Transition(**transition) for transition in transitions)
        for transitions in parts
    ]


def _compose_transitions(parts: list[list[dict]]) -> list[Transition]:
    return find_cheapest_transitions(_to_steps(parts), STATES)


def _find_boundary_states(
    parts: list[list[dict]], entry: int, exit: int
) -> list[tuple[int, int]]:
    path = IterativeDeepeningSearch(_to_steps(parts), exit).path_from(entry)
    return list(pairwise([entry, *(move.target for move in path)]))


def _compute_digests(batches: Batches) -> Batches:
    def hash_transcript(conv_id: int | None, blocks: Iterable[dict]) -> dict:
        hasher = hashlib.sha256()
        for index, block in enumerate(blocks):
            hasher.update(b"\n" + block["text"] if index else block["text"])
        return {"conv_id": conv_id, "digest": hasher.hexdigest()}

    blocks = (block for batch in batches for block in batch.to_pylist())
    for rows in batched(
        (hash_transcript(*group) for group in groupby(blocks, itemgetter("conv_id"))),
        4096,
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _DIGESTS_SCHEMA)
