"""Find the edits that turn a conversation into an optional system turn followed by user/assistant pairs.

The search encodes each turn as one character of a *pattern*: ``s``, ``u``, ``a`` or ``o`` (other) for its
role, in upper case if its text is truncated, or ``x`` if the turn must be deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

from wardflow.llm.deepening_search import (
    Transition,
    IterativeDeepeningSearch,
    Move,
    Step,
    find_cheapest_transitions,
)

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
MUST_GO, OTHER_ROLE = "x", "o"
PATTERN_CACHE_SIZE = 1 << 14

# For each state, the allowed role initials and the next state for each.
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
# The roles needed to complete a conversation that ends in each state.
_MISSING_ROLES = {
    START: (),
    AFTER_SYSTEM: ("user", "assistant"),
    AFTER_USER: ("assistant",),
    AFTER_ASSISTANT: (),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no surcharge may be negative"
            )


class Repair(NamedTuple):
    """The edit opcodes, their total cost, and each output turn's pattern index (None if inserted) and any new role."""

    audit: str
    cost: int
    turns: list[tuple[int | None, str | None]]


@lru_cache(PATTERN_CACHE_SIZE)
def cheapest_repair(
    costs: EditCosts, pattern: str, entry: int = START, exit: int = END
) -> Repair:
    """Return the minimum-cost repair of ``pattern`` from state ``entry`` to ``exit``, breaking ties in ASCII order."""
    path = IterativeDeepeningSearch(_steps(costs, pattern), exit).path_from(entry)
    edits = [edit for move in path for edit in move.label]
    indices = iter(range(len(pattern)))
    turns = [
        (opcode, None if opcode == "I" else next(indices), role)
        for opcode, role in edits
    ]
    output_turns = [(index, role) for opcode, index, role in turns if opcode != "D"]
    return Repair(
        "".join(opcode for opcode, _ in edits),
        sum(move.cost for move in path),
        output_turns,
    )


@lru_cache(PATTERN_CACHE_SIZE)
def pattern_crossings(costs: EditCosts, pattern: str) -> list[Transition]:
    """Return the minimum cost of repairing a conversation segment for every pair of entry and exit states."""
    return find_cheapest_transitions(_steps(costs, pattern), STATES)


def _steps(costs: EditCosts, pattern: str) -> list[Step]:
    """Build one search step per turn, plus a final step that either carries the state over or ends the conversation.

    Turns are inserted only before an existing turn or at the very end. As a result, no edit sequence for a
    segment is a prefix of another, and two repairs are ordered by the first segment in which they differ.
    """
    final_step = {
        state: [
            Move((), state, 0),
            Move(tuple(("I", role) for role in roles), END, costs.insert * len(roles)),
        ]
        for state, roles in _MISSING_ROLES.items()
    }
    return [*(_build_edit_transitions(costs, symbol) for symbol in pattern), final_step]


@cache
def _build_edit_transitions(costs: EditCosts, symbol: str) -> Step:
    step = {}
    truncation_penalty = costs.truncated * symbol.isupper()
    for state, next_states in _TRANSITIONS.items():
        expected_role = "assistant" if state == AFTER_USER else "user"
        step[state] = moves = [
            Move((("D", None),), state, costs.delete),
            Move(
                (("I", expected_role),),
                next_states[expected_role[0]],
                costs.insert,
                advances=False,
            ),
        ]
        if symbol.lower() in next_states:
            moves.append(
                Move((("K", None),), next_states[symbol.lower()], truncation_penalty)
            )
        if symbol != MUST_GO:
            moves.append(
                Move(
                    (("R", expected_role),),
                    next_states[expected_role[0]],
                    costs.rerole + truncation_penalty,
                )
            )
    return step
