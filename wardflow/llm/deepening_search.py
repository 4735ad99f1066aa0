"""Iterative-deepening A* (IDA*) over a sequence of steps, with a transposition table of failed states.

(Korf, "Depth-first iterative-deepening", 1985; Reinefeld and Marsland, "Enhanced iterative-deepening search", 1994.)
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import inf
from typing import Any, NamedTuple


class Move(NamedTuple):
    """An edge to the state ``target``. Moves that do not advance to the next step must have a positive cost."""

    label: Any
    target: int
    cost: int
    advances: bool = True


# Maps each state to its outgoing moves, sorted by label.
Step = Mapping[int, Sequence[Move]]


class Transition(NamedTuple):
    """The minimum cost of traversing a sequence of steps from state ``entry`` to state ``exit``."""

    entry: int
    exit: int
    cost: int


class IterativeDeepeningSearch:
    """Finds minimum-cost paths that end in state ``goal`` after the last step."""

    def __init__(self, steps: Sequence[Step], goal: int) -> None:
        self._steps = steps
        min_step_costs = (
            min(move.cost for moves in step.values() for move in moves if move.advances)
            for step in steps
        )
        lower_bounds = list(accumulate(reversed(list(min_step_costs)), initial=0))[::-1]
        # Lower bound on the remaining cost per step and state. Each failed search tightens it,
        # and it is reused across iterations and start states.
        self._at_least = list(
            map(dict.fromkeys, _find_states_reaching_goal(steps, goal), lower_bounds)
        )

    def path_from(self, start: int) -> list[Move] | None:
        """Return the cheapest path, breaking ties by label order, or ``None`` if the goal is unreachable.

        Moves are tried in label order and the bound never exceeds the optimal cost, so this is the first path found.
        """
        if start not in self._at_least[0]:
            return None
        path = []
        while not self._descend(0, start, self._at_least[0][start], path):
            continue
        return path[::-1]

    def _descend(
        self, step_index: int, state: int, budget: int, path: list[Move]
    ) -> bool:
        if step_index == len(self._steps):
            return True
        new_bound = inf
        for move in self._steps[step_index][state]:
            target_bounds = self._at_least[step_index + move.advances]
            if move.cost + target_bounds.get(move.target, inf) <= budget:
                if self._descend(
                    step_index + move.advances, move.target, budget - move.cost, path
                ):
                    path.append(move)
                    return True
            new_bound = min(new_bound, move.cost + target_bounds.get(move.target, inf))
        self._at_least[step_index][state] = new_bound
        return False


def find_cheapest_transitions(
    steps: Sequence[Step], states: Iterable[int]
) -> list[Transition]:
    """Return the cheapest transition for each connected pair of states, sorted by path."""
    searches = {state: IterativeDeepeningSearch(steps, state) for state in states}
    results = (
        (search.path_from(entry), entry, goal)
        for goal, search in searches.items()
        for entry in searches
    )
    reachable = sorted(result for result in results if result[0] is not None)
    return [
        Transition(entry, goal, sum(move.cost for move in path))
        for path, entry, goal in reachable
    ]


def transitions_to_step(transitions: Iterable[Transition]) -> Step:
    """Collapse the output of ``find_cheapest_transitions`` into a single step, for searching longer sequences."""
    step = {}
    for rank, transition in enumerate(transitions):
        step.setdefault(transition.entry, []).append(
            Move(rank, transition.exit, transition.cost)
        )
    return step


def _find_states_reaching_goal(steps: Sequence[Step], goal: int) -> list[set[int]]:
    """Return the states that can reach the goal, regardless of cost, before each step and after the last."""
    live_states = [{goal}]
    for step in reversed(steps):
        next_states, current_states, prev_size = live_states[-1], set(), -1
        while len(current_states) > prev_size:
            prev_size = len(current_states)
            for state, moves in step.items():
                if any(
                    move.target in (next_states if move.advances else current_states)
                    for move in moves
                ):
                    current_states.add(state)
        live_states.append(current_states)
    return live_states[::-1]
