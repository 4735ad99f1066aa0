"""Pure-Python reference for conversation repair, which keeps the cheapest edit sequence for each end state."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def get_role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def detect_faults(turns):
    seen = set()
    for role, text in turns:
        stripped = text.rstrip(" \t\n\v\f\r")
        duplicate_fault = "duplicate" if (role, text) in seen else None
        yield (
            "blank"
            if not stripped
            else duplicate_fault or ("truncated" if stripped[-1] not in ".!?" else None)
        )
        seen.add((role, text))


def find_best_repair(turns, keep_all=False):
    """Return the minimum-cost repair as ``(cost, audit, repaired turns)``.

    With ``keep_all``, exhaustively search all edit sequences with up to two consecutive inserts.
    """

    def prune(paths):
        best_by_state = {}
        for path in sorted(
            path
            for path in paths
            if VALID_PREFIX_PATTERN.fullmatch(get_role_initials(path[2]))
        ):
            best_by_state.setdefault(
                (
                    path
                    if keep_all
                    else (get_role_initials(path[2][-1:]), path[1].endswith("I"))
                ),
                path,
            )
        return list(best_by_state.values())

    def expand_with_inserts(paths):
        for _ in range(2):
            paths = prune(
                paths
                + [
                    (c + 3, audit + "I", (*out, (r, "")))
                    for c, audit, out in paths
                    for r in ROLES
                ]
            )
        return paths

    paths = expand_with_inserts([(0, "", ())])
    for (role, text), fault in zip(turns, detect_faults(turns)):
        penalty, edits = 3 * (fault == "truncated"), [(4, "D", ())]
        if fault in (None, "truncated"):
            edits += [
                (penalty, "K", ((role, text),)),
                *((3 + penalty, "R", ((new_role, text),)) for new_role in ROLES),
            ]
        paths = expand_with_inserts(
            [(a[0] + b[0], a[1] + b[1], a[2] + b[2]) for a in paths for b in edits]
        )
    return min(
        path
        for path in paths
        if VALID_ROLE_PATTERN.fullmatch(get_role_initials(path[2]))
    )


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [row[1:] for row in sorted(conv_rows)]
        for conv_id, conv_rows in grouped.items()
    }


def build_report_row(conv_id, rows):
    turn_numbers = {turn for turn, *_ in rows} - {None}
    turns = [row[1:] for row in rows]
    faults, (cost, audit, repaired) = list(detect_faults(turns)), find_best_repair(
        turns
    )
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            "".join(pair) not in ("su", "ua", "au")
            for pair in pairwise(get_role_initials(turns))
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
