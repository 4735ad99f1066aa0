"""Per-task routines for duplicate window detection: bucket suffixes and sort each bucket.

A *window* is the first ``size`` bytes of a suffix. Its *minimizer* is its ``gram``-byte substring
with the lowest hash (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Identical windows
always share a minimizer and adjacent windows usually do, so minimizers partition runs of consecutive
suffixes into buckets that can be sorted independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wardflow.llm.batches import lengths_to_offsets, concat_ranges
from wardflow.llm.words import GOLDEN_RATIO_64, sliding_uint64

DIGIT_BYTES = 8
# The minimizer never changes in periodic text, so runs are also split after about this many windows.
PERIODIC_RUN = 256
# Maximum total bytes of text per call, because positions are packed into the low bits of the hashes.
MAX_CHUNK_BYTES = 1 << 18


class MinimizerRuns(NamedTuple):
    """Runs of ``count`` windows that share the minimizer ``key``, starting at byte ``start`` of text index ``text``.

    ``places`` is the number of distinct positions selected as that minimizer. If it is 1, the run
    contains no duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    places: np.ndarray


def compute_minimizer_runs(
    texts: Sequence[bytes], size: int, gram: int
) -> MinimizerRuns:
    """Group each text's windows into runs, independently of the other texts. Texts must be at least ``size`` bytes."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    hashes = _hash_ngrams(b"".join(texts), gram)
    packed_hashes = (hashes & ~np.uint64(MAX_CHUNK_BYTES - 1)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed_hashes, size - gram + 1)

    past_last_window = offsets[1:] - size + 1
    is_boundary = np.zeros(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    text_index = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < past_last_window[text_index]
    text_index = text_index[in_bounds]
    position = boundaries[:-1][in_bounds]
    count = np.diff(boundaries)[in_bounds]
    start = position - offsets[text_index]
    key = hashes[minimizers[position] & (MAX_CHUNK_BYTES - 1)].view(np.int64)

    continues_run = (
        (np.diff(text_index) == 0)
        & (key[1:] == key[:-1])
        & (np.diff(start // PERIODIC_RUN) == 0)
    )
    first = np.flatnonzero(np.append(True, ~continues_run))
    return MinimizerRuns(
        text_index[first],
        start[first],
        np.add.reduceat(count, first),
        key[first],
        np.diff(first, append=len(key)),
    )


def find_unique_windows(
    segments: Sequence[bytes],
    keys: np.ndarray,
    occurrence_counts: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Radix sort the suffixes of complete buckets to depth ``size`` and return the windows that occur only once.

    Segments must be sorted by bucket key; ``occurrence_counts`` gives the number of identical segments that
    each one represents. Every pass sorts each group by its next digit, most significant first, and splits it
    where the digits differ. Singleton groups need no further sorting, and the groups that remain after the last
    digit are the duplicate windows. Results are returned as runs: segment index, first window and window count.
    """
    data = b"\0".join(segments)
    digits_at = sliding_uint64(data, ">u8")
    offsets = lengths_to_offsets([len(segment) + 1 for segment in segments])
    window_counts = np.diff(offsets) - size
    suffixes = concat_ranges(offsets[:-1], window_counts)
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[lengths_to_offsets(window_counts)[:-1]] = np.append(
        True, keys[1:] != keys[:-1]
    )
    is_unique = np.zeros(len(data) + 1, bool)

    for depth in range(0, size, DIGIT_BYTES):
        suffixes, is_group_start = _mark_singleton_groups(
            suffixes, is_group_start, is_unique
        )
        digits = digits_at[suffixes + depth] >> 8 * max(0, depth + DIGIT_BYTES - size)
        _split_groups(suffixes, is_group_start, digits)
    _mark_singleton_groups(suffixes, is_group_start, is_unique)

    run_bounds = np.flatnonzero(np.diff(is_unique, prepend=False))
    segment_index = np.searchsorted(offsets, run_bounds[::2], "right") - 1
    occurs_once = occurrence_counts[segment_index] == 1
    return (
        segment_index[occurs_once],
        (run_bounds[::2] - offsets[segment_index])[occurs_once],
        (run_bounds[1::2] - run_bounds[::2])[occurs_once],
    )


def _mark_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, is_unique: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag suffixes in singleton groups in ``is_unique``. Return the remaining suffixes and their group start flags."""
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    is_unique[suffixes[is_singleton]] = True
    return suffixes[~is_singleton], is_group_start[~is_singleton]


def _split_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, digits: np.ndarray
) -> None:
    """Sort the groups with differing digits in place, and start a new group wherever the digit changes."""
    group_ids = np.cumsum(is_group_start, dtype=np.int32)
    is_mixed = np.zeros(len(group_ids) + 1, bool)
    is_mixed[group_ids[1:][(digits[1:] != digits[:-1]) & ~is_group_start[1:]]] = True
    mixed_indices = np.flatnonzero(is_mixed[group_ids])
    by_digit = mixed_indices[np.argsort(digits[mixed_indices])]
    sorted_indices = by_digit[
        np.sort(
            (group_ids[by_digit].astype(np.int64) << 32) | np.arange(len(mixed_indices))
        )
        & 0xFFFFFFFF
    ]
    suffixes[mixed_indices], digits[mixed_indices] = (
        suffixes[sorted_indices],
        digits[sorted_indices],
    )
    is_group_start[1:] |= digits[1:] != digits[:-1]


def _hash_ngrams(data: bytes, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at each position by repeatedly combining the hashes of two shorter substrings."""
    span = min(gram, 8)
    hashes = sliding_uint64(data)[: len(data) - span + 1] & np.uint64(256**span - 1)
    while span < gram:
        step = min(span, gram - span)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    hashes ^= hashes >> 32
    hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
