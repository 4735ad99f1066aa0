"""Directly addressable codes (Brisaboa, Ladra and Navarro, "DACs", Inf. Process. Manage. 49(1), 2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value,
level 1 the second chunk of those that need one, and so on. A bitmap per level marks the values that continue;
the number of set bits before a value's bit is its index in the next level, and a rank directory gives
that count in constant time. This allows random access to any value without decoding a block.

The encoded form is a single array of little-endian 64-bit words::

    number of levels; chunk width and number of chunks, per level;
    then per level: chunks, followed by bitmap and rank directory (except for the last level)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np

WORD_DTYPE = np.dtype("<u8")
# Number of bitmap words covered by each rank directory entry.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


class WordSource(Protocol):
    """Random access to words by index, backed by an in-memory array or a lazily read file."""

    def take(self, indices: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class LevelLayout:
    """Chunk width, chunk count and section word offsets of a level. The last level has no bitmap or directory."""

    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int

    @property
    def per_word(self) -> int:
        return 64 // self.width

    @property
    def is_last(self) -> bool:
        return self.bitmap == self.directory


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit values using the chunk widths that minimize the encoded size."""
    widths = compute_optimal_widths(values)
    header, sections = [len(widths)], []
    for level_number, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & (2**width - 1), width))
        if level_number < len(widths):
            has_next = values >= 2**width
            bitmap = np.packbits(
                _pad_to_multiple(has_next, BLOCK_BITS), bitorder="little"
            ).view(WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, BLOCK_WORDS)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values.take(np.flatnonzero(has_next)) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


def decode(encoded: np.ndarray) -> np.ndarray:
    """Decode all values in order. Sequential decoding doesn't need the rank directory."""
    high_bits = np.empty(0, np.uint32)
    for level in reversed(list(levels(encoded))):
        values = _unpack(encoded[level.chunks : level.bitmap], level.width)[
            : level.count
        ]
        has_next = np.unpackbits(
            encoded[level.bitmap : level.directory].view(np.uint8), bitorder="little"
        )
        values[np.flatnonzero(has_next.view(bool))] |= high_bits << level.width
        high_bits = values
    return high_bits


def decode_values_at(
    words: WordSource, indices: np.ndarray, offset: int = 0
) -> np.ndarray:
    """Decode the values at ``indices`` from the data starting at word ``offset``, reading a few words per level."""
    values = np.zeros(len(indices), np.uint64)
    pending, shift = np.arange(len(indices)), 0
    for level in levels(words, offset):
        word_index, slot = np.divmod(indices, level.per_word)
        chunks = words.take(level.chunks + word_index) >> (slot * level.width).astype(
            np.uint64
        )
        values[pending] |= (chunks & (2**level.width - 1)) << shift
        if not level.is_last:
            has_next = (
                words.take(level.bitmap + indices // 64)
                >> (indices % 64).astype(np.uint64)
            ) & 1 == 1
            pending = pending[has_next]
            indices = _rank(words, level, indices[has_next])
            shift += level.width
    return values.astype(np.uint32)


def levels(words: WordSource, offset: int = 0) -> Iterator[LevelLayout]:
    """Parse the header at word ``offset`` and yield the layout of each level."""
    num_levels = int(words.take(np.array([offset]))[0])
    start = offset + 1 + 2 * num_levels
    for level_number, (width, num_chunks) in enumerate(
        words.take(np.arange(offset + 1, start)).reshape(-1, 2).tolist(), 1
    ):
        bitmap_start = start + -(-num_chunks // (64 // width))
        num_blocks = -(-num_chunks // BLOCK_BITS) if level_number < num_levels else 0
        yield LevelLayout(
            width,
            num_chunks,
            start,
            bitmap_start,
            bitmap_start + num_blocks * BLOCK_WORDS,
        )
        start = bitmap_start + num_blocks * (BLOCK_WORDS + 1)


def compute_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the total size, using dynamic programming over the remaining bits."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    flag_bits = 1 + 1 / BLOCK_WORDS
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 2**low) if low else len(values)
        best[low] = min(
            (
                count * (64 / (64 // (high - low)) + flag_bits * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _rank(words: WordSource, level: LevelLayout, indices: np.ndarray) -> np.ndarray:
    """Count the set bits before each index in the level's bitmap."""
    block, bit_offset = np.divmod(indices, BLOCK_BITS)
    word_offsets = np.arange(BLOCK_WORDS)
    bits_before = np.clip(bit_offset[:, None] - 64 * word_offsets, 0, 64).astype(
        np.uint64
    )
    prefix_bits = words.take(
        level.bitmap + BLOCK_WORDS * block[:, None] + word_offsets
    ) << (64 - bits_before)
    return words.take(level.directory + block).astype(np.int64) + np.bitwise_count(
        prefix_bits
    ).sum(axis=1, dtype=np.int64)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into 64-bit words without splitting a chunk across words."""
    slots = _pad_to_multiple(chunks, 64 // width).reshape(-1, 64 // width)
    words = np.zeros(len(slots), WORD_DTYPE)
    for slot, column in enumerate(slots.T):
        words |= column.astype(WORD_DTYPE) << (slot * width)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    slots = np.empty((len(words), 64 // width), np.uint32)
    for slot in range(64 // width):
        slots[:, slot] = (words >> (slot * width)) & (2**width - 1)
    return slots.ravel()


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
