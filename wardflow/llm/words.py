"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardflow.llm.batches import lengths_to_offsets, concat_ranges

SPACE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_normalization_table(b" \t\n\v\f\r")
# Treat non-ASCII bytes as letters so that multi-byte characters are never split.
ALPHANUMERIC_TRANSLATION = build_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each byte offset as an integer, zero-padding past the end of the data."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` has the words at indices ``bounds[i]:bounds[i + 1]``."""

    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
        normalized = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(normalized, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2].copy()
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(normalized, starts, word_boundaries[1::2] - starts, bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        chunks = sliding_uint64(self.folded)
        hashes = mix64(
            chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        word_indices = np.repeat(long_words, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_indices] + tail_offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - tail_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_chunks) + tail_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)

    def stem_hashes(self, size: int) -> np.ndarray:
        """Return a hash of each word's first ``size`` bytes. ``size`` must be at most 8."""
        prefixes = (
            sliding_uint64(self.folded)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )
        return mix64(prefixes * GOLDEN_RATIO_64 + np.uint64(size))
