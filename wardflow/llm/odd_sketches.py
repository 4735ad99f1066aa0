"""Shingle sets, MinHash signatures, and the odd sketches and LSH band keys derived from them.

An odd sketch hashes each MinHash sample to a bit and stores the parity. Samples shared by two sets
cancel in the XOR of their sketches, so its population count measures only their difference, and is
most precise for highly similar sets (Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches", WWW 2014).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import sqrt

import numpy as np

from wardflow.llm.words import (
    WHITESPACE_TRANSLATION,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
)

# Probability that a pair exactly at the threshold shares no band. It drops sharply above the threshold.
BAND_MISS_RATE = 1e-5
# A sketch rejects a pair only if its estimate is this many standard errors below the threshold.
SKETCH_MARGIN = 6
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle containing all of them. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.samples) < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "needs a threshold in (0, 1], positive sizes, and a multiple of 64 sketch bits"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def band_rows(self) -> int:
        """The largest number of samples per band that stays within ``BAND_MISS_RATE``."""
        sizes = range(1, self.samples + 1)
        valid_sizes = (
            rows
            for rows in sizes
            if (1 - self.threshold**rows) ** (self.samples // rows) <= BAND_MISS_RATE
        )
        return max(valid_sizes, default=1)

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimate that warrants exact verification, allowing for sampling and sketch collision error."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits * (np.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return self.threshold - SKETCH_MARGIN * (
            sqrt(sampling_variance + sketch_variance) + 1 / self.samples
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
        ngram_hashes = [words.hashes()]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(
                    ngram_hashes[-1][:-1] * GOLDEN_RATIO_64 + ngram_hashes[0][offset:]
                )
            )
        shingle_sets = []
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            length = max(1, min(self.shingle_words, end - start))
            shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
            is_first = np.ones(len(shingles), bool)
            is_first[1:] = shingles[1:] != shingles[:-1]
            shingle_sets.append(shingles[is_first])
        return shingle_sets

    def min_hashes(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, from its minimum under each of ``samples`` permutations."""
        multipliers = (self._salts >> 32).astype(np.uint32) | 1
        signatures = np.full((len(shingle_sets), self.samples), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                    * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return mix64(signatures + self._salts)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        n_bands = self.samples // self.band_rows
        banded = min_hashes[:, : n_bands * self.band_rows].reshape(
            len(min_hashes), n_bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def sketches(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one odd sketch per set as 64-bit words, where each bit is the parity of the samples hashed to it."""
        word, bit = np.divmod(min_hashes % self.sketch_bits, 64)
        parities = np.zeros((len(min_hashes), self.sketch_bits // 64), np.uint64)
        np.bitwise_xor.at(
            parities,
            (np.arange(len(min_hashes))[:, None], word.astype(np.intp)),
            np.uint64(1) << bit,
        )
        return parities

    def estimates(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard index between one set and each of the others using only their sketches."""
        odd_bit_fraction = (
            np.bitwise_count(sketch ^ other_sketches).sum(axis=1) / self.sketch_bits
        )
        symmetric_diff_size = (
            -self.sketch_bits / 2 * np.log(np.maximum(1 - 2 * odd_bit_fraction, 1e-9))
        )
        return np.maximum(0, 1 - symmetric_diff_size / (2 * self.samples))

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * self.ratio.denominator >= union * self.ratio.numerator

    @cached_property
    def _salts(self) -> np.ndarray:
        return mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
