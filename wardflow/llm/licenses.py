"""Find short license notices in documents, using fuzzy matching to tolerate misspellings.

If a phrase occurs with at most ``k`` edits, at least one of its ``k + 1`` segments (seeds) occurs unchanged.
A single Aho-Corasick automaton searches for the seeds of all phrases, and only the few characters around
each hit are verified with the ``regex`` library's fuzzy matching.

Texts and phrases are normalized to words joined by single spaces. A word is a run of digits, ASCII
letters (lowercased) and non-ASCII characters, so punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import apply_text_udf
from wardflow.llm.words import ALPHANUMERIC_TRANSLATION

_WORD = re.compile("[^ ]+")
_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def _normalize_text(text: bytes) -> str:
    return text.translate(ALPHANUMERIC_TRANSLATION).decode(errors="replace")


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies the license ``label``, matched within a Levenshtein distance of ``max_edits``."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "phrase",
            " ".join(_WORD.findall(_normalize_text(self.phrase.encode()))),
        )
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds and return the offset and text of each."""
        boundaries = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return (
            (start, self.phrase[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )


# Standard phrases for common licenses. Allowing about one edit per ten characters keeps them distinguishable.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "GNU Affero General Public License", 2),
    LicenseNotice("apache", "Apache License", 1),
    LicenseNotice("bsd", "Redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "BSD License"),
    LicenseNotice("cc-by", "CC BY"),
    LicenseNotice("cc-by", "Creative Commons Attribution", 2),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nc", "Attribution-NonCommercial", 2),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Attribution-ShareAlike", 2),
    LicenseNotice("cc0", "CC0 1.0 Universal", 1),
    LicenseNotice("gpl", "General Public License", 2),
    LicenseNotice("lgpl", "Lesser General Public License", 2),
    LicenseNotice("mit", "MIT License"),
    LicenseNotice("mit", "under the MIT License", 1),
    LicenseNotice("mit", "Permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "Mozilla Public License", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "All rights reserved", 2),
)


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all matches in the text, sorted by position.

    Matches are aligned to word boundaries. Each has a zero-based ``first_word``, the notice's ``label`` and
    ``phrase``, the number of ``edits``, and ``start`` and exclusive ``end`` character offsets in the original
    text. All exact matches are reported. A fuzzy match is reported with its minimum edit count, unless it
    overlaps an equal or better match of the same notice. Ties go to the earlier match.

    Each row is scanned independently and in full, so ids are not used, duplicate rows give duplicate
    results, and empty input gives empty output. Null and empty texts have no words and no matches. Other
    columns pass through, unless their names collide with the two added columns.
    """
    notices = tuple(notices)
    scan_result = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(
            list(map(_get_scanner(notices).scan, texts)), _SCAN_RESULT_TYPE
        ),
        _SCAN_RESULT_TYPE,
    )
    scanned_df = docs.withColumn("notices", scan_result)
    return scanned_df.withColumns(
        {name: F.col("notices")[name] for name in _SCAN_RESULT_TYPE.names}
    )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int


class _NoticeScanner:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        notices_by_seed = defaultdict(list)
        for notice in dict.fromkeys(notices):
            for offset, seed in notice.seeds():
                notices_by_seed[seed].append((notice, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, notice_offsets in notices_by_seed.items():
            self._seeds.add_word(seed, notice_offsets)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(ALPHANUMERIC_TRANSLATION).split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = defaultdict(set)
        for seed_end, notice_offsets in (
            self._seeds.iter(normalized) if self._seeds else ()
        ):
            for notice, offset in notice_offsets:
                candidates[notice].add(seed_end - offset)
        matches = [
            (match, notice)
            for notice, starts in candidates.items()
            for match in _verify_candidates(notice, normalized, starts)
        ]
        if not matches:
            return len(words), []

        word_spans = [word.span() for word in _WORD.finditer(_normalize_text(text))]
        results, first_word, cursor = [], 0, 1
        for match, notice in sorted(matches, key=lambda pair: pair[0]):
            first_word = first_word + normalized.count(" ", cursor, match.start)
            cursor = match.start
            last_word = first_word + normalized.count(" ", match.start, match.end)
            results.append(
                (
                    first_word,
                    notice.label,
                    notice.phrase,
                    match.edits,
                    word_spans[first_word][0],
                    word_spans[last_word][1],
                )
            )
        return len(words), sorted(results)


@lru_cache(maxsize=8)
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> _NoticeScanner:
    return _NoticeScanner(notices)


def _verify_candidates(
    notice: LicenseNotice, normalized: str, starts: set[int]
) -> Iterator[_Match]:
    """Yield the matches near each candidate start offset, which is estimated assuming no edits before the seed."""
    matches = set()
    for start in starts:
        snippet_start = max(0, start - notice.max_edits - 1)
        snippet = normalized[
            snippet_start : start + len(notice.phrase) + notice.max_edits + 1
        ]
        matches.update(
            _Match(snippet_start + rel_start, snippet_start + rel_end, edits)
            for rel_start, rel_end, edits in _find_fuzzy_matches(notice, snippet)
        )
    covered = bytearray(len(normalized) if matches else 0)
    for match in sorted(matches, key=lambda match: (match.edits, match)):
        if not match.edits or not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            yield match


@lru_cache(maxsize=65536)
def _find_fuzzy_matches(notice: LicenseNotice, around: str) -> list[_Match]:
    """Return each whole-word span in ``around`` within ``max_edits`` of the phrase, with its minimum edit count."""
    space_positions = [pos for pos, char in enumerate(around) if char == " "]
    spans = [
        (a + 1, b)
        for a in space_positions
        for b in space_positions
        if abs(b - a - 1 - len(notice.phrase)) <= notice.max_edits
    ]
    matches = []
    for start, end in spans:
        matching_edits = (
            edits
            for edits, pattern in enumerate(_compile_fuzzy_patterns(notice))
            if pattern.fullmatch(around[start:end])
        )
        if (edits := next(matching_edits, None)) is not None:
            matches.append(_Match(start, end, edits))
    return matches


@lru_cache(maxsize=4096)
def _compile_fuzzy_patterns(notice: LicenseNotice) -> list[regex.Pattern]:
    phrase = regex.escape(notice.phrase)
    return [
        regex.compile(f"(?:{phrase}){{e<={edits}}}")
        for edits in range(notice.max_edits + 1)
    ]
