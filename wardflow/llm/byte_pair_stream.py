"""Streaming byte-level BPE encoder and decoder whose memory use is independent of text length.

Merges are applied in rank order, so additional input can only change existing tokens through a chain of
merges that propagates left from the end of the text. Each merge in the chain has a higher rank than the
previous one, and its right operand includes the token that the previous one affected. The longest such
chain is the merge list's *lookahead*: a token that ends at least that far before the end of the input read
so far is final (see Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

Token ids are serialized as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
import struct
import sys
from base64 import b64decode
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import pairwise, repeat
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 48

# A word boundary depends on at most this many following characters, e.g. "re" after an apostrophe.
_WORD_LOOKAHEAD = 2
_NO_MERGE = sys.maxsize
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_INCOMPLETE_UTF8_PATTERN = re.compile(
    rb"(?:[\xc2-\xf4]|[\xe0-\xf4][\x80-\xbf]|[\xf0-\xf4][\x80-\xbf]{2})?\Z"
)
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def compute_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the maximum number of trailing symbols whose tokenization can change when text is appended."""
    left_operands = {}
    for left, right in merges:
        if left + right in left_operands or any(
            len(part) > 1 and part not in left_operands for part in (left, right)
        ):
            raise ValueError(
                "each token must be made by one merge, and before any merge that uses it"
            )
        left_operands[left + right] = left

    # For each token, how far higher-ranked merges can propagate a change that has reached its start.
    reach_by_token, max_reach = defaultdict(int), 0
    for left, right in reversed(merges):
        reach = len(left) + reach_by_token[left]
        max_reach = max(max_reach, reach)
        while right:
            reach_by_token[right] = max(reach_by_token[right], reach)
            right = left_operands.get(right)
    return max_reach


class MergeList(dict):
    """A byte-level BPE model loaded from a ``tokenizers`` or ``.tiktoken`` file, mapping words to their token ids.

    When broadcast, each Python worker keeps a bounded cache of encoded words across tasks.
    """

    def __init__(self, path: str) -> None:
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(256 + n) for n, byte in enumerate(non_printable)
        }
        char_to_byte = {char: byte for byte, char in byte_to_char.items()}
        content = Path(path).read_text(encoding="utf-8")
        is_tiktoken = Path(path).suffix == ".tiktoken"
        ids, merges, self.added = (
            _parse_tiktoken_ranks(content, byte_to_char)
            if is_tiktoken
            else _parse_tokenizer_json(content)
        )

        self.spellings = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (ids | self.added).items()
        }
        self.lookahead = compute_lookahead(merges)
        # A window of this size always contains at least one final token, and about half of it is final.
        self.window = 2 * self.lookahead + max(map(len, ids))
        self.added_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        self.longest_added = max(map(len, self.added), default=1)
        self._word_patterns = _word_patterns()
        self._byte_ids = [ids[byte_to_char[byte]] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = [ids[left + right] for left, right in merges]

    def __missing__(self, word: str) -> bytes:
        ids = self.take_final(word.encode(), ends=True)[0]
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        """Pre-tokenize the text into words. Merges never cross word boundaries."""
        return self._word_patterns[
            not text.isascii() and bool(_NON_BMP_PATTERN.search(text))
        ].findall(text)

    def take_final(self, word: bytes, ends: bool) -> tuple[bytes, bytes]:
        """Return the final ids and remaining bytes of a word prefix, or of a complete word if ``ends`` is true."""
        if ends and len(word) <= self.window:
            return _pack_ids(self._merged(word)), b""
        ids, offset = bytearray(), 0
        while True:
            is_last_window = offset + self.window >= len(word)
            final_end = (
                len(word)
                if ends and is_last_window
                else min(offset + self.window, len(word)) - self.lookahead
            )
            for token in self._merged(word[offset : offset + self.window]):
                if offset + len(self.spellings[token]) > final_end:
                    break
                ids += _pack_ids([token])
                offset += len(self.spellings[token])
            if is_last_window:
                return bytes(ids), word[offset:]

    def _merged(self, window: bytes) -> list[int]:
        get_rank = self._ranks.get
        tokens = [None, *map(self._byte_ids.__getitem__, window), None]
        ranks = list(map(get_rank, pairwise(tokens), repeat(_NO_MERGE)))
        while (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            merged_id = tokens[index] = self._products[rank]
            del tokens[index + 1], ranks[index]
            ranks[index - 1] = get_rank((tokens[index - 1], merged_id), _NO_MERGE)
            ranks[index] = get_rank((merged_id, tokens[index + 1]), _NO_MERGE)
        return tokens[1:-1]


class IncrementalUtf8Decoder:
    """Decodes UTF-8 chunk by chunk, buffering up to three bytes of an incomplete character."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        """Return the characters completed by this chunk, replacing invalid bytes with U+FFFD."""
        data = self._unfinished + data
        split_at = (
            len(data)
            if last
            else _INCOMPLETE_UTF8_PATTERN.search(data, max(len(data) - 3, 0)).start()
        )
        self._unfinished = data[split_at:]
        return data[:split_at].decode(errors="replace")


class StreamEncoder:
    """Encodes a single text incrementally. The output is independent of chunk boundaries."""

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._characters = IncrementalUtf8Decoder()
        # Trailing characters that can't be assigned to a word or added token yet.
        self._unplaced = ""
        # State of the word they may continue: its unencoded bytes, and a placeholder of the same character class.
        self._open_word, self._stand_in = b"", ""

    @property
    def waiting(self) -> int:
        """The number of bytes of complete characters that have been read but not yet encoded."""
        return len(self._open_word) + len(self._unplaced.encode())

    def feed(self, data: bytes, last: bool = False) -> bytes:
        """Return the ids finalized by this UTF-8 chunk, flushing all remaining ids if ``last`` is true."""
        text = self._unplaced + self._characters.feed(data, last)
        ids = []
        offset = 0
        safe_end = len(text) if last else len(text) - self._merges.longest_added + 1
        for match in self._merges.added_pattern.finditer(text):
            if match.start() >= safe_end:
                break
            ids.append(self._read_words(text[offset : match.start()], unplaced=0))
            ids.append(_pack_ids([self._merges.added[match[0]]]))
            offset = match.end()
        consumed_end = len(text) if last else max(offset, safe_end - _WORD_LOOKAHEAD)
        if last or consumed_end > offset:
            ids.append(
                self._read_words(text[offset:], unplaced=len(text) - consumed_end)
            )
        self._unplaced = text[consumed_end:]
        return b"".join(ids)

    def _read_words(self, text: str, unplaced: int) -> bytes:
        """Consume all but the last ``unplaced`` characters. If ``unplaced`` is 0, the last word is complete."""
        words = self._merges.words(self._stand_in + text)
        ids = []
        word_continues = False
        while unplaced:
            word = words.pop()
            if word_continues := len(word) > unplaced:
                words.append(word[:-unplaced])
            unplaced = max(unplaced - len(word), 0)
        placeholder = _stand_in(words[-1], word) if word_continues else ""

        if self._stand_in:
            continuation = words.pop(0)[len(self._stand_in) :]
            ids.append(
                self._extend_word(continuation, ends=bool(words) or not word_continues)
            )
        partial_word = words.pop() if word_continues and words else None
        ids.extend(map(self._merges.__getitem__, words))
        if partial_word:
            ids.append(self._extend_word(partial_word, ends=False))
        self._stand_in = placeholder
        return b"".join(ids)

    def _extend_word(self, fragment: str, ends: bool) -> bytes:
        ids, self._open_word = self._merges.take_final(
            self._open_word + fragment.encode(), ends
        )
        return ids


class StreamDecoder:
    """Decodes token ids incrementally, emitting each character as soon as its last byte arrives."""

    def __init__(self, merges: MergeList) -> None:
        self._spellings = merges.spellings
        self._characters = IncrementalUtf8Decoder()

    def feed(self, ids: bytes, last: bool = False) -> str:
        """Return the text completed by these ids, skipping out-of-vocabulary ids."""
        token_ids = struct.unpack_from(f"<{len(ids) // 4}I", ids)
        return self._characters.feed(
            b"".join(map(self._spellings.get, token_ids, repeat(b""))), last
        )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _stand_in(prefix: str, word: str) -> str:
    """Return a placeholder of at most two characters after which the word pattern continues as after ``prefix``."""
    if word.isspace():
        return "\t"
    return prefix if len(prefix) <= 2 else prefix[-1].replace("'", "!")


@cache
def _word_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile the byte-level pre-tokenizer pattern: a fast version for text up to U+FFFF, and a general one.

    Character classes come from the ``tokenizers`` library, whose Unicode version may differ from Python's.
    """

    def find_runs(pattern: str, text: str) -> list[str]:
        return [
            run
            for run, _ in Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(text)
        ]

    # Planes beyond the first four contain only tags, variation selectors and private-use characters.
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x40000))))
    char_classes = [
        find_runs(f"{name}+", all_chars) for name in (r"\p{L}", r"\p{N}", r"\s")
    ]

    def compile_pattern(max_char: str) -> re.Pattern:
        letter, digit, space = (
            "".join(f"{run[0]}-{run[-1]}" for run in runs if run[0] <= max_char)
            for runs in char_classes
        )
        other = f"[^{space}{letter}{digit}]"
        return re.compile(
            f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?{other}+|[{space}]+(?![^{space}])|[{space}]+"
        )

    return compile_pattern("￿"), compile_pattern(chr(sys.maxunicode))


class _Vocabulary(NamedTuple):
    ids: dict[str, int]
    merges: list[Sequence[str]]
    added: dict[str, int]


def _parse_tokenizer_json(content: str) -> _Vocabulary:
    config = json.loads(content)
    _validate_byte_level_bpe(config)
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    return _Vocabulary(config["model"]["vocab"], merges, added_tokens)


def _parse_tiktoken_ranks(content: str, byte_to_char: dict[int, str]) -> _Vocabulary:
    """Parse a rank file. It lists only tokens, so recover each merge by reducing the token with lower-ranked merges."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ids = {
        "".join(map(byte_to_char.get, b64decode(token))): int(rank)
        for token, rank in lines
    }
    merges = []
    for token in sorted((token for token in ids if len(token) > 1), key=ids.get):
        parts = list(token)
        while len(parts) > 2:
            rank, index = min(
                (ids.get(a + b, _NO_MERGE), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank > ids[token]:
                raise ValueError(
                    f"token {ids[token]} can't be made by merging two of lower rank"
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        merges.append(parts)
    return _Vocabulary(ids, merges, added={})


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config.get("added_tokens", [])
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "only a byte-level BPE without normalization, affixes or dropout can be streamed"
        )
