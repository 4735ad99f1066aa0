"""Tokenizer file lookup and batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from wardflow.llm.words import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64, mix64

CACHE_SLOTS = 1 << 20
CACHED_IDS = 4 << 20
WORDS_PER_CALL = 64

_PUNCTUATION = b".,;:!?"
_IS_PUNCTUATION = np.array([byte in _PUNCTUATION for byte in range(256)])


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class TextEncoder:
    """Encode texts to the same token IDs as the underlying tokenizer, without adding special tokens.

    Byte-level BPE never merges across word boundaries, so each distinct word is tokenized once and
    cached. Other tokenizers fall back to encoding whole texts. Broadcast the encoder so that each
    Python worker reuses its word cache across tasks.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _supports_word_caching(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into flat token IDs and per-text offsets. Invalid bytes are treated as U+FFFD."""
        texts = _sanitize_utf8(texts)
        if not self._by_word:
            ids = self._ids([text.decode() for text in texts.to_pylist()])
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_offsets = flatten_binary_array(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        keys = _WordCache.keys(data, word_offsets)
        slots, starts, counts = self._cache.look_up(keys)

        misses = np.flatnonzero(counts == 0)
        words = to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        ids, new_starts, new_counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts[misses], counts[misses] = (
            new_starts[word_indices] + self._cache.append(ids),
            new_counts[word_indices],
        )
        self._cache.remember(
            slots[misses], keys[misses], starts[misses], counts[misses]
        )
        return (
            self._cache.ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token IDs, plus each word's start offset and token count.

        Words that the pre-tokenizer would split apart again are concatenated and encoded together.
        Their boundaries are then recovered from the byte length of each token.
        """
        data, offsets = flatten_binary_array(words)
        can_concat = (
            _is_space_or_newline(data[offsets[:-1]])
            & _is_visible_char_end(data)[offsets[1:] - 1]
        )
        order = np.argsort(~can_concat, kind="stable")
        data, offsets = flatten_binary_array(words.take(order))
        group_bounds = np.r_[
            0 : can_concat.sum() : WORDS_PER_CALL, can_concat.sum() : len(offsets)
        ]
        encoded = self._ids(
            to_binary_array(data, offsets[group_bounds]).cast(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        inverse_order = np.argsort(order, kind="stable")
        return ids, id_offsets[inverse_order], np.diff(id_offsets)[inverse_order]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 64)
        )
        return [encoding.ids for encodings in encoded_batches for encoding in encodings]

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return token_lengths


class _WordCache:
    """A direct-mapped cache from words to slices of ``ids``. Keys are compared byte for byte."""

    LONGEST = 23

    def __init__(self) -> None:
        self.ids = np.empty(CACHED_IDS, np.uint32)
        self._used = 0
        self._table = np.zeros((CACHE_SLOTS, 4), np.uint64)

    @classmethod
    def keys(cls, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Pack each word's bytes and length into three uint64 values. Words too long to cache get an all-zero key."""
        chunks = sliding_uint64(data.tobytes())
        lengths = np.diff(word_offsets)
        lengths[lengths > cls.LONGEST] = 0
        keys = np.zeros((len(lengths), 3), np.uint64, order="F")
        for part, key_column in enumerate(keys.T):
            indices = np.flatnonzero(lengths > 8 * part)
            key_column[indices] = chunks[
                word_offsets.take(indices) + 8 * part
            ] & LOW_BYTE_MASKS.take(lengths.take(indices) - 8 * part, mode="clip")
        keys[:, 2] |= lengths.view(np.uint64) << 56
        return keys

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's slot, and its start offset and token count in ``ids``. The count is 0 on a cache miss."""
        if self._used > 0.9 * CACHED_IDS:
            self._used = self._table[:] = 0
        slots = (
            mix64(
                (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64
                + keys[:, 0]
            )
            & (CACHE_SLOTS - 1)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        is_hit = (
            (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )
        packed_spans = entries[:, 3].astype(np.int64) * is_hit
        return slots, packed_spans >> 8, packed_spans & 0xFF

    def append(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[start : self._used] = ids
        return start

    def remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        entries = np.column_stack([keys, ((starts << 8) | counts).view(np.uint64)])
        cacheable = np.flatnonzero(keys[:, 2])
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._table[slots] = entries[cacheable[first_indices]]


def _supports_word_caching(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_is_word_split_safe, config.get("added_tokens", [])))
    )


def _is_word_split_safe(token: dict) -> bool:
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    is_one_word = all(
        0x20 < byte < 0x7F and byte not in _PUNCTUATION
        for byte in token["content"].encode()
    )
    return is_one_word and not depends_on_context


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    These are the text boundaries, spaces or newlines after a visible character, and punctuation
    after an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _is_visible_char_end(data)[:-1] & _is_space_or_newline(data[1:])
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letter = (
        np.flatnonzero(is_letter[:-1] & (data[1:] - np.uint8(0x21) < 0x1F)) + 1
    )
    is_boundary[after_letter] = _IS_PUNCTUATION[data[after_letter]]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _is_visible_char_end(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each character known not to be whitespace: visible ASCII, or U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace").encode() for text in texts.to_pylist()],
            pa.binary(),
        )
    return texts
