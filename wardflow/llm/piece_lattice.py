"""Build SentencePiece segmentation lattices and sample paths from them.

A text is split into *words* between any two adjacent bytes that no piece spans. Its lattice is the concatenation
of its word lattices, which are built once per distinct word in a batch. A node is a byte offset in a distinct word.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import exp, log
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wardflow.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from wardflow.llm.words import GOLDEN_RATIO_64, mix64

WORD_BATCH_SIZE = 1 << 14
# Maximum number of steps vectorized across words. The rare words that need more fall back to a scalar loop.
SHARED_STEPS = 256

_SPACE_MARK = "▁".encode()
# Sentinel byte that never occurs in UTF-8, so it terminates every trie traversal.
_WORD_END = 0xFF
# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_LCG_PARAMS = np.uint64(6364136223846793005), np.uint64(1442695040888963407)


class PieceModel:
    """Array-backed SentencePiece model: the bytes and log-probability of each piece id, plus a trie of the pieces.

    Unigram scores are already log-probabilities. BPE scores are merge ranks, which are converted
    to probabilities using Zipf's law.
    """

    def __init__(self, path: str) -> None:
        self._proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._proto)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        surfaces = [_get_piece_bytes(processor, piece_id) for piece_id in ids]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = [piece_id for piece_id in ids if processor.is_byte(piece_id)]
        self._adds_space = processor.normalize(b"a").startswith(_SPACE_MARK)
        self.unknown_id = processor.unk_id()

        scores = np.array(processor.get_score(normal_ids))
        if (scores == scores.round()).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        self.scores = np.full(len(ids), scores.min() - 10)
        self.scores[normal_ids] = scores

        vocab = {surfaces[piece_id]: piece_id for piece_id in normal_ids}
        self._joins = np.tile(np.arange(256) & 0xC0 == 0x80, 256)
        self._joins[
            [
                256 * left + right
                for piece in vocab
                for left, right in zip(piece, piece[1:])
            ]
        ] = True
        self._build_trie(vocab)

    def _build_trie(self, vocab: dict[bytes, int]) -> None:
        """Build a breadth-first bitmap trie with one bit per (node, byte). The n-th set bit points to node n."""
        keys = [*vocab, *(bytes([byte]) for byte in range(_WORD_END))]
        prefixes = sorted(
            sorted({key[:size] for key in keys for size in range(len(key) + 1)}),
            key=len,
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        block, bit = np.divmod(
            np.array(
                [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
            ),
            64,
        )
        self._branches = np.zeros(4 * len(prefixes), np.uint64)
        np.bitwise_or.at(self._branches, block, np.uint64(1) << bit.astype(np.uint64))
        self._branches_before = lengths_to_offsets(np.bitwise_count(self._branches))

        matches = [
            self._first_pieces(prefix, vocab) if prefix else [] for prefix in prefixes
        ]
        self._option_counts = np.array([len(node_matches) for node_matches in matches])
        self._first_option = lengths_to_offsets(self._option_counts)
        self._options = np.array(
            [match for node_matches in matches for match in node_matches], np.int32
        )

    def _first_pieces(
        self, prefix: bytes, vocab: dict[bytes, int]
    ) -> list[tuple[int, int]]:
        """Return the id and length of each piece that ``prefix`` starts with.

        An out-of-vocabulary character uses byte fallback if available, otherwise the unknown id.
        """
        matches = [
            (vocab[prefix[:size]], size)
            for size in range(len(prefix), 0, -1)
            if prefix[:size] in vocab
        ]
        char_length = 1 + sum(
            prefix[0] >= lead_byte for lead_byte in (0xC0, 0xE0, 0xF0)
        )
        if prefix[:char_length] not in vocab:
            matches.append(
                (self._byte_ids[prefix[0]], 1)
                if self._byte_ids
                else (self.unknown_id, char_length)
            )
        return matches

    def pieces_from(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of pieces starting at each position, and their ids and lengths, longest first."""
        deepest_nodes = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = deepest_nodes
        depth = 0
        while len(positions):
            next_bytes = data[depth:].take(positions)
            block = 4 * nodes + (next_bytes >> 6)
            shifted_bits = self._branches.take(block) << (~next_bytes & 63)
            matched = np.flatnonzero(shifted_bits.view(np.int64) < 0)
            positions = positions.take(matched)
            depth = depth + 1
            deepest_nodes[positions] = nodes = (
                self._branches_before.take(block) + np.bitwise_count(shifted_bits)
            ).take(matched)
        counts = self._option_counts.take(deepest_nodes)
        return counts, self._options.take(
            concat_ranges(self._first_option.take(deepest_nodes), counts), axis=0
        )

    def word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundaries: the text offsets plus every character boundary that no piece spans."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def sections(self, text: bytes, size: int) -> Iterator[bytes]:
        """Split normalized text into one or more chunks, each ending at the first word boundary from ``size`` bytes on."""
        start, search_start = 0, size
        while search_start < len(text):
            lookahead = np.frombuffer(text, np.uint8)[
                search_start - 1 : search_start + size
            ]
            if len(boundaries := self.word_cuts(lookahead, np.empty(0, np.int64))):
                end = search_start - 1 + boundaries.item(0)
                yield text[start:end]
                start = search_start = end
            search_start += size
        yield text[start:]

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalization and replace its whitespace markers with plain spaces."""
        return self._library.normalize(text).replace(_SPACE_MARK, b" ") if text else b""

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray, opening: bool = True
    ) -> list[bytes]:
        """Decode the ids between consecutive offsets. If ``opening``, strip the leading space added by encoding."""
        data, byte_offsets = flatten_binary_array(self._surfaces.take(ids))
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return (
            [text.removeprefix(b" ") for text in texts]
            if self._adds_space and opening
            else texts
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)


class Lattice:
    """Lattices for a batch of normalized texts. A path's probability is proportional to ``exp(alpha * score)``.

    Each edge has a ``piece`` id, a ``length`` in bytes, and a ``log_prob`` conditional on reaching its source node.
    """

    def __init__(self, model: PieceModel, texts: Sequence[bytes], alpha: float) -> None:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        boundaries = model.word_cuts(data, text_offsets)
        self._first_word = np.searchsorted(boundaries, text_offsets)
        self._word_start = boundaries[:-1] - self._per_word(text_offsets[:-1])
        self._word_length = np.diff(boundaries)

        words = to_binary_array(data, boundaries).dictionary_encode()
        word_bytes, word_offsets = flatten_binary_array(words.dictionary)
        node_offsets = word_offsets + np.arange(len(word_offsets))
        self._word_node = node_offsets.take(words.indices.to_numpy())
        degrees, edges = model.pieces_from(
            np.insert(word_bytes, word_offsets[1:], _WORD_END)
        )
        self._first, (self.piece, self.length) = (
            lengths_to_offsets(degrees),
            edges.T.copy(),
        )

        source = np.repeat(np.arange(len(degrees)), degrees)
        target = source + self.length
        scores = (alpha * model.scores)[self.piece]
        log_beta = self._backward_pass(scores, target, degrees, node_offsets)
        self.log_prob = np.minimum(
            scores + log_beta.take(target) - log_beta.take(source), 0, out=scores
        )
        if self._word_length.max(initial=0) > SHARED_STEPS:
            # Renormalize: far from the end of a word, the weights are so small that their logs lose precision.
            self.log_prob -= np.log(
                np.bincount(source, np.exp(self.log_prob)).take(source)
            )
        self._next_edge = np.where(degrees > 0, self._first[:-1], -1).take(target)
        # Each node's edge probabilities sum to 1, so subtracting 1 at its last edge lets one cumsum compute every CDF.
        probs = np.exp(self.log_prob)
        last_edges = self._first[1:][degrees > 0] - 1
        probs[last_edges] -= 1
        self._limit = (
            np.cumsum(probs, out=probs).clip(0, 1, out=probs) * (2**32 - 1)
        ).astype(np.uint32)
        self._limit[last_edges] = 2**32 - 1

    def _backward_pass(
        self,
        scores: np.ndarray,
        target: np.ndarray,
        degrees: np.ndarray,
        node_offsets: np.ndarray,
    ):
        """Return each node's log-sum-exp over all paths to the end of its word.

        Vectorized across words, moving back one byte per step.
        """
        log_beta = np.zeros(len(degrees))
        starts = node_offsets[:-1]
        nodes = node_offsets[1:] - 2
        for _ in range(min(np.diff(node_offsets).max(initial=1) - 1, SHARED_STEPS)):
            counts = degrees.take(nodes)
            node_idx = np.repeat(np.arange(len(nodes)), counts)
            edges = (self._first.take(nodes) - lengths_to_offsets(counts)[:-1]).take(
                node_idx
            ) + np.arange(len(node_idx))
            path_scores = scores.take(edges) + log_beta.take(target.take(edges))
            max_score = np.full(len(nodes), -np.inf)
            np.maximum.at(max_score, node_idx, path_scores)
            log_beta[nodes] = max_score + np.log(
                np.bincount(node_idx, np.exp(path_scores - max_score.take(node_idx)))
            )
            active = np.flatnonzero(nodes > starts)
            starts = starts.take(active)
            nodes = nodes.take(active) - 1

        edge_offsets, scores, target, beta_view = map(
            memoryview, (self._first, scores, target, log_beta)
        )
        for start, last in zip(starts.tolist(), nodes.tolist()):
            for node in range(last, start - 1, -1):
                path_scores = [
                    scores[edge] + beta_view[target[edge]]
                    for edge in range(edge_offsets[node], edge_offsets[node + 1])
                ]
                max_score = max(path_scores)
                beta_view[node] = max_score + log(
                    sum(exp(score - max_score) for score in path_scores)
                )
        return log_beta

    def alternatives(self, edge: int) -> list[int]:
        """Return the other edges that leave the same source node."""
        node = int(self._first.searchsorted(edge, "right"))
        return [
            sibling
            for sibling in range(self._first[node - 1], self._first[node])
            if sibling != edge
        ]

    def draw(self, start_offsets: np.ndarray, seeds: np.ndarray) -> list[np.ndarray]:
        """Sample the edges of one path per text, from its start offset to its end, using only that text's seed."""
        skipped_bytes = np.maximum(self._per_word(start_offsets) - self._word_start, 0)
        pending_words = np.flatnonzero(skipped_bytes < self._word_length)
        nodes = (self._word_node + skipped_bytes).take(pending_words)
        word_seeds = (
            self._per_word(seeds) + self._word_start.view(np.uint64) * GOLDEN_RATIO_64
        ).take(pending_words)
        batches = [
            slice(start, start + WORD_BATCH_SIZE)
            for start in range(0, len(nodes) + 1, WORD_BATCH_SIZE)
        ]
        edges, counts = map(
            np.concatenate,
            zip(
                *(
                    self._walk(nodes[batch], mix64(word_seeds[batch]))
                    for batch in batches
                )
            ),
        )
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(pending_words, self._first_word)
        ].tolist()
        return [edges[start:end] for start, end in zip(offsets, offsets[1:])]

    def _walk(
        self, nodes: np.ndarray, rng_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its word, and return the edges and the edge count per path.

        Vectorized across words, advancing one piece per step.
        """
        words = np.arange(len(nodes))
        edges = self._first.take(nodes)
        steps = []
        counts = np.zeros(len(nodes), np.int64)
        while len(words) and len(steps) < SHARED_STEPS:
            uniform = (rng_state >> 32).astype(np.uint32)
            above_cdf = np.flatnonzero(uniform > self._limit.take(edges))
            while len(above_cdf):
                edges[above_cdf] = next_siblings = edges.take(above_cdf) + 1
                above_cdf = above_cdf.compress(
                    uniform.take(above_cdf) > self._limit.take(next_siblings)
                )
            steps.append((words, edges))
            counts[words] = len(steps)
            edges = self._next_edge.take(edges)
            active = np.flatnonzero(edges >= 0)
            words = words.take(active)
            edges = edges.take(active)
            rng_state = rng_state.take(active) * _LCG_PARAMS[0] + _LCG_PARAMS[1]
        tails = dict(
            zip(
                words.tolist(),
                map(self._walk_alone, edges.tolist(), rng_state.tolist()),
            )
        )
        counts[words] += np.array(list(map(len, tails.values())), np.int64)
        offsets = lengths_to_offsets(counts)
        path = np.empty(offsets[-1], np.int64)
        for step, (words, edges) in enumerate(steps):
            path[step:][offsets.take(words)] = edges
        for word, tail in tails.items():
            path[offsets[word] + SHARED_STEPS : offsets[word + 1]] = tail
        return path, counts

    def _walk_alone(self, edge: int, rng_state: int) -> array:
        cdf = memoryview(self._limit)
        next_edges = memoryview(self._next_edge)
        path = array("q")
        multiplier, increment = map(int, _LCG_PARAMS)
        while edge >= 0:
            while rng_state >> 32 > cdf[edge]:
                edge += 1
            path.append(edge)
            edge = next_edges[edge]
            rng_state = (rng_state * multiplier + increment) % 2**64
        return path

    def _per_word(self, text_values: np.ndarray) -> np.ndarray:
        return np.repeat(text_values, np.diff(self._first_word))


def _get_piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    if processor.is_byte(piece_id):
        return bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return processor.id_to_piece(piece_id).encode().replace(_SPACE_MARK, b" ")
