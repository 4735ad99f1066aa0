"""Sample distinct SentencePiece segmentations of whole documents and decode piece ids.

Adding Gumbel noise to the log-probability of every segmentation and taking the top ``k`` gives a
sample without replacement. A* search finds the top ``k`` without enumerating the rest: it samples the
maximum perturbed score of an entire set of paths at once and expands only the highest-scoring set (Maddison,
Tarlow and Minka, "A* sampling", 2014; Kool, van Hoof and Welling, "Stochastic beams and where to find
them", 2019). The lattice's backward pass makes the heuristic exact.

Long texts are searched in *sections* that end at boundaries shared by every segmentation. The top ``k`` paths
through the whole text each start with one of the top ``k`` paths to such a boundary, so only those are carried
forward, and the result is still an exact sample from the full lattice.
"""

from __future__ import annotations

import heapq
import random
from collections.abc import Sequence
from itertools import count, pairwise, zip_longest
from math import exp, expm1, inf, log, log1p, nextafter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    iter_slices,
    text_bytes,
)
from wardflow.llm.piece_lattice import Lattice, PieceModel
from wardflow.sources.shipping import ship_library

# Bytes of text per lattice. A lattice and its paths use about 100 times this much memory.
LATTICE_BYTES = 1 << 20

_NO_EDGES = np.empty(0, np.int64)
_SAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "rank": pa.int32(),
        "ids": pa.list_(pa.int32()),
        "log_prob": pa.float64(),
        "perturbed": pa.float64(),
        "log_inclusion": pa.float64(),
        "lossless": pa.bool_(),
    }
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    lattice_bytes: int = LATTICE_BYTES,
) -> DataFrame:
    """Sample up to ``k`` distinct segmentations of each text, without replacement.

    The output columns are ``doc_id``, ``rank`` (1-based sampling order), the piece ``ids``, their ``log_prob``,
    the ``perturbed`` score, ``log_inclusion`` and ``lossless``. ``log_inclusion`` is the log-probability of
    being in the top ``k``, given the next-highest perturbed score; weighting samples by ``exp(log_prob -
    log_inclusion)`` gives unbiased estimates of expectations. ``lossless`` is true if the ids decode to the
    exact input text, which the model's normalization can prevent. A lower ``alpha`` samples more uniformly.

    Sampling depends only on the parameters, ``doc_id`` and the text, so reruns and duplicate rows give the
    same results. A null id is treated like any other id. A text with fewer than ``k`` segmentations yields all
    of them; a null or empty text yields one row with no ids. Texts are never truncated, and every segmentation
    can be sampled regardless of length. Empty input returns no rows. Other columns are ignored, whatever their names.

    In addition to a text and its samples, each task holds the lattice for about ``lattice_bytes`` of text, or
    for one span with no guaranteed boundary if that is longer.
    """
    if k < 1 or lattice_bytes < 1:
        raise ValueError("k and lattice_bytes must be at least 1")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def sample_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], lattice_bytes):
                yield _sample_batch(
                    broadcast_model.value, batch[row_slice], k, alpha, lattice_bytes
                )

    doc_id = F.col("doc_id").cast("long")
    seeded_df = docs.select(
        doc_id,
        F.xxhash64(F.lit(seed), doc_id).alias("seed"),
        text_bytes().alias("text"),
    )
    return map_batches(seeded_df, sample_partition, _SAMPLE_SCHEMA)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null array decodes to null. Null or out-of-vocabulary ids map to the unknown piece, and invalid
    UTF-8 bytes become U+FFFD. Each row is decoded independently, including long and duplicate rows. Empty
    input returns no rows, and an existing ``text`` column is overwritten.
    """
    ship_library(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        model = broadcast_model.value
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.scores)), ids, model.unknown_id)
        texts = model.decode(
            ids,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return df.withColumn(
        "text", F.arrow_udf(decode, "string")(F.col("ids").cast("array<long>"))
    )


class _Prefix(NamedTuple):
    """A segmentation of the sections processed so far, also called a *stem*.

    ``perturbed`` is the maximum perturbed score of all segmentations that start with it. Its ids decode to
    the first ``matched`` bytes of the original text; ``matched`` is None if they decode to anything else.
    """

    ids: tuple[np.ndarray, ...]
    log_prob: float
    perturbed: float
    matched: int | None


class _Path(NamedTuple):
    """A path that extends a stem through one section.

    ``so_far[step]`` is the cumulative log-probability of the edges before ``step``.
    """

    stem: _Prefix
    edges: np.ndarray
    so_far: np.ndarray
    perturbed: float

    def as_stem(self, ids: np.ndarray, decoded: bytes, original: bytes) -> _Prefix:
        stem_ids, log_prob, _, start = self.stem
        matched = (
            start + len(decoded)
            if start is not None and original.startswith(decoded, start)
            else None
        )
        return _Prefix(
            (*stem_ids, ids), log_prob + self.so_far.item(-1), self.perturbed, matched
        )


class _PathDeviations(NamedTuple):
    """The set of paths that deviate from ``path`` at a step in ``[first, end)``, via ``edge`` if it is given."""

    path: _Path
    first: int
    end: int
    edge: int | None = None


class _TopKSearch:
    """Search state for one text: a priority queue of disjoint path sets, ranked by maximum perturbed score.

    The highest-scoring path in a set is distributed like an ordinary random sample from that set, and its
    score is an upper bound for the rest of the set. The search therefore alternates with the lattice, which
    samples completions for the selected prefixes of all texts in one batch.
    """

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed % 2**64)
        self._lattice: Lattice | None = None
        self._agenda: list[tuple[float, int, _Prefix | _PathDeviations]] = []
        self._arrivals = count()
        self._perturbed = self._gumbel(0.0)
        self._best_left_out = -inf
        self._stem = _Prefix((), 0.0, self._perturbed, 0)
        self.stems = [self._stem]
        self.paths: list[_Path] = []
        self.prefix: np.ndarray | None = None

    def enter(self, lattice: Lattice) -> None:
        """Start a section, enqueuing each stem's continuations as one set. The stems are already sorted best first."""
        self._lattice = lattice
        self._agenda = [
            (-stem.perturbed, next(self._arrivals), stem) for stem in self.stems
        ]

    def leave(self) -> list[_Path]:
        """Finish a section and return its paths. Only the best score of the sets still in the queue is retained."""
        if self._agenda:
            self._best_left_out = max(self._best_left_out, -self._agenda[0][0])
        paths, self.paths, self._agenda, self._lattice = self.paths, [], [], None
        return paths

    def complete(self, suffix_edges: np.ndarray) -> None:
        """Record the prefix plus its sampled suffix as a path, and enqueue all other continuations of the prefix."""
        edges = np.concatenate([self.prefix, suffix_edges])
        cumulative_log_probs = np.zeros(len(edges) + 1)
        self._lattice.log_prob.take(edges).cumsum(out=cumulative_log_probs[1:])
        self.paths.append(
            _Path(self._stem, edges, cumulative_log_probs, self._perturbed)
        )
        self._postpone(_PathDeviations(self.paths[-1], len(self.prefix), len(edges)))

    def advance(self) -> None:
        """Set ``prefix`` to the prefix of the next path, or to None if the queue is empty."""
        self.prefix = None
        if self._agenda:
            negated_score, _, best = heapq.heappop(self._agenda)
            self._perturbed = -negated_score
            if isinstance(best, _Prefix):
                self._stem, self.prefix = best, _NO_EDGES
            else:
                path, step, _, edge = self._narrow(best) if best.edge is None else best
                self._stem, self.prefix = path.stem, np.concatenate(
                    [path.edges[:step], [edge]]
                )

    def log_inclusion(self, stem: _Prefix) -> float:
        margin = stem.log_prob - self._best_left_out
        return margin if margin < -30 else log(-expm1(-exp(min(margin, 30))))

    def _narrow(self, deviations: _PathDeviations) -> _PathDeviations:
        """Sample the step and edge at which the set's best path deviates, and enqueue the remaining subsets."""
        path, first, end, _ = deviations
        high = path.so_far.item(first)
        low = path.so_far.item(end)
        threshold = max(
            high + log1p(self.random.random() * expm1(low - high)), nextafter(low, 0)
        )
        step = first + int((path.so_far[first + 1 : end + 1] < threshold).argmax())
        edges = self._lattice.alternatives(path.edges.item(step))
        sampled_edge = max(
            edges, key=lambda edge: self._gumbel(self._lattice.log_prob.item(edge))
        )
        siblings = [
            _PathDeviations(path, step, step + 1, edge)
            for edge in edges
            if edge != sampled_edge
        ]
        for subset in (
            _PathDeviations(path, first, step),
            *siblings,
            _PathDeviations(path, step + 1, end),
        ):
            self._postpone(subset)
        return _PathDeviations(path, step, step + 1, sampled_edge)

    def _postpone(self, deviations: _PathDeviations) -> None:
        """Enqueue a set if it is non-empty, ranked by a Gumbel sample truncated above at the current score."""
        high = deviations.path.so_far.item(deviations.first)
        low = deviations.path.so_far.item(deviations.end)
        if low < high:
            deviation_log_prob = (
                log(-expm1(low - high))
                if deviations.edge is None
                else self._lattice.log_prob.item(deviations.edge)
            )
            untruncated = self._gumbel(
                deviations.path.stem.log_prob + high + deviation_log_prob
            )
            truncated = min(untruncated, self._perturbed) - log1p(
                exp(-abs(untruncated - self._perturbed))
            )
            heapq.heappush(self._agenda, (-truncated, next(self._arrivals), deviations))

    def _gumbel(self, location: float) -> float:
        return location - log(self.random.expovariate() or 1e-300)


def _sample_batch(
    model: PieceModel, batch: pa.RecordBatch, k: int, alpha: float, lattice_bytes: int
) -> pa.RecordBatch:
    original_texts = batch["text"].to_pylist()
    searches = [_TopKSearch(seed) for seed in batch["seed"].to_pylist()]
    sections = (
        model.sections(model.normalize(text), lattice_bytes) for text in original_texts
    )
    for section_index, texts in enumerate(zip_longest(*sections, fillvalue=b"")):
        ids, offsets = _search_sections(
            Lattice(model, texts, alpha), texts, searches, k
        )
        ids_per_path = (ids[start:end] for start, end in pairwise(offsets.tolist()))
        decoded_paths = zip(
            ids_per_path, model.decode(ids, offsets, opening=section_index == 0)
        )
        for search, original in zip(searches, original_texts):
            search.stems = [
                path.as_stem(*next(decoded_paths), original) for path in search.leave()
            ]

    samples = [
        (row_index, rank, stem)
        for row_index, search in enumerate(searches)
        for rank, stem in enumerate(search.stems, 1)
    ]
    row_indices, ranks, stems = zip(*samples)
    ids = np.concatenate([section_ids for stem in stems for section_ids in stem.ids])
    columns = [
        batch["doc_id"].take(list(row_indices)),
        ranks,
        to_list_array(
            ids, lengths_to_offsets([sum(map(len, stem.ids)) for stem in stems])
        ),
        [stem.log_prob for stem in stems],
        [stem.perturbed for stem in stems],
        [searches[row_index].log_inclusion(stem) for row_index, _, stem in samples],
        [
            stem.matched == len(original_texts[row_index])
            for row_index, _, stem in samples
        ],
    ]
    return pa.record_batch(columns, _SAMPLE_SCHEMA)


def _search_sections(
    lattice: Lattice, texts: Sequence[bytes], searches: Sequence[_TopKSearch], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the top ``k`` paths through each text. Return the concatenated piece ids and the per-path offsets."""
    for search in searches:
        search.enter(lattice)
    for _ in range(k):
        for search in searches:
            search.advance()
        resume_offsets = [
            (
                len(text)
                if search.prefix is None
                else lattice.length.take(search.prefix).sum()
            )
            for text, search in zip(texts, searches)
        ]
        seeds = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        for search, suffix_edges in zip(
            searches, lattice.draw(np.array(resume_offsets), seeds)
        ):
            if search.prefix is not None:
                search.complete(suffix_edges)
    edges = [path.edges for search in searches for path in search.paths]
    return lattice.piece.take(np.concatenate(edges)), lengths_to_offsets(
        list(map(len, edges))
    )
