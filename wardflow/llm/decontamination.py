"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A *spaced seed* hashes only the words at the 1-positions of a mask, so it is unaffected by substitutions at
the 0-positions. A lossless mask family guarantees that some seed matches wherever the substitutions occur
(Kucherov, Noé and Roytberg, "Multiseed lossless filtration", TCBB 2005). Seeds shared with the benchmark
narrow each document down to a few candidate windows.

Many items may share a window (e.g. templated questions), and joining it to each of them would not scale.
Windows are therefore joined on *signatures* (the ``wording`` column): hashes of the window with some positions
masked out, one per combination of substitution positions. Items that share a signature form a *group*. Documents
are matched to groups, and each match is verified word by word against the group's first item.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.sieve import PrefilterResult, prefilter_by_keys, make_temp_column_name
from wardflow.operators.keyed import aggregate_by_key
from wardflow.sources.folders import ScratchDir, materialize

# Items are split into passages of this many windows, so the cost of verifying a hit is independent of item length.
WINDOWS_PER_PASSAGE = 48
# This many seeds, with their associated windows, produce a broadcast hash table of about 200 MB.
MAX_BROADCAST_SEEDS = 1_000_000

# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match in full, with proportionally fewer substitutions (rounded down).
    Increase ``fewest_words`` to ignore items too short to indicate contamination. Raises ``ValueError`` if the
    masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")
    fewest_words: int = 1

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at the places {substituted}"
                )

    def allowed_in(self, length: int) -> int:
        return self.substitutions * length // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks for a window of ``length`` words.

        Short items use one strided mask that has one more disjoint placement than the allowed substitutions.
        """
        stride = self.allowed_in(length) + 1
        return (
            self.masks
            if length == self.window
            else (("0" * (stride - 1)).join("1" * (length // stride)),)
        )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    most_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Add a ``contaminated`` flag and a sorted array of ``overlaps`` with the benchmark items ``(item_id, text)``.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces, indexed
    from 0. Each overlap represents a group of ``n_items`` items that all match the document at that position;
    ``get_item_groups`` lists them by ``group_id``. It holds the group's smallest ``item_id`` and, for that item,
    the ``first_word`` and ``last_word`` in the document and the number of ``substitutions`` in that span. A long
    item may produce several adjacent overlaps.

    Items with no words are ignored, duplicate items share their groups, and null ids are preserved. Each input row
    is returned exactly once, regardless of text length or null or duplicate ids. Null and empty texts are never
    contaminated, nor is any text if the benchmark is empty. Empty input gives empty output. Other columns pass
    through, unless their names collide with the two added columns.

    Benchmark seeds are broadcast if there are at most ``most_broadcast_seeds``; otherwise a shuffle join is used.
    """
    temp_col = make_temp_column_name(docs)
    candidate_df, clean_df = _detect_overlaps(
        docs, temp_col, benchmark, rule, most_broadcast_seeds
    )
    combined_df = candidate_df.union(clean_df.withColumn(temp_col, F.array()))
    return combined_df.withColumns(
        {"overlaps": F.col(temp_col), "contaminated": F.size(temp_col) > 0}
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that do not overlap the benchmark, with all columns unchanged regardless of name.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows are kept or dropped
    together. Empty input gives empty output.
    """
    temp_col = make_temp_column_name(docs)
    candidate_df, clean_df = _detect_overlaps(
        docs, temp_col, benchmark, rule, MAX_BROADCAST_SEEDS
    )
    return clean_df.union(candidate_df.where(F.size(temp_col) == 0).drop(temp_col))


def get_item_groups(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``(group_id, item_id)`` pairs of every group that an overlap can reference."""
    signature_index = _build_signature_index(
        _windows(_split_into_passages(benchmark, rule), rule), rule
    )
    group_signatures = (
        _group_items_by_signature(signature_index)
        .groupBy("group_id")
        .agg(F.min("wording").alias("wording"))
    )
    return signature_index.join(group_signatures, "wording").select(
        "group_id", "item_id"
    )


def _detect_overlaps(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    rule: OverlapRule,
    most_broadcast_seeds: int,
) -> PrefilterResult:
    """Split ``docs`` into candidate rows, with their verified overlaps in ``output_col``, and rows known to be clean."""
    # Duplicate texts share this key. A hash collision only adds alignments, which then fail word-level verification.
    text_key = F.xxhash64("text")
    with ScratchDir(docs.sparkSession) as scratch:
        passages = scratch.save(_split_into_passages(benchmark, rule))
        benchmark_windows = _windows(passages, rule)
        texts = docs.select(text_key.alias("key"), "text")
        candidate_starts = scratch.save(
            _find_candidate_starts(texts, benchmark_windows, rule, most_broadcast_seeds)
        )
        candidate_texts = prefilter_by_keys(
            texts, F.col("key"), candidate_starts.select("key")
        ).suspected.distinct()
        doc_windows = scratch.save(
            _extract_windows(candidate_texts.join(candidate_starts, "key"))
        )

        unique_windows = doc_windows.groupBy("window").agg(
            F.first("hashes").alias("hashes")
        )
        group_matches = (
            _explode_signatures(unique_windows, rule)
            .join(
                _group_items_by_signature(
                    _build_signature_index(benchmark_windows, rule)
                ),
                "wording",
            )
            .drop("wording")
            .distinct()
        )
        alignments = doc_windows.join(scratch.save(group_matches), "window").selectExpr(
            "key", "item_id", "n_items", "group_id", "passage", "start - place AS shift"
        )
        alignments = alignments.distinct().join(
            aggregate_by_key(passages, "passage", words=F.first("words")), "passage"
        )
        alignment = F.struct("item_id", "n_items", "group_id", "words", "shift")
        alignments_by_key = materialize(
            alignments.groupBy(F.col("key").alias(f"{output_col}key")).agg(
                F.collect_list(alignment).alias(output_col)
            )
        )

    def verify_alignments(words: Column) -> Column:
        return F.array_compact(
            F.transform(
                output_col, lambda alignment: _verify_alignment(alignment, words, rule)
            )
        )

    overlaps = F.when(
        F.col(output_col).isNotNull(),
        F.array_sort(_let(_tokenize("text"), verify_alignments)),
    ).otherwise(F.array())
    candidate_df, clean_df = prefilter_by_keys(
        docs, text_key, alignments_by_key.select(f"{output_col}key")
    )
    joined_df = candidate_df.join(
        alignments_by_key, text_key == F.col(f"{output_col}key"), "left"
    )
    return PrefilterResult(
        joined_df.withColumn(output_col, overlaps).drop(f"{output_col}key"), clean_df
    )


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(_WORD_PATTERN), 0)


def _hash_words(words: Column | str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _lookup_by_length(
    rule: OverlapRule, length: Column, value_fn: Callable[[int], object]
) -> Column:
    return F.element_at(F.lit([value_fn(n) for n in range(1, rule.window + 1)]), length)


def _split_into_passages(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Split each item into overlapping passages so that every window is fully contained in one of them."""
    items = benchmark.select("item_id", _tokenize("text").alias("words"))
    items = items.where(F.size("words") >= max(rule.fewest_words, 1))
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("words") - rule.window + 1, F.lit(1)),
        F.lit(WINDOWS_PER_PASSAGE),
    )
    exploded_df = items.select("item_id", "words", F.explode(starts).alias("first"))
    words = F.slice(
        "words", F.col("first"), WINDOWS_PER_PASSAGE + rule.window - 1
    ).alias("words")
    return (
        exploded_df.select("item_id", words)
        .distinct()
        .withColumn("passage", F.xxhash64("words"))
    )


def _windows(passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode passages into sliding windows, each with its offset (``place``), ``length`` and word ``hashes``."""
    length = F.least(F.size("words"), F.lit(rule.window))
    hashed_df = passages.select(
        "item_id",
        "passage",
        length.alias("length"),
        _hash_words("words").alias("hashes"),
    )
    exploded_df = hashed_df.withColumn(
        "place", F.expr("explode(sequence(0, size(hashes) - length))")
    )
    return exploded_df.withColumn("hashes", F.expr("slice(hashes, place + 1, length)"))


def _find_candidate_starts(
    texts: DataFrame,
    benchmark_windows: DataFrame,
    rule: OverlapRule,
    most_broadcast_seeds: int,
) -> DataFrame:
    """Collect, per ``key``, the ``start`` and ``length`` of each candidate window.

    A candidate shares a seed with a benchmark window at the same offset.
    """
    lengths = benchmark_windows.select(F.collect_set("length")).first()[0]
    masks = sorted(
        {mask for length in lengths or [rule.window] for mask in rule.masks_for(length)}
    )
    mask_applies = _lookup_by_length(
        rule,
        F.col("length"),
        lambda length: [mask in rule.masks_for(length) for mask in masks],
    )
    seeds = _seeds(benchmark_windows.select("length", "hashes"), masks).where(
        F.get(mask_applies, "mask")
    )
    seeds = materialize(
        seeds.groupBy("seed").agg(
            F.expr("collect_set(struct(place AS lead, length)) AS windows")
        )
    )
    seeds = F.broadcast(seeds) if seeds.count() <= most_broadcast_seeds else seeds

    hits = _seeds(
        texts.select("key", _hash_words(_tokenize("text")).alias("hashes")), masks
    ).join(seeds, "seed")
    windows = hits.selectExpr("key", "place", "inline(windows)").where("place >= lead")
    return windows.groupBy("key").agg(
        F.expr("collect_set(struct(place - lead AS start, length)) AS windows")
    )


def _seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode ``hashes`` into one ``seed`` per offset (``place``) and index of a ``mask`` that fits there."""
    n_words, pos = F.size("hashes"), F.col("place")
    seeds = [
        F.when(
            pos + len(mask) <= n_words,
            F.xxhash64(
                F.lit(mask_index),
                *(
                    F.get("hashes", pos + offset)
                    for offset in _get_mask_positions(mask)
                ),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    positions_df = texts.withColumn(
        "place", F.explode(F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1)))
    )
    seeds_df = positions_df.select(
        "*", F.posexplode(F.array(*seeds)).alias("mask", "seed")
    )
    return seeds_df.where("seed IS NOT NULL").drop("hashes")


def _extract_windows(texts: DataFrame) -> DataFrame:
    """Return the word ``hashes`` and a combined ``window`` hash for each ``key`` and ``start``."""
    hashed_df = texts.select(
        "key", "windows", _hash_words(_tokenize("text")).alias("hashes")
    ).selectExpr("*", "inline(windows)")
    in_bounds_df = hashed_df.where("start + length <= size(hashes)")
    sliced_df = in_bounds_df.withColumn(
        "hashes", F.expr("slice(hashes, start + 1, length)")
    )
    return sliced_df.select(
        "key", "start", "hashes", F.xxhash64("hashes").alias("window")
    )


def _explode_signatures(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``hashes`` into signatures (``wording``): the XOR of the positional hashes of all unmasked words."""

    def get_masked_positions(length: int) -> list[list[int]]:
        # The extra out-of-range position masks nothing, but keeps every list non-empty so its type can be inferred.
        return [
            [*positions, length]
            for positions in combinations(range(length), rule.allowed_in(length))
        ]

    positional_df = windows.withColumn(
        "hashes", F.expr("transform(hashes, (word, place) -> xxhash64(place, word))")
    )
    full_hash_df = positional_df.withColumn(
        "wording",
        F.expr("aggregate(hashes, xxhash64(size(hashes)), (all, one) -> all ^ one)"),
    )
    exploded_df = full_hash_df.withColumn(
        "blanks",
        F.explode(_lookup_by_length(rule, F.size("hashes"), get_masked_positions)),
    )
    masked_terms = (
        f"coalesce(get(hashes, get(blanks, {i})), 0)" for i in range(rule.substitutions)
    )
    return exploded_df.withColumn(
        "wording", F.expr(" ^ ".join(["wording", *masked_terms]))
    ).drop("hashes", "blanks")


def _build_signature_index(
    benchmark_windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per signature (``wording``) and item, with the location of its first occurrence (``spot``)."""
    return (
        _explode_signatures(benchmark_windows, rule)
        .groupBy("wording", "item_id")
        .agg(F.expr("min(struct(passage, place)) AS spot"))
    )


def _group_items_by_signature(signature_index: DataFrame) -> DataFrame:
    """Return each signature's item group, with the group's first item and the signature's location in it."""
    groups = signature_index.groupBy("wording").agg(
        F.count("*").alias("n_items"),
        F.expr("bit_xor(xxhash64(item_id)) AS group_id"),
        F.expr("min(struct(item_id IS NULL, item_id, spot)) AS first"),
    )
    return groups.select(
        "wording", "n_items", "group_id", "first.item_id", "first.spot.*"
    )


def _verify_alignment(alignment: Column, words: Column, rule: OverlapRule) -> Column:
    """Return the span from the first to the last matching window under this alignment, or null if none match."""
    passage = alignment["words"]
    shift = alignment["shift"]
    window_size = F.least(F.size(passage), F.lit(rule.window))
    max_substitutions = _lookup_by_length(rule, window_size, rule.allowed_in)
    # Positions outside the document are null, so an out-of-bounds window never matches.
    mismatches = F.transform(
        passage, lambda word, pos: (word != F.get(words, shift + pos)).cast("int")
    )

    def find_overlap(mismatch_flags: Column) -> Column:
        def count_mismatches(start: Column, length: Column) -> Column:
            return F.aggregate(
                F.slice(mismatch_flags, start + 1, length),
                F.lit(0),
                lambda acc, x: acc + x,
            )

        def build_overlap(matching_starts: Column) -> Column:
            first = F.array_min(matching_starts)
            last = F.array_max(matching_starts) + window_size - 1
            overlap = F.struct(
                alignment["item_id"].alias("item_id"),
                (shift + first).alias("first_word"),
                (shift + last).alias("last_word"),
                count_mismatches(first, last - first + 1).alias("substitutions"),
                *(alignment[name].alias(name) for name in ("n_items", "group_id")),
            )
            return F.when(F.size(matching_starts) > 0, overlap)

        window_starts = F.sequence(F.lit(0), F.size(passage) - window_size)
        return _let(
            F.filter(
                window_starts,
                lambda start: count_mismatches(start, window_size) <= max_substitutions,
            ),
            build_overlap,
        )

    return _let(mismatches, find_overlap)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; the optimizer would otherwise inline it into every lambda."""
    return F.transform(F.array(value), body)[0]
