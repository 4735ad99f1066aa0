"""Test that streaming BPE matches the ``tokenizers`` library regardless of how the input is chunked."""

import hashlib
import itertools
import json
import random
import struct
from base64 import b64decode, b64encode
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_text,
    read_parquet_rows,
)
from wardflow.llm import jobs
from wardflow.llm.byte_pair_stream import (
    MergeList,
    StreamDecoder,
    StreamEncoder,
    compute_lookahead,
)
from wardflow.llm.byte_pairs import decode_ids, encode_texts, load_merges

FRAGMENTS = [
    *"'srelvtd !\n\t1é漢🙂𝐀 \x1c<",
    "  ",
    "'re",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "==",
]
# Standard pre-tokenization regex for byte-level BPE vocabularies.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def merges(byte_pairs):
    return MergeList(byte_pairs)


@pytest.fixture(scope="module")
def library(byte_pairs):
    return Tokenizer.from_file(byte_pairs)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_with_library(tokenizer, text):
    return pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


def encode_in_chunks(merges, text, size):
    """Encode ``text`` in chunks of ``size`` bytes and return the packed ids and the peak number of buffered bytes."""
    encoder = StreamEncoder(merges)
    data = text.encode()
    ids = []
    max_buffered = 0
    for start in range(0, len(data), size):
        ids.append(encoder.feed(data[start : start + size]))
        max_buffered = max(max_buffered, encoder.waiting)
    return b"".join([*ids, encoder.feed(b"", last=True)]), max_buffered


def apply_reference_merges(rules, text):
    tokens = list(text)
    for rule in rules:
        pos = 0
        while pos < len(tokens) - 1:
            if tuple(tokens[pos : pos + 2]) == rule:
                tokens[pos : pos + 2] = ["".join(rule)]
            pos += 1
    return tokens


def make_random_merge_rules(rng, num_rules):
    tokens, rules = list("abc"), []
    while len(rules) < num_rules:
        rule = rng.choice(tokens), rng.choice(tokens)
        if "".join(rule) not in tokens and len("".join(rule)) <= 4:
            tokens.append("".join(rule))
            rules.append(rule)
    return rules


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    ),
    st.integers(1, 30),
)
def test_encoding_matches_library_for_any_chunk_size(merges, library, text, size):
    assert encode_in_chunks(merges, text, size)[0] == encode_with_library(library, text)


@pytest.mark.parametrize(
    "unit",
    ["ab", "a", " ", "-", "'", "0", "漢", "ÃÂ", make_text(1, 200).replace(" ", "")],
)
def test_buffer_is_bounded_by_lookahead_for_long_words(merges, library, unit):
    text = unit * (6000 // len(unit)) + "s"
    ids, max_buffered = encode_in_chunks(merges, text, size=97)
    assert ids == encode_with_library(library, text)
    assert max_buffered <= merges.lookahead + max(
        map(len, merges.spellings.values())
    ) + 4 * (merges.longest_added + 1)


def test_character_classes_match_library_pre_tokenizer(merges, library):
    text = "".join(
        map(chr, [*range(0xD800), *range(0xE000, 0x32400), *range(0xE0000, 0xE0200)])
    )
    assert list(map(len, merges.words(text))) == [
        b - a for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_lookahead_equals_longest_merge_chain():
    assert compute_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert compute_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    with pytest.raises(ValueError):
        compute_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(12))
def test_appending_text_does_not_change_tokens_before_lookahead_window(seed):
    rng = random.Random(seed)
    rules = make_random_merge_rules(rng, 7)
    lookahead = compute_lookahead(rules)
    for _ in range(12):
        text = "".join(rng.choices("abc", k=24))
        tokens = apply_reference_merges(rules, text)
        end_offsets = itertools.accumulate(map(len, tokens))
        stable_tokens = [
            token
            for token, end in zip(tokens, end_offsets)
            if end <= len(text) - lookahead
        ]
        for suffix in itertools.product("abc", repeat=4):
            assert (
                apply_reference_merges(rules, text + "".join(suffix))[
                    : len(stable_tokens)
                ]
                == stable_tokens
            )


def test_custom_merges_and_overlapping_added_tokens(byte_pairs, tmp_path):
    rng = random.Random(3)
    config = json.loads(Path(byte_pairs).read_text())
    rules = make_random_merge_rules(rng, 20)
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + list(
        map("".join, rules)
    )
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": rules,
    }
    config["added_tokens"] = [
        config["added_tokens"][0] | {"id": len(tokens) + n, "content": content}
        for n, content in enumerate(["<x>", "<x>>y"])
    ]
    (path := tmp_path / "small.json").write_text(json.dumps(config))
    text = (
        "".join(rng.choices(["a", "b", "c", "<x>", ">y"], [30, 30, 30, 2, 2], k=3000))
        + "<x>>y"
    )
    for size in (1, 7, 5000):
        assert encode_in_chunks(MergeList(str(path)), text, size)[
            0
        ] == encode_with_library(Tokenizer.from_file(str(path)), text)


def test_rejects_vocabulary_with_normalizer(vocabulary):
    with pytest.raises(ValueError):
        MergeList(vocabulary("word_bpe_49k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(94, 255) | st.integers(0, 50300), max_size=20))
def test_incremental_decoding_matches_library_on_invalid_utf8(merges, library, ids):
    decoder = StreamDecoder(merges)
    text = "".join(
        decoder.feed(pack_ids([token_id])) for token_id in ids
    ) + decoder.feed(b"", last=True)
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, byte_pairs, library):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a<|endoftext|>b", make_text(2, 40_000) + "é" * 40_000]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    loaded_merges = load_merges(spark, byte_pairs)
    docs = make_documents_df(
        spark, rows, ids="clash", decoded=1, **{"meta.url": "kept"}
    )
    result_df = decode_ids(encode_texts(docs, loaded_merges), loaded_merges).select(
        "doc_id", "ids", "n_tokens", "decoded", "`meta.url`"
    )
    expected = [
        (
            doc_id,
            ids := encode_with_library(library, text),
            len(ids) // 4,
            text or "",
            "kept",
        )
        for doc_id, text in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert decode_ids(
        encode_texts(make_documents_df(spark, []), loaded_merges), loaded_merges
    ).isEmpty()
    assert (
        decode_ids(spark.sql("SELECT binary(NULL) AS ids"), loaded_merges)
        .first()
        .decoded
        == ""
    )


def test_job_digests_match_library(spark, medium, library):
    expected = []
    for doc_id, text in read_parquet_rows(medium, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sort_rows(jobs.byte_pair_digests(spark, medium).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_merges_recovered_from_rank_file_match_tiktoken(vocabulary, name):
    lines = map(str.split, Path(vocabulary(name)).read_text().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    merges = MergeList(vocabulary(name))
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = [
        "".join(rng.choices(source, k=60))
        for source in (FRAGMENTS, tokens)
        for _ in range(30)
    ]
    for text in [
        "",
        "a" * 3000,
        "漢字" * 700,
        "".join(rng.choices(tokens, k=800)).replace(" ", ""),
        *texts,
    ]:
        ids, max_buffered = encode_in_chunks(merges, text, size=61)
        assert (
            ids == pack_ids(reference_encoding.encode_ordinary(text))
            and max_buffered <= merges.window
        )
        assert StreamDecoder(merges).feed(ids, last=True) == text


def test_rejects_rank_file_with_unreachable_token(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    path = tmp_path / "broken.tiktoken"
    path.write_text(
        "".join(
            f"{b64encode(token).decode()} {rank}\n" for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match="token 256"):
        MergeList(str(path))
