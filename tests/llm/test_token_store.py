import zlib

import numpy as np
import pyarrow as pa
import pytest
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
from wardflow.llm import addressable_codes, jobs, vocabularies
from wardflow.llm.token_store import read_token_store, lookup_tokens, write_token_store

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "a",
    "Word",
    "'s",
    "'",
    ",",
    ".",
    "!",
    "7",
    "é",
    "×",
    " ",
    "漢",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(byte_pairs):
    return Tokenizer.from_file(byte_pairs)


@pytest.fixture(scope="module")
def encoder(byte_pairs):
    return vocabularies.TextEncoder(byte_pairs)


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_by_word(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([(text or "").encode() for text in texts], pa.binary())
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("count", [0, 1, 63, 512, 513, 5000])
@pytest.mark.parametrize("bits", [1, 7, 16, 32])
def test_addressable_codes_round_trip_with_sequential_and_random_access(count, bits):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits, size=count)
    ).astype(np.uint32)
    encoded = addressable_codes.encode(values)
    positions = rng.permutation(count)
    assert addressable_codes.decode(encoded).tolist() == values.tolist()
    assert (
        addressable_codes.decode_values_at(encoded, positions).tolist()
        == values[positions].tolist()
    )


def test_random_access_reads_few_words_and_small_values_encode_compactly():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        np.uint32
    )
    encoded = addressable_codes.encode(values)
    accessed_indices = []

    class ArraySpy:
        def take(self, indices):
            accessed_indices.extend(indices.ravel())
            return encoded.take(indices)

    assert addressable_codes.decode_values_at(
        ArraySpy(), values.argmax(keepdims=True)
    ).tolist() == [50_000]
    assert (
        len(accessed_indices) < 14 * len(list(addressable_codes.levels(encoded))) < 100
    )
    assert 64 * len(encoded) / len(values) < 8


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_by_word(encoder, texts) == encode_with_library(tokenizer, texts)


def test_word_cache_overflow_does_not_affect_encoding(
    byte_pairs, tokenizer, monkeypatch
):
    monkeypatch.setattr(vocabularies, "CACHE_SLOTS", 16)
    monkeypatch.setattr(vocabularies, "CACHED_IDS", 500)
    encoder = vocabularies.TextEncoder(byte_pairs)
    for texts in [EDGE_CASE_TEXTS, *([make_text(seed % 3, 40)] for seed in range(12))]:
        assert encode_by_word(encoder, texts) == encode_with_library(tokenizer, texts)


def test_other_vocabulary_types_fall_back_to_full_text_encoding(vocabulary):
    path = vocabulary("word_bpe_49k.json")
    assert encode_by_word(
        vocabularies.TextEncoder(path), EDGE_CASE_TEXTS
    ) == encode_with_library(Tokenizer.from_file(path), EDGE_CASE_TEXTS)


def test_store_round_trips_edge_case_rows_in_order_and_supports_random_access(
    spark, tmp_path, byte_pairs, tokenizer
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, make_text(1, 150_000)),
        (None, "no id"),
        (3, "x"),
        (3, "same id, other text"),
    ]
    store_dir = str(tmp_path / "token store 100%")
    manifest_df = write_token_store(
        make_documents_df(spark, rows, start="clash", ids=1),
        store_dir,
        byte_pairs,
        2,
        shard_tokens=50,
    )
    stored_rows = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    expected = [
        (doc_id, token_ids + [2])
        for (doc_id, _), token_ids in zip(
            rows, encode_with_library(tokenizer, [text for _, text in rows])
        )
    ]
    assert sort_rows(zip([row.doc_id for row in stored_rows], ids)) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        -5,
        0,
        1,
        2,
        3,
        3,
        3,
        4,
        5,
        6,
        7,
    ]
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    assert sum(row.n_docs for row in manifest_df.collect()) == len(rows)

    token_stream = sum(ids, [])
    positions = [0, 0, len(token_stream) - 1, *range(7, len(token_stream), 9973)]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*positions, -1, len(token_stream), None]], "position long"
    )
    assert sort_rows(lookup_tokens(positions_df, store_dir).collect()) == sort_rows(
        (pos, token_stream[pos]) for pos in positions
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, rows), store_dir, byte_pairs, 2)


def test_empty_table_produces_empty_store(spark, output, byte_pairs):
    write_token_store(make_documents_df(spark, []), output, byte_pairs, 2)
    assert read_token_store(spark, output).collect() == []
    assert [
        lookup_tokens(spark.range(count).toDF("position"), output).collect()
        for count in (0, 3)
    ] == [[], []]


def test_job_computes_checksum_for_every_document(spark, small, tokenizer):
    doc_ids, texts = zip(
        *sorted(read_parquet_rows(small, "documents", "doc_id", "text"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, encode_with_library(tokenizer, texts)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        sorted(map(tuple, jobs.token_checksums(session, small).collect())) == expected
    )
