import random
import re
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_text,
    read_parquet_rows,
)
from wardflow.llm import jobs
from wardflow.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    get_item_groups,
    mark_contaminated,
)

ITEM = [f"w{pos}" for pos in range(13)]
LONG_ITEM = [f"long{pos}" for pos in range(200)]
SHORT_ITEM = "only eight words make up this short item"


@pytest.fixture(scope="module")
def items(spark):
    texts = [
        " ".join(ITEM),
        " ".join(ITEM).upper(),
        " ".join(LONG_ITEM),
        SHORT_ITEM,
        "four words at most",
        "",
        None,
    ]
    return spark.createDataFrame(list(enumerate(texts, 1)), "item_id long, text string")


def altered(positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(ITEM)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("1111111", "1110100111"))


@pytest.mark.side_by_side
@pytest.mark.parametrize("most_broadcast_seeds", [0, 10**6])
def test_matches_up_to_two_substitutions_but_not_three(
    spark, items, most_broadcast_seeds
):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = make_documents_df(
        spark,
        [
            (i, f"two words: {altered(positions)}. End")
            for i, positions in enumerate(substitutions)
        ],
    )
    marked_df = mark_contaminated(
        docs, items, most_broadcast_seeds=most_broadcast_seeds
    )
    actual = {
        row.doc_id: [overlap[:5] for overlap in row.overlaps]
        for row in marked_df.collect()
    }
    assert actual == {
        i: [(1, 2, 14, len(positions), 2)] * (len(positions) < 3)
        for i, positions in enumerate(substitutions)
    }
    assert not re.search(
        "Python|Pandas|Arrow", marked_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.side_by_side
def test_handles_edge_case_documents_and_items(spark, items):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (10, " ".join(ITEM[:12])),
        (11, "four words at least"),
    ]
    clean_rows.append((12, SHORT_ITEM.replace("short item", "long text")))
    contaminated_rows = [
        (None, altered({})),
        (3, altered({})),
        (20, f"So: {SHORT_ITEM.title()}!"),
        (23, "Four words, at most"),
    ]
    contaminated_rows += [
        (21, f"{make_text(1, 30_000)} {' '.join(LONG_ITEM[47:60])}"),
        (22, " ".join(LONG_ITEM[-13:])),
    ]
    docs = make_documents_df(
        spark,
        clean_rows + contaminated_rows,
        overlaps=1,
        contaminated=2,
        words=3,
        item_id=4,
        **{"meta.url": 5, "a`b": 6},
    )
    actual = drop_contaminated(docs, items).collect()
    assert sort_rows(actual) == sort_rows(
        (*row, 1, 2, 3, 4, 5, 6) for row in clean_rows
    )


@pytest.mark.side_by_side
def test_handles_short_items_and_scripts_without_spaces(spark):
    twelve_words = "what is the name of the largest planet in our solar system"
    six_words = "who wrote the origin of species"
    chinese = "下列哪一项是太阳系中体积最大的行星请选择正确答案"
    items = spark.createDataFrame(
        list(enumerate([twelve_words, six_words, chinese])), "item_id long, text string"
    )
    texts = [
        twelve_words.replace("largest", "biggest"),
        f"Q: {six_words}?",
        f"问题：{chinese.replace('大', '小')}。",
    ]
    texts += [
        twelve_words.replace("largest planet", "biggest moon"),
        six_words.replace("wrote", "read"),
        chinese[:10],
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    actual = {
        row.doc_id: [overlap[:4] for overlap in row.overlaps]
        for row in mark_contaminated(docs, items).collect()
    }
    assert actual == {
        0: [(0, 0, 11, 1)],
        1: [(1, 1, 6, 0)],
        2: [(2, 2, 25, 1)],
        3: [],
        4: [],
        5: [],
    }
    lenient_df = drop_contaminated(docs, items, OverlapRule(fewest_words=7))
    assert sorted(row.doc_id for row in lenient_df.collect()) == [1, 3, 4, 5]


@pytest.mark.side_by_side
def test_item_groups_cover_all_brute_force_matches(spark):
    def has_overlap(doc, item):
        window_size = min(len(item), 13)
        windows = [
            list(zip(*(words[offset:] for offset in range(window_size))))
            for words in (doc, item)
        ]
        return any(
            sum(map(str.__ne__, a, b)) <= 2 * window_size // 13
            for a, b in product(*windows)
        )

    def make_variant(max_words):
        start = rng.randrange(25)
        return [
            word if rng.random() < 0.9 else "x"
            for word in LONG_ITEM[start : start + rng.randint(3, max_words)]
        ]

    rng = random.Random(1)
    item_words = [make_variant(22) for _ in range(60)] + [
        [*ITEM, f"own{n}"] for n in range(33)
    ]
    doc_words = [make_variant(30) for _ in range(80)] + [ITEM]
    items = spark.createDataFrame(
        list(enumerate(map(" ".join, item_words))), "item_id long, text string"
    )
    items_by_group = defaultdict(set)
    for group_id, item_id in get_item_groups(items).collect():
        items_by_group[group_id].add(item_id)
    for row in mark_contaminated(
        make_documents_df(spark, list(enumerate(map(" ".join, doc_words)))), items
    ).collect():
        groups = [items_by_group[overlap.group_id] for overlap in row.overlaps]
        assert [(min(group), len(group)) for group in groups] == [
            (overlap.item_id, overlap.n_items) for overlap in row.overlaps
        ]
        assert set().union(*groups) == {
            n
            for n, item in enumerate(item_words)
            if has_overlap(doc_words[row.doc_id], item)
        }
        assert row.doc_id != 80 or groups == [set(range(60, 93))]


@pytest.mark.side_by_side
def test_shared_template_does_not_fan_out_per_item(spark):
    template = "which of the following is the one best answer to"
    texts = [
        f"{template} this question{n} about{n} topic{n} in{n} short" for n in range(200)
    ] + [f"{template} life"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    suffixes = ["a b c", "life", "this b c", "that question7 about7"]
    marked_df = mark_contaminated(
        make_documents_df(
            spark, [(n, f"So {template} {suffix}") for n, suffix in enumerate(suffixes)]
        ),
        items,
    )
    actual = {
        row.doc_id: [(overlap.item_id, overlap.n_items) for overlap in row.overlaps]
        for row in marked_df.collect()
    }
    assert actual == {
        0: [(200, 1)],
        1: [(200, 1)],
        2: [(0, 200), (200, 1)],
        3: [(7, 1), (200, 1)],
    }


@pytest.mark.side_by_side
def test_handles_empty_tables(spark, items):
    assert mark_contaminated(make_documents_df(spark, []), items).collect() == []
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, altered({}))]), items.limit(0)
        ).count()
        == 1
    )


@pytest.mark.side_by_side
def test_job_matches_brute_force_window_comparison(spark, small):
    def hash_windows(text):
        hashes = np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", text.lower())], np.int64
        )
        return (
            sliding_window_view(hashes, 13)
            if len(hashes) >= 13
            else np.empty((0, 13), np.int64)
        )

    item_windows = np.vstack(
        [
            hash_windows(text)
            for (text,) in read_parquet_rows(small, "benchmark", "text")
        ]
    )
    expected = {}
    for doc_id, text in read_parquet_rows(small, "documents", "doc_id", "text"):
        match_counts = sum(
            (doc_col[:, None] == item_col).view(np.int8)
            for doc_col, item_col in zip(hash_windows(text).T, item_windows.T.copy())
        )
        expected[doc_id] = bool((match_counts >= 11).any())
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_overlaps(spark, small).collect()
    } == expected
