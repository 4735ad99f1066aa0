import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import make_documents_df, make_toxic_text, make_text

ITEM = " ".join(f"item{i}" for i in range(20))


def write_source(spark, source_dir, rows, labels):
    docs_df = make_documents_df(
        spark,
        rows,
        lang="xx",
        source="test",
        n_chars=0,
        score="clash",
        **{"meta.url": "a", "b`c": 1},
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return str(source_dir)


@pytest.mark.side_by_side
def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, piece_model
):
    clean_docs = {seed: make_text(seed, 60) for seed in range(300) if seed % 5} | {
        400: None,
        401: "",
        None: "no id",
    }
    clean_docs[402] = " ".join(f"n{i}" for i in range(200_000))
    toxic_docs = {seed: make_toxic_text(seed) for seed in (*range(0, 300, 5), 500)}
    passage = make_text(600, 60)
    dirty_docs = {
        501: clean_docs[1],
        502: make_text(2, 62),
        503: f"{make_text(503, 40)} <{passage}>",
        504: f"{make_text(504, 40)} [{passage}]",
        505: f"{make_text(505, 30)} {ITEM}",
    }
    labels = [(seed, int(seed in toxic_docs)) for seed in range(300)]
    source_dir = write_source(
        spark,
        tmp_path,
        [*(clean_docs | toxic_docs | dirty_docs).items(), (3, clean_docs[3])],
        labels,
    )

    tokenizer = SentencePieceProcessor(model_file=piece_model)
    first_samples = (
        corpus_pipeline.run_pipeline(spark, source_dir).where("rank = 1").collect()
    )
    expected = {doc_id: text or "" for doc_id, text in clean_docs.items()}
    expected |= {
        doc_id: dirty_docs[doc_id].replace(passage, "") for doc_id in (503, 504)
    }
    assert {
        row.doc_id: tokenizer.decode(row.ids) or "" for row in first_samples
    } == expected
    assert len(first_samples) == len(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
@pytest.mark.side_by_side
def test_filter_stages_preserve_schema_of_empty_table(spark, tmp_path, name, stage):
    source_dir = write_source(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    result_df = stage(spark, docs_df, source_dir)
    assert (result_df.dtypes, result_df.collect()) == (docs_df.dtypes, [])


@pytest.mark.side_by_side
def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_source(spark, tmp_path, [], [])
        ).collect()
        == []
    )
