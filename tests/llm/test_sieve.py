import pytest
from pyspark.sql import functions as F

from wardflow.llm import sieve


@pytest.mark.parametrize(
    ("words", "most_suspected"), [(sieve.BITMAP_WORDS, 105), (2, 9000)]
)
def test_prefilter_has_no_false_negatives_regardless_of_bitmap_saturation(
    spark, monkeypatch, words, most_suspected
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    docs_df = spark.range(10_000).selectExpr("int(nullif(id, 0)) AS doc_id")
    keys_df = spark.range(0, 10_000, 100).selectExpr("nullif(id, 0)")
    candidate_ids, unmatched_ids = (
        {row.doc_id for row in df.collect()}
        for df in sieve.prefilter_by_keys(docs_df, F.col("doc_id"), keys_df)
    )
    assert candidate_ids >= {None, *range(100, 10_000, 100)}
    assert (
        len(candidate_ids) <= most_suspected
        and len(candidate_ids) + len(unmatched_ids) == 10_000
    )
