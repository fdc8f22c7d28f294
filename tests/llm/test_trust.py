import pytest
from pyspark.sql.functions import col

from hazeline.llm import trust
from hazeline.llm.trust import prefilter_by_id, label_trusted_texts
from hazeline.session import create_small_df
from tests.llm.corpora import documents, sort_rows, collect_sorted_rows


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).toDF("doc_id")
    is_trusted = col("doc_id") % 20 == 0
    candidates_df, unmatched_df = prefilter_by_id(df, df.filter(is_trusted), 5000)
    assert candidates_df.filter(is_trusted).count() == 5000
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 6000


@pytest.mark.parametrize("words", [trust.FILTER_WORDS, 1], ids=["roomy", "overfull"])
def test_trust_labels_are_exact_regardless_of_filter_saturation(
    spark, at_scale, monkeypatch, words
):
    monkeypatch.setattr(trust, "FILTER_WORDS", words)
    rows = [(doc_id, f"text {doc_id}") for doc_id in [*range(600), 3, 4, None]]
    trusted_ids = [*range(0, 900, 3), 3]
    trusted_df = create_small_df(
        spark, "doc_id int", [{"doc_id": doc_id} for doc_id in [*trusted_ids, None]]
    )
    actual = collect_sorted_rows(
        label_trusted_texts(documents(spark, rows), trusted_df)
    )
    assert actual == sort_rows((text, doc_id in trusted_ids) for doc_id, text in rows)
