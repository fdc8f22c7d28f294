from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import queries
from hazeline.llm.quality_classifier import fit_quality_model, score_quality
from hazeline.llm.quality_features import extract_text_features
from hazeline.llm.quality_rules import apply_quality_rules, fit_log_ratios, hash_ngrams
from tests.llm.corpora import (
    as_texts,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    stored,
)

COUNT_COLUMNS = (
    *("doc_id", "n_words", "word_chars", "n_symbols"),
    *("n_dup_lines", "n_repeat_words", "base_failed"),
)


def compute_counts_with_sql(rows):
    ids, texts = zip(*rows)
    connection = duckdb.connect()
    connection.register("documents", pa.table({"doc_id": ids, "text": texts}))
    statement = files("hazeline.llm").joinpath("base_quality_counts.sql").read_text()
    return sort_rows(connection.sql(statement).fetchall())


def make_mixed_corpus(num_good, num_bad):
    """Return synthetic rows: good documents followed by deliberately corrupted ones."""
    corruptions = (
        lambda t: t.replace(" ", " ~~ "),
        lambda t: t.upper().replace(" ", "?! "),
    )
    texts = [generate_text(i, 7 + i % 9) for i in range(num_good + num_bad)]
    return [
        (i, text if i < num_good else corruptions[i % 2](text))
        for i, text in enumerate(texts)
    ]


def make_doc_ids_df(spark, count):
    return spark.range(count).toDF("doc_id")


def test_counts_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "a b c #é\n \n \na b c #é\na b c #é\r\nx <y>")])
    result_df = apply_quality_rules(docs, np.zeros(8))
    assert collect_sorted_rows(result_df, *COUNT_COLUMNS) == [
        (1, 14, 19, 5, 1, 12, True)
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(["again"] * num_repeated + [f"w{i}" for i in range(num_unique)])

    docs = documents(
        spark,
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)]
        ),
    )
    actual = collect_sorted_rows(
        apply_quality_rules(docs, np.zeros(8)), "doc_id", "kept"
    )
    assert actual == list(enumerate([False, True, True, False]))


def test_log_ratios_use_all_rows_and_reject_only_corrupted_texts(spark, at_scale):
    rows = make_mixed_corpus(400, 100)
    docs = documents(spark, rows)
    trusted_df = make_doc_ids_df(spark, 150)
    log_ratios = fit_log_ratios(docs, trusted_df.union(trusted_df), buckets=4096)
    doc_indices, bucket_ids = hash_ngrams(as_texts([text for _, text in rows]), 4096)
    raw_counts, target_counts = (
        np.bincount(ids, minlength=4096)
        for ids in (bucket_ids, bucket_ids[doc_indices < 150])
    )
    smoothing = 2 / target_counts.sum()
    target_freq = target_counts / target_counts.sum() + smoothing
    raw_freq = raw_counts / raw_counts.sum() + smoothing
    assert log_ratios == pytest.approx(np.log(target_freq / raw_freq))
    for row in apply_quality_rules(docs, log_ratios).collect():
        assert row.log_ratio == pytest.approx(
            log_ratios[bucket_ids[doc_indices == row.doc_id]].mean()
        )
        assert (row.base_failed, row.kept) == (False, row.doc_id < 400)


@pytest.mark.parametrize(("good", "bad"), [(900, 100), (400, 600), (600, 0)])
def test_prior_and_classes_are_learned_without_negative_labels(spark, good, bad):
    docs = documents(spark, make_mixed_corpus(good, bad))
    model = fit_quality_model(docs, make_doc_ids_df(spark, 200))
    true_prior = good / (good + bad)
    assert model.prior == pytest.approx(
        true_prior - 2 * np.sqrt(true_prior * (1 - true_prior) / 200), abs=0.04
    )
    for row in score_quality(docs, model).collect():
        assert (row.score >= 0.3) == (row.doc_id < good)


def test_weights_minimize_non_negative_pu_risk(spark):
    rows = make_mixed_corpus(300, 100)
    weights = fit_quality_model(
        documents(spark, rows), make_doc_ids_df(spark, 100), prior=0.9
    ).weights
    features = np.column_stack(
        [extract_text_features(as_texts([text for _, text in rows])), np.ones(400)]
    )

    def compute_risk(weights):
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        negative_risk = max(0, negative_loss.mean() - 0.9 * negative_loss[:100].mean())
        return (
            0.9 * positive_loss[:100].mean()
            + negative_risk
            + 1e-4 / 2 * weights @ weights
        )

    perturbed_weights = [
        *np.random.default_rng(0).normal(weights, 0.05, (200, len(weights))),
        1.1 * weights,
    ]
    assert compute_risk(weights) <= 1.002 * min(
        map(compute_risk, [*perturbed_weights, 0.9 * weights])
    )


@pytest.mark.parametrize("trusted", [0, 9002])
def test_rules_and_classifier_handle_edge_case_rows(spark, trusted):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    trusted_df = make_doc_ids_df(spark, trusted)
    expected_counts = compute_counts_with_sql(enumerate(text for _, text in rows))
    result_df = apply_quality_rules(docs, fit_log_ratios(docs, trusted_df))
    assert collect_sorted_rows(result_df, *COUNT_COLUMNS) == sort_rows(
        (rows[i][0], *counts) for i, *counts in expected_counts
    )
    scored_rows = score_quality(docs, fit_quality_model(docs, trusted_df)).collect()
    assert (
        len(scored_rows) == len(rows)
        and len({row.score for row in scored_rows if not row.text}) == 1
    )
    assert all(
        0 <= row.score <= 1 if trusted else row.score == 0.5 for row in scored_rows
    )


def test_rules_query_matches_sql_and_labels(spark, corpus_folder):
    result_df = queries.quality_rule_results(spark, corpus_folder)
    expected = compute_counts_with_sql(
        stored(corpus_folder, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(result_df, *COUNT_COLUMNS) == expected
    labels = dict(stored(corpus_folder, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept for row in labeled_rows if labels[row.doc_id]]) > 0.99
    assert np.mean([row.kept for row in labeled_rows if not labels[row.doc_id]]) < 0.1


def test_classifier_query_is_accurate_on_held_out_labels(spark, corpus_folder):
    labels = dict(stored(corpus_folder, "labels", "doc_id", "quality"))
    held_out = queries.quality_scores(spark, corpus_folder).filter("held_out").collect()
    trusted_ids = {
        row.doc_id for row in queries.read_trusted_ids(spark, corpus_folder).collect()
    }
    assert not trusted_ids & {row.doc_id for row in held_out}
    is_correct = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97
