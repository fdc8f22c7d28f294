import random
import re

import pytest

from hazeline.llm import queries
from hazeline.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    stored,
)


def brute_force_dedup(rows, rule=SpanRule()):
    """Return each document's remaining words after deduplicating sentence spans of every length."""
    span_ids, remaining_words = {}, {}
    for doc_id, text in sorted(rows):
        parts = re.split(
            r"""\n|(?<=[.!?])\s|(?<=[.!?]["')\]])\s""", text, flags=re.ASCII
        )
        sentences, removed_indices = [
            part.strip() for part in parts if part.strip()
        ], set()
        for start in range(len(sentences)):
            word_count, span_id = 0, None
            for stop in range(start + 1, len(sentences) + 1):
                word_count += len(sentences[stop - 1].split())
                required_words = (
                    rule.min_words
                    if stop - start >= rule.sentences
                    else rule.enough_words
                )
                # Key each span by (prefix ID, last sentence) so key size does not grow with length.
                span_key = (span_id, sentences[stop - 1])
                if word_count >= required_words and span_key in span_ids:
                    removed_indices.update(range(start, stop))
                span_id = span_ids.setdefault(span_key, len(span_ids))
        remaining_sentences = (
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        remaining_words[doc_id] = " ".join(remaining_sentences).split()
    return remaining_words


def run_sentence_dedup(spark, rows):
    return collect_sorted_rows(
        remove_repeated_sentences(documents(spark, rows)), "doc_id", "text"
    )


def generate_sentences(seed, *lengths):
    return [
        generate_text(100 * seed + i, 1, length) for i, length in enumerate(lengths)
    ]


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    passage = generate_text(1, 6)
    intra_doc_passage = generate_text(2, 4)
    long_sentence = generate_text(3, 1, 55)
    cases = {
        1: (f"A. {passage} {long_sentence}", None),
        2: (f"B.\n{passage}\nC.", "B.\nC."),
        3: (f"  D. {passage}\n\nE.\n", "  D.\n\nE.\n"),
        4: (f"{passage} F.", "F."),
        5: (f"G. {passage}\n", "G."),
        6: (passage.replace(". ", ".\n"), ""),
        7: (
            f"{intra_doc_passage} H. {intra_doc_passage} I.",
            f"{intra_doc_passage} H. I.",
        ),
        8: (f"J. {long_sentence} K.", "J. K."),
        9: (f"Yes. No. Why? {generate_text(4, 3)}", None),
        10: (f"Yes. No. Why? {generate_text(5, 3)}", None),
    }
    actual = run_sentence_dedup(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
    )
    assert dict(actual) == {
        i: text if expected is None else expected
        for i, (text, expected) in cases.items()
    }


def test_duplicate_passage_is_removed_as_a_single_span(spark):
    sentence_lengths = [
        (45, 17, 12),
        (45, 3),
        (3, 45, 3),
        (25, 2, 2, 2, 2, 2),
        (45, 1, 1, 1),
        (35, 35),
    ]
    rows, expected = [], []
    for seed, lengths in enumerate(sentence_lengths):
        passage = " ".join(generate_sentences(seed, *lengths))
        num_bytes = len(passage.encode())
        base_id = len(rows)
        rows += [
            (base_id, passage),
            (base_id + 1, passage),
            (base_id + 2, f"A. {passage} B."),
        ]
        expected += [(base_id, passage, []), (base_id + 1, "", [(0, num_bytes)])]
        expected += [(base_id + 2, "A. B.", [(3, 3 + num_bytes)])]
    result_df = remove_repeated_sentences(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed") == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(1, 8, 8), SpanRule(5, 10, 50)], ids=repr
)
def test_variable_length_sentences_match_brute_force(spark, at_scale, rule):
    rng = random.Random(0)
    pool = generate_sentences(
        0, *rng.choices([1, 2, 5, 9, 10, 12, 17, 19, 29, 30, 45], k=400)
    )
    rows = []
    for doc_id in range(150):
        starts = rng.choices(rng.sample(range(len(pool)), 3), k=rng.randint(1, 4))
        passages = (
            " ".join(pool[start : start + rng.randint(1, 8)]) for start in starts
        )
        rows.append((doc_id, "\n".join(passages)))
    actual = remove_repeated_sentences(documents(spark, rows), rule).collect()
    assert {row.doc_id: row.text.split() for row in actual} == brute_force_dedup(
        rows, rule
    )


def test_frequent_passage_is_kept_only_in_first_document(spark, at_scale):
    rows = [
        (
            i,
            f"{generate_text(i, 3)} {generate_text(-1000, 6) if i % 5 else ''} End {i}.",
        )
        for i in range(400)
    ]
    actual = {doc_id: text.split() for doc_id, text in run_sentence_dedup(spark, rows)}
    assert actual == brute_force_dedup(rows)
    assert [
        doc_id
        for doc_id, remaining_words in actual.items()
        if len(remaining_words) > 32
    ] == [1]


def test_edge_case_rows_are_unchanged_and_null_ids_rank_last(spark):
    rows = [*make_edge_case_documents(), (5, generate_text(7, 5))]
    assert run_sentence_dedup(spark, [*rows, (None, generate_text(7, 5))]) == sort_rows(
        [*rows, (None, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_sentence_dedup(spark, []) == []


def test_query_matches_brute_force(spark, corpus_folder):
    rows = stored(corpus_folder, "documents", "doc_id", "text")
    actual = queries.repeated_sentences(spark, corpus_folder).collect()
    original_texts = dict(rows)
    assert {row.doc_id: row.text.split() for row in actual} == brute_force_dedup(rows)
    assert all(
        (row.text == original_texts[row.doc_id]) == (row.n_removed == 0)
        for row in actual
    )
