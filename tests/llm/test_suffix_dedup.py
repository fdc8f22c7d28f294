import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries, suffix_dedup, suffix_sort
from hazeline.llm.anchors import Sampling, resolve_periodic_anchors
from hazeline.llm.suffix_dedup import remove_repeated_bytes
from hazeline.llm.suffix_sort import Suffixes, sort_suffixes
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    stored,
)


def brute_force_dedup(rows, length):
    """Yield (ID, removed byte count, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[start : start + length]) for start in range(len(t) - length + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, original_text), text, doc_hashes in zip(rows, texts, window_hashes):
        removed_mask = np.zeros(len(text), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            removed_mask[start : start + length] = True
        num_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, int(removed_mask.sum()), num_spans, (
            None if original_text is None else remaining
        )


def run_suffix_dedup(spark, rows, length, **options):
    result_rows = remove_repeated_bytes(
        documents(spark, rows), length, **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_removed, len(row.removed), row.remaining)
        for row in result_rows
    )


def assert_suffixes_sorted(text, group_offsets, **options):
    starts = np.arange(len(text))
    suffixes = Suffixes(np.frombuffer(text, np.uint8), starts, len(text) - starts)
    suffix_array, lcp = sort_suffixes(suffixes, np.array(group_offsets), **options)
    for low, high in zip(group_offsets, group_offsets[1:]):
        expected = sorted(text[start:] for start in range(low, high))
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
        ]
        assert [text[start:] for start in suffix_array[low:high]] == expected
        assert lcp[low:high].tolist() == [-1, *expected_lcp]


@settings(deadline=None)
@given(
    st.text("ab\0", min_size=1, max_size=70), st.sets(st.integers(0, 70), max_size=4)
)
def test_suffixes_are_sorted_within_their_groups(text, offsets):
    assert_suffixes_sorted(
        text.encode(),
        sorted({0, len(text), *(offset for offset in offsets if offset < len(text))}),
    )


def test_sort_is_retried_when_hash_collisions_corrupt_the_result(monkeypatch):
    attempts, mergesort = [], suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort, "_mergesort", lambda *args: attempts.append(1) or mergesort(*args)
    )
    for seed in range(10):
        assert_suffixes_sorted(random.Random(seed).randbytes(30), [0, 30], modulus=257)
    assert len(attempts) > 10


@pytest.mark.parametrize(("length", "bucket_rows"), [(9, 6), (60, 8)])
def test_duplicates_in_skewed_buckets_match_brute_force(
    spark, at_scale, length, bucket_rows
):
    rng = random.Random(length)

    def random_text(max_length):
        return "".join(rng.choices("abcd", k=rng.randint(0, max_length)))

    passage = "".join(rng.choices("abcd", k=3 * length))
    substrings = [
        passage[rng.randrange(2 * length) :][: length + delta] for delta in range(-2, 9)
    ]
    texts = [
        *(
            random_text(length)
            + rng.choice([passage, *substrings])
            + random_text(length)
            for _ in range(70)
        ),
        *(
            random_text(5) + "xyz"[:period] * length * 2 + random_text(5)
            for period in (1, 2, 3)
        ),
        *("q" * length, "r" * (length + 1), "st" * length, "é" * length),
        *("u" * 5, "u" * (length - 1)),
    ]
    rows = list(enumerate(texts))
    rows += rows[:3]
    actual = run_suffix_dedup(spark, rows, length, bucket_rows=bucket_rows)
    assert actual == sort_rows(brute_force_dedup(rows, length))


def test_periodic_text_requires_few_anchors():
    data = np.frombuffer(b"spam " * 100_000, np.uint8)
    sampling = Sampling(400)
    anchors = sampling.anchors(data, np.arange(len(data)) <= len(data) - 400)
    required_anchors, _, _ = resolve_periodic_anchors(
        anchors, data, np.zeros(len(anchors.key)), sampling
    )
    assert len(required_anchors.key) < len(anchors.key) / 100


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "ab" * 100_000),
        (2, generate_text(901, 9)[:420]),
        (3, generate_text(904, 9)),
    ]
    assert run_suffix_dedup(spark, rows, 400) == sort_rows(brute_force_dedup(rows, 400))


def test_long_texts_are_fully_scanned_in_small_batches(spark, tmp_path, monkeypatch):
    # Synthetic hex texts. The last exceeds the batch size and ends with a prefix of the first.
    rng = random.Random(0)
    texts = [rng.randbytes(size).hex() for size in [*[50_000] * 100, 1_200_000]]
    rows = list(enumerate([*texts[:-1], texts[-1] + texts[0][:500]]))
    documents(spark, rows).coalesce(1).write.parquet(
        path := str(tmp_path / "documents")
    )
    text_chunks = suffix_dedup.text_chunks
    small_batches, large_batches = (spark.sparkContext.accumulator(0) for _ in range(2))

    def spy_text_chunks(batch):
        (small_batches if batch.nbytes < 5_000_000 else large_batches).add(1)
        return text_chunks(batch)

    monkeypatch.setattr(suffix_dedup, "text_chunks", spy_text_chunks)
    result_rows = (
        remove_repeated_bytes(spark.read.parquet(path)).orderBy("doc_id").collect()
    )
    assert [row.n_removed for row in result_rows] == [500, *[0] * 99, 500]
    assert [row.remaining.decode() for row in result_rows] == [
        texts[0][500:],
        *texts[1:],
    ]
    assert large_batches.value == 0 < small_batches.value


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, [], 400) == []


def test_query_matches_brute_force(spark, corpus_folder):
    expected = (
        (
            doc_id,
            num_removed + len(remaining),
            num_removed,
            num_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, num_removed, num_spans, remaining in brute_force_dedup(
            stored(corpus_folder, "documents", "doc_id", "text"), 400
        )
    )
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, corpus_folder)
    ) == sort_rows(expected)
