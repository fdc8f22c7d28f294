import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from hazeline.llm import minhash_dedup, queries
from hazeline.llm.hamming import HammingIndex, find_candidate_pairs, shared_keys
from hazeline.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_minhashes,
    near_duplicate_documents,
)
from hazeline.session import create_small_df
from tests.llm.corpora import (
    as_texts,
    documents,
    sort_rows,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    stored,
    words,
)


def brute_force_dedup(rows, shingle_size=3, threshold_percent=85):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    component_ids = find_connected_components(
        (rows[a][0], rows[b][0])
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    )
    return sort_rows(
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    )


def apply_random_edits(rng, base_words, num_edits):
    edited = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited[position] = f"x{rng.random()}"
    return edited


@pytest.mark.parametrize(
    "index", [HammingIndex(4), HammingIndex(3, 5, 2), HammingIndex(6, 3, 0)]
)
def test_signatures_at_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 256, (3000, index.symbols), np.uint8)
    flip_mask = rng.random(signatures.shape).argsort(axis=1) < index.radius
    assert (
        (index.keys(signatures) == index.keys(signatures ^ flip_mask)).any(axis=1).all()
    )


def test_hamming_join_returns_each_pair_within_radius_once(spark, at_scale):
    index = HammingIndex(2, 5)
    signatures = np.random.default_rng(1).integers(0, 2, (150, index.symbols), np.uint8)
    rows = [
        {"doc_id": i, "signature": row.tobytes()} for i, row in enumerate(signatures)
    ]
    signatures_df = create_small_df(spark, "doc_id long, signature binary", rows)
    members_df = (
        shared_keys(signatures_df, index).drop("size").join(signatures_df, "doc_id")
    )
    members_df = members_df.withColumns(
        {"weight": lit(1), "family": lit(None).cast("long")}
    )
    pairs = (
        find_candidate_pairs(members_df, index, 8)
        .select("doc_id", explode("partners"))
        .collect()
    )
    within_radius = (signatures[:, None] != signatures).sum(axis=2) <= index.radius
    assert sorted(map(sorted, pairs)) == np.argwhere(np.triu(within_radius, 1)).tolist()


def test_signature_mismatch_rate_matches_jaccard_distance():
    config = SimilarityConfig(1, 0.85)
    index = config.index(1e-4)
    texts = [
        " ".join(f"{i}w{j}" for j in range(n)) for i in range(2000) for n in (100, 85)
    ]
    signatures = compute_minhashes(*config.sets(as_texts(texts)), index.symbols)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() / index.symbols == pytest.approx(0.15, abs=0.005)
    assert distances.var() / index.symbols == pytest.approx(0.15 * 0.85, rel=0.15)
    assert (distances > index.radius).sum() <= 1


def test_clusters_and_chains_near_threshold_match_brute_force(spark, at_scale):
    rng, chain = random.Random(0), [words(1, 150)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    cluster = [
        apply_random_edits(rng, words(2, 120), rng.randint(1, 6)) for _ in range(150)
    ]
    base_words = [f"w{i}" for i in range(102)]
    boundary_cases = [
        base_words,
        base_words[:87],
        base_words[-86:],
        [word.upper() for word in base_words],
    ]
    texts = [
        *chain,
        *cluster,
        *boundary_cases,
        *[words(3, 60)] * 120,
        *(words(i, 40) for i in range(5, 40)),
    ]
    rows = list(zip(rng.sample(range(9999), len(texts)), map(" ".join, texts)))
    result_df = near_duplicate_documents(
        documents(spark, rows), SimilarityConfig(3, 0.85), block_weight=40
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows)


def test_near_duplicate_verification_avoids_all_pairs_comparison(spark, monkeypatch):
    verify, pair_counts = minhash_dedup._confirmed, []

    def spy_verify(texts_df, candidates_df, config):
        pair_counts.append(candidates_df.select(explode("partners")).count())
        return verify(texts_df, candidates_df, config)

    monkeypatch.setattr(minhash_dedup, "_confirmed", spy_verify)
    rng = random.Random(1)
    rows = [
        (i, " ".join(apply_random_edits(rng, words(1, 200), 1))) for i in range(1000)
    ]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
        )
        == rows[:1]
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_edge_case_rows_match_brute_force(spark):
    extra_rows = [
        (1, "ONE"),
        (2, "É b"),
        (3, "é b"),
        (4, "é\tB\n"),
        (5, ""),
        (6, generate_text(901, 9)),
    ]
    rows = [
        *make_edge_case_documents(),
        *extra_rows,
        (7, generate_text(903, 9)),
        (8, generate_text(904, 9) + " more"),
    ]
    result_df = near_duplicate_documents(
        documents(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows)


def test_query_matches_brute_force(spark, corpus_folder):
    expected = brute_force_dedup(stored(corpus_folder, "documents", "doc_id", "text"))
    assert (
        collect_sorted_rows(queries.minhash_duplicates(spark, corpus_folder))
        == expected
    )


def test_duplicate_rows_are_verified_once(spark, monkeypatch):
    verify, text_counts = minhash_dedup._confirmed, []

    def spy_verify(texts_df, *args):
        text_counts.append(texts_df.count())
        return verify(texts_df, *args)

    monkeypatch.setattr(minhash_dedup, "_confirmed", spy_verify)
    text = " ".join(words(1, 200))
    result_df = near_duplicate_documents(
        documents(spark, [(1, text), (2, f"{text} more")] * 500)
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "component_id")
        == [(1, 1)] * 500 + [(2, 1)] * 500
    )
    assert text_counts == [2]
