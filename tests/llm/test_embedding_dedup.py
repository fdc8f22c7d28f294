import math

import numpy as np
import pytest

from hazeline.llm import embedding_dedup, queries
from hazeline.llm.embedding_dedup import Hyperplanes, near_duplicate_vectors
from hazeline.session import create_small_df
from tests.llm.corpora import (
    sort_rows,
    find_connected_components,
    collect_sorted_rows,
    stored,
    with_colliding_columns,
)


def make_embeddings_df(spark, rows, element_type="double"):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_colliding_columns(
        create_small_df(spark, f"vec_id long, embedding array<{element_type}>", records)
    )


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows], np.float64)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    component_ids = find_connected_components(
        (ids[left], ids[right]) for left, right in np.argwhere(adjacency)
    )
    link_counts = (adjacency.sum(axis=1) - 1).tolist()
    return sort_rows(
        (i, count, component_ids[i], component_ids[i] == i)
        for i, count in zip(ids, link_counts)
    )


def make_vectors_with_cosine(rng, unit_vectors, cosine):
    """Return unit vectors with exactly the given cosine similarity to ``unit_vectors``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=-1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(rng, count):
    samples = rng.normal(size=(count, 32))
    return samples / np.linalg.norm(samples, axis=1, keepdims=True)


def within_sketch_radius(planes, left, right):
    differing_bits = np.unpackbits(
        planes.sketches(left) ^ planes.sketches(right), axis=1
    )
    return differing_bits.sum(axis=1) <= planes.sketch_radius


def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(0)
    base_vectors = random_unit_vectors(rng, 100)
    chain = [base_vectors[0]]
    for _ in range(15):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.92))
    cluster = [
        make_vectors_with_cosine(rng, base_vectors[1], cosine)
        for cosine in np.linspace(0.89, 0.9999, 150)
    ]
    vectors = [
        *base_vectors,
        *chain,
        *cluster,
        *[cluster[3]] * 40,
        *make_vectors_with_cosine(rng, base_vectors[2:30], 0.899),
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), map(list, vectors)))
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), recall=0.999999, block_rows=32
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("count", [100, 10**6, 10**9])
def test_recall_at_threshold_is_independent_of_table_size(count):
    rng = np.random.default_rng(1)
    planes = Hyperplanes.sized_for(count, 0.9, 0.999, 42)
    unit_vectors = random_unit_vectors(rng, 3000)
    neighbors = make_vectors_with_cosine(rng, unit_vectors, 0.9)
    same_bucket = planes.buckets(unit_vectors) == planes.buckets(neighbors)
    assert (
        same_bucket.any(axis=1) & within_sketch_radius(planes, unit_vectors, neighbors)
    ).mean() > 0.99


def test_sketches_prune_pairs_far_below_threshold():
    rng = np.random.default_rng(2)
    planes = Hyperplanes.sized_for(10**6, 0.9, 0.999, 42)
    unit_vectors = random_unit_vectors(rng, 3000)
    assert (
        within_sketch_radius(
            planes, unit_vectors, make_vectors_with_cosine(rng, unit_vectors, 0.3)
        ).mean()
        < 0.001
    )


def test_default_recall_finds_isolated_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    unit_vectors = random_unit_vectors(rng, 1000)
    rows = list(
        enumerate(
            map(
                list,
                [*unit_vectors, *make_vectors_with_cosine(rng, unit_vectors, 0.901)],
            )
        )
    )
    actual = dict(
        collect_sorted_rows(
            near_duplicate_vectors(make_embeddings_df(spark, rows)), "vec_id", "n_links"
        )
    )
    expected = {vec_id: n_links for vec_id, n_links, _, _ in brute_force_dedup(rows)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) > 0.995 * sum(expected.values())


def test_pair_sharing_multiple_buckets_is_compared_once(spark, monkeypatch):
    find_candidates = embedding_dedup._suspects
    comparison_counts = []

    def spy_find_candidates(*args):
        candidates_df = find_candidates(*args)
        comparison_counts.extend(len(row.meetings) for row in candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_suspects", spy_find_candidates)
    monkeypatch.setattr(embedding_dedup, "TABLES_AT_ONCE", 5)
    rng = np.random.default_rng(4)
    unit_vectors = np.eye(32)
    rows = list(
        enumerate(
            map(
                list,
                [*unit_vectors, *make_vectors_with_cosine(rng, unit_vectors, 0.97)],
            )
        )
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == brute_force_dedup(rows)
    assert comparison_counts == [1] * len(rows)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1.0, 1.0]),
            (11, [1e300, 1e300]),
            (12, [1e-300, 1e-300]),
            (None, [1.0, 1.0]),
        ],
        *[(20, [1.0, 1.0, 0.0]), (30, [1.0, -1.0]), (30, [1.0, -1.0])],
    ]
    assert collect_sorted_rows(
        near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == sort_rows(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 20, None]
            ),
            *[(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)],
            *[(30, 1, 30, True)] * 2,
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [], "float")).count() == 0


def test_query_matches_brute_force(spark, corpus_folder):
    expected = brute_force_dedup(
        stored(corpus_folder, "embeddings", "vec_id", "embedding")
    )
    assert (
        collect_sorted_rows(queries.embedding_duplicates(spark, corpus_folder))
        == expected
    )
