import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    collect_list,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from hazeline.llm.arrays import HashIndex
from hazeline.llm.components import connected_components, compute_star_edges
from hazeline.llm.skew import TILE_KEY, skew_join, assign_tiles
from hazeline.llm.staging import materialize
from hazeline.llm.tasks import SMALL_BATCH_CONF, small_batches
from hazeline.session import create_small_df
from tests.llm.corpora import as_texts, find_connected_components, collect_sorted_rows

KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 40)


@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@given(st.lists(st.none() | st.text("ab\0 \n\té", max_size=40), min_size=1))
def test_word_codes_and_hashes_match_iff_words_are_equal(values):
    spans = as_texts(values).words()
    expected = [(value or "").encode().split() for value in values]
    all_words = [word for text in expected for word in text]
    assert spans.counts.tolist() == list(map(len, expected))
    for word_ids in (spans.codes(), spans.hashes()):
        assert (
            len(set(zip(all_words, word_ids)))
            == len(set(all_words))
            == len(set(word_ids))
        )


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_star_edges_link_each_node_to_component_minimum(edges):
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert (
        dict(zip(*compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)))
        == expected
    )


def test_connected_components_handles_long_chain_and_hub_across_partitions(
    spark, at_scale
):
    chain = random.Random(1).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, node) for node in range(2000, 2600)),
        (7001, 7000),
    ]
    rows = [
        {"a": a, "b": b} for a, b in [*edges, *edges[:9], (9000, 9000), (9001, None)]
    ]
    components_df = connected_components(create_small_df(spark, "a long, b long", rows))
    assert dict(collect_sorted_rows(components_df)) == find_connected_components(edges)


def test_small_batches_preserves_user_settings_and_restores_conf_on_exit(spark):
    session, (user_key, unset_key) = spark.newSession(), SMALL_BATCH_CONF
    session.conf.set(user_key, "7")
    with pytest.raises(InterruptedError), small_batches(session):
        assert [session.conf.get(name) for name in (user_key, unset_key)] == [
            "7",
            SMALL_BATCH_CONF[unset_key],
        ]
        raise InterruptedError
    assert [session.conf.get(name, None) for name in (user_key, unset_key)] == [
        "7",
        None,
    ]


def test_skew_join_spreads_hot_key_across_partitions(spark, at_scale):
    skewed_df = spark.range(9000).withColumn("key", greatest("id", lit(5999)))
    counts_df = materialize(skewed_df.groupBy("key").agg(count("*").alias("size")))
    joined_rows = (
        skew_join(skewed_df, counts_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row["size"] for row in joined_rows) == {6000: 6000, 1: 3000}
    assert max(Counter(row.task for row in joined_rows).values()) < 3000


def test_tiles_are_bounded_and_cover_each_candidate_pair_exactly_once(spark, at_scale):
    family_by_node = {
        node: 7 if node < 150 else 8 if node < 160 else None for node in range(200)
    }
    rows = [
        {"key": 1, "node": node, "family": family, "weight": 1}
        for node, family in family_by_node.items()
    ]
    members_df = create_small_df(
        spark, "key long, node long, family long, weight long", rows
    )
    grouped_by_tile = assign_tiles(members_df, ["key"], "node", 10).groupBy(*TILE_KEY)
    pair_counts = Counter()
    for low, high, tile in grouped_by_tile.agg(
        collect_list(struct("block", "node"))
    ).collect():
        assert len(tile) < 50
        sides = [
            [node for block, node in tile if block == side] for side in (low, high)
        ]
        pair_counts.update(
            map(
                frozenset, combinations(sides[0], 2) if low == high else product(*sides)
            )
        )
    expected_pairs = (
        pair
        for pair in combinations(family_by_node, 2)
        if {family_by_node[node] for node in pair} != {7}
    )
    assert pair_counts == Counter(map(frozenset, expected_pairs))
