"""Distributed connected components using iterative linking and shortcutting.

Each iteration points every node at the minimum neighbour of its minimum neighbour and rewires the
remaining edges in the same way (Liu and Tarjan, "Simple concurrent labeling algorithms for
connected components", 2019). Each task also contracts its own edges locally, which eliminates most
iterations. The edge count never increases.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from hazeline.llm.skew import skew_join
from hazeline.llm.staging import materialize, materialized
from hazeline.llm.tasks import Batches, map_batches

EDGE_SCHEMA = "high long, low long"
EDGE_BATCH_SIZE = 500_000


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each node directly to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(batches: Batches) -> Iterator[Sequence]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["high"], batch["low"]]))
        num_edges += batch.num_rows
        if num_edges >= EDGE_BATCH_SIZE:
            yield compute_star_edges(*np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield compute_star_edges(*np.hstack(buffer))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute neighbourhood statistics for each node.

    ``least`` is the minimum id among the node and its neighbours, ``size`` is its degree, and
    ``smaller`` is its number of edges to smaller ids.
    """
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        count("*").alias("size"),
        count_if(col("low") < col("node")).alias("smaller"),
    )


def _shortcut_edges(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    for side in ("high", "low"):
        parents = node_stats.select(
            col("node").alias(side), col("least").alias(f"{side}_least"), "size"
        )
        edges = skew_join(edges, parents, [side]).drop("size")
    is_parent_edge = col("low") == col("high_least")
    new_src = when(is_parent_edge, col("high")).otherwise(col("high_least"))
    return edges.select(new_src, "low_least")


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the minimum reachable node id.

    ``edges`` must have two columns of node ids. Edge direction, duplicate edges, self-loops and
    edges with a null endpoint are ignored.
    """
    while True:
        valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
        directed = valid_edges.select(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
        edges = materialize(
            map_batches(
                directed.hint("rebalance", "high"), _contract_edges, EDGE_SCHEMA
            )
        )
        node_stats = materialize(_aggregate_neighbours(edges))
        if node_stats.filter((col("smaller") > 0) & (col("size") > 1)).isEmpty():
            return node_stats.select("node", col("least").alias("component"))
        edges = _shortcut_edges(edges, node_stats)


def with_connected_components(
    df: DataFrame, id_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the minimum id reachable via ``edges``, and flag it as ``kept``."""
    components = connected_components(edges).withColumnRenamed("node", id_col)
    component_id = coalesce("component", id_col)
    return df.join(components, id_col, "left").select(
        *df.columns,
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(id_col)).alias("kept"),
    )
