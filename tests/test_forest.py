"""Test batch traversal of stored decision trees."""

import numpy as np
import pyarrow as pa

from hazeline.ml.forest import NODE_SCHEMA, Forest


def test_unbalanced_trees_are_traversed_to_full_depth():
    splits = [
        {"node_no": 0, "feature_no": 1, "threshold": 0.5, "left_no": 7, "right_no": 3},
        {"node_no": 3, "feature_no": 0, "threshold": 2.0, "left_no": 1, "right_no": 9},
    ]
    leaves = [{"node_no": node_no, "leaf_value": node_no} for node_no in (1, 7, 9)]
    nodes = [node | {"tree_no": 0} for node in splits + leaves]
    nodes.append({"tree_no": 4, "node_no": 0, "leaf_value": 5})
    forest = Forest(pa.Table.from_pylist(nodes, NODE_SCHEMA))
    inputs = np.array([[3, 0.5], [2, 1], [3, 1], [3, np.nan]])
    assert forest.depths == [2, 0]
    for batch in (inputs, np.asfortranarray(inputs)):
        np.testing.assert_array_equal(
            list(forest.outputs(batch)), [[7, 1, 9, 7], [5] * 4]
        )
