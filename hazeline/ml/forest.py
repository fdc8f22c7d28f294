"""Regression trees stored as flat arrays for vectorised batch inference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "left_no": pa.int32(),
        "right_no": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.int64(),
    }
)


class Forest:
    """A tree ensemble built from a node table.

    Node 0 is the root of each tree. A row goes left if its feature value is <= the threshold.
    """

    def __init__(self, nodes: pa.Table = NODE_SCHEMA.empty_table()):
        self.nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.is_leaf = self.nodes["leaf_value"].is_valid().to_numpy()
        self.feature = np.where(self.is_leaf, 0, self._column("feature_no")).astype(
            np.intp
        )
        self.threshold = self._column("threshold")
        self.value = self._column("leaf_value")
        self.cover = self._column("cover")
        self.roots = np.flatnonzero(self._column("node_no") == 0)
        self.children = np.column_stack(
            [self._places("left_no"), self._places("right_no")]
        )
        self.depths = [self._depth(root) for root in self.roots]

    def outputs(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the leaf value of every input row."""
        flat_inputs = np.ravel(inputs, order="F")
        children = self.children.ravel()
        row_indices = np.arange(len(inputs))
        column_offsets = self.feature * len(inputs)
        for root, depth in zip(self.roots, self.depths):
            node = np.full(len(inputs), root)
            for _ in range(depth):
                flat_indices = column_offsets.take(node)
                flat_indices += row_indices
                goes_right = flat_inputs.take(flat_indices) > self.threshold.take(node)
                node += node
                node += goes_right
                node = children.take(node)
            yield self.value.take(node)

    def _depth(self, root: int) -> int:
        """Return the number of splits on the longest path from ``root`` to a leaf."""
        depth, level = 0, np.array([root])
        while len(internal_nodes := level[~self.is_leaf[level]]):
            depth = depth + 1
            level = np.unique(self.children[internal_nodes])
        return depth

    def _column(self, name: str) -> np.ndarray:
        return self.nodes[name].fill_null(0).to_numpy()

    def _places(self, child_column: str) -> np.ndarray:
        """Return the array index of each node's child. Leaves point to themselves."""
        tree_key = self._column("tree_no").astype(np.int64) << 32
        indices = np.searchsorted(
            tree_key + self._column("node_no"), tree_key + self._column(child_column)
        )
        return np.where(self.is_leaf, np.arange(len(indices)), indices)
