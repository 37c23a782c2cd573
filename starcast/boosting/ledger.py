"""Convert a forest to and from a node table, which is both the model's storage format and its audit trail."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starcast.boosting.forest import (
    NO_SPLIT,
    NODE_DTYPE,
    Forest,
    clear_leaf_descendants,
    create_empty_trees,
)

NODE_TABLE_SCHEMA = (
    "tree_number int, node_id int, feature string, threshold double, missing_left boolean, left_id int, right_id int, "
    "row_count bigint, residual_sum double, missing_count bigint, missing_sum double, gain double, "
    "leaf_value double, base_value double"
)


def to_node_table(forest: Forest, tree_offset: int = 0) -> pa.Table:
    """Return one row per node, skipping the first ``tree_offset`` trees.

    Tree numbers are 1-based, and fields that do not apply to a node are null.
    ``row_count`` and ``residual_sum`` cover the sampled rows that reach the node, using the residuals before this tree.
    ``missing_count`` and ``missing_sum`` cover the subset of those rows where the split feature is missing.
    """
    tree_indices, node_ids = (
        indices.astype(np.int32)
        for indices in np.nonzero(forest.nodes["row_count"][tree_offset:])
    )
    nodes = forest.nodes[tree_offset + tree_indices, node_ids]
    is_leaf = nodes["feature"] == NO_SPLIT

    def mask_leaves(values: np.ndarray) -> pa.Array:
        return pa.array(values.copy(), mask=is_leaf)

    return pa.table(
        {
            "tree_number": tree_offset + tree_indices + 1,
            "node_id": node_ids,
            "feature": pa.array(forest.features).take(mask_leaves(nodes["feature"])),
            "threshold": mask_leaves(nodes["threshold"]),
            "missing_left": mask_leaves(nodes["missing_left"]),
            "left_id": mask_leaves(2 * node_ids + 1),
            "right_id": mask_leaves(2 * node_ids + 2),
            "row_count": nodes["row_count"].copy(),
            "residual_sum": nodes["residual_sum"].copy(),
            "missing_count": mask_leaves(nodes["missing_count"]),
            "missing_sum": mask_leaves(nodes["missing_sum"]),
            "gain": mask_leaves(nodes["gain"]),
            "leaf_value": pa.array(nodes["leaf_value"].copy(), mask=~is_leaf),
            "base_value": np.full(len(nodes), forest.base_value),
        }
    )


def from_node_table(
    node_table: pa.Table, features: Sequence[str], depth: int
) -> Forest:
    """Reconstruct a forest from its node table. Rows may be in any order."""
    tree_indices = node_table["tree_number"].to_numpy() - 1
    node_ids = node_table["node_id"].to_numpy()
    nodes = create_empty_trees(tree_indices.max() + 1, depth)
    feature_to_idx = {name: i for i, name in enumerate(features)}
    nodes["feature"][tree_indices, node_ids] = [
        feature_to_idx.get(name, NO_SPLIT) for name in node_table["feature"].to_pylist()
    ]
    for name in NODE_DTYPE.names[1:]:
        nodes[name][tree_indices, node_ids] = (
            node_table[name].fill_null(NODE_DTYPE[name].type(0).item()).to_numpy()
        )
    clear_leaf_descendants(nodes)
    return Forest(tuple(features), node_table["base_value"][0].as_py(), nodes)
