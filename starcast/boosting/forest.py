"""Array-based tree representation and tree traversal for binned rows.

Each tree is stored as a perfect binary tree: node 0 is the root, and node ``n`` has children ``2n + 1`` and ``2n + 2``.
Nodes below a leaf are padding that repeats the leaf value, so every row is traversed to the same depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from starcast.boosting.bins import MAX_BIN_EDGE

NO_SPLIT = -1
NODE_DTYPE = np.dtype(
    [
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("row_count", np.int64),
        ("residual_sum", np.float64),
        ("missing_count", np.int64),
        ("missing_sum", np.float64),
        ("gain", np.float64),
        ("leaf_value", np.float64),
    ]
)


@dataclass(frozen=True, eq=False)
class Forest:
    """Tree ensemble that predicts ``base_value`` plus one leaf value per tree. ``nodes`` is indexed by (tree, node)."""

    features: tuple[str, ...]
    base_value: float
    nodes: np.ndarray

    def __len__(self) -> int:
        return len(self.nodes)

    def first(self, num_trees: int) -> Self:
        return replace(self, nodes=self.nodes[:num_trees])

    @property
    def depth(self) -> int:
        return get_tree_depth(self.nodes)

    @property
    def leaf_values(self) -> np.ndarray:
        """Leaf values indexed by tree and position in the last level."""
        return self.nodes["leaf_value"][:, get_level_slice(self.depth)].copy()

    def used_edges(self) -> list[np.ndarray]:
        """Return the minimal bin edges needed to represent this forest's split thresholds."""
        thresholds = self.nodes["threshold"]
        split_features = self.nodes["feature"]
        return [
            np.union1d(thresholds[split_features == i], [MAX_BIN_EDGE])
            for i in range(len(self.features))
        ]


def create_empty_trees(num_trees: int, depth: int) -> np.ndarray:
    nodes = np.zeros((num_trees, 2 ** (depth + 1) - 1), NODE_DTYPE)
    nodes["feature"] = NO_SPLIT
    return nodes


def get_tree_depth(nodes: np.ndarray) -> int:
    return nodes.shape[-1].bit_length() - 1


def get_level_slice(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def clear_leaf_descendants(nodes: np.ndarray) -> None:
    """Reset the descendants of every leaf in place and propagate the leaf value to them."""
    for level in range(get_tree_depth(nodes)):
        parents = nodes[..., get_level_slice(level)].repeat(2, axis=-1)
        children = nodes[..., get_level_slice(level + 1)]
        unused = parents["feature"] == NO_SPLIT
        children[unused] = create_empty_trees(1, 0)[0, 0]
        children["leaf_value"][unused] = parents["leaf_value"][unused]


def encode_splits(
    nodes: np.ndarray, edges: Sequence[np.ndarray], num_levels: int
) -> np.ndarray:
    """Bit-pack the splits in each tree's first ``num_levels`` levels. See ``evaluate_splits`` for the format."""
    splits = nodes[:, : 2**num_levels - 1]
    encoded_splits = np.full(splits.shape, 255 << 1, np.int32)
    for feature, feature_edges in enumerate(edges):
        mask = splits["feature"] == feature
        bin_thresholds = feature_edges.searchsorted(splits["threshold"][mask]) + 1
        encoded_splits[mask] = (feature << 8 | bin_thresholds) << 1 | ~splits[
            "missing_left"
        ][mask]
    return encoded_splits


def evaluate_splits(encoded_splits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a bitset of the rows that go right for each split.

    An encoded split packs the feature index, one byte for the highest bin code that goes left, and one bit that sends
    missing values right. Splits that differ only in that bit share a comparison.
    """
    conditions, condition_indices = np.unique(encoded_splits >> 1, return_inverse=True)
    above_threshold = np.zeros((len(conditions), -(-codes.shape[1] // 8)), np.uint8)
    for i, condition in enumerate(conditions.tolist()):
        above_threshold[i] = np.packbits(codes[condition >> 8] > condition & 255)
    goes_right = above_threshold.take(condition_indices, axis=0)
    missing_right_indices = np.flatnonzero(encoded_splits & 1)
    missing_bitsets = {
        feature: np.packbits(codes[feature] == 0)
        for feature in np.unique(encoded_splits[missing_right_indices] >> 9).tolist()
    }
    for i in missing_right_indices.tolist():
        goes_right[i] |= missing_bitsets[encoded_splits[i] >> 9]
    return goes_right


def traverse_trees(
    encoded_splits: np.ndarray,
    codes: np.ndarray,
    sibling_mask: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """For each tree, yield every row's node position (left to right) in the level below ``encoded_splits``.

    The optional ``sibling_mask``, indexed by (tree, position), selects one node from each sibling pair in that level.
    The selected node is assigned the odd position.

    Node membership and split results are stored as bitsets, and identical splits are evaluated once for all trees.
    This is several times faster than traversing row by row.
    """
    row_count = codes.shape[1]
    num_levels = encoded_splits.shape[1].bit_length()
    unique_splits, split_indices = np.unique(encoded_splits, return_inverse=True)
    goes_right = evaluate_splits(unique_splits, codes)
    node_bitsets = np.full((2**num_levels, -(-row_count // 8)), 255, np.uint8)
    for tree, tree_split_indices in enumerate(split_indices):
        positions = np.full(
            row_count,
            sibling_mask is not None and not num_levels,
            np.min_scalar_type(2**num_levels - 1),
        )
        for level in range(num_levels):
            parents = node_bitsets[get_level_slice(level)]
            right = goes_right.take(tree_split_indices[get_level_slice(level)], axis=0)
            if sibling_mask is not None and level + 1 == num_levels:
                right ^= sibling_mask[tree, ::2, None] * np.uint8(255)
            right &= parents
            positions += positions
            positions += np.unpackbits(np.bitwise_or.reduce(right), count=row_count)
            if level + 1 < num_levels:
                children = node_bitsets[get_level_slice(level + 1)]
                children[1::2] = right
                np.bitwise_xor(parents, right, out=children[::2])
        yield positions
