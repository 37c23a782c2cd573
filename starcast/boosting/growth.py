"""Grow a batch of trees: histogram aggregation, split finding, leaf value computation and pruning."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from starcast.boosting.forest import (
    NO_SPLIT,
    clear_leaf_descendants,
    traverse_trees,
    get_level_slice,
    encode_splits,
    create_empty_trees,
)
from starcast.boosting.rows import RowAggregator
from starcast.boosting.settings import TreeSettings

# Gains below this threshold are floating-point noise.
_LEAST_GAIN = 1e-6
# Limit a feature bundle's bin combinations, per node and across all nodes, so its joint histogram fits in CPU cache.
_BUNDLE_CODES, _TABLE_CELLS = 4096, 32_768


def draw(
    settings: TreeSettings, tree: int, num_features: int
) -> tuple[np.uint64, np.ndarray]:
    """Return a tree's odd row-sampling multiplier and sampled features, both determined by the seed and tree index."""
    rng = np.random.default_rng([settings.seed, tree])
    sample_size = max(1, int(round(settings.feature_share * num_features, 9)))
    return rng.integers(2**64, dtype=np.uint64) | 1, np.sort(
        rng.permutation(num_features)[:sample_size]
    )


def is_drawn(keys: np.ndarray, multiplier: np.uint64, row_share: float) -> np.ndarray:
    return keys * multiplier <= np.uint64(max(int(row_share * 2**64) - 1, 0))


class TreeBatch:
    """A batch of trees grown together.

    Call ``split`` with the ``histograms`` totals once per level, then ``settle`` with the ``overlaps`` totals.
    """

    def __init__(
        self, settings: TreeSettings, edges: Sequence[np.ndarray], trees: range
    ):
        self.settings, self.edges = settings, edges
        self.nodes = create_empty_trees(len(trees), settings.depth)
        self.level = 0
        samples = [draw(settings, tree, len(edges)) for tree in trees]
        self._multipliers, self._features = map(np.array, zip(*samples, strict=True))
        self._least_gain = max(settings.min_gain, _LEAST_GAIN)
        # Histogram subtraction: aggregate only the smaller sibling and derive the other from the parent.
        self._counted = np.ones((len(trees), 1), bool)
        self._parent_sums: np.ndarray | None = None

    def histograms(self) -> RowAggregator:
        """Return an aggregator of this level's row counts and residual sums by tree, sampled feature, node and bin.

        Each task builds one joint histogram per feature bundle and marginalizes it at the end. Below the root, only the
        smaller sibling of each pair is aggregated. These hold few rows, so rows are filtered before any other work.
        """
        level = self.level
        encoded_splits = encode_splits(self.nodes, self.edges, self.level)
        sibling_mask = self._counted
        multipliers = self._multipliers
        sampled_features = self._features
        row_share = self.settings.row_share
        num_trees, _, num_nodes, num_codes, _ = shape = self._histogram_shape()
        cardinalities = [len(feature_edges) + 1 for feature_edges in self.edges]
        # The roots share one histogram of all rows, and each subtracts its few out-of-bag rows from it.
        use_complement = not level and row_share > 0.5
        feature_sets = [
            *sampled_features.tolist(),
            *[range(len(cardinalities))] * use_complement,
        ]
        bundles = [
            _bundle_features(
                features, cardinalities, min(_BUNDLE_CODES, _TABLE_CELLS // num_nodes)
            )
            for features in feature_sets
        ]
        histogram_sizes = [
            num_nodes * math.prod(cardinalities[feature] for feature in bundle)
            for tree_bundles in bundles
            for bundle in tree_bundles
        ]
        index_dtype = _select_index_dtype(max(histogram_sizes))

        def iter_histograms(totals: np.ndarray) -> Iterator[np.ndarray]:
            # Store the count and sum as the real and imaginary parts of a complex number, so one addition updates both.
            return iter(np.split(totals.view(complex), np.cumsum(histogram_sizes)[:-1]))

        def accumulate(
            totals: np.ndarray,
            keys: np.ndarray,
            codes: np.ndarray,
            residuals: np.ndarray,
        ) -> None:
            joint_histograms = iter_histograms(totals)
            row_major_codes = _to_padded_row_major(codes)

            def update_histograms(
                tree_bundles: list[list[int]],
                positions: np.ndarray,
                row_indices: np.ndarray,
            ) -> None:
                selected_codes = row_major_codes.take(row_indices, axis=0).T
                increments = np.ones(len(row_indices), complex)
                increments.imag = residuals.take(row_indices)
                node_indices = (
                    positions.take(row_indices).astype(index_dtype) >> 1
                    if num_nodes > 1
                    else None
                )
                for first_feature, *other_features in tree_bundles:
                    cell_indices = selected_codes[first_feature].astype(index_dtype)
                    if node_indices is not None:
                        cell_indices += node_indices * cardinalities[first_feature]
                    for feature in other_features:
                        cell_indices *= cardinalities[feature]
                        cell_indices += selected_codes[feature].astype(index_dtype)
                    np.add.at(
                        next(joint_histograms), cell_indices.astype(np.intp), increments
                    )

            for tree, positions in enumerate(
                traverse_trees(encoded_splits, codes, sibling_mask)
            ):
                if level:
                    row_indices = np.flatnonzero(positions & 1 == 1)
                    is_sampled = is_drawn(
                        keys.take(row_indices), multipliers[tree], row_share
                    )
                    row_indices = row_indices.take(np.flatnonzero(is_sampled))
                else:
                    row_indices = np.flatnonzero(
                        is_drawn(keys, multipliers[tree], row_share) != use_complement
                    )
                update_histograms(bundles[tree], positions, row_indices)
            if use_complement:
                update_histograms(bundles[-1], positions, np.arange(len(keys)))

        def marginalize(totals: np.ndarray) -> np.ndarray:
            sums = np.zeros(
                (len(bundles), len(cardinalities), num_nodes, num_codes), complex
            )
            joint_histograms = iter_histograms(totals)
            for feature_sums, tree_bundles in zip(sums, bundles, strict=True):
                for bundle in tree_bundles:
                    remaining = next(joint_histograms)
                    for feature in bundle:
                        histogram = remaining.reshape(
                            num_nodes, cardinalities[feature], -1
                        )
                        (
                            feature_sums[feature, :, : cardinalities[feature]],
                            remaining,
                        ) = histogram.sum(axis=2), histogram.sum(axis=1)
            tree_sums = sums[-1] - sums[:-1] if use_complement else sums
            return (
                tree_sums[np.arange(num_trees)[:, None], sampled_features]
                .ravel()
                .view(float)
            )

        return RowAggregator(
            math.prod(shape), accumulate, 2 * sum(histogram_sizes), marginalize
        )

    def split(self, totals: np.ndarray) -> None:
        """Choose the best feature, threshold and missing value direction for each node at this level with enough gain."""
        sums = totals.reshape(self._histogram_shape()).transpose(4, 0, 2, 1, 3)
        if self.level:
            sibling_sums = self._parent_sums - sums
            sums = np.where(
                self._counted[:, :, None, None],
                sums.repeat(2, axis=2),
                sibling_sums.repeat(2, axis=2),
            )
        tree_indices, positions = np.nonzero(sums[0, :, :, 0].sum(axis=-1) > 1)
        missing_sums = sums[:, tree_indices, positions, :, :1]
        cumulative_sums = sums[:, tree_indices, positions, :, 1:].cumsum(axis=-1)
        node_sums = (missing_sums + cumulative_sums[..., -1:])[:, :, :1, :, None]
        left_sums = np.stack([cumulative_sums, cumulative_sums + missing_sums], axis=3)
        gains = self.settings.gain(node_sums, left_sums).reshape(
            len(tree_indices), np.prod(left_sums.shape[2:])
        )

        splittable = np.flatnonzero(gains.max(axis=1) > self._least_gain)
        best_feature, missing_left, best_bin = np.unravel_index(
            gains[splittable].argmax(axis=1), left_sums.shape[2:]
        )
        left_is_smaller = (
            2 * left_sums[0, splittable, best_feature, missing_left, best_bin]
            < node_sums[0, splittable].ravel()
        )
        nodes = self.nodes[:, get_level_slice(self.level)]
        split_idx = (tree_indices[splittable], positions[splittable])
        nodes["feature"][split_idx] = features = self._features[
            tree_indices[splittable], best_feature
        ]
        nodes["threshold"][split_idx] = [
            self.edges[feature][bin_idx]
            for feature, bin_idx in zip(features, best_bin, strict=True)
        ]
        # If none of the node's sampled rows is missing the feature, missing values default to the larger child.
        nodes["missing_left"][split_idx] = np.where(
            missing_sums[0, splittable, best_feature, 0] > 0,
            missing_left,
            ~left_is_smaller,
        )

        aggregate_left = np.zeros(nodes.shape, bool)
        aggregate_left[split_idx] = left_is_smaller
        self._counted = np.stack([aggregate_left, ~aggregate_left], axis=2).reshape(
            len(nodes), -1
        )
        self._parent_sums = sums
        self.level += 1

    def overlaps(self) -> RowAggregator:
        """Return an aggregator of each node's sampled row count, residual sum and overlap with earlier trees' leaves.

        Last-level nodes include all their sampled rows. Internal nodes include only those missing the split feature.
        """
        depth = self.level
        end_offsets = self._overlap_bounds()
        row_share = self.settings.row_share
        encoded_splits = encode_splits(self.nodes, self.edges, depth)
        split_features = self.nodes["feature"]
        multipliers = self._multipliers
        first_leaf = 2**depth - 1
        num_nodes = self.nodes.shape[1]
        ancestors = (
            np.arange(2**depth, 2 << depth) >> np.arange(1, depth + 1)[:, None]
        ) - 1
        index_dtype = _select_index_dtype((num_nodes + 1) << depth)

        def accumulate(
            totals: np.ndarray,
            keys: np.ndarray,
            codes: np.ndarray,
            residuals: np.ndarray,
        ) -> None:
            leaves = np.array(list(traverse_trees(encoded_splits, codes)), index_dtype)
            incomplete_rows = np.flatnonzero((codes == 0).any(axis=0))
            # Rows with the same missing value pattern and leaf are missing the split feature at the same nodes.
            missing_patterns, pattern_ids = _deduplicate_columns(
                codes.take(incomplete_rows, axis=1) == 0
            )
            missing_patterns = np.vstack(
                [missing_patterns, np.zeros(missing_patterns.shape[1], bool)]
            )
            incomplete_row_leaves = leaves.take(incomplete_rows, axis=1)
            for tree, tree_totals in enumerate(np.split(totals, end_offsets[:-1])):
                is_sampled, (sums, overlap_counts) = is_drawn(
                    keys, multipliers[tree], row_share
                ), _get_overlap_views(tree_totals, depth)
                sampled_indices = np.flatnonzero(is_sampled.take(incomplete_rows))
                sampled_leaves = (
                    incomplete_row_leaves[tree].take(sampled_indices).astype(np.intp)
                )
                missing_on_path = missing_patterns.take(
                    split_features[tree, ancestors], axis=0
                ).reshape(depth, -1)
                matches = np.flatnonzero(
                    missing_on_path.take(
                        sampled_leaves * missing_patterns.shape[1]
                        + pattern_ids.take(sampled_indices),
                        axis=1,
                    )
                )
                level = matches // max(len(sampled_indices), 1)
                matches -= level * len(sampled_indices)
                missing_indices = sampled_indices.take(matches)
                missing_node_ids = ancestors.take(
                    (level << depth) + sampled_leaves.take(matches)
                )
                # Map out-of-bag rows to an index past the last node, which is cheaper than filtering them out.
                leaf_node_ids = np.maximum(
                    leaves[tree] + first_leaf,
                    (~is_sampled).astype(index_dtype) * num_nodes,
                )
                cell_indices = np.append(
                    leaf_node_ids, missing_node_ids.astype(index_dtype)
                )
                bincount_indices = cell_indices.astype(np.intp)
                node_offsets = cell_indices << depth
                sums[::2] += np.bincount(bincount_indices, minlength=num_nodes)[
                    :num_nodes
                ]
                sums[1::2] += np.bincount(
                    bincount_indices[: len(keys)], residuals, num_nodes
                )[:num_nodes]
                sums[1::2] += np.bincount(
                    missing_node_ids,
                    residuals.take(incomplete_rows.take(missing_indices)),
                    num_nodes,
                )
                for earlier_tree, pair_counts in enumerate(
                    overlap_counts.reshape(tree, num_nodes << depth)
                ):
                    cell_indices[: len(keys)] = leaves[earlier_tree]
                    incomplete_row_leaves[earlier_tree].take(
                        missing_indices, out=cell_indices[len(keys) :], mode="clip"
                    )
                    cell_indices += node_offsets
                    bincount_indices[:] = cell_indices
                    pair_counts += np.bincount(
                        bincount_indices, minlength=len(pair_counts)
                    )[: len(pair_counts)]

        return RowAggregator(end_offsets[-1], accumulate)

    def settle(self, totals: np.ndarray) -> np.ndarray:
        """Finalize the trees: correct each tree's sums for the preceding trees and prune splits that no longer qualify."""
        leaf_values = self.nodes["leaf_value"][:, get_level_slice(self.level)]
        for tree, tree_totals in enumerate(
            np.split(totals, self._overlap_bounds()[:-1])
        ):
            sums, overlap_counts = _get_overlap_views(tree_totals, self.level)
            overlaps_by_node = overlap_counts.transpose(1, 0, 2).reshape(
                self.nodes.shape[1], -1
            )
            prediction_sums = np.einsum(
                "nl,l->n", overlaps_by_node, leaf_values[:tree].ravel()
            )
            self._settle_tree(
                self.nodes[tree], np.array([sums[::2], sums[1::2] - prediction_sums])
            )
        return self.nodes

    def _settle_tree(self, nodes: np.ndarray, sums: np.ndarray) -> None:
        splits = nodes[: len(nodes) // 2]
        splits["missing_count"], splits["missing_sum"] = missing_sums = sums[
            :, : len(splits)
        ].copy()
        for level in reversed(range(self.level)):
            sums[:, get_level_slice(level)] = (
                sums[:, get_level_slice(level + 1)].reshape(2, -1, 2).sum(axis=2)
            )
        nodes["row_count"], nodes["residual_sum"] = sums
        nodes["leaf_value"] = self.settings.leaf_value(*sums)

        node_sums = sums[:, : len(splits)]
        left_sums = sums[:, 1::2]
        splits["gain"] = self.settings.gain(node_sums, left_sums)
        flipped_missing_gain = self.settings.gain(
            node_sums,
            left_sums + np.where(splits["missing_left"], -missing_sums, missing_sums),
        )
        splits["feature"][
            (splits["gain"] <= self._least_gain)
            | (splits["gain"] < flipped_missing_gain)
        ] = NO_SPLIT
        clear_leaf_descendants(nodes)

    def _histogram_shape(self) -> tuple[int, ...]:
        num_trees, num_features = self._features.shape
        return (
            num_trees,
            num_features,
            max(2**self.level // 2, 1),
            self.settings.bins + 1,
            2,
        )

    def _overlap_bounds(self) -> np.ndarray:
        num_trees, num_nodes = self.nodes.shape
        return np.cumsum(num_nodes * (2 + (np.arange(num_trees) << self.level)))


def _bundle_features(
    features: Sequence[int], cardinalities: Sequence[int], max_combinations: int
) -> list[list[int]]:
    """Greedily group features into bundles with at most ``max_combinations`` bin combinations, or one feature each."""
    sorted_features = sorted(features, key=cardinalities.__getitem__, reverse=True)
    for num_bundles in range(1, len(sorted_features)):
        bundles = [[] for _ in range(num_bundles)]
        combinations = [1] * num_bundles
        for feature in sorted_features:
            smallest_idx = combinations.index(min(combinations))
            bundles[smallest_idx].append(feature)
            combinations[smallest_idx] *= cardinalities[feature]
        if max(combinations) <= max_combinations:
            return bundles
    return [[feature] for feature in sorted_features]


def _to_padded_row_major(columns: np.ndarray) -> np.ndarray:
    """Transpose to row-major order, padding the width to a power of two so NumPy copies each row in one operation."""
    rows = np.zeros(
        (columns.shape[1], 1 << (len(columns) - 1).bit_length()), columns.dtype
    )
    for i, column in enumerate(columns):
        rows[:, i] = column
    return rows


def _deduplicate_columns(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a boolean matrix and the inverse indices that map each input column to them."""
    inverse_indices = np.zeros(flags.shape[1], np.intp)
    for byte in np.packbits(flags, axis=0):
        inverse_indices = inverse_indices << 8 | byte
        inverse_indices = (np.bincount(inverse_indices) > 0).cumsum().take(
            inverse_indices
        ) - 1
    unique_indices = np.zeros(inverse_indices.max(initial=-1) + 1, np.intp)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return flags.take(unique_indices, axis=1), inverse_indices


def _get_overlap_views(totals: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return views of a tree's totals: interleaved node counts and sums, and overlaps by (earlier tree, node, leaf)."""
    num_nodes = (2 << depth) - 1
    return totals[: 2 * num_nodes], totals[2 * num_nodes :].reshape(
        -1, num_nodes, 2**depth
    )


def _select_index_dtype(num_cells: int) -> np.dtype:
    """Return the narrowest dtype that can index ``num_cells`` cells and has fast NumPy arithmetic."""
    return np.promote_types(np.min_scalar_type(num_cells), np.uint16)
