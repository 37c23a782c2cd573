"""Naive reference implementation of gradient-boosted trees, used to validate the distributed learner."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starcast.boosting.growth import draw, is_drawn
from tests.support import to_pandas


def soft_threshold(residual_sum, settings):
    return np.sign(residual_sum) * max(abs(residual_sum) - settings.l1, 0)


def worth(residuals, settings):
    return (
        soft_threshold(residuals.sum(), settings) ** 2 / (len(residuals) + settings.l2)
        if len(residuals)
        else 0.0
    )


def gain(residuals, left_mask, settings):
    return (
        worth(residuals[left_mask], settings)
        + worth(residuals[~left_mask], settings)
        - worth(residuals, settings)
    )


def leaf_value(residuals, settings):
    return (
        settings.rate
        * soft_threshold(residuals.sum(), settings)
        / (len(residuals) + settings.l2)
    )


def left_split_mask(values, threshold, missing_left):
    return np.where(np.isfinite(values), values <= threshold, bool(missing_left))


def collect_examples(examples_df) -> pd.DataFrame:
    rows = to_pandas(examples_df.withColumn("key", F.xxhash64("seq")).orderBy("seq"))
    return rows.assign(key=(rows.key ^ rows.key.min()).to_numpy().view(np.uint64))


def sample_rows_and_features(rows, features, settings, tree_index):
    """Return the row mask and feature names sampled for the tree at the given zero-based index."""
    multiplier, feature_indices = draw(settings, tree_index, len(features))
    return is_drawn(rows.key.to_numpy(), multiplier, settings.row_share), [
        features[index] for index in feature_indices
    ]


def greedy_scores(rows, features, settings):
    """Return training predictions from an exact greedy fit over all thresholds and both missing-value directions."""

    def fit_predict_subtree(node_mask, depth):
        node_sample_mask = node_mask & sample_mask
        best_left_mask = None
        best_gain = max(settings.min_gain, 1e-6)
        for values in (
            rows[name].to_numpy(float)
            for name in sampled_features
            if depth < settings.depth
        ):
            for missing_left in (False, True):
                for threshold in np.unique(values[np.isfinite(values)]):
                    left_mask = left_split_mask(values, threshold, missing_left)
                    if np.isfinite(values[node_sample_mask]).all():
                        left_mask = left_split_mask(
                            values,
                            threshold,
                            2 * left_mask[node_sample_mask].sum()
                            >= node_sample_mask.sum(),
                        )
                    meets_min_rows = (
                        min(
                            left_mask[node_sample_mask].sum(),
                            (~left_mask[node_sample_mask]).sum(),
                        )
                        >= settings.min_rows
                    )
                    if (
                        meets_min_rows
                        and (
                            split_gain := gain(
                                residuals[node_sample_mask],
                                left_mask[node_sample_mask],
                                settings,
                            )
                        )
                        > best_gain + 1e-9
                    ):
                        best_left_mask, best_gain = left_mask, split_gain
        if best_left_mask is None:
            return node_mask * leaf_value(residuals[node_sample_mask], settings)
        return fit_predict_subtree(
            node_mask & best_left_mask, depth + 1
        ) + fit_predict_subtree(node_mask & ~best_left_mask, depth + 1)

    scores = np.full(len(rows), rows.stars.mean())
    for tree_index in range(settings.trees):
        (sample_mask, sampled_features), residuals = (
            sample_rows_and_features(rows, features, settings, tree_index),
            rows.stars.to_numpy() - scores,
        )
        scores = scores + fit_predict_subtree(np.ones(len(rows), bool), 0)
    return scores


def replay_and_verify_fit(
    node_table: pd.DataFrame, rows, features, settings
) -> list[float]:
    """Replay training from the node table, verify every node's statistics, and return the RMSE after each tree."""
    nodes = {(node.tree_number, node.node_id): node for node in node_table.itertuples()}
    columns = {name: rows[name].to_numpy(float) for name in features}
    scores = np.full(len(rows), rows.stars.mean())
    rmse_history = []
    assert len(nodes) == len(node_table) and np.allclose(
        node_table.base_value, rows.stars.mean()
    )

    def replay_subtree(node_id, row_indices, depth):
        node = nodes.pop((tree_index + 1, node_id))
        is_sampled = sample_mask[row_indices]
        node_residuals = residuals[row_indices[is_sampled]]
        assert (
            node.row_count == len(node_residuals) >= 1
            and abs(node.residual_sum - node_residuals.sum()) < 1e-5
        )
        if pd.isna(node.feature):
            assert abs(
                node.leaf_value - leaf_value(node_residuals, settings)
            ) < 1e-9 and pd.isna(node.gain)
            scores[row_indices] += node.leaf_value
            return
        values = columns[node.feature][row_indices]
        left_mask = left_split_mask(values, node.threshold, node.missing_left)
        missing_mask = ~np.isfinite(values[is_sampled])
        assert (
            depth < settings.depth
            and node.feature in sampled_features
            and pd.isna(node.leaf_value)
        )
        assert (
            node.missing_count == missing_mask.sum()
            and abs(node.missing_sum - node_residuals[missing_mask].sum()) < 1e-5
        )
        assert (
            node.gain > settings.min_gain
            and abs(node.gain - gain(node_residuals, left_mask[is_sampled], settings))
            < 1e-5
        )
        assert (
            settings.min_rows > 1
            or node.gain
            > gain(node_residuals, left_mask[is_sampled] ^ missing_mask, settings)
            - 1e-5
        )
        replay_subtree(node.left_id, row_indices[left_mask], depth + 1)
        replay_subtree(node.right_id, row_indices[~left_mask], depth + 1)

    for tree_index in range(settings.trees):
        (sample_mask, sampled_features), residuals = (
            sample_rows_and_features(rows, features, settings, tree_index),
            rows.stars.to_numpy() - scores,
        )
        replay_subtree(0, np.arange(len(rows)), 0)
        rmse_history.append(float(np.sqrt(np.mean((rows.stars - scores) ** 2))))
    assert not nodes
    return rmse_history
