"""Decompose each tree-model prediction into a base value and one contribution per feature.

Along the path from a tree's root to a leaf, every split changes the expected value, and the change is attributed
to the split's feature. The contributions depend only on the leaf, so they are precomputed once per model.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.boosting.forest import NO_SPLIT, Forest, get_level_slice
from starcast.operators.trees import TreeModel


def attribute_predictions(model: TreeModel, features_df: DataFrame) -> DataFrame:
    """Add ``model_prediction``, ``base_value`` and ``<feature>_contribution``; the last two sum to the first."""
    base_value, contributions = _compute_leaf_contributions(model.forest)
    # Append each leaf's value to its contributions so that each tree is traversed only once.
    sums = model.sum_over_leaves(np.dstack([contributions, model.forest.leaf_values]))
    return features_df.withColumn("_sums", sums).select(
        *features_df.columns,
        (model.forest.base_value + F.col("_sums")[len(model.features)]).alias(
            "model_prediction"
        ),
        F.lit(base_value).alias("base_value"),
        *[
            F.col("_sums")[i].alias(f"{name}_contribution")
            for i, name in enumerate(model.features)
        ],
    )


def _compute_leaf_contributions(forest: Forest) -> tuple[float, np.ndarray]:
    """Return the expected prediction before any split, and the contributions indexed by tree, leaf and feature."""
    expected = forest.nodes["leaf_value"].copy()
    row_counts = forest.nodes["row_count"]
    split_features = forest.nodes["feature"]
    levels = [
        (get_level_slice(level), get_level_slice(level + 1))
        for level in range(forest.depth)
    ]
    for parents, children in reversed(levels):
        weighted_sums = (
            (expected[:, children] * row_counts[:, children])
            .reshape(len(forest), -1, 2)
            .sum(axis=2)
        )
        np.divide(
            weighted_sums,
            row_counts[:, parents],
            out=expected[:, parents],
            where=split_features[:, parents] != NO_SPLIT,
        )

    one_hot = np.eye(len(forest.features))
    contributions = np.zeros((len(forest), 1, len(one_hot)))
    for parents, children in levels:
        delta = expected[:, children] - expected[:, parents].repeat(2, axis=1)
        contributions = (
            contributions.repeat(2, axis=1)
            + delta[:, :, None] * one_hot[split_features[:, parents].repeat(2, axis=1)]
        )
    return float(forest.base_value + expected[:, 0].sum()), contributions
