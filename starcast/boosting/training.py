"""Train one or more boosted tree models in batches that share passes over the data."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from starcast.boosting.forest import (
    Forest,
    get_tree_depth,
    traverse_trees,
    get_level_slice,
    encode_splits,
    create_empty_trees,
)
from starcast.boosting.growth import TreeBatch
from starcast.boosting.rows import TrainingRows
from starcast.boosting.settings import TreeSettings


class TrainingSpec(NamedTuple):
    """Training configuration for one model. Only rows that match the SQL condition ``where`` are used.

    ``start`` is an optional warm-start forest from an earlier fit with the same rows, settings and features.
    """

    settings: TreeSettings
    features: Sequence[str]
    where: str = "true"
    start: Forest | None = None


def fit_boosted_trees(
    train_df: DataFrame, specs: Sequence[TrainingSpec]
) -> Iterator[list[Forest]]:
    """Yield the forests after each batch of trees, ending with the fully trained models.

    Each forest is identical to the result of training its spec alone.

    ``train_df`` must contain ``seq``, finite ``stars``, the features and any columns used in the filter conditions. It
    is scanned several times. The specs share the binned rows, so they must use the same number of bins.
    """
    bins, *conflicting_bins = {spec.settings.bins for spec in specs}
    if conflicting_bins:
        raise ValueError(
            "Models that are fitted together must have the same number of bins."
        )
    with closing(
        TrainingRows(train_df, [(spec.features, spec.where) for spec in specs], bins)
    ) as rows:
        forests = [
            Forest(tuple(spec.features), rows.means[model], _get_warm_start_trees(spec))
            for model, spec in enumerate(specs)
        ]
        latest_trees = {
            model: forest.nodes for model, forest in enumerate(forests) if len(forest)
        }
        while batches := {
            model: TreeBatch(spec.settings, rows.edges[model], tree_range)
            for model, spec in enumerate(specs)
            if (tree_range := _get_next_batch_range(spec.settings, len(forests[model])))
        }:
            if stale_models := batches.keys() & latest_trees.keys():
                rows.update(
                    {
                        model: _make_residual_updater(
                            latest_trees[model], rows.edges[model]
                        )
                        for model in stale_models
                    }
                )
            latest_trees = _grow_tree_batches(rows, batches)
            for model, nodes in latest_trees.items():
                forests[model] = replace(
                    forests[model], nodes=np.concatenate([forests[model].nodes, nodes])
                )
            yield list(forests)


def _grow_tree_batches(
    rows: TrainingRows, batches: dict[int, TreeBatch]
) -> dict[int, np.ndarray]:
    with ThreadPoolExecutor() as pool:
        while active_batches := {
            model: batch
            for model, batch in batches.items()
            if batch.level < batch.settings.depth
        }:
            totals = rows.add_up(
                {model: batch.histograms() for model, batch in active_batches.items()}
            )
            list(pool.map(TreeBatch.split, active_batches.values(), totals.values()))
        overlaps = rows.add_up(
            {model: batch.overlaps() for model, batch in batches.items()}
        )
        return dict(
            zip(
                batches,
                pool.map(TreeBatch.settle, batches.values(), overlaps.values()),
                strict=True,
            )
        )


def _get_next_batch_range(settings: TreeSettings, num_trained: int) -> range:
    return range(num_trained, min(num_trained + settings.batch_trees, settings.trees))


def _get_warm_start_trees(spec: TrainingSpec) -> np.ndarray:
    """Return the trees to resume from. A partial batch is retrained so batch boundaries match an uninterrupted run."""
    settings = spec.settings
    if spec.start is None:
        return create_empty_trees(0, settings.depth)
    num_reusable = min(len(spec.start), settings.trees - 1)
    return spec.start.nodes[: num_reusable - num_reusable % settings.batch_trees]


def _make_residual_updater(
    nodes: np.ndarray, edges: Sequence[np.ndarray]
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    depth = get_tree_depth(nodes)
    encoded_splits = encode_splits(nodes, edges, depth)
    leaf_values = nodes["leaf_value"][:, get_level_slice(depth)]

    def subtract_predictions(codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        residuals = residuals.copy()
        for values, leaves in zip(
            leaf_values, traverse_trees(encoded_splits, codes), strict=True
        ):
            residuals -= values.take(leaves.astype(np.intp), mode="wrap")
        return residuals

    return subtract_predictions
