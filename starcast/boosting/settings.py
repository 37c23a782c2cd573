"""Tree hyperparameters and the regularized leaf value and split gain formulas."""

from dataclasses import dataclass

import numpy as np

MAX_DEPTH, MAX_BINS = 12, 255
# Limit the leaves per batch, since the number of leaf overlaps grows quadratically.
_BATCH_LEAVES = 2048


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Each tree samples ``row_share`` of the rows and ``feature_share`` of the features.

    ``l1`` shrinks a leaf's residual sum towards zero and ``l2`` is added to its row count. A split requires at least
    ``min_rows`` sampled rows in each child and a gain above ``min_gain``. Its threshold is one of the feature's
    ``bins`` bin edges. Up to ``batch`` trees share each pass over the data.
    """

    trees: int = 800
    depth: int = 6
    rate: float = 0.05
    row_share: float = 0.7
    feature_share: float = 0.6
    seed: int = 7
    l1: float = 1.0
    l2: float = 0.0
    min_rows: int = 1
    min_gain: float = 0.0
    bins: int = 32
    batch: int = 20

    def __post_init__(self) -> None:
        rules = {
            "trees, min_rows and batch must be at least 1": min(
                self.trees, self.min_rows, self.batch
            )
            >= 1,
            f"depth must be 1 to {MAX_DEPTH}": 1 <= self.depth <= MAX_DEPTH,
            f"bins must be 2 to {MAX_BINS}": 2 <= self.bins <= MAX_BINS,
            "rate and shares must be above 0 and at most 1": all(
                0 < fraction <= 1
                for fraction in (self.rate, self.row_share, self.feature_share)
            ),
            "seed, penalties and min_gain must not be negative": min(
                self.seed, self.l1, self.l2, self.min_gain
            )
            >= 0,
        }
        if violations := [rule for rule, is_valid in rules.items() if not is_valid]:
            raise ValueError(f"Invalid tree settings: {'; '.join(violations)}.")

    @property
    def batch_trees(self) -> int:
        """Trees per batch. Their learning rates sum to at most 1, as further trees' splits would have no gain left."""
        return max(1, min(self.batch, int(1 / self.rate), _BATCH_LEAVES >> self.depth))

    def leaf_value(self, row_count: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
        return (
            self.rate
            * np.sign(residual_sum)
            * self._shrunk(residual_sum)
            / self._weight(row_count)
        )

    def worth(self, row_count: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
        """Return the leaf score: the reduction in regularized squared error at a learning rate of 1."""
        return self._shrunk(residual_sum) ** 2 / self._weight(row_count)

    def gain(self, node_sums: np.ndarray, left_sums: np.ndarray) -> np.ndarray:
        """Return the split gain from stacked row counts and residual sums, or -inf if a child has too few rows."""
        right_sums = node_sums - left_sums
        split_gain = (
            self.worth(*left_sums) + self.worth(*right_sums) - self.worth(*node_sums)
        )
        return np.where(
            np.minimum(left_sums[0], right_sums[0]) >= self.min_rows,
            split_gain,
            -np.inf,
        )

    def _shrunk(self, residual_sum: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(residual_sum) - self.l1, 0)

    def _weight(self, row_count: np.ndarray) -> np.ndarray:
        return np.maximum(row_count, 1) + self.l2
