"""Gradient-boosted regression trees that predict stars from profile features. See ``starcast.boosting`` for training."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.boosting.bins import encode, build_feature_array
from starcast.boosting.forest import Forest, traverse_trees, encode_splits
from starcast.boosting.ledger import NODE_TABLE_SCHEMA, from_node_table, to_node_table
from starcast.boosting.rows import BLOCK_BATCHES
from starcast.boosting.settings import TreeSettings
from starcast.boosting.training import TrainingSpec, fit_boosted_trees
from starcast.operators.features import FEATURES
from starcast.plans.scratch import materialize
from starcast.session import run_concurrently, create_local_dataframe

DEFAULT_TREE_SETTINGS = TreeSettings()

_SHAPE_FIELDS = "features array<string>, depth int"


def materialize_training_examples(
    features_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Materialize the columns that training rereads: stars, features, and ``seq``, hashed for per-tree row sampling."""
    return materialize(features_df.select("seq", "stars", *features))


@dataclass(frozen=True)
class TreeModel:
    forest: Forest

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
        features: Sequence[str] = FEATURES,
    ) -> Self:
        """Fit a model on the output of ``materialize_training_examples``, using all or a subset of its features."""
        return cls.fit_all(examples, [TrainingSpec(settings, features)])[0]

    @classmethod
    def fit_all(cls, examples: DataFrame, specs: Sequence[TrainingSpec]) -> list[Self]:
        """Fit several models in shared Spark jobs. The results match calling ``fit`` separately for each."""
        return [
            cls(forest)
            for forest in deque(fit_boosted_trees(examples, specs), maxlen=1).pop()
        ]

    @classmethod
    def load(cls, *paths: str) -> Self:
        """Load a saved model from a single path, or from the paths of all its parts."""
        spark = SparkSession.active()
        metadata, nodes = run_concurrently(
            spark,
            spark.read.schema(_SHAPE_FIELDS).parquet(f"{paths[0]}/shape").first,
            spark.read.schema(NODE_TABLE_SCHEMA)
            .parquet(*[f"{path}/nodes" for path in paths])
            .toArrow,
        )
        return cls(from_node_table(nodes, *metadata))

    def save(self, path: str, skip_trees: int = 0) -> None:
        """Write the model as Parquet, omitting the first ``skip_trees`` trees for an incremental save."""
        spark = SparkSession.active()
        metadata = create_local_dataframe(
            spark, [(self.features, self.forest.depth)], _SHAPE_FIELDS
        )
        nodes = self.ledger(spark, skip_trees)
        run_concurrently(
            spark,
            lambda: metadata.write.parquet(f"{path}/shape"),
            lambda: nodes.write.parquet(f"{path}/nodes"),
        )

    @property
    def features(self) -> list[str]:
        return list(self.forest.features)

    def ledger(self, spark: SparkSession, skip_trees: int = 0) -> DataFrame:
        """Return one row per node, with the counts and sums behind its split or leaf value; see ``to_node_table``."""
        return spark.createDataFrame(
            to_node_table(self.forest, skip_trees), NODE_TABLE_SCHEMA
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``model_prediction``, which is finite even when feature values are missing."""
        leaf_sum = self.sum_over_leaves(self.forest.leaf_values[:, :, None])[0]
        return features_df.withColumn(
            "model_prediction", self.forest.base_value + leaf_sum
        )

    def score_in_stages(
        self, features_df: DataFrame, tree_counts: Sequence[int]
    ) -> DataFrame:
        """Return a staged ``model_prediction`` per input row and ``trees`` count, traversing each tree once."""
        stages = sorted(
            count for count in set(tree_counts) if 0 < count <= len(self.forest)
        )
        staged = features_df.select(
            "*", F.posexplode(self.running_sums(stages)).alias("_stage", "_leaves")
        )
        prediction = (self.forest.base_value + F.col("_leaves")).alias(
            "model_prediction"
        )
        return staged.select(
            *features_df.columns,
            F.get(F.lit(stages), "_stage").alias("trees"),
            prediction,
        )

    def running_sums(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column of cumulative leaf value sums at each of ``tree_counts``, computed in one pass."""
        leaf_values = self.forest.leaf_values
        stages = np.clip(tree_counts, 0, len(leaf_values)).tolist()

        def sum_by_stage(
            row_count: int, leaf_indices: Iterator[np.ndarray]
        ) -> np.ndarray:
            totals = accumulate(
                map(np.take, leaf_values, leaf_indices), initial=np.zeros(row_count)
            )
            stage_totals = {
                count: total for count, total in enumerate(totals) if count in stages
            }
            return np.column_stack([stage_totals[count] for count in stages])

        return self._from_leaves(sum_by_stage)

    def sum_over_leaves(self, leaf_vectors: np.ndarray) -> Column:
        """Return an array column that sums ``leaf_vectors[tree, leaf]`` over the leaves each row reaches."""

        def sum_vectors(
            row_count: int, leaf_indices: Iterator[np.ndarray]
        ) -> np.ndarray:
            total = np.zeros((row_count, leaf_vectors.shape[2]))
            for vectors, leaves in zip(leaf_vectors, leaf_indices, strict=True):
                total += vectors.take(leaves.astype(np.intp), axis=0, mode="wrap")
            return total

        return self._from_leaves(
            sum_vectors, max(BLOCK_BATCHES // leaf_vectors.shape[2], 1)
        )

    def _from_leaves(
        self,
        combine: Callable[[int, Iterator[np.ndarray]], np.ndarray],
        batches_per_block: int = BLOCK_BATCHES,
    ) -> Column:
        """Build an array column by applying ``combine`` to the row count and the per-tree leaf indices.

        The trees and the closure of ``combine`` are sent to every executor. The model's settings bound their size.
        ``batches_per_block`` Arrow batches are processed together to amortise the fixed traversal cost per tree.
        """
        edges = self.forest.used_edges()
        encoded_splits = encode_splits(self.forest.nodes, edges, self.forest.depth)

        @F.arrow_udf("array<double>")
        def evaluate_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while block := list(islice(batches, batches_per_block)):
                values = pa.concat_arrays(block)
                rows = combine(
                    len(values), traverse_trees(encoded_splits, encode(values, edges))
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1],
                    rows.ravel(),
                )

        return evaluate_trees(build_feature_array(self.features))
