"""Portable node table representation of a fitted tree model, for inspection and scoring in any system."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.operators.features import FEATURES
from starcast.operators.trees import TreeModel

NODE_FIELDS = (
    "tree_number int, node_id int, feature string, threshold double, missing_left boolean, "
    "left_id int, right_id int, leaf_value double"
)


def node_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per node, with trees numbered from 1 and root id 0. A prediction sums one leaf value per tree.

    Finite values at or below the threshold go left; null and non-finite values go left if ``missing_left``.
    """
    base_offset = F.when(F.col("tree_number") == 1, F.col("base_value")).otherwise(0.0)
    nodes = model.ledger(spark).withColumn(
        "leaf_value", F.col("leaf_value") + base_offset
    )
    return nodes.select(*StructType.fromDDL(NODE_FIELDS).names)


def score_with_nodes(
    nodes: DataFrame, features_df: DataFrame, output_col: str = "model_prediction"
) -> DataFrame:
    """Add predictions from a node table. The table is sent to every executor; tree count and depth bound its size."""
    table = nodes.withColumn(
        "feature", F.array_position(F.lit(list(FEATURES)), F.col("feature")) - 1
    )
    table = (
        table.fillna(-1)
        .fillna(False)
        .toArrow()
        .sort_by([("tree_number", "ascending"), ("node_id", "ascending")])
    )
    columns = [
        table[column].to_numpy() for column in StructType.fromDDL(NODE_FIELDS).names
    ]
    tree, node_id, feature, threshold, missing_left, left, right, leaf_value = columns
    tree_key = tree.astype(np.int64) << 32
    feature_count = len(FEATURES)
    left, right = (
        np.searchsorted(tree_key + node_id, tree_key + child) for child in (left, right)
    )

    @F.arrow_udf("double")
    def sum_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, feature_count)
            )
            total = np.zeros(len(batch))
            for root in np.flatnonzero(node_id == 0):
                current_nodes = np.full(len(batch), root)
                while len(active_rows := np.flatnonzero(feature[current_nodes] >= 0)):
                    node = current_nodes[active_rows]
                    value = values[active_rows, feature[node]]
                    goes_left = np.where(
                        np.isfinite(value), value <= threshold[node], missing_left[node]
                    )
                    current_nodes[active_rows] = np.where(
                        goes_left, left[node], right[node]
                    )
                total += leaf_value[current_nodes]
            yield pa.array(total)

    return features_df.withColumn(
        output_col, sum_leaves(F.array(*FEATURES).cast("array<double>"))
    )
