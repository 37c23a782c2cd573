"""Feature binning. Values are encoded as one-byte bin codes: 0 if missing, otherwise the 1-based bin index."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.columns import is_finite

# Upper edge of every feature's last bin. Splitting here separates missing from non-missing values.
MAX_BIN_EDGE = sys.float_info.max
# Values are counted in logarithmic buckets, which bounds the number of groups per feature regardless of row count.
_STEPS_PER_OCTAVE = 4096


def build_feature_array(features: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("double") for name in features])


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return the ascending upper edges of up to ``max_bins`` approximately equal-frequency bins for each feature.

    Low-cardinality features get one bin per value. Unlike a quantile sketch, counting in fixed buckets gives the same
    edges under any partitioning. Values equal to about four significant digits may share a bucket, and therefore a bin.
    """
    value = F.col("value")
    bucket = F.struct(
        F.signum(value), F.floor(F.log2(F.abs(value)) * _STEPS_PER_OCTAVE)
    )
    bucket_counts = (
        df.select(F.posexplode(build_feature_array(features)).alias("feature", "value"))
        .filter(is_finite(value))
        .groupBy("feature", bucket)
        .agg(F.max(value).alias("edge"), F.count("*").alias("rows"))
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("edge")
    quantile = (F.sum("rows").over(ordered_window) - F.col("rows") / 2) / F.sum(
        "rows"
    ).over(feature_window)
    bin_id = F.when(
        F.count("*").over(feature_window) <= max_bins, F.rank().over(ordered_window)
    ).otherwise(F.floor(quantile * max_bins))
    edge_rows = (
        bucket_counts.withColumn("bin", bin_id)
        .groupBy("feature", "bin")
        .agg(F.max("edge").alias("edge"))
        .collect()
    )
    return [
        np.array(
            [
                *sorted(row.edge for row in edge_rows if row.feature == feature_idx)[
                    :-1
                ],
                MAX_BIN_EDGE,
            ]
        )
        for feature_idx in range(len(features))
    ]


def encode(values: pa.ListArray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Encode a ``build_feature_array`` column as bin codes by (feature, row). Null and non-finite values map to 0."""
    columns = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges)).T
    return np.array(
        [
            (feature_edges.searchsorted(column) + 1) * np.isfinite(column)
            for feature_edges, column in zip(edges, columns, strict=True)
        ],
        np.uint8,
    )
