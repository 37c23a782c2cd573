"""User segmentation by k-means clustering on standardised profile features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starcast.operators.features import USER_FEATURES, build_z_score_columns
from starcast.plans.scratch import materialize
from starcast.session import create_local_dataframe

Point = Sequence[float]


class Segmentation(NamedTuple):
    """Each user's ``segment`` and ``squared_distance`` to its centroid, and each segment's size and centroid."""

    users: DataFrame
    segments: DataFrame


def segment_users(
    user_features: DataFrame, k: int = 8, iterations: int = 30, seed: int = 7
) -> Segmentation:
    """Cluster users into ``k`` non-empty segments, or one per distinct feature vector if there are fewer."""
    spark = user_features.sparkSession
    points = _build_feature_vectors(user_features)
    centers = [[0.0] * len(USER_FEATURES)]
    if not points.isEmpty():
        vectors = points.select(array_to_vector("point").alias("features"))
        centers = (
            KMeans(k=k, maxIter=iterations, tol=0.01, seed=seed)
            .fit(vectors)
            .clusterCenters()
        )

    assigned, segments = _assign_to_centers(points, centers)
    # K-means can leave clusters empty. Fill them by splitting a segment, using its min and max points as centres.
    while len(segments) < k and (
        splittable := [s for s in segments if s.lowest != s.highest]
    ):
        largest = max(splittable, key=lambda segment: segment.user_count)
        other_centers = [
            segment.mean_point for segment in segments if segment is not largest
        ]
        assigned, segments = _assign_to_centers(
            points, [*other_centers, largest.lowest, largest.highest]
        )

    segment = (
        F.array_position(F.lit([s.center for s in segments] or [0]), F.col("center"))
        - 1
    ).cast("int")
    distances = _squared_distances([s.mean_point for s in segments] or centers)
    return Segmentation(
        users=assigned.select(
            "user_id",
            segment.alias("segment"),
            F.get(distances, segment).alias("squared_distance"),
        ),
        segments=create_local_dataframe(
            spark,
            [
                (segment_id, s.user_count, s.mean_point)
                for segment_id, s in enumerate(segments)
            ],
            "segment int, user_count bigint, mean_point array<double>",
        ),
    )


def _build_feature_vectors(user_features: DataFrame) -> DataFrame:
    """Build standardised feature vectors from raw stars and log-transformed long-tailed counts."""
    users = materialize(user_features)
    stars, *counts = map(F.col, USER_FEATURES)
    z_scores = build_z_score_columns(
        users, [stars, *[F.when(value >= 0, F.log1p(value)) for value in counts]]
    )
    point = F.array(
        *[F.lit(0.0) if z_score is None else z_score for z_score in z_scores]
    )
    repartitioned = users.repartition("user_id").sortWithinPartitions("user_id")
    return materialize(repartitioned.select("user_id", point.alias("point")))


def _squared_distances(centers: Sequence[Point]) -> Column:
    """Return the squared distance from ``point`` to each centre, avoiding lambdas so that codegen applies."""
    sums = [
        " + ".join(f"pow(point[{n}] - ({value}D), 2)" for n, value in enumerate(center))
        for center in centers
    ]
    return F.expr(f"array({', '.join(sums)})")


def _assign_to_centers(
    points: DataFrame, centers: Sequence[Point]
) -> tuple[DataFrame, list[Row]]:
    """Return the points with their nearest ``center``, and a summary row for each non-empty cluster."""
    distances = _squared_distances(centers)
    assigned = points.withColumn(
        "center", F.array_position(distances, F.array_min(distances))
    )
    summaries = assigned.groupBy("center").agg(
        F.count("*").alias("user_count"),
        F.array(*[F.avg(F.col("point")[n]) for n in range(len(USER_FEATURES))]).alias(
            "mean_point"
        ),
        F.min("point").alias("lowest"),
        F.max("point").alias("highest"),
    )
    return assigned, sorted(summaries.collect())
