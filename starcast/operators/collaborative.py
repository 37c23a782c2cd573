"""Item-based collaborative filtering with equal weights, plus cold-start fallbacks for new users and businesses.

With equal weights the neighbourhood formula reduces to the business's mean plus the user's mean deviation
from the means of the businesses they rated. It needs only per-user and per-business aggregates, no pairwise data.
"""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.plans.joins import lookup, lookup_each, materialize_if_large

ROUTES = ("warm", "new_user", "new_business", "new_both")


def aggregate_ratings_by_side(
    ratings: DataFrame, side: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``<side>_count``, ``<side>_sum`` and any extra aggregates per user or business."""
    return ratings.groupBy(f"{side}_id").agg(
        F.count("*").alias(f"{side}_count"),
        F.sum("stars").alias(f"{side}_sum"),
        *extra_aggs,
    )


def mean_rating(side: str) -> Column:
    """Return ``<side>_sum`` divided by ``<side>_count``, or null if there are no ratings."""
    return F.try_divide(f"{side}_sum", f"{side}_count")


def overall_mean(businesses: DataFrame) -> Column:
    """Return the global mean rating as a scalar subquery, which avoids a join."""
    return businesses.agg(F.sum("business_sum") / F.sum("business_count")).scalar()


def cf_score(
    business_mean: Column, user_offset: Column, user_mean: Column, global_mean: Column
) -> Column:
    """Return the unclipped score. A user or business without ratings has null statistics, triggering the fallback."""
    return F.coalesce(
        business_mean + user_offset, business_mean, user_mean, global_mean
    )


def scoring_route() -> Column:
    """Assign a pair to the warm route or a cold-start route based on ``user_count`` and ``business_count``."""
    user_known = F.col("user_count") > 0
    business_known = F.col("business_count") > 0
    return (
        F.when(user_known & business_known, "warm")
        .when(business_known, "new_user")
        .when(user_known, "new_business")
        .otherwise("new_both")
    )


def attach_means(
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    global_mean: Column | None = None,
) -> DataFrame:
    """Add user and business totals, ``overall_mean``, the ``route`` and the cold-start ``fallback`` to each pair.

    ``global_mean`` is required if the tables have been filtered to the rows that these pairs need.
    """
    return (
        lookup_each(pairs, user_id=users, business_id=businesses)
        .withColumns(
            {
                "route": scoring_route(),
                "overall_mean": (
                    overall_mean(businesses) if global_mean is None else global_mean
                ),
            }
        )
        .withColumn(
            "fallback",
            F.coalesce(mean_rating("business"), mean_rating("user"), "overall_mean"),
        )
    )


def with_cold_start_value(prediction_col: str, value: float) -> Column:
    """Return the prediction for warm rows, and a constant instead of the fallback means for cold-start rows."""
    return F.when(F.col("route") == "warm", F.col(prediction_col)).otherwise(value)


class Scorer(Protocol):
    def score(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair, with ``cf_prediction`` and the columns from ``attach_means``."""


@dataclass(frozen=True)
class ConstantColdStartScorer:
    """Scorer wrapper that replaces cold-start predictions with a constant ``value``."""

    scorer: Scorer
    value: float

    def score(self, pairs: DataFrame) -> DataFrame:
        return self.scorer.score(pairs).withColumn(
            "cf_prediction", with_cold_start_value("cf_prediction", self.value)
        )


@dataclass(frozen=True)
class CollaborativeFilter:
    """Fitted statistics used for scoring. ``user_deviation`` sums a user's deviations from the business means."""

    users: DataFrame
    businesses: DataFrame
    mean: Column | None = None

    @classmethod
    def fit(cls, ratings: DataFrame) -> Self:
        businesses = materialize_if_large(
            aggregate_ratings_by_side(ratings, "business")
        )
        return cls(_aggregate_user_totals(ratings, businesses), businesses)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return one row per pair, with ``cf_prediction`` and the columns from ``attach_means``."""
        offset = F.col("user_deviation") / F.col("user_count")
        score = cf_score(
            mean_rating("business"), offset, mean_rating("user"), F.col("overall_mean")
        )
        return attach_means(pairs, self.users, self.businesses, self.mean).withColumn(
            "cf_prediction", score
        )

    def add(self, new_ratings: DataFrame, known_pairs: DataFrame) -> Self:
        """Return the incrementally updated filter. ``known_pairs`` holds the existing ``rating_count`` per pair.

        A change in a business's mean shifts the deviation of all its raters by the same amount per rating.
        Other users are unaffected, so the tables may be filtered to the newly rated businesses and all their raters.
        """
        delta_totals = aggregate_ratings_by_side(new_ratings, "business")
        old_totals = lookup(self.businesses, delta_totals, "business_id", "left_semi")
        updated_totals = _sum_by(old_totals.union(delta_totals), "business_id")
        shifts = old_totals.select(
            "business_id", mean_rating("business").alias("old_mean")
        ).join(updated_totals, "business_id")
        shifts = shifts.select(
            "business_id", (F.col("old_mean") - mean_rating("business")).alias("shift")
        )
        corrections = lookup(known_pairs, shifts, "business_id", "inner").select(
            "user_id", F.lit(0), F.lit(0.0), F.col("rating_count") * F.col("shift")
        )
        users = self.users.union(corrections).union(
            _aggregate_user_totals(new_ratings, updated_totals)
        )
        return type(self)(
            _sum_by(users, "user_id"),
            _sum_by(self.businesses.union(delta_totals), "business_id"),
        )


def _aggregate_user_totals(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    deviation = F.sum(F.col("stars") - mean_rating("business")).alias("user_deviation")
    return aggregate_ratings_by_side(
        lookup(ratings, businesses, "business_id"), "user", deviation
    )


def _sum_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name != key]
    )
