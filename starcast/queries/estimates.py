"""Approximate queries that trade a stated error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.tables import publish_factors
from starcast.operators import sketches
from starcast.operators.duplicates import find_shared_audiences
from starcast.operators.features import BUSINESS_NUMERIC_FEATURES, USER_FEATURES
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.vector_search import similar_by_factors
from starcast.plans.scratch import output_folder
from starcast.queries.inputs import Inputs
from starcast.sources.store import Store


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct raters per business by merging persisted sketches of the training data and the feed."""
    inputs = Inputs(spark, data_dir)
    sketch_tables = Store(spark, output_folder(spark, output)).publish(
        train=sketches.rater_sketches(inputs.ratings),
        feed=sketches.rater_sketches(filter_valid_ratings(inputs.read("rating_feed"))),
    )
    return sketches.estimate_raters(sketch_tables["train"].union(sketch_tables["feed"]))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins for each numeric feature."""
    inputs = Inputs(spark, data_dir)
    return sketches.quantile_bin_edges(
        inputs.profiles.attach(inputs.ratings),
        USER_FEATURES + BUSINESS_NUMERIC_FEATURES,
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute error for each scoring route."""
    return sketches.error_quantiles(Inputs(spark, data_dir).cf_scores, "cf_prediction")


def approx_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses whose raters largely overlap, such as duplicate listings."""
    return find_shared_audiences(Inputs(spark, data_dir).ratings)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and businesses that account for at least 0.1% of the ratings."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).ratings)


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for holdout RMSE by resampling, to distinguish improvements from noise."""
    return sketches.rmse_interval(Inputs(spark, data_dir).cf_scores, "cf_prediction")


def approx_factor_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find ten approximate nearest neighbors per business by latent factors. Neighbors need not share raters."""
    return similar_by_factors(
        publish_factors(
            Inputs(spark, data_dir).ratings, output_folder(spark, output)
        ).businesses
    )
