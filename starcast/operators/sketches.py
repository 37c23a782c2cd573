"""Approximate statistics in bounded memory: distinct counts, quantiles, heavy hitters and a bootstrap interval."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import (
    explode_entities,
    prediction_error,
    finite_or_null,
    explode_rows,
    squared_error,
)
from starcast.operators.metrics import filter_evaluable
from starcast.operators.ratings import OPPOSITE_SIDE, PAIR, filter_labelled

# 2**14 registers give a standard error of 0.8% in at most 16 KB; low-cardinality estimates are almost exact.
SKETCH_BITS = 14
# The maximum rank error is the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each business's raters. Ids are hashed because sketches ignore empty strings."""
    return ratings.groupBy("business_id").agg(
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("sketch")
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Merge each business's sketches and estimate its distinct rater count across them."""
    return sketches.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("rater_estimate")
    )


def quantile_bin_edges(
    features_df: DataFrame, features: Sequence[str], bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges over each feature's finite values in a single pass."""
    probabilities = F.lit([i / bins for i in range(1, bins)])
    finite_df = features_df.select(
        *[finite_or_null(name).alias(name) for name in features]
    )
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias("cuts"),
        )
        for name in features
    ]
    return (
        finite_df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode("cuts").alias("position", "cut_value"))
        .select(
            "feature",
            (F.col("position") + 1).alias("cut_number"),
            "value_count",
            "cut_value",
        )
    )


def error_quantiles(
    scored: DataFrame, prediction: str, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of the absolute error per route."""
    quantiles = F.percentile_approx(
        F.abs(prediction_error(prediction)),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        filter_evaluable(scored, prediction)
        .groupBy("route")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("errors"),
        )
        .select("*", F.explode("errors").alias("percentile", "abs_error"))
        .select("route", "percentile", "row_count", "abs_error")
    )


def find_heavy_hitters(ratings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find users and businesses with at least a ``min_support`` fraction of the ratings, without shuffling all ids.

    A frequent-items pass yields at most 2 / ``min_support`` candidates per side; a second pass counts only those.
    """
    frequent_items = ratings.stat.freqItems(PAIR, min_support / 2)
    candidates = frequent_items.select(
        explode_rows(
            *[
                {"entity_type": F.lit(side), "ids": F.col(f"{side}_id_freqItems")}
                for side in OPPOSITE_SIDE
            ]
        )
    ).select("entity_type", F.explode("ids").alias("entity_id"))
    return (
        ratings.select(explode_entities())
        .join(F.broadcast(candidates), ["entity_type", "entity_id"], "semi")
        .groupBy("entity_type", "entity_id")
        .agg(F.count("*").alias("rating_estimate"))
        .withColumn("total_ratings", ratings.agg(F.count("*")).scalar())
        .filter(F.col("rating_estimate") / F.col("total_ratings") >= min_support)
    )


def rmse_interval(
    scored: DataFrame, prediction: str, resamples: int = 256, seed: int = 7
) -> DataFrame:
    """Compute the RMSE and its 95% bootstrap confidence interval.

    Each resample gives every row a Poisson(1) weight, the shuffle-free form of sampling with replacement.
    Weights are derived from hashes of ``seq``, so retries are deterministic. Resample 0 is the original data.
    """
    resample = F.col("resample")
    errors = filter_labelled(scored).select(
        F.xxhash64("seq", F.lit(seed)).alias("row"), squared_error(prediction)
    )
    weighted_errors = (
        errors.toDF("row", "error")
        .repartition("row")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("uniform", F.xxhash64("row", resample) / 2.0**64 + 0.5)
        .withColumn(
            "times", F.when(resample == 0, 1).otherwise(_poisson(F.col("uniform")))
        )
    )
    per_resample = weighted_errors.groupBy(resample).agg(
        F.sum("times").alias("rows"),
        F.sqrt(
            F.try_divide(F.sum(F.col("times") * F.col("error")), F.sum("times"))
        ).alias("value"),
    )
    bootstrap_rmse = F.when(resample > 0, F.col("value"))
    return per_resample.agg(
        F.coalesce(F.max(F.when(resample == 0, F.col("rows"))), F.lit(0)).alias(
            "row_count"
        ),
        F.max(F.when(resample == 0, F.col("value"))).alias("rmse"),
        F.percentile(bootstrap_rmse, 0.025).alias("rmse_low"),
        F.percentile(bootstrap_rmse, 0.975).alias("rmse_high"),
    )


def _poisson(uniform: Column) -> Column:
    """Sample Poisson(1) by inverse transform: count the CDF values less than or equal to ``uniform``."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    return sum((uniform >= probability).cast("int") for probability in cdf)
