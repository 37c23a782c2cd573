"""Evaluation metrics for scored rows. They accept any prediction column and skip rows without a label or prediction."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.columns import (
    prediction_error,
    mae,
    rmse,
    explode_rows,
    squared_error,
    round_stable,
)
from starcast.operators.collaborative import ROUTES
from starcast.operators.hybrid import blend
from starcast.operators.ratings import has_stars, filter_labelled
from starcast.plans.ranking import top_k
from starcast.plans.scratch import materialize

BIN_COUNT = 5
SUPPORT_BANDS = (0, 1, 5, 20, 100)


class RowCountMismatch(RuntimeError):
    """Raised when a result does not have exactly one row per input row."""


def require_row_count(actual: int, expected: int, description: str) -> None:
    if actual != expected:
        raise RowCountMismatch(f"Expected {expected} {description}, found {actual}.")


def label_counts() -> Column:
    """Return an aggregate that counts labels in the bins [0, 1) to [4, 5). Five-star ratings fall outside all bins."""
    stars = F.col("stars")
    return F.array(
        *[
            F.count_if((stars >= start) & (stars < start + 1))
            for start in range(BIN_COUNT)
        ]
    )


def error_counts(prediction_col: str) -> Column:
    """Return an aggregate that counts absolute errors in the bins [0, 1) to [3, 4) and [4, inf)."""
    error = round_stable(F.abs(prediction_error(prediction_col)))
    bin_start = F.when(error >= BIN_COUNT - 1, BIN_COUNT - 1).otherwise(F.floor(error))
    return F.array(*[F.count_if(bin_start == start) for start in range(BIN_COUNT)])


def histogram(df: DataFrame, counts: Column) -> DataFrame:
    """Return ``label_counts`` or ``error_counts`` as one row per bin, including empty bins."""
    return (
        filter_labelled(df)
        .agg(counts.alias("counts"))
        .select(F.posexplode("counts").alias("bin_start", "row_count"))
    )


def hybrid_report(scored: DataFrame) -> DataFrame:
    """Summarise ``Hybrid.score`` output as one row of counts, errors and histograms, in a single pass."""
    return scored.withColumn("stars", F.when(has_stars(), F.col("stars"))).agg(
        F.count("prediction").alias("scored_rows"),
        F.count("stars").alias("labelled_rows"),
        rmse("overall_mean").alias("mean_rmse"),
        rmse("cf_prediction").alias("cf_rmse"),
        rmse("model_prediction").alias("model_rmse"),
        rmse("prediction").alias("hybrid_rmse"),
        label_counts().alias("label_counts"),
        error_counts("prediction").alias("error_counts"),
    )


def blend_sweep(
    scored: DataFrame, model_percents: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Compute the RMSE of each blend weight in a single pass. ``is_best`` flags the lowest, taking the first on ties."""
    errors = filter_labelled(scored).agg(
        F.count("*").alias("labelled_rows"),
        rmse("cf_prediction").alias("cf_rmse"),
        rmse("model_prediction").alias("model_rmse"),
        F.array(*[rmse(blend(percent / 100)) for percent in model_percents]).alias(
            "errors"
        ),
    )
    best_index = F.array_position("errors", F.array_min("errors")) - 1
    return errors.select("*", F.posexplode("errors").alias("step", "rmse")).select(
        F.get(F.lit(list(model_percents)), "step").alias("model_percent"),
        "labelled_rows",
        "cf_rmse",
        "model_rmse",
        "rmse",
        (F.col("step") == F.coalesce(best_index, F.lit(0))).alias("is_best"),
    )


def errors_by_route(scored: DataFrame, variants: Mapping[str, Column]) -> DataFrame:
    """Compute ``rmse`` and ``mae`` for each variant per route and overall ("all"), including empty routes."""
    errors = filter_labelled(scored).select(
        "route",
        explode_rows(
            *[
                {"variant": F.lit(name), "error": prediction_error(value)}
                for name, value in variants.items()
            ]
        ),
    )
    placeholders = scored.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(ROUTES))).alias("route")
    )
    placeholders = placeholders.select(
        "route", F.explode(F.lit(list(variants))), F.lit(None).cast("double")
    )
    return (
        errors.union(placeholders)
        .groupingSets([["variant", "route"], ["variant"]], "variant", "route")
        .agg(
            F.count("error").alias("row_count"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
        )
        .fillna({"route": "all"})
    )


def errors_by_support(
    scored: DataFrame, prediction_col: str, bands: Sequence[int] = SUPPORT_BANDS
) -> DataFrame:
    """Compute errors bucketed by ``user_count`` and ``business_count``, with ``bands`` as the lower bounds."""

    def assign_band(side: str) -> Column:
        count = F.coalesce(f"{side}_count", F.lit(0))
        return F.greatest(*[F.when(count >= start, start) for start in bands]).alias(
            f"{side}_band"
        )

    return (
        filter_evaluable(scored, prediction_col)
        .groupBy(assign_band("user"), assign_band("business"))
        .agg(
            F.count("*").alias("row_count"),
            rmse(prediction_col).alias("rmse"),
            mae(prediction_col).alias("mae"),
        )
    )


def calibration(
    scored: DataFrame, prediction_col: str, bin_width: float = 0.5
) -> DataFrame:
    """Compare predicted and actual stars per prediction bin. The range of bins is unbounded."""
    return (
        filter_evaluable(scored, prediction_col)
        .groupBy(
            (F.floor(round_stable(prediction_col) / bin_width) * bin_width).alias(
                "bin_start"
            )
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg(prediction_col).alias("mean_prediction"),
            F.avg("stars").alias("mean_stars"),
            rmse(prediction_col).alias("rmse"),
        )
    )


def worst_businesses(
    scored: DataFrame, prediction_col: str, limit: int = 100
) -> DataFrame:
    """Return the businesses with the highest total squared error. ``limit`` is applied before the ranking window."""
    business_errors = (
        filter_evaluable(scored, prediction_col)
        .filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(squared_error(prediction_col)).alias("squared_error"),
            F.avg(prediction_col).alias("mean_prediction"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    sort_keys = [round_stable("squared_error", 6).desc(), "business_id"]
    top_errors = business_errors.orderBy(*sort_keys).limit(limit)
    return top_errors.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def ranking_quality(scored: DataFrame, prediction_col: str, k: int = 10) -> DataFrame:
    """Compute NDCG@k of the predicted ranking for each user with at least two labelled rows."""
    rows = filter_labelled(scored).filter(F.col("user_id").isNotNull())
    rows = materialize(
        rows.select(
            "seq", "user_id", "stars", round_stable(prediction_col).alias("score")
        )
    )
    dcg = F.sum(F.greatest("stars", F.lit(0.0)) / F.log2(F.col("place") + 1))
    predicted_dcg = (
        top_k(rows, "user_id", [F.desc("score"), "seq"], k)
        .groupBy("user_id")
        .agg(dcg.alias("gain"), F.min_by("stars", "place").alias("top_stars"))
    )
    ideal_dcg = (
        top_k(rows, "user_id", [F.desc("stars")], k)
        .groupBy("user_id")
        .agg(dcg.alias("ideal_gain"))
    )
    counts = (
        rows.groupBy("user_id")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count >= 2")
    )
    return (
        counts.join(predicted_dcg, "user_id")
        .join(ideal_dcg, "user_id")
        .select(
            "user_id",
            "row_count",
            F.try_divide("gain", "ideal_gain").alias("ndcg"),
            "top_stars",
        )
    )


def filter_evaluable(scored: DataFrame, prediction_col: str) -> DataFrame:
    """Return the rows that have both a label and a prediction."""
    return filter_labelled(scored).filter(F.col(prediction_col).isNotNull())
