"""Evaluation queries for collaborative filtering predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import metrics, validation
from starcast.operators.collaborative import with_cold_start_value
from starcast.operators.neighborhood import Neighborhood
from starcast.operators.ratings import filter_labelled, get_timestamped_events
from starcast.queries import shared_sql as sql
from starcast.queries.inputs import Inputs


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout labels in five unit-width bins covering [0, 5). Five-star ratings fall outside the bins."""
    return metrics.histogram(Inputs(spark, data_dir).holdout, metrics.label_counts())


LABEL_HISTOGRAM_SQL = """
SELECT bin::INT AS bin_start, (SELECT count(*) FROM holdout_pairs WHERE stars >= bin AND stars < bin + 1) AS row_count
FROM range(5) bins(bin)
"""


def cf_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absolute errors in five unit-width bins. The last bin has no upper bound."""
    return metrics.histogram(
        Inputs(spark, data_dir).cf_scores, metrics.error_counts("cf_prediction")
    )


CF_ERROR_HISTOGRAM_SQL = f"""
WITH {sql.ERRORS}
SELECT bin::INT AS bin_start, count(miss) AS row_count
FROM range(5) bins(bin) LEFT JOIN errors ON bin = least(floor(round(abs(miss), 9)), 4) GROUP BY bin
"""


def cf_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors across weighting variants and cold-start strategies, overall and per route."""
    inputs = Inputs(spark, data_dir)
    pearson_scores = Neighborhood(inputs.matrix).score(filter_labelled(inputs.holdout))
    variants = {
        "cf": F.col("cf_prediction"),
        "cf_cold_3": with_cold_start_value("cf_prediction", 3.0),
        "cf_pearson": F.col("pearson_prediction"),
        "means": F.col("fallback"),
        "overall_mean": F.col("overall_mean"),
    }
    scores = inputs.cf_scores.join(
        pearson_scores.select(
            "seq", F.col("cf_prediction").alias("pearson_prediction")
        ),
        "seq",
    )
    return metrics.errors_by_route(scores, variants)


CF_VARIANT_COMPARISON_SQL = f"""
WITH {sql.PEARSON_SCORES},
wide AS (
    SELECT route, stars, cf_prediction AS cf, if(route = 'warm', cf_prediction, 3) AS cf_cold_3,
        pearson_prediction AS cf_pearson, fallback AS means, overall_mean
    FROM pearson_scores WHERE isfinite(stars)
),
long AS (FROM wide UNPIVOT (score FOR variant IN (cf, cf_cold_3, cf_pearson, means, overall_mean)))
SELECT v.variant, r.route, count(score) AS row_count,
    sqrt(avg(pow(score - stars, 2))) AS rmse, avg(abs(score - stars)) AS mae
FROM unnest(['cf', 'cf_cold_3', 'cf_pearson', 'means', 'overall_mean']) v(variant)
JOIN unnest(['warm', 'new_user', 'new_business', 'new_both', 'all']) r(route) ON true
LEFT JOIN long ON long.variant = v.variant AND r.route IN (long.route, 'all')
GROUP BY ALL
"""


def cf_error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction error by the number of training ratings for the user and the business."""
    return metrics.errors_by_support(Inputs(spark, data_dir).cf_scores, "cf_prediction")


CF_ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.ERRORS}
SELECT list_max([n FOR n IN [0, 1, 5, 20, 100] IF n <= coalesce(user_count, 0)]) AS user_band,
    list_max([n FOR n IN [0, 1, 5, 20, 100] IF n <= coalesce(business_count, 0)]) AS business_band,
    count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY ALL
"""


def cf_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per prediction bin, including predictions outside the 1 to 5 range."""
    return metrics.calibration(Inputs(spark, data_dir).cf_scores, "cf_prediction")


CF_CALIBRATION_SQL = f"""
WITH {sql.ERRORS}
SELECT floor(round(cf_prediction, 9) * 2) / 2 AS bin_start, count(*) AS row_count,
    avg(cf_prediction) AS mean_prediction, avg(stars) AS mean_stars, sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL
"""


def cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation using only the training ratings."""
    return validation.cross_validate(Inputs(spark, data_dir).ratings)


CF_CROSS_VALIDATION_SQL = f"""
WITH {sql.RATINGS},
tests AS (SELECT *, ((seq % 5 + 5) % 5)::INT AS fold FROM ratings),
training AS (
    SELECT f.fold::INT AS fold, user_id, business_id, stars FROM tests t JOIN range(5) f(fold) ON t.fold <> f.fold
),
{sql.cf_scores(ratings="training", pairs="tests", per="fold")}
SELECT fold, count(*) AS test_rows, count(*) FILTER (route <> 'warm') AS cold_rows,
    sqrt(avg(pow(cf_prediction - stars, 2))) AS rmse, sqrt(avg(pow(overall_mean - stars, 2))) AS mean_rmse
FROM scores GROUP BY fold
"""


def cf_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user ranking metrics, including NDCG, over the holdout businesses."""
    return metrics.ranking_quality(Inputs(spark, data_dir).cf_scores, "cf_prediction")


CF_RANKING_QUALITY_SQL = f"""
WITH {sql.SCORES},
ranked AS (
    SELECT user_id, stars,
        row_number() OVER (PARTITION BY user_id ORDER BY round(cf_prediction, 9) DESC, seq) AS place,
        row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS ideal
    FROM scores WHERE user_id IS NOT NULL AND isfinite(stars)
)
SELECT user_id, count(*) AS row_count,
    sum(greatest(stars, 0) / log2(place + 1)) FILTER (place <= 10)
        / nullif(sum(greatest(stars, 0) / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg,
    arg_min(stars, place) AS top_stars
FROM ranked GROUP BY user_id HAVING row_count >= 2
"""


def cf_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed day by day to compare a nightly refresh against frozen statistics."""
    inputs = Inputs(spark, data_dir)
    return validation.daily_backtest(
        inputs.ratings, get_timestamped_events(inputs.read("rating_feed"))
    )


CF_DAILY_BACKTEST_SQL = f"""
WITH {sql.RATINGS}, {sql.EVENTS},
tests AS (SELECT * FROM feed_events WHERE rated_at IS NOT NULL),
known AS (
    SELECT d.rating_day, user_id, business_id, stars
    FROM (SELECT DISTINCT rating_day FROM tests) d
    JOIN (FROM ratings UNION ALL BY NAME FROM tests) r ON r.rating_day IS NULL OR r.rating_day < d.rating_day
),
{sql.cf_scores("frozen", pairs="tests")}, {sql.cf_scores("refreshed", "known", "tests", per="rating_day")}
SELECT r.rating_day, count(*) AS event_count, count(*) FILTER (r.route <> 'warm') AS cold_events,
    sqrt(avg(pow(f.cf_prediction - f.stars, 2))) AS frozen_rmse,
    sqrt(avg(pow(r.cf_prediction - r.stars, 2))) AS refreshed_rmse
FROM frozen f JOIN refreshed r USING (event_id) GROUP BY ALL
"""


def worst_predicted_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 businesses with the highest total squared error on the holdout set."""
    return metrics.worst_businesses(Inputs(spark, data_dir).cf_scores, "cf_prediction")


WORST_PREDICTED_BUSINESSES_SQL = f"""
WITH {sql.ERRORS}
SELECT (row_number() OVER (ORDER BY round(squared_error, 6) DESC, business_id))::INT AS place, *
FROM (
    SELECT business_id, count(*) AS row_count, sum(miss * miss) AS squared_error,
        avg(cf_prediction) AS mean_prediction, avg(stars) AS mean_stars
    FROM errors WHERE business_id IS NOT NULL GROUP BY business_id
) QUALIFY place <= 100
"""
