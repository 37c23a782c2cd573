"""Aggregate statistics and lookup tables built from the training ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ratings
from starcast.operators.point_in_time import stats_at_receipt
from starcast.queries import shared_sql as sql
from starcast.queries.inputs import Inputs


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, sum and mean per user. The mean is the fallback score for a new business."""
    stats = ratings.entity_stats(Inputs(spark, data_dir).ratings, "user")
    return stats.withColumnRenamed("partner_count", "business_count")


USER_RATING_STATS_SQL = f"""
WITH {sql.RATINGS}
SELECT user_id, count(*) AS rating_count, count(DISTINCT business_id) AS business_count,
    sum(stars) AS rating_sum, avg(stars) AS rating_mean
FROM ratings GROUP BY user_id
"""


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, sum and mean per business. The mean is the baseline for every score."""
    stats = ratings.entity_stats(Inputs(spark, data_dir).ratings, "business")
    return stats.withColumnRenamed("partner_count", "rater_count")


BUSINESS_RATING_STATS_SQL = f"""
WITH {sql.RATINGS}
SELECT business_id, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count,
    sum(stars) AS rating_sum, avg(stars) AS rating_mean
FROM ratings GROUP BY business_id
"""


def global_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating matrix's size, density and mean (the fallback score when user and business are both new)."""
    return ratings.matrix_summary(Inputs(spark, data_dir).ratings)


GLOBAL_RATING_SUMMARY_SQL = f"""
WITH {sql.RATINGS}
SELECT count(*) AS rating_count, count(DISTINCT user_id) AS user_count, count(DISTINCT business_id) AS business_count,
    count(DISTINCT (user_id, business_id)) AS pair_count, sum(stars) AS rating_sum, avg(stars) AS rating_mean,
    pair_count / nullif(user_count * business_count, 0) AS density
FROM ratings
"""


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's full rating history and distinct rated businesses into one lookup record."""
    return ratings.user_histories(Inputs(spark, data_dir).ratings)


USER_RATING_HISTORY_SQL = f"""
WITH {sql.RATINGS}
SELECT user_id, list(struct_pack(business_id, stars) ORDER BY seq) AS history,
    list(DISTINCT business_id ORDER BY business_id) AS business_ids
FROM ratings GROUP BY user_id
"""


def user_history_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's full rating history in blocks of 1,000 to bound row size for hot keys."""
    return ratings.history_blocks(Inputs(spark, data_dir).ratings)


USER_HISTORY_BLOCKS_SQL = f"""
WITH {sql.RATINGS}
SELECT user_id, block_number, rating_count, list(struct_pack(business_id, stars) ORDER BY seq) AS history
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY user_id ORDER BY seq) - 1) // 1000)::INT AS block_number,
        count(*) OVER (PARTITION BY user_id) AS rating_count
    FROM ratings
) GROUP BY ALL
"""


def business_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each business's distinct raters in blocks of 1,000 to bound row size for hot keys."""
    return ratings.rater_blocks(Inputs(spark, data_dir).ratings)


BUSINESS_RATER_SETS_SQL = f"""
WITH {sql.RATINGS}, {sql.CELLS}
SELECT business_id, block_number, rater_count, list(user_id ORDER BY user_id) AS user_ids
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000)::INT AS block_number,
        count(*) OVER (PARTITION BY business_id) AS rater_count
    FROM cells
) GROUP BY ALL
"""


def user_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct businesses in blocks of 1,000 to bound row size for hot keys."""
    return ratings.business_blocks(Inputs(spark, data_dir).ratings)


USER_BUSINESS_SETS_SQL = f"""
WITH {sql.RATINGS}, {sql.CELLS}
SELECT user_id, block_number, business_count, list(business_id ORDER BY business_id) AS business_ids
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY user_id ORDER BY business_id) - 1) // 1000)::INT AS block_number,
        count(*) OVER (PARTITION BY user_id) AS business_count
    FROM cells
) GROUP BY ALL
"""


def request_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time rating statistics and the scoring route as of each request's arrival."""
    inputs = Inputs(spark, data_dir)
    events = ratings.deduplicate_events(inputs.read("rating_feed"))
    return stats_at_receipt(
        inputs.read("score_requests").distinct(), inputs.ratings, events
    )


REQUEST_TIME_STATS_SQL = f"""
WITH {sql.RATINGS}, {sql.EVENTS},
known AS (
    SELECT user_id, business_id, stars, coalesce(received_at, '-infinity') AS since
    FROM (FROM ratings UNION ALL BY NAME FROM feed_events)
)
SELECT request_id, user_id, business_id, user_count, user_mean, business_count, business_mean,
    (SELECT avg(stars) FROM known WHERE since < r.received_at) AS overall_mean,
    CASE WHEN user_count > 0 AND business_count > 0 THEN 'warm' WHEN business_count > 0 THEN 'new_user'
         WHEN user_count > 0 THEN 'new_business' ELSE 'new_both' END AS route
FROM (SELECT DISTINCT * FROM score_requests) r,
    LATERAL (
        SELECT count(*) AS user_count, avg(stars) AS user_mean
        FROM known k WHERE k.user_id = r.user_id AND since < r.received_at
    ),
    LATERAL (
        SELECT count(*) AS business_count, avg(stars) AS business_mean
        FROM known k WHERE k.business_id = r.business_id AND since < r.received_at
    )
"""


def last_rater_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last rating for each business in file order."""
    return ratings.latest_per_business(Inputs(spark, data_dir).ratings)


LAST_RATER_PER_BUSINESS_SQL = f"""
WITH {sql.RATINGS}
SELECT business_id, seq, user_id, stars FROM ratings QUALIFY seq = max(seq) OVER (PARTITION BY business_id)
"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the latest for each user-business pair."""
    return ratings.latest_per_pair(Inputs(spark, data_dir).ratings)


LATEST_RATINGS_SQL = f"""
WITH {sql.RATINGS}
SELECT user_id, business_id, seq, stars, count(*) OVER pair AS rating_count
FROM ratings WINDOW pair AS (PARTITION BY user_id, business_id) QUALIFY seq = max(seq) OVER pair
"""
