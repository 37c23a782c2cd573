"""Monitor the rating feed for drift from the stored training statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import squared_error, round_stable, utc_day
from starcast.jobs.artifacts import stored_filter
from starcast.operators.ratings import get_timestamped_events
from starcast.plans.joins import lookup
from starcast.sources.changelog import ChangeLog, Table
from starcast.sources.store import Store
from starcast.streaming.runner import StreamJob, write_changes

ERROR_WINDOWS = Table(
    "windows",
    "window_start timestamp, event_count bigint, cold_events bigint, squared_error double, rmse double",
    key="window_start",
)
SHIFT_ALERTS = Table(
    "alerts",
    "business_id string, rating_day date, event_count bigint, day_mean double, train_mean double, direction string",
    key=["business_id", "rating_day"],
    deleted_if="direction IS NULL",
)


def start_error_monitor(
    feed: DataFrame,
    ratings: DataFrame,
    output: str,
    interval: str | None = None,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> StreamJob:
    """Track the event count, cold-start count and equal-weight score's RMSE per sliding event-time window.

    Events are scored per micro-batch, where hot keys can be salted, and their sums are added to the stored totals.
    """
    spark = feed.sparkSession
    cf = stored_filter(Store(spark, f"{output}/fitted"), ratings)
    log = ChangeLog(spark, output, ERROR_WINDOWS)

    def update_windows(events: DataFrame) -> dict[str, DataFrame]:
        increments = cf.score(events).select(
            F.window("rated_at", window, slide)["start"].alias("window_start"),
            F.lit(1).alias("event_count"),
            (F.col("route") != "warm").cast("int").alias("cold_events"),
            squared_error("cf_prediction").alias("squared_error"),
        )
        sums = [
            F.sum(name).alias(name) for name in increments.drop("window_start").columns
        ]
        windows = (
            log.read(ERROR_WINDOWS)
            .drop("rmse")
            .unionByName(increments)
            .groupBy("window_start")
            .agg(*sums)
        )
        return {
            "windows": windows.withColumn(
                "rmse", F.sqrt(F.col("squared_error") / F.col("event_count"))
            )
        }

    query = write_changes(get_timestamped_events(feed), log, update_windows, interval)
    return StreamJob([query], lambda: log.read(ERROR_WINDOWS).drop("squared_error"))


def start_shift_alerts(
    feed: DataFrame,
    ratings: DataFrame,
    output: str,
    interval: str | None = None,
    min_events: int = 5,
    min_shift: float = 1.5,
) -> StreamJob:
    """Alert when a business's daily mean rating differs from its training mean by at least ``min_shift`` stars.

    Daily aggregates live in streaming state. Only alerts are stored, and they are deleted if later events clear them.
    """
    means = ratings.groupBy("business_id").agg(F.avg("stars").alias("train_mean"))
    store = Store(feed.sparkSession, f"{output}/fitted")
    log = ChangeLog(feed.sparkSession, output, SHIFT_ALERTS)
    fitted = store.resume(
        "means", lambda version: version.write_keyed("means", means, "business_id")
    )
    stored_means = fitted.read_keyed("means", "business_id")

    def detect_shifts(daily_stats: DataFrame) -> dict[str, DataFrame]:
        shift = round_stable(F.col("day_mean") - F.col("train_mean"))
        direction = F.when(shift <= -min_shift, "down").when(shift >= min_shift, "up")
        labeled = lookup(
            daily_stats, stored_means.rows_for(daily_stats), "business_id", "inner"
        ).withColumn("direction", direction)
        retracted = labeled.filter("direction IS NULL").join(
            log.read(SHIFT_ALERTS), SHIFT_ALERTS.key, "left_semi"
        )
        return {
            "alerts": labeled.filter("direction IS NOT NULL").unionByName(retracted)
        }

    eligible_days = (
        get_timestamped_events(feed)
        .groupBy("business_id", utc_day("rated_at").alias("rating_day"))
        .agg(F.count("*").alias("event_count"), F.avg("stars").alias("day_mean"))
        .filter(F.col("event_count") >= min_events)
    )
    return StreamJob(
        [write_changes(eligible_days, log, detect_shifts, interval)],
        lambda: log.read(SHIFT_ALERTS),
    )
