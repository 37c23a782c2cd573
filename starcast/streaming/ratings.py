"""Tables maintained from the rating feed: running statistics, latest ratings and daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import MICROS_PER_HOUR, explode_rows, utc_day
from starcast.operators.ratings import (
    PAIR,
    deduplicate_events,
    is_valid_rating,
    get_timestamped_events,
    filter_valid_ratings,
)
from starcast.plans.copies import drop_copies
from starcast.plans.joins import lookup
from starcast.sources.changelog import ChangeLog, Table
from starcast.sources.tables import SCHEMAS
from starcast.streaming.runner import StreamJob, start_table_sink

_ENTITY = ["entity_type", "entity_id"]

RATING_STATS = Table(
    "stats",
    "entity_type string, entity_id string, rating_count bigint, rating_sum double, rating_mean double",
    _ENTITY,
)
LATEST_RATINGS = Table(
    "ratings",
    "user_id string, business_id string, event_id bigint, stars double, rated_at timestamp",
    PAIR,
)
DAILY_RATINGS = Table(
    "days",
    "business_id string, rating_day date, rating_count bigint, mean_stars double, late_count bigint",
    key=["business_id", "rating_day"],
    split_by="rating_day",
)
QUARANTINED_EVENTS = Table("events", SCHEMAS["rating_feed"])


def start_rating_stats(
    feed: DataFrame, ratings: DataFrame, output: str, interval: str | None = None
) -> StreamJob:
    """Maintain the count, sum and mean per user, per business and overall ("all"), seeded from the training ratings."""
    log = ChangeLog(feed.sparkSession, output, RATING_STATS)
    mean = F.col("rating_sum") / F.col("rating_count")
    if log.is_empty():
        log.commit(0, stats=_entity_totals(ratings).withColumn("rating_mean", mean))
    initial_totals = log.store.versions()[0].read("stats").drop("rating_mean")

    def add_initial_totals(feed_totals: DataFrame) -> DataFrame:
        matched_totals = lookup(initial_totals, feed_totals, _ENTITY, "left_semi")
        totals = feed_totals.unionByName(matched_totals).groupBy(*_ENTITY)
        totals = totals.agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        return totals.withColumn("rating_mean", mean)

    return start_table_sink(
        _entity_totals(deduplicate_events(feed)),
        RATING_STATS,
        output,
        interval,
        add_initial_totals,
    )


def start_latest_ratings(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamJob:
    """Maintain the latest rating per user and business. Invalid rows are quarantined in the ``rejected`` subdirectory.

    The state holds the maximum (time, event id) per pair, so duplicates and older events have no effect.
    """
    latest = (
        filter_valid_ratings(feed)
        .groupBy(*PAIR)
        .agg(F.max(F.struct("rated_at", "event_id", "stars")).alias("event"))
    )
    job = start_table_sink(
        latest.select(*PAIR, "event.*"), LATEST_RATINGS, output, interval
    )
    return job.along_with(
        _start_quarantine(
            feed.filter(~is_valid_rating()), f"{output}/rejected", interval
        )
    )


def start_daily_ratings(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    late_after_hours: int = 24,
) -> StreamJob:
    """Maintain the rating count and mean per business and UTC day.

    Late events are counted separately and quarantined in the ``late`` subdirectory.
    """
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("rated_at")
        > late_after_hours * MICROS_PER_HOUR
    )
    daily_stats = (
        get_timestamped_events(feed)
        .groupBy("business_id", utc_day("rated_at").alias("rating_day"))
        .agg(
            F.count_if(~is_late).alias("rating_count"),
            F.avg(F.when(~is_late, F.col("stars"))).alias("mean_stars"),
            F.count_if(is_late).alias("late_count"),
        )
    )
    job = start_table_sink(daily_stats, DAILY_RATINGS, output, interval)
    return job.along_with(
        _start_quarantine(
            filter_valid_ratings(feed).filter(is_late), f"{output}/late", interval
        )
    )


def _start_quarantine(
    events: DataFrame, output: str, interval: str | None
) -> StreamJob:
    return start_table_sink(
        drop_copies(events, "event_id"), QUARANTINED_EVENTS, output, interval
    )


def _entity_totals(ratings: DataFrame) -> DataFrame:
    id_columns = {
        "user": F.col("user_id"),
        "business": F.col("business_id"),
        "all": F.lit(""),
    }
    entities = explode_rows(
        *[
            {"entity_type": F.lit(kind), "entity_id": column}
            for kind, column in id_columns.items()
        ]
    )
    return (
        ratings.select(entities, "stars")
        .groupBy(*_ENTITY)
        .agg(F.count("*").alias("rating_count"), F.sum("stars").alias("rating_sum"))
    )
