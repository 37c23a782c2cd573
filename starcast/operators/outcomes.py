"""Match scoring requests to the next rating with a forward as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.columns import MICROS_PER_HOUR, hours_since_epoch
from starcast.operators.ratings import PAIR
from starcast.plans.joins import lookup
from starcast.plans.scratch import materialize

OUTCOME_HOURS = 72


def first_rating_after(
    requests: DataFrame, events: DataFrame, within_hours: int = OUTCOME_HOURS
) -> DataFrame:
    """Left-join each request to its pair's earliest event from ``requested_at`` to ``within_hours`` later.

    Requests and events form one timeline per pair, bucketed by hour. A request matches the next event in its own
    hour, or else the first in a later hour. This avoids join fan-out and single-task sorts for hot pairs.
    """
    request_times = requests.select(*PAIR, F.col("requested_at").alias("at")).dropna()
    event = F.struct("rated_at", "event_id", "stars").alias("event")
    rating_events = events.select(*PAIR, F.col("rated_at").alias("at"), event)
    timeline = materialize(
        rating_events.unionByName(request_times, allowMissingColumns=True)
        .groupBy(*PAIR, "at")
        .agg(
            F.min("event").alias("event"),
            F.bool_or(F.col("event").isNull()).alias("is_asked"),
        )
        .withColumn("hour", hours_since_epoch("at"))
    )
    rest_of_hour_window = (
        Window.partitionBy(*PAIR, "hour")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    later_hours_window = (
        Window.partitionBy(*PAIR)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_per_hour = timeline.groupBy(*PAIR, "hour").agg(F.min("event").alias("event"))
    later_events = first_per_hour.select(
        *PAIR, "hour", F.min("event").over(later_hours_window).alias("later_event")
    ).dropna()
    same_hour_matches = timeline.withColumn(
        "event", F.min("event").over(rest_of_hour_window)
    ).filter("is_asked")
    matches = (
        lookup(same_hour_matches, later_events, [*PAIR, "hour"], like=timeline)
        .select(
            *PAIR,
            F.col("at").alias("requested_at"),
            F.coalesce("event", "later_event").alias("event")
        )
        .filter(
            F.unix_micros("event.rated_at") - F.unix_micros("requested_at")
            <= within_hours * MICROS_PER_HOUR
        )
    )
    outcomes = lookup(requests, matches, [*PAIR, "requested_at"])
    return outcomes.select(
        "request_id", *PAIR, "event.event_id", "event.stars", "event.rated_at"
    )
