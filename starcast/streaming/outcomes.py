"""Match each scoring request to the rating that followed it, regardless of arrival order."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import MICROS_PER_HOUR, hours_since_epoch
from starcast.operators.outcomes import OUTCOME_HOURS, first_rating_after
from starcast.operators.ratings import PAIR, filter_valid_ratings
from starcast.plans.joins import lookup, materialize_if_large
from starcast.plans.scratch import materialize
from starcast.sources.changelog import ChangeLog, Table
from starcast.sources.tables import RATING_FIELDS
from starcast.streaming.runner import StreamJob, write_changes
from starcast.streaming.serving import REQUEST_FIELDS

OUTCOMES = Table(
    "outcomes",
    f"{REQUEST_FIELDS}, event_id bigint, stars double, rated_at timestamp",
    "request_id",
)
_REQUESTS = Table(
    "requests", f"{REQUEST_FIELDS}, requested_at timestamp, day bigint", split_by="day"
)
_EVENTS = Table(
    "events",
    f"event_id bigint, {RATING_FIELDS}, rated_at timestamp, day bigint",
    split_by="day",
)


def start_request_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    within_hours: int = OUTCOME_HOURS,
) -> StreamJob:
    """Maintain one row per request with its earliest matching event so far.

    A stream-stream outer join would need a watermark and drop late rows, so both sides are stored partitioned by
    day instead. Each micro-batch matches its new requests, and any stored requests its events could affect, against
    all candidate events, reading only the relevant partitions. Duplicates do not change the outcomes.
    """
    log = ChangeLog(feed.sparkSession, output, OUTCOMES, _REQUESTS, _EVENTS)
    window_days = ceil(within_hours / 24)

    def read_day_partitions(
        table: Table, df: DataFrame, day_offsets: range
    ) -> DataFrame:
        days = {
            day + offset
            for (day,) in df.select("day").dropna().distinct().collect()
            for offset in day_offsets
        }
        return log.read(table).filter(F.col("day").isin(days))

    def match_requests(batch: DataFrame) -> dict[str, DataFrame]:
        new_requests = batch.filter("request_id IS NOT NULL").select(
            "request_id", *PAIR, "requested_at", "day"
        )
        new_events = batch.filter("event_id IS NOT NULL").select(
            "event_id", *PAIR, "stars", "rated_at", "day"
        )
        earliest = (
            F.unix_micros(F.min("rated_at")) - within_hours * MICROS_PER_HOUR
        ).alias("earliest")
        time_bounds = new_events.groupBy(*PAIR).agg(
            earliest, F.unix_micros(F.max("rated_at")).alias("latest")
        )
        candidates = lookup(
            read_day_partitions(_REQUESTS, new_events, range(-window_days, 1)),
            materialize_if_large(time_bounds),
            PAIR,
            "inner",
        )
        affected_requests = candidates.filter(
            "unix_micros(requested_at) BETWEEN earliest AND latest"
        ).select(*new_requests.columns)
        pending_requests = materialize(new_requests.union(affected_requests).distinct())
        events = read_day_partitions(
            _EVENTS, pending_requests, range(window_days + 1)
        ).union(new_events)
        outcomes = first_rating_after(pending_requests, events, within_hours)
        return {
            "requests": _partition_by_day(new_requests),
            "events": _partition_by_day(new_events),
            "outcomes": outcomes,
        }

    request_stream = requests.withColumn("day", hours_since_epoch("requested_at", 24))
    event_stream = (
        filter_valid_ratings(feed)
        .filter(F.col("rated_at").isNotNull())
        .withColumn("day", hours_since_epoch("rated_at", 24))
    )
    query = write_changes(
        request_stream.unionByName(event_stream, allowMissingColumns=True),
        log,
        match_requests,
        interval,
    )
    return StreamJob([query], lambda: log.read(OUTCOMES))


def _partition_by_day(df: DataFrame) -> DataFrame:
    """Deduplicate and rebalance by day so that each day is written to as few files as its size allows."""
    return df.distinct().hint("rebalance", "day")
