"""Point-in-time rating statistics that prevent data received later from leaking into an analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import explode_rows
from starcast.operators.collaborative import scoring_route
from starcast.operators.ratings import OPPOSITE_SIDE, PAIR
from starcast.plans.joins import HotKeys
from starcast.plans.ranking import exclusive_prefix_sums
from starcast.plans.scratch import materialize


def stats_at_receipt(
    requests: DataFrame, ratings: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each request's counts, means and route from all ratings plus the events received strictly before it.

    Ratings, events and requests form one timeline per user, per business and overall, with the ratings ordered
    first. Cumulative sums use a distributed sort, so a hot key's timeline is spread across many tasks.
    """
    scopes = {
        "user": F.col("user_id"),
        "business": F.col("business_id"),
        "overall": F.lit(""),
    }
    timeline_keys = explode_rows(
        *[
            {"scope": F.lit(scope), "entity_id": entity_id}
            for scope, entity_id in scopes.items()
        ]
    )
    requests = materialize(requests.select("request_id", *PAIR, "received_at"))
    records = ratings.select(*PAIR, "stars")
    for source in (events.select(*PAIR, "stars", "received_at"), requests):
        records = records.unionByName(source, allowMissingColumns=True)
    totals_by_time = materialize(
        records.select(timeline_keys, "received_at", "stars", "request_id")
        .filter(F.col("entity_id").isNotNull())
        .groupBy("scope", "entity_id", "received_at")
        .agg(
            F.count("stars").alias("count"),
            F.sum("stars").alias("sum"),
            F.count("request_id").alias("requests"),
        )
    )
    running_totals = exclusive_prefix_sums(
        totals_by_time, ["scope", "entity_id"], "received_at", "count", "sum"
    )
    totals_at_request = materialize(running_totals.filter("requests > 0"))

    join_keys = {side: [f"{side}_id", "received_at"] for side in OPPOSITE_SIDE} | {
        "overall": ["received_at"]
    }
    hot_keys = HotKeys(requests, *join_keys.values())
    enriched = requests
    for scope, key in join_keys.items():
        stat_cols = F.col("count").alias(f"{scope}_count"), F.try_divide(
            "sum", "count"
        ).alias(f"{scope}_mean")
        scope_totals = totals_at_request.filter(
            F.col("scope") == scope
        ).withColumnRenamed("entity_id", f"{scope}_id")
        enriched = hot_keys.lookup(
            enriched, scope_totals.select(*key, *stat_cols), key
        ).fillna({f"{scope}_count": 0})
    stat_cols = [
        f"{side}_{stat}" for side in OPPOSITE_SIDE for stat in ("count", "mean")
    ]
    return enriched.select(
        "request_id", *PAIR, *stat_cols, "overall_mean", scoring_route().alias("route")
    )
