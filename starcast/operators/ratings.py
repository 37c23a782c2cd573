"""Rating validation and aggregate statistics per user, per business and overall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import explode_entities, is_finite
from starcast.plans.copies import drop_copies
from starcast.plans.ranking import latest, number_within

PAIR = ["user_id", "business_id"]
OPPOSITE_SIDE = {"user": "business", "business": "user"}
BLOCK_SIZE = 1000
# A user likes a business if their latest rating of it has at least this many stars.
MIN_LIKE_STARS = 4.0


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def has_stars() -> Column:
    return F.col("stars").isNotNull() & is_finite("stars")


def is_valid_rating() -> Column:
    return has_both_ids() & has_stars()


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with both ids and finite stars. Duplicate pairs and out-of-range stars are retained."""
    return df.filter(is_valid_rating())


def filter_labelled(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a non-null, finite ``stars`` label."""
    return pairs.filter(has_stars())


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return valid rating events deduplicated by ``event_id``. Supports batch and streaming input."""
    return drop_copies(filter_valid_ratings(events), "event_id")


def get_timestamped_events(events: DataFrame) -> DataFrame:
    """Return valid, deduplicated events with a non-null ``rated_at``."""
    return deduplicate_events(events.filter(F.col("rated_at").isNotNull()))


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Return the latest ``seq`` and ``stars`` and the rating count, sum and variance per user-business pair."""
    return ratings.groupBy(*PAIR).agg(
        F.max("seq").alias("seq"),
        F.max_by("stars", "seq").alias("stars"),
        F.count("*").alias("rating_count"),
        F.sum("stars").alias("rating_sum"),
        F.var_pop("stars").alias("rating_variance"),
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    return pair_totals(ratings).select(*PAIR, "seq", "stars", "rating_count")


def latest_per_business(ratings: DataFrame) -> DataFrame:
    return latest(
        ratings.select("business_id", "seq", "user_id", "stars"), "business_id", "seq"
    )


def entity_stats(ratings: DataFrame, side: str) -> DataFrame:
    """Compute count, sum and mean per user or business; ``partner_count`` is the distinct count of the other side."""
    return (
        pair_totals(ratings)
        .groupBy(f"{side}_id")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.count("*").alias("partner_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .withColumn("rating_mean", F.col("rating_sum") / F.col("rating_count"))
    )


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Return one row with the size, global mean and density of the rating matrix, computed in a single scan."""
    entities = (
        pair_totals(ratings)
        .select(explode_entities(), "rating_count", "rating_sum")
        .groupBy("entity_type", "entity_id")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("rating_count").alias("ratings"),
            F.sum("rating_sum").alias("stars"),
        )
    )
    is_user = F.col("entity_type") == "user"
    totals = entities.agg(
        F.coalesce(F.sum(F.when(is_user, F.col("ratings"))), F.lit(0)).alias(
            "rating_count"
        ),
        F.count_if(is_user).alias("user_count"),
        F.count_if(~is_user).alias("business_count"),
        F.coalesce(F.sum(F.when(is_user, F.col("pairs"))), F.lit(0)).alias(
            "pair_count"
        ),
        F.sum(F.when(is_user, F.col("stars"))).alias("rating_sum"),
    )
    return totals.select(
        "*",
        F.try_divide("rating_sum", "rating_count").alias("rating_mean"),
        F.try_divide(
            "pair_count", F.col("user_count").cast("double") * F.col("business_count")
        ).alias("density"),
    )


def rater_blocks(ratings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Collect each business's distinct raters, sorted by id, into blocks of at most ``block_size``."""
    raters = ratings.select(*PAIR).distinct()
    blocks = _collect_blocks(
        raters, "business_id", "user_id", F.col("user_id"), block_size
    )
    return blocks.toDF("business_id", "block_number", "rater_count", "user_ids")


def business_blocks(ratings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Collect each user's distinct businesses, sorted by id, into blocks of at most ``block_size``."""
    blocks = _collect_blocks(
        ratings.select(*PAIR).distinct(),
        "user_id",
        "business_id",
        F.col("business_id"),
        block_size,
    )
    return blocks.toDF("user_id", "block_number", "business_count", "business_ids")


def history_blocks(ratings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Collect each user's ratings, in file order, into blocks of at most ``block_size``."""
    blocks = _collect_blocks(
        ratings, "user_id", "seq", F.struct("business_id", "stars"), block_size
    )
    return blocks.toDF("user_id", "block_number", "rating_count", "history")


def user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings and rated businesses into one row. Use ``history_blocks`` if they do not fit."""
    sorted_ratings = F.sort_array(
        F.collect_list(
            F.struct("seq", F.struct("business_id", "stars").alias("rating"))
        )
    )
    histories = ratings.groupBy("user_id").agg(
        sorted_ratings["rating"].alias("history")
    )
    return histories.withColumn(
        "business_ids", F.sort_array(F.array_distinct("history.business_id"))
    )


def _collect_blocks(
    df: DataFrame, group_col: str, order_col: str, element: Column, block_size: int
) -> DataFrame:
    block_number = F.floor((F.col("position") - 1) / block_size).cast("int")
    return (
        number_within(df, group_col, [order_col], "position")
        .groupBy(group_col, block_number, "group_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", element.alias("member"))))[
                "member"
            ]
        )
    )
