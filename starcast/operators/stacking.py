"""Stacked model: boosted trees trained on the collaborative filtering score and the profile features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.collaborative import CollaborativeFilter, cf_score, mean_rating
from starcast.operators.features import FEATURES, Profiles
from starcast.operators.ratings import PAIR
from starcast.operators.trees import (
    TreeModel,
    TreeSettings,
    materialize_training_examples,
)
from starcast.plans.joins import lookup_each, with_group_aggregates
from starcast.plans.scratch import materialize_all

CF_FEATURES = ("cf_prediction", "user_count", "business_count")
# A leave-one-out score varies inversely with the held-out rating; deep trees with small leaves would exploit this leakage.
DEFAULT_STACKING_SETTINGS = TreeSettings(trees=200, depth=4, l2=20.0, min_rows=100)


def leave_one_out(
    cf: CollaborativeFilter, ratings: DataFrame, profiles: Profiles | None = None
) -> DataFrame:
    """Add the leave-one-out collaborative filtering score and counts to each rating.

    These are derived by subtracting the rating from the totals. Removing it changes the business mean, and
    therefore the deviations of the user's other ratings of that business.

    If ``profiles`` is given, its features are joined together with the totals, saving two shuffles of the ratings.
    """
    users, businesses = cf.users, cf.businesses
    if profiles:
        users, businesses = materialize_all(
            users.join(profiles.users, "user_id", "left"),
            businesses.join(profiles.businesses, "business_id", "left"),
        )
    with_counts = with_group_aggregates(ratings, PAIR, {"pair_count": F.count("*")})
    with_totals = lookup_each(
        with_counts, like=ratings, business_id=businesses, user_id=users
    )
    global_totals = cf.businesses.agg(
        F.struct(
            F.sum("business_sum").alias("sum"), F.sum("business_count").alias("count")
        )
    )
    enriched = with_totals.withColumns(
        {"repeats": F.col("pair_count") - 1, "all": global_totals.scalar()}
    )

    stars = F.col("stars")
    user_count = F.col("user_count") - 1
    business_count = F.col("business_count") - 1
    business_mean = F.try_divide(F.col("business_sum") - stars, business_count)
    deviation = (
        F.col("user_deviation")
        - (stars - mean_rating("business"))
        + F.coalesce(
            F.col("repeats") * (mean_rating("business") - business_mean), F.lit(0.0)
        )
    )
    score = cf_score(
        business_mean,
        F.try_divide(deviation, user_count),
        F.try_divide(F.col("user_sum") - stars, user_count),
        F.try_divide(F.col("all.sum") - stars, F.col("all.count") - 1),
    )
    return enriched.select(
        *ratings.columns,
        *(FEATURES if profiles else ()),
        score.alias("cf_prediction"),
        user_count.alias("user_count"),
        business_count.alias("business_count"),
    )


def score_stacked(
    ratings: DataFrame,
    profiles: Profiles,
    pairs: DataFrame,
    settings: TreeSettings = DEFAULT_STACKING_SETTINGS,
) -> DataFrame:
    """Fit the stacked model and add ``cf_prediction`` and the stacked ``prediction`` to each pair."""
    fitted = CollaborativeFilter.fit(ratings)
    cf = CollaborativeFilter(*materialize_all(fitted.users, fitted.businesses))
    features = FEATURES + CF_FEATURES
    examples = materialize_training_examples(
        leave_one_out(cf, ratings, profiles), features
    )
    model = TreeModel.fit(examples, settings, features)
    scored = (
        cf.score(pairs)
        .select(*pairs.columns, *CF_FEATURES)
        .fillna({"user_count": 0, "business_count": 0})
    )
    return model.score(profiles.attach(scored, like=pairs)).withColumnRenamed(
        "model_prediction", "prediction"
    )
