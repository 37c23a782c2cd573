"""Data quality checks that detect bad input in the loaded tables before it affects a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import (
    EPSILON,
    explode_entities,
    is_finite,
    explode_rows,
)
from starcast.operators.features import Profiles
from starcast.operators.ratings import (
    OPPOSITE_SIDE,
    PAIR,
    has_both_ids,
    has_stars,
    filter_valid_ratings,
)
from starcast.plans.joins import HotKeys, lookup_each


def integrity_report(
    train_rows: DataFrame, holdout: DataFrame, profiles: Profiles
) -> DataFrame:
    """Count each type of data quality issue in the unfiltered training and holdout rows, with one row per table."""
    table_filters = {
        "train_ratings": F.col("in_train"),
        "holdout_pairs": ~F.col("in_train"),
    }
    checks = {
        "rows": F.lit(True),
        "missing": ~has_stars(),
        "out_of_range": has_stars() & ~F.col("stars").between(1, 5),
    }
    rows = train_rows.withColumn("in_train", F.lit(True)).unionByName(
        holdout.withColumn("in_train", F.lit(False))
    )
    pair_counts = rows.groupBy(*PAIR).agg(
        *[
            F.struct(
                *[
                    F.count_if(in_table & check).alias(name)
                    for name, check in checks.items()
                ]
            ).alias(table)
            for table, in_table in table_filters.items()
        ]
    )

    def sum_counts(count: Column, condition: Column | None = None) -> Column:
        return F.coalesce(
            F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
        )

    def build_report(table: str, other_table: str) -> Column:
        count = F.col(table)["rows"]
        return F.struct(
            F.lit(table).alias("table_name"),
            sum_counts(count).alias("row_count"),
            sum_counts(count, ~has_both_ids()).alias("null_id_rows"),
            sum_counts(F.col(table)["missing"]).alias("missing_stars_rows"),
            sum_counts(F.col(table)["out_of_range"]).alias("out_of_range_rows"),
            sum_counts(count - 1, has_both_ids() & (count > 0)).alias(
                "repeated_pair_rows"
            ),
            sum_counts(count, _lacks_profile("user")).alias("no_user_profile_rows"),
            sum_counts(count, _lacks_profile("business")).alias(
                "no_business_profile_rows"
            ),
            sum_counts(count, has_both_ids() & (F.col(other_table)["rows"] > 0)).alias(
                "shared_pair_rows"
            ),
        )

    reports = F.array(
        build_report("train_ratings", "holdout_pairs"),
        build_report("holdout_pairs", "train_ratings"),
    )
    return (
        _with_profile_flags(pair_counts, profiles, like=rows)
        .agg(reports.alias("reports"))
        .select(F.inline("reports"))
    )


def find_fanout_risks(
    holdout: DataFrame, user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Return the holdout rows that would fan out in a join on raw profiles or on concatenated ids."""
    rows = holdout.filter(has_both_ids()).select(
        "seq", *PAIR, F.concat(*PAIR).alias("joined_ids")
    )
    count_specs = {
        "user_profile_rows": (user_profiles, ["user_id"]),
        "business_profile_rows": (business_profiles, ["business_id"]),
        "same_pair_rows": (rows, PAIR),
        "same_text_rows": (rows, ["joined_ids"]),
    }
    hot_keys = HotKeys(rows, *[key for _, key in count_specs.values()])
    for name, (source, key) in count_specs.items():
        rows = hot_keys.lookup(
            rows, source.groupBy(*key).agg(F.count("*").alias(name)), key
        )
    profile_fanout = F.greatest("user_profile_rows", F.lit(1)) * F.greatest(
        "business_profile_rows", F.lit(1)
    )
    output_rows = F.col("same_text_rows") * profile_fanout
    risks = rows.fillna(0, list(count_specs)).select(
        "seq", *PAIR, *count_specs, output_rows.alias("output_rows")
    )
    return risks.filter("output_rows > 1")


def profile_stars_drift(
    ratings: DataFrame, holdout: DataFrame, profiles: Profiles
) -> DataFrame:
    """Compare each profile's average stars with the observed mean ratings.

    Profiles are used as supplied. If many fit better with the holdout included, its labels leak into the features.
    """
    in_train = F.col("in_train")
    rows = ratings.withColumn("in_train", F.lit(True)).unionByName(
        filter_valid_ratings(holdout).withColumn("in_train", F.lit(False))
    )
    observed_stats = (
        rows.select(explode_entities(), "in_train", "stars")
        .groupBy("entity_type", "entity_id")
        .agg(
            F.count_if(in_train).alias("train_count"),
            F.count_if(~in_train).alias("holdout_count"),
            F.avg(F.when(in_train, F.col("stars"))).alias("train_mean"),
            F.avg("stars").alias("combined_mean"),
        )
        .filter("train_count > 0")
    )
    profile_stars = (
        profiles.users.select(F.lit("user"), "user_id", "user_stars")
        .union(
            profiles.businesses.select(
                F.lit("business"), "business_id", "business_stars"
            )
        )
        .toDF("entity_type", "entity_id", "profile_stars")
        .filter(is_finite("profile_stars"))
    )
    improvement = F.abs(F.col("train_mean") - F.col("profile_stars")) - F.abs(
        F.col("combined_mean") - F.col("profile_stars")
    )
    return profile_stars.join(observed_stats, ["entity_type", "entity_id"]).withColumn(
        "closer_with_holdout", improvement > EPSILON
    )


def find_unrated_entities(
    ratings: DataFrame, holdout: DataFrame, profiles: Profiles
) -> DataFrame:
    """Return the holdout's cold-start users and businesses, with their row counts and whether they have a profile."""
    rated_flags = {
        f"{side}_id": ratings.groupBy(f"{side}_id").agg(
            F.lit(True).alias(f"{side}_rated")
        )
        for side in OPPOSITE_SIDE
    }
    is_new = {side: F.col(f"{side}_rated").isNull() for side in OPPOSITE_SIDE}
    cold_start_pairs = lookup_each(holdout.select("seq", *PAIR), **rated_flags).filter(
        is_new["user"] | is_new["business"]
    )
    entity_fields = [
        {
            "entity_type": F.lit(side),
            "entity_id": F.when(is_new[side], F.col(f"{side}_id")),
            "both_new": is_new[other_side],
            "has_profile": ~_lacks_profile(side),
        }
        for side, other_side in OPPOSITE_SIDE.items()
    ]
    return (
        _with_profile_flags(cold_start_pairs, profiles, like=holdout)
        .select(explode_rows(*entity_fields))
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_type", "entity_id")
        .agg(
            F.count("*").alias("holdout_rows"),
            F.count_if("both_new").alias("both_new_rows"),
            F.max("has_profile").alias("has_profile"),
        )
    )


def _with_profile_flags(
    pairs: DataFrame, profiles: Profiles, like: DataFrame
) -> DataFrame:
    return lookup_each(
        pairs,
        like=like,
        user_id=profiles.users.select("user_id", F.lit(True).alias("user_profile")),
        business_id=profiles.businesses.select(
            "business_id", F.lit(True).alias("business_profile")
        ),
    )


def _lacks_profile(side: str) -> Column:
    return F.col(f"{side}_id").isNotNull() & F.col(f"{side}_profile").isNull()
