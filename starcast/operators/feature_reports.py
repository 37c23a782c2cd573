"""Reports on feature distributions, feature drift and how star ratings vary with the features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import finite_or_null, explode_rows
from starcast.operators.collaborative import aggregate_ratings_by_side
from starcast.operators.features import (
    BUSINESS_CATEGORICAL_FEATURES,
    DATASETS,
    FEATURES,
    Profiles,
)
from starcast.plans.joins import lookup
from starcast.plans.ranking import exclusive_prefix_sums
from starcast.plans.scratch import materialize
from starcast.session import create_local_dataframe


def summarize_features(feature_rows: DataFrame) -> DataFrame:
    """Summarise ``build_feature_rows`` output per dataset and feature: nulls, distribution and label correlation."""
    values = feature_rows.unpivot(
        ["dataset", "stars"], list(FEATURES), "feature", "value"
    ).select(
        "dataset",
        "feature",
        "stars",
        finite_or_null("value").alias("value"),
        F.lit(True).alias("is_row"),
    )
    # Placeholder rows keep empty datasets in the report.
    group_keys = [(dataset, feature) for dataset in DATASETS for feature in FEATURES]
    placeholders = create_local_dataframe(
        feature_rows.sparkSession, group_keys, "dataset string, feature string"
    )
    corr_denominator = F.sqrt(
        F.regr_sxx("stars", "value") * F.regr_syy("stars", "value")
    )
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("dataset", "feature")
        .agg(
            F.count("value").alias("present_rows"),
            (F.count("is_row") - F.count("value")).alias("missing_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.try_divide(F.regr_sxy("stars", "value"), corr_denominator).alias(
                "stars_correlation"
            ),
        )
    )


def stars_by_level(ratings: DataFrame, business_features: DataFrame) -> DataFrame:
    """Compute mean stars per level of each categorical business feature. Ratings are pre-aggregated by business."""
    levels = [
        {
            "feature": F.lit(name),
            "feature_level": F.coalesce(F.col(name).cast("string"), F.lit("missing")),
        }
        for name in BUSINESS_CATEGORICAL_FEATURES
    ]
    return (
        aggregate_ratings_by_side(ratings, "business")
        .join(business_features, "business_id", "left")
        .select(explode_rows(*levels), "business_count", "business_sum")
        .groupBy("feature", "feature_level")
        .agg(
            F.sum("business_count").alias("rating_count"),
            F.count("*").alias("business_count"),
            (F.sum("business_sum") / F.sum("business_count")).alias("mean_stars"),
        )
    )


def feature_drift(old: Profiles, new: Profiles) -> DataFrame:
    """Compare two snapshots per feature: missing values, Kolmogorov-Smirnov ``distance`` and shared ids that changed.

    The distance is exact: it is computed over all distinct values using a distributed cumulative count.
    """
    changes = materialize(
        _count_value_changes(old.users, new.users, "user_id").union(
            _count_value_changes(old.businesses, new.businesses, "business_id")
        )
    )

    def count_ids_where(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("ids"))), F.lit(0))

    placeholders = create_local_dataframe(
        changes.sparkSession, zip(FEATURES), "feature string"
    )
    counts = materialize(
        changes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            count_ids_where("old IS NOT NULL").alias("old_present"),
            count_ids_where("in_old AND old IS NULL").alias("old_missing"),
            count_ids_where("new IS NOT NULL").alias("new_present"),
            count_ids_where("in_new AND new IS NULL").alias("new_missing"),
            count_ids_where("in_old AND in_new").alias("shared_ids"),
            count_ids_where("in_old AND in_new AND old IS DISTINCT FROM new").alias(
                "changed_ids"
            ),
        )
    )
    by_value = (
        changes.unpivot(["feature", "ids"], ["old", "new"], "side", "value")
        .dropna()
        .groupBy("feature", "value")
    )
    value_counts = by_value.agg(
        count_ids_where("side = 'old'").alias("old"),
        count_ids_where("side = 'new'").alias("new"),
    )
    cumulative_counts = exclusive_prefix_sums(
        materialize(value_counts), "feature", "value", "old", "new"
    )
    cdf_diff = F.abs(
        F.try_divide("old", "old_present") - F.try_divide("new", "new_present")
    )
    distances = (
        lookup(cumulative_counts, counts, "feature")
        .groupBy("feature")
        .agg(F.max(cdf_diff).alias("distance"))
    )
    return counts.join(distances, "feature", "left").select(
        *counts.columns[:5], "distance", *counts.columns[5:]
    )


def _count_value_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Count ``ids`` by feature, ``old`` and ``new`` value, and presence in each snapshot."""
    features = old.drop(key).columns
    old, new = (
        df.select(key, F.struct(*features).alias(name))
        for df, name in ((old, "was"), (new, "is"))
    )
    values = [
        {
            "feature": F.lit(name),
            "old": finite_or_null(f"was.{name}"),
            "new": finite_or_null(f"is.{name}"),
        }
        for name in features
    ]
    presence_flags = F.isnotnull("was").alias("in_old"), F.isnotnull("is").alias(
        "in_new"
    )
    rows = old.join(new, key, "full").select(explode_rows(*values), *presence_flags)
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("ids"))
