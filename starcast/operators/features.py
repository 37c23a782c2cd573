"""The model's 15 features: seven from the user profile and eight from the business profile."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import finite_or_null
from starcast.operators.ratings import PAIR
from starcast.plans.joins import lookup_each, materialize_if_large
from starcast.plans.ranking import latest
from starcast.sources.tables import ATTRIBUTES

# Maps each user feature to its source field in the profile.
USER_FEATURE_FIELDS = {
    "user_stars": "average_stars",
    "user_review_count": "review_count",
    "user_useful": "useful",
    "user_fans": "fans",
    "user_hot": "compliment_hot",
    "user_more": "compliment_more",
    "user_note": "compliment_note",
}
USER_FEATURES = tuple(USER_FEATURE_FIELDS)
BUSINESS_NUMERIC_FEATURES = ("business_stars", "business_review_count")
BUSINESS_CATEGORICAL_FEATURES = (
    "business_open",
    "noise_level",
    "outdoor_seating",
    "any_payment",
    "any_eating_option",
    "outside_env",
)
BUSINESS_FEATURES = BUSINESS_NUMERIC_FEATURES + BUSINESS_CATEGORICAL_FEATURES
AMBIENCE_FEATURES = ("noise_level", "outdoor_seating", "outside_env")
FEATURES = USER_FEATURES + BUSINESS_FEATURES

# Noise labels in ordinal encoding order, 0 to 3.
NOISE_LABELS = ("quiet", "average", "loud", "very_loud")
DATASETS = ("train", "holdout")


def derive_user_features(profiles: DataFrame) -> DataFrame:
    """Derive one feature row per user from the latest profile (highest ``seq``)."""
    features = [F.col(field).alias(name) for name, field in USER_FEATURE_FIELDS.items()]
    return _get_latest_profiles(profiles, "user_id", features)


def flatten_business_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile per business, with its attributes flattened into string columns."""
    attributes = [
        F.col("attributes")[attribute].alias(name)
        for attribute, name in ATTRIBUTES.items()
    ]
    return _get_latest_profiles(
        profiles, "business_id", ["stars", "review_count", "is_open", *attributes]
    )


def derive_business_features(profiles: DataFrame) -> DataFrame:
    """Derive one feature row per business from the latest profile (highest ``seq``).

    Only the string "true" (case-insensitive) sets a flag. Missing noise defaults to average; an unknown label encodes
    as null and counts as noisy. ``outside_env`` flags a business that is noisy or has outdoor seating, but not both.
    """

    def any_flag(*attributes: str) -> Column:
        values = [F.lower(F.col("attributes")[attribute]) for attribute in attributes]
        return F.when(F.lit("true").isin(*values), 1).otherwise(0)

    noise_label = F.coalesce("attributes.NoiseLevel", F.lit("average"))
    noise_level = (
        F.nullif(
            F.array_position(F.lit(list(NOISE_LABELS)), noise_label), F.lit(0)
        ).cast("int")
        - 1
    )
    is_noisy = F.when(noise_label.isin("quiet", "average"), 0).otherwise(1)
    outdoor_seating = any_flag("OutdoorSeating")
    features = [
        F.col("stars").alias("business_stars"),
        F.col("review_count").alias("business_review_count"),
        F.col("is_open").alias("business_open"),
        noise_level.alias("noise_level"),
        outdoor_seating.alias("outdoor_seating"),
        any_flag(
            "BusinessAcceptsCreditCards", "BusinessAcceptsBitcoin", "AcceptsInsurance"
        ).alias("any_payment"),
        any_flag("RestaurantsTakeOut", "RestaurantsDelivery", "DriveThru").alias(
            "any_eating_option"
        ),
        is_noisy.bitwiseXOR(outdoor_seating).alias("outside_env"),
    ]
    return _get_latest_profiles(profiles, "business_id", features)


@dataclass(frozen=True)
class Profiles:
    """User and business feature tables, with one row per entity."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def derive(cls, user_profiles: DataFrame, business_profiles: DataFrame) -> Self:
        return cls(
            materialize_if_large(derive_user_features(user_profiles)),
            materialize_if_large(derive_business_features(business_profiles)),
        )

    def attach(self, pairs: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Join the 15 features to each row. A missing profile yields nulls, not attribute defaults."""
        enriched = lookup_each(
            pairs, like=like, user_id=self.users, business_id=self.businesses
        )
        return enriched.select(*pairs.columns, *FEATURES)


def build_feature_rows(
    ratings: DataFrame, holdout: DataFrame, profiles: Profiles
) -> DataFrame:
    """Union the training and holdout rows, tagged by ``dataset``, and join features to both in the same way."""
    train_rows, holdout_rows = (
        df.select(
            F.lit(dataset).alias("dataset"),
            "seq",
            *PAIR,
            finite_or_null("stars").alias("stars")
        )
        for dataset, df in zip(DATASETS, (ratings, holdout), strict=True)
    )
    return profiles.attach(train_rows.union(holdout_rows))


def build_z_score_columns(
    df: DataFrame, columns: Sequence[Column]
) -> list[Column | None]:
    """Return a z-score expression per column, using its mean and standard deviation in ``df``, or None if constant.

    Missing and non-finite values are imputed with the mean, giving a z-score of 0.
    """
    finite_columns = [finite_or_null(column) for column in columns]
    stats = df.agg(
        *[F.struct(F.avg(column), F.stddev_pop(column)) for column in finite_columns]
    ).first()
    return [
        F.coalesce((column - mean) / stddev, F.lit(0.0)) if stddev else None
        for column, (mean, stddev) in zip(finite_columns, stats, strict=True)
    ]


def _get_latest_profiles(
    profiles: DataFrame, key: str, columns: Sequence[Column | str]
) -> DataFrame:
    return latest(
        profiles.filter(F.col(key).isNotNull()).select(key, "seq", *columns), key, "seq"
    ).drop("seq")
