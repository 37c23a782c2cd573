"""Tests on a small synthetic dataset whose expected values can be verified by hand."""

import pytest
from pyspark.sql import functions as F

from starcast.functions.columns import rmse
from starcast.operators import metrics
from starcast.operators.feature_reports import summarize_features
from starcast.operators.features import (
    BUSINESS_FEATURES,
    USER_FEATURES,
    Profiles,
    build_feature_rows,
)
from starcast.operators.ratings import latest_per_business
from starcast.operators.similarity import similarity_table
from starcast.session import create_local_dataframe
from starcast.sources.tables import SCHEMAS
from tests.samples import RATING_SCHEMA, with_row_numbers
from tests.support import collect_tuples

HISTORIES = {
    "u1": {"A": 5, "B": 4, "C": 1},
    "u2": {"A": 3, "B": 2, "C": 5},
    "u3": {"A": 4, "B": 5, "D": 3},
    "u4": {"B": 3, "C": 2, "D": 3, "E": 5},
    "u5": {"E": 1},
}
# User ID, business ID, actual rating and mock model prediction.
HOLDOUT = [
    ("u4", "A", 4, 4.0),
    ("u3", "C", 2, 3.0),
    ("u1", "D", 5, 3.5),
    ("u5", "C", 5, 1.0),
    ("u9", "A", 5, 4.5),
    ("u1", "Z", 3, 3.0),
    ("u9", "Z", 1, 3.5),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (user, business, stars)
        for user, history in HISTORIES.items()
        for business, stars in history.items()
    ]
    return create_local_dataframe(spark, with_row_numbers(rows), RATING_SCHEMA)


@pytest.fixture(scope="module")
def holdout(spark):
    return create_local_dataframe(
        spark, with_row_numbers(HOLDOUT), f"{RATING_SCHEMA}, model_prediction double"
    )


@pytest.fixture(scope="module")
def profiles(spark):
    attributes = {
        "A": {
            "AcceptsInsurance": "True",
            "DriveThru": "TRUE",
            "NoiseLevel": "quiet",
            "OutdoorSeating": "true",
        },
        "B": {
            "BusinessAcceptsBitcoin": "True",
            "DriveThru": "None",
            "NoiseLevel": "loud",
            "OutdoorSeating": "True",
        },
        "C": None,
        "D": {
            "BusinessAcceptsCreditCards": "True",
            "RestaurantsTakeOut": "True",
            "NoiseLevel": "very_loud",
        },
        "E": {
            "RestaurantsDelivery": "True",
            "AcceptsInsurance": "True ",
            "NoiseLevel": "deafening",
        },
    }
    businesses = with_row_numbers(
        (business_id, 4.0, 10, 1, attrs) for business_id, attrs in attributes.items()
    )
    users = with_row_numbers(
        [("u1", 1.0, 1, 1, 1, 1, 1, 1), ("u1", 3.4, 30, 12, 2, 1, None, 3)]
    )
    return Profiles.derive(
        create_local_dataframe(spark, users, SCHEMAS["user_profiles"]),
        create_local_dataframe(spark, businesses, SCHEMAS["business_profiles"]),
    )


def collect_column(df, column_name):
    return [row[column_name] for row in df.orderBy("seq").collect()]


def test_similarity_uses_default_weight_for_single_co_rater_or_constant_ratings(
    ratings,
):
    weights = {
        row.business_a + row.business_b: row.weight
        for row in similarity_table(ratings).collect()
    }
    defaults = dict.fromkeys(["BD", "AD", "BE", "CD", "CE", "DE"], 0.1)
    assert weights == pytest.approx(
        {"AB": 0.654654, "AC": -1.0, "BC": -0.960769} | defaults, abs=1e-6
    )


def test_latest_per_business_returns_most_recent_rater(ratings):
    assert [row[2] for row in collect_tuples(latest_per_business(ratings))] == [
        "u3",
        "u4",
        "u4",
        "u4",
        "u5",
    ]


def test_derives_features_from_business_attributes(profiles):
    attribute_features_df = profiles.businesses.drop(
        "business_stars", "business_review_count", "business_open"
    )
    assert collect_tuples(attribute_features_df) == [
        ("A", 0, 1, 1, 1, 1),
        ("B", 2, 1, 1, 0, 0),
        ("C", 1, 0, 0, 0, 0),
        ("D", 3, 0, 1, 1, 1),
        ("E", None, 0, 0, 1, 1),
    ]


def test_attach_uses_entire_latest_profile_and_returns_nulls_for_missing_profile(
    profiles, holdout
):
    (row,) = (
        profiles.attach(holdout)
        .filter("user_id = 'u1' AND business_id = 'Z'")
        .collect()
    )
    assert [row[name] for name in USER_FEATURES] == [3.4, 30, 12, 2, 1, None, 3]
    assert [row[name] for name in BUSINESS_FEATURES] == [None] * 8


def test_feature_summary_includes_rows_for_empty_dataset(ratings, profiles):
    summary_df = summarize_features(
        build_feature_rows(ratings, ratings.filter(F.lit(False)), profiles)
    )
    holdout_stats_df = summary_df.filter("dataset = 'holdout'").drop(
        "dataset", "feature"
    )
    assert (
        collect_tuples(holdout_stats_df) == [(0, 0, None, None, None, None, None)] * 15
    )
