"""Test trained models using holdout accuracy and reference computations."""

import inspect

import numpy as np
import pytest
from pyspark.sql import functions as F
from starcast.operators.collaborative import CollaborativeFilter
from starcast.operators.features import USER_FEATURES
from starcast.operators.segments import segment_users
from starcast.operators.stacking import leave_one_out
from starcast.operators.trees import (
    TreeModel,
    TreeSettings,
    materialize_training_examples,
)
from starcast.queries import catalog
from tests.support import TWO_TREES, assert_same_rows, to_pandas


def standardise(values, reference):
    values, reference = (
        np.where(np.isfinite(matrix), matrix, np.nan) for matrix in (values, reference)
    )
    std = np.nanstd(reference, axis=0)
    return np.nan_to_num(
        (values - np.nanmean(reference, axis=0)) / np.where(std > 0, std, np.nan)
    )


def test_reloaded_model_gives_same_scores_without_label_column(awkward, output):
    model = TreeModel.fit(
        materialize_training_examples(awkward.profiles.attach(awkward.ratings)),
        TWO_TREES,
        USER_FEATURES,
    )
    model.save(output)
    features_df = awkward.profiles.attach(awkward.holdout)
    assert_same_rows(
        TreeModel.load(output).score(features_df.drop("stars")),
        model.score(features_df).drop("stars"),
    )


def test_tree_fit_accepts_single_rating_and_rejects_empty_input(awkward):
    features_df = awkward.profiles.attach(awkward.ratings.where("user_id = 'lone'"))
    model = TreeModel.fit(
        materialize_training_examples(features_df), TreeSettings(trees=6)
    )
    assert np.isfinite(model.score(features_df).first().model_prediction)
    with pytest.raises(ValueError, match="no ratings"):
        TreeModel.fit(materialize_training_examples(features_df.where("stars < 0")))


def test_leave_one_out_scores_match_refitting_without_each_rating(awkward):
    ratings = to_pandas(awkward.ratings)
    for row in leave_one_out(
        CollaborativeFilter.fit(awkward.ratings), awkward.ratings
    ).collect():
        train = ratings[ratings.seq != row.seq]
        business_means, history = (
            train.groupby("business_id").stars.mean(),
            train[train.user_id == row.user_id],
        )
        business_mean = business_means.get(row.business_id, np.nan)
        warm_score = (
            business_mean
            + (history.stars - history.business_id.map(business_means)).mean()
        )
        expected = next(
            s
            for s in (
                warm_score,
                business_mean,
                history.stars.mean(),
                train.stars.mean(),
            )
            if not np.isnan(s)
        )
        assert row.cf_prediction == pytest.approx(expected)
        assert (row.user_count, row.business_count) == (
            len(history),
            (train.business_id == row.business_id).sum(),
        )


@pytest.mark.parametrize("points", [0, 1, 3, 9])
def test_segments_are_non_empty_when_most_users_are_identical(spark, points):
    stars_col = F.when(F.col("id") < points, F.pow(10, "id")).otherwise(1.0)
    constant_cols = [
        F.lit(None if name == "user_fans" else -1).cast("long").alias(name)
        for name in USER_FEATURES[1:]
    ]
    user_id = F.col("id").cast("string").alias("user_id")
    users_df = spark.range(500 * points).select(
        user_id, stars_col.alias("user_stars"), *constant_cols
    )
    assert {row.segment for row in segment_users(users_df).users.collect()} == set(
        range(min(points, 8))
    )
