"""Test that approximate query results stay within their stated error bounds."""

import numpy as np
import pytest

from starcast.operators.duplicates import find_shared_audiences
from starcast.operators.ratings import PAIR, filter_labelled, filter_valid_ratings
from starcast.queries import estimates
from starcast.session import create_local_dataframe
from starcast.sources.store import Store
from tests.samples import RATING_SCHEMA, with_row_numbers
from tests.support import to_pandas


@pytest.fixture(params=["data", "awkward"])
def inputs(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, quantile):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_distinct_raters(spark, inputs, output):
    pairs_df = inputs.ratings.select(*PAIR).union(
        filter_valid_ratings(inputs.read("rating_feed")).select(*PAIR)
    )
    exact = to_pandas(pairs_df).groupby("business_id").user_id.nunique()
    estimated = to_pandas(
        estimates.approx_distinct_raters(spark, inputs.folder, output)
    ).set_index("business_id")
    assert set(estimated.index) == set(exact.index)
    assert (
        (estimated.rater_estimate[exact.index] - exact).abs()
        <= np.maximum(0.05 * exact, 1)
    ).all()
    assert to_pandas(Store(spark, output).read("train")).sketch.map(len).max() <= 17_000


def test_approx_feature_quantiles(spark, inputs):
    features_pdf = to_pandas(inputs.profiles.attach(inputs.ratings))
    cuts = estimates.approx_feature_quantiles(spark, inputs.folder).collect()
    assert len({(cut.feature, cut.cut_number) for cut in cuts}) == len(cuts) == 9 * 31
    for cut in cuts:
        values = features_pdf[cut.feature].to_numpy(float)
        assert cut.value_count == np.isfinite(values).sum()
        assert_near_rank(
            values[np.isfinite(values)], cut.cut_value, cut.cut_number / 32
        )


def test_approx_error_quantiles(spark, inputs):
    scores = to_pandas(filter_labelled(inputs.cf_scores))
    quantiles = estimates.approx_error_quantiles(spark, inputs.folder).collect()
    assert len(quantiles) == 4 * scores.route.nunique()
    for row in quantiles:
        errors = (
            (scores.cf_prediction - scores.stars)[scores.route == row.route]
            .abs()
            .to_numpy()
        )
        assert row.row_count == len(errors)
        assert_near_rank(
            errors.round(9), np.round(row.abs_error, 9), row.percentile / 100
        )


def test_approx_heavy_keys(spark, inputs):
    ratings = to_pandas(inputs.ratings)
    expected = {
        (side, entity_id, count, len(ratings))
        for side in ("user", "business")
        for entity_id, count in ratings[f"{side}_id"].value_counts().items()
        if count * 1000 >= len(ratings)
    }
    assert (
        set(map(tuple, estimates.approx_heavy_keys(spark, inputs.folder).collect()))
        == expected
    )


def test_bootstrap_interval_matches_normal_approximation(spark, data):
    scores = to_pandas(filter_labelled(data.cf_scores))
    squared_errors = (scores.cf_prediction - scores.stars) ** 2
    row = estimates.rmse_confidence_interval(spark, data.folder).first()
    assert (row.row_count, row.rmse) == (
        len(squared_errors),
        pytest.approx(np.sqrt(squared_errors.mean())),
    )
    margin = 0.98 * squared_errors.std() / (row.rmse * np.sqrt(len(squared_errors)))
    assert (row.rmse_low, row.rmse_high) == pytest.approx(
        (row.rmse - margin, row.rmse + margin), abs=margin / 2
    )


def test_confidence_interval_is_null_without_scores(spark, unrated_dir, awkward):
    row = estimates.rmse_confidence_interval(spark, unrated_dir).first()
    assert tuple(row) == (filter_labelled(awkward.holdout).count(), None, None, None)


@pytest.mark.usefixtures("no_broadcast")
def test_finds_small_shared_audiences_at_jaccard_threshold_despite_hot_user(spark):
    ratings = [
        (user, f"{prefix}{n}", 3.0)
        for n in range(300)
        for prefix in "ab"
        for user in (
            "busy",
            f"x{n}",
            f"y{n}",
            f"z{n}",
            f"{prefix}{n}-1",
            f"{prefix}{n}-2",
        )
    ]
    pairs_pdf = to_pandas(
        find_shared_audiences(
            create_local_dataframe(spark, with_row_numbers(ratings), RATING_SCHEMA)
        )
    )
    assert len(pairs_pdf) >= 294 and set(pairs_pdf.jaccard) == {0.5}
