"""Test training data preparation for the stacked model."""

import pytest

from starcast.operators.collaborative import CollaborativeFilter
from starcast.operators.stacking import leave_one_out
from starcast.plans.scratch import materialize_all
from tests.support import assert_same_rows


@pytest.mark.usefixtures("no_broadcast")
def test_joining_features_with_aggregates_reduces_shuffles(awkward):
    def count_shuffles(df):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )

    fitted = CollaborativeFilter.fit(awkward.ratings)
    cf = CollaborativeFilter(*materialize_all(fitted.users, fitted.businesses))
    enriched_df = leave_one_out(cf, awkward.ratings, awkward.profiles)
    scores_df = leave_one_out(cf, awkward.ratings)
    assert (
        count_shuffles(enriched_df)
        == count_shuffles(scores_df)
        < count_shuffles(awkward.profiles.attach(scores_df))
    )
    assert_same_rows(
        enriched_df, awkward.profiles.attach(scores_df).select(*enriched_df.columns)
    )
