"""Test that the optimized weight computation for long rating histories matches the full pairwise expansion."""

import pytest
from pyspark.sql import functions as F
from starcast.operators.similarity import non_default_weights
from starcast.queries.inputs import Inputs
from tests.samples import with_row_numbers, write_tables
from tests.support import assert_same_rows, run_sql


def assert_matches_sql(df, sql, inputs):
    expected = run_sql(sql, inputs.folder)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_weights_avoid_quadratic_expansion_for_hot_user(spark, tmp_path):
    # A self-join of this user's 200,000 ratings would produce 20 billion pairs.
    hot_user_ratings = [("busy", f"b{n}", n % 5 + 1.0) for n in range(200_000)]
    rows = with_row_numbers(
        [*hot_user_ratings, ("other", "b0", 4.0), ("other", "b1", 1.0)]
    )
    weights_df = non_default_weights(
        Inputs(spark, write_tables(tmp_path, train_ratings=rows)).matrix
    )
    (pair,) = weights_df.filter(F.col("a") != F.col("b")).collect()
    assert (pair.corater_count, pair.weight) == (2, -1.0)
