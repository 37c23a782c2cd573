"""Test the materialized rating matrix's aggregates and shuffle counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.operators import matrix as matrices
from starcast.operators.matrix import RatingMatrix
from tests.support import to_pandas


def make_ratings(spark, user_expr, business_expr):
    columns = [
        "id AS seq",
        f"string({user_expr}) AS user_id",
        f"string({business_expr}) AS business_id",
        "id % 9 / 2 AS stars",
    ]
    return spark.range(6000).selectExpr(*columns)


@pytest.mark.usefixtures("no_broadcast")
def test_ratings_are_shuffled_once_per_side(spark, monkeypatch):
    plans = []
    original_materialize = matrices.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(matrices, "materialize", materialize_spy)
    RatingMatrix.build(make_ratings(spark, "id % 1000", "id % 701"))
    assert [plan.count("Exchange") for plan in plans] == [
        1,
        1,
    ] and "user_id" not in plans[1].partition("FileScan")[0]


def test_aggregates_match_pandas_for_hot_and_regular_keys(spark):
    ratings_df = make_ratings(
        spark, "if(id % 4 = 0, -1, id % 500)", "if(id % 3 = 0, -1, id % 310)"
    )
    matrix = RatingMatrix.build(ratings_df)
    ratings_pdf = to_pandas(ratings_df)
    cells = to_pandas(matrix.cells)
    for side, other_side in (("user", "business"), ("business", "user")):
        expected_nodes = ratings_pdf.groupby(f"{side}_id").agg(
            {"seq": "max", f"{other_side}_id": "nunique", "stars": ["count", "sum"]}
        )
        nodes = to_pandas(matrix.nodes(side)).set_index(f"{side}_id").sort_index()
        assert np.array_equal(nodes, expected_nodes)
        cells = cells.merge(nodes.reset_index(), on=[side, f"{side}_degree"])
        assert np.allclose(
            cells[f"{side}_mean"], cells[f"{side}_sum"] / cells[f"{side}_count"]
        )
    expected_cells = (
        ratings_pdf.sort_values("seq")
        .groupby(["user_id", "business_id"])
        .stars.agg(["last", "count", "sum"])
    )
    actual_cells = cells.set_index(["user_id", "business_id"]).sort_index()
    assert np.array_equal(
        actual_cells[["stars", "rating_count", "rating_sum"]], expected_cells
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_ratings_map_to_correct_cells_despite_hash_collisions(
    awkward, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(matrices, "pair_hash", lambda: F.length("user_id"))
    ratings_pdf = to_pandas(awkward.ratings)
    matrix = awkward.matrix
    duplicates_pdf = ratings_pdf[
        ratings_pdf.duplicated(["user_id", "business_id"], keep=False)
    ]
    expected = duplicates_pdf.merge(to_pandas(matrix.keys("user"))).merge(
        to_pandas(matrix.keys("business"))
    )
    columns = ["seq", "user", "business", "stars"]
    actual = to_pandas(matrix.repeats(awkward.ratings))
    assert len(actual) and sorted(actual[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )
