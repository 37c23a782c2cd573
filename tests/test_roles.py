"""Test Pearson weights restricted to target-neighbour pairs."""

import pytest

from starcast.operators import similarity
from starcast.operators.matrix import RatingMatrix
from tests.support import assert_same_rows


@pytest.mark.parametrize("short_history", [0, 7, 512])
def test_role_filter_preserves_weights_and_replicates_only_long_histories(
    spark, monkeypatch, short_history
):
    columns = [
        "string(pmod(hash(id), 60)) user_id",
        "string(pmod(hash(id, 1), 16)) business_id",
    ]
    matrix = RatingMatrix.build(
        spark.range(500).selectExpr("id seq", *columns, "double(id % 5) stars")
    )
    roles_df = matrix.businesses.selectExpr(
        "business", "int(business_id) % 4 AS role"
    ).filter("role > 0")
    weights_df = similarity.non_default_weights(matrix)
    for side in "ab":
        weights_df = weights_df.join(roles_df.toDF(side, f"role_{side}"), side)
    expected_df = weights_df.filter("role_a | role_b = 3").select(
        "a", "b", "corater_count", "weight"
    )

    call_args = []
    original_ranked_pairs = similarity.ranked_pairs
    monkeypatch.setattr(
        similarity,
        "ranked_pairs",
        lambda *args: call_args.extend(args) or original_ranked_pairs(*args),
    )
    monkeypatch.setattr(similarity, "TILE_ROWS", short_history)
    assert not expected_df.isEmpty()
    assert_same_rows(
        similarity.non_default_weights(matrix, roles=roles_df), expected_df
    )
    assert short_history < 512 or call_args[1].count() < call_args[0].count()
