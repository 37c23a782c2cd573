"""Test that generated pairs match a plain join and are aggregated within their partition, without a shuffle."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcast.operators.similarity import (
    corater_stats,
    non_default_weights,
    similarity_table,
)
from starcast.plans import joins, pairing


def count_shuffles_after_pairing(df):
    """Count shuffles after the last row-expanding operator (Generate or Join) in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("Generate")[0].partition("Join")[0].count("Exchange")


def test_pairs_are_generated_once_and_colocated_by_partition_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    monkeypatch.setattr(pairing, "TASK_PAIRS", 100)
    df = spark.range(60).selectExpr(
        "id", "if(id < 40, 0, id % 5) AS key", "id % 23 AS rank", "id % 29 AS home"
    )
    left_df = df.withColumnRenamed("id", "a")
    right_df = df.filter("key != 3").withColumnRenamed("id", "b")
    actual = (
        pairing.ranked_pairs(left_df, right_df, "key")
        .select("a", "b", F.spark_partition_id())
        .collect()
    )
    right_rows = right_df.collect()
    expected = [
        (x.a, y.b)
        for x in left_df.collect()
        for y in right_rows
        if x.key == y.key and x.rank < y.rank
    ]
    assert sorted((a, b) for a, b, _ in actual) == expected
    assert len({(a % 29, partition_id) for a, _, partition_id in actual}) == len(
        {a % 29 for a, _ in expected}
    )
    assert len({partition_id for _, _, partition_id in actual}) > 8


def test_corater_stats_does_not_shuffle_pairs(awkward):
    assert count_shuffles_after_pairing(corater_stats(awkward.ratings)) == 0


def test_similarity_table_does_not_shuffle_pairs(awkward):
    assert count_shuffles_after_pairing(similarity_table(awkward.ratings)) == 0


@pytest.mark.usefixtures("no_broadcast")
def test_non_default_weights_does_not_shuffle_pairs(awkward):
    assert count_shuffles_after_pairing(non_default_weights(awkward.matrix)) == 0
