"""Test tree boosting against hand-computed and brute-force trees, and with shared passes and repartitioning."""

import uuid
from contextlib import closing
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starcast.boosting import rows as training_rows
from starcast.boosting.bins import MAX_BIN_EDGE, compute_bin_edges
from starcast.boosting.growth import TreeBatch
from starcast.boosting.ledger import to_node_table
from starcast.boosting.training import TrainingSpec, fit_boosted_trees
from starcast.operators.features import FEATURES
from starcast.operators.trees import (
    DEFAULT_TREE_SETTINGS,
    TreeModel,
    TreeSettings,
    materialize_training_examples,
)
from starcast.session import create_local_dataframe
from tests.plain_boosting import (
    replay_and_verify_fit,
    greedy_scores,
    collect_examples,
    sample_rows_and_features,
)
from tests.samples import INF, NAN, with_row_numbers
from tests.support import to_pandas, session_settings

FEATURE_NAMES = ["a", "b", "c", "d"]
ONE_SPLIT = TreeSettings(trees=1, depth=1, rate=0.5, row_share=1.0, feature_share=1.0)
SMALL_MODEL_SETTINGS = TreeSettings(
    trees=12, depth=2, rate=0.1, feature_share=0.75, batch=2
)


@pytest.fixture(scope="module")
def examples(spark):
    """Build training examples with four features (12 levels, 10% missing) and a label that depends on three."""
    rng = np.random.default_rng(5)
    values = rng.integers(-4, 8, (1500, 4)).astype(float)
    stars = (
        3
        + 0.2 * values[:, 0]
        + (values[:, 1] > 2) * (values[:, 2] < 0)
        + rng.normal(size=1500)
    )
    values[rng.random(values.shape) < 0.1] = NAN
    values[:20, 3] = [INF, -INF] * 10
    pdf = pd.DataFrame(values, columns=FEATURE_NAMES).assign(
        seq=range(1500), stars=stars
    )
    return materialize_training_examples(spark.createDataFrame(pdf), FEATURE_NAMES)


@pytest.fixture(scope="module")
def small_model(examples):
    return TreeModel.fit(examples, SMALL_MODEL_SETTINGS, FEATURE_NAMES)


def make_single_feature_df(spark, pairs):
    return create_local_dataframe(
        spark, with_row_numbers(pairs), "seq bigint, x double, stars double"
    )


def same_trees(first, second):
    return to_node_table(first.forest).equals(to_node_table(second.forest))


def test_single_split_matches_hand_computed_values(spark):
    # The mean is 3. Residuals sum to -5 for the three rows with x <= 2, and to 5 for the other four.
    train_df = make_single_feature_df(
        spark, [(1, 1), (1, 2), (2, 1), (3, 4), (4, 4), (None, 5), (NAN, 4)]
    )
    model = TreeModel.fit(train_df, ONE_SPLIT, ["x"])
    root, left, right = model.ledger(spark).orderBy("node_id").collect()
    assert root[:11] == (1, 0, "x", 2.0, False, 1, 2, 7, 0.0, 2, 3.0)
    assert (root.gain, root.leaf_value, root.base_value) == (
        pytest.approx(16 / 3 + 16 / 4),
        None,
        3.0,
    )
    assert left[7:13] == (3, -5.0, None, None, None, pytest.approx(0.5 * -4 / 3))
    assert right[7:13] == (4, 5.0, None, None, None, pytest.approx(0.5 * 4 / 4))
    test_df = make_single_feature_df(
        spark, [(x, 0) for x in (-1e12, 2, 2.01, 1e300, None, -INF)]
    )
    assert list(
        to_pandas(model.score(test_df).orderBy("seq")).model_prediction
    ) == pytest.approx([7 / 3] * 2 + [3.5] * 4)


@pytest.mark.parametrize(
    ("stars", "split"),
    [(1, (1.0, True)), (5, (1.0, False)), (30, (MAX_BIN_EDGE, False))],
)
def test_split_learns_best_direction_for_missing_values_or_isolates_them(
    spark, stars, split
):
    model = TreeModel.fit(
        make_single_feature_df(spark, [(1, 1), (2, 5), (None, stars)] * 10),
        ONE_SPLIT,
        ["x"],
    )
    assert (
        tuple(
            model.ledger(spark)
            .where("node_id = 0")
            .select("threshold", "missing_left")
            .first()
        )
        == split
    )


def test_residual_sums_within_l1_penalty_produce_single_zero_leaf(spark):
    model = TreeModel.fit(
        make_single_feature_df(spark, [(1, 2.5), (2, 3.5)]), ONE_SPLIT, ["x"]
    )
    assert [
        (node.feature, node.leaf_value) for node in model.ledger(spark).collect()
    ] == [(None, 0.0)]


@pytest.mark.parametrize(
    "changes", [{}, {"l1": 3.0, "l2": 5.0, "min_rows": 40, "min_gain": 2.0}]
)
def test_batch_size_one_matches_greedy_boosting(examples, changes):
    settings = replace(
        SMALL_MODEL_SETTINGS, trees=5, depth=3, rate=0.3, batch=1, **changes
    )
    scores_pdf = to_pandas(
        TreeModel.fit(examples, settings, FEATURE_NAMES).score(examples).orderBy("seq")
    )
    assert np.allclose(
        scores_pdf.model_prediction,
        greedy_scores(collect_examples(examples), FEATURE_NAMES, settings),
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "changes",
    [{"trees": 45, "depth": 4}, {"trees": 5, "depth": 9, "bins": 255, "l2": 1.0}],
)
def test_batched_node_sums_match_sequential_replay(spark, examples, changes):
    settings = TreeSettings(**changes)
    replay_and_verify_fit(
        to_pandas(TreeModel.fit(examples, settings, FEATURE_NAMES).ledger(spark)),
        collect_examples(examples),
        FEATURE_NAMES,
        settings,
    )


def test_trees_sample_rows_and_features_independently(examples):
    rows = collect_examples(examples)
    row_masks, features = zip(
        *[
            sample_rows_and_features(rows, FEATURES, DEFAULT_TREE_SETTINGS, tree)
            for tree in range(60)
        ],
        strict=True,
    )
    assert np.allclose(np.mean(row_masks, axis=1), 0.7, atol=0.05)
    assert np.allclose(np.corrcoef(row_masks), np.eye(60), atol=0.12)
    assert {len(set(names)) for names in features} == {9} and len(
        set(map(tuple, features))
    ) > 50


def test_bins_are_balanced_and_preserve_rare_values(spark):
    id_col = F.col("id")
    df = spark.range(3200).select(
        F.pow(1.01, id_col) - 50, (id_col == 0).cast("int"), F.lit(None).cast("int")
    )
    continuous_edges, rare_edges, null_edges = compute_bin_edges(
        df.toDF("spread", "rare", "absent"), ["spread", "rare", "absent"], 32
    )
    assert np.allclose(
        np.bincount(continuous_edges.searchsorted(1.01 ** np.arange(3200) - 50)),
        [100] * 32,
        atol=2,
    )
    assert (list(rare_edges), list(null_edges)) == ([0, MAX_BIN_EDGE], [MAX_BIN_EDGE])


def test_model_is_invariant_to_partitioning_arrow_batch_size_and_cache_eviction(
    spark, examples, small_model, monkeypatch
):
    for name, value in {
        "MAX_TASK_ROWS": 300,
        "DRIVER_FAN_IN": 2,
        "TASK_FAN_IN": 2,
    }.items():
        monkeypatch.setattr(training_rows, name, value)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}
    ):
        for (forest,) in fit_boosted_trees(
            examples.repartition(3, "a"),
            [TrainingSpec(SMALL_MODEL_SETTINGS, FEATURE_NAMES)],
        ):
            spark.catalog.clearCache()
    assert same_trees(TreeModel(forest), small_model)


def test_fit_all_with_row_filters_shares_passes_and_matches_individual_fits(
    examples, small_model, monkeypatch
):
    passes = []
    original_add_up = training_rows.TrainingRows.add_up
    monkeypatch.setattr(
        training_rows.TrainingRows,
        "add_up",
        lambda *args: passes.append(1) or original_add_up(*args),
    )
    monkeypatch.setattr(training_rows, "MAX_TASK_ROWS", 200)
    four_trees = replace(SMALL_MODEL_SETTINGS, trees=4)
    filtered_specs = [
        TrainingSpec(SMALL_MODEL_SETTINGS, FEATURE_NAMES, "a > 1"),
        TrainingSpec(four_trees, ["c", "b"], "a > 1"),
        TrainingSpec(four_trees, ["d"], "seq = 3"),
    ]
    full_model, *filtered_models = TreeModel.fit_all(
        examples, [TrainingSpec(SMALL_MODEL_SETTINGS, FEATURE_NAMES), *filtered_specs]
    )
    assert same_trees(full_model, small_model) and len(passes) == 6 * 3
    monkeypatch.undo()
    for model, spec in zip(filtered_models, filtered_specs, strict=True):
        assert same_trees(
            model,
            TreeModel.fit(examples.where(spec.where), spec.settings, spec.features),
        )
    with pytest.raises(ValueError, match="no ratings"):
        TreeModel.fit_all(
            examples,
            [
                TrainingSpec(SMALL_MODEL_SETTINGS, FEATURE_NAMES),
                TrainingSpec(SMALL_MODEL_SETTINGS, FEATURE_NAMES, "seq < 0"),
            ],
        )


def test_fit_all_matches_individual_fits_without_extra_spark_jobs(
    spark, examples, small_model
):
    def fit_and_count_jobs(specs):
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "a fit")
        return TreeModel.fit_all(examples, specs), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )

    other_specs = [
        TrainingSpec(replace(SMALL_MODEL_SETTINGS, row_share=0.5, l1=0.0), ["c", "a"]),
        TrainingSpec(replace(ONE_SPLIT, trees=3), FEATURE_NAMES),
    ]
    models, shared_job_count = fit_and_count_jobs(
        [TrainingSpec(SMALL_MODEL_SETTINGS, FEATURE_NAMES), *other_specs]
    )
    ((second,), single_job_count), ((third,), _) = (
        fit_and_count_jobs([spec]) for spec in other_specs
    )
    assert all(map(same_trees, models, [small_model, second, third]))
    assert shared_job_count == single_job_count <= 6 * 3 + 15
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize(
    "changes",
    [{"trees": 0}, {"depth": 13}, {"bins": 256}, {"row_share": 0.0}, {"l1": -1.0}],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError, match="Invalid tree settings"):
        TreeSettings(**changes)


def test_aggregation_combines_arrow_batches_into_blocks(spark, examples):
    def count_blocks(totals, keys, *_):
        totals += [1, len(keys)]

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        with closing(
            training_rows.TrainingRows(examples, [(FEATURE_NAMES, "true")], 32)
        ) as rows:
            assert list(
                rows.add_up({0: training_rows.RowAggregator(2, count_blocks)})[0]
            ) == [3, 1500]


def test_cross_validation_folds_are_balanced_across_cores(spark, examples, monkeypatch):
    def count_by_partition(totals, keys, *_):
        totals[TaskContext.get().partitionId()] += len(keys)

    monkeypatch.setattr(training_rows, "MIN_TASK_ROWS", 1)
    cores = spark.sparkContext.defaultParallelism
    fold_specs = [(FEATURE_NAMES, f"seq % 5 != {fold}") for fold in range(6)]
    with closing(training_rows.TrainingRows(examples, fold_specs, 32)) as rows:
        row_counts = sum(
            rows.add_up(
                dict.fromkeys(
                    range(6), training_rows.RowAggregator(cores, count_by_partition)
                )
            ).values()
        )
    assert row_counts.sum() == 7500 and row_counts.max() < 1.3 * 7500 / cores
