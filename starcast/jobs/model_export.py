"""Publish the tree model as plain tables for external scoring and auditing."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.boosting.ledger import NODE_TABLE_SCHEMA
from starcast.boosting.training import TrainingSpec
from starcast.functions.columns import EPSILON, finite_or_null, rmse
from starcast.jobs.fitting import fit_resumably
from starcast.operators.features import FEATURES, Profiles
from starcast.operators.metrics import require_row_count
from starcast.operators.ratings import PAIR
from starcast.operators.tree_nodes import NODE_FIELDS, node_table, score_with_nodes
from starcast.operators.trees import (
    DEFAULT_TREE_SETTINGS,
    TreeModel,
    TreeSettings,
    materialize_training_examples,
)
from starcast.plans.scratch import scratch_scope
from starcast.session import create_local_dataframe
from starcast.sources.store import Store, Version


def export_model(
    ratings: DataFrame,
    holdout: DataFrame,
    profiles: Profiles,
    output: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Publish ``nodes``, ``settings`` and a ``report`` with the holdout RMSE, and return the nodes.

    Nothing is published unless the reloaded node table reproduces the fitted model's score for every holdout row.
    If there are no ratings, the table is empty and no report is written.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark), Store(spark, output).new_version() as version:
        _write_settings(version, settings)
        if ratings.isEmpty():
            return version.write(
                "nodes", create_local_dataframe(spark, [], NODE_FIELDS)
            )
        model = TreeModel.fit(
            materialize_training_examples(profiles.attach(ratings)), settings
        )
        nodes_df = version.write("nodes", node_table(spark, model))
        scored_df = score_with_nodes(
            nodes_df, model.score(profiles.attach(holdout)), "exported"
        )
        report_df = scored_df.withColumn("stars", finite_or_null("stars")).agg(
            F.count_if(
                F.abs(F.col("exported") - F.col("model_prediction")) <= EPSILON
            ).alias("confirmed_rows"),
            rmse("exported").alias("holdout_rmse"),
        )
        require_row_count(
            version.write("report", report_df).first().confirmed_rows,
            holdout.count(),
            "confirmed scores",
        )
        return nodes_df


def publish_audited_model(
    ratings: DataFrame,
    holdout: DataFrame,
    profiles: Profiles,
    output: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Publish the ``model``, its ``settings``, the holdout ``scores`` and a ``report``, and return the node table.

    Completed trees are checkpointed under ``trees`` during training, and a rerun resumes from them. Scores come from
    the reloaded model. If there are no ratings, the node table is empty and no scores or report are written.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark), Store(spark, output).new_version() as version:
        _write_settings(version, settings)
        if ratings.isEmpty():
            return version.write(
                "model/nodes", create_local_dataframe(spark, [], NODE_TABLE_SCHEMA)
            )
        examples = materialize_training_examples(profiles.attach(ratings))
        model_path = f"{version.path}/model"
        fit_resumably(examples, [TrainingSpec(settings, FEATURES)], f"{output}/trees")[
            0
        ].save(model_path)
        model = TreeModel.load(model_path)
        scored_df = model.score(profiles.attach(holdout)).withColumn(
            "stars", finite_or_null("stars")
        )
        report_df = version.write(
            "scores", scored_df.select("seq", *PAIR, "stars", "model_prediction")
        ).agg(
            F.count("model_prediction").alias("scored_rows"),
            rmse(F.lit(model.forest.base_value)).alias("mean_rmse"),
            rmse("model_prediction").alias("holdout_rmse"),
        )
        require_row_count(
            version.write("report", report_df).first().scored_rows,
            holdout.count(),
            "scores",
        )
        return version.read("model/nodes")


def _write_settings(version: Version, settings: TreeSettings) -> None:
    setting_columns = [
        F.lit(value).alias(name) for name, value in asdict(settings).items()
    ]
    version.write(
        "settings", version.spark.range(1, numPartitions=1).select(*setting_columns)
    )
