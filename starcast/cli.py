"""Command-line interface: ``python -m starcast <command>``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from starcast.jobs.loading import BUSINESS_FILE, TRAIN_FILE, USER_FILE
from starcast.jobs.publishing import PREDICTIONS, Publisher
from starcast.jobs.scoring import FilterOptions, predict_from_files, score_cf_from_files
from starcast.operators.hybrid import MODEL_WEIGHT
from starcast.operators.trees import DEFAULT_TREE_SETTINGS, TreeSettings
from starcast.queries import catalog
from starcast.session import build_session
from starcast.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    result = predict_from_files(
        spark,
        options.data_folder,
        options.holdout,
        options.output,
        settings=_build_tree_settings(options),
        model_weight=options.model_weight,
        csv_files=options.csv_files,
        train_file=options.train_file,
        options=_build_filter_options(options),
    )
    result.report.show(truncate=False, vertical=True)
    print(f"Predictions: {result.csv_folder}")


def _score_cf(spark: SparkSession, options: argparse.Namespace) -> None:
    filter_options = _build_filter_options(options)
    score_cf_from_files(
        spark,
        options.train,
        options.holdout,
        options.output,
        filter_options,
        options.csv_files,
    )
    print(f"Predictions: {options.output}/{PREDICTIONS}")


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    print(f"Predictions: {Publisher(spark, options.output).place}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = catalog()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {}
    if "output" in query_params:
        kwargs["output"] = options.output
    if "settings" in query_params:
        kwargs["settings"] = _build_tree_settings(options)
    result_df = query(spark, options.data_dir, **kwargs)
    if options.output and "output" not in query_params:
        result_df = Store(spark, options.output).publish(result=result_df)["result"]
    result_df.show(truncate=40)


def _build_filter_options(options: argparse.Namespace) -> FilterOptions:
    return FilterOptions(
        options.weighting,
        options.cold_start,
        not options.no_header,
        options.holdout_by_header,
    )


def _build_tree_settings(options: argparse.Namespace) -> TreeSettings:
    overrides = {
        field.name: getattr(options, field.name) for field in fields(TreeSettings)
    }
    return replace(
        DEFAULT_TREE_SETTINGS,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    tree_parser = argparse.ArgumentParser(add_help=False)
    group = tree_parser.add_argument_group("tree settings")
    for field in fields(TreeSettings):
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=field.type,
            help=f"default: {field.default}",
        )

    file_parser = argparse.ArgumentParser(add_help=False)
    file_parser.add_argument(
        "--weighting",
        choices=("equal", "pearson"),
        default="equal",
        help="of a user's past ratings",
    )
    file_parser.add_argument(
        "--cold-start",
        type=float,
        help="collaborative score of new users and businesses; else means",
    )
    file_parser.add_argument(
        "--no-header",
        action="store_true",
        help="the training files start with a rating",
    )
    file_parser.add_argument(
        "--holdout-by-header",
        action="store_true",
        help="find the holdout's columns by their names",
    )
    file_parser.add_argument(
        "--csv-files", type=int, help="most CSV files to write; 1 gives a single file"
    )

    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict the stars a user would give a business."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    predict = subparsers.add_parser(
        "predict",
        parents=[tree_parser, file_parser],
        help="blend trees and collaborative filtering",
    )
    predict.add_argument(
        "data_folder", help=f"folder with {TRAIN_FILE}, {USER_FILE} and {BUSINESS_FILE}"
    )
    predict.add_argument("holdout", help="CSV of the pairs to score")
    predict.add_argument(
        "output", help="folder for the predictions, the report and the refused lines"
    )
    predict.add_argument(
        "--train-file", default=TRAIN_FILE, help="name or pattern of the training CSV"
    )
    predict.add_argument(
        "--model-weight",
        type=float,
        default=MODEL_WEIGHT,
        help="the trees' share of the blend",
    )
    predict.set_defaults(run=_predict)

    cf = subparsers.add_parser(
        "cf", parents=[file_parser], help="score by collaborative filtering alone"
    )
    cf.add_argument("train", help="CSV file or folder of training ratings")
    cf.add_argument("holdout", help="CSV of the pairs to score")
    cf.add_argument("output", help="folder for the scores and the refused lines")
    cf.set_defaults(run=_score_cf)

    query = subparsers.add_parser(
        "query", parents=[tree_parser], help="run a ready-made query on Parquet tables"
    )
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder of <table>.parquet")
    query.add_argument(
        "--output", help="folder for what the query stores, or else for its result"
    )
    query.set_defaults(run=_query)

    recover = subparsers.add_parser(
        "recover", help="finish publishing what a stopped run had completed"
    )
    recover.add_argument("output", help="that run's output folder")
    recover.set_defaults(run=_recover)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
