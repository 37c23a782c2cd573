"""Load raw input files into typed tables and quarantine rejected lines."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.features import derive_user_features, flatten_business_profiles
from starcast.operators.ratings import PAIR
from starcast.plans.scratch import scratch_scope
from starcast.session import run_concurrently
from starcast.sources.named_columns import judge_holdout_records, read_pairs_by_header
from starcast.sources.profile_lines import parse_business_lines, parse_user_lines
from starcast.sources.rating_lines import (
    judge_holdout_lines,
    validate_training_lines,
    parse_holdout_lines,
    parse_training_lines,
    materialize_and_split,
)
from starcast.sources.store import Store, Version
from starcast.sources.text_lines import ParseResult, read_lines

# Default names within the input data directory. Each may be a file or a directory of files.
TRAIN_FILE = "train.csv"
USER_FILE = "user.json"
BUSINESS_FILE = "business.json"


@dataclass(frozen=True)
class RawInputs:
    """The four pipeline inputs, as DataFrames of raw lines."""

    train_lines: DataFrame
    holdout_lines: DataFrame
    user_lines: DataFrame
    business_lines: DataFrame

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        data_folder: str,
        holdout_path: str,
        train_file: str = TRAIN_FILE,
        holdout_by_header: bool = False,
    ) -> Self:
        return cls(
            train_lines=read_lines(spark, f"{data_folder}/{train_file}"),
            holdout_lines=read_holdout(spark, holdout_path, holdout_by_header),
            user_lines=read_lines(spark, f"{data_folder}/{USER_FILE}"),
            business_lines=read_lines(spark, f"{data_folder}/{BUSINESS_FILE}"),
        )

    def parse(self, has_header: bool = True) -> dict[str, ParseResult]:
        return parse_csv_lines(self.train_lines, self.holdout_lines, has_header) | {
            "user_lines": parse_user_lines(self.user_lines),
            "business_lines": parse_business_lines(self.business_lines),
        }


def read_holdout(spark: SparkSession, path: str, by_header: bool = False) -> DataFrame:
    """Read the holdout set as raw lines for positional parsing, or as records with columns resolved by header name."""
    return read_pairs_by_header(spark, path) if by_header else read_lines(spark, path)


def parse_csv_lines(
    train_lines: DataFrame, holdout_lines: DataFrame, has_header: bool = True
) -> dict[str, ParseResult]:
    """Validate both CSV inputs, evaluating each line once. ``has_header`` applies only to the training files."""
    validate_holdout = (
        judge_holdout_lines
        if "line" in holdout_lines.columns
        else judge_holdout_records
    )
    train_result, holdout_result = run_concurrently(
        train_lines.sparkSession,
        lambda: materialize_and_split(validate_training_lines(train_lines, has_header)),
        lambda: materialize_and_split(validate_holdout(holdout_lines)),
    )
    return {"train_lines": train_result, "holdout_lines": holdout_result}


def as_rating_rows(parsed: ParseResult) -> DataFrame:
    """Project accepted CSV lines to the schema the operators expect, renaming ``line_id`` to ``seq``."""
    return parsed.accepted.select(F.col("line_id").alias("seq"), *PAIR, "stars")


def quarantine_rejected_lines(version: Version, **inputs: ParseResult) -> DataFrame:
    """Write each input's rejected lines to ``rejected/<input>`` and return their union, tagged with ``table_name``."""
    written_tables = version.write_all(
        **{f"rejected/{name}": parsed.rejected for name, parsed in inputs.items()}
    )
    tagged_dfs = [
        lines.select(F.lit(name).alias("table_name"), "line_id", "line", "reason")
        for name, lines in zip(inputs, written_tables.values(), strict=True)
    ]
    return reduce(DataFrame.union, tagged_dfs)


def validate_raw_inputs(raw_inputs: RawInputs, output: str) -> DataFrame:
    """Quarantine and return the rejected lines of all four inputs without loading the accepted rows."""
    with Store(raw_inputs.train_lines.sparkSession, output).new_version() as version:
        return quarantine_rejected_lines(version, **raw_inputs.parse())


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    return _publish("ratings", *parse_training_lines(lines), output)


def load_pairs(lines: DataFrame, output: str) -> DataFrame:
    return _publish("pairs", *parse_holdout_lines(lines), output)


def load_pairs_by_header(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load holdout CSV files with columns in any order. An invalid header leaves the previous load in place."""
    with scratch_scope(spark):
        return Store(spark, output).publish(pairs=read_pairs_by_header(spark, path))[
            "pairs"
        ]


def load_users(lines: DataFrame, output: str) -> DataFrame:
    accepted_df, rejected_df = parse_user_lines(lines)
    return _publish("users", derive_user_features(accepted_df), rejected_df, output)


def load_businesses(lines: DataFrame, output: str) -> DataFrame:
    accepted_df, rejected_df = parse_business_lines(lines)
    return _publish(
        "businesses", flatten_business_profiles(accepted_df), rejected_df, output
    )


def _publish(
    table_name: str, df: DataFrame, rejected_df: DataFrame, output: str
) -> DataFrame:
    return Store(df.sparkSession, output).publish(
        **{table_name: df}, rejected=rejected_df
    )[table_name]
