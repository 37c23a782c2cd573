"""Read text files as DataFrames of numbered lines for the CSV and JSON Lines parsers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.plans.ranking import number_rows_by_run


class ParseResult(NamedTuple):
    """The parsed records, and the raw rejected lines with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory's files in name order, as ``line_id``, ``file_name`` and ``line``."""
    return number_lines(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(located: DataFrame) -> DataFrame:
    """Assign a ``line_id`` in file order to rows from ``with_file_metadata``; large files are still read in parallel."""
    return number_rows_by_run(located, ["file_name", "split_start"], "line_id").select(
        "line_id", "file_name", "line"
    )
