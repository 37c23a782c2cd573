"""Parse rating CSV lines with three positional fields. Quoting is not supported and extra fields are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from starcast.functions.parsing import decimal_number
from starcast.plans.joins import lookup, materialize_if_large
from starcast.plans.scratch import materialize
from starcast.sources.tables import RATING_FIELDS
from starcast.sources.text_lines import ParseResult

HOLDOUT_HEADER = "user_id,business_id,stars"
HEADER, ACCEPTED = "header", "accepted"


def validate_training_lines(lines: DataFrame, has_header: bool = True) -> DataFrame:
    """Add the parsed fields and a ``verdict`` column: header, accepted, or the rejection reason.

    Headers vary by data provider, so each file's first line and any repeats of it in that file count as headers.
    """
    if not has_header:
        return _validate_lines(
            lines.withColumn("header", F.lit(None)), needs_stars=True
        )
    headers = materialize_if_large(
        lines.groupBy("file_name").agg(F.min_by("line", "line_id").alias("header"))
    )
    return _validate_lines(
        lookup(lines, headers, "file_name").select(*lines.columns, "header"),
        needs_stars=True,
    )


def judge_holdout_lines(lines: DataFrame) -> DataFrame:
    """Validate holdout lines like ``validate_training_lines``, but with a fixed header and optional stars."""
    return _validate_lines(
        lines.withColumn("header", F.lit(HOLDOUT_HEADER)), needs_stars=False
    )


def split_by_verdict(validated: DataFrame) -> ParseResult:
    rejected = validated.filter(~F.col("verdict").isin(HEADER, ACCEPTED))
    return ParseResult(
        accepted=validated.filter(F.col("verdict") == ACCEPTED).drop("line", "verdict"),
        rejected=rejected.drop("user_id", "business_id", "stars").withColumnRenamed(
            "verdict", "reason"
        ),
    )


def materialize_and_split(validated: DataFrame) -> ParseResult:
    """Materialize before calling ``split_by_verdict``, so reading either result does not rerun validation."""
    rejected_line = F.when(~F.col("verdict").isin(HEADER, ACCEPTED), F.col("line"))
    return split_by_verdict(materialize(validated.withColumn("line", rejected_line)))


def parse_training_lines(lines: DataFrame, has_header: bool = True) -> ParseResult:
    return split_by_verdict(validate_training_lines(lines, has_header))


def parse_holdout_lines(lines: DataFrame) -> ParseResult:
    return split_by_verdict(judge_holdout_lines(lines))


def _validate_lines(lines: DataFrame, needs_stars: bool) -> DataFrame:
    schema = StructType.fromDDL(RATING_FIELDS)
    tokens = F.split("line", ",", len(schema) + 1)
    fields = {
        field.name: (
            decimal_number(F.get(tokens, index))
            if field.dataType == DoubleType()
            else F.get(tokens, index)
        )
        for index, field in enumerate(schema)
    }
    status = (
        F.when(F.col("line") == F.col("header"), HEADER)
        .when(F.trim("line") == "", "blank")
        .when(F.size(tokens) < (3 if needs_stars else 2), "too_few_fields")
        .when((F.col("user_id") == "") | (F.col("business_id") == ""), "empty_id")
        .when(F.lit(needs_stars) & F.col("stars").isNull(), "bad_stars")
        .otherwise(ACCEPTED)
    )
    return lines.withColumns(fields).withColumn("verdict", status).drop("header")
