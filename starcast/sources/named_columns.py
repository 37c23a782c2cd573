"""Read holdout CSV files with any column order, resolving columns by name from each file's header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.parsing import decimal_number
from starcast.plans.joins import lookup
from starcast.plans.ranking import number_rows_by_run
from starcast.plans.scratch import materialize
from starcast.sources.rating_lines import ACCEPTED, HEADER
from starcast.sources.text_lines import with_file_metadata

REQUIRED_NAMES = ("user_id", "business_id")
OPTIONAL_NAMES = ("stars", "seq")

_COLUMN_NAMES = REQUIRED_NAMES + OPTIONAL_NAMES
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,]*+),'
_MAX_REPORTED_FILES = 5


class MissingColumn(ValueError):
    """Raised when a file's header is missing a required column."""


def read_pairs_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records from a file or directory, adding ``line_id`` in file order and each file's ``header``.

    Column names must match exactly. The first of any duplicate columns is used, and unknown columns are ignored.
    Quoted fields may contain commas, line breaks and doubled quotes. Files are therefore not splittable and each is
    read by one task, so supply a large holdout set as multiple files.

    IDs are returned unchanged, except that empty IDs become null. ``stars`` and ``seq`` are null if missing or not a
    finite number. Raises ``MissingColumn`` if a header lacks ``user_id`` or ``business_id``.
    """
    header_positions = _read_header_positions(spark, path)
    num_fields = (
        header_positions.agg(F.max(F.greatest(*map(_position, _COLUMN_NAMES)))).first()[
            0
        ]
        or 1
    )
    # An extra, never-selected column makes Spark accept any field count without marking records as malformed.
    schema = ", ".join(f"field_{index} string" for index in range(num_fields + 1))
    records = spark.read.schema(schema).csv(
        path, header=True, multiLine=True, escape='"', encoding="UTF-8"
    )
    file_rows = records.select(
        F.col("_metadata.file_path"), F.array(*records.columns[:-1])
    ).toDF("file_name", "fields")

    def get_field(name: str) -> Column:
        return F.get("fields", _position(name) - 1)

    return lookup(
        number_rows_by_run(file_rows, "file_name", "line_id"),
        header_positions,
        "file_name",
        "inner",
    ).select(
        "line_id",
        "file_name",
        "header",
        get_field("seq").try_cast("bigint").alias("seq"),
        *[get_field(name).alias(name) for name in REQUIRED_NAMES],
        decimal_number(get_field("stars")).alias("stars"),
    )


def judge_holdout_records(records: DataFrame) -> DataFrame:
    """Validate records from ``read_pairs_by_header``, adding a ``verdict`` and a reconstructed CSV ``line``.

    Verdict values and field order match ``judge_holdout_lines``.
    """
    user_id = F.col("user_id")
    business_id = F.col("business_id")
    status = (
        F.when((user_id == "user_id") & (business_id == "business_id"), HEADER)
        .when(user_id.isNull() | business_id.isNull(), "empty_id")
        .otherwise(ACCEPTED)
    )
    line = F.to_csv(F.struct(user_id, business_id, "stars"), {"escape": '"'}).alias(
        "line"
    )
    return records.select(
        "line_id", "file_name", line, *REQUIRED_NAMES, "stars", status.alias("verdict")
    )


def _read_header_positions(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's header and the 1-based position of each known column, or 0 if it is missing."""
    first_splits = with_file_metadata(spark.read.text(path)).filter("split_start = 0")
    numbered = first_splits.withColumn("number", F.monotonically_increasing_id())
    headers = numbered.groupBy("file_name").agg(
        F.min_by("line", "number").alias("header")
    )
    fields = F.regexp_extract_all(
        F.concat("header", F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    names = F.transform(fields, lambda text: F.regexp_replace(text, '^"(.*)"$', "$1"))
    positions = {
        f"{name}_position": F.array_position(names, name).cast("int")
        for name in _COLUMN_NAMES
    }
    header_positions = materialize(headers.withColumns(positions))
    if (
        invalid_files := header_positions.filter(
            F.least(*map(_position, REQUIRED_NAMES)) == 0
        )
        .orderBy("file_name")
        .take(_MAX_REPORTED_FILES)
    ):
        details = "; ".join(
            f"{file.file_name} starts with {file.header[:200]!r}"
            for file in invalid_files
        )
        raise MissingColumn(
            f"Every header must name {' and '.join(REQUIRED_NAMES)}, but {details}."
        )
    return header_positions


def _position(name: str) -> Column:
    return F.col(f"{name}_position")
