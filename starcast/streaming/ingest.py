"""Ingest rating CSV files as they arrive in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.changelog import ChangeLog, Table
from starcast.sources.rating_lines import (
    ACCEPTED,
    HEADER,
    validate_training_lines,
    split_by_verdict,
)
from starcast.sources.tables import BATCH_BYTES, RATING_FIELDS, file_stream_reader
from starcast.sources.text_lines import with_file_metadata, number_lines
from starcast.streaming.runner import StreamJob, write_changes

INGESTED_RATINGS = Table(
    "ratings", f"line_id bigint, file_name string, {RATING_FIELDS}"
)
REJECTED_LINES = Table(
    "rejected", "line_id bigint, file_name string, line string, reason string"
)
FILE_LEDGER = Table(
    "ledger",
    "file_name string, header_lines bigint, accepted_lines bigint, rejected_lines bigint, stars_sum double",
)


def read_landing_files(
    spark: SparkSession,
    landing_dir: str,
    batch_bytes: int = BATCH_BYTES,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream lines from files under ``landing_dir``, recursively.

    Files must appear atomically. By default, any common line separator is recognized.
    """
    return with_file_metadata(
        file_stream_reader(spark, batch_bytes).text(
            landing_dir, lineSep=line_sep, recursiveFileLookup=True
        )
    )


def start_file_ingest(
    file_stream: DataFrame, output: str, interval: str | None = None
) -> StreamJob:
    """Append the ratings and rejected lines from ``read_landing_files``. The result is the ledger, one row per file.

    ``line_id`` keeps increasing across micro-batches, so it can serve as the ratings' ``seq``.
    """
    log = ChangeLog(
        file_stream.sparkSession, output, INGESTED_RATINGS, REJECTED_LINES, FILE_LEDGER
    )

    def ingest_batch(lines: DataFrame) -> dict[str, DataFrame]:
        line_offset = (
            log.read(FILE_LEDGER)
            .selectExpr("sum(header_lines + accepted_lines + rejected_lines)")
            .first()[0]
        )
        return _parse_batch(
            lines.withColumn("line_id", F.col("line_id") + (line_offset or 0))
        )

    query = write_changes(
        file_stream, log, ingest_batch, interval, capture=number_lines
    )
    return StreamJob([query], lambda: log.read(FILE_LEDGER))


def _parse_batch(lines: DataFrame) -> dict[str, DataFrame]:
    validated = validate_training_lines(lines)
    verdict = F.col("verdict")
    ledger = validated.groupBy("file_name").agg(
        F.count_if(verdict == HEADER).alias("header_lines"),
        F.count_if(verdict == ACCEPTED).alias("accepted_lines"),
        F.count_if(~verdict.isin(HEADER, ACCEPTED)).alias("rejected_lines"),
        F.sum(F.when(verdict == ACCEPTED, F.col("stars")).otherwise(0.0)).alias(
            "stars_sum"
        ),
    )
    accepted, rejected = split_by_verdict(validated)
    return {"ratings": accepted, "rejected": rejected, "ledger": ledger}
