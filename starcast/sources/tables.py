"""The Parquet tables in a data directory and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Business attributes used by the model, mapped from profile field name to flattened column name.
ATTRIBUTES = {
    "BusinessAcceptsCreditCards": "credit_cards",
    "BusinessAcceptsBitcoin": "bitcoin",
    "AcceptsInsurance": "insurance",
    "RestaurantsTakeOut": "take_out",
    "RestaurantsDelivery": "delivery",
    "DriveThru": "drive_thru",
    "OutdoorSeating": "outdoor_seating",
    "NoiseLevel": "noise",
}

RATING_FIELDS = "user_id string, business_id string, stars double"
USER_FIELDS = (
    "user_id string, average_stars double, review_count bigint, useful bigint, fans bigint, "
    "compliment_hot bigint, compliment_more bigint, compliment_note bigint"
)
BUSINESS_FIELDS = (
    "business_id string, stars double, review_count bigint, is_open int, "
    f"attributes struct<{', '.join(name + ': string' for name in ATTRIBUTES)}>"
)

SCHEMAS = {
    "train_ratings": f"seq bigint, {RATING_FIELDS}",
    "holdout_pairs": f"seq bigint, {RATING_FIELDS}",
    "user_profiles": f"seq bigint, {USER_FIELDS}",
    "business_profiles": f"seq bigint, {BUSINESS_FIELDS}",
    "train_lines": "line_id bigint, file_name string, line string",
    "holdout_lines": "line_id bigint, line string",
    "user_lines": "line_id bigint, line string",
    "business_lines": "line_id bigint, line string",
    "rating_feed": f"event_id bigint, {RATING_FIELDS}, rated_at timestamp, received_at timestamp",
    "score_requests": (
        "request_id bigint, user_id string, business_id string, requested_at timestamp, received_at timestamp"
    ),
}

# Approximate input size per micro-batch when processing a backlog.
BATCH_BYTES = 8 * 1024**3


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader with a large ``maxFileAge``, since Spark skips week-old files by default."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


@dataclass(frozen=True)
class Tables:
    """Reader for a directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        reader = file_stream_reader(self.spark, batch_bytes).schema(SCHEMAS[name])
        # The file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{name}.{{parquet}}")
