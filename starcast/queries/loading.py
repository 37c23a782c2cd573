"""Queries that load, validate and profile raw input lines."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import loading
from starcast.plans.scratch import output_folder
from starcast.queries import shared_sql as sql
from starcast.queries.inputs import Inputs
from starcast.sources.profile_lines import count_attribute_values


def load_training_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load training CSV lines into a typed table, skipping headers and quarantining invalid lines."""
    return loading.load_ratings(
        Inputs(spark, data_dir).read("train_lines"), output_folder(spark, output)
    )


LOAD_TRAINING_RATINGS_SQL = f"""
WITH {sql.TRAIN_CSV}
SELECT line_id, file_name, user_id, business_id, stars FROM train_csv WHERE verdict = 'accepted'
"""


def load_holdout_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load holdout CSV lines into a table of user-business pairs to score, with stars where present."""
    return loading.load_pairs(
        Inputs(spark, data_dir).read("holdout_lines"), output_folder(spark, output)
    )


LOAD_HOLDOUT_PAIRS_SQL = f"""
WITH {sql.HOLDOUT_CSV}
SELECT line_id, user_id, business_id, stars FROM holdout_csv WHERE verdict = 'accepted'
"""


def load_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the seven user features from JSON lines, keeping the latest record per user."""
    return loading.load_users(
        Inputs(spark, data_dir).read("user_lines"), output_folder(spark, output)
    )


LOAD_USER_PROFILES_SQL = f"WITH {sql.DELIVERED_USERS} SELECT * FROM delivered_users"


def load_business_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest JSON record per business, flattened to three numeric fields and eight attributes."""
    return loading.load_businesses(
        Inputs(spark, data_dir).read("business_lines"), output_folder(spark, output)
    )


LOAD_BUSINESS_PROFILES_SQL = (
    f"WITH {sql.DELIVERED_BUSINESSES} SELECT * FROM delivered_businesses"
)


def rejected_input_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every rejected line with its rejection reason, so the data provider can fix it."""
    return loading.validate_raw_inputs(
        Inputs(spark, data_dir).delivery, output_folder(spark, output)
    )


REJECTED_INPUT_LINES_SQL = f"""
WITH {sql.TRAIN_CSV}, {sql.HOLDOUT_CSV}, {sql.DELIVERED_USERS}, {sql.DELIVERED_BUSINESSES}
SELECT * FROM (
    SELECT 'train_lines' AS table_name, line_id, line, verdict AS reason FROM train_csv
    UNION ALL SELECT 'holdout_lines', line_id, line, verdict FROM holdout_csv
    UNION ALL SELECT 'user_lines', line_id, line, verdict FROM user_json
    UNION ALL SELECT 'business_lines', line_id, line, verdict FROM business_json
) WHERE reason NOT IN ('header', 'accepted')
"""


def attribute_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business attribute values in the raw input to detect schema drift and new spellings."""
    return count_attribute_values(Inputs(spark, data_dir).read("business_lines"))


ATTRIBUTE_VALUE_CENSUS_SQL = """
WITH found AS (SELECT try_cast(line AS JSON) -> '$.attributes' AS attributes FROM business_lines)
SELECT entry.key AS attribute,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(entry.type) END AS json_type,
    if(entry.type IN ('VARCHAR', 'BOOLEAN'), entry.value ->> '$', '') AS value_text,
    count(*) AS line_count
FROM found, json_each(attributes) entry WHERE json_type(attributes) = 'OBJECT' GROUP BY ALL
"""
