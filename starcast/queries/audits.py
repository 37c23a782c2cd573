"""Data quality checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits
from starcast.queries import shared_sql as sql
from starcast.queries.inputs import Inputs


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, out-of-range ratings, duplicates, missing profiles and overlap in training and holdout."""
    inputs = Inputs(spark, data_dir)
    return audits.integrity_report(
        inputs.read("train_ratings"), inputs.holdout, inputs.profiles
    )


INPUT_INTEGRITY_REPORT_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
    count(*) FILTER (user_id IS NULL OR business_id IS NULL) AS null_id_rows,
    count(*) FILTER (stars IS NULL OR NOT isfinite(stars)) AS missing_stars_rows,
    count(*) FILTER (isfinite(stars) AND stars NOT BETWEEN 1 AND 5) AS out_of_range_rows,
    count(user_id || business_id)
        - count(DISTINCT (user_id, business_id)) FILTER (user_id || business_id IS NOT NULL) AS repeated_pair_rows,
    count(user_id) FILTER (NOT EXISTS (FROM user_profiles p WHERE p.user_id = t.user_id)) AS no_user_profile_rows,
    count(business_id)
        FILTER (NOT EXISTS (FROM business_profiles p WHERE p.business_id = t.business_id)) AS no_business_profile_rows,
    count(*)
        FILTER (EXISTS (FROM {other} o WHERE o.user_id = t.user_id AND o.business_id = t.business_id))
        AS shared_pair_rows
FROM {table} t
"""
    for table, other in (
        ("train_ratings", "holdout_pairs"),
        ("holdout_pairs", "train_ratings"),
    )
)


def holdout_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout rows at risk of join fan-out from duplicate profiles or pairs, or concatenated ID collisions."""
    inputs = Inputs(spark, data_dir)
    return audits.find_fanout_risks(
        inputs.holdout, inputs.read("user_profiles"), inputs.read("business_profiles")
    )


HOLDOUT_FANOUT_CHECK_SQL = """
SELECT *, same_text_rows * greatest(user_profile_rows, 1) * greatest(business_profile_rows, 1) AS output_rows
FROM (
    SELECT seq, user_id, business_id,
        (SELECT count(*) FROM user_profiles p WHERE p.user_id = h.user_id) AS user_profile_rows,
        (SELECT count(*) FROM business_profiles p WHERE p.business_id = h.business_id) AS business_profile_rows,
        count(*) OVER (PARTITION BY user_id, business_id) AS same_pair_rows,
        count(*) OVER (PARTITION BY user_id || business_id) AS same_text_rows
    FROM holdout_pairs h WHERE user_id IS NOT NULL AND business_id IS NOT NULL
) WHERE output_rows > 1
"""


def profile_stars_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profile star averages with observed ratings to detect stale profiles and holdout label leakage."""
    inputs = Inputs(spark, data_dir)
    return audits.profile_stars_drift(inputs.ratings, inputs.holdout, inputs.profiles)


PROFILE_STARS_AUDIT_SQL = f"""
WITH {sql.USER_FEATURES}, {sql.BUSINESS_FEATURES},
counted AS (
    SELECT * FROM (SELECT *, true AS in_train FROM train_ratings UNION ALL SELECT *, false FROM holdout_pairs)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
),
sides AS (
    SELECT 'user' AS entity_type, user_id AS entity_id, user_stars AS profile_stars, stars, in_train
    FROM counted JOIN user_features USING (user_id)
    UNION ALL
    SELECT 'business', business_id, business_stars, stars, in_train
    FROM counted JOIN business_features USING (business_id)
)
SELECT entity_type, entity_id, profile_stars,
    count(*) FILTER (in_train) AS train_count, count(*) FILTER (NOT in_train) AS holdout_count,
    avg(stars) FILTER (in_train) AS train_mean, avg(stars) AS combined_mean,
    abs(train_mean - profile_stars) - abs(combined_mean - profile_stars) > 1e-9 AS closer_with_holdout
FROM sides WHERE isfinite(profile_stars) GROUP BY entity_type, entity_id, profile_stars HAVING train_count > 0
"""


def cold_start_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout users and businesses with no training ratings, and flag those with a profile to fall back on."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unrated_entities(inputs.ratings, inputs.holdout, inputs.profiles)


COLD_START_ENTITIES_SQL = f"WITH {sql.SCORES}" + "UNION ALL".join(f"""
SELECT '{side}' AS entity_type, {side}_id AS entity_id, count(*) AS holdout_rows,
    count(*) FILTER (route = 'new_both') AS both_new_rows,
    EXISTS (FROM {side}_profiles p WHERE p.{side}_id = s.{side}_id) AS has_profile
FROM scores s WHERE {side}_id IS NOT NULL AND {side}_count IS NULL GROUP BY {side}_id
""" for side in ("user", "business"))
