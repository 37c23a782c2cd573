"""Queries for model features and feature reports."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.tables import publish_feature_table
from starcast.operators.feature_reports import (
    feature_drift,
    stars_by_level,
    summarize_features,
)
from starcast.operators.features import Profiles, build_feature_rows
from starcast.plans.scratch import output_folder
from starcast.queries import shared_sql as sql
from starcast.queries.inputs import Inputs
from starcast.sources.profile_lines import parse_business_lines, parse_user_lines


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features derived from each business's profile and nested attributes."""
    return Inputs(spark, data_dir).business_features


BUSINESS_FEATURES_SQL = f"WITH {sql.BUSINESS_FEATURES} SELECT * FROM business_features"


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return all training and holdout rows with their 15 features, partitioned by dataset."""
    inputs = Inputs(spark, data_dir)
    return publish_feature_table(
        inputs.ratings, inputs.holdout, inputs.profiles, output_folder(spark, output)
    )


FEATURE_TABLE_SQL = f"""
WITH {sql.RATINGS}, {sql.USER_FEATURES}, {sql.BUSINESS_FEATURES}
SELECT * FROM (
    SELECT 'train' AS dataset, seq, user_id, business_id, stars FROM ratings
    UNION ALL SELECT 'holdout', seq, user_id, business_id, if(isfinite(stars), stars, NULL) FROM holdout_pairs
)
LEFT JOIN user_features USING (user_id) LEFT JOIN business_features USING (business_id)
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's missing values, summary statistics and label correlation for training and holdout."""
    inputs = Inputs(spark, data_dir)
    return summarize_features(
        build_feature_rows(inputs.ratings, inputs.holdout, inputs.profiles)
    )


FEATURE_SUMMARY_SQL = f"""
WITH wide AS (
    SELECT dataset, stars, COLUMNS(* EXCLUDE (dataset, seq, user_id, business_id, stars))::DOUBLE
    FROM ({FEATURE_TABLE_SQL})
),
long AS (
    SELECT dataset, stars, feature, if(isfinite(raw), raw, NULL) AS x
    FROM wide UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (dataset, stars))))
)
SELECT dataset, feature, count(x) AS present_rows, count(*) - count(x) AS missing_rows,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value,
    if(isfinite(corr(x, stars)), corr(x, stars), NULL) AS stars_correlation
FROM long GROUP BY ALL
"""


def stars_by_business_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating for each level of the categorical business features, to guide feature selection."""
    inputs = Inputs(spark, data_dir)
    return stars_by_level(inputs.ratings, inputs.business_features)


STARS_BY_BUSINESS_FEATURE_SQL = f"""
WITH {sql.RATINGS}, {sql.BUSINESS_FEATURES}
SELECT feature, coalesce(level::VARCHAR, 'missing') AS feature_level,
    count(*) AS rating_count, count(DISTINCT business_id) AS business_count, avg(stars) AS mean_stars
FROM (FROM ratings LEFT JOIN business_features USING (business_id)) UNPIVOT INCLUDE NULLS (
    level FOR feature IN (business_open, noise_level, outdoor_seating, any_payment, any_eating_option, outside_env)
) GROUP BY ALL
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the loaded profiles and an incoming batch, to decide when to retrain."""
    inputs = Inputs(spark, data_dir)
    users = parse_user_lines(inputs.read("user_lines"))
    businesses = parse_business_lines(inputs.read("business_lines"))
    return feature_drift(
        inputs.profiles, Profiles.derive(users.accepted, businesses.accepted)
    )


def _unpivot_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key} AS id, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT {key}, COLUMNS(* EXCLUDE {key})::DOUBLE FROM {table})
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE {key})))"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH {sql.USER_FEATURES}, {sql.BUSINESS_FEATURES}, {sql.DELIVERED_USERS}, {sql.DELIVERED_BUSINESSES},
{sql.business_features_sql("delivered_features", "delivered_businesses")},
loaded AS ({_unpivot_sql("user_features", "user_id")} UNION ALL {_unpivot_sql("business_features", "business_id")}),
delivered AS ({_unpivot_sql("delivered_users", "user_id")} UNION ALL {_unpivot_sql("delivered_features", "business_id")}),
gaps AS (
    SELECT feature, abs(
        (SELECT avg((l.x <= v.x)::INT) FROM loaded l WHERE l.feature = v.feature)
        - (SELECT avg((d.x <= v.x)::INT) FROM delivered d WHERE d.feature = v.feature)
    ) AS gap
    FROM (SELECT feature, x FROM loaded UNION SELECT feature, x FROM delivered) v
)
SELECT feature, count(l.x) AS old_present, count(l.id) - count(l.x) AS old_missing,
    count(d.x) AS new_present, count(d.id) - count(d.x) AS new_missing, any_value(widest) AS distance,
    count(*) FILTER (l.id = d.id) AS shared_ids,
    count(*) FILTER (l.id = d.id AND l.x IS DISTINCT FROM d.x) AS changed_ids
FROM loaded l FULL JOIN delivered d USING (feature, id)
JOIN (SELECT feature, max(gap) AS widest FROM gaps GROUP BY ALL) USING (feature)
GROUP BY feature
"""
