"""Common table expressions shared by the queries' DuckDB statements."""

RATINGS = """
ratings AS (
    SELECT * FROM train_ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
)"""

EVENTS = """
feed_events AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(rated_at))::DATE AS rating_day
    FROM rating_feed WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
)"""

CELLS = """
cells AS (SELECT user_id, business_id, arg_max(stars, seq) AS stars FROM ratings GROUP BY ALL)"""


def cf_scores(
    name: str = "scores",
    ratings: str = "ratings",
    pairs: str = "holdout_pairs",
    per: str = "",
) -> str:
    """Build CTEs that score pairs with equal weights. ``per`` is an optional grouping column in both inputs."""
    extra_key = f", {per}" if per else ""
    return f"""
{name}_businesses AS (
    SELECT business_id{extra_key}, count(*) AS business_count, avg(stars) AS business_mean FROM {ratings} GROUP BY ALL
),
{name}_users AS (
    SELECT user_id{extra_key}, count(*) AS user_count, avg(stars) AS user_mean, avg(stars - business_mean) AS user_offset
    FROM {ratings} JOIN {name}_businesses USING (business_id{extra_key}) GROUP BY ALL
),
{name} AS (
    SELECT *,
        coalesce(business_mean, user_mean, overall_mean) AS fallback,
        coalesce(business_mean + user_offset, fallback) AS cf_prediction,
        CASE WHEN user_count > 0 AND business_count > 0 THEN 'warm' WHEN business_count > 0 THEN 'new_user'
             WHEN user_count > 0 THEN 'new_business' ELSE 'new_both' END AS route
    FROM {pairs}
    LEFT JOIN {name}_users USING (user_id{extra_key})
    LEFT JOIN {name}_businesses USING (business_id{extra_key})
    LEFT JOIN (SELECT avg(stars) AS overall_mean{extra_key} FROM {ratings} GROUP BY ALL)
        {f"USING ({per})" if per else "ON true"}
)"""


SCORES = f"{RATINGS},{cf_scores()}"

ERRORS = f"""{SCORES},
errors AS (
    SELECT *, cf_prediction - stars AS miss FROM scores WHERE isfinite(stars) AND cf_prediction IS NOT NULL
)"""


def pair_weights(
    name: str = "weights",
    cells: str = "cells",
    entity: str = "business",
    join_entity: str = "user",
) -> str:
    """Build CTEs of centred sums and Pearson weights for each co-occurring ordered pair, including self-pairs."""
    return f"""
{name}_shared AS (
    SELECT x.{entity}_id AS a, y.{entity}_id AS b, x.stars AS stars_a, y.stars AS stars_b
    FROM {cells} x JOIN {cells} y USING ({join_entity}_id)
),
{name} AS (
    SELECT a, b, mean_a, mean_b, count(*) AS corater_count,
        sum(pow(stars_a - mean_a, 2)) AS squares_a,
        sum(pow(stars_b - mean_b, 2)) AS squares_b,
        sum((stars_a - mean_a) * (stars_b - mean_b)) AS cross_sum,
        CASE WHEN abs(cross_sum) <= 1e-9 THEN 1e-1 ELSE cross_sum / sqrt(squares_a * squares_b) END AS weight
    FROM {name}_shared
    JOIN (SELECT a, b, avg(stars_a) AS mean_a, avg(stars_b) AS mean_b FROM {name}_shared GROUP BY ALL) USING (a, b)
    GROUP BY a, b, mean_a, mean_b
)"""


NEIGHBORS = f"""{RATINGS},{CELLS},{pair_weights()},
neighbors AS (
    SELECT a AS business_id,
        (row_number() OVER (PARTITION BY a ORDER BY round(weight, 9) DESC, corater_count DESC, b))::INT AS place,
        b AS neighbor_id, corater_count, weight
    FROM weights WHERE a <> b AND corater_count >= 3 AND cross_sum > 1e-9 QUALIFY place <= 10
)"""

# CTEs for Pearson-weighted scores. Requires the ``ratings`` and ``scores`` CTEs.
PEARSON_STEPS = f"""{CELLS},{pair_weights()},
weighted AS (
    SELECT s.seq, r.seq AS rating_seq, r.business_id AS rated_business_id,
        coalesce(w.weight, 1e-1) AS weight, r.stars - m.business_mean AS deviation
    FROM scores s
    JOIN ratings r ON r.user_id = s.user_id
    JOIN scores_businesses m ON m.business_id = r.business_id
    LEFT JOIN weights w ON w.a = s.business_id AND w.b = r.business_id
    WHERE s.route = 'warm'
),
pearson_scores AS (
    SELECT *, coalesce(business_mean + shift, fallback) AS pearson_prediction
    FROM scores
    LEFT JOIN (SELECT seq, sum(weight * deviation) / sum(abs(weight)) AS shift FROM weighted GROUP BY seq) USING (seq)
)"""

PEARSON_SCORES = f"{SCORES},{PEARSON_STEPS}"

USER_FEATURES = """
user_features AS (
    SELECT user_id, average_stars AS user_stars, review_count AS user_review_count, useful AS user_useful,
        fans AS user_fans, compliment_hot AS user_hot, compliment_more AS user_more, compliment_note AS user_note
    FROM user_profiles WHERE user_id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
)"""


def business_features_sql(name: str, source_table: str) -> str:
    """Build a CTE that derives the eight business features from a table with flattened attributes."""
    return f"""
{name} AS (
    SELECT business_id, stars AS business_stars, review_count AS business_review_count, is_open AS business_open,
        CASE coalesce(noise, 'average')
            WHEN 'quiet' THEN 0 WHEN 'average' THEN 1 WHEN 'loud' THEN 2 WHEN 'very_loud' THEN 3 END AS noise_level,
        if(lower(f.outdoor_seating) = 'true', 1, 0) AS outdoor_seating,
        if('true' IN (lower(credit_cards), lower(bitcoin), lower(insurance)), 1, 0) AS any_payment,
        if('true' IN (lower(take_out), lower(delivery), lower(drive_thru)), 1, 0) AS any_eating_option,
        abs(if(noise_level <= 1, 0, 1) - if(lower(f.outdoor_seating) = 'true', 1, 0)) AS outside_env
    FROM {source_table} f
)"""


BUSINESS_FEATURES = f"""
flat_profiles AS (
    SELECT business_id, stars, review_count, is_open,
        attributes.BusinessAcceptsCreditCards AS credit_cards, attributes.BusinessAcceptsBitcoin AS bitcoin,
        attributes.AcceptsInsurance AS insurance, attributes.RestaurantsTakeOut AS take_out,
        attributes.RestaurantsDelivery AS delivery, attributes.DriveThru AS drive_thru,
        attributes.OutdoorSeating AS outdoor_seating, attributes.NoiseLevel AS noise
    FROM business_profiles WHERE business_id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY business_id)
),{business_features_sql("business_features", "flat_profiles")}"""


def _csv_lines(name: str, table: str, header_expr: str, min_fields: int) -> str:
    return rf"""
{name} AS (
    SELECT *,
        string_split(line, ',') AS fields, fields[1] AS user_id, fields[2] AS business_id,
        CASE WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(fields[3] AS DOUBLE)) THEN try_cast(fields[3] AS DOUBLE) END AS stars,
        CASE WHEN line = {header_expr} THEN 'header' WHEN trim(line, ' ') = '' THEN 'blank'
             WHEN len(fields) < {min_fields} THEN 'too_few_fields' WHEN '' IN (user_id, business_id) THEN 'empty_id'
             WHEN {min_fields} = 3 AND stars IS NULL THEN 'bad_stars' ELSE 'accepted' END AS verdict
    FROM {table}
)"""


def _json_lines(name: str, table: str, id_field: str) -> str:
    return f"""
{name}_json AS (
    SELECT *,
        try_cast(line AS JSON) AS record,
        CASE WHEN json_type(record, '$.{id_field}') = 'VARCHAR' THEN record ->> '$.{id_field}' END AS {id_field},
        CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
             WHEN coalesce({id_field}, '') = '' THEN 'no_id' ELSE 'accepted' END AS verdict
    FROM {table}
),
{name}_records AS (
    SELECT * FROM {name}_json WHERE verdict = 'accepted' QUALIFY line_id = max(line_id) OVER (PARTITION BY {id_field})
)"""


def _json_number(field: str, sql_type: str = "BIGINT") -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return f"if(json_type(record, '$.{field}') IN ({json_types}), try_cast(record ->> '$.{field}' AS {sql_type}), NULL)"


TRAIN_CSV = _csv_lines(
    "train_csv",
    "train_lines",
    "arg_min(line, line_id) OVER (PARTITION BY file_name)",
    3,
)

HEADERLESS_TRAIN_CSV = _csv_lines("train_csv", "train_lines", "NULL", 3)

HOLDOUT_CSV = _csv_lines(
    "holdout_csv", "holdout_lines", "'user_id,business_id,stars'", 2
)

DELIVERED_USERS = f"""{_json_lines("user", "user_lines", "user_id")},
delivered_users AS (
    SELECT user_id,
        {_json_number("average_stars", "DOUBLE")} AS user_stars,
        {_json_number("review_count")} AS user_review_count,
        {_json_number("useful")} AS user_useful,
        {_json_number("fans")} AS user_fans,
        {_json_number("compliment_hot")} AS user_hot,
        {_json_number("compliment_more")} AS user_more,
        {_json_number("compliment_note")} AS user_note
    FROM user_records
)"""

DELIVERED_BUSINESSES = f"""{_json_lines("business", "business_lines", "business_id")},
delivered_businesses AS (
    SELECT business_id,
        {_json_number("stars", "DOUBLE")} AS stars,
        {_json_number("review_count")} AS review_count,
        {_json_number("is_open", "INT")} AS is_open,
        record ->> '$.attributes.BusinessAcceptsCreditCards' AS credit_cards,
        record ->> '$.attributes.BusinessAcceptsBitcoin' AS bitcoin,
        record ->> '$.attributes.AcceptsInsurance' AS insurance,
        record ->> '$.attributes.RestaurantsTakeOut' AS take_out,
        record ->> '$.attributes.RestaurantsDelivery' AS delivery,
        record ->> '$.attributes.DriveThru' AS drive_thru,
        record ->> '$.attributes.OutdoorSeating' AS outdoor_seating,
        record ->> '$.attributes.NoiseLevel' AS noise
    FROM business_records
)"""
