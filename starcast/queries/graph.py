"""Iterative algorithms on the bipartite user-business rating graph."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import baselines, graph
from starcast.queries import shared_sql as sql
from starcast.queries.inputs import Inputs


def _unroll_iterations(step_template: str) -> str:
    return ",".join(step_template.format(before=n, now=n + 1) for n in range(10))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and business biases jointly, adjusting each business for harsh or generous raters."""
    matrix = Inputs(spark, data_dir).matrix
    return matrix.as_entities(**baselines.fit_biases(matrix)).drop("edge_count")


_BIAS_STEP = """
businesses_{now} AS MATERIALIZED (
    SELECT business_id, count(*) AS rating_count, sum(centred - u.bias) / (5 + count(*)) AS bias
    FROM centred_ratings JOIN users_{before} u USING (user_id) GROUP BY business_id
),
users_{now} AS MATERIALIZED (
    SELECT user_id, count(*) AS rating_count, sum(centred - b.bias) / (5 + count(*)) AS bias
    FROM centred_ratings JOIN businesses_{now} b USING (business_id) GROUP BY user_id
)"""

BIAS_BASELINE_SQL = f"""
WITH {sql.RATINGS},
centred_ratings AS (SELECT user_id, business_id, stars - avg(stars) OVER () AS centred FROM ratings),
users_0 AS (SELECT DISTINCT user_id, 0e0 AS bias FROM ratings), {_unroll_iterations(_BIAS_STEP)}
SELECT 'user' AS entity_type, user_id AS entity_id, rating_count, bias FROM users_10
UNION ALL SELECT 'business', * FROM businesses_10
"""


def reliability_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean rating, down-weighting users with a high mean squared error."""
    return baselines.reliable_means(Inputs(spark, data_dir).matrix)


_RELIABILITY_STEP = """
businesses_{now} AS MATERIALIZED (
    SELECT business_id, count(*) AS rating_count, avg(stars) AS plain_mean,
        sum(weight * stars) / sum(weight) AS weighted_mean
    FROM ratings JOIN users_{before} USING (user_id) GROUP BY business_id
),
users_{now} AS MATERIALIZED (
    SELECT user_id, 1 / (1 + avg(pow(stars - weighted_mean, 2))) AS weight
    FROM ratings JOIN businesses_{now} USING (business_id) GROUP BY user_id
)"""

RELIABILITY_WEIGHTED_MEANS_SQL = f"""
WITH {sql.RATINGS}, users_0 AS (SELECT DISTINCT user_id, 1e0 AS weight FROM ratings), {_unroll_iterations(_RELIABILITY_STEP)}
SELECT * FROM businesses_10
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. Collaborative filtering has no signal across components."""
    return graph.components(Inputs(spark, data_dir).matrix)


RATING_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.RATINGS},
links AS (SELECT DISTINCT x.business_id AS a, y.business_id AS b FROM ratings x JOIN ratings y USING (user_id)),
lowest(business_id, component_id) USING KEY (business_id) AS (
    SELECT DISTINCT business_id, business_id FROM ratings
    UNION ALL
    SELECT b, min(sender.component_id)
    FROM lowest sender JOIN links ON a = sender.business_id JOIN recurring.lowest known ON known.business_id = b
    WHERE sender.component_id < known.component_id GROUP BY b
),
members AS (
    SELECT 'business' AS entity_type, business_id AS entity_id, component_id FROM lowest
    UNION SELECT 'user', user_id, component_id FROM ratings JOIN lowest USING (business_id)
)
SELECT *, count(*) FILTER (entity_type = 'user') OVER component AS component_users,
    count(*) FILTER (entity_type = 'business') OVER component AS component_businesses
FROM members WINDOW component AS (PARTITION BY component_id)
"""


def rating_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users and businesses, which represent local markets."""
    return graph.communities(Inputs(spark, data_dir).matrix)


def business_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank businesses by a PageRank-style random walk over positive ratings, for cold-start users."""
    return graph.walk_rank(Inputs(spark, data_dir).matrix)


_WALK_STEP = """
users_{now} AS MATERIALIZED (
    SELECT user_id, sum(score / liker_count) / count(*) AS share
    FROM likes JOIN businesses_{before} USING (business_id) GROUP BY user_id
),
businesses_{now} AS MATERIALIZED (
    SELECT business_id, count(*) AS liker_count, 0.15 * (FROM uniform) + 0.85 * sum(share) AS score
    FROM likes JOIN users_{now} USING (user_id) GROUP BY business_id
)"""

BUSINESS_WALK_RANK_SQL = f"""
WITH {sql.RATINGS}, {sql.CELLS},
likes AS (FROM cells WHERE stars >= 4),
uniform AS (SELECT 1 / count(DISTINCT business_id) FROM likes),
businesses_0 AS (SELECT business_id, count(*) AS liker_count, (FROM uniform) AS score FROM likes GROUP BY business_id),
{_unroll_iterations(_WALK_STEP)}
SELECT * FROM businesses_10
"""
