"""Pearson similarity between businesses over their co-raters, or between users over co-rated businesses.

Similarity is derived from six sums per pair, the moments. They can be aggregated before the shuffle and updated
by subtraction, and are exact for whole and half stars, which keeps the zero-covariance check stable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.columns import EPSILON, explode_rows, round_stable
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import OPPOSITE_SIDE, PAIR, latest_per_pair
from starcast.plans.joins import TILE_ROWS, lookup
from starcast.plans.pairing import TASK, colocation_key, ranked_pairs
from starcast.plans.ranking import top_k
from starcast.plans.scratch import materialize

# Fallback weight for pairs with no co-raters or zero covariance.
DEFAULT_WEIGHT = 0.1

TARGET, NEIGHBOR = 1, 2

BUSINESS_PAIR = ["business_a", "business_b"]
MOMENTS = ("corater_count", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def centred_sum(first: str, second: str) -> Column:
    """Return the sum of products of deviations from the mean for two sides, each either "a" or "b"."""
    count = F.col("corater_count")
    return F.try_divide(
        count * F.col(f"sum_{first}{second}")
        - F.col(f"sum_{first}") * F.col(f"sum_{second}"),
        count,
    )


def correlation() -> Column:
    """Compute the Pearson correlation from the moments, or null where the covariance is zero."""
    cross_sum = centred_sum("a", "b")
    squares_product = centred_sum("a", "a") * centred_sum("b", "b")
    clamped = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), cross_sum / F.sqrt(squares_product))
    )
    return F.when((F.abs(cross_sum) > EPSILON) & (squares_product > 0), clamped)


def weight_or_default(weight: Column | str) -> Column:
    return F.coalesce(weight, F.lit(DEFAULT_WEIGHT))


def business_moments(cells: DataFrame, with_raters: bool = False) -> DataFrame:
    """Compute the moments of each co-rated business pair from materialized, deduplicated ratings.

    ``with_raters`` adds total rater counts as ``raters_a`` and ``raters_b``. Long user histories are split across tasks.
    """
    group_cols = ["business", "raters"] if with_raters else ["business"]
    ranked = _rank_by_rater_count(cells, "stars").select(
        "user", "rank", "home", "stars", *group_cols
    )
    pairs = ranked_pairs(
        *[_add_column_suffix(ranked, side, "user", "rank", "home") for side in "ab"],
        "user",
    )
    return _aggregate_canonical_pairs(
        pairs, _moment_terms(F.col("stars_a"), F.col("stars_b")), *group_cols
    )


def moment_deltas(cells: DataFrame) -> DataFrame:
    """Compute the moment deltas for ratings that change from ``old_stars`` (null if new) to ``stars``.

    ``cells`` must be materialized and contain the full history of every user with a changed rating.
    """
    is_changed = ~F.col("stars").eqNullSafe(F.col("old_stars"))
    ranked = _rank_by_rater_count(cells, "stars", "old_stars").drop("raters")
    # Join changed ratings to all others, and unchanged ratings only to changed ones.
    side_a, side_b = (
        _add_column_suffix(
            ranked.withColumn("changed", flag), side, "user", "changed", "rank", "home"
        )
        for side, flag in (
            ("a", is_changed),
            ("b", F.explode(F.array_distinct(F.array(F.lit(True), ~is_changed)))),
        )
    )
    pairs = ranked_pairs(side_a, side_b, ["user", "changed"])
    new_terms = _moment_terms(F.col("stars_a"), F.col("stars_b"))
    old_terms = _moment_terms_or_zero(F.col("old_stars_a"), F.col("old_stars_b"))
    return _aggregate_canonical_pairs(
        pairs, {name: new_terms[name] - old_terms[name] for name in MOMENTS}, "business"
    )


def corater_stats(ratings: DataFrame) -> DataFrame:
    """Compute rater overlap, means and centred sums for each co-rated business pair."""

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) > EPSILON, value).otherwise(0.0)

    return business_moments(_materialize_cells(ratings), with_raters=True).select(
        *BUSINESS_PAIR,
        "corater_count",
        (F.col("raters_a") + F.col("raters_b") - F.col("corater_count")).alias(
            "union_count"
        ),
        (F.col("sum_a") / F.col("corater_count")).alias("mean_a"),
        (F.col("sum_b") / F.col("corater_count")).alias("mean_b"),
        snap_to_zero(centred_sum("a", "a")).alias("squares_a"),
        snap_to_zero(centred_sum("b", "b")).alias("squares_b"),
        snap_to_zero(centred_sum("a", "b")).alias("cross_sum"),
    )


def similarity_table(ratings: DataFrame) -> DataFrame:
    """Return the similarity weight of each co-rated business pair, flagging those that use the default."""
    correlations = business_moments(_materialize_cells(ratings)).withColumn(
        "correlation", correlation()
    )
    return correlations.select(
        *BUSINESS_PAIR,
        "corater_count",
        weight_or_default("correlation").alias("weight"),
        F.col("correlation").isNull().alias("is_default"),
    )


def non_default_weights(
    matrix: RatingMatrix, side: str = "business", roles: DataFrame | None = None
) -> DataFrame:
    """Return keys ``a`` and ``b``, ``corater_count`` and ``weight`` for all pairs with a non-default weight.

    Each pair appears once, including self-pairs. Non-zero covariance requires at least two shared partners,
    so a pair is never generated through the highest-degree partner of both entities: it is generated through
    another one, and the top partner's terms are added afterwards. The hottest key therefore generates no pairs.
    Pairs are aggregated within the task that generates them, and only those with a non-default weight are emitted.

    ``roles`` optionally assigns keys a ``role``: ``TARGET``, ``NEIGHBOR`` or their sum. If given, only
    target-neighbour pairs get a weight, and entities without a role are excluded.
    """
    partner = OPPOSITE_SIDE[side]
    top_partners = matrix.cells.groupBy(side).agg(
        F.max(F.struct(f"{partner}_degree", partner, "stars")).alias("top"),
        F.sum(f"{partner}_degree").alias("pairs"),
    )
    top_partners = (
        top_partners.withColumn("role", F.lit(TARGET + NEIGHBOR))
        if roles is None
        else top_partners.join(roles, side)
    )
    is_low_degree = (F.col(f"{partner}_degree") <= TILE_ROWS).alias("is_short")
    cells = materialize(
        lookup(
            matrix.cells.select(side, partner, "stars", is_low_degree),
            top_partners,
            side,
            "inner",
        ).select(
            "role",
            "is_short",
            F.col(partner).alias("link"),
            F.col(side).alias("key"),
            "stars",
            F.col(f"top.{partner}_degree").alias("top_degree"),
            F.col(f"top.{partner}").alias("top_link"),
            F.col("top.stars").alias("top_stars"),
            colocation_key(
                side, f"top.{partner}", f"top.{partner}_degree", "pairs"
            ).alias("home"),
        )
    )

    def build_join_side(rows: DataFrame, suffix: str, group: Column) -> DataFrame:
        # The last field breaks the rank tie so that self-pairs are included.
        rank = F.struct(
            "top_degree", "top_link", "key", F.lit(suffix == "b").alias("is_b")
        )
        ranked = (
            rows.withColumn("group", group)
            .withColumn("rank", rank)
            .drop("top_degree", "is_short")
        )
        if roles is None:
            ranked = ranked.drop("role")
        return _add_column_suffix(ranked, suffix, "link", "group", "rank", "home")

    # Grouping by role replicates a cell up to three times, which is only worthwhile for high-degree partners.
    both_roles = F.lit(TARGET + NEIGHBOR)
    merge_roles = F.col("is_short") | F.lit(roles is None)
    matching_roles = F.array_append(
        F.array_remove(F.lit([TARGET, NEIGHBOR]), F.col("role")), both_roles
    )
    # Side b has the higher-degree top partner, so side a can share that partner only if it is also a's top partner.
    side_b = build_join_side(
        cells.filter("link != top_link"),
        "b",
        F.explode(F.when(merge_roles, F.array(both_roles)).otherwise(matching_roles)),
    )
    side_a = build_join_side(
        cells, "a", F.when(merge_roles, both_roles).otherwise(F.col("role"))
    )
    pairs = ranked_pairs(side_a, side_b, ["link", "group"])
    if roles is not None:
        pairs = pairs.filter(F.col("role_a").bitwiseOR(F.col("role_b")) == both_roles)
    same_top_partner = F.col("top_link_a") == F.col("top_link_b")
    terms = _moment_terms(F.col("stars_a"), F.col("stars_b"))
    partial_moments = pairs.groupBy(
        TASK, F.col("key_a").alias("a"), F.col("key_b").alias("b")
    ).agg(
        *[F.sum(terms[name]).alias(name) for name in MOMENTS],
        F.max(F.when(same_top_partner, F.col("top_stars_a"))).alias("top_a"),
        F.max(F.when(same_top_partner, F.col("top_stars_b"))).alias("top_b"),
    )
    top_terms = _moment_terms_or_zero(F.col("top_a"), F.col("top_b"))
    return (
        partial_moments.withColumns(
            {name: F.col(name) + top_terms[name] for name in MOMENTS}
        )
        .filter(F.col("corater_count") > 1)
        .select("a", "b", "corater_count", correlation().alias("weight"))
        .filter(F.col("weight").isNotNull())
    )


def symmetrize_weights(weights: DataFrame) -> DataFrame:
    """Expand each pair ``a``, ``b`` into ``target``, ``neighbor`` rows in both directions. Self-pairs appear once."""
    a, b = F.col("a"), F.col("b")
    directed_pairs = explode_rows(
        {"target": a, "neighbor": b, "keep": F.lit(True)},
        {"target": b, "neighbor": a, "keep": a != b},
    )
    return (
        weights.select(directed_pairs, *weights.drop("a", "b").columns)
        .filter("keep")
        .drop("keep")
    )


def nearest_businesses(
    matrix: RatingMatrix, count: int = 10, min_coraters: int = 3
) -> DataFrame:
    """Return the most positively correlated neighbours per ``business`` key, with ``place`` and ``neighbor_id``."""
    eligible = (
        non_default_weights(matrix)
        .filter("a != b AND weight > 0")
        .filter(F.col("corater_count") >= min_coraters)
    )
    neighbor_ids = matrix.keys("business").toDF("neighbor_id", "neighbor")
    candidates = lookup(
        symmetrize_weights(materialize(eligible)), neighbor_ids, "neighbor"
    ).withColumnRenamed("target", "business")
    return top_k(
        candidates,
        "business",
        [round_stable("weight").desc(), F.desc("corater_count"), "neighbor_id"],
        count,
    )


def _materialize_cells(ratings: DataFrame) -> DataFrame:
    return materialize(latest_per_pair(ratings).select(*PAIR, "stars"))


def _rank_by_rater_count(cells: DataFrame, *values: str) -> DataFrame:
    """Prepare cells for ``ranked_pairs``. Pairs are aggregated at the business with fewer raters to avoid skew."""
    users = cells.groupBy("user_id").agg(F.count("*").alias("degree"))
    users = materialize(users.withColumn("user", F.monotonically_increasing_id()))
    indexed = lookup(cells, users, "user_id").select(
        "user", "degree", F.col("business_id").alias("business"), *values
    )
    indexed = materialize(indexed)
    businesses = indexed.groupBy("business").agg(
        F.count("*").alias("raters"),
        F.sum("degree").alias("pairs"),
        F.max(F.struct("degree", "user")).alias("top"),
    )
    partition_key = colocation_key("business", "top.user", "top.degree", "pairs").alias(
        "home"
    )
    partition_keys = materialize(businesses.select("business", "raters", partition_key))
    keyed_cells = materialize(
        lookup(indexed.drop("degree"), partition_keys, "business")
    )
    return keyed_cells.withColumn("rank", F.struct("raters", "business"))


def _aggregate_canonical_pairs(
    pairs: DataFrame, terms: dict[str, Column], *group_cols: str
) -> DataFrame:
    """Sum the terms per business pair, keeping both sides' ``group_cols`` and putting the smaller id on side a."""
    swap_map = {f"{name}_a": f"{name}_b" for name in group_cols}
    sums = pairs.groupBy(TASK, *swap_map, *swap_map.values()).agg(
        *[F.sum(terms[name]).alias(name) for name in MOMENTS]
    )
    swap_map |= {"sum_a": "sum_b", "sum_aa": "sum_bb"}
    swap_map |= {other: name for name, other in swap_map.items()}
    in_order = F.col("business_a") < F.col("business_b")
    # Each task has few distinct businesses on side a, so sorting by b and then a makes both id columns compress well.
    sorted_df = sums.drop(TASK).sortWithinPartitions("business_b", "business_a")
    return sorted_df.withColumns(
        {
            name: F.when(in_order, sorted_df[name]).otherwise(sorted_df[swap_map[name]])
            for name in swap_map
        }
    )


def _add_column_suffix(rows: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    return rows.toDF(
        *[name if name in shared_cols else f"{name}_{suffix}" for name in rows.columns]
    )


def _moment_terms(a: Column, b: Column) -> dict[str, Column]:
    return dict(zip(MOMENTS, (F.lit(1), a, b, a * a, b * b, a * b), strict=True))


def _moment_terms_or_zero(a: Column, b: Column) -> dict[str, Column]:
    both_present = a.isNotNull() & b.isNotNull()
    return {
        name: F.when(both_present, term).otherwise(0)
        for name, term in _moment_terms(a, b).items()
    }
