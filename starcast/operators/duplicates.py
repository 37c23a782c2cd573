"""MinHash LSH search for businesses with largely the same raters, such as duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ratings import PAIR
from starcast.operators.similarity import BUSINESS_PAIR
from starcast.plans.joins import many_to_many_join, lookup_each
from starcast.plans.scratch import materialize


def find_shared_audiences(
    ratings: DataFrame,
    min_jaccard: float = 0.5,
    min_raters: int = 5,
    num_bands: int = 24,
) -> DataFrame:
    """Return business pairs whose rater sets reach ``min_jaccard``. Counts are exact, but a few pairs may be missed.

    Each band holds the minimum and maximum rater hash under one hash function. Businesses that match on a band
    share two distinct raters, so a single user who rates everything cannot create a hot bucket. With the defaults,
    recall is above 99% for pairs at the threshold, and identical sets are always found.
    """
    raters = materialize(ratings.select(*PAIR).distinct())
    min_max_exprs = [
        f"min(xxhash64(rater, {band})), max(xxhash64(rater, {band}))"
        for band in range(num_bands)
    ]
    signatures = materialize(
        raters.select("business_id", F.xxhash64("user_id").alias("rater"))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("raters"),
            F.expr(f"array({', '.join(min_max_exprs)})").alias("signature"),
        )
        .filter(F.col("raters") >= min_raters)
    )
    candidates = materialize(_find_candidate_pairs(signatures, min_jaccard, num_bands))

    candidate_raters = many_to_many_join(
        candidates,
        raters.toDF("user_id", "small"),
        "small",
        spread_by=["small", "large"],
    )
    coraters = candidate_raters.join(
        raters.toDF("user_id", "large"), ["user_id", "large"]
    )
    union_count = F.col("small_raters") + F.col("large_raters") - F.count("*")
    return (
        coraters.groupBy("small", "large", "small_raters", "large_raters")
        .agg(F.count("*").alias("corater_count"), union_count.alias("union_count"))
        .select(
            F.least("small", "large"),
            F.greatest("small", "large"),
            "corater_count",
            "union_count",
        )
        .toDF(*BUSINESS_PAIR, "corater_count", "union_count")
        .withColumn("jaccard", F.col("corater_count") / F.col("union_count"))
        .filter(F.col("jaccard") >= min_jaccard)
    )


def _find_candidate_pairs(
    signatures: DataFrame, min_jaccard: float, num_bands: int
) -> DataFrame:
    """Return pairs that share an LSH bucket, pruned by size ratio and signature overlap before exact counting."""
    bucket_exprs = [
        f"xxhash64({band}, signature[{2 * band}], signature[{2 * band + 1}])"
        for band in range(num_bands)
    ]
    buckets = signatures.selectExpr(
        f"explode(array({', '.join(bucket_exprs)}))", "business_id", "raters"
    )
    small, large = (
        buckets.toDF("bucket", side, f"{side}_raters") for side in ("small", "large")
    )
    colliding_pairs = materialize(
        many_to_many_join(small, large, "bucket", spread_by="small")
        .filter("(small_raters, small) < (large_raters, large)")
        .filter(F.col("small_raters") / F.col("large_raters") >= min_jaccard)
        .drop("bucket")
        .distinct()
    )
    signature_lookups = {
        side: signatures.drop("raters").toDF(side, f"{side}_signature")
        for side in ("small", "large")
    }
    overlap = F.size(F.array_intersect("small_signature", "large_signature")) / (
        2 * num_bands
    )
    return (
        lookup_each(colliding_pairs, **signature_lookups)
        .filter(overlap >= min_jaccard / 2)
        .select(*colliding_pairs.columns)
    )
