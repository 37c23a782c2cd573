"""Pair each document with the next one by id, as a baseline for comparison. Texts are shuffled only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.expressions import text_or_empty
from starcast.session import shuffle_partitions

_MAX_ID = 2**63 - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, full ``text`` and the ``next_text`` by ascending id, wrapping around at the end.

    Null ids sort last and null texts are treated as empty. Rows with equal ids are ordered by text, and duplicates
    are kept. A single row is its own successor, other columns are ignored, and empty input returns an empty result.
    """
    key = F.coalesce("doc_id", F.lit(_MAX_ID)).alias("key")
    partitioned = _partition_by_key_range(
        docs.select("doc_id", key, text_or_empty().alias("text"))
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("guest", "key", "text")
    )
    return (
        partitioned.withColumn("next_text", next_text)
        .filter("NOT guest")
        .select("doc_id", "text", "next_text")
    )


def _partition_by_key_range(docs: DataFrame) -> DataFrame:
    """Partition rows into key ranges of roughly equal size.

    Rows with a range's minimum key are also copied to the previous range, flagged as ``guest``.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_ranges = 16 * num_partitions
    percentiles = _array_literal([i / num_ranges for i in range(num_ranges)], "double")
    quantiles = docs.agg(
        F.percentile_approx("key", percentiles, 10 * num_ranges)
    ).first()[0] or [0]
    # Quantiles are computed as doubles and may lose precision, so look up each range's actual minimum key.
    min_keys = sorted(
        key
        for _, key in docs.groupBy(_find_range_index(quantiles))
        .agg(F.min("key"))
        .collect()
    ) or [0]

    bucketed = docs.withColumn("range", _find_range_index(min_keys))
    is_min_key = F.col("key") == _array_literal(min_keys)[F.col("range")]
    exploded = bucketed.withColumn(
        "guest",
        F.explode(F.when(is_min_key, F.lit([False, True])).otherwise(F.lit([False]))),
    )
    assigned = exploded.withColumn(
        "range",
        F.pmod(F.col("range") - F.col("guest").cast("int"), F.lit(len(min_keys))),
    )
    return assigned.repartition(num_partitions, "range")


def _array_literal(numbers: list, element_type: str = "bigint") -> Column:
    return F.split(F.lit(" ".join(map(str, numbers))), " ").cast(
        f"array<{element_type}>"
    )


def _find_range_index(bounds: list[int]) -> Column:
    """Binary search the ascending ``bounds`` for the index of the last one less than or equal to the key."""

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(_array_literal(bounds), low + step) <= F.col("key"), low + step
        ).otherwise(low)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))]),
        F.lit(0),
        advance,
    )
