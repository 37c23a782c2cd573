"""Encode conversations as paths of prefix keys, so two conversations share a prefix exactly as far as their keys match.

A prefix key is the sum of 96-bit hashes, each covering one turn and its position. A sum can be computed in parts, so
a long conversation is split into segments and no single row or task ever holds all of it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.expressions import text_or_empty
from starcast.plans.joins import lookup
from starcast.plans.ranking import number_within
from starcast.plans.scratch import materialize

KEY_TYPE = "decimal(38, 0)"
PATH_TYPE = f"array<struct<key: {KEY_TYPE}, tokens: bigint>>"

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Counting the delimiters avoids a regex match for every word."""
    space = F.lit(" ")
    normalized = F.regexp_replace(
        F.concat(space, text, space), _IRREGULAR_WHITESPACE, " "
    )
    return F.octet_length(normalized) - F.octet_length(F.replace(normalized, space)) - 1


def empty_path() -> Column:
    return F.array(F.struct(F.lit(0), F.lit(0))).cast(PATH_TYPE)


def build_path_segments(
    turns: DataFrame, token_count: Column, turns_per_segment: int
) -> DataFrame:
    """Return one row per segment with ``conv_id``, ``start`` (the number of preceding turns) and ``path``.

    Entry ``d`` of a path has the ``key`` of the conversation's first ``start + d`` turns, and the ``tokens`` in the
    segment's first ``d`` turns.

    Text is hashed map-side, so a regular conversation needs one shuffle. A conversation that is longer than a segment,
    or has turns with the same number and role, uses a distributed sort. Text is shuffled only to break such ties.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    hashed_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"),
        F.struct("turn", role).alias("order"),
        text.alias("text"),
        F.unhex(
            F.sha2(
                F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256
            )
        ).alias("digest"),
        F.coalesce(token_count.cast("bigint"), F.lit(0)).alias("tokens"),
    )
    count = F.count("*")
    conv_ids = hashed_turns.select("conv_id")
    conv_stats = hashed_turns.groupBy("conv_id").agg(
        count.alias("turns"), (F.count_distinct("order") < count).alias("has_ties")
    )
    long_or_tied = materialize(
        conv_stats.filter(F.col("has_ties") | (F.col("turns") > turns_per_segment))
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("order"))
        .cast("bigint")
    )
    if long_or_tied.isEmpty():
        return _aggregate_segments(
            hashed_turns.withColumn("position", position), turns_per_segment
        )

    # The lookups salt a skewed conversation by hashing each row's primitive columns, which include this one.
    hashed_turns = hashed_turns.withColumn("spread", F.xxhash64("order", "digest"))
    regular_turns = lookup(
        hashed_turns.drop("text"), long_or_tied, "conv_id", "left_anti", like=conv_ids
    ).withColumn("position", position)
    irregular_turns = lookup(
        hashed_turns, long_or_tied, "conv_id", "inner", like=conv_ids
    ).withColumn("text", F.when(F.col("has_ties"), text))
    numbered = number_within(
        materialize(irregular_turns), "conv_id", ["order", "text"], "position"
    )
    return _aggregate_segments(regular_turns, turns_per_segment).union(
        _aggregate_segments(numbered, turns_per_segment)
    )


def _aggregate_segments(numbered: DataFrame, turns_per_segment: int) -> DataFrame:
    turn_index = F.col("position") - 1
    turn_hash = F.xxhash64("position", "digest").cast(
        "decimal(19, 0)"
    ) * 2**32 + F.hash("digest", "position")
    segment_window = Window.partitionBy("conv_id", "start").orderBy("position")
    steps = numbered.withColumn(
        "start", turn_index - turn_index % turns_per_segment
    ).withColumns(
        {
            "key": F.sum(turn_hash).over(segment_window),
            "tokens": F.sum("tokens").over(segment_window),
        }
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("position", "key", "tokens"))
    ).alias("steps")
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base_key = F.coalesce(
        F.sum(F.element_at("steps", -1)["key"]).over(preceding_window), F.lit(0)
    )
    local_path = F.concat(
        empty_path(), F.transform("steps", lambda step: step.dropFields("position"))
    )
    path = F.transform(
        local_path, lambda step: step.withField("key", step["key"] + F.col("base"))
    )
    segments = (
        steps.groupBy("conv_id", "start").agg(sorted_steps).withColumn("base", base_key)
    )
    return segments.select("conv_id", "start", path.cast(PATH_TYPE).alias("path"))
