"""Generate pairs of rows with the same join key in the task that aggregates them, so pairs are never shuffled.

Each left row has a colocation key, ``home``, which determines its task. A join key's right rows are shuffled as
arrays, once to each task that holds one of its left rows. The task count scales with the pair count so that each
task's aggregation fits in memory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.plans import joins
from starcast.plans.joins import Key, key_columns, lookup, row_hash
from starcast.plans.scratch import materialize
from starcast.session import shuffle_partitions

TASK = "_task"
TASK_PAIRS, HOME_PAIRS = 1_000_000, 250_000


def colocation_key(
    entity_col: str,
    hottest_key_col: str,
    key_count_col: str,
    pair_count_col: str,
    pairs: int = HOME_PAIRS,
) -> Column:
    """Return a key that colocates entities sharing the same hottest key, in buckets of roughly ``pairs`` pairs."""
    num_buckets = F.ceil(F.col(key_count_col) / pairs * F.col(pair_count_col))
    return F.xxhash64(hottest_key_col, F.pmod(F.xxhash64(entity_col), num_buckets))


def ranked_pairs(left: DataFrame, right: DataFrame, on: Key) -> DataFrame:
    """Pair each left row with every right row that has the same join key and a greater ``rank``.

    The result contains ``TASK`` and both sides' columns except the join key, ``rank`` and the left side's ``home``.
    Pairs with the same ``home`` share a partition, and grouping by ``TASK`` plus any other columns needs no shuffle.
    """
    key = key_columns(on)
    left_cols, right_cols = (
        side.drop(*key, "rank", "home").columns for side in (left, right)
    )
    is_left = F.col("left").isNotNull()
    combined = left.select(
        *key, "rank", "home", F.struct(*left_cols).alias("left")
    ).unionByName(
        right.select(
            *key,
            "rank",
            row_hash(right).alias("home"),
            F.struct(*right_cols).alias("right"),
        ),
        allowMissingColumns=True,
    )
    key_counts = combined.groupBy(*key).agg(
        F.count_if(is_left).alias("lefts"), F.count_if(~is_left).alias("rights")
    )
    key_counts = materialize(key_counts)
    max_pairs = (
        key_counts.agg(F.sum(F.col("lefts").cast("double") * F.col("rights"))).first()[
            0
        ]
        or 0
    )
    num_tasks = max(
        math.ceil(max_pairs / TASK_PAIRS), shuffle_partitions(left.sparkSession)
    )

    task_id = F.when(is_left, F.pmod("home", F.lit(num_tasks)).cast("int")).alias(
        "task"
    )
    member = F.struct("rank", is_left.alias("is_left"), task_id, "left", "right")
    blocks = _build_task_blocks(
        _build_tiles(combined, key, key_counts, member), right_cols
    ).repartitionById(num_tasks, TASK)
    left_rows = F.transform(
        "own",
        lambda row: row["left"].withField("first", row["skipped"] - F.col("unsent")),
    )
    match_indices = F.sequence("first", F.size(right_cols[0]) - 1)
    pairs = blocks.select(TASK, *right_cols, F.inline_outer(left_rows)).withColumn(
        "place", F.explode_outer(match_indices)
    )
    return pairs.select(
        TASK, *left_cols, *[F.get(name, "place").alias(name) for name in right_cols]
    )


def _build_tiles(
    combined: DataFrame, key: tuple[str, ...], key_counts: DataFrame, member: Column
) -> DataFrame:
    """Group rows into sorted, bounded-size ``members`` arrays so each matching left/right pair shares exactly one."""
    hot_keys = materialize(
        key_counts.filter(F.greatest("lefts", "rights") > joins.TILE_ROWS)
    )
    height, width = (
        F.coalesce(F.ceil(F.col(side) / joins.TILE_ROWS), F.lit(1))
        for side in ("lefts", "rights")
    )
    grid_row = F.pmod("home", height)
    grid_col = F.pmod("home", width)
    row_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    column_tiles = F.sequence(grid_col, grid_col + (height - 1) * width, width)
    tile = F.explode(
        F.when(F.col("left").isNotNull(), row_tiles).otherwise(column_tiles)
    )
    return (
        lookup(combined, hot_keys, key)
        .filter(height * width > 0)
        .select(*key, member.alias("member"), tile.alias("tile"))
        .repartition(shuffle_partitions(combined.sparkSession), *key, "tile")
        .groupBy(*key, "tile")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )


def _build_task_blocks(tiles: DataFrame, right_cols: list[str]) -> DataFrame:
    """Return one row per tile and task, with the task's left rows (``own``) and one array per right column.

    Each array starts at the first right row that matches any of those left rows.
    """
    indexed = F.transform(
        "members",
        lambda row, i: row.dropFields("rank", "is_left", "right").withField(
            "skipped", i
        ),
    )
    left_rows = F.filter(indexed, lambda row: row["task"].isNotNull())
    left_rows = F.transform(
        left_rows, lambda row, i: row.withField("skipped", row["skipped"] - i)
    )
    split_df = tiles.select(
        left_rows.alias("lefts"), F.array_compact("members.right").alias("rights")
    )
    matched_left_rows = F.filter(
        "lefts", lambda row: row["skipped"] < F.size("rights")
    ).alias("lefts")
    right_slices = [
        F.slice(name, F.col("unsent") + 1, F.size(name)).alias(name)
        for name in right_cols
    ]
    return (
        split_df.select(
            matched_left_rows,
            *[F.col("rights")[name].alias(name) for name in right_cols],
        )
        .withColumn(TASK, F.explode(F.array_distinct("lefts.task")))
        .withColumn("own", F.filter("lefts", lambda row: row["task"] == F.col(TASK)))
        .withColumn("unsent", F.array_min("own.skipped"))
        .select(TASK, "own", "unsent", *right_slices)
    )
