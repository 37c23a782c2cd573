"""Distributed ranking and row numbering that avoid moving a whole group or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcast.plans.joins import Key, key_columns, lookup
from starcast.plans.scratch import materialize

Order = Sequence[Column | str]


def latest(df: DataFrame, key: Key, order_by: Column | str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key. Distinct rows of a key must not tie on it."""
    key_cols = key_columns(key)
    latest_values = [
        F.max_by(name, order_by).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*latest_values)


def top_k(df: DataFrame, group_by: Key, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so a task emits at most ``k`` per group.
    """
    window = Window.partitionBy(*key_columns(group_by)).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, using a distributed sort."""
    sorted_df = df.orderBy(*order_by).withColumn("_part", F.spark_partition_id())
    return number_rows_by_run(sorted_df, "_part", output_col).drop("_part")


def number_within(
    df: DataFrame, group_by: Key, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, plus ``group_size``. Large groups are sorted across tasks."""
    group_cols = key_columns(group_by)
    numbered = number_rows(df, [*group_cols, *order_by], output_col)
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    return (
        lookup(numbered, group_stats, group_cols)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )


def exclusive_prefix_sums(
    df: DataFrame, group_by: Key, order_by: str, *value_cols: str
) -> DataFrame:
    """Replace each of ``value_cols`` with its sum over the preceding rows of the group.

    ``order_by`` must be unique within a group; nulls sort first. After a distributed sort, each partition
    computes local running sums and adds the group's totals from the preceding partitions.
    """
    group_cols = key_columns(group_by)
    partition_cols = [*group_cols, "_part"]
    sorted_df = materialize(
        df.orderBy(*group_cols, order_by).withColumn("_part", F.spark_partition_id())
    )
    partition_totals = sorted_df.groupBy(*partition_cols).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    preceding_totals = F.struct(
        *[
            _exclusive_prefix_sum(
                name, Window.partitionBy(*group_cols).orderBy("_part")
            )
            for name in value_cols
        ]
    )
    offsets = partition_totals.select(
        *partition_cols, preceding_totals.alias("_carried")
    )
    local_window = Window.partitionBy(*partition_cols).orderBy(order_by)
    prefix_sums = {
        name: _exclusive_prefix_sum(name, local_window) + F.col("_carried")[name]
        for name in value_cols
    }
    return (
        sorted_df.join(offsets, partition_cols)
        .withColumns(prefix_sums)
        .select(*df.columns)
    )


def number_rows_by_run(df: DataFrame, run_key: Key, output_col: str) -> DataFrame:
    """Add a 1-based row number in ascending ``run_key`` order, preserving the existing row order within each run.

    A run is a contiguous range of rows in one partition, such as a file split. Only one summary row per run
    passes through the single-partition window.
    """
    run_cols = key_columns(run_key)
    indexed = materialize(df.withColumn(output_col, F.monotonically_increasing_id()))
    run_stats = indexed.groupBy(*run_cols).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("_rows")
    )
    offset = (
        _exclusive_prefix_sum("_rows", Window.orderBy(*run_cols)) + 1 - F.col("_first")
    )
    with_offsets = lookup(
        indexed,
        materialize(run_stats.select(*run_cols, offset.alias("_shift"))),
        run_cols,
    )
    return with_offsets.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias(column)
