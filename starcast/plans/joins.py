"""Joins that handle data skew, where one join key holds a large share of the rows.

``lookup`` is a many-to-one join; ``many_to_many_join`` allows duplicate keys on both sides.
Both broadcast the right side if its measured size allows, and otherwise salt or tile only the hot keys.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from starcast.plans.scratch import materialize
from starcast.session import shuffle_partitions

Key = str | Sequence[str]

SALT = "_salt"
MAX_SALTS = 16_384
# Merge the per-partition frequent-item sketches in this many groups to avoid a single-task bottleneck.
_SKETCH_GROUPS = 64
TILE_ROWS = 512


def key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether all that the table reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds stored tables and their summaries. Materialize anything that multiplies rows first.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(leaf.stats().sizeInBytes()) for leaf in inputs.values()) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with large inputs, so it is computed once and broadcast checks use its actual size."""
    return df if fits_broadcast(df) else materialize(df)


class HotKeys:
    """Detects and salts skewed join keys. Key frequencies are estimated lazily, in a single pass."""

    def __init__(self, rows: DataFrame, *keys: Key):
        self._rows = rows
        self._keys = [key_columns(key) for key in keys]
        self._salts = min(16 * shuffle_partitions(rows.sparkSession), MAX_SALTS)
        self._salt_counts: dict[tuple[str, ...], Column] = {}

    @cached_property
    def _fingerprints(self) -> dict[tuple[str, ...], dict[int, list[int]]]:
        """Hashes of the hot values, grouped by join key and then by salt count (a power of two).

        Salt counts are proportional to frequency, which limits the total number of replicated lookup rows.
        """
        row_count = F.count("*")

        def count_frequent_items(key: tuple[str, ...]) -> Column:
            top_items = F.call_function(
                "approx_top_k",
                F.xxhash64(*key),
                F.lit(self._salts),
                F.lit(2 * self._salts),
            )
            return F.map_from_entries(
                F.filter(
                    top_items, lambda item: item["count"] * self._salts >= row_count
                )
            )

        grouped = self._rows.groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        groups = grouped.agg(
            row_count.alias("rows"),
            F.array(*map(count_frequent_items, self._keys)).alias("counts"),
        ).collect()
        total_rows = sum(group.rows for group in groups)
        hot_hashes = {key: defaultdict(list) for key in self._keys}
        for index, key in enumerate(self._keys):
            for key_hash, count in sum(
                (Counter(group.counts[index]) for group in groups), Counter()
            ).items():
                if (
                    required_salts := min(count, count * self._salts // total_rows)
                ) > 1:
                    hot_hashes[key][1 << (required_salts - 1).bit_length()].append(
                        key_hash
                    )
        return hot_hashes

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, on: Key, how: str = "left"
    ) -> DataFrame:
        """Join like the module-level ``lookup``, for any rows with a key distribution similar to the sketched one."""
        key = key_columns(on)
        if fits_broadcast(lookup_df):
            return rows.join(F.broadcast(lookup_df), list(key), how)
        return (
            self.salt(rows, key)
            .join(self.copy_per_salt(lookup_df, key), [*key, SALT], how)
            .drop(SALT)
        )

    def salt(self, rows: DataFrame, on: Key) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys and is 0 for all other keys."""
        return rows.withColumn(SALT, F.pmod(row_hash(rows), self.salt_count(on)))

    def copy_per_salt(self, lookup_df: DataFrame, on: Key) -> DataFrame:
        return lookup_df.withColumn(SALT, _explode_range(self.salt_count(on)))

    def salt_count(self, on: Key) -> Column:
        """Return an expression for the number of salt buckets assigned to each row's key."""
        key = key_columns(on)
        if key not in self._salt_counts:
            key_hash = F.xxhash64(
                *[F.col(name).cast(self._rows.schema[name].dataType) for name in key]
            )
            cases = [
                F.when(key_hash.isin(hashes), num_salts)
                for num_salts, hashes in self._fingerprints[key].items()
            ]
            self._salt_counts[key] = F.coalesce(*cases, F.lit(1))
        return self._salt_counts[key]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table with one row per key; ``how`` is left, inner, left_semi or left_anti.

    Salting a hot key relies on the non-key columns, so rows should have an ID or be pre-aggregated.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``like``.
    """
    return HotKeys(rows if like is None else like, on).lookup(rows, lookup_df, on, how)


def lookup_each(
    rows: DataFrame,
    how: str = "left",
    like: DataFrame | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Join several lookup tables, each passed as a keyword argument named after its join column."""
    hot_keys = HotKeys(rows if like is None else like, *tables)
    for join_col, lookup_df in tables.items():
        rows = hot_keys.lookup(rows, lookup_df, join_col, how)
    return rows


def with_group_aggregates(
    rows: DataFrame,
    on: Key,
    aggregates: Mapping[str, Column],
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add per-key aggregates to each row, using one shuffle instead of the two for ``groupBy`` plus ``lookup``.

    Regular keys use a window function. The few hot keys are aggregated separately and joined back by broadcast.
    ``pre_aggregate`` may first group the rows by the key and additional columns. Keys must not be null.
    """
    key = key_columns(on)
    is_hot = HotKeys(rows, on).salt_count(on) > 1
    regular_df = pre_aggregate(rows.filter(~is_hot).repartition(*key))
    hot_df = pre_aggregate(rows.filter(is_hot))
    regular_df = regular_df.withColumns(
        {name: agg.over(Window.partitionBy(*key)) for name, agg in aggregates.items()}
    )
    hot_aggregates = hot_df.groupBy(*key).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return regular_df.unionByName(hot_df.join(F.broadcast(hot_aggregates), list(key)))


def lookup_for_pairs(
    pairs: DataFrame, lookup_df: DataFrame, how: str = "left", **sides: DataFrame
) -> DataFrame:
    """Join a lookup table to a ``many_to_many_join`` result. Pass each side as a keyword named after its key column.

    A composite key can be hot only if each component is hot on its own side, so skew is detected without
    computing the pairs.
    """
    if fits_broadcast(lookup_df):
        return pairs.join(F.broadcast(lookup_df), list(sides), how)
    num_salts = F.least(
        *[HotKeys(rows, name).salt_count(name) for name, rows in sides.items()]
    )
    salted = pairs.withColumn(SALT, F.pmod(row_hash(pairs), num_salts))
    return salted.join(
        lookup_df.withColumn(SALT, _explode_range(num_salts)), [*sides, SALT], how
    ).drop(SALT)


def lookup_colocated(
    pairs: DataFrame, lookup_df: DataFrame, **sides: DataFrame
) -> DataFrame:
    """Left join like ``lookup_for_pairs``, but colocate pairs by the first side's key unless that key is hot.

    Values shared by these pairs compress well in the shuffle, and a downstream aggregation or ranking can
    reduce rows map-side before its own shuffle.
    """
    if fits_broadcast(lookup_df):
        return pairs.join(F.broadcast(lookup_df), list(sides), "left")
    (first_key, *other_keys), value_cols = sides, lookup_df.drop(*sides).columns
    salt_counts = [HotKeys(rows, name).salt_count(name) for name, rows in sides.items()]
    probe_df = pairs.withColumns(
        {SALT: F.pmod(row_hash(pairs), F.least(*salt_counts)), "_asks": F.lit(True)}
    )
    combined = probe_df.unionByName(
        lookup_df.withColumn(SALT, _explode_range(F.least(*salt_counts))),
        allowMissingColumns=True,
    )
    partitioned = combined.withColumn(
        "_part", F.pmod(F.xxhash64(*other_keys, SALT), salt_counts[0])
    ).repartition(first_key, "_part")
    key_window = Window.partitionBy(first_key, "_part", *other_keys, SALT)
    enriched = partitioned.withColumns(
        {name: F.max(name).over(key_window) for name in value_cols}
    )
    return enriched.filter("_asks").select(*pairs.columns, *value_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Key, spread_by: Key, symmetric: bool = False
) -> DataFrame:
    """Inner join two DataFrames that may both be heavily skewed, splitting hot keys across tasks.

    ``spread_by`` names left columns that vary within a key, used to repartition when the right side is broadcast.
    If the sides are ``symmetric`` (identical except for column names), tiles below the diagonal are skipped,
    and the ``mirrored`` output column indicates whether the reversed pair is also in the result.
    """
    key = key_columns(on)
    num_partitions = shuffle_partitions(left.sparkSession)
    # Set the partition count explicitly because AQE coalesces partitions by input size, ignoring the join's fan-out.
    if fits_broadcast(right):
        joined = left.repartition(num_partitions, *key_columns(spread_by)).join(
            F.broadcast(right), list(key)
        )
        return joined.withColumn("mirrored", F.lit(True)) if symmetric else joined
    grids = compute_tile_grids(left, right, key, TILE_ROWS)
    if not fits_broadcast(grids):
        # Skip tiling for keys that make up a small fraction of one task's work. At most 16 keys per task remain.
        num_tiles = F.col("_height") * F.col("_width")
        grids = materialize(
            grids.filter(
                num_tiles
                >= grids.agg(F.sum(num_tiles) / (16 * num_partitions)).scalar()
            )
        )
    tiled = replicate_to_tiles(left, right, key, grids, symmetric)
    left, right = (side.repartition(num_partitions, *key, "tile") for side in tiled)
    return left.join(right, [*key, "tile"]).drop("tile")


def compute_tile_grids(
    left: DataFrame, right: DataFrame, on: Key, tile_rows: int
) -> DataFrame:
    """Return the number of ``tile_rows``-sized blocks per side for keys that exceed one block on either side."""
    key, is_left = key_columns(on), F.col("is_left")
    combined = left.select(*key, F.lit(True).alias("is_left")).union(
        right.select(*key, F.lit(False))
    )
    block_counts = [
        F.greatest(F.ceil(F.count_if(side) / tile_rows), F.lit(1))
        for side in (is_left, ~is_left)
    ]
    grids = combined.groupBy(*key).agg(*block_counts).toDF(*key, "_height", "_width")
    return materialize(grids.filter("_height > 1 OR _width > 1"))


def replicate_to_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    grids: DataFrame,
    symmetric: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` column to both sides so that each matching left/right pair shares exactly one tile.

    Left rows are replicated across one row of their key's grid, and right rows across one column.
    Keys without a grid use a single tile. See ``many_to_many_join`` for ``symmetric``.
    """
    height = F.coalesce("_height", F.lit(1))
    width = F.coalesce("_width", F.lit(1))

    def assign_tiles(
        rows: DataFrame, grid_row: Column, grid_col: Column, *flag_cols: Column
    ) -> DataFrame:
        assigned = lookup(rows, grids, on).select(
            "*", grid_row.alias("_row"), grid_col.alias("_column")
        )
        tile = (F.col("_row") * width + F.col("_column")).alias("tile")
        if symmetric:
            return assigned.filter("_row <= _column").select(
                *rows.columns, tile, *flag_cols
            )
        return assigned.select(*rows.columns, tile)

    return (
        assign_tiles(
            left,
            F.pmod(row_hash(left), height),
            _explode_range(width),
            F.expr("_row = _column").alias("mirrored"),
        ),
        assign_tiles(right, _explode_range(height), F.pmod(row_hash(right), width)),
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is deterministic across task retries. Excludes floats, whose sums are order-dependent."""
    exact_types = StringType | IntegralType | DateType | TimestampType
    return F.xxhash64(
        *[
            field.name
            for field in rows.schema
            if isinstance(field.dataType, exact_types)
        ]
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))
