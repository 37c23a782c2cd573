"""Hash-bucketed tables that support key lookups without a full table scan.

The bucket count is a power of two chosen from the row count. A table with ``n`` buckets uses IDs ``n`` to
``2n - 1``. Each ID therefore encodes the bucket count, so one filter works for any table size without metadata.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.plans.joins import (
    Key,
    fits_broadcast,
    key_columns,
    lookup,
    materialize_if_large,
)
from starcast.plans.scratch import materialize

BUCKET = "_bucket"
BUCKET_ROWS = 250_000
_BUCKET_COUNTS = [2**power for power in range(15)]


def assign_buckets(df: DataFrame, key: Key, row_count: int) -> DataFrame:
    """Add the ``BUCKET`` partition column. Rebalancing spreads a skewed bucket across multiple write tasks."""
    num_buckets = next(
        (count for count in _BUCKET_COUNTS if count * BUCKET_ROWS >= row_count),
        _BUCKET_COUNTS[-1],
    )
    bucketed = df.withColumn(BUCKET, num_buckets + _hash_slot(key) % num_buckets)
    return bucketed if num_buckets == 1 else bucketed.hint("rebalance", BUCKET)


def make_key_filter(
    lookup_keys: DataFrame, key: Key, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a bucketed table to the keys in ``lookup_keys``, pruning all other buckets.

    If ``exact`` is false and the keys are too large to broadcast, the semi join is skipped to avoid a shuffle, so
    the result may include other keys from the same buckets.
    """
    keys = materialize_if_large(
        lookup_keys.select(*key_columns(key)).dropna().distinct()
    )
    slots = keys.agg(F.collect_set(_hash_slot(key))).first()[0]
    bucket_ids = sorted(
        {count + slot % count for slot in slots for count in _BUCKET_COUNTS}
    )
    bucket_filter = F.expr(f"{BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
    if not (exact or fits_broadcast(keys)):
        return lambda df: df.filter(bucket_filter)
    return lambda df: lookup(df.filter(bucket_filter), keys, key, "left_semi")


@dataclass(frozen=True)
class BucketedTable:
    """A stored, hash-bucketed table with one row per key."""

    stored: DataFrame
    key: str

    @property
    def whole(self) -> DataFrame:
        return self.stored.drop(BUCKET)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return a lookup table covering the batch's keys. It is small enough to broadcast if the batch is."""
        if fits_broadcast(self.stored):
            return self.whole
        return materialize(make_key_filter(batch, self.key)(self.stored).drop(BUCKET))


def _hash_slot(key: Key) -> Column:
    return F.pmod(F.xxhash64(*key_columns(key)), F.lit(_BUCKET_COUNTS[-1])).cast("int")
