"""Digests of id sets, used to compare two runs without listing their ids."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RUN_BITS = 12
_BATCH_ROWS = 10_000


def compute_id_digests(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Compute the ``sha256`` of each key's distinct non-null ids, as ascending comma-separated decimals.

    Runs of nearby ids are sorted and serialized in parallel. SHA-256 must be computed sequentially, so each key's runs
    are then streamed through a single task, which holds only one batch in memory at a time.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_set(id_column)).cast("array<string>"), ","
    ).cast("binary")
    runs = df.dropna(subset=id_column).groupBy(
        key, F.shiftright(id_column, _RUN_BITS).alias("run")
    )
    sorted_runs = (
        runs.agg(serialized_ids.alias("ids"))
        .repartition(key)
        .sortWithinPartitions(key, "run")
    )
    schema = StructType().add(key, df.schema[key].dataType).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_by_key = groupby(
            (run for batch in batches for run in batch.to_pylist()),
            lambda run: run[key],
        )
        digests = (
            {key: value, "sha256": _hash_id_runs(key_runs)}
            for value, key_runs in runs_by_key
        )
        while batch := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return sorted_runs.mapInArrow(hash_partition, schema)


def _hash_id_runs(runs: Iterator[dict]) -> str:
    digest = hashlib.sha256(next(runs)["ids"])
    for run in runs:
        digest.update(b"," + run["ids"])
    return digest.hexdigest()
