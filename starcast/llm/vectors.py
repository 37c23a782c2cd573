"""Blockwise comparison of query vectors against all rows of a table.

Vectors are DataFrames with a ``vec_id`` and an ``embedding``. Rows are hash-partitioned into blocks by id, so blocks
stay balanced no matter how many rows share a vector or a label.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.plans.scratch import materialize

# A block of rows is scanned once per query and should fit in the CPU cache.
BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 65_536
QUERY_BLOCK_COMPONENTS = 1 << 23
_MAX_TASKS = 100_000
# Components above this magnitude are treated as infinite because their dot products could overflow.
_LARGEST_COMPONENT = 1e150


class VectorTable(NamedTuple):
    """Materialized vectors with their row count and maximum dimension; shorter vectors are treated as zero-padded."""

    rows: DataFrame
    count: int
    dimensions: int


def is_finite_vector() -> Column:
    return F.forall(
        "embedding",
        lambda component: F.abs(component.cast("double")) <= _LARGEST_COMPONENT,
    )


def materialize_vectors(rows: DataFrame) -> VectorTable:
    """Deduplicate by non-null ``vec_id``, keeping the greatest row by the remaining columns, and materialize."""
    max_values = F.max(F.struct(*rows.drop("vec_id").columns)).alias("others")
    deduplicated = (
        rows.where(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(max_values)
    )
    materialized = materialize(deduplicated.select("vec_id", "others.*"))
    count, max_dimensions = materialized.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    return VectorTable(materialized, count, max_dimensions or 1)


def compare_blocks(
    queries: VectorTable,
    table: VectorTable,
    compare: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on every pair of a query block and a table block.

    ``compare`` yields result batches as tuples of the columns in ``schema``; scalars are broadcast across the batch.
    """
    query_block_size = min(
        QUERY_BLOCK_ROWS, QUERY_BLOCK_COMPONENTS / queries.dimensions
    )
    grid_height = max(math.ceil(queries.count / query_block_size), 1)
    grid_width = max(math.ceil(table.count / BLOCK_ROWS), 1)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def replicate_to_tiles(
        vectors: VectorTable,
        num_blocks: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_tile = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) * stride
        tile = F.explode(
            F.sequence(
                first_tile,
                first_tile + (num_replicas - 1) * replica_stride,
                F.lit(replica_stride),
            )
        )
        num_tasks = min(grid_height * grid_width, _MAX_TASKS)
        tiled = vectors.rows.withColumn("tile", tile).withColumn(
            "task", (F.col("tile") % num_tasks).cast("int")
        )
        return tiled.repartitionById(num_tasks, "task")

    def compare_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        batches = (
            compare(query_block, row_block)
            if len(query_block) and len(row_block)
            else ()
        )
        columns = [
            np.concatenate(chunks)
            for chunks in zip(
                *(np.broadcast_arrays(*batch) for batch in batches), strict=True
            )
        ]
        return (
            pa.table(columns, schema=arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )

    left = replicate_to_tiles(queries, grid_height, grid_width, grid_width, 1)
    right = replicate_to_tiles(table, grid_width, 1, grid_height, grid_width)
    return (
        left.groupBy("task", "tile")
        .cogroup(right.groupBy("task", "tile"))
        .applyInArrow(compare_tile, schema)
    )


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.zeros((len(combined), width), dtype)
    matrix[np.arange(width) < combined.value_lengths().to_numpy()[:, None]] = (
        combined.flatten().to_numpy()
    )
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, highest first, breaking ties by the smaller id."""
    candidates = np.arange(len(scores))
    if len(scores) > count:
        candidates = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]


def select_top_k_candidates(
    upper_bounds: np.ndarray, score: Callable[[np.ndarray], np.ndarray], count: int
) -> np.ndarray:
    """Return the indices whose upper bounds could put them in the top ``count``.

    The pruning threshold comes from calling ``score`` on the entries with the highest bounds.
    """
    if len(upper_bounds) <= 3 * count:
        return np.arange(len(upper_bounds))
    top_bound_indices = np.argpartition(upper_bounds, -3 * count)[-3 * count :]
    is_candidate = (
        upper_bounds >= np.partition(score(top_bound_indices), -count)[-count]
    )
    is_candidate[top_bound_indices] = True
    return np.flatnonzero(is_candidate)
