"""Training data for boosting: binned once, cached, and scanned by one Spark job per pass."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.boosting.bins import compute_bin_edges, encode, build_feature_array
from starcast.plans.scratch import scratch_folder
from starcast.session import run_concurrently
from starcast.sources.filesystem import OwnedFolder

# Rows per task: enough to amortize task startup, but few enough to keep retries fast.
MIN_TASK_ROWS, MAX_TASK_ROWS = 8_192, 2_000_000
# The driver merges partial sums from at most DRIVER_FAN_IN tasks. Beyond that, executors first tree-aggregate them,
# TASK_FAN_IN at a time.
DRIVER_FAN_IN, TASK_FAN_IN = 16, 64
# Number of updates between residual checkpoints to shared storage. Bounds recomputation after an executor is lost.
STORE_EVERY = 5
# Arrow batches per block: enough rows to amortize NumPy call overhead.
BLOCK_BATCHES = 6

_BLOCKS = (
    StructType()
    .add("row_set", "long")
    .add("keys", "binary")
    .add("codes", "binary")
    .add("residuals", "binary")
)
_SUMS = (
    StructType()
    .add("first_cell", "long")
    .add("cells", "binary")
    .add("values", "binary")
    .add("type", "string")
)


class RowAggregator(NamedTuple):
    """Sum aggregation over all rows. ``add(totals, keys, codes, residuals)`` accumulates a block into ``size`` totals.

    A task may instead use a buffer of ``task_size`` totals, which ``finish`` converts to the output layout at the end.
    """

    size: int
    add: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]
    task_size: int | None = None
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray


class _RowSet:
    """A training subset used by one or more models, with bin edges and statistics computed from that subset only."""

    def __init__(
        self, train_df: DataFrame, feature_sets: Mapping[int, Sequence[str]], bins: int
    ):
        stars, key = F.col("stars"), F.xxhash64("seq")
        self.row_count, max_abs_stars, min_key = train_df.agg(
            F.count("*"), F.max(F.abs(stars)), F.min(key)
        ).first()
        if not self.row_count:
            raise ValueError("There are no ratings to fit the trees to.")
        features = list(
            dict.fromkeys(name for names in feature_sets.values() for name in names)
        )
        self.columns = {
            model: [features.index(name) for name in names]
            for model, names in feature_sets.items()
        }
        self.unit = math.ulp(4.0 * self.row_count * (max_abs_stars or 1.0))
        self.edges, stars_sum = run_concurrently(
            train_df.sparkSession,
            lambda: compute_bin_edges(train_df, features, bins),
            lambda: train_df.agg(F.sum(F.rint(stars / self.unit))).first()[0]
            * self.unit,
        )
        self.mean = stars_sum / self.row_count
        # XOR with the minimum key gives one row key 0. That row is always sampled, so no tree is empty.
        keyed_df = train_df.select(
            key.bitwiseXOR(min_key), build_feature_array(features), stars - self.mean
        )
        self.rows = keyed_df.toDF("key", "values", "residual")


class _ModelDataLayout(NamedTuple):
    """Location of a model's data within the blocks: its row set id, feature column indices and residual index."""

    row_set: int
    columns: list[int]
    residual: int


class TrainingRows:
    """Cached training rows, each with a hash key, feature bin codes and one residual per model (indexed from 0).

    Each model is specified by its features and a SQL filter condition. Models with the same condition share a copy of
    the rows. Each copy has its own bins and mean, which prevents data leakage from the excluded rows.

    Rows are stored in blocks of several Arrow batches, which load into NumPy with no per-row overhead. Residuals are
    quantized to multiples of a power of two just large enough to make all sums exact: 4e-9 for a million ratings.
    """

    def __init__(
        self,
        train_df: DataFrame,
        models: Sequence[tuple[Sequence[str], str]],
        bins: int,
    ):
        models_by_condition: dict[str, dict[int, Sequence[str]]] = {}
        for model, (features, condition) in enumerate(models):
            models_by_condition.setdefault(condition, {})[model] = features
        row_set_builders = [
            partial(_RowSet, train_df.filter(condition), feature_sets, bins)
            for condition, feature_sets in models_by_condition.items()
        ]
        row_sets = run_concurrently(train_df.sparkSession, *row_set_builders)
        self.means, self.edges, self._seats = {}, {}, {}
        for row_set_id, row_set in enumerate(row_sets):
            for residual_idx, (model, columns) in enumerate(row_set.columns.items()):
                self.means[model], self.edges[model] = row_set.mean, [
                    row_set.edges[column] for column in columns
                ]
                self._seats[model] = _ModelDataLayout(row_set_id, columns, residual_idx)

        self._units = [row_set.unit for row_set in row_sets]
        self._folder: OwnedFolder | None = None
        self._cached: list[DataFrame] = []
        self._updates = 0
        self._store(_repartition_into_blocks(row_sets))

    def add_up(self, aggregators: Mapping[int, RowAggregator]) -> dict[int, np.ndarray]:
        """Compute each model's totals in one pass. Tasks emit only partial sums, whose size the settings bound."""
        end_offsets = np.cumsum(
            [aggregator.size for aggregator in aggregators.values()]
        )
        aggregations = [
            (self._seats[model], aggregator)
            for model, aggregator in aggregators.items()
        ]
        units = self._units

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for row_set_id, keys, codes, residuals in _deserialize_blocks(batches):
                quantized = np.rint(residuals / units[row_set_id]) * units[row_set_id]
                for (layout, aggregator), end in zip(
                    aggregations, end_offsets, strict=True
                ):
                    if layout.row_set == row_set_id:
                        if end not in totals:
                            totals[end] = np.zeros(
                                aggregator.task_size or aggregator.size
                            )
                        aggregator.add(
                            totals[end],
                            keys,
                            codes[layout.columns],
                            quantized[layout.residual],
                        )
            for (_, aggregator), end in zip(aggregations, end_offsets, strict=True):
                if end in totals:
                    yield _encode_sparse_totals(
                        aggregator.finish(totals.pop(end)), int(end) - aggregator.size
                    )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _encode_sparse_totals(
                _sum_sparse_totals(
                    end_offsets[-1],
                    (row.values() for batch in batches for row in batch.to_pylist()),
                )
            )

        partial_sums = self._cached[-1].mapInArrow(aggregate_partition, _SUMS)
        num_partitions = self._tasks
        while num_partitions > DRIVER_FAN_IN:
            num_partitions = math.ceil(num_partitions / TASK_FAN_IN)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                merge_partial_sums, _SUMS
            )
        totals = _sum_sparse_totals(end_offsets[-1], partial_sums.collect())
        self._release(keep=1)
        return dict(zip(aggregators, np.split(totals, end_offsets[:-1]), strict=True))

    def update(
        self, updaters: Mapping[int, Callable[[np.ndarray, np.ndarray], np.ndarray]]
    ) -> None:
        """Replace the given models' residuals with ``updater(codes, residuals)``.

        The update is evaluated lazily during the next pass, unless a checkpoint is due.
        """
        updates = [(self._seats[model], updater) for model, updater in updaters.items()]

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row_set_id, keys, codes, old_residuals in _deserialize_blocks(batches):
                residuals = old_residuals.copy()
                for layout, updater in updates:
                    if layout.row_set == row_set_id:
                        residuals[layout.residual] = updater(
                            codes[layout.columns], old_residuals[layout.residual]
                        )
                yield _serialize_block(row_set_id, keys, codes, residuals)

        updated_df = self._cached[-1].mapInArrow(update_partition, _BLOCKS)
        self._updates += 1
        if self._updates % STORE_EVERY:
            self._cached.append(updated_df.persist())
        else:
            self._store(updated_df)

    def close(self) -> None:
        self._release(keep=0)
        if self._folder:
            self._folder.remove()

    def _store(self, rows: DataFrame) -> None:
        folder = scratch_folder(rows.sparkSession)
        rows.write.parquet(f"{folder.path}/rows")
        self.close()
        checkpoint_df = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{folder.path}/rows"
        )
        self._folder, self._tasks, self._cached = (
            folder,
            checkpoint_df.rdd.getNumPartitions(),
            [checkpoint_df.persist()],
        )

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _repartition_into_blocks(row_sets: Sequence[_RowSet]) -> DataFrame:
    """Pack all row sets into blocks with one shuffle, using balanced partitions to keep all cores busy during a pass."""
    num_cores = row_sets[0].rows.sparkSession.sparkContext.defaultParallelism
    total_rows = sum(s.row_count for s in row_sets)
    min_partitions = math.ceil(total_rows / MAX_TASK_ROWS)
    num_partitions = max(
        min_partitions,
        min(
            math.ceil(total_rows / MIN_TASK_ROWS),
            math.ceil(min_partitions / num_cores) * num_cores,
        ),
    )
    row_set_dfs, row_offset = [], 0
    for row_set_id, row_set in enumerate(row_sets):
        partition_id = (
            (row_offset + F.pmod("key", F.lit(row_set.row_count)))
            * num_partitions
            / total_rows
        ).cast("int")
        row_set_dfs.append(
            row_set.rows.withColumns(
                {"row_set": F.lit(row_set_id), "task": partition_id}
            )
        )
        row_offset += row_set.row_count
    encoding_params = [(row_set.edges, len(row_set.columns)) for row_set in row_sets]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, BLOCK_BATCHES)):
            rows = pa.concat_batches(block_batches)
            row_set_ids = rows["row_set"].to_numpy()
            for row_set_id in np.unique(row_set_ids).tolist():
                keys, values, residuals, _ = rows.filter(
                    row_set_ids == row_set_id
                ).columns
                edges, num_models = encoding_params[row_set_id]
                yield _serialize_block(
                    row_set_id,
                    keys.to_numpy(),
                    encode(values, edges),
                    np.tile(residuals.to_numpy(), num_models),
                )

    return (
        reduce(DataFrame.union, row_set_dfs)
        .repartitionById(num_partitions, "task")
        .drop("task")
        .mapInArrow(pack_blocks, _BLOCKS)
    )


def _serialize_block(
    row_set: int, keys: np.ndarray, codes: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[row_set], *[[array.tobytes()] for array in (keys, codes, residuals)]],
        names=_BLOCKS.names,
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        keys = np.frombuffer(block["keys"], np.uint64)
        codes = np.frombuffer(block["codes"], np.uint8)
        residuals = np.frombuffer(block["residuals"])
        yield block["row_set"], keys, codes.reshape(-1, len(keys)), residuals.reshape(
            -1, len(keys)
        )


def _encode_sparse_totals(totals: np.ndarray, offset: int = 0) -> pa.RecordBatch:
    """Encode nonzero totals as a bitset and values per dtype. Most are small counts that fit in one byte."""
    counts = totals.clip(0, 2**16 - 1).astype(np.uint16)
    is_count = counts == totals
    dtype_masks = [
        (is_count & (counts > 0) & (counts < 2**8), "uint8"),
        (is_count & (counts >= 2**8), "uint16"),
        (~is_count, "float64"),
    ]
    rows = [
        (
            offset,
            np.packbits(mask).tobytes(),
            totals[mask].astype(dtype).tobytes(),
            dtype,
        )
        for mask, dtype in dtype_masks
    ]
    return pa.record_batch(list(map(list, zip(*rows, strict=True))), names=_SUMS.names)


def _sum_sparse_totals(size: int, partial_sums: Iterable[Iterable]) -> np.ndarray:
    totals = np.zeros(size)
    for offset, bitset, values, dtype in partial_sums:
        nonzero_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitset, np.uint8)).view(bool)
        )
        np.add.at(
            totals[offset:], nonzero_indices, np.frombuffer(values, dtype).astype(float)
        )
    return totals
