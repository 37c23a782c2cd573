"""Approximate maximum inner product search using random rotation and one-bit quantization.

Each vector is centered on the dataset centroid, randomly rotated and reduced to its sign bits. The inner product of
the signs with a query, corrected for their alignment with the centered vector, is an unbiased estimate with known
variance (Gao and Long, "RaBitQ", SIGMOD 2024). Queries are quantized to four bits per component, so an estimate needs
only bitwise ANDs and popcounts. Vectors whose estimate plus error bound reaches the current top scores are reranked
exactly; there is no fixed number of candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.vectors import (
    VectorTable,
    as_lists,
    as_matrix,
    compare_blocks,
    top_k_indices,
    is_finite_vector,
    materialize_vectors,
    select_top_k_candidates,
)
from starcast.plans.ranking import top_k
from starcast.plans.scratch import materialize

# Low-dimensional vectors are rotated into a larger space, because the error scales as 1 / sqrt(code length).
MIN_BITS = 128
# Error bound in standard deviations. A borderline neighbor is missed about 1% of the time.
CONFIDENCE = 2.3

_QUERY_BITS = 4
_SCALAR_FIELDS = ("scale", "spread", "offset")
_ENCODED_SCHEMA = (
    f"code array<bigint>, {', '.join(f'{name} double' for name in _SCALAR_FIELDS)}"
)
_NEIGHBORS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True, eq=False)
class OneBitQuantizer:
    """RaBitQ quantizer. ``rotation`` has one orthonormal row per dimension and one column per bit."""

    center: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(
        cls, center: np.ndarray, min_bits: int = MIN_BITS, seed: int = 7
    ) -> Self:
        num_bits = -(-max(len(center), min_bits) // 64) * 64
        return cls(
            center,
            np.linalg.qr(
                np.random.default_rng(seed).normal(size=(num_bits, len(center)))
            )[0].T.copy(),
        )

    def encode(self, embeddings: pa.Array) -> pa.StructArray:
        """Quantize each vector into a ``code`` of 64-bit words and its correction scalars.

        ``scale`` converts the inner product of the signs and a centered query into the estimate, ``spread`` is the
        estimate's standard deviation per unit of query norm, and ``offset`` compensates for centering the query.
        """
        centered = as_matrix(embeddings, len(self.center)) - self.center
        num_bits = self.rotation.shape[1]
        rotated = centered @ self.rotation
        squared_norms = (centered**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        spread = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        code = as_lists(np.packbits(rotated > 0, axis=1).view(np.int64))
        return pa.StructArray.from_arrays(
            [code, scale, spread, centered @ self.center], ["code", *_SCALAR_FIELDS]
        )

    def estimate(
        self, queries: np.ndarray, encoded: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with the encoded vectors, and their standard deviations."""
        words = (
            as_matrix(encoded["code"], self.rotation.shape[1] // 64, np.int64)
            .view(np.uint64)
            .T.copy()
        )
        scale, spread, offset = (encoded[name].to_numpy() for name in _SCALAR_FIELDS)
        popcounts = np.bitwise_count(words).sum(axis=0, dtype=float)
        bit_weights = 1 << np.arange(_QUERY_BITS)
        for query in queries:
            rotated = (query - self.center) @ self.rotation
            min_value = rotated.min()
            step = np.ptp(rotated) / bit_weights.sum()
            quantized = np.rint((rotated - min_value) / (step or 1)).astype(int)
            bit_planes = np.packbits(quantized & bit_weights[:, None], axis=1).view(
                np.uint64
            )
            overlap_counts = np.bitwise_count(bit_planes[:, :, None] & words).sum(
                axis=1, dtype=np.float32
            )
            masked_sum = (
                step * (bit_weights.astype(np.float32) @ overlap_counts)
                + min_value * popcounts
            )
            signed_sum = 2 * masked_sum - (step * quantized + min_value).sum()
            rounding_stddev = step * np.sqrt(len(quantized) / 12)
            stddev = spread * np.linalg.norm(rotated) + scale * rounding_stddev
            yield scale * signed_sum + offset + query @ self.center, stddev


@dataclass(frozen=True)
class OneBitIndex:
    """Valid vectors and their codes. The quantizer is sent to every task; its size depends only on dimensionality."""

    coder: OneBitQuantizer
    vectors: VectorTable

    @classmethod
    def build(cls, vectors: DataFrame, min_bits: int = MIN_BITS, seed: int = 7) -> Self:
        """Index a table of ``vec_id`` and ``embedding``, which may be empty. Other columns are ignored.

        A row is dropped if its id, vector or any component is null, a component is not finite, or the vector is
        zero or empty. Duplicate ids keep the row that sorts last. Shorter vectors are zero-padded.
        """
        table = _prepare_valid_vectors(vectors)
        center = np.zeros(table.dimensions)
        for axis, mean in (
            table.rows.select(F.posexplode("embedding"))
            .groupBy("pos")
            .avg("col")
            .collect()
        ):
            center[axis] = mean
        coder = OneBitQuantizer.around(center, min_bits, seed)
        return cls(
            coder, table._replace(rows=materialize(_with_codes(table.rows, coder)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved index. Only the quantizer is collected; the vectors are read lazily."""
        axes = spark.read.parquet(f"{path}/coder").toArrow().sort_by("axis")
        rows = spark.read.parquet(f"{path}/rows")
        coder = OneBitQuantizer(
            axes["center"].to_numpy(),
            as_matrix(axes["rotation"], len(axes["rotation"][0])),
        )
        return cls(coder, VectorTable(rows, rows.count(), len(axes)))

    def save(self, path: str) -> None:
        """Write the index to a new directory. The quantizer is written last, so a partial write cannot be loaded."""
        rows = self.vectors.rows
        center = self.coder.center
        axes = pa.table(
            {
                "axis": np.arange(len(center)),
                "center": center,
                "rotation": as_lists(self.coder.rotation),
            }
        )
        rows.write.parquet(f"{path}/rows")
        rows.sparkSession.createDataFrame(axes).coalesce(1).write.parquet(
            f"{path}/coder"
        )

    def add(self, vectors: DataFrame) -> Self:
        """Return a new index with the valid vectors upserted by id. Only the incoming vectors are encoded.

        The centroid is not updated, so vectors far from it have wider error bounds and cause more reranking.
        Raises ``ValueError`` if a vector has more dimensions than the index.
        """
        new = _prepare_valid_vectors(vectors)
        old = self.vectors
        if new.dimensions > old.dimensions:
            raise ValueError(
                f"The index has {old.dimensions} dimensions, but a new vector has {new.dimensions}."
            )
        rows = materialize(
            old.rows.join(new.rows, "vec_id", "anti").union(
                _with_codes(new.rows, self.coder)
            )
        )
        return replace(self, vectors=old._replace(rows=rows, count=rows.count()))

    def search(
        self, queries: DataFrame, count: int = 20, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return each query's approximate top ``count``: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

        Queries follow the same schema and validation rules as indexed rows. A query never matches the row with its
        own id. Ties go to the smaller id. A higher ``confidence`` reranks more vectors and improves recall.
        """
        return self._nearest(
            _prepare_valid_vectors(queries),
            count,
            partial(_search_block, self.coder, count, confidence),
        )

    def recall(
        self, queries: DataFrame, count: int = 20, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Measure the ``recall`` of ``search`` per ``query_id`` against a brute-force scan, to tune ``confidence``.

        A row that ties with the last true neighbor counts as a hit. Queries with no candidates are omitted.
        """
        valid_queries = _prepare_valid_vectors(queries)
        approximate = self._nearest(
            valid_queries, count, partial(_search_block, self.coder, count, confidence)
        )
        exact = self._nearest(
            valid_queries, count, partial(_scan_block, self.vectors.dimensions, count)
        )
        exact_stats = exact.groupBy("query_id").agg(
            F.min("score").alias("least"), F.count("*").alias("wanted")
        )
        recall = F.count_if(F.col("score") >= F.col("least")) / F.max("wanted")
        return (
            exact_stats.join(approximate, "query_id", "left")
            .groupBy("query_id")
            .agg(recall.alias("recall"))
        )

    def _nearest(
        self,
        asked: VectorTable,
        count: int,
        search: Callable[[pa.Table, pa.Table], Iterator],
    ) -> DataFrame:
        # Truncate queries to the index's dimensions; extra components would only be multiplied by zero.
        truncated = asked.rows.withColumn(
            "embedding", F.slice("embedding", 1, self.vectors.dimensions)
        )
        candidates = compare_blocks(
            asked._replace(rows=truncated), self.vectors, search, _NEIGHBORS_SCHEMA
        )
        neighbors = top_k(candidates, "query_id", [F.desc("score"), "vec_id"], count)
        return neighbors.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _prepare_valid_vectors(vectors: DataFrame) -> VectorTable:
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return materialize_vectors(
        vectors.select("vec_id", "embedding").filter(is_finite_vector() & is_nonzero)
    )


def _with_codes(rows: DataFrame, coder: OneBitQuantizer) -> DataFrame:
    @F.arrow_udf(_ENCODED_SCHEMA)
    def encode(embeddings: pa.Array) -> pa.Array:
        return coder.encode(embeddings)

    return rows.withColumn("coded", encode("embedding")).select(
        "vec_id", "embedding", "coded.*"
    )


def _search_block(
    coder: OneBitQuantizer,
    count: int,
    confidence: float,
    asked: pa.Table,
    rows: pa.Table,
) -> Iterator[tuple]:
    queries, vectors = (
        as_matrix(table["embedding"], len(coder.center)) for table in (asked, rows)
    )
    ids = rows["vec_id"].to_numpy()
    estimates = coder.estimate(queries, rows)
    for query_id, query, (estimate, stddev) in zip(
        asked["vec_id"].to_numpy(), queries, estimates, strict=True
    ):
        score_fn = partial(_inner_products, query, vectors)
        # Request one extra candidate, since the query's own row may be in the top k.
        candidates = select_top_k_candidates(
            estimate + confidence * stddev, score_fn, count + 1
        )
        candidates = candidates[ids[candidates] != query_id]
        scores = score_fn(candidates)
        top_indices = top_k_indices(scores, ids[candidates], count)
        yield query_id, ids[candidates[top_indices]], scores[top_indices]


def _scan_block(
    dimensions: int, count: int, asked: pa.Table, rows: pa.Table
) -> Iterator[tuple]:
    queries, vectors = (
        as_matrix(table["embedding"], dimensions) for table in (asked, rows)
    )
    ids = rows["vec_id"].to_numpy()
    for query_id, query in zip(asked["vec_id"].to_numpy(), queries, strict=True):
        candidates = np.flatnonzero(ids != query_id)
        scores = _inner_products(query, vectors, candidates)
        top_indices = top_k_indices(scores, ids[candidates], count)
        yield query_id, ids[candidates[top_indices]], scores[top_indices]


def _inner_products(
    query: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    # Avoid a matrix product: it may round identical rows differently, so their scores would no longer tie.
    return (vectors.take(rows, axis=0) * query).sum(axis=1)
