"""Hard negatives for contrastive training: rows with other labels that score nearly as high as an anchor's positives.

Scores are integer inner products of quantized vectors. Every vector stores its norm and its angles to a few reference
directions. Angles obey the triangle inequality, so two vectors at angles ``a`` and ``b`` from one direction are between
``|a - b|`` and ``min(a + b, 2 pi - a - b)`` apart. The cosines of the tightest such bounds, multiplied by both norms,
bound the score. Only rows whose score interval overlaps a target window are scored.

A direction gives tight bounds only for nearby vectors, so some directions are cluster centroids. The others are
orthogonal axes, whose bounds can be combined. For one axis the interval is ``cos a cos b +- sin a sin b``; for several,
the cosine products are summed, and the sines use the angles to the subspace spanned by the axes. This also prunes
vectors that are spread evenly over many dimensions.

The result is exact for any choice of directions, which only affects how many rows are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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

# Tolerances well above the rounding error of arccos near 0 or pi (stored as float32) and of a product, respectively.
_ANGLE_SLACK, _COSINE_SLACK = 1e-4, 1e-9
# Vectors up to this norm have scores that fit into 64 bits.
_MAX_NORM = 2.0**31
_KMEANS_ITERATIONS = 5
_ANCHOR_BATCH_SIZE = 32

_POSITIVES_SCHEMA = "vec_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES_SCHEMA = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each component ``x`` is quantized to ``floor(scale * x)``. ``window`` is the inclusive range for a negative's score,
    as a percentage of its positive's score. ``directions`` cluster centroids and up to ``axes`` principal axes are
    fitted on at most ``sample_size`` vectors.
    """

    positives: int = 5
    negatives: int = 5
    window: tuple[int, int] = (80, 100)
    scale: int = 256
    directions: int = 16
    axes: int = 48
    sample_size: int = 2_048


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Find each anchor's top positives and, for each positive, the top negatives within the score window.

    Positives are other rows with the anchor's label; negatives have a different label. ``vectors`` has ``vec_id``,
    ``embedding`` and ``label``, and ``is_anchor`` may reference ``vec_id`` and ``label``. The result has ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the
    smaller id. Positives without negatives are omitted.

    A row is excluded if its id, label, vector or any component is null, a component is not finite, or its quantized
    norm exceeds 2^31. Rows are deduplicated by id, keeping the greatest. Short vectors are zero-padded, so an empty
    vector scores 0. Other columns are ignored, and empty input returns an empty result.
    """
    valid_vectors = vectors.select("vec_id", "embedding", "label").filter(
        F.col("label").isNotNull() & is_finite_vector()
    )
    table = _with_angles(materialize_vectors(valid_vectors), settings)
    anchor_rows = materialize(table.rows.filter(is_anchor))
    anchors = VectorTable(anchor_rows, anchor_rows.count(), table.dimensions)

    candidates = compare_blocks(
        anchors,
        table,
        partial(_find_block_positives, table.dimensions, settings),
        _POSITIVES_SCHEMA,
    )
    top_matches = top_k(
        candidates,
        "vec_id",
        [F.desc("positive_score"), "positive_id"],
        settings.positives,
    )
    positives = top_matches.groupBy("vec_id").agg(
        F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
    )
    anchors = anchors._replace(rows=materialize(anchor_rows.join(positives, "vec_id")))

    candidates = compare_blocks(
        anchors,
        table,
        partial(_find_block_negatives, table.dimensions, settings),
        _NEGATIVES_SCHEMA,
    )
    top_matches = top_k(
        candidates,
        ["anchor_id", "positive_id"],
        [F.desc("negative_score"), "negative_id"],
        settings.negatives,
    )
    return top_matches.selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def fit_reference_directions(sample: np.ndarray, num_directions: int) -> np.ndarray:
    """Fit unit-length cluster centroids using spherical k-means with farthest-point initialization."""
    points = _normalize_sample(sample)
    directions = points[:1]
    while len(directions) < num_directions:
        directions = np.vstack(
            [directions, points[(points @ directions.T).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(directions)
        np.add.at(sums, (points @ directions.T).argmax(axis=1), points)
        directions = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), directions
        )
    return directions


def compute_principal_axes(sample: np.ndarray, num_axes: int) -> np.ndarray:
    """Return up to ``num_axes`` orthonormal axes that minimize the normalized sample's reconstruction error."""
    return np.linalg.svd(_normalize_sample(sample), full_matrices=False).Vh[:num_axes]


def compute_angles(directions: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return a matrix of angles indexed by (point, direction). Zero vectors are orthogonal to every direction."""
    return _cosines_to_angles(_l2_normalize(points) @ directions.T)


def compute_axis_angles(axes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Like ``compute_angles``, with an extra column for the angle to the orthogonal complement of the axes."""
    unit_vectors = _l2_normalize(points)
    cosines = unit_vectors @ axes.T
    return _cosines_to_angles(
        np.column_stack(
            [cosines, np.linalg.norm(unit_vectors - cosines @ axes, axis=1)]
        )
    )


def compute_upper_bound_factors(
    axis_angles: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Return one row per vector, such that the inner product of two rows is an upper bound on their vectors' score."""
    slack = np.full(len(norms), np.sqrt(_ANGLE_SLACK))
    return np.column_stack([np.cos(axis_angles, dtype=float), slack]) * norms[:, None]


def compute_score_bounds(
    anchor_angles: np.ndarray, angles: np.ndarray, norm_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on an anchor's scores. ``angles`` is indexed by (direction, candidate)."""
    min_angles = (
        np.abs(angles - anchor_angles[:, None]).max(axis=0).astype(float) - _ANGLE_SLACK
    )
    max_angles = (
        np.pi
        - np.abs(angles + anchor_angles[:, None] - np.pi).max(axis=0).astype(float)
        + _ANGLE_SLACK
    )
    lower = np.floor(
        norm_products * (np.cos(np.minimum(max_angles, np.pi)) - _COSINE_SLACK)
    )
    upper = np.ceil(norm_products * (np.cos(np.maximum(min_angles, 0)) + _COSINE_SLACK))
    return lower.astype(np.int64), upper.astype(np.int64)


class _Block:
    def __init__(self, rows: pa.Table, dimensions: int, settings: MiningSettings):
        self.ids, self.labels, self.norms = (
            rows[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        self.points = _quantize_embeddings(
            rows["embedding"], dimensions, settings.scale
        ).astype(np.int64)
        self.angles = as_matrix(
            rows["angles"], settings.directions, np.float32
        ).T.copy()
        self.factors = compute_upper_bound_factors(
            as_matrix(rows["axis_angles"], len(rows["axis_angles"][0])), self.norms
        )

    def ceilings(self, anchors: "_Block") -> Iterator[np.ndarray]:
        """Yield the axis-based upper bounds on this block's scores for each anchor."""
        for start in range(0, len(anchors.ids), _ANCHOR_BATCH_SIZE):
            yield from anchors.factors[
                start : start + _ANCHOR_BATCH_SIZE
            ] @ self.factors.T

    def bounds(
        self, rows: np.ndarray, anchors: "_Block", anchor_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        norm_products = anchors.norms[anchor_index] * self.norms[rows]
        return compute_score_bounds(
            anchors.angles[:, anchor_index],
            self.angles.take(rows, axis=1),
            norm_products,
        )

    def scores(
        self, point: np.ndarray, rows: np.ndarray, selection: np.ndarray
    ) -> np.ndarray:
        return self.points.take(rows[selection], axis=0) @ point


def _find_block_positives(
    dimensions: int, settings: MiningSettings, anchor_rows: pa.Table, rows: pa.Table
) -> Iterator[tuple]:
    """Yield each anchor's top positives in one block, pruning rows whose upper bound cannot reach the top k."""
    anchors = _Block(anchor_rows, dimensions, settings)
    block = _Block(rows, dimensions, settings)
    for anchor_index, (anchor_id, axis_bounds) in enumerate(
        zip(anchors.ids, block.ceilings(anchors), strict=True)
    ):
        positive_indices = np.flatnonzero(
            (block.labels == anchors.labels[anchor_index]) & (block.ids != anchor_id)
        )
        score_fn = partial(block.scores, anchors.points[anchor_index], positive_indices)
        upper = np.minimum(
            axis_bounds[positive_indices],
            block.bounds(positive_indices, anchors, anchor_index)[1],
        )
        candidates = select_top_k_candidates(upper, score_fn, settings.positives)
        ids = block.ids[positive_indices[candidates]]
        scores = score_fn(candidates)
        top_indices = top_k_indices(scores, ids, settings.positives)
        yield anchor_id, ids[top_indices], scores[top_indices]


def _find_block_negatives(
    dimensions: int, settings: MiningSettings, anchor_rows: pa.Table, rows: pa.Table
) -> Iterator[tuple]:
    """Yield the top negatives in one block for each (anchor, positive) pair."""
    anchors = _Block(anchor_rows, dimensions, settings)
    block = _Block(rows, dimensions, settings)
    min_percent, max_percent = settings.window
    queries = zip(
        anchor_rows["positives"].to_pylist(), block.ceilings(anchors), strict=True
    )
    for anchor_index, (positives, axis_bounds) in enumerate(queries):
        windows = [
            (-(-min_percent * score // 100), max_percent * score // 100)
            for _, score in positives
        ]
        may_reach_window = axis_bounds >= min(low for low, _ in windows)
        negative_indices = np.flatnonzero(
            may_reach_window & (block.labels != anchors.labels[anchor_index])
        )
        lower, upper = block.bounds(negative_indices, anchors, anchor_index)
        overlaps_window = np.any(
            [(lower <= high) & (upper >= low) & (low <= high) for low, high in windows],
            axis=0,
        )
        ids = block.ids[negative_indices[overlaps_window]]
        scores = block.scores(
            anchors.points[anchor_index], negative_indices, overlaps_window
        )
        for (positive_id, positive_score), (low, high) in zip(
            positives, windows, strict=True
        ):
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            top_indices = in_window[
                top_k_indices(scores[in_window], ids[in_window], settings.negatives)
            ]
            yield anchors.ids[anchor_index], positive_id, ids[
                top_indices
            ], positive_score, scores[top_indices]


def _with_angles(vectors: VectorTable, settings: MiningSettings) -> VectorTable:
    quantize = partial(
        _quantize_embeddings, dimensions=vectors.dimensions, scale=settings.scale
    )
    sample = (
        vectors.rows.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(settings.sample_size)
        .toArrow()
    )
    sample_points = quantize(sample["embedding"])
    directions = fit_reference_directions(sample_points, settings.directions)
    axes = compute_principal_axes(sample_points, settings.axes)

    @F.arrow_udf("norm double, angles array<float>, axis_angles array<float>")
    def compute_norms_and_angles(embeddings: pa.Array) -> pa.Array:
        points = quantize(embeddings)
        angles = as_lists(compute_angles(directions, points)), as_lists(
            compute_axis_angles(axes, points)
        )
        return pa.StructArray.from_arrays(
            [np.linalg.norm(points, axis=1), *angles], ["norm", "angles", "axis_angles"]
        )

    enriched_df = materialize(
        vectors.rows.withColumn("place", compute_norms_and_angles("embedding")).select(
            *vectors.rows.columns, "place.*"
        )
    )
    return vectors._replace(rows=enriched_df.filter(F.col("norm") <= _MAX_NORM))


def _quantize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int, scale: int
) -> np.ndarray:
    return np.floor(scale * as_matrix(embeddings, dimensions))


def _normalize_sample(sample: np.ndarray) -> np.ndarray:
    return _l2_normalize(
        sample[sample.any(axis=1)] if sample.any() else np.ones((1, sample.shape[1]))
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)
