"""Compare hard negative mining and nearest neighbor search with brute force on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.llm import vectors as blocks
from starcast.llm.hard_negatives import (
    MiningSettings,
    compute_angles,
    compute_axis_angles,
    compute_upper_bound_factors,
    mine_hard_negatives,
    compute_principal_axes,
    fit_reference_directions,
    compute_score_bounds,
)
from starcast.llm.nearest_neighbors import CONFIDENCE, OneBitQuantizer, OneBitIndex
from starcast.llm.queries import nearest_embeddings, read_table
from starcast.session import create_local_dataframe
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_ROWS = [
    (900, None, 1),
    (901, [1.0, None], 1),
    (902, [np.nan], 1),
    (903, [np.inf], 1),
    (None, [9.0], 1),
]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)
    monkeypatch.setattr(blocks, "QUERY_BLOCK_ROWS", 40)


def make_clustered_vectors(count: int, dimensions: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(8, dimensions))
    points = centers[rng.integers(8, size=count)] + noise * rng.normal(
        size=(count, dimensions)
    )
    return (points * rng.uniform(0.7, 1.3, (count, 1))).astype(np.float32).astype(float)


def edge_case_rows() -> list[tuple]:
    """Return skewed rows plus short, empty, zero and opposite vectors.

    A third of the skewed rows share one vector, and half share one label.
    """
    points = make_clustered_vectors(400, 6, 0.4).tolist()
    rows = [
        (n - 50, points[n if n % 3 else 0], n % 4 if n % 2 else 0) for n in range(400)
    ]
    rows += [(500, [2.0], 1), (505, [], 1), (510, [0.0] * 6, 3)]
    return rows + [(515, [1.0], 8), (520, [-1.0], 8), (525, [1.0], 9)]


def brute_force_ranking(points: dict, query_id: int) -> list[tuple]:
    padded = {n: np.pad(point, (0, 64 - len(point))) for n, point in points.items()}
    scores = [
        (n, (padded[query_id] * point).sum())
        for n, point in padded.items()
        if n != query_id
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))


def ceilings(points: np.ndarray, num_axes: int) -> np.ndarray:
    factors = compute_upper_bound_factors(
        compute_axis_angles(compute_principal_axes(points, num_axes), points),
        np.linalg.norm(points, axis=1),
    )
    return factors @ factors.T


@pytest.mark.parametrize(
    "settings", [MiningSettings(), MiningSettings(directions=2, axes=3)]
)
def test_hard_negatives_match_brute_force(spark, small_blocks, settings):
    rows, expected = edge_case_rows(), []
    points = {n: np.floor(256 * np.array(point)) for n, point, _ in rows}
    labels = {n: label for n, _, label in rows}
    for anchor_id in (n for n in points if n % 5 == 0):
        ranking = brute_force_ranking(points, anchor_id)
        for positive_id, positive_score in [
            hit for hit in ranking if labels[hit[0]] == labels[anchor_id]
        ][:5]:
            negatives = [
                (n, s)
                for n, s in ranking
                if labels[n] != labels[anchor_id]
                and 80 * positive_score <= 100 * s <= 100 * positive_score
            ]
            expected += [
                (anchor_id, positive_id, rank, n, positive_score, score)
                for rank, (n, score) in enumerate(negatives[:5], 1)
            ]
    input_rows = [
        *rows,
        *rows[:9],
        *INVALID_ROWS,
        (905, [1.0], None),
        (910, [1e30], 1),
        (500, [1.0], 1),
    ]
    vectors_df = with_clashing_columns(
        create_local_dataframe(spark, input_rows, VECTOR_SCHEMA)
    )
    negatives_df = mine_hard_negatives(vectors_df, F.col("vec_id") % 5 == 0, settings)
    assert collect_tuples(negatives_df) == sorted(expected) and len(expected) > 1500


@pytest.mark.parametrize(
    ("dimensions", "scale"), [(1, 256), (2, 3), (2, 2**28), (64, 256), (1024, 2**24)]
)
def test_score_bounds_hold_even_for_degenerate_triangles(dimensions, scale):
    base = np.floor(scale * make_clustered_vectors(100, dimensions, 0.01))
    points = np.vstack([base, -base, base // 2, 0 * base[:1]])
    angles = compute_angles(fit_reference_directions(points, 16), points)
    norms = np.linalg.norm(points, axis=1)
    for query_index, scores in enumerate(
        points.astype(np.int64) @ points.astype(np.int64).T
    ):
        lower, upper = compute_score_bounds(
            angles[query_index], angles.T, norms[query_index] * norms
        )
        assert (lower <= scores).all() and (scores <= upper).all()


@pytest.mark.parametrize("axes", [0, 1, 48])
@pytest.mark.parametrize(
    ("dimensions", "scale"), [(1, 256), (2, 3), (2, 2**28), (64, 256), (1024, 2**24)]
)
def test_scores_do_not_exceed_principal_axis_bounds(dimensions, scale, axes):
    base = np.floor(scale * make_clustered_vectors(100, dimensions, 0.01))
    points = np.vstack([base, -base, base // 2, 0 * base[:1]])
    assert (
        points.astype(np.int64) @ points.astype(np.int64).T
        <= ceilings(points, axes).astype(np.int64)
    ).all()


def test_single_axis_bound_matches_triangle_inequality_bound():
    points = np.floor(256 * make_clustered_vectors(200, 8, 1.0))
    angles = compute_angles(compute_principal_axes(points, 1), points)
    norms = np.linalg.norm(points, axis=1)
    _, upper = compute_score_bounds(angles[0], angles.T, norms[0] * norms)
    assert (np.abs(ceilings(points, 1)[0] - upper) <= 1 + 2e-4 * norms[0] * norms).all()


def test_principal_axis_bounds_prune_most_isotropic_vectors():
    points = np.floor(256 * np.random.default_rng(1).normal(size=(3000, 64)))
    fifth_best_scores = np.sort(points[:50] @ points.T)[:, [-6]]
    assert (
        ceilings(points, MiningSettings().axes)[:50] >= 0.8 * fifth_best_scores
    ).mean() < 0.35


def test_angle_bounds_prune_most_clustered_vectors():
    points = np.floor(256 * make_clustered_vectors(2000, 64, 0.2))
    angles = compute_angles(fit_reference_directions(points, 16), points)
    norms = np.linalg.norm(points, axis=1)
    _, upper = compute_score_bounds(angles[0], angles.T, norms[0] * norms)
    assert (upper >= 0.8 * np.sort(points @ points[0])[-5]).mean() < 0.15


def test_high_confidence_search_matches_brute_force_on_edge_cases(spark, small_blocks):
    rows = edge_case_rows()
    points = {n: np.array(point) for n, point, _ in rows if any(point)}
    vectors_df = with_clashing_columns(
        create_local_dataframe(spark, [*rows, *rows[:9], *INVALID_ROWS], VECTOR_SCHEMA)
    )
    actual = collect_tuples(
        OneBitIndex.build(vectors_df).search(
            vectors_df.filter("vec_id % 5 = 0"), 7, confidence=6.0
        )
    )
    expected = [
        (q, rank, *hit)
        for q in points
        if q % 5 == 0
        for rank, hit in enumerate(brute_force_ranking(points, q)[:7], 1)
    ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


@pytest.mark.parametrize(
    ("dimensions", "noise", "shift"), [(64, 100.0, 0.0), (200, 0.5, 3.0)]
)
def test_estimates_are_unbiased_within_bounds_and_prune_most_rerank_candidates(
    dimensions, noise, shift
):
    points = make_clustered_vectors(8000, dimensions, noise) + shift
    quantizer = OneBitQuantizer.around(points.mean(axis=0))
    codes = pa.Table.from_struct_array(quantizer.encode(blocks.as_lists(points)))
    exact_scores = points[:50] @ points.T
    estimates, deviations = map(
        np.array, zip(*quantizer.estimate(points[:50], codes), strict=True)
    )
    z_scores = (exact_scores - estimates) / deviations
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.7 < z_scores.std() < 1
        and (z_scores > CONFIDENCE).mean() < 0.01
    )
    upper_bounds = estimates + CONFIDENCE * deviations
    candidates = [
        blocks.select_top_k_candidates(upper, scores.take, 20)
        for upper, scores in zip(upper_bounds, exact_scores, strict=True)
    ]
    assert np.mean([len(indices) for indices in candidates]) < 0.2 * len(points)
    assert (
        np.mean(
            [
                np.isin(scores.argsort()[-20:], indices)
                for scores, indices in zip(exact_scores, candidates, strict=True)
            ]
        )
        > 0.99
    )


def test_nearest_embeddings_meets_recall_threshold(spark, data_dir):
    points = {
        row.vec_id: np.array(row.embedding)
        for row in read_table(spark, data_dir, "embeddings").collect()
    }
    expected = {
        (query, n)
        for query in points
        if query % 20 == 0
        for n, _ in brute_force_ranking(points, query)[:20]
    }
    actual = set(
        collect_tuples(nearest_embeddings(spark, data_dir).select("query_id", "vec_id"))
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_reported_recall_matches_recall_against_brute_force(spark):
    points = dict(enumerate(make_clustered_vectors(600, 64, 100.0)))
    vectors_df = create_local_dataframe(
        spark, [(n, point.tolist(), 0) for n, point in points.items()], VECTOR_SCHEMA
    )
    index = OneBitIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    retrieved = set(
        collect_tuples(
            index.search(queries_df, 10, confidence=0.0).select("query_id", "vec_id")
        )
    )
    expected = [
        (
            q,
            sum((q, n) in retrieved for n, _ in brute_force_ranking(points, q)[:10])
            / 10,
        )
        for q in points
        if q % 10 == 0
    ]
    assert (
        collect_tuples(index.recall(queries_df, 10, confidence=0.0)) == expected
        and min(recall for _, recall in expected) < 1
    )


def test_saved_index_supports_upserts(spark, output):
    rows = edge_case_rows()
    initial_rows = [*rows[:200], (500, [-7.0], 1)]
    upsert_rows = [*rows[200:], *INVALID_ROWS]
    OneBitIndex.build(create_local_dataframe(spark, initial_rows, VECTOR_SCHEMA)).save(
        output
    )
    index = OneBitIndex.load(spark, output).add(
        with_clashing_columns(create_local_dataframe(spark, upsert_rows, VECTOR_SCHEMA))
    )
    neighbors_df = index.search(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA).filter("vec_id % 25 = 0"),
        7,
        confidence=6.0,
    )
    points = {n: np.array(point) for n, point, _ in rows if any(point)}
    expected = [
        (q, rank, n)
        for q in points
        if q % 25 == 0
        for rank, (n, _) in enumerate(brute_force_ranking(points, q)[:7], 1)
    ]
    assert collect_tuples(
        neighbors_df.drop("score")
    ) == expected and index.vectors.count == len(points)
    with pytest.raises(ValueError, match="6 dimensions"):
        index.add(create_local_dataframe(spark, [(1, [1.0] * 7, 0)], VECTOR_SCHEMA))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_for_small_tables_of_identical_vectors(spark, count):
    vectors_df = create_local_dataframe(
        spark, [(n, [1.0, 2.0], n // 2) for n in range(count)], VECTOR_SCHEMA
    )
    expected_neighbors = [
        (query, n, 5.0) for query in range(count) for n in range(count) if n != query
    ]
    assert (
        collect_tuples(OneBitIndex.build(vectors_df).search(vectors_df).drop("rank"))
        == expected_neighbors
    )
    negatives_df = mine_hard_negatives(vectors_df, F.lit(True)).select(
        "anchor_id", "positive_id", "negative_id"
    )
    assert collect_tuples(negatives_df) == (
        [(0, 1, 2), (1, 0, 2)] if count == 3 else []
    )
