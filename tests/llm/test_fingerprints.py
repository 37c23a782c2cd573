import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    merge,
    merge_sketches,
    estimate_jaccard,
    sketch,
)
from starcast.llm.queries import similarity_report
from starcast.llm.shingles import iter_shingle_hashes
from starcast.llm.successors import with_next_text
from starcast.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_tuples


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def estimates(spark, pairs) -> list[tuple]:
    pairs_df = create_local_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    sketches_df = pairs_df.withColumns({"a": sketch(a), "b": sketch(b)})
    metrics_df = sketches_df.select(
        "n",
        estimate_jaccard(a, b),
        estimate_containment(a, b),
        estimate_distinct_count(a),
    )
    return [row[1:] for row in collect_tuples(metrics_df, "n")]


def exact_shingle_overlap(first: str | None, second: str | None) -> tuple:
    a, b = shingles(first), shingles(second)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def test_estimates_are_exact_for_short_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100),
        generate_prose(1, 100).upper(),
        generate_prose(1, 100)[:300],
        "la " * 10_000,
    ]
    pairs = [(first, second) for first in texts for second in texts]
    assert estimates(spark, pairs) == [
        pytest.approx(exact_shingle_overlap(*pair)) for pair in pairs
    ]


def test_estimates_are_accurate_and_unbiased_for_long_texts(spark):
    pairs = []
    for seed in range(60):
        shared_text = generate_prose(seed, 100 * seed)
        pairs.append(
            (
                f"{shared_text} {generate_prose(seed + 100, 2000)}",
                f"{generate_prose(seed + 200, 3000)} {shared_text}",
            )
        )
    actual = np.array(estimates(spark, pairs))
    expected = np.array([exact_shingle_overlap(*pair) for pair in pairs])
    errors = np.column_stack(
        [actual[:, :2] - expected[:, :2], actual[:, 2] / expected[:, 2] - 1]
    )
    assert (abs(errors.mean(axis=0)) < 0.03).all()
    assert (errors.std(axis=0) < [0.05, 0.06, 0.12]).all()


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_prose(5, 200_000).split()
    chunks = [
        (1, " ".join(words[start : start + 1004]))
        for start in range(0, len(words) - 4, 1000)
    ]
    chunks_df = documents(
        spark, [*chunks, *chunks[:3], (None, "no id"), (2, None)]
    ).withColumn("sketch", sketch("text"))
    full_text_df = documents(
        spark, [(None, "no id"), (1, " ".join(words)), (2, "")]
    ).select("doc_id", sketch("text"))
    expected = collect_tuples(full_text_df, "doc_id")
    assert (
        collect_tuples(
            merge_sketches(with_clashing_columns(chunks_df), "doc_id"), "doc_id"
        )
        == expected
    )
    half_sketches = [
        sketch(F.lit(" ".join(half))).alias(name)
        for name, half in (("a", words[:504]), ("b", words[500:]))
    ]
    assert (
        spark.range(1)
        .select(*half_sketches)
        .select(merge(F.col("a"), F.col("b")))
        .first()[0]
        == expected[1][1]
    )
    assert merge_sketches(chunks_df.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashes_are_independent_of_chunk_size(width):
    for text_bytes in (
        text.encode() for text in [*EDGE_CASE_TEXTS[1:], generate_prose(1, 300)]
    ):
        results = [
            np.concatenate(
                [np.zeros(0, int), *iter_shingle_hashes(text_bytes, width, chunk_size)]
            )
            for chunk_size in (1, 7, 100, 10**6)
        ]
        assert all(np.array_equal(hashes, results[-1]) for hashes in results)


@pytest.mark.parametrize("count", [0, 1, 300])
def test_with_next_text_handles_null_and_duplicate_ids(spark, count):
    ids = [None, 5, 5, -1, *range(2**62, 2**62 + 200), *[5] * 90, *[None] * 6][:count]
    rows = [
        (doc_id, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)])
        for n, doc_id in enumerate(ids, 4)
    ]
    sorted_rows = sorted(
        [(doc_id, text or "") for doc_id, text in rows],
        key=lambda row: (row[0] or math.inf, row[1]),
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1], strict=True
        )
    ]
    paired_df = with_next_text(
        with_clashing_columns(documents(spark, rows)).repartition(3)
    )
    assert Counter(map(tuple, paired_df.collect())) == Counter(expected)


def test_similarity_report_matches_exact_shingle_overlap(spark):
    texts = [*EDGE_CASE_TEXTS, *[generate_prose(1, 100)[: 40 * n] for n in range(12)]]
    rows = [
        (None, text, texts[n - 2], texts[(n + 1) % len(texts)])
        for n, text in enumerate(texts)
    ] * 2
    schema = "doc_id bigint, text string, edited_text string, next_text string"
    versions_df = with_clashing_columns(create_local_dataframe(spark, rows, schema))
    for row, (_, text, edited_text, next_text) in zip(
        similarity_report(versions_df).collect(), rows, strict=True
    ):
        assert row.n_chars == len(text or "")
        assert (
            row.edited_sha256
            == hashlib.sha256((edited_text or "").encode()).hexdigest()
        )
        assert (
            row.near_edited,
            row.contained_in_edited,
            row.distinct_shingles,
        ) == pytest.approx(exact_shingle_overlap(text, edited_text))
        assert row.near_next == pytest.approx(exact_shingle_overlap(text, next_text)[0])
        assert (row.fingerprint == row.edited_fingerprint) == (
            shingles(text) == shingles(edited_text)
        )
    assert similarity_report(versions_df.limit(0)).count() == 0
