"""Bottom-k sketches, which summarize a set of shingles by its ``k`` smallest hashes.

These hashes are a uniform sample that is consistent across documents. Sketches can therefore be merged into the sketch
of their union, or compared to estimate overlap (Broder, "On the resemblance and containment of documents", 1997).
A sketch with fewer than ``k`` hashes is complete and gives exact estimates. Sketches are compatible only if they use
the same ``k``.

All functions except ``merge_sketches`` are column expressions, which preserve all rows and other columns.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import map_text_rows, map_texts
from starcast.llm.expressions import hex64, let
from starcast.llm.shingles import iter_shingle_hashes
from starcast.plans.joins import Key, key_columns
from starcast.plans.ranking import top_k

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the ``k`` smallest distinct hashes of the full text's lowercased word shingles, in ascending order.

    Text that is null or has no words yields an empty sketch.
    """
    return map_texts(
        text, partial(_compute_bottom_k_hashes, k, shingle_words), pa.list_(pa.int64())
    )


def sketch_texts(
    texts: Sequence[Column | str],
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return an array with one sketch per text column, reusing cached sketches for texts in the previous row."""
    cache = {}

    def sketch_row(*row: str) -> list[np.ndarray]:
        nonlocal cache
        cache = {
            text: (
                cache[text]
                if text in cache
                else _compute_bottom_k_hashes(k, shingle_words, text)
            )
            for text in row
        }
        return [cache[text] for text in row]

    return map_text_rows(texts, sketch_row, pa.list_(pa.list_(pa.int64())))


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union.

    If parts of a text overlap by ``shingle_words - 1`` words, merging their sketches gives the full text's sketch.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, by: Key, column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches by key, including null keys. Each task emits at most ``k`` hashes per key, even for hot keys."""
    group_key = F.struct(*key_columns(by)).alias("group")
    hashes = df.select(group_key, F.explode_outer(column).alias("hash")).distinct()
    bottom_k = top_k(hashes, "group", [F.asc_nulls_last("hash")], k)
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("merged")
    )
    return merged.select("group.*", F.col("merged").alias(column))


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative standard error of about ``1 / sqrt(k)``."""
    hash_space_fraction = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), hash_space_fraction), F.size(hashes).cast("double")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity from two sketches. Return 1 if both are empty, or null if either is null."""
    union_size = _count_comparable_hashes(F.array_union(left, right), left, right, k)
    similarity = F.try_divide(F.array_size(F.array_intersect(left, right)), union_size)
    return F.when(left == right, 1.0).otherwise(similarity)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the query's shingles that occur in the reference. Return 1 if the query is empty.

    The result is null if the reference is so much larger that no query hash falls within its sketch's range.
    """
    containment = F.try_divide(
        F.array_size(F.array_intersect(query, reference)),
        _count_comparable_hashes(query, query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode the sketch as 16 hex digits per hash."""
    return F.array_join(F.transform(hashes, hex64), "")


def _compute_bottom_k_hashes(k: int, shingle_words: int, text: str) -> np.ndarray:
    bottom_k = np.zeros(0, np.int64)
    for batch in iter_shingle_hashes(text.lower().encode(), shingle_words):
        hashes = np.sort(np.concatenate([bottom_k, batch]))
        bottom_k = np.concatenate(
            [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]][: k - 1]]
        )
    return bottom_k


def _count_comparable_hashes(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the hashes in the range fully covered by both sketches."""
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**63 - 1))
    return let(
        threshold, lambda bound: F.size(F.filter(hashes, lambda value: value <= bound))
    )
