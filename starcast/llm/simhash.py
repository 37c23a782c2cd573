"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

Anchors are the codewords of the length-31 Hamming code. The code is perfect: every 31-bit string is within covering
radius 1 of exactly one codeword, its home anchor. The build side assigns each string to its home anchor. The probe
side replicates it to every anchor within the covering radius plus the threshold, which includes the home anchors of
all its neighbors (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012).

A single code over the whole fingerprint would need about 10,000 replicas at distance 3. Instead, each half is covered
separately with half the threshold, which at least one half of any matching pair must satisfy. This needs about 31
replicas, spread over 134 million anchors, and has no false negatives.
"""

from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.batches import map_texts
from starcast.llm.documents import document_key, select_kept_documents
from starcast.llm.shingles import iter_shingle_hashes
from starcast.plans.components import connected_components
from starcast.plans.joins import replicate_to_tiles, lookup, compute_tile_grids
from starcast.plans.scratch import materialize
from starcast.session import shuffle_partitions, create_local_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
# Skewed anchors are split into tiles of about this many build and probe rows. Each task compares batches of tiles.
TILE_ROWS = 1024
_BATCH_ROWS = 500_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit strict bitwise majority of the shingle hashes, or 0 without words. Only A-Z are lowercased."""

    def compute_fingerprint(doc_text: str) -> int:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for hashes in iter_shingle_hashes(doc_text.encode().lower(), shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(hashes)
        return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])

    return map_texts(text, compute_fingerprint, pa.int64())


def replicate_to_anchors(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range of either half (its two home anchors at distance 0)."""
    # Flipping a set of bits yields a codeword if and only if the set and the string have the same syndrome.
    flips = [
        (reduce(xor, [bit + 1 for bit in bits], 0), sum(1 << bit for bit in bits))
        for count in range(_search_radius(max_distance) + 1)
        for bits in combinations(range(_CODE_BITS), count)
    ]
    flips = F.broadcast(
        create_local_dataframe(
            fingerprints.sparkSession, flips, "syndrome int, flip bigint"
        )
    )
    half_cols = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << _CODE_BITS) - 1)
        for shift in (0, 32)
    ]
    halves = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*half_cols)).alias("half", "bits")
    )
    anchor = F.col("bits").bitwiseXOR(F.col("flip")) * 2 + F.col("half")
    replicated = halves.withColumn("syndrome", _syndrome(F.col("bits"))).join(
        flips, "syndrome"
    )
    return replicated.select(anchor.alias("anchor"), "fingerprint")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all pairs within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first. Each batch emits at most one edge per fingerprint, however many pairs match.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    build_side = replicate_to_anchors(distinct, 0)
    probe_side = replicate_to_anchors(distinct, max_distance)
    grids = compute_tile_grids(build_side, probe_side, "anchor", tile_rows)
    build_side, probe_side = replicate_to_tiles(build_side, probe_side, "anchor", grids)
    combined = build_side.withColumn("at_home", F.lit(True)).union(
        probe_side.withColumn("at_home", F.lit(False))
    )
    combined = combined.select(
        (F.shiftleft("tile", 32) + F.col("anchor")).alias("cell"),
        "fingerprint",
        "at_home",
    )
    num_replicas = (
        2
        * sum(
            comb(_CODE_BITS, count) for count in range(_search_radius(max_distance) + 1)
        )
        >> _CHECK_BITS
    )
    num_batches = max(
        8 * shuffle_partitions(fingerprints.sparkSession),
        num_replicas * distinct.count() // _BATCH_ROWS,
    )

    def find_edges(table: pa.Table) -> pa.Table:
        columns = [
            table[name].to_numpy() for name in ("cell", "fingerprint", "at_home")
        ]
        return _link_within_cells(*columns, max_distance)

    return combined.groupBy(
        F.pmod(F.xxhash64("cell"), F.lit(num_batches))
    ).applyInArrow(find_edges, "a bigint, b bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each component is identified by its smallest
    id, and that document is kept; null ids sort last, and ties are broken by text hash. Texts are not truncated.
    Null texts and texts without words get fingerprint 0 and are matched like any other. Rows with the same id and
    text collapse into one ``document``, with their count in ``row_count``. Other columns are ignored, and empty
    input returns an empty result.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = docs.select(
        "doc_id", document_key(docs).alias("document"), fingerprint
    )
    fingerprints = materialize(
        hashed_docs.groupBy(*hashed_docs.columns).agg(F.count("*").alias("row_count"))
    )
    roots = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = lookup(fingerprints, materialize(roots), "fingerprint")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    first_doc = F.min(F.struct(F.isnull("doc_id"), "document"))["document"].alias(
        "first"
    )
    groups = (
        with_roots.groupBy("root")
        .agg(first_doc, F.count("*").alias("members"))
        .filter("members > 1")
    )
    canonical_doc = F.coalesce("first", "document")
    return lookup(with_roots, materialize(groups), "root").select(
        "doc_id",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == F.col("document")).alias("kept"),
        "document",
        "row_count",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component, as chosen by ``find_near_duplicates``, preserving all columns regardless of name."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _search_radius(max_distance: int) -> int:
    return _COVERING_RADIUS + max_distance // 2


def _syndrome(bits: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based positions of the set bits, which is 0 for codewords."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    return sum(
        F.bit_count(bits.bitwiseAND(mask)) % 2 * (1 << check)
        for check, mask in enumerate(masks)
    )


def _link_within_cells(
    cells: np.ndarray, fingerprints: np.ndarray, is_build: np.ndarray, max_distance: int
) -> pa.Table:
    """Return spanning edges for a batch. Each iteration compares every probe row with the next build row in its cell."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    sort_order = np.argsort(cells)
    build_rows, probe_rows = (
        sort_order[is_build[sort_order]],
        sort_order[~is_build[sort_order]],
    )
    cursor, end = (
        np.searchsorted(cells[build_rows], cells[probe_rows], side)
        for side in ("left", "right")
    )
    while (is_active := cursor < end).any():
        probe_rows, cursor, end = (
            probe_rows[is_active],
            cursor[is_active],
            end[is_active],
        )
        candidates = build_rows[cursor]
        is_match = np.bitwise_count(bits[probe_rows] ^ bits[candidates]) <= max_distance
        _union_components(
            parents, node_ids[probe_rows[is_match]], node_ids[candidates[is_match]]
        )
        cursor += 1
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table(
        {"a": nodes[non_roots], "b": nodes[_find_roots(parents, non_roots)]}
    )


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        parents[nodes] = roots = parents[roots]
    return roots
