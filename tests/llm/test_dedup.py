import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starcast.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_chunk_table,
)
from starcast.llm.queries import read_table, simhash_groups
from starcast.llm.simhash import (
    replicate_to_anchors,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from starcast.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    find_python_plan_nodes,
    with_clashing_columns,
)
from tests.support import collect_tuples


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    long_text = generate_prose(1, 20_000)
    texts = [long_text, "A new start. " + long_text, *filter(None, EDGE_CASE_TEXTS), ""]
    chunked = documents(spark, enumerate(texts)).select(
        "doc_id", split_content_defined_chunks(F.col("text"), 512)
    )
    chunks = [parts for _, parts in collect_tuples(chunked, "doc_id")]
    assert ["".join(parts) for parts in chunks] == texts
    assert 400 < len(long_text) / len(chunks[0]) < 650
    assert len(set(chunks[0]) - set(chunks[1])) <= 1


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_exact_dedup_groups_only_identical_texts_despite_hash_collisions(
    spark, no_broadcast, hash_bits
):
    long_text = generate_prose(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:-1] + "?",
        "One.Two.",
        "Two.One.",
        "one.two.",
        "One.Two. ",
        "One.One.Two.",
    ]
    rows = list(enumerate([*texts, *texts[::2], *["hot"] * 500]))
    docs = with_clashing_columns(documents(spark, rows))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    actual = find_exact_duplicates(docs, chunk_bytes=4, hash_bits=hash_bits)
    assert collect_tuples(actual.drop("document", "row_count")) == sorted(expected)
    assert not find_python_plan_nodes(build_chunk_table(docs))


def test_malformed_texts_are_compared_as_bytes(spark):
    # Deliberately malformed UTF-8.
    raw = create_local_dataframe(
        spark,
        [(1, b"a.\xff"), (2, b"a.\xfe"), (3, b"a.\xff")],
        "doc_id bigint, text binary",
    )
    actual = find_exact_duplicates(raw.withColumn("text", F.col("text").cast("string")))
    assert collect_tuples(actual.select("doc_id", "keep_id")) == [
        (1, 3),
        (2, 2),
        (3, 3),
    ]


def test_exact_dedup_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (3, ""),
        (0, "b"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_tuples(
        find_exact_duplicates(docs).select(
            "doc_id", "keep_id", "group_size", "kept", "row_count"
        )
    ) == [
        (None, None, 2, True, 2),
        (None, 1, 3, False, 1),
        (0, 1, 2, False, 1),
        (1, 1, 2, True, 1),
        (1, 1, 3, True, 2),
        (2, 3, 2, False, 1),
        (3, 3, 2, True, 1),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated.select("doc_id", "text")) == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
        (3, ""),
    ]


@pytest.mark.parametrize("operator", [drop_exact_duplicates, drop_near_duplicates])
def test_dedup_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def slow_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_component_labels(nodes: list, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def pairs_within_hamming_distance(
    fingerprints: list[int], distance: int
) -> list[list[int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance).tolist()


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(3, 1024), (3, 8), (1, 8), (4, 1024)]
)
def test_spanning_edges_give_same_components_as_all_pairs(spark, distance, tile_rows):
    rng, fingerprints = random.Random(distance), set()
    for size in [150, *[2] * 500, *[6] * 40]:
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        fingerprints |= {value - 2**63 for value in cluster}
    fingerprints = sorted(fingerprints | {0, -1, 1, -(2**63)})
    df = create_local_dataframe(spark, zip(fingerprints * 2), "fingerprint bigint")
    expected = reference_component_labels(
        fingerprints,
        [
            (fingerprints[a], fingerprints[b])
            for a, b in pairs_within_hamming_distance(fingerprints, distance)
        ],
    )
    assert (
        reference_component_labels(
            fingerprints, find_spanning_edges(df, distance, tile_rows).collect()
        )
        == expected
    )


def test_each_fingerprint_has_two_primary_anchors_and_bounded_replication(spark):
    fingerprints = spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))

    def get_replica_counts(distance: int) -> set[int]:
        return {
            row["count"]
            for row in replicate_to_anchors(fingerprints, distance)
            .groupBy("fingerprint")
            .count()
            .collect()
        }

    assert get_replica_counts(0) == {2}
    assert get_replica_counts(3) <= {2, 17, 32}


def test_simhash_groups_match_brute_force(spark, data_dir):
    ids, texts = zip(
        *collect_tuples(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        strict=True,
    )
    fingerprints = list(map(slow_simhash, texts))
    groups = reference_component_labels(
        ids,
        [(ids[a], ids[b]) for a, b in pairs_within_hamming_distance(fingerprints, 3)],
    )
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in zip(ids, fingerprints, strict=True)
    ]
    assert collect_tuples(simhash_groups(spark, data_dir)) == expected


def test_near_dedup_handles_edge_case_rows(spark, no_broadcast):
    long_text = generate_prose(3, 100_000)
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 100))
    rows = [
        *edge_cases,
        (2, long_text),
        (2, long_text),
        (3, long_text.upper() + " end"),
        (None, long_text),
    ]
    rows += [(None, "alone here"), (2, "other")]
    docs = with_clashing_columns(
        documents(spark, [*rows, *[(n, "hot text") for n in range(1000, 1500)]])
    )
    actual = (
        find_near_duplicates(docs)
        .filter("doc_id BETWEEN 100 AND 999")
        .select("doc_id", "fingerprint", "component_id")
    )
    assert [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in collect_tuples(actual)
    ] == [
        (doc_id, slow_simhash(text), doc_id if slow_simhash(text) else 100)
        for doc_id, text in edge_cases
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (None, "alone here"),
        *sorted([(2, long_text), (2, "other")]),
        (100, None),
        *edge_cases[4:],
        (1000, "hot text"),
    ]
    assert collect_tuples(deduplicated.select("doc_id", "text")) == expected
