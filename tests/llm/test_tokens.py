import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starcast.llm import tokenizing
from starcast.llm.bpe import BytePairCodec, MergeTable, PairIndex
from starcast.llm.packing import (
    pack_pieces,
    assemble_sequences,
    pack_by_sum_of_squares,
    tokenize_into_pieces,
)
from starcast.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    WORD_TOKENIZER,
    packed_pieces,
    read_table,
)
from starcast.llm.tokenizing import (
    encode_slices,
    supports_per_word_encoding,
    make_library_encoder,
    load_tokenizer,
)
from starcast.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\t.,!'sA1é\u00a0\u0301\u2003日", "  ", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def tokenizer(request) -> Tokenizer:
    return load_tokenizer(request.param)


@pytest.fixture(scope="module")
def codec(tokenizer) -> BytePairCodec:
    return BytePairCodec(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return make_library_encoder(tokenizer)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bpe_merges_apply_by_rank_then_left_to_right():
    a, b, aa, ab, aaaa = range(5)
    merge_table = MergeTable(
        np.array([[a, a, aa], [a, b, ab], [aa, aa, aaaa]], np.int32)
    )
    words = [[a, a, a, b], [a], [a, a, a, a, a], [a, a, b], [b, a]]
    index = PairIndex(
        merge_table,
        np.concatenate(words).astype(np.int32),
        np.cumsum([0, *map(len, words)]),
    )
    assert index.merge_all().to_pylist() == [[aa, ab], [a], [aaaa, a], [aa, b], [b, a]]


def test_rejects_unsupported_tokenizers(tokenizer):
    with pytest.raises(ValueError, match="later merge"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]], np.int32))
    config = json.loads(tokenizer.to_str())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(Tokenizer.from_str(json.dumps(config)))


@settings(max_examples=300, deadline=None, database=None)
@given(first=TEXTS, second=TEXTS)
@example(first=["a  ", "", "b."], second=["\n\n", "0"])
def test_both_encoders_match_tokenizers_library_on_arbitrary_text(
    tokenizer, codec, encoder, first, second
):
    slices = [pa.array(texts, pa.string()) for texts in (first, second)]
    expected = [
        [encode_token_ids(tokenizer, text) for text in texts]
        for texts in (first, second)
    ]
    assert [
        ids.to_pylist() for ids in encode_slices(codec.encode_array, True, slices)
    ] == expected
    assert [ids.to_pylist() for ids in encoder(slices)] == expected


def test_encodes_all_words_when_cache_is_full(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100)
    texts = [generate_prose(seed, 200) for seed in (1, 2, 3, 2)]
    actual = [ids.to_pylist() for ids in encoder(pa.array([text]) for text in texts)]
    assert actual == [[encode_token_ids(tokenizer, text)] for text in texts]


def test_per_word_encoding_applies_only_to_supported_tokenizers(tokenizer):
    assert supports_per_word_encoding(tokenizer)
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    assert not supports_per_word_encoding(prefix_space_tokenizer)
    assert next(
        make_library_encoder(prefix_space_tokenizer)([pa.array(["a,b.\nc"])])
    ).to_pylist() == [encode_token_ids(prefix_space_tokenizer, "a,b.\nc")]


def test_encoding_and_decoding_match_tokenizers_library(spark, tokenizer, codec):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 250_000), *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    rows = (
        docs_df.withColumn("ids", codec.encode("text"))
        .select("text", "ids", codec.decode("ids"))
        .collect()
    )
    assert Counter(row.text for row in rows) == Counter(texts)
    for text, ids, decoded in rows:
        assert ids == encode_token_ids(tokenizer, text)
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert docs_df.limit(0).select(codec.encode("text")).count() == 0


def test_decoding_skips_unknown_ids(spark, tokenizer, codec):
    ids_df = create_local_dataframe(
        spark, [([400, None, 10**6, -1, 500],), (None,)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        tokenizer.decode([400, 500]),
        None,
    ]


def reference_sum_of_squares_offsets(lengths: list[int], capacity: int) -> list[int]:
    """Compute packing offsets by brute force, recomputing the sum of squares for every candidate placement."""
    gaps, offsets = [], []
    for length in lengths:
        candidate_gaps = {gap for gap in gaps if gap >= length}
        if len(gaps) * capacity < sum(lengths) or not candidate_gaps:
            candidate_gaps.add(capacity)

        def compute_placement_cost(gap: int) -> tuple[int, int]:
            gap_counts = Counter(gaps) + Counter([gap - length]) - Counter([gap])
            return sum(count**2 for size, count in gap_counts.items() if size), gap

        gap = min(candidate_gaps, key=compute_placement_cost)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
        offsets.append(capacity - gap)
    return offsets


@pytest.mark.parametrize("seed", range(5))
def test_sum_of_squares_packing_matches_reference(seed):
    lengths = random.Random(seed).choices(range(1, 20), k=300)
    assert pack_by_sum_of_squares(np.array(lengths), 20)[
        1
    ].tolist() == reference_sum_of_squares_offsets(lengths, 20)


def test_packing_prefers_frequent_gap_size_over_best_fit():
    # The remaining gaps are 3, 4, 4 and 4; best-fit packing would put the length-2 piece in the gap of 3.
    assert pack_by_sum_of_squares(np.array([7, 6, 6, 6, 2]), 10)[1].tolist() == [
        0,
        0,
        0,
        0,
        6,
    ]


def assert_gapless(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packed_sequences_contain_every_token_exactly_once(
    spark, tokenizer, no_broadcast
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *[generate_prose(n, n) for n in range(120)],
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(documents(spark, rows)), tokenizer, END_ID, capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"number": F.lit("mine"), "offset": F.lit("stale")}),
        64,
        shard_pieces=40,
    )
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert assert_gapless(packed_rows, 64) == len(tokens_by_sequence)
    assert {row.number for row in packed_rows} == {"mine"}

    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode_token_ids(tokenizer, text), END_ID]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            *tokens_by_sequence[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in packed_rows
    ]
    assert Counter(actual) == expected


@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, NULL, id)"])
def test_sharded_packing_is_independent_of_partitioning(spark, doc_id):
    pieces_df = spark.range(900).selectExpr(
        f"{doc_id} AS doc_id", "0 AS piece", "pmod(hash(id), 64) + 1 AS length"
    )

    def collect_sequences(num_partitions: int) -> Counter:
        grouped_pieces = pack_pieces(
            pieces_df.repartition(num_partitions), 64, shard_pieces=100
        ).groupBy("sequence_id")
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length"))
        )
        return Counter(
            tuple(row[1]) for row in grouped_pieces.agg(sorted_pieces).collect()
        )

    assert collect_sequences(2) == collect_sequences(3)


def test_packing_accepts_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), load_tokenizer(PACKING_TOKENIZER), END_ID
    )
    assert pack_pieces(pieces_df).count() == 0
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )


def test_corpus_sequence_count_is_within_one_percent_of_lower_bound(spark, data_dir):
    rows = packed_pieces(spark, data_dir).collect()
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    docs = read_table(spark, data_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*encode_token_ids(tokenizer, doc.text), END_ID], "<u4")
        for doc in docs
    }
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert all(
        row.ids_crc32
        == zlib.crc32(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert assert_gapless(rows, 1024) <= 1.01 * total_tokens / 1024
