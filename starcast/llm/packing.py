"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with room for exactly ``g`` more tokens. Each piece is placed to minimize
the sum of ``N(g)`` squared (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares
algorithm for bin packing", 2006). This keeps gaps of all sizes available, so later pieces tend to fit exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm.batches import build_list_array, map_slices
from starcast.llm.tokenizing import make_library_encoder
from starcast.plans.ranking import number_within
from starcast.plans.scratch import materialize

SEQUENCE_CAPACITY = 1024
PIECES_PER_SHARD = 50_000

_PIECES_TYPE = "array<struct<start: bigint, length: bigint, ids: binary>>"
_PLACEMENT_SCHEMA = "number bigint, sequence_id bigint, offset bigint"
_ID_BYTES = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize documents, appending ``eos_id``, into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full.
    ``ids`` holds little-endian uint32 token ids. A null or empty text yields only ``eos_id``. Rows are not
    deduplicated, and other columns are ignored.
    """
    encode = make_library_encoder(tokenizer)

    def encode_and_split(slices: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for token_ids in encode(slices):
            yield _split_into_pieces(token_ids, eos_id, capacity)

    pieces = docs.select(
        "doc_id", map_slices("text", encode_and_split, _PIECES_TYPE).alias("pieces")
    )
    return pieces.select(
        "doc_id", F.posexplode("pieces").alias("piece", "part")
    ).select("doc_id", "piece", "part.*")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and a contiguous, 0-based ``offset`` within it.

    Full pieces form their own sequences and are not shuffled. The lengths of the others are hash-partitioned on
    ``doc_id`` and ``piece`` into shards of about ``shard_pieces`` rows. Each shard is packed independently, longest
    first, with the hash as tiebreaker, so input partitioning affects sequence ids but not sequence contents.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. A length that is
    null or outside ``[1, capacity]`` raises an error, and empty input gives an empty result.
    """
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    )
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64("doc_id", "piece").alias("draw"),
            length.otherwise(
                F.raise_error(f"A piece must have 1 to {capacity} tokens.")
            ).alias("length"),
        )
    )
    full_pieces = indexed.filter(F.col("length") == capacity)
    short_pieces = indexed.filter(F.col("length") < capacity)
    lengths = short_pieces.drop("row")
    num_pieces, num_distinct_hashes = lengths.agg(
        F.count("*"), F.count_distinct("draw")
    ).first()
    if num_distinct_hashes < num_pieces:
        # Salt the hashes of rows with duplicate keys, which would otherwise all land in one shard.
        numbered = number_within(lengths, "draw", ["length", "number"], "copy")
        lengths = numbered.select(
            "number",
            F.col("draw").bitwiseXOR(F.col("copy") - 1).alias("draw"),
            "length",
        )
    shard_id = F.pmod("draw", F.lit(num_pieces // shard_pieces + 1))

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("draw", "ascending"), ("number", "ascending")]
        )
        bin_ids, offsets = pack_by_sum_of_squares(table["length"].to_numpy(), capacity)
        return pa.table(
            {
                "number": table["number"],
                "sequence_id": table["number"].take(bin_ids),
                "offset": offsets,
            }
        )

    placements = lengths.groupBy(shard_id).applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    singletons = full_pieces.select(
        "row.*",
        F.col("number").alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    return singletons.union(
        short_pieces.join(placements, "number").select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, total ``length`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    return sequences.select(
        "sequence_id",
        ids,
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order, returning each one's bin id (the index of the bin's first piece) and offset.

    Each bin is a sequence. Ties go to the tightest fit. Opening a new bin is always an option until the bin count
    reaches the lower bound for the total tokens; after that, only if the piece fits nowhere else.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin with each gap size.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    unopened_bins = -(-int(lengths.sum()) // capacity)
    for piece, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        bin_ids[piece], offsets[piece] = (
            piece if gap == capacity else bins_by_gap[gap].pop()
        ), capacity - gap
        bins_by_gap[new_gap].append(bin_ids[piece])
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else np.inf
            ), 2 * count + 1
        unopened_bins -= gap == capacity
        if unopened_bins == 0:
            remove_cost[capacity] = 4 * len(lengths)
    return bin_ids, offsets


def _split_into_pieces(
    token_ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    ids_with_eos = np.insert(
        token_ids.flatten().to_numpy(), offsets[1:] - offsets[0], eos_id
    ).astype("<u4")
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = np.append(0, np.cumsum(piece_counts))
    lengths = np.full(piece_offsets[-1], capacity)
    lengths[piece_offsets[:-1]] = doc_lengths - (piece_counts - 1) * capacity
    token_offsets = np.append(0, np.cumsum(lengths))
    starts = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    buffers = [
        None,
        pa.py_buffer((token_offsets * _ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids_with_eos),
    ]
    fields = [
        pa.array(starts),
        pa.array(lengths),
        pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    ]
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["start", "length", "ids"]), piece_offsets
    )
