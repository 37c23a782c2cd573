"""Exact deduplication with content-defined chunking, using only built-in functions.

Texts are split into chunks, and the distinct chunks are shuffled once to check for hash collisions. Each document is
then represented by its recipe, the ordered list of its chunk ids. Two recipes are equal if and only if the texts are
byte-identical, even when hashes collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import document_key, select_kept_documents
from starcast.llm.expressions import let, text_or_empty
from starcast.plans.joins import lookup
from starcast.plans.scratch import materialize

CHUNK_BYTES = 2048
# Chunks are made of whole segments: a segment ends after a sentence or line, or else after 256 characters.
_SEGMENT = r"(?s)[^.\n]{0,255}."


def split_content_defined_chunks(
    text: Column, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Split the text into chunks of about ``chunk_bytes`` bytes. Empty text or invalid UTF-8 yields a single chunk.

    Chunk boundaries depend only on each segment's hash and length, so an edit changes only nearby chunks, and a
    passage shared by many documents yields the same chunks in all of them.
    """

    def is_chunk_boundary(segment: Column) -> Column:
        return F.pmod(F.xxhash64(segment), F.lit(chunk_bytes)) < F.octet_length(segment)

    def build_chunks(segments: Column) -> Column:
        def concat_segments(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(segments, start + 1, end - start), "")

        def split_at(boundaries: Column) -> Column:
            return F.zip_with(
                F.slice(boundaries, 1, F.size(boundaries) - 1),
                F.slice(boundaries, 2, F.size(boundaries)),
                concat_segments,
            )

        num_segments = F.size(segments)
        offsets = F.sequence(F.lit(0), num_segments)
        return let(
            F.filter(
                offsets,
                lambda n: (n == 0)
                | (n == num_segments)
                | is_chunk_boundary(F.get(segments, n - 1)),
            ),
            split_at,
        )

    is_splittable = (text != "") & F.is_valid_utf8(text)
    return F.when(
        is_splittable, let(F.regexp_extract_all(text, F.lit(_SEGMENT), 0), build_chunks)
    ).otherwise(F.array(text))


def build_chunk_table(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, hash_bits: int = 64
) -> DataFrame:
    """Return one row per document chunk: ``document``, ``text_sha256``, ``place``, ``chunk`` and ``chunk_id``.

    The chunk id is the chunk's hash. Collisions are detected by comparing bytes, and the few colliding chunks also
    include their content in the id.
    """
    texts = docs.select(
        document_key(docs).alias("document"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
        text_or_empty().alias("text"),
    )
    exploded_chunks = F.posexplode(
        split_content_defined_chunks(F.col("text"), chunk_bytes)
    ).alias("place", "chunk")
    chunks = texts.select("document", "text_sha256", exploded_chunks)
    chunk_hash = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits).alias("hash")
    colliding_hashes = materialize(
        chunks.select("chunk")
        .distinct()
        .groupBy(chunk_hash)
        .count()
        .filter("count > 1")
    )
    chunk_id = F.struct(
        "hash", F.when(F.col("count").isNotNull(), F.col("chunk")).alias("content")
    ).alias("chunk_id")
    return lookup(chunks.select("*", chunk_hash), colliding_hashes, "hash").select(
        *chunks.columns, chunk_id
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, hash_bits: int = 64
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Among identical texts, the largest ``doc_id`` is kept; a null id is kept only if there is no other. Null texts are
    treated as empty, and texts are compared in full regardless of length. Rows with the same id and text collapse into
    one ``document``, with their count in ``row_count``; ``group_size`` includes all of them. Other columns are ignored,
    and empty input returns an empty result.
    """
    sorted_chunks = F.sort_array(F.collect_set(F.struct("place", "chunk_id")))
    recipes = materialize(
        build_chunk_table(docs, chunk_bytes, hash_bits)
        .groupBy("document", "text_sha256")
        .agg(
            sorted_chunks["chunk_id"].alias("recipe"),
            F.count_if(F.col("place") == 0).alias("row_count"),
        )
        .withColumn("doc_id", F.col("document.doc_id"))
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("row_count").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup(
        recipes, materialize(groups.filter("group_size > 1")), "recipe"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "document",
        "row_count",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep one row per distinct text, chosen by ``find_exact_duplicates``, with all columns regardless of name."""
    return select_kept_documents(docs, find_exact_duplicates(docs, chunk_bytes))
