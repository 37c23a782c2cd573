"""Helpers to identify, sample and filter documents while shuffling as little text as possible."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.expressions import text_or_empty
from starcast.plans.ranking import top_k
from starcast.plans.scratch import materialize

# A column with higher cardinality is probably not a label, and would produce a model too large to distribute.
MAX_CLASSES = 1_000
# Number of most duplicated documents to broadcast. Any other document has at most 1 / HOT_DOCUMENTS of all rows.
HOT_DOCUMENTS = 16_384


def document_key(docs: DataFrame) -> Column:
    """Build a composite key of id and text hash, which identifies a document even if ids are null or duplicated."""
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(text_or_empty(docs["text"])).alias("text_hash"),
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents kept by deduplication, with all their columns.

    ``decisions`` has ``document`` (see ``document_key``), ``kept`` and ``row_count``. Among rows with the same id and
    text, the one whose JSON representation sorts last is returned.

    Only dropped or duplicated keys are joined to the texts, so the texts are not shuffled if Spark can broadcast those
    keys. Rows with hot keys are always pre-aggregated to one row per key in each task before the shuffle.
    """

    def join_on_document_key(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        keys = keys_df.select(F.col("document").alias("listed"))
        return df.join(keys, document_key(df) == keys["listed"], how)

    affected_keys = materialize(
        decisions.filter("NOT kept OR row_count > 1").select(
            "document", "kept", "row_count"
        )
    )
    duplicate_keys = affected_keys.filter("row_count > 1")
    if duplicate_keys.isEmpty():
        return join_on_document_key(docs, affected_keys, "left_anti")
    hot_keys = F.broadcast(
        materialize(
            duplicate_keys.orderBy(F.desc("row_count"), "document").limit(HOT_DOCUMENTS)
        )
    )
    cold_docs = join_on_document_key(docs, hot_keys, "left_anti")
    unique_docs = join_on_document_key(cold_docs, affected_keys, "left_anti")
    duplicates = join_on_document_key(docs, hot_keys.filter("kept"), "left_semi").union(
        join_on_document_key(cold_docs, duplicate_keys.filter("kept"), "left_semi")
    )
    keyed_rows = duplicates.select(
        document_key(docs).alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        keyed_rows.groupBy("key")
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def count_by_label(labels: DataFrame) -> dict:
    """Count the rows per non-null ``label``. Raise ``ValueError`` if there are more than ``MAX_CLASSES`` labels."""
    counts_df = labels.filter(F.col("label").isNotNull()).groupBy("label").count()
    label_counts = dict(counts_df.orderBy("label").take(MAX_CLASSES + 1))
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(
            f"There are more than {MAX_CLASSES} different labels to learn."
        )
    return label_counts


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_counts: Mapping, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` documents per class by id hash. Return ``doc_id``, ``label`` and full ``text``.

    Ids are sampled first, and are downsampled before the shuffle so that no task receives an entire large class. The
    sample is bounded in size, so it is broadcast for the join with the texts.
    """
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    fractions = F.create_map(
        *map(
            F.lit,
            chain(
                *[
                    (label, 2.0 * max_per_class / count)
                    for label, count in label_counts.items()
                ]
            ),
        )
    )
    candidates = (
        labels.select("doc_id", "label")
        .filter(uniform_hash <= F.try_element_at(fractions, F.col("label")))
        .distinct()
    )
    sampled_ids = top_k(
        candidates, "label", [uniform_hash, "doc_id"], max_per_class
    ).drop("place")
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
