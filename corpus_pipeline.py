"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, pseudonymization and packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the
last preserve the input columns, regardless of their names. Every stage processes the full text, treats null text as an
empty string, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.packing import pack_pieces, tokenize_into_pieces
from starcast.llm.pseudonyms import pseudonymize_documents
from starcast.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    get_pseudonym_secret,
    read_table,
    train_toxicity_model,
)
from starcast.llm.simhash import drop_near_duplicates
from starcast.llm.tokenizing import load_tokenizer
from starcast.llm.toxicity import drop_toxic
from starcast.plans.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more, using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (SimHash Hamming distance <= 3), keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize personal numbers, dates and email usernames using the session's secret. No rows are dropped."""
    return pseudonymize_documents(docs, get_pseudonym_secret(spark))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with token ids and packed positions, ready for ``packing.assemble_sequences``."""
    pieces = tokenize_into_pieces(docs, load_tokenizer(PACKING_TOKENIZER), END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
