"""Queries that run the text operators on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Queries expressible in SQL have a
DuckDB equivalent in the adjacent ``*_SQL`` constant. The report functions take DataFrames instead of a directory.
"""

import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.bpe import BytePairCodec
from starcast.llm.digests import compute_id_digests
from starcast.llm.exact_dedup import find_exact_duplicates
from starcast.llm.expressions import hex64, text_or_empty
from starcast.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    estimate_jaccard,
    sketch_texts,
    sketch_to_hex,
)
from starcast.llm.language_id import fit_language_model
from starcast.llm.nearest_neighbors import OneBitIndex
from starcast.llm.packing import pack_pieces, tokenize_into_pieces
from starcast.llm.prefix_trie import PrefixTrie
from starcast.llm.pseudonyms import pseudonymize_documents
from starcast.llm.simhash import find_near_duplicates
from starcast.llm.tokenizing import load_tokenizer
from starcast.llm.toxicity import ToxicityModel, fit_toxicity_model, score_documents
from starcast.llm.url_filter import apply_url_rules
from starcast.session import create_local_dataframe

SECRET_CONFIG_KEY = "spark.starcast.pseudonyms.secret"
_EPHEMERAL_SECRET = secrets.token_hex()

PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
WORD_TOKENIZER = "word_bpe_49k.json"

# URL allow/block rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or warn and fall back to a random per-process secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set: no other run can repeat or undo these pseudonyms.",
            stacklevel=2,
        )
    return secret or _EPHEMERAL_SECRET


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one third for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with numeric identifiers, dates and email local parts pseudonymized."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize_documents(docs, get_pseudonym_secret(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with its best-matching URL rule. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) best ON true
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted", "offending"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    tokenizer = load_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer, END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(load_tokenizer(WORD_TOKENIZER, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbors by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0))


def similarity_report(versions: DataFrame) -> DataFrame:
    """Estimate the overlap of each ``text`` with its ``edited_text``, using the unrelated ``next_text`` as a baseline.

    Returns one row per input row with its ``doc_id``, even if null or duplicated. Null texts are treated as empty,
    texts may have any length, other columns are ignored, and empty input returns an empty report.
    """
    original, edited, baseline = (F.col("sketches")[i] for i in range(3))
    return versions.withColumn(
        "sketches", sketch_texts(["text", "edited_text", "next_text"])
    ).select(
        "doc_id",
        F.length(text_or_empty()).cast("bigint").alias("n_chars"),
        F.sha2(text_or_empty("edited_text"), 256).alias("edited_sha256"),
        sketch_to_hex(original).alias("fingerprint"),
        sketch_to_hex(edited).alias("edited_fingerprint"),
        estimate_jaccard(original, edited).alias("near_edited"),
        estimate_jaccard(original, baseline).alias("near_next"),
        estimate_containment(original, edited).alias("contained_in_edited"),
        estimate_distinct_count(original).alias("distinct_shingles"),
    )


def prefix_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the ``PrefixTrie.expand`` rows, with a digest of the ids of the conversations ending at each prefix."""
    trie = PrefixTrie.empty(turns.sparkSession).insert(turns, conv_ids)
    prefixes = trie.expand().join(
        compute_id_digests(trie.endings(), "prefix", "conv_id"), "prefix", "left"
    )
    return prefixes.withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))
    ).drop("prefix", "sha256")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
