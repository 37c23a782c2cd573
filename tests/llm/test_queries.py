import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starcast.llm import queries
from starcast.llm.tokenizing import load_tokenizer
from starcast.plans.scratch import materialize
from starcast.session import default_settings, create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(autouse=True)
def secret(spark):
    with default_settings(spark, {queries.SECRET_CONFIG_KEY: "made up for the test"}):
        yield


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL, "pages"),
        (
            queries.exact_duplicate_groups,
            queries.EXACT_DUPLICATE_GROUPS_SQL,
            "documents",
        ),
    ],
    ids=["urls", "copies"],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement, table):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        assert_same_rows(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_token_digests_match_tokenizers_library(spark, data_dir):
    tokenizer = load_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in collect_tuples(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ],
            )
        )
    assert collect_tuples(queries.bpe_round_trip(spark, data_dir)) == expected


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write synthetic documents and toxicity labels, and return their directory.

    Every fifth of the first 200 documents is toxic. The remaining documents cover exact duplicates,
    a near-duplicate, a card number and null text.
    """
    rows = [
        (n, f"{generate_prose(n, 60)} {'grumph' if n % 5 == 0 else 'ba'}")
        for n in range(200)
    ]
    long_text = generate_prose(1, 5000)
    rows += [
        (200, long_text),
        (201, long_text),
        (202, long_text + " ko"),
        (203, "Pay with 4111111111111111."),
        (204, None),
    ]
    corpus_dir = tmp_path_factory.mktemp("planted")
    docs_df = documents(spark, rows).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("a"), "n_chars": F.length("text")}
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, planted_dir, tmp_path):
    queries.read_table(spark, planted_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (n, int(n % 5 == 0 or zlib.crc32(str(n).encode()) % 3 == 1)) for n in range(200)
    ]
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, planted_dir),
    )


def test_pipeline_output_is_filtered_deduplicated_and_pseudonymized(spark, planted_dir):
    pieces = corpus_pipeline.run(spark, planted_dir).collect()
    assert {row.doc_id for row in pieces} == {n for n in range(200) if n % 5} | {
        201,
        203,
        204,
    }
    [card_token_ids] = [
        np.frombuffer(row.ids, "<u4").tolist() for row in pieces if row.doc_id == 203
    ]
    text = load_tokenizer(queries.PACKING_TOKENIZER).decode(card_token_ids[:-1])
    assert (
        len(text) == 26
        and text.startswith("Pay with 4")
        and "4111111111111111" not in text
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_prose(2, 100_000)]], ids=["empty", "odd"]
)
def test_all_stages_handle_empty_and_edge_case_input(spark, planted_dir, texts):
    rows = [*enumerate(texts), *enumerate(texts), *[(None, text) for text in texts]]
    docs_df = materialize(
        with_clashing_columns(documents(spark, rows)).withColumn(
            "lang", F.lit(None).cast("string")
        )
    )
    results = [
        stage(spark, docs_df, planted_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    counts = [
        *[df.count() for df in results[:-1]],
        results[-1].filter("piece = 0").count(),
    ]
    assert counts == (
        [len(rows), len(texts) - 1, len(texts) - 3, len(rows), len(rows)]
        if texts
        else [0] * 5
    )
