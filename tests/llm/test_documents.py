"""Tests for applying deduplication decisions to synthetic documents."""

from pyspark.sql import functions as F

from starcast.llm import documents
from starcast.llm.documents import document_key, select_kept_documents
from starcast.session import create_local_dataframe
from tests.support import session_settings


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    rows_written = metric.get().value() if metric.isDefined() else 0
    return rows_written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def test_hot_documents_are_deduplicated_before_shuffle(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(documents, "HOT_DOCUMENTS", 2)
    row_counts = {None: 3000, 1: 3000, 2: 3, 3: 3, 4: 1, 5: 1}
    rows = [
        (doc_id, f"text {doc_id}", f"{n:04d}")
        for doc_id, count in row_counts.items()
        for n in range(count)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, listed string"
    )
    decisions = docs.groupBy(document_key(docs).alias("document")).agg(
        F.count("*").alias("row_count")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduplicated = select_kept_documents(
            docs,
            decisions.withColumn(
                "kept", F.expr("coalesce(document.doc_id, 0) % 2 = 0")
            ),
        )
        actual = sorted(map(tuple, deduplicated.collect()), key=str)
    assert actual == [
        (2, "text 2", "0002"),
        (4, "text 4", "0000"),
        (None, "text None", "2999"),
    ]
    assert (
        0
        < count_shuffled_rows(deduplicated._jdf.queryExecution().executedPlan())
        < 1000
    )
