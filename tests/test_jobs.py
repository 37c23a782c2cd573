"""Test batch job outputs, validation, and state after reruns or interruptions."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from starcast.sources import store
from tests.samples import make_edge_case_tables, with_row_numbers, write_tables


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> Path:
    """Write the edge-case input lines as raw text files and return their directory."""
    input_dir = tmp_path_factory.mktemp("delivery")
    tables = make_edge_case_tables()
    train_lines = tables["train_lines"]
    file_names = sorted({name for _, name, _ in train_lines})
    contents = {
        f"train.csv/{n}.csv": [row for row in train_lines if row[1] == name]
        for n, name in enumerate(file_names)
    }
    contents |= {"val.csv": tables["holdout_lines"], "user.json": tables["user_lines"]}
    contents |= {"business.json": tables["business_lines"]}
    (input_dir / "train.csv").mkdir()
    for name, rows in contents.items():
        (input_dir / name).write_text(
            "".join(f"{row[-1]}\n" for row in sorted(rows)), encoding="utf-8"
        )
    return input_dir


@pytest.fixture(scope="module")
def filed_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with training lines numbered as in ``files``; order determines the latest rating."""
    tables = make_edge_case_tables()
    ordered_lines = with_row_numbers(
        row[1:]
        for row in sorted(tables["train_lines"], key=lambda row: (row[1], row[0]))
    )
    return write_tables(
        tmp_path_factory.mktemp("filed"), **tables | {"train_lines": ordered_lines}
    )


def test_fingerprint_depends_on_content_not_row_order(awkward):
    ratings_df = awkward.ratings
    modified_df = ratings_df.withColumn(
        "stars", F.when(F.col("user_id") == "lone", 1.0).otherwise(F.col("stars"))
    )
    assert store.fingerprint(ratings_df, 1) == store.fingerprint(
        ratings_df.repartition(3, "user_id"), 1
    )
    assert (
        len(
            {
                store.fingerprint(*inputs)
                for inputs in ((ratings_df, 1), (ratings_df, 2), (modified_df, 1))
            }
        )
        == 3
    )
