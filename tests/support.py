"""Helpers for comparing results."""

import math
import sys
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.operators.trees import TreeSettings
from starcast.sources.tables import SCHEMAS

# Use TWO_TREES for pipeline tests and TWENTY_TREES for model accuracy tests.
TWO_TREES = TreeSettings(trees=2, depth=4, rate=0.5)
TWENTY_TREES = TreeSettings(trees=20, rate=0.2)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL defined in the query's module, if any."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert len(actual_table) == len(expected_table)
    scalar_fields = [
        field for field in actual_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for row, expected_row in zip(
        actual_table.sort_by(sort_keys).to_pylist(),
        expected_table.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def join_true_stars(scores_df: DataFrame, holdout_df: DataFrame) -> pd.DataFrame:
    """Join scores to the true star ratings and assert that each holdout row has exactly one score."""
    joined_pdf = to_pandas(scores_df).merge(
        to_pandas(holdout_df.select("seq", "stars")), on="seq", validate="one_to_one"
    )
    assert len(joined_pdf) == holdout_df.count()
    return joined_pdf


def compute_rmse(pdf: pd.DataFrame, prediction: str | float) -> float:
    labelled_pdf = pdf[np.isfinite(pdf.stars)]
    predicted = labelled_pdf[prediction] if isinstance(prediction, str) else prediction
    return float(np.sqrt(np.mean((predicted - labelled_pdf.stars) ** 2)))
