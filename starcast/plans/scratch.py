"""Intermediate tables written to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starcast.session import run_concurrently
from starcast.sources.filesystem import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "starcast.scratch.folder"
# Parquet options for tables much larger than their input. File size understates their in-memory size,
# so these tables are never broadcast.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": "200000",
    "parquet.page.size": str(4 << 20),
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = _application_scratch(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if provided, otherwise a unique output path under the shared directory."""
    return path or f"{shared_folder(spark)}/starcast-output-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path, cleaned up when the application or the enclosing ``scratch_scope`` exits."""
    return f"{_scratch_root(spark)}/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Return a temporary directory that is cleaned up like a ``scratch_path``, or earlier by the caller."""
    return OwnedFolder(spark, _scratch_root(spark))


def materialize(
    rows: DataFrame, session: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, using its own session unless ``session`` is given.

    This truncates the lineage, keeps nondeterministic values stable across retries, and gives the result a
    measured size for the broadcast check. ``options`` are passed to the writer.
    """
    spark = session or rows.sparkSession
    path = scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so long-running streams do not accumulate them."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = OwnedFolder(spark, shared_folder(spark))
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def _scratch_root(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _application_scratch(
        spark, shared_folder(spark)
    )


@cache
def _application_scratch(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(spark, parent)
    folder.remove_at_exit()
    return folder.path
