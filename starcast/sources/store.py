"""Versioned output directories with atomic commits.

Each write goes to a new numbered subdirectory and is committed by creating its marker in ``_complete``.
Readers use the latest committed version, so an interrupted job never exposes a partial write. Superseded
versions are retained for active readers. Each store supports only one writer at a time.

Output can also be published to a stable path under the store root for consumers that are not version-aware.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.plans.scratch import materialize
from starcast.session import run_concurrently
from starcast.sources.buckets import BUCKET, BucketedTable, assign_buckets
from starcast.sources.filesystem import (
    OwnedFolder,
    create_marker,
    list_names,
    replace_with_backup,
)


def fingerprint(*inputs: object) -> str:
    """Return a content hash of the inputs. DataFrames are hashed by their rows, ignoring row order."""

    def summarize_input(value: object) -> object:
        if isinstance(value, DataFrame):
            row_hash = F.xxhash64(*value.columns, *map(F.isnull, value.columns))
            return tuple(
                value.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first()
            )
        return value

    return hashlib.sha256(
        repr([summarize_input(value) for value in inputs]).encode()
    ).hexdigest()[:16]


@dataclass(frozen=True)
class Version:
    """A single version of a store: a subdirectory containing named tables."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None, **options: str
    ) -> DataFrame:
        """Write a Parquet table with the given writer options and return a DataFrame that reads it back."""
        df.write.options(**options).parquet(
            f"{self.path}/{name}", partitionBy=partition_by
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(f"{self.path}/{name}")
            .select(*df.columns)
        )

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        written = run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written, strict=True))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write_keyed(self, name: str, df: DataFrame, key: str) -> None:
        """Write a bucketed table with one row per key. An empty table is left unpartitioned to preserve its schema."""
        materialized = materialize(df)
        row_count = materialized.count()
        self.write(
            name,
            assign_buckets(materialized, key, row_count),
            BUCKET if row_count else None,
        )

    def read_keyed(self, name: str, key: str) -> BucketedTable:
        return BucketedTable(self.read(name), key)


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [
            self._version(name)
            for name in list_names(self.spark, f"{self.root}/_complete")
        ]

    def current(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no complete output.")
        return versions[-1]

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def next_number(self) -> int:
        return max((version.number + 1 for version in self.versions()), default=0)

    @contextmanager
    def new_version(
        self, label: str = "full", number: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to. Commit it if the block succeeds, or delete it on error."""
        folder = OwnedFolder(
            self.spark,
            self.root,
            f"{self.next_number() if number is None else number:010d}-{label}",
        )
        try:
            yield self._version(folder.name)
        except Exception:
            folder.remove()
            raise
        create_marker(self.spark, f"{self.root}/_complete/{folder.name}")

    def expose(self, version: Version, name: str) -> str:
        """Move a version's completed directory to ``<root>/<name>``, archiving previous output in ``_superseded``.

        The target never mixes old and new files, but it is briefly missing between the two renames.
        """
        target = f"{self.root}/{name}"
        replace_with_backup(
            self.spark,
            f"{version.path}/{name}",
            target,
            f"{self.root}/_superseded/{version.number:010d}-{name}",
        )
        return target

    def finish_exposing(self, name: str) -> None:
        """Run ``expose`` for the current version's ``name`` directory if an interrupted writer did not complete it."""
        for version in self.versions()[-1:]:
            if name in list_names(self.spark, version.path):
                self.expose(version, name)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Commit the tables as a new version and return DataFrames that read them back."""
        with self.new_version() as version:
            return version.write_all(**tables)

    def find(self, label: str) -> Version | None:
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def resume(self, label: str, build: Callable[[Version], object]) -> Version:
        """Return the committed version with this label, building it first if none exists."""
        if existing := self.find(label):
            return existing
        with self.new_version(label) as version:
            build(version)
        return version

    def _version(self, name: str) -> Version:
        number, label = name.rpartition("-")[0].split("-", 1)
        return Version(self.spark, f"{self.root}/{name}", int(number), label)
