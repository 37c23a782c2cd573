"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. Because it is empty, it appears atomically, even on object stores."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def replace_with_backup(
    spark: SparkSession, source: str, target: str, backup: str
) -> None:
    """Rename ``source`` to ``target``, moving any existing target to ``backup`` and restoring it on failure."""
    fs, target_path = _resolve(spark, target)
    source_path = _resolve(spark, source)[1]
    backup_path = _resolve(spark, backup)[1]
    if fs.exists(target_path) and not (
        fs.mkdirs(backup_path.getParent()) and fs.rename(target_path, backup_path)
    ):
        raise OSError(f"Could not rename {target} to {backup}.")
    try:
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not rename {source} to {target}.")
    finally:
        if fs.exists(backup_path) and not fs.exists(target_path):
            fs.rename(backup_path, target_path)


class OwnedFolder:
    """A uniquely named directory created by this object. These are the only paths Starcast deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "starcast-scratch"
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)
