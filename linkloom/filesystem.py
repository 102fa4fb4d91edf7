"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


class UniqueDirectory:
    """A directory with a UUID suffix, so it can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
