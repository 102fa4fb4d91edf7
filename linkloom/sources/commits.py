"""Parquet tables with atomic commits for batch and streaming jobs, without a table-format connector.

Each commit is a new folder, `commit=<number>-<kind>-<attempt>`, that becomes visible only once it contains a
marker file. Nothing is overwritten, renamed or deleted, so a failed write leaves the table unchanged,
and retrying a completed commit number is a no-op. A table supports only one writer at a time.
"""

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkloom import filesystem
from linkloom.operators.joins import skew_join

COMPACTION_THRESHOLD = 16
MAX_PUSHDOWN_KEYS = 500

_COMMIT_MARKER = "_COMMITTED"


class Commit(NamedTuple):
    """A commit that covers the commit numbers from `since` through `number`, inclusive."""

    number: int
    since: int
    path: str


class CommitTable:
    """A table whose commits append rows. A snapshot commit supersedes all earlier commits.

    With `sorted_by`, files are sorted so that a `lookup` of a few keys reads few Parquet pages. With `fold_after` = k,
    every k-th commit compacts the last k commits, every k*k-th the last k*k, and so on. This tiered compaction keeps
    both the commits opened per read and the rewrites per row logarithmic. Commit 0 is never rewritten.
    Each instance caches the commit listing on first use, and afterwards sees only those commits and its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: str | None = None,
        sorted_by: Sequence[str] = (),
        fold_after: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition
        self.sorted_by = list(sorted_by)
        self.fold_after = fold_after
        self._commits: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        if self._commits is None:
            markers = filesystem.glob(
                self.spark, f"{self.path}/commit=*/{_COMMIT_MARKER}"
            )
            self._commits = [_parse_commit_path(dirname(marker)) for marker in markers]
        return self._commits

    def next_number(self) -> int:
        commits = self.commits()
        return commits[-1].number + 1 if commits else 0

    def commit(
        self, df: DataFrame, number: int | None = None, snapshot: bool = False
    ) -> bool:
        """Write `df` as commit `number` (default: the next). Return False if that or a later commit already exists."""
        next_number = self.next_number()
        number = next_number if number is None else number
        if number < next_number:
            return False
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        kind, span = "snapshot" if snapshot else "change", 1
        while (
            self.fold_after
            and number
            and not snapshot
            and number % (span * self.fold_after) == 0
        ):
            span *= self.fold_after
        if to_compact := [
            commit for commit in self._live() if commit.since > number - span
        ]:
            # "new" sorts lexicographically after every commit name, so the incoming rows are the latest version.
            versions = self._scan([commit.path for commit in to_compact]).union(
                df.withColumn("commit", F.lit("new"))
            )
            df = self._merged(versions)
            kind = f"since{to_compact[0].since}"
        if self.sorted_by:
            df = (
                df.orderBy(*self.sorted_by)
                if to_compact or not number
                else df.sortWithinPartitions(*self.sorted_by)
            )

        path = f"{self.path}/commit={number:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=self.partition)
        filesystem.touch(self.spark, f"{path}/{_COMMIT_MARKER}")
        self.commits().append(_parse_commit_path(path))
        return True

    def read(self, as_of: int | None = None) -> DataFrame:
        """The table's rows now, or just after the commit numbered `as_of`."""
        paths = [commit.path for commit in self._live(as_of)]
        versions = self._scan(paths)
        return self._merged(versions) if len(paths) > 1 else versions.drop("commit")

    def read_stream(self) -> DataFrame:
        """Read a single-commit table as a stream that emits all rows in the query's first micro-batch."""
        (commit,) = self.commits()
        return self.spark.readStream.schema(self.schema).parquet(commit.path)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys` on all columns of `keys`, merging versions only for the matching rows.

        For sorted tables, up to `MAX_PUSHDOWN_KEYS` keys are also pushed down as a scan filter,
        so that Parquet can skip pages and files.
        """
        versions = self._scan([commit.path for commit in self._live()])
        keys = keys.distinct()
        if (
            self.sorted_by
            and self.commits()
            and len(key_rows := keys.take(MAX_PUSHDOWN_KEYS + 1)) <= MAX_PUSHDOWN_KEYS
        ):
            for name in keys.columns:
                values = list({row[name] for row in key_rows})
                # Use chunks of 10, since a longer IN list is pushed down to Parquet only as a min/max range.
                in_filters = (
                    F.col(name).isin(values[i : i + 10])
                    for i in range(0, len(values), 10)
                )
                versions = versions.filter(reduce(or_, in_filters, F.lit(False)))
        return self._merged(skew_join(versions, keys, keys.columns, "left_semi"))

    def _merged(self, versions: DataFrame) -> DataFrame:
        return versions.select(*self.schema.names)

    def _live(self, as_of: int | None = None) -> list[Commit]:
        live_commits = []
        upper_bound = math.inf if as_of is None else as_of + 1
        for commit in reversed(self.commits()):
            if commit.number < upper_bound:
                live_commits.append(commit)
                upper_bound = commit.since
        return live_commits[::-1]

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit", StringType())])
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class KeyedTable(CommitTable):
    """A table with one row per key and upsert semantics: the latest commit wins."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sorted_by: Sequence[str] = (),
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(
            spark, path, schema, sorted_by=sorted_by, fold_after=fold_after
        )
        self.key = list(key)

    def _merged(self, versions: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_df = versions.groupBy(*self.key).agg(
            *(F.max_by(name, "commit").alias(name) for name in value_cols)
        )
        return latest_df.select(*self.schema.names)


class SummedTable(KeyedTable):
    """A table with one row per key, whose non-key columns are summed across commits. Updates need no prior read."""

    def _merged(self, versions: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        )
        return versions.groupBy(*self.key).agg(*sum_exprs).select(*self.schema.names)


class PartitionOverwriteTable(CommitTable):
    """A table with dynamic partition overwrite: each commit fully replaces only the partitions it contains."""

    def read(self, as_of: int | None = None) -> DataFrame:
        latest_partition_paths = {
            basename(path): path
            for commit in self._live(as_of)
            for path in filesystem.glob(self.spark, f"{commit.path}/{self.partition}=*")
        }
        return self._scan(list(latest_partition_paths.values())).drop("commit")


def _parse_commit_path(path: str) -> Commit:
    number, kind, _ = basename(path).removeprefix("commit=").split("-")
    since = {"snapshot": "0", "change": number}.get(kind, kind.removeprefix("since"))
    return Commit(int(number), int(since), path)
