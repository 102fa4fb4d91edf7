"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts a plan's lineage, outlives any executor, and gives the optimizer a true size
where a chain of joins would leave it an ever-growing guess. Scratch lasts until the `scope` in which
it was made ends, or else until the application does.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkloom.filesystem import UniqueDirectory

_scope_folders: ContextVar[list[UniqueDirectory]] = ContextVar(
    "scratch folders of the innermost scope"
)
_application_folders: dict[tuple[str, str], UniqueDirectory] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession, label: str) -> UniqueDirectory:
    """Allocate a unique scratch folder under this application's directory in the shared folder."""
    shared_folder = get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_folder
    if key not in _application_folders:
        _application_folders.setdefault(
            key, UniqueDirectory(spark, shared_folder, "linkloom")
        ).remove_at_exit()
    folder = UniqueDirectory(spark, _application_folders[key].path, label)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """Remove the scratch folders created in this context on exit. Write results elsewhere before exiting."""
    created_folders: list[UniqueDirectory] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.remove()


class Staged:
    """A DataFrame materialized to scratch, with its row `count` and any other aggregates observed during the write."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        observation = Observation()
        metric_exprs = [
            expr.alias(name)
            for name, expr in {"count": F.count("*"), **aggregates}.items()
        ]
        self.folder = create_scratch_folder(rows.sparkSession, "stage")
        self.rows = write_and_read(
            rows.observe(observation, *metric_exprs), self.folder.path, marked=False
        )
        self.measured: dict[str, Any] = observation.get
        self.count: int = self.measured["count"]

    def replaced_by(self, rows: DataFrame, **aggregates: Column) -> "Staged":
        """Stage the next iteration's state and delete this one, so storage does not grow with the iteration count."""
        next_state = Staged(rows, **aggregates)
        self.folder.remove()
        return next_state


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch so that it can be reused without recomputation."""
    return write_and_read(
        rows, create_scratch_folder(rows.sparkSession, "stage").path, marked=False
    )


def write_and_read(rows: DataFrame, path: str, marked: bool = True) -> DataFrame:
    """Write `rows` to a new Parquet folder and read it back. If `marked`, add a `_SUCCESS` file for other readers."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", marked
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_staged_tables(staged_tables: list[Staged]) -> DataFrame:
    """Read any number of staged tables with the same schema in a single scan."""
    first_df = staged_tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.folder.path for table in staged_tables)
    )
