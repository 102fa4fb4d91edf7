"""Helpers for writing the output tables of a report job run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.scratch import write_and_read
from linkloom.session import run_concurrently
from linkloom.sources.formats import LineFormat

Results = dict[str, DataFrame]


@dataclass
class OutputWriter:
    """Writes a job's tables under `path` and stores the read-back DataFrames in `results`."""

    spark: SparkSession
    path: str
    strict: bool = False
    results: Results = field(default_factory=dict)

    def load(self, line_format: LineFormat, path: str, *columns: str) -> DataFrame:
        """Read a feed, optionally selecting `columns`. Quarantine malformed lines, or fail fast in strict mode."""
        quarantine_path = (
            None if self.strict else f"{self.path}/rejected/{line_format.feed}"
        )
        return line_format.load(self.spark, path, quarantine_path, columns)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back. Downstream steps should use the result to avoid recomputation."""
        self.results[name] = write_and_read(df, f"{self.path}/{name}")
        return self.results[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> Results:
        """Write independent tables concurrently, and return all results so far."""
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return self.results


def build_metrics_df(spark: SparkSession, **metrics: int) -> DataFrame:
    """Build a single-row DataFrame with one bigint column per metric."""
    columns = (
        F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)
