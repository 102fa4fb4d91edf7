"""Helpers that limit a multi-step operator's disk usage to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from linkloom import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which shuffle files are deleted after each action and staged tables are deleted on exit."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch.scope():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def distilled(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to run in its own workspace and keep only its result in the shared folder."""

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch.create_scratch_folder(df.sparkSession, "result")
        with workspace(df.sparkSession):
            return scratch.write_and_read(steps(df, *args, **kwargs), folder.path)

    return wrapper
