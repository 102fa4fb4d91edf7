"""Restore archived lines to their original file format so that jobs can reprocess historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import scratch
from linkloom.sources.formats import LineFormat

BYTE_ORDER_MARK = "\ufeff"


def restore_text(lines: DataFrame, feed: LineFormat) -> str:
    """Write a feed's lines unchanged to text files in a scratch folder and return the folder's path."""
    path = scratch.create_scratch_folder(lines.sparkSession, feed.feed).path
    # Readers strip one byte order mark (BOM) from the start of a file, so add an extra one if the first line has one.
    line = F.col("line")
    is_first = F.monotonically_increasing_id() % (1 << 33) == 0
    escaped_line = F.when(
        is_first & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    ).otherwise(line)
    feed.own_lines(lines).select(escaped_line).write.text(path)
    return path


def split_into_batches(lines: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the lines into at most `num_batches` batches covering equal `received_at` intervals, oldest first."""
    arrival_seconds = F.timestamp_diff(
        "second", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at")
    )
    min_arrival, max_arrival = lines.agg(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    if min_arrival is None:
        yield lines
        return
    interval = (max_arrival - min_arrival) // num_batches + 1
    for start in range(min_arrival, max_arrival + 1, interval):
        yield lines.filter(arrival_seconds.between(start, start + interval - 1))
