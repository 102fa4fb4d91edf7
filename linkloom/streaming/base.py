"""Shared streaming infrastructure: a Parquet input directory, a quarantine, a checkpoint and a result table."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom import filesystem, scratch
from linkloom.sources.commits import COMPACTION_THRESHOLD, CommitTable, KeyedTable
from linkloom.sources.formats import LineFormat

MAX_BATCH_BYTES = 256 * 1024**3
DEDUP_SALT_BUCKETS = 64


class LineStream(ABC):
    """Base class for streams that read new files from `inbox` and store their checkpoints and tables under `home`.

    Micro-batch n is written as commit n + 1 of the result table, so reprocessing a batch after a restart is
    idempotent. If `result_key` is set, each batch is upserted by that key; otherwise it is appended.
    Streams that run lookups against their result table list the lookup columns in `result_order`.
    Malformed lines are quarantined in `home/rejected` and never fail the stream.
    """

    line_schema: str
    line_format: LineFormat
    result_schema: str
    result_key: tuple[str, ...] = ()
    result_order: tuple[str, ...] = ()
    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, home: str):
        self.spark = spark
        self.inbox = inbox
        self.home = home

    @cached_property
    def table(self) -> CommitTable:
        table_args = self.spark, f"{self.home}/result", self.result_schema
        options = {"sorted_by": self.result_order, "fold_after": COMPACTION_THRESHOLD}
        return (
            KeyedTable(*table_args, self.result_key, **options)
            if self.result_key
            else CommitTable(*table_args, **options)
        )

    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the streaming queries.

        `every` is the trigger interval, such as '1 minute'. If omitted, process the available files and stop.
        """
        filesystem.make_directory(self.spark, self.inbox)
        reader = self.spark.readStream.schema(self.line_schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        # By default, Spark skips files that are more than a week older than the newest file.
        lines = reader.option("maxFileAge", "36500d").parquet(self.inbox)
        writers = {
            "result": self._updates(lines)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply),
            "rejected": self.line_format.rejects(lines)
            .writeStream.format("parquet")
            .option("path", self._rejected),
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.home}/checkpoints/{name}")
            .start()
            for name, writer in writers.items()
        ]

    def run(self, every: str | None = None) -> None:
        """Start the stream and block until it terminates. If either query fails, the other is stopped."""
        queries = self.start(every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=10)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Write historical batches to `inbox` one at a time, resuming from the checkpoint after each."""
        for batch_df in batches:
            batch_df.write.mode("append").parquet(self.inbox)
            self.run()
        return self.result()

    @property
    def _rejected(self) -> str:
        return f"{self.home}/rejected"

    @abstractmethod
    def _updates(self, lines: DataFrame) -> DataFrame:
        """Apply the streaming transformation, which may be stateful."""

    def _changes(self, updates: DataFrame, commit_number: int) -> DataFrame:
        """Transform one micro-batch of updates into the rows to commit as `commit_number`."""
        return updates

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        table, commit_number = self.table, batch_id + 1
        last_commit_number = table.next_number() - 1
        if commit_number < last_commit_number:
            raise RuntimeError(
                f"The checkpoint under {self.home} is older than its result table."
            )
        if commit_number == last_commit_number:
            # This batch is already committed, but it must still be executed to update the state store.
            updates.write.format("noop").mode("append").save()
            return
        with scratch.scope():
            table.commit(self._changes(updates, commit_number), commit_number)

    def _settle(self, updates: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the main session, where AQE can split skewed partitions."""
        path = scratch.create_scratch_folder(self.spark, "batch").path
        updates.write.parquet(path)
        return self.spark.read.schema(updates.schema).parquet(path)


def deduplicate_stream(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse a stream of lines and deduplicate the records across micro-batches.

    Streaming deduplication shuffles every copy of a record to one task. To limit skew, a salted pass runs
    first, so at most `DEDUP_SALT_BUCKETS` copies of any record reach the final pass.
    """
    salted_df = line_format.records(
        lines.withColumn("salt", F.pmod(F.hash("line_id"), DEDUP_SALT_BUCKETS)), "salt"
    )
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()
