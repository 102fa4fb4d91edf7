"""Streaming aggregations over the contact graph."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.numbers import integer_divide
from linkloom.operators.social.property_graph import PropertyGraph, deduplicate_vertices
from linkloom.operators.summaries import union_by_name
from linkloom.sources.commits import CommitTable, SummedTable
from linkloom.sources.feeds import CONTACTS
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import LineStream, deduplicate_stream


class NeighborMeanAge(LineStream):
    """Maintain the mean age of each person's neighbors over deduplicated contacts.

    Ages are snapshotted when the stream first starts and loaded into Spark's state store by the first micro-batch.
    Later batches read no tables: they look up endpoint ages by key and add to the running sums in the result table.
    """

    line_schema = SCHEMAS["social_lines"]
    line_format = CONTACTS
    result_schema = "person_id bigint, n_ages bigint, age_sum bigint"

    def __init__(self, spark: SparkSession, inbox: str, home: str, persons: DataFrame):
        super().__init__(spark, inbox, home)
        self.persons = persons
        self.ages = CommitTable(spark, f"{home}/ages", "person_id bigint, age int")

    @cached_property
    def table(self) -> CommitTable:
        return SummedTable(
            self.spark, f"{self.home}/result", self.result_schema, ["person_id"]
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("mean_age", integer_divide(F.col("age_sum"), F.col("n_ages")))
        )

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        self.ages.commit(deduplicate_vertices(self.persons), number=0)
        return super().start(every)

    def _updates(self, lines: DataFrame) -> DataFrame:
        """Return the new contacts, unioned with the stored persons that the batch references."""
        referenced_df = CONTACTS.records(lines).selectExpr(
            "explode(array(src, dst)) AS person_id", "true AS is_named"
        )
        persons = union_by_name(
            [
                referenced_df,
                self.ages.read_stream().withColumn("is_stored", F.lit(True)),
            ]
        ).groupBy("person_id")
        # In update mode, the aggregation emits only the keys in this batch, along with their accumulated state.
        persons = persons.agg(
            *(F.max(name).alias(name) for name in ("age", "is_named", "is_stored"))
        )
        return union_by_name(
            [
                deduplicate_stream(lines, CONTACTS),
                persons.filter("is_named AND is_stored"),
            ]
        )

    def _changes(self, updates: DataFrame, commit_number: int) -> DataFrame:
        batch_df = self._settle(updates.select("src", "dst", "person_id", "age"))
        stats_df = PropertyGraph(
            batch_df.select("person_id", "age"), batch_df.select("src", "dst")
        ).neighbor_statistics("age")
        return stats_df.filter("n > 0").selectExpr(
            "person_id", "n AS n_ages", "total AS age_sum"
        )
