"""Pre-partitioned edges for the repeated joins in iterative graph algorithms."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.scratch import stage
from linkloom.session import get_shuffle_partitions

LEAST_EDGES_PER_TASK = 20_000
HUBS_PER_TASK = 4
SHARDS_PER_TASK = 32


class EdgeIndex:
    """Edges partitioned by source and cached, so each iteration shuffles only node values, never edges.

    A source is a hub if its edges exceed 1 / `HUBS_PER_TASK` of a task's load, which bounds the size of the
    broadcast hub table. A hub's edges are salted into small shards, and its value is replicated to each shard.
    Graphs too small to keep all of the session's tasks busy are not cached; Spark plans each join separately.

    Use the index as a context manager, and stage results before exiting. Pass edges that are cheap to
    re-read, because partitions lost with an executor are recomputed from them.
    """

    def __init__(self, edges: DataFrame):
        out_degrees = edges.groupBy("src").agg(F.count("*").alias("n"))
        n_edges, max_degree = out_degrees.agg(F.sum("n"), F.max("n")).fillna(0).first()
        n_partitions = get_shuffle_partitions(edges.sparkSession)
        edges_per_task = max(n_edges / n_partitions, LEAST_EDGES_PER_TASK)

        self._hubs, self._keys = None, ["src"]
        if max_degree > edges_per_task / HUBS_PER_TASK:
            n_shards = (
                F.ceil(F.col("n") / edges_per_task * SHARDS_PER_TASK)
                .cast("int")
                .alias("_shards")
            )
            self._hubs = stage(
                out_degrees.filter(F.col("n") > edges_per_task / HUBS_PER_TASK).select(
                    "src", n_shards
                )
            )
            self._keys.append("_shard")
            salt = F.pmod(F.xxhash64("dst"), "_shards").cast("int")
            edges = self._with_shards(edges).withColumn("_shard", salt).drop("_shards")
        if edges_per_task > LEAST_EDGES_PER_TASK:
            edges = (
                edges.repartition(n_partitions, *self._keys)
                .sortWithinPartitions(*self._keys)
                .persist()
            )
        self._edges = edges

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Join each `node` in `values` to its outgoing edges, keeping the node's other columns."""
        values = values.withColumnRenamed("node", "src")
        if self._hubs is not None:
            all_salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
            values = (
                self._with_shards(values)
                .withColumn("_shard", all_salts)
                .drop("_shards")
            )
        return self._edges.join(values, self._keys).drop("_shard")

    def _with_shards(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._hubs), "src", "left").fillna({"_shards": 1})
