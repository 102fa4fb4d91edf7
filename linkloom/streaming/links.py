"""Streaming node degrees and connected components for the link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom import scratch
from linkloom.operators.graph.components import connected_components, relabel
from linkloom.operators.graph.edges import degrees, distinct_edges, nodes
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import union_by_name
from linkloom.sources.commits import CommitTable, KeyedTable
from linkloom.sources.feeds import LINKS
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import LineStream, deduplicate_stream


class LinkDegrees(LineStream):
    """Maintain each node's out-degree and in-degree over deduplicated edges."""

    line_schema = SCHEMAS["link_lines"]
    line_format = LINKS
    result_schema = "node string, out_degree bigint, in_degree bigint"
    result_key = ("node",)

    def _updates(self, lines: DataFrame) -> DataFrame:
        return degrees(deduplicate_stream(lines, LINKS))


class LinkComponents(LineStream):
    """Incrementally update the connected components of a stored graph as links arrive.

    The stored graph's initial component labels (`origins`) are written once and loaded into Spark's state store
    by the first micro-batch. Each incoming endpoint is mapped to its origin, which contracts a stored component
    to a single node, so a batch never reads or rewrites that component's members. The mutable tables contain
    only the origins and new nodes referenced by incoming links. There are two copies, one sorted by node and
    one by component, so that the members of a merged component can be looked up.
    """

    line_schema = SCHEMAS["link_lines"]
    line_format = LINKS
    result_schema = "node string, component string"
    result_key = result_order = ("node",)

    def __init__(self, spark: SparkSession, inbox: str, home: str, stored: DataFrame):
        super().__init__(spark, inbox, home)
        self.stored = stored
        self.origins = CommitTable(
            spark, f"{home}/origins", "node string, origin string"
        )
        self.members = KeyedTable(
            spark,
            f"{home}/members",
            self.result_schema,
            ["node"],
            ["component", "node"],
        )

    def result(self) -> DataFrame:
        origins_df, labels_df = self.origins.read(), super().result()
        joined_df = skew_join(
            origins_df, labels_df.toDF("origin", "component"), "origin", "left"
        )
        stored_labels_df = joined_df.select(
            "node", F.coalesce("component", "origin").alias("component")
        )
        return stored_labels_df.union(
            labels_df.join(origins_df.filter("node = origin"), "node", "left_anti")
        )

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        if not self.origins.commits():
            with scratch.scope():
                components_df = connected_components(distinct_edges(self.stored))
                self.origins.commit(
                    components_df.withColumnRenamed("component", "origin")
                )
        return super().start(every)

    def _updates(self, lines: DataFrame) -> DataFrame:
        """Return the batch's links, unioned with the origins of any endpoints in the stored graph."""
        links_df = LINKS.records(lines)
        referenced_df = links_df.selectExpr(
            "explode(array(src, dst)) AS node", "true AS is_named"
        )
        endpoints = union_by_name([referenced_df, self.origins.read_stream()]).groupBy(
            "node"
        )
        # In update mode, the aggregation emits only the keys in this batch, along with their accumulated state.
        endpoints = endpoints.agg(
            *(F.max(name).alias(name) for name in ("origin", "is_named"))
        )
        return union_by_name(
            [links_df, endpoints.filter("is_named AND origin IS NOT NULL")]
        )

    def _changes(self, updates: DataFrame, commit_number: int) -> DataFrame:
        batch_df = self._settle(updates.select("src", "dst", "node", "origin"))
        edges_df = scratch.stage(
            relabel(
                distinct_edges(batch_df), batch_df.select("node", "origin").dropna()
            ).distinct()
        )
        labels_df = scratch.stage(self.table.lookup(nodes(edges_df)))
        merged_df = scratch.stage(
            connected_components(relabel(edges_df, labels_df).distinct()).select(
                "node", "component"
            )
        )

        # Any node that is not an existing component label is appearing in the stream for the first time.
        existing_components_df = labels_df.select(
            F.col("component").alias("node")
        ).distinct()
        new_nodes_df = merged_df.join(existing_components_df, "node", "left_anti")
        label_map_df = merged_df.filter("node != component").toDF(
            "component", "new_component"
        )
        # A label is never reused after being merged away, so stale rows cannot match a current label.
        relabeled_df = skew_join(
            self.members.lookup(label_map_df.select("component")),
            label_map_df,
            "component",
        )
        changes_df = scratch.stage(
            new_nodes_df.union(relabeled_df.select("node", "new_component"))
        )
        self.members.commit(changes_df, commit_number)
        return changes_df
