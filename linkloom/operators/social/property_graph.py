"""A directed multigraph with attributes on its vertices and edges."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import integer_divide
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import first_per_group


def deduplicate_vertices(vertices: DataFrame, key: str = "person_id") -> DataFrame:
    """Keep one row per non-null id: the first when sorted ascending by the other columns, nulls last."""
    order = [F.asc_nulls_last(name) for name in vertices.columns if name != key]
    return first_per_group(vertices.filter(F.col(key).isNotNull()), [key], order)


@dataclass(frozen=True)
class PropertyGraph:
    """A graph of vertices, unique on `key`, and edges (src, dst, ...). Edges with an unknown endpoint are ignored."""

    vertices: DataFrame
    edges: DataFrame
    key: str = "person_id"

    @classmethod
    def from_rows(
        cls, vertices: DataFrame, edges: DataFrame, key: str = "person_id"
    ) -> Self:
        """Build the graph from rows that may be duplicated or conflict. Edges that differ in any column are kept."""
        return cls(deduplicate_vertices(vertices, key), edges.distinct(), key)

    def triplets(self, **derived: Column) -> DataFrame:
        """Return each edge with its endpoints' attributes and any `derived` vertex columns, as `src_*` and `dst_*`."""
        vertices = self.vertices.withColumns(derived)
        attributes = [name for name in vertices.columns if name != self.key]
        joined, columns = self.edges, self.edges.columns
        for endpoint in ("src", "dst"):
            prefixed = [f"{endpoint}_{name}" for name in attributes]
            joined = skew_join(
                joined,
                vertices.select(self.key, *attributes).toDF(endpoint, *prefixed),
                endpoint,
            )
            columns = columns + prefixed
        return joined.select(*columns)

    def find(self, condition: Column) -> DataFrame:
        """Return the vertex with the smallest id that matches `condition`, if any."""
        return self.vertices.filter(condition).orderBy(self.key).limit(1)

    def incident(self, condition: Column) -> DataFrame:
        """Return the triplets with an endpoint matching `condition`, flagged by `src_matches` and `dst_matches`.

        Edges are filtered to the matching ids before any attributes are joined.
        """
        ids = self.vertices.filter(condition).select(self.key)
        outgoing = skew_join(self.edges, ids.toDF("src"), "src", "left_semi")
        incoming = skew_join(self.edges, ids.toDF("dst"), "dst", "left_semi")
        incident_edges = outgoing.unionByName(
            skew_join(incoming, ids.toDF("src"), "src", "left_anti")
        )
        return replace(self, edges=incident_edges).triplets(matches=condition)

    def neighbors(self, condition: Column, along: Column) -> DataFrame:
        """Return the opposite vertex of each incident edge that satisfies `along`, or `dst` if both endpoints match."""

        def neighbor_column(name: str) -> Column:
            suffix = "" if name == self.key else f"_{name}"
            return (
                F.when(F.col("src_matches"), F.col(f"dst{suffix}"))
                .otherwise(F.col(f"src{suffix}"))
                .alias(name)
            )

        return (
            self.incident(condition)
            .filter(along)
            .select(*map(neighbor_column, self.vertices.columns))
        )

    def messages(self, to_src: Column, to_dst: Column, *edge_cols: str) -> DataFrame:
        """Return one (key, message) row for each endpoint of each triplet, along with `edge_cols`."""
        message_structs = (
            F.struct(F.col(endpoint).alias(self.key), message.alias("message"))
            for endpoint, message in (("src", to_src), ("dst", to_dst))
        )
        return self.triplets().select(F.inline(F.array(*message_structs)), *edge_cols)

    def neighbor_statistics(self, attribute: str, *group_cols: str) -> DataFrame:
        """Aggregate an integer attribute of the neighbours, grouped by vertex and the edge columns `group_cols`.

        Returns n_messages and, over the non-null values: n, total, least, greatest and the
        mean truncated toward zero. A self-loop counts twice.
        """
        received = self.messages(
            F.col(f"dst_{attribute}"), F.col(f"src_{attribute}"), *group_cols
        )
        return received.groupBy(self.key, *group_cols).agg(
            F.count("*").alias("n_messages"),
            F.count("message").alias("n"),
            F.sum("message").alias("total"),
            F.min("message").alias("least"),
            F.max("message").alias("greatest"),
            integer_divide(F.sum("message"), F.count("message")).alias("mean"),
        )

    def with_neighbor_mean(self, attribute: str) -> DataFrame:
        """Return the non-isolated vertices, each with its neighbours' truncated mean as `mean_<attribute>`."""
        means = self.neighbor_statistics(attribute).select(
            self.key, F.col("mean").alias(f"mean_{attribute}")
        )
        return self.vertices.join(means, self.key)
