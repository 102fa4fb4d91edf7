"""Maximum spanning forests using Boruvka's algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.components import (
    compose_label_mappings,
    canonicalize_labels,
    relabel,
)
from linkloom.operators.graph.edges import with_reverse_edges
from linkloom.operators.graph.traversal import find_terminal_nodes
from linkloom.operators.joins import skew_join
from linkloom.scratch import Staged, read_staged_tables


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest as (src, dst, weight, component), treating edges as undirected.

    Each edge has its smaller node as `src`. With edges ordered by descending weight, then ascending endpoints, an
    edge is kept unless earlier edges already connect its endpoints. Each component is identified by its smallest
    node. Self-loops are always dropped.

    In each iteration, every tree selects its first edge to another tree and the connected trees are merged, which at
    least halves their number. The `min` aggregate reduces a high-degree node's edges map-side, before the shuffle.
    """
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )

    def select_best_cross_edges(candidates: DataFrame) -> DataFrame:
        return (
            candidates.filter("src != dst")
            .groupBy(*endpoints)
            .agg(F.min("edge").alias("edge"))
        )

    sort_key = F.struct((-F.col("weight")).alias("lightness"), *endpoints).alias("edge")
    graph = Staged(select_best_cross_edges(edges.select("src", "dst", sort_key)))
    selected = []
    merges = []
    while graph.count or not selected:
        best_edges = (
            with_reverse_edges(graph.rows)
            .groupBy("src")
            .agg(F.min(F.struct("edge", "dst")).alias("way"))
        )
        # When two trees select the same edge, keep only the pointer from the larger ID to avoid a cycle.
        pointers = best_edges.groupBy("way.edge").agg(
            F.max("src").alias("src"), F.min("way.dst").alias("dst")
        )
        selected.append(Staged(pointers))
        merges.append(find_terminal_nodes(selected[-1].rows).toDF("node", "label"))
        graph = graph.replaced_by(
            select_best_cross_edges(relabel(graph.rows, merges[-1]))
        )

    merges_with_roots = [
        merge.union(merge.select("label", "label").distinct()) for merge in merges
    ]
    components = canonicalize_labels(
        compose_label_mappings(merges_with_roots)
    ).selectExpr("node AS src", "component")
    forest = read_staged_tables(selected).selectExpr(
        "edge.src", "edge.dst", "-edge.lightness AS weight"
    )
    return skew_join(forest, components, "src")
