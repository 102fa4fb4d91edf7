"""Weakly connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.edges import with_reverse_edges, undirected
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import with_group_aggregates
from linkloom.scratch import Staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, n_nodes), where `component` is the minimum node id in the component.

    Each iteration contracts every node into a nearby one, leaving a graph with a fraction of the nodes. The
    number of iterations is therefore logarithmic regardless of the diameter, and later iterations are cheap.
    """
    graph = Staged(edges.select("src", "dst"))
    mappings = []
    while graph.count or not mappings:
        mappings.append(stage(_choose_labels(graph.rows, seed=len(mappings))))
        graph = graph.replaced_by(undirected(relabel(graph.rows, mappings[-1])))
    return canonicalize_labels(compose_label_mappings(mappings))


def compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Apply successive (node, label) mappings and return the final label for each node in the first mapping."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = skew_join(mapping, labels.toDF("label", "later"), "label", "left")
        labels = joined.select("node", F.coalesce("later", "label").alias("label"))
    return stage(labels)


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Convert arbitrary (node, label) rows to (node, component, n_nodes), using the minimum node as component id."""
    return with_group_aggregates(
        labels, ["label"], component=F.min("node"), n_nodes=F.count("*")
    ).drop("label")


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its label from (node, label). Endpoints without a label are unchanged."""
    for end in ("src", "dst"):
        edges = skew_join(edges, labels.toDF(end, "label"), end, "left")
        edges = edges.withColumn(end, F.coalesce("label", end)).drop("label")
    return edges


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lesser of its minimum neighbour and that node's minimum neighbour, in hash order."""

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("id")
        )

    # Without this explicit filter, Spark infers it for only one side of the self-join and aggregates twice.
    adjacency = with_reverse_edges(edges).filter("src IS NOT NULL")
    min_neighbors = adjacency.groupBy(F.col("src").alias("node")).agg(
        F.min(sort_key("dst"))["id"].alias("near")
    )
    two_hops = skew_join(min_neighbors, min_neighbors.toDF("near", "far"), "near")
    return two_hops.select(
        "node", F.least(sort_key("near"), sort_key("far"))["id"].alias("label")
    )
