"""Bow-tie decomposition (Broder et al., 2000) of a directed graph around its largest strongly connected component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.components import connected_components, relabel
from linkloom.operators.graph.edges import nodes
from linkloom.operators.graph.strong import (
    propagate_min_labels,
    label_strong_components,
)
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import with_group_aggregates
from linkloom.scratch import stage


def bowtie_regions(edges: DataFrame) -> DataFrame:
    """Return (node, region, n_nodes), where `n_nodes` is the size of the node's region.

    Each node is assigned the first region that applies:

    - 'core': in the largest strongly connected component (SCC), with ties broken by minimum node id.
    - 'in': can reach the core.
    - 'out': reachable from the core.
    - 'tube': on a path from 'in' to 'out'.
    - 'tendril': weakly connected to the core.
    - 'disconnected': any other node.

    All nodes of an SCC share a region, so the traversals run on the condensation graph.
    """
    edges = stage(edges.select("src", "dst"))
    labels = label_strong_components(edges)
    largest = labels.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    regions = _classify_components(
        stage(relabel(edges, labels).distinct()), largest.label if largest else 0
    )
    node_regions = stage(
        skew_join(labels, regions.toDF("label", "region"), "label").drop("label")
    )
    return with_group_aggregates(node_regions, ["region"], n_nodes=F.count("*")).select(
        "node", "region", "n_nodes"
    )


def _classify_components(edges: DataFrame, core_label: int) -> DataFrame:
    is_core = F.col("node") == core_label
    reach = _compute_reachability(
        edges,
        nodes(edges).select(
            "node", is_core.alias("is_source"), is_core.alias("is_sink")
        ),
    )
    region = (
        F.when(is_core, "core").when(F.col("drains"), "in").when(F.col("is_fed"), "out")
    )
    reach = reach.select("node", region.alias("region"))

    labeled_edges = edges
    for end in ("src", "dst"):
        labeled_edges = skew_join(labeled_edges, reach.toDF(end, f"{end}_region"), end)
    fringe_edges = stage(
        labeled_edges.filter("src_region IS NULL OR dst_region IS NULL")
    )

    # All nodes classified so far are weakly connected, so contract them into the core.
    contracted = (
        F.when(F.isnull(f"{end}_region"), F.col(end)).otherwise(core_label).alias(end)
        for end in ("src", "dst")
    )
    components = stage(
        connected_components(fringe_edges.select(*contracted).distinct())
    )
    core_component = components.join(
        F.broadcast(components.filter(is_core)), "component", "left_semi"
    )

    terminals = reach.selectExpr(
        "node", "region <=> 'in' AS is_source", "region <=> 'out' AS is_sink"
    )
    fringe_region = F.when(F.col("is_fed") & F.col("drains"), "tube").when(
        F.isnotnull("component"), "tendril"
    )
    joined = reach.join(
        _compute_reachability(fringe_edges, terminals), "node", "left"
    ).join(core_component, "node", "left")
    return joined.select(
        "node", F.coalesce("region", fringe_region, F.lit("disconnected"))
    )


def _compute_reachability(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return (node, is_fed, drains): whether each node is reachable from a source, and whether it can reach a sink."""
    labels = propagate_min_labels(
        edges,
        terminals.selectExpr("node", "NOT is_source AS behind", "NOT is_sink AS ahead"),
    )
    return labels.selectExpr("node", "NOT behind AS is_fed", "NOT ahead AS drains")
