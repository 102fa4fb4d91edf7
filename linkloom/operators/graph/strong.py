"""Strongly connected components, found by partitioning the graph on forward and backward reachability."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.components import canonicalize_labels, relabel
from linkloom.operators.graph.edges import degrees, nodes, with_self_loops
from linkloom.operators.graph.index import EdgeIndex
from linkloom.operators.joins import prefilter_by_keys, skew_join
from linkloom.operators.ranking import add_row_numbers
from linkloom.operators.summaries import union_by_name
from linkloom.scratch import Staged, stage

STEPS_PER_CHECKPOINT = 4
MIN_TRIM_FRACTION = 0.1
LEAST_FLOODED_EDGES = 200_000
MIN_FRONTIER_FRACTION = 0.1


def find_strong_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, n_nodes, closed). A component is closed if it has no edges to other components."""
    edges = stage(edges.select("src", "dst"))
    components = stage(canonicalize_labels(label_strong_components(edges)))

    cross_edges = relabel(edges, components.select("node", "component")).filter(
        F.col("src") != F.col("dst")
    )
    open_components = cross_edges.select(
        F.col("src").alias("component"), F.lit(False).alias("closed")
    ).distinct()
    flagged = skew_join(components, open_components, "component", "left").fillna(
        {"closed": True}
    )
    return flagged.select("node", "component", "n_nodes", "closed")


def label_strong_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for staged edges, with one numeric label per component, ordered by its smallest node."""
    node_ids = add_row_numbers(nodes(edges), ["node"], "number")
    labels = node_ids.select("node", F.col("number").alias("label"))
    if component_dfs := _find_nontrivial_components(
        relabel(edges.filter("src != dst"), node_ids)
    ):
        labels = node_ids.join(
            union_by_name(component_dfs).toDF("number", "label"), "number", "left"
        )
        labels = labels.select("node", F.coalesce("label", "number").alias("label"))
    return stage(labels)


def propagate_min_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (node, behind, ahead): the minimum `behind` of a node's ancestors and `ahead` of its descendants.

    Nodes must be non-negative integers with a row in `labels`. Each counts as its own ancestor and descendant. A
    reversed copy of the graph uses negative IDs, so both directions propagate in a single loop.
    """
    doubled = Staged(
        with_self_loops(edges).selectExpr(
            "stack(2, src, dst, ~dst, ~src) AS (src, dst)"
        )
    )
    edges = doubled.rows
    labels = labels.selectExpr("stack(2, node, behind, ~node, ahead) AS (node, lot)")
    done = []
    if doubled.count >= 2 * LEAST_FLOODED_EDGES:
        labels = _propagate_pivot_label(edges, labels)
        done = [labels.filter("is_done").drop("is_done")]
        labels = labels.filter("NOT is_done").drop("is_done")
        edges = stage(_induced_subgraph(edges, labels.select("node")))

    upstream = F.expr("coalesce(min(nullif(src, dst)), dst) AS upstream")
    initial_state = (
        edges.groupBy("dst")
        .agg(upstream)
        .withColumnRenamed("dst", "node")
        .join(labels, "node")
    )
    with EdgeIndex(edges) as index:
        state = Staged(
            _spread(index, initial_state.withColumn("is_new", F.lit(True))),
            moving=F.count_if("is_new"),
        )
        while state.measured["moving"]:
            state = state.replaced_by(
                _spread(index, _jump_pointers(state.rows)), moving=F.count_if("is_new")
            )

    labels = union_by_name([state.rows.select("node", "lot"), *done])
    min_exprs = (
        "min(if(node >= 0, lot, NULL)) AS behind",
        "min(if(node < 0, lot, NULL)) AS ahead",
    )
    return stage(
        labels.groupBy(F.expr("greatest(node, ~node) AS node")).agg(
            *map(F.expr, min_exprs)
        )
    )


def _find_nontrivial_components(edges: DataFrame) -> list[DataFrame]:
    """Return (node, component) DataFrames that together cover every component of two or more integer nodes.

    Each node is assigned a random label, then receives the minimum label of its ancestors (`behind`) and of its
    descendants (`ahead`). If the two are equal, it is in the same component as the node that label came from. An
    edge whose endpoints differ on either value cannot be on a cycle, so dropping those edges splits the remaining
    graph into many small subgraphs for the next round.
    """
    component_dfs = []
    graph = _trim_sources_and_sinks(Staged(edges))
    while graph.count:
        labels = propagate_min_labels(
            graph.rows, _assign_random_labels(graph.rows, seed=len(component_dfs))
        )
        is_resolved = F.col("behind") == F.col("ahead")
        resolved = labels.filter(is_resolved).select(
            "node", F.col("ahead").alias("label")
        )
        component_dfs.append(canonicalize_labels(resolved).select("node", "component"))

        pending = labels.filter(~is_resolved).select(
            "node", F.struct("behind", "ahead")
        )
        src_labels = pending.toDF("src", "src_side")
        inner = skew_join(
            prefilter_by_keys(graph.rows, src_labels, "src"), src_labels, "src"
        )
        inner = skew_join(inner, pending.toDF("dst", "dst_side"), "dst").filter(
            F.col("src_side") == F.col("dst_side")
        )
        graph = _trim_sources_and_sinks(graph.replaced_by(inner.select("src", "dst")))
    return component_dfs


def _assign_random_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, behind, ahead) with the same random label in both columns.

    The pivot, the node with the highest in-degree * out-degree, gets the minimum label because it is likely to be
    in the largest component.
    """
    stats = Staged(
        degrees(edges),
        busiest=F.expr("max(struct(double(in_degree) * out_degree, node)).node"),
    )
    # Both xxhash64 of a single 64-bit value and XOR with a mask are bijective, so labels never collide.
    mask = f"xxhash64({seed}, {stats.measured['busiest']}L) ^ shiftleft(1L, 63)"
    return stats.rows.selectExpr(
        "node",
        *(f"xxhash64({seed}, node) ^ {mask} AS {col}" for col in ("behind", "ahead")),
    )


def _propagate_pivot_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the pivot's (minimum) label and return (node, lot, is_done).

    Stops once the frontier is at most `MIN_FRONTIER_FRACTION` of the nodes reached. The label crosses each edge
    once, and a node that has forwarded it is done: it has no further updates to receive or send.
    """
    state = Staged(labels, least=F.min("lot"))
    is_min = F.col("lot").eqNullSafe(state.measured["least"])
    metrics = {"moving": F.count_if("is_new"), "reached": F.count_if(is_min)}
    with EdgeIndex(edges) as index:
        state = state.replaced_by(
            _propagate_to_neighbors(index, state.rows.withColumn("is_new", is_min)),
            **metrics,
        )
        while (
            state.measured["moving"] > MIN_FRONTIER_FRACTION * state.measured["reached"]
        ):
            state = state.replaced_by(
                _propagate_to_neighbors(index, state.rows), **metrics
            )
    return state.rows.select(
        "node", "lot", (is_min & ~F.col("is_new")).eqNullSafe(True).alias("is_done")
    )


def _induced_subgraph(edges: DataFrame, kept: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = prefilter_by_keys(edges, kept.toDF(endpoint), endpoint)
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, kept.toDF(endpoint), endpoint, "left_semi")
    return edges


def _trim_sources_and_sinks(graph: Staged) -> Staged:
    """Repeatedly drop the edges of source and sink nodes while each pass removes more than `MIN_TRIM_FRACTION`."""
    previous_count = math.inf
    while 0 < graph.count < (1 - MIN_TRIM_FRACTION) * previous_count:
        edges, previous_count = graph.rows, graph.count
        internal_nodes = (
            degrees(edges).filter("in_degree > 0 AND out_degree > 0").select("node")
        )
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, internal_nodes.toDF(endpoint), endpoint, "left_semi"
            )
        graph = graph.replaced_by(edges)
    return graph


def _spread(index: EdgeIndex, state: DataFrame) -> DataFrame:
    return _propagate_to_neighbors(index, state.drop("upstream")).join(
        state.select("node", "upstream"), "node"
    )


def _propagate_to_neighbors(index: EdgeIndex, labels: DataFrame) -> DataFrame:
    """Propagate minimum labels for `STEPS_PER_CHECKPOINT` hops. Only newly updated labels are sent to neighbors."""
    aggs = F.expr("min(lot) AS lot"), F.expr(
        "min(lot) < min(if(src = dst, lot, NULL)) AS is_new"
    )
    for _ in range(STEPS_PER_CHECKPOINT):
        labels = (
            index.send(labels)
            .filter("is_new OR src = dst")
            .groupBy(F.col("dst").alias("node"))
            .agg(*aggs)
        )
    return labels


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Adopt the `upstream` ancestor's label if it is smaller, then double the distance that pointer spans.

    Pointer jumping lets long chains and cycles converge in few iterations.
    """
    ancestors = state.selectExpr(
        "node AS upstream", "lot AS far_lot", "upstream AS further"
    )
    return skew_join(state, ancestors, "upstream").selectExpr(
        "node",
        "further AS upstream",
        "least(lot, far_lot) AS lot",
        "is_new OR far_lot < lot AS is_new",
    )
