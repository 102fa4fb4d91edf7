"""Graph structure: summary statistics, adjacency lists, triangle counts and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.components import connected_components
from linkloom.operators.graph.edges import (
    with_reverse_edges,
    degrees,
    distinct_edges,
    undirected,
    with_self_loops,
)
from linkloom.operators.graph.index import EdgeIndex
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import first_per_group, order_by_score_desc
from linkloom.operators.summaries import combine_counts, with_group_aggregates
from linkloom.scratch import Staged, stage

PAGE_SIZE = 10_000
ITERATIONS_PER_CHECKPOINT = 5


def profile_graph(raw_edges: DataFrame) -> DataFrame:
    """Return one row of exact counts for raw edges, which may contain duplicates or null endpoints."""
    edges = stage(distinct_edges(raw_edges))
    pairs = edges.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    ).count()
    edge_stats = pairs.agg(
        F.sum("count").alias("n_edges"),
        F.count_if(F.col("low") == F.col("high")).alias("n_self_loops"),
        (2 * F.count_if(F.col("count") == 2)).alias("n_mutual"),
    )
    node_stats = degrees(edges).agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.col("out_degree") == 0).alias("n_no_out"),
        F.count_if(F.col("in_degree") == 0).alias("n_no_in"),
        F.max("out_degree").alias("max_out_degree"),
        F.max("in_degree").alias("max_in_degree"),
    )
    profile = combine_counts(
        raw_edges.agg(F.count("*").alias("n_rows")), edge_stats, node_stats
    )
    return profile.select(
        "n_rows", "n_edges", "n_nodes", *edge_stats.columns[1:], *node_stats.columns[1:]
    )


def build_adjacency_pages(edges: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return (node, direction, degree, page, neighbors): adjacency lists in sorted pages of about `page_size`.

    Neighbors are hash-partitioned into pages, so no row or task has to hold a high-degree node's entire list.
    """
    adjacency = edges.selectExpr(
        "stack(2, src, 'out', dst, dst, 'in', src) AS (node, direction, neighbor)"
    )
    page = F.pmod(F.xxhash64("neighbor"), F.ceil(F.col("degree") / page_size))
    return (
        with_group_aggregates(adjacency, ["node", "direction"], degree=F.count("*"))
        .groupBy("node", "direction", "degree", page.alias("page"))
        .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return (node, direction, degree, neighbors) with each full, sorted adjacency list in a single row.

    A row cannot exceed 2 GB. For nodes with tens of millions of neighbors, use `build_adjacency_pages`.
    """
    all_neighbors = F.sort_array(F.flatten(F.collect_list("neighbors")))
    return (
        build_adjacency_pages(edges)
        .groupBy("node", "direction", "degree")
        .agg(all_neighbors.alias("neighbors"))
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Return (node, degree, triangles, clustering), ignoring edge direction, duplicates and self-loops.

    Each edge is oriented from its lower-degree endpoint to its higher-degree one, so each triangle is found exactly
    once by intersecting two out-neighbor lists. No list exceeds sqrt(2 * n_edges), regardless of degree skew.
    """
    pairs = stage(undirected(edges))
    degree_df = stage(
        with_reverse_edges(pairs)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    for col in ("src", "dst"):
        pairs = skew_join(
            pairs,
            degree_df.select("node", F.struct("degree", "node")).toDF(
                col, f"{col}_rank"
            ),
            col,
        )
    low, high = (func("src_rank", "dst_rank")["node"] for func in (F.least, F.greatest))
    adjacency = stage(
        pairs.groupBy(low.alias("low")).agg(F.collect_list(high).alias("above_low"))
    )

    counts = (
        skew_join(
            adjacency.withColumn("high", F.explode("above_low")),
            adjacency.toDF("high", "above_high"),
            "high",
        )
        .select(
            "low",
            "high",
            F.explode(F.array_intersect("above_low", "above_high")).alias("third"),
        )
        .select(F.explode(F.array("low", "high", "third")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangles"))
    )
    degree = F.col("degree")
    clustering = F.when(
        degree > 1, 2 * F.col("triangles") / degree / (degree - 1)
    ).otherwise(0.0)
    return (
        degree_df.join(counts, "node", "left")
        .fillna({"triangles": 0})
        .withColumn("clustering", clustering)
    )


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return (node, community, n_members) by label propagation over distinct edges given in both directions.

    Each node synchronously adopts the most frequent label among itself and its neighbors, breaking ties by the
    smallest label (Raghavan, Albert and Kumara, 2007).
    """
    edges_with_loops = stage(with_self_loops(edges))
    state = Staged(edges_with_loops.filter("src = dst").toDF("node", "label"))
    with EdgeIndex(edges_with_loops) as index:
        for n_completed in range(0, iterations, ITERATIONS_PER_CHECKPOINT):
            labels = state.rows
            for _ in range(min(ITERATIONS_PER_CHECKPOINT, iterations - n_completed)):
                label_counts = (
                    index.send(labels)
                    .groupBy(F.col("dst").alias("node"), "label")
                    .count()
                )
                labels = first_per_group(
                    label_counts, ["node"], [F.desc("count"), "label"]
                ).drop("count")
            state = state.replaced_by(labels)
    members = with_group_aggregates(state.rows, ["label"], n_members=F.count("*"))
    return members.select("node", F.col("label").alias("community"), "n_members")


def summarize_components(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each weakly connected component's node count, edge count and top-ranked node, if any.

    The edges must be distinct.
    """
    members = connected_components(edges)
    out_degrees = edges.groupBy(F.col("src").alias("node")).count()
    sizes = (
        members.join(out_degrees, "node")
        .groupBy("component", "n_nodes")
        .agg(F.sum("count").alias("n_edges"))
    )
    top_nodes = first_per_group(
        members.join(ranks, "node"), ["component"], order_by_score_desc("rank", "node")
    )
    top_nodes = top_nodes.select(
        "component", F.col("node").alias("leader"), F.col("rank").alias("leader_rank")
    )
    return sizes.join(top_nodes, "component", "left")
