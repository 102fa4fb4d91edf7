"""Graph traversal: breadth-first search, transitive closure, pointer jumping and approximate reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.edges import reverse, with_self_loops
from linkloom.operators.graph.index import EdgeIndex
from linkloom.operators.joins import many_to_many_join, skew_join
from linkloom.scratch import Staged, read_staged_tables, stage


def breadth_first_search(
    edges: DataFrame, sources: DataFrame, symmetric: bool = False
) -> DataFrame:
    """Return (node, hops, origin) for every node reachable from `sources`.

    `origin` is the nearest source, with ties broken by the smallest ID. Only the frontier is expanded, and each
    level is written once. Set `symmetric` if every edge is also present in reverse: no edge can then go back more
    than one level, so older levels do not need to be re-read.
    """
    initial_frontier = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
    ).distinct()
    levels = [Staged(initial_frontier)]
    with EdgeIndex(stage(edges)) as index:
        while levels[-1].count:
            neighbors = index.send(levels[-1].rows).groupBy(F.col("dst").alias("node"))
            neighbors = neighbors.agg(
                (F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin")
            )
            visited = read_staged_tables(levels[-2:] if symmetric else levels)
            levels.append(Staged(neighbors.join(visited, "node", "left_anti")))
    return read_staged_tables(levels)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return (src, dst, hops) for every reachable pair of distinct nodes, where `hops` is the shortest path length.

    Each iteration joins only the longest known paths to all known paths, doubling the maximum path length covered.
    """
    direct_paths = (
        edges.select("src", "dst", F.lit(1).alias("hops"))
        .filter("src != dst")
        .distinct()
    )
    levels = [Staged(direct_paths, longest=F.max("hops"))]
    max_hops = 1
    while levels[-1].measured["longest"] == max_hops:
        known_paths = read_staged_tables(levels)
        longest_paths = (
            levels[-1]
            .rows.filter(F.col("hops") == max_hops)
            .select("src", F.col("dst").alias("via"))
        )
        extended_paths = (
            many_to_many_join(
                longest_paths, known_paths.withColumnRenamed("src", "via"), "via"
            )
            .filter("src != dst")
            .groupBy("src", "dst")
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        levels.append(
            Staged(
                extended_paths.join(known_paths, ["src", "dst"], "left_anti"),
                longest=F.max("hops"),
            )
        )
        max_hops *= 2
    return read_staged_tables(levels)


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, end), mapping each `src` node to the last node on its path.

    The graph must be acyclic, with at most one outgoing edge per node. Uses pointer jumping: each iteration points
    a node at its successor's successor, doubling the distance covered.
    """
    pointers = Staged(
        edges.select(F.col("src").alias("node"), F.col("dst").alias("end"))
    )
    for _ in range(pointers.count.bit_length() + 1):
        current = pointers.rows.select("node", "end")
        jumped = skew_join(current, current.toDF("end", "further"), "end", "left")
        jumped = jumped.select(
            "node", F.coalesce("further", "end").alias("end"), "further"
        )
        pointers = pointers.replaced_by(jumped, moved=F.count("further"))
        if not pointers.measured["moved"]:
            return pointers.rows.select("node", "end")
    raise ValueError("The edges hold a cycle, so some paths have no end.")


def estimate_reach(edges: DataFrame, hops: int, precision_bits: int = 11) -> DataFrame:
    """Return (node, reach): the approximate number of nodes within `hops` edges of each node, including itself.

    Each node merges the HyperLogLog sketches of its out-neighbors (Boldi, Rosa and Vigna, 2011), so the cost
    scales with the number of edges rather than paths. At 11 bits the typical error is 2.3%.
    """
    if hops < 1:
        raise ValueError("At least one hop is needed.")
    reversed_edges = stage(reverse(with_self_loops(edges)))
    dst_node = F.col("dst").alias("node")
    sketches = reversed_edges.groupBy(dst_node).agg(
        F.hll_sketch_agg(F.xxhash64("src"), precision_bits).alias("sketch")
    )
    with EdgeIndex(reversed_edges) as index:
        for _ in range(hops - 1):
            sketches = (
                index.send(sketches)
                .groupBy(dst_node)
                .agg(F.hll_union_agg("sketch").alias("sketch"))
            )
        return stage(
            sketches.select("node", F.hll_sketch_estimate("sketch").alias("reach"))
        )
