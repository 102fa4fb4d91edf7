"""Helpers for transforming and combining edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_ROW = 100_000


def distinct_edges(links: DataFrame) -> DataFrame:
    """Deduplicate (src, dst) pairs and drop those with a null endpoint. Self-loops are kept."""
    return (
        links.select("src", "dst")
        .filter("src IS NOT NULL AND dst IS NOT NULL")
        .distinct()
    )


def reverse(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, in a single pass over the input."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )


def undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with `src` < `dst`, dropping self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a `node` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Give every node exactly one self-loop, so that it receives its own message along with its neighbours'."""
    self_loops = nodes(edges).select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    )
    return (
        edges.select("src", "dst")
        .filter(F.col("src") != F.col("dst"))
        .union(self_loops)
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return (node, out_degree, in_degree). Also supports streaming DataFrames."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    is_src = F.col("end") == 0
    return endpoints.groupBy("node").agg(
        F.count_if(is_src).alias("out_degree"), F.count_if(~is_src).alias("in_degree")
    )


def common_nodes(first: DataFrame, other: DataFrame) -> DataFrame:
    """Return the nodes present in both graphs."""
    return nodes(first).join(nodes(other), "node", "left_semi")


def subtract(edges: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the multiset difference: m copies in `edges` and n in `removed` leave max(m - n, 0) copies.

    Equivalent to `exceptAll`, but the copies of a heavily duplicated edge are generated across many tasks.
    """
    signed = edges.select("src", "dst", F.lit(1).alias("n")).union(
        removed.select("src", "dst", F.lit(-1))
    )
    n = F.col("n")
    n_copies = F.least(n - F.col("offset"), F.lit(COPIES_PER_ROW)).cast("int")
    return (
        signed.groupBy("src", "dst")
        .agg(F.sum("n").alias("n"))
        .filter(n > 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), n - 1, F.lit(COPIES_PER_ROW)))
        )
        .repartition("src", "dst", "offset")
        .select("src", F.explode(F.array_repeat("dst", n_copies)).alias("dst"))
    )
