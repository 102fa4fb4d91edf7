"""PageRank, connected component and structure queries on the link graph. Duplicate links are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numbers import zero_if_negligible
from linkloom.jobs.link_analysis import (
    analyze_links,
    map_bowtie,
    refresh_ranks,
    settle_ranks,
)
from linkloom.operators.graph import structure
from linkloom.operators.graph.components import connected_components
from linkloom.operators.graph.cores import core_numbers
from linkloom.operators.graph.edges import distinct_edges, nodes
from linkloom.operators.graph.hubs import compute_hits_scores
from linkloom.operators.graph.pagerank import PageRank, compute_rank_drift
from linkloom.operators.graph.strong import find_strong_components
from linkloom.operators.graph.traversal import estimate_reach
from linkloom.scratch import create_scratch_folder, stage
from linkloom.sources.archive import restore_text
from linkloom.sources.feeds import LINKS
from linkloom.sources.tables import read_table


def link_analysis_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the link analysis job on the archived edge list and return the top nodes for each score type."""
    edge_list_path = restore_text(read_table(spark, tables, "link_lines"), LINKS)
    return analyze_links(
        spark, edge_list_path, create_scratch_folder(spark, "report").path
    )["report"]


def node_set(spark: SparkSession, tables: str) -> DataFrame:
    """Return every node that is the source or destination of a link."""
    return nodes(read_table(spark, tables, "links").dropna())


def link_graph_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count nodes, edges, duplicate edges, dangling nodes, nodes with no incoming links and reciprocal links."""
    return structure.profile_graph(read_table(spark, tables, "links"))


def link_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full outgoing and incoming adjacency lists of each node."""
    return structure.build_adjacency_lists(_edges(spark, tables))


def link_adjacency_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return adjacency lists in pages of bounded size, for graphs whose high-degree nodes would not fit in a row."""
    return structure.build_adjacency_pages(_edges(spark, tables))


def pagerank_fixed_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's PageRank after four and nine iterations, and the drift between the two."""
    with PageRank(_edges(spark, tables)) as pagerank:
        early_ranks = pagerank.ranks(updates=4)
        late_ranks = pagerank.ranks(updates=5, initial=early_ranks)
    drift_df = compute_rank_drift(early_ranks, late_ranks).toDF(
        "node", "rank4", "rank9", "drift"
    )
    return drift_df.withColumn("drift", zero_if_negligible(F.col("drift"), 1e-8))


def pagerank_converged(
    spark: SparkSession, tables: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Run PageRank until the total rank converges. Pass `checkpoint_dir` to make the run resumable."""
    return settle_ranks(
        read_table(spark, tables, "links"),
        checkpoint_dir or create_scratch_folder(spark, "ranks").path,
    )


def pagerank_warm_start(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the stored links, then add the incoming links and warm-start PageRank from the saved ranks."""
    stored_links = read_table(spark, tables, "links")
    all_links = stored_links.union(
        LINKS.records(read_table(spark, tables, "link_lines"))
    )
    folder = create_scratch_folder(spark, "ranks").path
    old_ranks = refresh_ranks(stored_links, f"{folder}/old", updates=4)
    new_ranks = refresh_ranks(
        all_links, f"{folder}/new", updates=5, previous=f"{folder}/old"
    )
    return old_ranks.toDF("node", "old_rank").join(
        new_ranks.toDF("node", "new_rank"), "node", "right"
    )


def pagerank_all_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PageRank to within 0.1% for all nodes, including those with no incoming links."""
    with PageRank(_edges(spark, tables)) as pagerank:
        return pagerank.solve(accuracy=1e-3)


def hub_authority_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return HITS hub and authority scores after ten iterations, scaled by the square root of a ratio."""
    return compute_hits_scores(
        stage(_edges(spark, tables)), iterations=10, scaling="sqrt_ratio"
    )


def hub_authority_scores_l2(spark: SparkSession, tables: str) -> DataFrame:
    """Return L2-normalized HITS hub and authority scores after ten iterations."""
    return compute_hits_scores(
        stage(_edges(spark, tables)), iterations=10, scaling="l2"
    )


def link_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's weakly connected component and the component's size."""
    return connected_components(_edges(spark, tables))


def component_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the size and highest-PageRank node of each weakly connected component."""
    edges = stage(_edges(spark, tables))
    with PageRank(edges) as pagerank:
        ranks = pagerank.ranks(updates=4)
    return structure.summarize_components(edges, ranks)


def strong_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the strongly connected components. A closed component is a rank sink: it traps or leaks incoming rank."""
    return find_strong_components(_edges(spark, tables))


def link_bowtie_report(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each node a bow-tie region to show rank flow: core, upstream, downstream, tube/tendril or disconnected."""
    return map_bowtie(
        read_table(spark, tables, "links"), create_scratch_folder(spark, "report").path
    )


def triangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's triangle count and local clustering coefficient."""
    return structure.triangles(read_table(spark, tables, "links"))


def three_hop_reach_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of nodes reachable from each node within three hops."""
    return estimate_reach(_edges(spark, tables), hops=3)


def link_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's k-core number, which separates the graph's dense core from its periphery."""
    return core_numbers(read_table(spark, tables, "links"))


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_edges(read_table(spark, tables, "links"))
