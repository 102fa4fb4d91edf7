"""Jobs that rank the nodes of a link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import scratch
from linkloom.jobs.output import OutputWriter, Results, build_metrics_df
from linkloom.operators.graph.bowtie import bowtie_regions
from linkloom.operators.graph.edges import distinct_edges
from linkloom.operators.graph.hubs import compute_hits_scores
from linkloom.operators.graph.pagerank import PageRank, RankHistory, compute_rank_drift
from linkloom.operators.ranking import SortOrder, order_by_score_desc, top_rows
from linkloom.operators.summaries import union_by_name
from linkloom.session import run_concurrently
from linkloom.sources.feeds import LINKS


def analyze_links(
    spark: SparkSession,
    edge_list: str,
    output: str,
    *,
    early: int = 4,
    late: int = 9,
    long_list: int = 10,
    short_list: int = 5,
    progress: str | None = None,
    strict: bool = False,
) -> Results:
    """Rank the nodes of a comma-separated edge list by PageRank and by HITS hub and authority scores.

    Writes `report` (section, position, node, score) and `summary` (n_nodes, updates). `long_list` limits the
    sections for the ranks after `early` and `late` iterations, the largest drifts between them and the highest
    ids; `short_list` limits those for converged ranks, hubs and authorities. All ranks come from a single
    PageRank run, which can be resumed later if `progress` is set to a checkpoint directory.
    """
    writer = OutputWriter(spark, output, strict)
    edges = scratch.stage(distinct_edges(writer.load(LINKS, edge_list)))

    def build_pagerank_sections() -> list[DataFrame]:
        with PageRank(edges) as pagerank:
            history = RankHistory(pagerank, progress, keep=(early, late))
            n_iterations = history.settle()
            converged = scratch.stage(
                _build_report_section(
                    "converged", history.after(n_iterations), "rank", short_list
                )
            )
            early_ranks, late_ranks = map(history.after, (early, late))
        writer.write(
            "summary",
            build_metrics_df(spark, n_nodes=history.n_nodes, updates=n_iterations),
        )
        return [
            _build_report_section(f"rank{early}", early_ranks, "rank", long_list),
            _build_report_section(f"rank{late}", late_ranks, "rank", long_list),
            _build_report_section(
                "drift", compute_rank_drift(early_ranks, late_ranks), "drift", long_list
            ),
            _build_report_section(
                "last_ids", early_ranks, "rank", long_list, order=[F.desc("node")]
            ),
            converged,
        ]

    def build_hits_sections() -> list[DataFrame]:
        scores = compute_hits_scores(edges)
        return [
            _build_report_section(score_col, scores, score_col, short_list)
            for score_col in ("hub", "authority")
        ]

    pagerank_sections, hits_sections = run_concurrently(
        spark, build_pagerank_sections, build_hits_sections
    )
    writer.write("report", union_by_name([*pagerank_sections, *hits_sections]))
    return writer.results


def settle_ranks(
    links: DataFrame, progress: str, *, tolerance: float = 1e-3, max_updates: int = 100
) -> DataFrame:
    """Run PageRank until the total rank converges, and return (node, rank, updates).

    Every iteration is checkpointed under `progress`; rerunning with the same directory resumes from there.
    """
    with PageRank(distinct_edges(links)) as pagerank:
        history = RankHistory(pagerank, progress)
        n_iterations = history.settle(tolerance, max_updates)
        return history.after(n_iterations).withColumn("updates", F.lit(n_iterations))


def refresh_ranks(
    links: DataFrame, output: str, *, updates: int = 5, previous: str | None = None
) -> DataFrame:
    """Write and return `ranks` after `updates` PageRank iterations, warm-starting from a `previous` output if given."""
    spark = links.sparkSession
    initial_ranks = spark.read.parquet(f"{previous}/ranks") if previous else None
    with PageRank(distinct_edges(links)) as pagerank:
        return OutputWriter(spark, output).write(
            "ranks", pagerank.ranks(updates, initial_ranks)
        )


def map_bowtie(links: DataFrame, output: str) -> DataFrame:
    """Write and return the graph's bow-tie `regions`: core, upstream, downstream, tendrils/tubes and disconnected."""
    return OutputWriter(links.sparkSession, output).write(
        "regions", bowtie_regions(distinct_edges(links))
    )


def _build_report_section(
    name: str,
    nodes: DataFrame,
    score_col: str,
    limit: int,
    order: SortOrder | None = None,
) -> DataFrame:
    scored_nodes = nodes.select("node", F.col(score_col).alias("score")).dropna()
    top_nodes = top_rows(
        scored_nodes, order or order_by_score_desc("score", "node"), limit
    )
    return top_nodes.select(F.lit(name).alias("section"), "position", "node", "score")
