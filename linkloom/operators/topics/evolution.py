"""Topic evolution between consecutive years. Topics are never linked across a missing year."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.periods import parse_year
from linkloom.operators.graph.traversal import find_terminal_nodes
from linkloom.operators.joins import many_to_many_join, skew_join
from linkloom.operators.summaries import union_by_name, with_group_aggregates
from linkloom.operators.topics.similarity import (
    NEAR_DUPLICATE_THRESHOLD,
    with_blocking_key,
)
from linkloom.operators.vectors.metrics import BHATTACHARYYA, SHARED_COSINE
from linkloom.operators.vectors.search import best_by_shared_cosine, best_matches
from linkloom.operators.vectors.threshold import ThresholdSimilarityJoin
from linkloom.scratch import stage
from linkloom.session import run_concurrently

_SEARCH_BY_METRIC = {
    "bhattacharyya": (BHATTACHARYYA, best_matches),
    "cosine": (SHARED_COSINE, best_by_shared_cosine),
}


def find_successors(
    vectors: DataFrame,
    metric: str = "bhattacharyya",
    query_items: DataFrame | None = None,
) -> DataFrame:
    """Return staged links (a, b, score) from each topic, or each of `query_items`, to the next year's most similar topic.

    The year is part of the join key, so topics from other years are never compared.
    """
    similarity, search = _SEARCH_BY_METRIC[metric]
    year = parse_year(F.col("item.period"))
    queries = (
        vectors
        if query_items is None
        else skew_join(vectors, query_items, "item", "left_semi")
    )
    links = search(
        with_blocking_key(similarity.view(queries), year + 1),
        with_blocking_key(similarity.view(vectors), year),
    )
    return stage(links.select("a", "b", "score"))


def compare_successors(vectors: DataFrame) -> DataFrame:
    """Return (metric, a, b, score, agree): each topic's successor under each metric, and whether the metrics agree."""

    def find_for_metric(metric: str) -> DataFrame:
        return find_successors(vectors, metric).select(
            F.lit(metric).alias("metric"), "*"
        )

    links = union_by_name(
        run_concurrently(
            vectors.sparkSession,
            *(partial(find_for_metric, metric) for metric in _SEARCH_BY_METRIC),
        )
    )
    successor_id = F.col("b.topic_id")
    topic_window = Window.partitionBy("a")
    return links.withColumn(
        "agree",
        F.min(successor_id).over(topic_window)
        == F.max(successor_id).over(topic_window),
    )


def with_last_topic(links: DataFrame) -> DataFrame:
    """Add the `last` topic of the lineage to each successor link.

    A topic has at most one successor and years strictly increase, so each connected component is a
    tree rooted at a single terminal topic.
    """
    return links.join(
        find_terminal_nodes(links.select("a", "b").toDF("src", "dst")).toDF(
            "a", "last"
        ),
        "a",
    )


def number_lineages(links: DataFrame, topic_numbers: DataFrame) -> DataFrame:
    """Return (a, b, score, src, dst, lineage): links with their topic numbers and the smallest number in their lineage."""
    topic_numbers = topic_numbers.select("item", "topic_no")
    numbered = skew_join(
        with_last_topic(links).join(topic_numbers.toDF("a", "src"), "a"),
        topic_numbers.toDF("b", "dst"),
        "b",
    )
    with_lineage = with_group_aggregates(
        stage(numbered), ["last"], lineage=F.min(F.least("src", "dst"))
    )
    return with_lineage.select("a", "b", "score", "src", "dst", "lineage")


def summarize_lineages(links: DataFrame) -> DataFrame:
    """Return each lineage's last topic, first period, topic count, origin count, and mean and minimum link score."""
    n_topics = F.count("*") + 1
    return (
        with_last_topic(links)
        .groupBy(
            F.col("last.topic_id").alias("last_topic_id"),
            F.col("last.period").alias("last_period"),
        )
        .agg(
            F.min("a.period").alias("first_period"),
            n_topics.alias("n_topics"),
            (n_topics - F.count_distinct("b")).alias("n_origins"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
        )
    )


def compute_term_changes(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (a, b, term_id, share_a, share_b, status) for each term kept, dropped or gained across a link."""

    def join_terms(side: str) -> DataFrame:
        shares = vectors.select("item", "term", "share").toDF(
            side, "term_id", f"share_{side}"
        )
        return many_to_many_join(shares, links.select("a", "b"), side)

    status = (
        F.when(F.col("share_b").isNull(), "dropped")
        .when(F.col("share_a").isNull(), "gained")
        .otherwise("kept")
    )
    return (
        join_terms("a")
        .join(join_terms("b"), ["a", "b", "term_id"], "full")
        .withColumn("status", status)
    )


def events(
    vectors: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Count each topic's similar topics in the previous and next year, and classify its `origin` and `fate`.

    Duplicate topics are counted by group size rather than expanded into pairs.
    """
    year = parse_year(F.col("item.period"))
    similarity_join = ThresholdSimilarityJoin(
        BHATTACHARYYA.view(vectors).filter(year.isNotNull()), threshold
    )
    members = similarity_join.members.withColumn("year", year)
    group_sizes = members.groupBy(F.col("original").alias("b"), "year").agg(
        F.count("*").alias("n")
    )
    neighbor_counts = (
        skew_join(similarity_join.original_pairs(), group_sizes, "b")
        .selectExpr(
            "a AS original",
            "stack(2, year + 1, n, 0L, year - 1, 0L, n) AS (seen_from, before, after)",
        )
        .groupBy("original", F.col("seen_from").alias("year"))
        .agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
    )

    def label_by_count(
        count_col: str, if_zero: str, if_one: str, if_many: str
    ) -> Column:
        return (
            F.when(F.col(count_col) == 0, if_zero)
            .when(F.col(count_col) == 1, if_one)
            .otherwise(if_many)
        )

    return (
        skew_join(members, neighbor_counts, ["original", "year"], "left")
        .select("item.*", "n_before", "n_after")
        .fillna(0, ["n_before", "n_after"])
        .withColumn("origin", label_by_count("n_before", "born", "continued", "merged"))
        .withColumn("fate", label_by_count("n_after", "ends", "continues", "splits"))
    )
