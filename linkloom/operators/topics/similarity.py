"""Topic similarity within a model or between two models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.joins import skew_join
from linkloom.operators.topics.model import number_topics
from linkloom.operators.vectors.metrics import BHATTACHARYYA
from linkloom.operators.vectors.search import best_matches
from linkloom.operators.vectors.threshold import ThresholdSimilarityJoin
from linkloom.scratch import Staged

NEAR_DUPLICATE_THRESHOLD = 0.9
GATHERED_TERMS = 1024


def with_blocking_key(vectors: DataFrame, block: Column) -> DataFrame:
    """Add a blocking key to each term so vectors are compared only within a block. Rows with a null block are dropped."""
    return vectors.filter(block.isNotNull()).withColumn(
        "term", F.struct(block.alias("block"), "term")
    )


def same_id_or_period() -> Column:
    """Return whether topics `a` and `b` have the same id or the same period."""
    return (F.col("a.topic_id") == F.col("b.topic_id")) | (
        F.col("a.period") == F.col("b.period")
    )


def find_nearest_topics(vectors: DataFrame, k: int) -> DataFrame:
    """Return (a, position, b, score) for each topic's `k` nearest other topics by Bhattacharyya coefficient.

    The search uses topic numbers as surrogate keys, which preserve sort order and are cheaper to shuffle. A topic
    with up to `GATHERED_TERMS` terms is scored in a single task; the pairs of a wider topic stay distributed.
    """
    topic_numbers = number_topics(vectors).select(
        "item", "topic_no", (F.col("n_terms") > GATHERED_TERMS).alias("is_wide")
    )
    numbered = skew_join(BHATTACHARYYA.view(vectors), topic_numbers, "item")
    staged = Staged(
        numbered.selectExpr("topic_no AS item", "term", "weight", "is_wide"),
        wide=F.count_if("is_wide"),
    )

    candidates = staged.rows.drop("is_wide")
    narrow_queries = (
        staged.rows.filter("NOT is_wide").drop("is_wide")
        if staged.measured["wide"]
        else candidates
    )
    matches = best_matches(narrow_queries, candidates, k + 1, gather=True)
    if staged.measured["wide"]:
        matches = matches.union(
            best_matches(
                staged.rows.filter("is_wide").drop("is_wide"), candidates, k + 1
            )
        )
    neighbors = matches.filter("a != b")
    ranked = neighbors.withColumn(
        "position", F.row_number().over(Window.partitionBy("a").orderBy("position"))
    )
    nearest = ranked.filter(F.col("position") <= k)
    for side in ("a", "b"):
        nearest = skew_join(
            nearest,
            topic_numbers.select("topic_no", "item").toDF(side, f"item_{side}"),
            side,
        )
    return nearest.selectExpr("item_a AS a", "position", "item_b AS b", "score")


def cluster_themes(
    vectors: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Label each topic with the minimum topic key and the size of its connected component of near-duplicates."""
    return (
        ThresholdSimilarityJoin(BHATTACHARYYA.view(vectors), threshold)
        .groups()
        .select("node.*", "component.*", "n_nodes")
        .toDF("topic_id", "period", "group_topic_id", "group_period", "n_topics")
    )


def align_runs(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Match each delivered topic to the most similar stored topic in its period, or to null if none shares a term."""
    queries, candidates = (
        with_blocking_key(BHATTACHARYYA.view(run), F.col("item.period"))
        for run in (delivered, stored)
    )
    topics = delivered.select(F.col("item").alias("a")).distinct()
    matched = topics.join(best_matches(queries, candidates), "a", "left")
    return matched.select(
        "a.period", "a.topic_id", F.col("b.topic_id").alias("stored_topic_id"), "score"
    )
