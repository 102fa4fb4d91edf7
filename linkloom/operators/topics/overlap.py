"""Topic overlap aggregated by pair of periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import tiled_join
from linkloom.operators.vectors.pairs import rename_for_side
from linkloom.operators.vectors.totals import compute_pair_totals
from linkloom.scratch import stage


def compute_period_overlap(vectors: DataFrame) -> DataFrame:
    """Return, per ordered pair of periods, the number of topic pairs, the number sharing a term, and their mean cosine."""
    cosine_stats = compute_pair_totals(vectors).cosines(lambda topic: topic["period"])
    cosine_stats = cosine_stats.toDF("period_a", "period_b", "n_scored", "mean_cosine")
    return (
        _build_period_pairs(vectors)
        .join(cosine_stats, ["period_a", "period_b"], "left")
        .fillna({"n_scored": 0})
    )


def _build_period_pairs(vectors: DataFrame) -> DataFrame:
    """Cross join the periods and count their topic pairs. Tiling spreads the output across tasks, however large it is."""
    topic_counts = stage(
        vectors.groupBy("item.period").agg(
            F.count_distinct("item").alias("n"), F.lit(0).alias("term")
        )
    )
    pairs = tiled_join(
        rename_for_side(topic_counts, "a"), rename_for_side(topic_counts, "b"), "term"
    )
    return pairs.selectExpr("period_a", "period_b", "n_a * n_b AS n_pairs")
