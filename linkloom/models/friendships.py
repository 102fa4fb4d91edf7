"""Predict missing friendships with the local naive Bayes model (Liu, Zhang, Lü and Zhou, 2011)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import round_for_ranking
from linkloom.operators.graph.structure import triangles
from linkloom.operators.joins import skew_join
from linkloom.operators.social.people import recommend_by_mutual_friends
from linkloom.scratch import Staged, stage

MIN_EVIDENCE = 0.01


def recommend_friends(friends: DataFrame, k: int = 10) -> DataFrame:
    """Return (person_id, position, candidate_id, score), given friendship edges (src, dst) in both directions.

    For each person, the model compares the odds that two of their friends are connected with the prior odds for
    any two people. The log odds ratio is that person's weight as a mutual friend: high in a tightly clustered
    group and near zero for a hub. A pair's score is the sum of its mutual friends' weights.
    """
    friends = stage(friends)
    node_stats = Staged(triangles(friends), ends=F.sum("degree"))
    degree_sum = node_stats.measured["ends"] or 0
    prior_log_odds = math.log(
        (degree_sum + 1) / (node_stats.count * (node_stats.count - 1) - degree_sum + 1)
    )

    n_triangles = F.col("triangles")
    degree = F.col("degree").cast("double")
    log_odds_ratio = (
        F.ln((n_triangles + 0.5) / (degree * (degree - 1) / 2 - n_triangles + 2))
        - prior_log_odds
    )
    weights = node_stats.rows.select(
        "node", F.greatest(log_odds_ratio, F.lit(MIN_EVIDENCE))
    ).toDF("dst", "weight")
    recommendations = recommend_by_mutual_friends(skew_join(friends, weights, "dst"), k)
    return recommendations.withColumn("score", round_for_ranking(F.col("score")))
