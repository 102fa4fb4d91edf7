"""Predict a paper's main category from its title and abstract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.models.texts import (
    sum_vectors_by_group,
    assign_nearest_groups,
    build_tfidf_vectors,
)
from linkloom.scratch import stage


def predict_categories(papers: DataFrame, held_out: Column) -> DataFrame:
    """Return (paper_id, category, held_out, predicted_category) using a nearest-centroid classifier.

    The model is a table of (category, word) weights, so it grows with the vocabulary instead of using
    feature hashing. A paper with no in-vocabulary words falls back to the most common category.
    """
    papers = papers.filter(F.col("paper_id").isNotNull())
    labelled = papers.groupBy("paper_id").agg(
        F.min(F.get("categories", 0)).alias("category")
    )
    labelled = stage(labelled.withColumn("held_out", held_out))
    training = labelled.filter("NOT held_out AND category IS NOT NULL").select(
        "paper_id", "category"
    )

    most_common = (
        training.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .first()
    )
    memberships = training.toDF("item", "group")
    vectors = build_tfidf_vectors(papers, F.col("paper_id"), training=memberships)
    nearest = assign_nearest_groups(vectors, sum_vectors_by_group(vectors, memberships))
    prediction = F.coalesce(
        "predicted_category", F.lit(most_common.category if most_common else None)
    )
    joined = labelled.join(
        nearest.toDF("paper_id", "predicted_category"), "paper_id", "left"
    )
    return joined.withColumn("predicted_category", prediction)
