"""Sparse TF-IDF vectors for papers, and nearest-centroid assignment to groups of papers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import words
from linkloom.operators.joins import skew_join
from linkloom.operators.vectors.metrics import COSINE, normalize
from linkloom.operators.vectors.search import best_matches
from linkloom.scratch import stage


def build_tfidf_vectors(
    papers: DataFrame, item: Column, training: DataFrame | None = None
) -> DataFrame:
    """Return staged, unit-length TF-IDF vectors over each item's distinct titles and abstracts.

    The vocabulary and IDF weights come from the items in `training`, or from all items if it is None.
    """
    texts = papers.select(
        item.alias("item"), F.explode(F.array("title", "abstract")).alias("text")
    ).distinct()
    term_counts = stage(
        texts.select("item", F.explode(words("text")).alias("term"))
        .groupBy("item", "term")
        .count()
    )
    training_counts = (
        term_counts
        if training is None
        else skew_join(term_counts, training, "item", "left_semi")
    )
    n_training_items = training_counts.select("item").distinct().count()
    idf = training_counts.groupBy("term").agg(
        F.ln((n_training_items + 1) / F.count("*")).alias("rarity")
    )
    tfidf = skew_join(term_counts, idf, "term").withColumn(
        "weight", (1 + F.ln("count")) * F.col("rarity")
    )
    return stage(COSINE.view(normalize(tfidf)))


def sum_vectors_by_group(vectors: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sum the vectors of each group in `memberships` (item, group), returning the group in the `item` column."""
    return (
        skew_join(vectors, memberships, "item")
        .groupBy("group", "term")
        .sum("weight")
        .toDF("item", "term", "weight")
    )


def assign_nearest_groups(vectors: DataFrame, group_vectors: DataFrame) -> DataFrame:
    """Return (item, group) by highest cosine similarity, for each item that shares a term with any group."""
    return (
        best_matches(vectors, stage(COSINE.view(normalize(group_vectors))))
        .select("a", "b")
        .toDF("item", "group")
    )
