"""Operators on a topic model's source papers (paper_id, period, title, abstract, categories)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import words
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import with_group_aggregates
from linkloom.operators.topics.similarity import with_blocking_key
from linkloom.operators.vectors.search import best_matches
from linkloom.scratch import stage

_PAPER_KEY = ["paper_id", "period"]


def count_papers_by_category(papers: DataFrame) -> DataFrame:
    """Count papers and cross-listed papers per period and category, with the category's share of the period."""
    listings = (
        papers.dropna(subset=_PAPER_KEY)
        .select(*_PAPER_KEY, F.explode_outer("categories").alias("category"))
        .distinct()
    )
    listings = with_group_aggregates(
        listings, _PAPER_KEY, n_categories=F.count("category")
    )
    counts = (
        listings.filter(F.col("category").isNotNull())
        .groupBy("period", "category")
        .agg(
            F.count("*").alias("n_papers"),
            F.count_if(F.col("n_categories") > 1).alias("n_cross_listed"),
        )
    )
    period_totals = papers.groupBy("period").agg(
        F.count_distinct("paper_id").alias("n_in_period")
    )
    shares = skew_join(counts, period_totals, "period").withColumn(
        "share", F.col("n_papers") / F.col("n_in_period")
    )
    return shares.drop("n_in_period")


def assign_topics(
    papers: DataFrame, vectors: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Assign each paper to the topic in its period with the highest total share over the paper's title words."""
    title_words = (
        papers.dropna(subset=_PAPER_KEY)
        .select(F.struct(*_PAPER_KEY), F.explode(words("title")))
        .toDF("item", "word")
    )
    term_lookup = (
        vocabulary.select(F.lower("term").alias("word"), F.col("id").alias("term"))
        .dropna()
        .distinct()
    )
    terms = stage(
        skew_join(title_words, term_lookup, "word")
        .select("item", "term", F.lit(1.0).alias("weight"))
        .distinct()
    )

    period = F.col("item.period")
    shares = vectors.select("item", "term", F.col("share").alias("weight"))
    return best_matches(
        with_blocking_key(terms, period), with_blocking_key(shares, period)
    ).select("a.*", "b.topic_id", "score")
