"""Cleaning, validation and summaries of a topic model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import is_finite
from linkloom.functions.periods import parse_year
from linkloom.operators.joins import many_to_many_join, skew_join
from linkloom.operators.ranking import (
    order_by_score_desc,
    add_row_numbers,
    top_per_group,
)
from linkloom.operators.vectors.metrics import normalize
from linkloom.scratch import stage

WEIGHT_KEY = ("period", "topic_id", "term_id")
WINDOW_ROWS = 1 << 14


def _is_valid_weight() -> Column:
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in WEIGHT_KEY)
    ) & is_finite(F.col("weight"))


def sum_weights(weights: DataFrame) -> DataFrame:
    """Sum weights per topic and term, over rows with non-null keys and a finite weight. Also supports streaming input."""
    return (
        weights.filter(_is_valid_weight())
        .groupBy(*WEIGHT_KEY)
        .agg(F.sum("weight").alias("weight"))
    )


def clean_weights(weights: DataFrame) -> DataFrame:
    """Sum weights per topic and term, and keep the positive totals."""
    return sum_weights(weights).filter(F.col("weight") > 0)


def topic_key() -> Column:
    """Return a topic's composite key as a struct that sorts by id and then period."""
    return F.struct("topic_id", "period")


def weights_to_vectors(weights: DataFrame) -> DataFrame:
    """Convert raw weights to normalised vectors (item, term, weight, share, unit), with `topic_key` as the item."""
    return normalize(
        clean_weights(weights)
        .select(topic_key(), "term_id", "weight")
        .toDF("item", "term", "weight")
    )


def stored_weights_to_vectors(weights: DataFrame) -> DataFrame:
    """Like `weights_to_vectors`, but count rows per topic first. Use for weights that are cheap to read twice.

    If no topic has more than `WINDOW_ROWS` rows, a single shuffle by topic serves both cleaning and normalisation.
    """
    topic_cols = ["period", "topic_id"]
    if (
        weights.dropna(subset=topic_cols)
        .groupBy(topic_cols)
        .count()
        .filter(F.col("count") > WINDOW_ROWS)
        .isEmpty()
    ):
        vectors = clean_weights(weights.repartition(*topic_cols)).withColumn(
            "item", topic_key()
        )
        return normalize(
            vectors.withColumnRenamed("term_id", "term"), Window.partitionBy(topic_cols)
        )
    return weights_to_vectors(weights)


def stage_topic_vectors(weights: DataFrame, stored: bool = False) -> DataFrame:
    """Convert weights to vectors and stage them for reuse. Set `stored` if the weights are cheap to read twice."""
    return stage(
        stored_weights_to_vectors(weights) if stored else weights_to_vectors(weights)
    )


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten the topic structs `a` and `b` into topic_a, period_a, topic_b and period_b, preserving column order."""
    columns: list[Column | str] = []
    for name in pairs.columns:
        if name in ("a", "b"):
            columns += [
                F.col(name)["topic_id"].alias(f"topic_{name}"),
                F.col(name)["period"].alias(f"period_{name}"),
            ]
        else:
            columns.append(name)
    return pairs.select(*columns)


def number_topics(vectors: DataFrame) -> DataFrame:
    """Return (item, n_terms, total_weight, topic_no), numbering topics from 0 by topic id and then period."""
    topic_sizes = vectors.groupBy("item").agg(
        F.count("*").alias("n_terms"), F.sum("weight").alias("total_weight")
    )
    return add_row_numbers(topic_sizes, ["item.topic_id", "item.period"], "topic_no")


def label_terms(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join weights to the vocabulary on term id, returning (period, topic_id, weight, term) for every match."""
    terms = vocabulary.select(F.col("id").alias("term_id"), "term")
    return many_to_many_join(weights, terms, "term_id").select(
        "period", "topic_id", "weight", "term"
    )


def catalog(vectors: DataFrame, vocabulary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each topic's number, size and the labels of its `top_n` terms by weight. Unknown terms fall back to their id."""
    labels = vocabulary.groupBy("id").agg(F.min("term")).toDF("term", "label")
    top_terms = top_per_group(
        vectors, ["item"], order_by_score_desc("weight", "term"), top_n
    )
    sorted_labels = F.sort_array(
        F.collect_list(F.struct("position", F.coalesce("label", "term").alias("label")))
    )
    top_labels = (
        skew_join(top_terms, labels, "term", "left")
        .groupBy("item")
        .agg(sorted_labels["label"].alias("top_terms"))
    )
    topics = number_topics(vectors).join(top_labels, "item")
    return topics.select("item.*", "topic_no", "n_terms", "total_weight", "top_terms")


def summarize_topic_ids(weights: DataFrame) -> DataFrame:
    """Return each topic id's periods, distinct term count, and the terms it contains in two or more periods."""
    topic_terms = stage(clean_weights(weights).drop("weight"))
    periods = topic_terms.groupBy("topic_id").agg(
        F.sort_array(F.collect_set("period")).alias("periods")
    )
    recurring = F.sort_array(
        F.collect_list(F.when(F.col("count") > 1, F.col("term_id")))
    )
    terms_by_topic = (
        topic_terms.groupBy("topic_id", "term_id").count().groupBy("topic_id")
    )
    return periods.join(
        terms_by_topic.agg(
            F.count("*").alias("n_terms"), recurring.alias("recurring_terms")
        ),
        "topic_id",
    )


def compute_term_prevalence(vectors: DataFrame) -> DataFrame:
    """Return, per term and year, the number of topics containing the term and its mean share over all that year's topics.

    `previous_prevalence` is the previous year's value, and is null only if that year has no topics.
    """
    with_year = vectors.withColumn("year", parse_year(F.col("item.period"))).filter(
        F.col("year").isNotNull()
    )
    topic_counts = with_year.groupBy("year").agg(
        F.count_distinct("item").alias("n_in_year")
    )
    term_stats = with_year.groupBy(
        F.col("term").alias("term_id"), "item.period", "year"
    )
    term_stats = term_stats.agg(
        F.count("*").alias("n_topics"), F.sum("share").alias("share")
    )
    trends = stage(
        skew_join(term_stats, topic_counts, "year").withColumn(
            "prevalence", F.col("share") / F.col("n_in_year")
        )
    )

    next_year = (F.col("year") + 1).alias("year")
    lagged = trends.select("term_id", next_year, F.col("prevalence").alias("before"))
    defaults = trends.select(next_year, F.lit(0.0).alias("if_absent")).distinct()
    joined = skew_join(
        trends.join(lagged, ["term_id", "year"], "left"), defaults, "year", "left"
    )
    previous_prevalence = F.coalesce("before", "if_absent").alias("previous_prevalence")
    return joined.select(
        "term_id", "period", "n_topics", "prevalence", previous_prevalence
    )


def audit(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return data quality counts per period of the raw weights: what cleaning would drop, merge or fail to label."""
    key_counts = stage(
        weights.filter(F.col("period").isNotNull())
        .groupBy(*WEIGHT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(_is_valid_weight()).alias("n_usable"),
            F.count_if(_is_valid_weight() & (F.col("weight") <= 0)).alias(
                "n_not_positive"
            ),
        )
    )
    has_valid_rows = F.col("n_usable") > 0
    period_stats = key_counts.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_usable")).alias("n_unusable"),
        F.count_distinct(F.when(has_valid_rows, F.col("topic_id"))).alias("n_topics"),
        F.sum("n_not_positive").alias("n_not_positive"),
        F.count_if(F.col("n_usable") > 1).alias("n_repeated"),
    )

    terms = key_counts.filter(has_valid_rows).select("period", "term_id").distinct()
    unknown_terms = terms.join(
        vocabulary.select(F.col("id").alias("term_id")).distinct(),
        "term_id",
        "left_anti",
    )
    unknown_terms = unknown_terms.groupBy("period").agg(
        F.count("*").alias("n_unknown_terms")
    )
    years = (
        key_counts.filter(has_valid_rows)
        .select(parse_year(F.col("period")).alias("next_year"))
        .distinct()
    )
    return (
        period_stats.join(unknown_terms, "period", "left")
        .fillna({"n_unknown_terms": 0})
        .join(years, parse_year(F.col("period")) + 1 == F.col("next_year"), "left")
        .withColumn("has_next_year", F.col("next_year").isNotNull())
        .drop("next_year")
    )
