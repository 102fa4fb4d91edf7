"""Topic model reporting jobs.

The two jobs that read a JSON Lines export (papers, weights and vocabulary) also write `schemas`
(the fields found in each feed and their types), `labelled_weights` (the weights labelled with their
vocabulary terms) and `distribution` (the distribution of all Bhattacharyya scores).
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numbers import round_for_ranking
from linkloom.jobs.output import OutputWriter, Results
from linkloom.operators.summaries import union_by_name
from linkloom.operators.topics import evolution, model
from linkloom.operators.topics.coherence import compute_topic_coherence
from linkloom.operators.topics.similarity import (
    NEAR_DUPLICATE_THRESHOLD,
    same_id_or_period,
)
from linkloom.operators.vectors.metrics import BHATTACHARYYA, SHARED_COSINE
from linkloom.operators.vectors.pairs import join_shared_terms
from linkloom.operators.vectors.threshold import ThresholdSimilarityJoin
from linkloom.operators.vectors.totals import (
    FactoredTotals,
    ListedTotals,
    compute_pair_totals,
)
from linkloom.scratch import stage
from linkloom.session import run_concurrently
from linkloom.sources.feeds import PAPERS, VOCABULARY, WEIGHTS
from linkloom.sources.formats import discover_json_schema, read_lines


def find_similar_topics(
    spark: SparkSession,
    papers: str,
    weights: str,
    vocabulary: str,
    output: str,
    *,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    strict: bool = False,
) -> Results:
    """Score all topic pairs that share a term and keep the near-duplicates.

    Writes `similar_pairs` and `mean_cosine`. If no term is a hot key, there are few enough pairs to score them once
    for both outputs. Otherwise the similarity matrix is never materialized: a threshold similarity join finds the
    pairs, and the summary statistics come from factored totals.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and is at most 1.")
    writer = OutputWriter(spark, output, strict)
    vectors, write_export_reports = _read_export(writer, papers, weights, vocabulary)

    def write_pairs(totals: ListedTotals | FactoredTotals) -> None:
        if isinstance(totals, ListedTotals):
            pairs = totals.matrix.filter(round_for_ranking(F.col("score")) >= threshold)
        else:
            pairs = _find_similar_pairs(vectors, threshold)
        pairs = pairs.toDF("a", "b", "bhattacharyya", "cosine").withColumn(
            "same_id_or_period", same_id_or_period()
        )
        writer.write("similar_pairs", model.flatten_pairs(pairs))

    def write_summaries(totals: ListedTotals | FactoredTotals) -> None:
        summary = stage(totals.summary())
        writer.write_all(
            {
                "mean_cosine": summary.select("mean_cosine"),
                "distribution": summary.drop("mean_cosine"),
            }
        )

    def score_pairs() -> None:
        totals = compute_pair_totals(vectors, keep_matrix=True)
        run_concurrently(
            spark, partial(write_pairs, totals), partial(write_summaries, totals)
        )

    run_concurrently(spark, score_pairs, write_export_reports)
    return writer.results


def trace_topic_lineages(
    spark: SparkSession,
    papers: str,
    weights: str,
    vocabulary: str,
    output: str,
    *,
    strict: bool = False,
) -> Results:
    """Link each topic to the most similar topic of the next year and group the links into lineages.

    Writes `topics` (numbered), `links` (by Bhattacharyya coefficient, with their lineages) and
    `cosine_links` (the successors by cosine similarity over shared terms).
    """
    writer = OutputWriter(spark, output, strict)
    vectors, write_export_reports = _read_export(writer, papers, weights, vocabulary)

    def write_lineages() -> None:
        topic_numbers = model.number_topics(vectors)
        links = evolution.number_lineages(
            evolution.find_successors(vectors), topic_numbers
        )
        writer.write_all(
            {
                "topics": topic_numbers.select("item.*", "topic_no"),
                "links": model.flatten_pairs(links),
            }
        )

    def write_cosine_links() -> None:
        writer.write(
            "cosine_links",
            model.flatten_pairs(evolution.find_successors(vectors, "cosine")),
        )

    def write_distribution() -> None:
        writer.write(
            "distribution", compute_pair_totals(vectors).summary().drop("mean_cosine")
        )

    run_concurrently(
        spark,
        write_lineages,
        write_cosine_links,
        write_distribution,
        write_export_reports,
    )
    return writer.results


def write_catalog(weights: DataFrame, vocabulary: DataFrame, output: str) -> DataFrame:
    """Write and return the `catalog` of a stored model's topics, sorted by topic id and period."""
    catalog = stage(model.catalog(model.stage_topic_vectors(weights), vocabulary))
    return OutputWriter(weights.sparkSession, output).write(
        "catalog", catalog.orderBy("topic_id", "period")
    )


def report_coherence(
    weights: DataFrame,
    vocabulary: DataFrame,
    papers: DataFrame,
    output: str,
    *,
    n_leading: int = 10,
) -> DataFrame:
    """Write and return each topic's `coherence`, which measures how often its top words co-occur in the papers."""
    scores = compute_topic_coherence(
        model.weights_to_vectors(weights), vocabulary, papers, n_leading
    )
    return OutputWriter(weights.sparkSession, output).write("coherence", scores)


def _find_similar_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return (a, b, score, cosine) for the pairs whose Bhattacharyya score is at least `threshold`."""
    matches = ThresholdSimilarityJoin(BHATTACHARYYA.view(vectors), threshold)
    cosine = SHARED_COSINE.score(F.col("weight_a"), F.col("weight_b")).alias("cosine")
    scored = (
        join_shared_terms(matches.links, SHARED_COSINE.view(vectors))
        .groupBy(*matches.links.columns)
        .agg(cosine)
    )
    return matches.pairs(stage(scored))


def _read_export(
    writer: OutputWriter, papers: str, weights: str, vocabulary: str
) -> tuple[DataFrame, Callable[[], None]]:
    """Load and validate the three feeds.

    Returns the topic vectors and a callback that writes `schemas` and `labelled_weights`.
    """
    paths = {PAPERS: papers, WEIGHTS: weights, VOCABULARY: vocabulary}
    _, weights_df, vocabulary_df = run_concurrently(
        writer.spark,
        *(partial(writer.load, feed, path) for feed, path in paths.items()),
    )

    def write_export_reports() -> None:
        lines = union_by_name(
            read_lines(writer.spark, path).withColumn("feed", F.lit(feed.feed))
            for feed, path in paths.items()
        )
        writer.write("schemas", discover_json_schema(lines))
        writer.write("labelled_weights", model.label_terms(weights_df, vocabulary_df))

    return model.stage_topic_vectors(weights_df), write_export_reports
