"""Topic similarity and evolution queries. Similarity is the Bhattacharyya coefficient unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.numbers import zero_if_negligible
from linkloom.jobs.loads import replace_periods
from linkloom.jobs.topic_reports import (
    find_similar_topics,
    report_coherence,
    trace_topic_lineages,
    write_catalog,
)
from linkloom.operators.topics import evolution, model, papers, similarity
from linkloom.operators.topics.model import flatten_pairs
from linkloom.operators.topics.overlap import compute_period_overlap
from linkloom.operators.vectors.metrics import (
    BHATTACHARYYA,
    COSINE,
    KULLBACK_LEIBLER,
    SHARED_COSINE,
    SHARED_TERMS,
)
from linkloom.operators.vectors.pairs import compute_score_matrix
from linkloom.operators.vectors.threshold import ThresholdSimilarityJoin
from linkloom.operators.vectors.totals import compute_pair_totals
from linkloom.scratch import create_scratch_folder
from linkloom.sources.archive import restore_text
from linkloom.sources.feeds import PAPERS, VOCABULARY, WEIGHTS
from linkloom.sources.tables import read_table


def topic_similarity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the similarity job on the archived export and return the near-duplicate topic pairs."""
    return find_similar_topics(
        spark,
        *_restore_export(spark, tables),
        create_scratch_folder(spark, "report").path
    )["similar_pairs"]


def topic_evolution_lineages(spark: SparkSession, tables: str) -> DataFrame:
    """Run the evolution job on the archived export and return each topic's successor and lineage."""
    return trace_topic_lineages(
        spark,
        *_restore_export(spark, tables),
        create_scratch_folder(spark, "report").path
    )["links"]


def topic_period_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Load the incoming export into a copy of the stored model, overwriting the periods that the export contains."""
    stored_weights, lines = (
        read_table(spark, tables, name) for name in ("topic_weights", "model_lines")
    )
    return replace_periods(
        stored_weights, lines, create_scratch_folder(spark, "store").path
    )


def topic_model_audit(spark: SparkSession, tables: str) -> DataFrame:
    """For each period, report invalid weights, duplicate terms, unknown terms and whether the next year exists."""
    return model.audit(*_read_weights_and_vocabulary(spark, tables))


def topic_term_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw weights with term ids replaced by vocabulary terms."""
    return model.label_terms(*_read_weights_and_vocabulary(spark, tables))


def topic_term_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize each topic's weights to a probability distribution."""
    shares = model.weights_to_vectors(read_table(spark, tables, "topic_weights"))
    return shares.select(
        "item.period",
        "item.topic_id",
        F.col("term").alias("term_id"),
        "weight",
        "share",
    )


def topic_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Write and read back the sorted topic catalog, with each topic's number, size and top ten terms."""
    return write_catalog(
        *_read_weights_and_vocabulary(spark, tables),
        create_scratch_folder(spark, "report").path
    )


def topic_coherence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Score each topic's coherence from the co-occurrence of its top ten words in the papers."""
    inputs = *_read_weights_and_vocabulary(spark, tables), read_table(
        spark, tables, "papers"
    )
    return report_coherence(*inputs, create_scratch_folder(spark, "report").path)


def topic_id_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each topic id across periods to show whether its terms are stable over time."""
    return model.summarize_topic_ids(read_table(spark, tables, "topic_weights"))


def term_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Return each term's prevalence in each year's topics, compared with the previous year."""
    return model.compute_term_prevalence(_read_staged_vectors(spark, tables))


def topic_cosine_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cosine similarity for all topic pairs that share a term, with both shared-term and full-vector norms."""
    metrics = {
        "n_shared": SHARED_TERMS,
        "cosine_shared": SHARED_COSINE,
        "cosine_full": COSINE,
    }
    return flatten_pairs(
        compute_score_matrix(_read_staged_vectors(spark, tables), **metrics)
    )


def topic_bhattacharyya_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Bhattacharyya coefficient for all topic pairs that share a term."""
    return flatten_pairs(
        compute_score_matrix(_read_staged_vectors(spark, tables), score=BHATTACHARYYA)
    )


def topic_kl_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the directed KL divergence for all topic pairs, using the raw weights of their shared terms."""
    matrix = compute_score_matrix(
        _read_staged_vectors(spark, tables), divergence=KULLBACK_LEIBLER
    )
    return flatten_pairs(
        matrix.withColumn("divergence", zero_if_negligible(F.col("divergence"), 1e-6))
    )


def similarity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the distribution of pairwise similarities, to help choose a threshold."""
    return (
        compute_pair_totals(_read_staged_vectors(spark, tables))
        .summary()
        .drop("mean_cosine")
    )


def period_similarity_means(spark: SparkSession, tables: str) -> DataFrame:
    """For each pair of periods, return the number of overlapping topic pairs and their mean cosine similarity."""
    return compute_period_overlap(_read_staged_vectors(spark, tables))


def similarity_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean shared-term cosine similarity of all topic pairs that share a term."""
    overall_df = compute_pair_totals(_read_staged_vectors(spark, tables)).cosines(
        lambda _: F.lit(True)
    )
    return overall_df.agg(F.max("mean_cosine").alias("mean_cosine"))


def topic_nearest_neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Return each topic's five nearest neighbors across all periods, excluding itself."""
    return flatten_pairs(
        similarity.find_nearest_topics(_read_staged_vectors(spark, tables), k=5)
    )


def similar_topic_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ordered pairs of stored topics with a similarity of at least 0.9, including self-pairs."""
    return flatten_pairs(_find_near_duplicate_pairs(spark, tables))


def similar_same_id_or_period(spark: SparkSession, tables: str) -> DataFrame:
    """Return the near-duplicate pairs that share a topic id across periods or belong to the same period."""
    return flatten_pairs(
        _find_near_duplicate_pairs(spark, tables).filter(similarity.same_id_or_period())
    )


def similar_topic_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate topics from all periods into themes."""
    return similarity.cluster_themes(_read_unstaged_vectors(spark, tables))


def similar_topics_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find topic pairs with a cosine of at least 0.9 without building the full matrix. There are no false negatives."""
    similarity_join = ThresholdSimilarityJoin(
        COSINE.view(_read_unstaged_vectors(spark, tables)),
        similarity.NEAR_DUPLICATE_THRESHOLD,
    )
    return flatten_pairs(similarity_join.pairs().filter("a < b")).withColumnRenamed(
        "score", "cosine"
    )


def model_run_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Match each incoming topic to the most similar stored topic in the same period."""
    incoming_vectors = model.stage_topic_vectors(
        WEIGHTS.records(read_table(spark, tables, "model_lines"))
    )
    return similarity.align_runs(incoming_vectors, _read_staged_vectors(spark, tables))


def topic_successors(spark: SparkSession, tables: str) -> DataFrame:
    """Return each topic's most similar next-year topic under two metrics, and whether the metrics agree."""
    return flatten_pairs(
        evolution.compare_successors(_read_staged_vectors(spark, tables))
    )


def successor_term_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the terms retained, dropped and added between each topic and its successor."""
    vectors = _read_staged_vectors(spark, tables)
    return flatten_pairs(
        evolution.compute_term_changes(evolution.find_successors(vectors), vectors)
    )


def topic_lineages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored model's successor links with their topic numbers and lineage."""
    vectors = _read_staged_vectors(spark, tables)
    return flatten_pairs(
        evolution.number_lineages(
            evolution.find_successors(vectors), model.number_topics(vectors)
        )
    )


def lineage_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Return each lineage's time span, size, number of origins and link strength."""
    return evolution.summarize_lineages(
        evolution.find_successors(_read_staged_vectors(spark, tables))
    )


def topic_evolution_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect topic evolution events: birth, continuation, merge, split and end."""
    return evolution.events(_read_unstaged_vectors(spark, tables))


def paper_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count total and cross-listed papers per category and period."""
    return papers.count_papers_by_category(read_table(spark, tables, "papers"))


def paper_topic_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each paper the topic from its period that best covers its title."""
    papers_df, vocabulary = (
        read_table(spark, tables, name) for name in ("papers", "vocabulary")
    )
    return papers.assign_topics(
        papers_df, _read_staged_vectors(spark, tables), vocabulary
    )


def _read_staged_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return model.stage_topic_vectors(
        read_table(spark, tables, "topic_weights"), stored=True
    )


def _read_unstaged_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return model.stored_weights_to_vectors(read_table(spark, tables, "topic_weights"))


def _find_near_duplicate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return ThresholdSimilarityJoin(
        BHATTACHARYYA.view(_read_unstaged_vectors(spark, tables)),
        similarity.NEAR_DUPLICATE_THRESHOLD,
    ).pairs()


def _read_weights_and_vocabulary(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in ("topic_weights", "vocabulary")]


def _restore_export(spark: SparkSession, tables: str) -> list[str]:
    lines = read_table(spark, tables, "model_lines")
    return [restore_text(lines, feed) for feed in (PAPERS, WEIGHTS, VOCABULARY)]
