"""Train a topic model for every year at once by spherical k-means (Dhillon and Modha, 2001).

Topics are stored as sparse tables throughout, so the vocabulary can grow with the corpus. LDA would hold a dense
topic-term matrix per year in a single process.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import find_run_offsets
from linkloom.functions.numbers import SCORE_ROUNDING_SCALE
from linkloom.functions.periods import is_year
from linkloom.models.texts import build_tfidf_vectors
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import first_per_group
from linkloom.scratch import Staged, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_WORDS = 1_000_000

# Weight of the seed paper in an initial centroid, relative to all other papers in the topic combined.
SEED_PAPER_WEIGHT = 10.0


class TopicClusters:
    """Cluster papers into up to `topics_per_year` topics per year, skipping those with no id, year or terms.

    Each year's papers are initially assigned to topics by hash, and each centroid starts close to one seed paper.
    Every iteration assigns papers to the nearest topic of their year and recomputes each centroid as the sum of
    its papers. Centroids are never truncated, so a paper always shares a term with some topic. The cost is the
    total number of terms in all papers times the number of topics. `members` maps each paper to its topic as
    (item, group).

    Each year's papers are partitioned into blocks of about `BLOCK_WORDS` terms. A block receives centroid weights
    only for its own terms and returns partial sums for the new centroids, so the products of paper terms and
    topics are never shuffled.
    """

    def __init__(
        self, papers: DataFrame, topics_per_year: int = 24, iterations: int = 3
    ):
        valid_papers = papers.filter(
            F.col("paper_id").isNotNull() & is_year(F.col("period"))
        )
        vectors = build_tfidf_vectors(valid_papers, F.struct("paper_id", "period"))
        initial_topic = F.pmod(F.xxhash64("item"), F.lit(topics_per_year)).alias(
            "topic_id"
        )
        self._parts = vectors.select("item.*", initial_topic, "term", "weight")

        posting_lists = _build_posting_lists(self._parts)
        state = Staged(self._parts.select("paper_id", "period", "topic_id").distinct())
        for iteration in range(iterations):
            partial_weights = (
                self._parts
                if iteration
                else _boost_seed_papers(self._parts, state.rows)
            )
            state = state.replaced_by(_reassign_topics(posting_lists, partial_weights))
            self._parts = state.rows.filter("term IS NOT NULL")
        assignments = state.rows.filter("paper_id IS NOT NULL")
        self.members = assignments.selectExpr(
            "struct(paper_id, period) AS item", "struct(topic_id, period) AS `group`"
        )

    def weights(self) -> DataFrame:
        """Return (period, topic_id, term, weight) for every term of every topic."""
        return _sum_term_weights(self._parts)


def _sum_term_weights(partial_weights: DataFrame) -> DataFrame:
    return partial_weights.groupBy("period", "topic_id", "term").agg(
        F.sum("weight").alias("weight")
    )


def _boost_seed_papers(paper_terms: DataFrame, assignments: DataFrame) -> DataFrame:
    topic_keys = ["period", "topic_id"]
    paper_keys = ["paper_id", "period"]
    seeds = first_per_group(assignments, topic_keys, [F.hash(*paper_keys), "paper_id"])
    seeds = stage(
        seeds.join(assignments.groupBy(*topic_keys).count(), topic_keys).select(
            *paper_keys, "count"
        )
    )
    boosted_weight = F.col("weight") * F.nvl(
        F.col("count") * SEED_PAPER_WEIGHT, F.lit(1.0)
    )
    return skew_join(paper_terms, seeds, paper_keys, "left").withColumn(
        "weight", boosted_weight
    )


def _build_posting_lists(paper_terms: DataFrame) -> DataFrame:
    """Stage (period, block, term, holders), where `holders` lists the block's papers and weights for the term."""
    block_counts = stage(
        paper_terms.groupBy("period").agg(
            F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")
        )
    )
    bucketed = skew_join(paper_terms, block_counts, "period").withColumn(
        "block", F.pmod(F.hash("paper_id"), "blocks")
    )
    postings = F.collect_list(F.struct("paper_id", "weight")).alias("holders")
    return stage(bucketed.groupBy("period", "block", "term").agg(postings))


def _reassign_topics(lists: DataFrame, partial_weights: DataFrame) -> DataFrame:
    """Run one k-means iteration over the posting lists.

    Rows with a `paper_id` hold that paper's nearest topic. Rows with a `term` hold a partial sum of that term's
    weight in a new centroid.
    """
    # A term has at most one row per block and topic, so even the most frequent term is not a hot key.
    centroids = _sum_term_weights(partial_weights.repartition("period", "term"))
    norms = centroids.groupBy("period", "topic_id").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    normalized = centroids.join(F.broadcast(norms), ["period", "topic_id"]).withColumn(
        "unit", F.expr("weight / length")
    )
    block_centroids = normalized.drop("weight", "length").join(
        lists.select("period", "term", "block"), ["period", "term"]
    )
    cogrouped = lists.groupBy("period", "block").cogroup(
        block_centroids.toDF(*block_centroids.columns).groupBy("period", "block")
    )
    period_type = lists.schema["period"].dataType
    id_type = lists.schema["holders"].dataType.elementType["paper_id"].dataType
    schema = (
        f"topic_id long, paper_id {id_type.simpleString()}, term string, weight double"
    )
    return cogrouped.applyInArrow(
        _reassign_block, f"{schema}, period {period_type.simpleString()}"
    )


def _reassign_block(lists: pa.Table, offers: pa.Table) -> pa.Table:
    terms = lists["term"].combine_chunks()
    postings = lists["holders"].combine_chunks()
    term_idx = postings.value_parent_indices().to_numpy()
    entries = postings.flatten()
    papers = entries.field("paper_id").dictionary_encode()
    weights = entries.field("weight").to_numpy()
    paper_idx = papers.indices.to_numpy().astype(np.int64)

    offers = offers.sort_by("topic_id")
    topic_ids = offers["topic_id"].to_numpy()
    centroid_weights = offers["unit"].to_numpy()
    centroid_term_idx = pc.index_in(offers["term"], terms).to_numpy()
    offsets = find_run_offsets(topic_ids)
    best_scores = np.full(len(papers.dictionary), -1.0)
    best_topics = np.zeros(len(papers.dictionary), np.int64)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        centroid = np.zeros(len(terms))
        centroid[centroid_term_idx[start:end]] = centroid_weights[start:end]
        scores = np.bincount(paper_idx, weights * centroid[term_idx])
        rounded_scores = np.where(
            scores > 0, np.rint(scores * SCORE_ROUNDING_SCALE), -1
        )
        best_topics[rounded_scores > best_scores] = topic_ids[start]
        best_scores = np.maximum(best_scores, rounded_scores)

    group_keys, group_idx = np.unique(
        best_topics[paper_idx] * len(terms) + term_idx, return_inverse=True
    )
    topic_ids, group_term_idx = np.divmod(group_keys, len(terms))
    partial_sums = {
        "topic_id": topic_ids,
        "term": terms.take(group_term_idx),
        "weight": np.bincount(group_idx, weights),
    }
    assignments = pa.table({"topic_id": best_topics, "paper_id": papers.dictionary})
    result = pa.concat_tables(
        [assignments, pa.table(partial_sums)], promote_options="default"
    )
    return result.append_column("period", pa.repeat(lists["period"][0], len(result)))
