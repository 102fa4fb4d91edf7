"""Tests that the models outperform simple baselines on held-out rows without label leakage."""

import random
import tracemalloc
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from linkloom.jobs.topic_reports import trace_topic_lineages
from linkloom.models.ages import predict_ages
from linkloom.models.categories import predict_categories
from linkloom.models.relations import predict_relations
from linkloom.models.topics import TopicClusters
from linkloom.operators.social.people import RELATIONS, build_friendship_edges
from linkloom.plans.models import queries
from linkloom.scratch import stage
from linkloom.sources.tables import read_table
from tests.support import assert_rows_equal, get_data_dir, create_df, collect_rows
from tests.work import measured


@pytest.fixture(scope="module")
def tables() -> str:
    return get_data_dir("sf0.01")


def accuracy_gain_over_baseline(rows: list[tuple]) -> float:
    """Return the held-out accuracy gain over the training majority class, given (label, held_out, predicted) rows."""
    majority_label = Counter(
        label for label, held_out, _ in rows if not held_out
    ).most_common(1)[0][0]
    return fmean(
        (label == predicted) - (label == majority_label)
        for label, held_out, predicted in rows
        if held_out
    )


def test_age_model_beats_baseline_without_label_leakage(spark, tables):
    result_df = queries.person_age_model(spark, tables)
    rows = result_df.collect()
    assert all(0 <= row.predicted_age <= 120 for row in rows)
    labelled_rows = [row for row in rows if row.age in range(121)]
    baseline_age = median(row.age for row in labelled_rows if not row.held_out)
    test_rows = [row for row in labelled_rows if row.held_out]
    mae = fmean(abs(row.age - row.predicted_age) for row in test_rows)
    assert mae < 0.5 * fmean(abs(row.age - baseline_age) for row in test_rows)

    held_out = F.col("person_id") % 5 == 0
    relabelled_df = read_table(spark, tables, "persons").withColumn(
        "age", F.when(held_out, 1).otherwise(F.col("age"))
    )
    assert_rows_equal(
        predict_ages(
            relabelled_df, read_table(spark, tables, "contacts"), held_out
        ).drop("age"),
        result_df.drop("age"),
    )


def test_age_model_with_single_valid_label(spark):
    persons_df = create_df(spark, [(1, "a", "a", 30), (2, "b", "b", 999)], "persons")
    predictions_df = predict_ages(
        persons_df, create_df(spark, [], "contacts"), held_out=F.lit(False)
    )
    assert_rows_equal(predictions_df, [(1, 30, False, 30.0), (2, 999, False, 30.0)])


def test_relation_model_beats_baseline_without_label_leakage(spark, tables):
    result_df = queries.contact_relation_model(spark, tables)
    rows = collect_rows(result_df.select("rel", "held_out", "predicted_rel"))
    assert {predicted for _, _, predicted in rows} == set(RELATIONS)
    assert (
        accuracy_gain_over_baseline([row for row in rows if row[0] in RELATIONS]) > 0.15
    )

    held_out = F.col("src") % 5 == 0
    rel = F.when(held_out, "follows").otherwise(F.col("rel"))
    relabelled_df = read_table(spark, tables, "contacts").withColumn("rel", rel)
    rerun_df = predict_relations(
        read_table(spark, tables, "persons"), relabelled_df, held_out
    )
    assert_rows_equal(rerun_df.drop("rel").distinct(), result_df.drop("rel").distinct())


def test_link_prediction_recovers_held_out_friendships(spark, tables):
    friendships = set(
        collect_rows(build_friendship_edges(read_table(spark, tables, "contacts")))
    )
    held_out_pairs = {pair for pair in friendships if sum(pair) % 10 == 0}
    recommendations = defaultdict(list)
    for person, *entry in sorted(
        collect_rows(queries.friend_link_prediction(spark, tables))
    ):
        recommendations[person].append(entry)

    for entries in recommendations.values():
        positions, candidates, scores = zip(*entries, strict=True)
        assert (
            positions == tuple(range(1, len(set(candidates)) + 1))
            and len(positions) <= 10
        )
        assert list(scores) == sorted(scores, reverse=True)
    predicted_pairs = {
        (person, candidate)
        for person, entries in recommendations.items()
        for _, candidate, _ in entries
    }
    assert not predicted_pairs & (friendships - held_out_pairs) and all(
        person != candidate for person, candidate in predicted_pairs
    )
    assert (
        fmean(
            pair in predicted_pairs or pair[::-1] in predicted_pairs
            for pair in held_out_pairs
        )
        > 0.4
    )


def test_category_model_beats_baseline_without_label_leakage(spark, tables):
    result_df = queries.paper_category_model(spark, tables)
    assert (
        accuracy_gain_over_baseline(
            collect_rows(result_df.filter("category IS NOT NULL").drop("paper_id"))
        )
        > 0.3
    )
    assert result_df.filter("predicted_category IS NULL").isEmpty()

    held_out = F.col("paper_id") % 5 == 0
    categories = F.when(held_out, F.array(F.lit("leaked"))).otherwise(
        F.col("categories")
    )
    relabelled_df = read_table(spark, tables, "papers").withColumn(
        "categories", categories
    )
    assert_rows_equal(
        predict_categories(relabelled_df, held_out).drop("category"),
        result_df.drop("category"),
    )


@pytest.mark.parametrize("iterations", [1, 3])
def test_topic_clusters_cover_all_papers_and_beat_random_purity(
    spark, tables, iterations
):
    papers_df = read_table(spark, tables, "papers").filter(
        r"paper_id IS NOT NULL AND period RLIKE '^\\d{4}$'"
    )
    papers_with_text = papers_df.filter(
        r"concat_ws(' ', title, abstract) RLIKE '\\w'"
    ).collect()
    category_by_paper = {
        (row.paper_id, row.period): (row.categories or [None])[0]
        for row in papers_with_text
    }
    members = TopicClusters(
        papers_df, topics_per_year=8, iterations=iterations
    ).members.collect()
    assert sorted(row.item for row in members) == sorted(category_by_paper)

    def compute_purity(topic_ids: list) -> float:
        counts_by_cluster = defaultdict(Counter)
        for row, topic_id in zip(members, topic_ids, strict=True):
            counts_by_cluster[row.item.period, topic_id][
                category_by_paper[row.item]
            ] += 1
        return sum(max(counts.values()) for counts in counts_by_cluster.values()) / len(
            members
        )

    topic_ids = [row.group.topic_id for row in members]
    assert (
        compute_purity(topic_ids)
        > compute_purity(random.Random(0).sample(topic_ids, len(topic_ids))) + 0.03
    )


def test_clustering_avoids_shuffling_every_paper_per_topic_and_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = random.Random(2)
    texts = (
        " ".join(f"word{i}" for i in rng.sample(range(12), 4)) for _ in range(1000)
    )
    papers_df = create_df(
        spark,
        [(paper_id, "2018", "the", text, None) for paper_id, text in enumerate(texts)],
        "papers",
    )
    with measured(spark) as metrics:
        expected = collect_rows(
            TopicClusters(papers_df, topics_per_year=60, iterations=2).weights()
        )
    assert metrics.shuffled < 1000 * 60
    monkeypatch.setattr("linkloom.models.topics.BLOCK_WORDS", 1000)
    assert_rows_equal(
        TopicClusters(papers_df, topics_per_year=60, iterations=2).weights(), expected
    )
