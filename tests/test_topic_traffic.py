"""Topic similarity search shuffles individual weights only once, and shuffle volume per weight does not grow with the model."""

import random

import pytest

from linkloom.operators.topics import model, similarity
from linkloom.operators.vectors import search
from linkloom.plans.topics import queries
from tests import naive
from tests.support import assert_rows_equal, create_df, collect_rows
from tests.work import WorkMetrics, measured

THEMES = range(200)
YEARS = ("2017", "2018")
TERMS = 50
NUM_WEIGHTS = len(THEMES) * len(YEARS) * TERMS


@pytest.fixture(scope="module")
def topics() -> dict[tuple[int, str], naive.Vector]:
    """Generate topic vectors from a shared vocabulary. Each topic keeps its terms across years, with slightly different weights."""
    rng = random.Random(3)
    terms = {topic_id: rng.sample(range(1000), TERMS) for topic_id in THEMES}
    return {
        (topic_id, year): {str(t): rng.uniform(1, 1.5) for t in terms[topic_id]}
        for topic_id in THEMES
        for year in YEARS
    }


@pytest.fixture(scope="module")
def close_pairs(topics) -> list[tuple]:
    sqrt_vectors = {
        topic: naive.unit({term: weight**0.5 for term, weight in vector.items()})
        for topic, vector in topics.items()
    }
    return [
        (*a, *b, score)
        for a, b, score in naive.matrix(sqrt_vectors, sqrt_vectors)
        if round(score, 9) >= 0.9
    ]


@pytest.fixture
def work_for(spark, configure, topics, tmp_path):
    weights = [
        (year, term, topic_id, weight)
        for (topic_id, year), vector in topics.items()
        for term, weight in vector.items()
    ]
    create_df(spark, weights, "topic_weights").write.parquet(
        str(tmp_path / "topic_weights.parquet")
    )

    def run_query(
        query, expected: list[tuple], broadcast_threshold: str = "-1"
    ) -> WorkMetrics:
        configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
        with measured(spark) as metrics:
            actual = collect_rows(query(spark, str(tmp_path)))
        assert_rows_equal(actual, expected)
        return metrics

    return run_query


def test_same_id_pairs_shuffle_weights_once(work_for, close_pairs):
    assert (
        work_for(queries.similar_same_id_or_period, close_pairs).shuffled
        < 2 * NUM_WEIGHTS
    )


def test_shuffle_size_is_stable_when_model_exceeds_broadcast_threshold(
    work_for, close_pairs
):
    with_broadcast, without_broadcast = (
        work_for(queries.similar_topic_pairs, close_pairs, limit)
        for limit in ("10m", "-1")
    )
    assert without_broadcast.shuffled_bytes < 1.25 * with_broadcast.shuffled_bytes


def test_evolution_events_shuffle_weights_once_without_staging_individual_weights(
    work_for, topics
):
    events = {"2017": (0, 1, "born", "continues"), "2018": (1, 0, "continued", "ends")}
    metrics = work_for(
        queries.topic_evolution_events,
        [(topic_id, year, *events[year]) for topic_id, year in topics],
    )
    assert metrics.shuffled < 2 * NUM_WEIGHTS
    assert metrics.read < 3 * NUM_WEIGHTS


def test_nearest_topics_shuffle_weights_by_term_once(work_for, topics):
    sqrt_vectors = {
        topic: naive.unit({term: weight**0.5 for term, weight in vector.items()})
        for topic, vector in topics.items()
    }
    top_k = naive.top_k_per_item(
        [
            (a, b, score)
            for a, b, score in naive.matrix(sqrt_vectors, sqrt_vectors)
            if a != b
        ],
        5,
    )
    metrics = work_for(
        queries.topic_nearest_neighbors,
        [(*a, position, *b, score) for a, b, score, position in top_k],
    )
    assert metrics.shuffled < 6 * NUM_WEIGHTS


@pytest.mark.parametrize("gathered_terms", [1, 1024])
def test_nearest_topics_handle_nulls_and_duplicates_with_short_and_long_lists(
    spark, monkeypatch, gathered_terms
):
    monkeypatch.setattr(search, "HEAD_LENGTH", 2)
    monkeypatch.setattr(similarity, "GATHERED_TERMS", gathered_terms)
    postings = [
        ("x", 1),
        ("x", 1),
        ("y", 1),
        ("y", 1),
        ("x", 2),
        ("x", 3),
        ("y", 4),
        ("z", 5),
        (None, 5),
        (None, 1),
    ]
    weights_df = create_df(
        spark,
        [("2017", *row, 1.0) for row in [*postings, ("x", None)]],
        "topic_weights",
    )
    nearest_df = similarity.find_nearest_topics(
        model.stage_topic_vectors(weights_df), k=1
    )
    expected = [(1, 2, 0.5**0.5), (2, 3, 1.0), (3, 2, 1.0), (4, 1, 0.5**0.5)]
    assert_rows_equal(
        nearest_df.selectExpr("a.topic_id AS a", "b.topic_id AS b", "score"), expected
    )
