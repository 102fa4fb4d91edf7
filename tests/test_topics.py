"""Check topic operators against brute force, using a model with many duplicate vectors and a term shared by all topics."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from linkloom.operators.topics.evolution import events
from linkloom.operators.topics.model import stage_topic_vectors
from linkloom.operators.topics.overlap import compute_period_overlap
from tests import naive
from tests.support import assert_rows_equal, create_df

TOPICS_PER_YEAR = 30


@pytest.fixture(scope="module")
def model() -> dict[tuple[int, str], naive.Vector]:
    rng = random.Random(1)

    def make_vector(topic_id: int) -> naive.Vector:
        if topic_id % 3 == 0:
            return {"hot": 1.0, "t1": 2.0}
        return {
            term: rng.uniform(0.1, 9)
            for term in ["hot", *(f"t{rng.randrange(12)}" for _ in range(topic_id % 4))]
        }

    return {
        (topic_id, year): make_vector(topic_id)
        for year in ("2015", "2016", "2018")
        for topic_id in range(TOPICS_PER_YEAR)
    }


@pytest.fixture
def vectors(spark, model):
    rows = [
        (year, term, topic_id, weight)
        for (topic_id, year), terms in model.items()
        for term, weight in terms.items()
    ]
    return stage_topic_vectors(create_df(spark, rows, "topic_weights"))


def test_period_overlap(model, vectors):
    cosines = defaultdict(list)
    for (_, period_a), (_, period_b), cosine in naive.matrix(
        model, model, naive.shared_cosine
    ):
        cosines[period_a, period_b].append(cosine)
    expected = [
        (*periods, TOPICS_PER_YEAR**2, len(scores), fmean(scores))
        for periods, scores in cosines.items()
    ]
    assert_rows_equal(compute_period_overlap(vectors), expected)


def test_events_count_all_duplicate_vectors(model, vectors):
    sqrt_vectors = {
        topic: naive.unit({term: math.sqrt(x) for term, x in terms.items()})
        for topic, terms in model.items()
    }
    match_counts = Counter(
        (a, int(b[1]) - int(a[1]))
        for a, b, score in naive.matrix(sqrt_vectors, sqrt_vectors)
        if round(score, 9) >= 0.9
    )
    expected = [
        (*topic, match_counts[topic, -1], match_counts[topic, 1]) for topic in model
    ]
    assert_rows_equal(events(vectors).drop("origin", "fate"), expected)


@pytest.mark.parametrize("window_rows", [2, 100])
def test_stored_weights_produce_expected_vectors(spark, monkeypatch, window_rows):
    monkeypatch.setattr("linkloom.operators.topics.model.WINDOW_ROWS", window_rows)
    terms = [
        ("x", 1.0),
        ("x", 2.0),
        ("y", 4.0),
        ("y", math.nan),
        ("z", -1.0),
        (None, 1.0),
    ]
    scales = dict(enumerate([1e-300, 1.0, 1e307]))
    rows = [
        (year, term, topic_id, x * scales[topic_id])
        for year in ("2015", None)
        for topic_id in scales
        for term, x in terms
    ]
    valid_weights = [("x", 3), ("y", 4)]
    expected = [
        (topic_id, "2015", term, x * scales[topic_id], x / 7, x / 5)
        for topic_id in scales
        for term, x in valid_weights
    ]
    vectors_df = stage_topic_vectors(
        create_df(spark, rows, "topic_weights"), stored=True
    )
    assert_rows_equal(
        vectors_df.select("item.*", "term", "weight", "share", "unit"), expected
    )
