"""Tests for multi-year themes, which produce many similar topic pairs that must not be shuffled once per term."""

import random

import pytest

from linkloom.plans.topics import queries
from tests import naive
from tests.support import assert_rows_equal, create_df, collect_rows
from tests.work import measured

THEMES = range(10)
YEARS = range(2010, 2020)
TERMS = range(60)


@pytest.fixture(scope="module")
def topics() -> dict[tuple[int, str], naive.Vector]:
    """Return topic vectors where each theme has a stable ID, unique terms, and weights that vary slightly by year."""
    rng = random.Random(2)
    return {
        (theme, str(year)): {f"{theme}-{term}": rng.uniform(1, 1.5) for term in TERMS}
        for theme in THEMES
        for year in YEARS
    }


@pytest.fixture
def run_with_few_shuffles(spark, configure, topics, tmp_path):
    weight_rows = [
        (year, term, theme, weight)
        for (theme, year), vector in topics.items()
        for term, weight in vector.items()
    ]
    create_df(spark, weight_rows, "topic_weights").write.parquet(
        str(tmp_path / "topic_weights.parquet")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_query(query) -> list[tuple]:
        with measured(spark) as metrics:
            rows = collect_rows(query(spark, str(tmp_path)))
        assert metrics.shuffled < 5 * len(weight_rows)
        return rows

    return run_query


def test_each_theme_forms_one_group(run_with_few_shuffles, topics):
    expected = [(theme, year, theme, "2010", len(YEARS)) for theme, year in topics]
    assert_rows_equal(run_with_few_shuffles(queries.similar_topic_groups), expected)


def compute_intra_theme_pairs(topics) -> list[tuple]:
    sqrt_vectors = {
        topic: naive.unit({term: weight**0.5 for term, weight in vector.items()})
        for topic, vector in topics.items()
    }
    return [(*a, *b, score) for a, b, score in naive.matrix(sqrt_vectors, sqrt_vectors)]


def test_same_id_or_period_query_returns_all_intra_theme_pairs(
    run_with_few_shuffles, topics
):
    assert_rows_equal(
        run_with_few_shuffles(queries.similar_same_id_or_period),
        compute_intra_theme_pairs(topics),
    )


def test_similar_topic_pairs_returns_all_intra_theme_pairs(
    run_with_few_shuffles, topics
):
    assert_rows_equal(
        run_with_few_shuffles(queries.similar_topic_pairs),
        compute_intra_theme_pairs(topics),
    )


def test_evolution_events_track_theme_from_first_to_last_year(
    run_with_few_shuffles, topics
):
    boundary_events = {
        "2010": (0, 1, "born", "continues"),
        "2019": (1, 0, "continued", "ends"),
    }
    expected = [
        (theme, year, *boundary_events.get(year, (1, 1, "continued", "continues")))
        for theme, year in topics
    ]
    assert_rows_equal(run_with_few_shuffles(queries.topic_evolution_events), expected)
