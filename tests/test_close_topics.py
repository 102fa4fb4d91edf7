"""Test that topic pairs sharing a top term but little else are pruned without being shuffled."""

import random

import pytest

from linkloom.plans.topics import queries
from tests.support import create_df
from tests.work import measured

NUM_TOPICS = 400


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write topics with 12 of 200 terms each. Only the first has a similar topic, in the following year."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("topics")
    rows = [
        ("2017", str(term), topic_id, 1.0)
        for topic_id in range(NUM_TOPICS)
        for term in rng.sample(range(200), 12)
    ]
    rows += [
        ("2018", term, 0, 1 + i / 100) for i, (_, term, _, _) in enumerate(rows[:12])
    ]
    create_df(spark, rows, "topic_weights").write.parquet(
        str(data_dir / "topic_weights.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("similar_topics_approx", 1),
        ("similar_topic_groups", NUM_TOPICS + 1),
        ("similar_same_id_or_period", NUM_TOPICS + 3),
        ("similar_topic_pairs", NUM_TOPICS + 3),
        ("topic_evolution_events", NUM_TOPICS + 1),
    ],
)
def test_dissimilar_pairs_are_pruned_before_shuffle(
    spark, configure, tables, name, n_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured(spark) as metrics:
        assert len(getattr(queries, name)(spark, tables).collect()) == n_rows
    assert metrics.shuffled < 18 * 12 * NUM_TOPICS
