"""Tests that friend recommendations shuffle each edge only a few times, even with broadcast joins disabled."""

import random

import numpy as np

from linkloom.operators.social.people import recommend_by_mutual_friends
from linkloom.operators.vectors import sets
from tests.support import assert_rows_equal, create_df, collect_rows
from tests.work import measured

NUM_PEOPLE = 400


def test_friendships_are_shuffled_by_mutual_friend_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    adjacency = np.zeros((NUM_PEOPLE, NUM_PEOPLE), int)
    for person in range(NUM_PEOPLE):
        adjacency[person, rng.sample(range(NUM_PEOPLE), 15)] = 1
    adjacency = (adjacency | adjacency.T) * (1 - np.eye(NUM_PEOPLE, dtype=int))
    friends_df = create_df(
        spark, np.argwhere(adjacency).tolist(), "src int, dst int"
    ).selectExpr("*", "1D AS weight")
    with measured(spark) as metrics:
        actual = collect_rows(recommend_by_mutual_friends(friends_df, k=5, minimum=3))

    mutual_counts = adjacency @ adjacency * (1 - adjacency - np.eye(NUM_PEOPLE))
    top_candidates = enumerate(
        np.argsort(-mutual_counts, kind="stable")[:, :5].tolist()
    )
    expected = [
        (a, rank, b, float(mutual_counts[a, b]))
        for a, candidates in top_candidates
        for rank, b in enumerate(candidates, 1)
    ]
    assert_rows_equal(actual, [row for row in expected if row[3] >= 3])
    assert metrics.shuffled < 6 * adjacency.sum()


def test_top_overlaps_ignore_null_keys_and_count_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(sets, "HUB_HOLDERS", 3)
    item_terms = [
        (1, "x"),
        (1, "x"),
        (2, "x"),
        (1, None),
        (3, None),
        (None, "y"),
        (3, "y"),
    ]
    weights_df = create_df(spark, item_terms, "item int, term string").selectExpr(
        "*", "1D AS weight"
    )
    excluded_df = create_df(spark, [(1, 1), (2, 2), (3, 3)], "a int, b int")
    assert_rows_equal(
        sets.find_top_overlaps(weights_df, 2, 0.0, excluded_df),
        [(1, 2, 2.0, 1), (2, 1, 2.0, 1)],
    )
