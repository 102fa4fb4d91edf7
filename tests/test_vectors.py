"""Check sparse-vector operators against brute force, using small head lengths and tile sizes to exercise pruning."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from linkloom.operators import joins
from linkloom.operators.social.people import recommend_by_mutual_friends
from linkloom.operators.vectors import search, sets
from linkloom.operators.vectors.metrics import (
    COSINE,
    KULLBACK_LEIBLER,
    SHARED_COSINE,
    normalize,
)
from linkloom.operators.vectors.pairs import compute_score_matrix
from linkloom.operators.vectors.threshold import ThresholdSimilarityJoin
from tests import naive
from tests.support import assert_rows_equal, create_df, collect_rows
from tests.work import measured


@pytest.fixture(autouse=True)
def tiny_lists(monkeypatch):
    monkeypatch.setattr(search, "HEAD_LENGTH", 4)
    monkeypatch.setattr(joins, "TILE_ROWS", 16)


@pytest.fixture
def pairs_formed(monkeypatch) -> list[int]:
    """Record the output row count of each tiled join run by a search."""
    row_counts = []

    def counting_join(*args):
        pairs_df = joins.tiled_join(*args)
        row_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(search, "tiled_join", counting_join)
    return row_counts


def sample(
    seed: int, weights=(0.5, 1.0, 2.0, 7.0), count: int = 90
) -> dict[int, naive.Vector]:
    """Generate random vectors with a few very frequent terms, many ties and a large group of duplicates."""
    rng = random.Random(seed)
    terms = [f"t{rank}" for rank in range(60)]
    frequencies = [1 / (rank + 1) for rank in range(60)]
    term_sets = (
        rng.choices(terms, frequencies, k=rng.randint(1, 8)) for _ in range(count)
    )
    vectors = [
        {term: rng.choice(weights) for term in item_terms} for item_terms in term_sets
    ]
    return {
        item: vectors[0] if rng.random() < 0.25 else vector
        for item, vector in enumerate(vectors)
    }


def create_long_format_df(spark, vectors):
    rows = [
        (item, term, weight)
        for item, vector in vectors.items()
        for term, weight in vector.items()
    ]
    return create_df(spark, rows, "item bigint, term string, weight double")


def test_score_matrix_is_correct_in_both_directions(spark):
    def kl_divergence(x, y):
        return sum(
            x[term] * math.log(x[term] / y[term]) for term in x.keys() & y.keys()
        )

    vectors = sample(1)
    matrix_df = compute_score_matrix(
        normalize(create_long_format_df(spark, vectors)),
        cosine=COSINE,
        divergence=KULLBACK_LEIBLER,
    )
    unit_vectors = {item: naive.unit(vector) for item, vector in vectors.items()}
    cosines = naive.matrix(unit_vectors, unit_vectors)
    assert_rows_equal(
        matrix_df,
        [
            (a, b, cosine, kl_divergence(vectors[a], vectors[b]))
            for a, b, cosine in cosines
        ],
    )


@pytest.mark.parametrize(("seed", "k"), [(2, 1), (3, 3), (4, 6)])
def test_best_matches_are_exact(spark, seed, k):
    queries = sample(seed)
    candidates = sample(seed + 10)
    result_df = search.best_matches(
        create_long_format_df(spark, queries),
        create_long_format_df(spark, candidates),
        k,
    )
    assert_rows_equal(
        result_df, naive.top_k_per_item(naive.matrix(queries, candidates), k)
    )


@pytest.mark.parametrize("minimum", [0.0, 3.0])
def test_best_matches_respect_exclusions_and_minimum_score(spark, minimum):
    vectors = sample(5, weights=[1.0])
    excluded = {(a, b) for a in vectors for b in vectors if (a + b) % 3 == 0}
    df = create_long_format_df(spark, vectors)
    result_df = search.best_matches(
        df,
        df,
        2,
        minimum=minimum,
        excluded=create_df(spark, excluded, "a bigint, b bigint"),
    )
    allowed = [
        row
        for row in naive.matrix(vectors, vectors)
        if row[:2] not in excluded and row[2] >= minimum
    ]
    assert_rows_equal(result_df, naive.top_k_per_item(allowed, 2))


@pytest.mark.parametrize("seed", [6, 7])
def test_best_by_shared_cosine_is_exact(spark, seed):
    queries = sample(seed)
    candidates = sample(seed + 10)
    result_df = search.best_by_shared_cosine(
        create_long_format_df(spark, queries), create_long_format_df(spark, candidates)
    )
    assert_rows_equal(
        result_df,
        [
            row[:3]
            for row in naive.top_k_per_item(
                naive.matrix(queries, candidates, naive.shared_cosine), 1
            )
        ],
    )


@pytest.mark.parametrize("find", [search.best_matches, search.best_by_shared_cosine])
def test_hot_term_does_not_cause_all_pairs_join(spark, pairs_formed, find):
    rng = random.Random(8)
    df = create_long_format_df(
        spark,
        {
            item: {"hot": rng.random(), f"t{item // 3}": rng.random()}
            for item in range(300)
        },
    )
    assert find(df, df).count() == 300
    assert sum(pairs_formed) < 300 * 10


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_threshold_join_is_exact(spark, threshold):
    unit_vectors = {item: naive.unit(vector) for item, vector in sample(9).items()}
    expected = [
        row
        for row in naive.matrix(unit_vectors, unit_vectors)
        if round(row[2], 9) >= threshold
    ]
    similarity_join = ThresholdSimilarityJoin(
        create_long_format_df(spark, unit_vectors), threshold
    )
    assert_rows_equal(similarity_join.pairs(), expected)
    assert_rows_equal(
        similarity_join.groups(), naive.components([row[:2] for row in expected])
    )


@pytest.mark.parametrize(("threshold", "packed_terms"), [(0.5, 3), (0.9, 3), (0.9, 0)])
def test_threshold_join_is_exact_with_wide_vectors_and_frequent_terms(
    spark, monkeypatch, threshold, packed_terms
):
    monkeypatch.setattr(
        "linkloom.operators.vectors.threshold.PACKED_TERMS", packed_terms
    )
    monkeypatch.setattr("linkloom.operators.vectors.threshold.RARE_HOLDERS", 5)
    unit_vectors = {
        item: naive.unit(vector) for item, vector in sample(10, count=200).items()
    }
    expected = [
        row
        for row in naive.matrix(unit_vectors, unit_vectors)
        if round(row[2], 9) >= threshold
    ]
    assert_rows_equal(
        ThresholdSimilarityJoin(
            create_long_format_df(spark, unit_vectors), threshold
        ).pairs(),
        expected,
    )


def test_cosine_is_scale_invariant(spark):
    scales = [1e-300, 1e-170, 1.0, 1e160, 1e307]
    vectors = {item: {"x": 9 * scale, "y": scale} for item, scale in enumerate(scales)}
    vectors |= {
        item + 5: {"x": scale, "y": 9 * scale} for item, scale in enumerate(scales)
    }
    expected = [
        (a, b, 1.0 if a // 5 == b // 5 else 18 / 82) for a in vectors for b in vectors
    ]
    normalized_df = normalize(create_long_format_df(spark, vectors))
    assert_rows_equal(
        compute_score_matrix(normalized_df, full=COSINE, shared=SHARED_COSINE),
        [(*row, row[2]) for row in expected],
    )
    assert_rows_equal(
        ThresholdSimilarityJoin(COSINE.view(normalized_df), 0.9).pairs(),
        [row for row in expected if row[2] == 1],
    )


def test_shared_cosine_is_stable_when_unshared_terms_dominate(spark):
    vectors = {0: {"x": 9.0, "y": 1.0, "p": 1e250}, 1: {"x": 1.0, "y": 9.0, "q": 1e250}}
    matrix_df = compute_score_matrix(
        normalize(create_long_format_df(spark, vectors)), shared=SHARED_COSINE
    )
    assert_rows_equal(matrix_df.filter("a < b"), [(0, 1, 18 / 82)])


def test_top_overlaps_are_exact_with_hub_terms_and_items_with_many_hubs(
    spark, monkeypatch
):
    monkeypatch.setattr(sets, "HUB_HOLDERS", 6)
    monkeypatch.setattr(sets, "MOST_COMBINED_HUBS", 3)
    vectors = sample(11)
    excluded = {(a, b) for a in vectors for b in range(a % 9)}
    result_df = sets.find_top_overlaps(
        create_long_format_df(spark, vectors),
        3,
        1.0,
        create_df(spark, excluded, "a bigint, b bigint"),
    )
    overlaps = naive.matrix(
        vectors, {item: dict.fromkeys(vector, 1) for item, vector in vectors.items()}
    )
    assert_rows_equal(
        result_df,
        naive.top_k_per_item(
            [row for row in overlaps if row[:2] not in excluded and row[2] >= 1], 3
        ),
    )


def test_similar_sized_hubs_do_not_cause_quadratic_shuffle(spark, monkeypatch):
    monkeypatch.undo()

    def count_shuffled_rows(n_people: int) -> int:
        rng = random.Random(n_people)
        adjacency = np.zeros((n_people, n_people), np.float32)
        for person in range(20, n_people):
            adjacency[person, rng.sample(range(20), 6)] = 1
        adjacency += adjacency.T
        friends_df = create_df(
            spark, np.argwhere(adjacency).tolist(), "src int, dst int"
        ).selectExpr("*", "1D AS weight")
        with measured(spark) as metrics:
            actual = collect_rows(
                recommend_by_mutual_friends(friends_df, k=5, minimum=3)
            )
        mutual_counts = adjacency @ adjacency * (1 - adjacency - np.eye(n_people))
        top_k = enumerate(np.argsort(-mutual_counts, kind="stable")[:, :5].tolist())
        assert_rows_equal(
            actual,
            [
                (a, rank, b, float(mutual_counts[a, b]))
                for a, matches in top_k
                for rank, b in enumerate(matches, 1)
            ],
        )
        return metrics.shuffled

    assert count_shuffled_rows(1200) < 2.5 * count_shuffled_rows(600)


def test_kl_divergence_is_accurate_for_extreme_weights_in_both_directions(spark):
    vectors = {
        1: {"x": 9e-170, "y": 1e-170},
        2: {"x": 1e160, "y": 9e160},
        3: {"x": 5e-324, "y": 9.000001e160},
    }
    matrix = collect_rows(
        compute_score_matrix(
            normalize(create_long_format_df(spark, vectors)),
            divergence=KULLBACK_LEIBLER,
        )
    )
    assert len(matrix) == 9
    for a, b, divergence in matrix:
        weights = [
            (Decimal(vectors[a][term]), Decimal(vectors[b][term])) for term in "xy"
        ]
        assert divergence == pytest.approx(
            float(sum(x * (x / y).ln() for x, y in weights)), rel=1e-8, abs=0
        )
