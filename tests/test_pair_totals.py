"""Test all-pairs vector aggregates against brute-force results on data with hot (high-frequency) terms."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from linkloom.operators.vectors import overlaps, totals
from linkloom.operators.vectors.metrics import normalize
from linkloom.plans.catalog import load_equivalent_sql
from linkloom.plans.topics import queries
from linkloom.scratch import stage
from tests import naive
from tests.support import assert_rows_equal, connect_duckdb, get_data_dir, create_df
from tests.work import measured


@pytest.fixture(autouse=True)
def short_lists_are_hot(monkeypatch):
    monkeypatch.setattr(totals, "HOT_HOLDERS", 20)


def sample(count: int, hot_terms: int, chance: float) -> dict[int, naive.Vector]:
    """Generate vectors that share one term per group of three and include each hot term with probability `chance`."""
    rng = random.Random(count)
    hot_term_lists = (
        [f"hot{i}" for i in range(hot_terms) if rng.random() < chance]
        for _ in range(count)
    )
    return {
        item: {term: rng.uniform(0.1, 9) for term in [f"t{item // 3}", *terms]}
        for item, terms in enumerate(hot_term_lists)
    }


def totals_of(spark, vectors: dict[int, naive.Vector]):
    rows = [
        (item, term, weight)
        for item, vector in vectors.items()
        for term, weight in vector.items()
    ]
    return totals.compute_pair_totals(
        stage(
            normalize(create_df(spark, rows, "item bigint, term string, weight double"))
        )
    )


def assert_pair_totals(spark, vectors: dict[int, naive.Vector]) -> None:
    sqrt_vectors = {
        item: naive.unit({term: math.sqrt(x) for term, x in vector.items()})
        for item, vector in vectors.items()
    }
    scores = sorted(score for _, _, score in naive.matrix(sqrt_vectors, sqrt_vectors))
    cosines = defaultdict(list)
    for a, b, cosine in naive.matrix(vectors, vectors, naive.shared_cosine):
        cosines[a % 3, b % 3].append(cosine)

    pair_totals = totals_of(spark, vectors)
    assert_rows_equal(
        pair_totals.cosines(lambda item: item % 3),
        [(*key, len(values), fmean(values)) for key, values in cosines.items()],
    )
    n, mean, stddev, min_score, *quartiles, max_score, mean_cosine = (
        pair_totals.summary().first()
    )
    expected = (
        len(scores),
        fmean(scores),
        stdev(scores),
        scores[0],
        scores[-1],
        fmean(sum(cosines.values(), [])),
    )
    assert_rows_equal(
        [(n, mean, stddev, min_score, max_score, mean_cosine)], [expected]
    )
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        min_rank = bisect_left(scores, quartile - 1e-12) + 1
        max_rank = bisect_right(scores, quartile + 1e-12)
        assert (
            min_rank <= max_rank
            and min_rank - 0.001 * n - 1 <= probability * n <= max_rank + 0.001 * n + 1
        )
    assert [min_score, *quartiles, max_score] == sorted(
        [min_score, *quartiles, max_score]
    )


@pytest.mark.parametrize(
    ("hot_terms", "chance"),
    [(0, 0), (1, 0.9), (2, 1.0), (12, 0.3), (200, 0.08), (200, 0.3)],
)
def test_totals_match_brute_force(spark, hot_terms, chance):
    assert_pair_totals(spark, sample(400, hot_terms, chance))


def test_totals_with_duplicates_wide_vectors_small_blocks_and_small_initial_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(totals, "WIDE_TERMS", 30)
    monkeypatch.setattr(totals, "FIRST_PROBES", 400)
    monkeypatch.setattr(overlaps, "BLOCK_ENTRIES", 500)
    vectors = sample(300, 40, 0.15)
    vectors |= {1000 + i: vectors[7] for i in range(150)}
    terms = sorted({term for vector in vectors.values() for term in vector})
    vectors |= {
        2000
        + offset: {term: 1 + (i * offset) % 7 for i, term in enumerate(terms[offset:])}
        for offset in range(3)
    }
    assert_pair_totals(spark, vectors)


def test_finds_min_score_when_lowest_weight_vectors_share_another_term(spark):
    vectors = {item: {"hot": 1 + item, f"own{item}": 500} for item in range(400)}
    vectors |= {
        1000 + item: {"hot": 0.01 * item, "clique": 500} for item in range(1, 13)
    }
    assert_pair_totals(spark, vectors)


@pytest.mark.parametrize(
    "name", ["similarity_mean", "period_similarity_means", "topic_similarity_report"]
)
def test_queries_match_reference_sql_with_many_hot_terms(spark, name):
    query = getattr(queries, name)
    data_dir = get_data_dir("sf0.01")
    with connect_duckdb(data_dir) as connection:
        assert_rows_equal(
            query(spark, data_dir),
            connection.sql(load_equivalent_sql(query)).fetchall(),
        )


@pytest.mark.parametrize("hot_holders", [20, 10**6])
def test_summary_is_within_reference_sql_bounds(spark, monkeypatch, hot_holders):
    monkeypatch.setattr(totals, "HOT_HOLDERS", hot_holders)
    with connect_duckdb(get_data_dir("sf0.01")) as connection:
        bounds = connection.sql(
            load_equivalent_sql(queries.similarity_summary, "similarity_summary_bounds")
        ).fetchall()
    summary = queries.similarity_summary(spark, get_data_dir("sf0.01")).first()
    for actual, *limits in zip(summary, *bounds, strict=True):
        assert min(limits) - 1e-9 <= actual <= max(limits) + 1e-9


def test_identical_vectors_all_score_one(spark):
    assert_pair_totals(spark, {item: {"x": 1, "y": 2, "z": 4} for item in range(30)})


@pytest.mark.parametrize(("hot_terms", "chance"), [(2, 1.0), (12, 0.15), (200, 0.1)])
def test_cosine_shuffle_size_scales_linearly_with_vector_count(
    spark, hot_terms, chance
):
    def count_shuffled_rows(count: int) -> int:
        pair_totals = totals_of(spark, sample(count, hot_terms, chance))
        with measured(spark) as metrics:
            pair_totals.cosines(lambda item: item % 3).collect()
        return metrics.shuffled

    assert count_shuffled_rows(1200) < 2.3 * count_shuffled_rows(600)


def test_summary_shuffle_size_scales_sublinearly_with_many_hot_terms(spark):
    def count_shuffled_rows(count: int) -> int:
        with measured(spark) as metrics:
            totals_of(spark, sample(count, 200, 0.1)).summary().collect()
        return metrics.shuffled

    assert count_shuffled_rows(1200) < 2 * count_shuffled_rows(600)


def test_summary_does_not_shuffle_hot_term_pairs(spark):
    vectors = sample(20_000, 1, 1.0)
    pair_totals = totals_of(spark, vectors)
    with measured(spark) as metrics:
        summary = pair_totals.summary().first()
    assert summary.n == 20_000**2 and metrics.shuffled < 50 * 20_000

    # A term this frequent is approximated with a sketch. Too few pairs share a second term to shift the ranks much.
    sqrt_weights = sorted(
        math.sqrt(vector["hot0"] / sum(vector.values())) for vector in vectors.values()
    )
    ranks = [
        sum(
            bisect_right(sqrt_weights, summary[name] / weight)
            for weight in sqrt_weights
        )
        for name in ("p25", "p50", "p75")
    ]
    assert [rank / summary.n for rank in ranks] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )


def test_summary_does_not_shuffle_individual_pairs_for_non_hot_terms(
    spark, monkeypatch
):
    monkeypatch.setattr(totals, "HOT_HOLDERS", 300)
    rng = random.Random(3)
    vectors = {
        item: {f"t{min(item // 300, 4)}": rng.uniform(1, 9), f"own{item}": 1.0}
        for item in range(1520)
    }
    pair_totals = totals_of(spark, vectors)
    with measured(spark) as metrics:
        assert pair_totals.summary().first().n == 4 * 300**2 + 320**2
    assert metrics.shuffled < 4 * 300**2 / 2
