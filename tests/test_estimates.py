"""Test that named queries with approximate or nondeterministic results stay within their documented bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from linkloom.plans.catalog import load_equivalent_sql
from linkloom.plans.hits import queries as hits
from linkloom.plans.links import queries as links
from linkloom.plans.topics import queries as topics
from tests import naive
from tests.support import connect_duckdb, get_data_dir, collect_rows


@pytest.fixture(scope="module")
def tables() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def edges(tables) -> list[tuple]:
    return (
        connect_duckdb(tables)
        .sql("SELECT DISTINCT src, dst FROM links WHERE src || dst IS NOT NULL")
        .fetchall()
    )


def is_approx_quantile(
    sorted_values: list, value, quantile: float, relative_error: float
) -> bool:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_page_counts_and_hit_quantiles(spark):
    data_dir = get_data_dir("sf0.1")
    records = connect_duckdb(data_dir).sql(load_equivalent_sql(hits.hit_records_load))
    exact_stats = records.aggregate(
        "split_part(site, '.', 1), count(DISTINCT page), list(hits ORDER BY hits)"
    ).fetchall()
    estimates = {
        row.prefix: row
        for row in hits.distinct_pages_estimate(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_stats)
    for prefix, n_pages, hit_counts in exact_stats:
        row = estimates[prefix]
        assert row.n_lines == len(hit_counts)
        assert abs(row.n_pages - n_pages) <= max(2, 0.05 * n_pages)
        assert is_approx_quantile(
            hit_counts, row.p50_hits, 0.5, 0.005
        ) and is_approx_quantile(hit_counts, row.p99_hits, 0.99, 0.005)


def test_preview_returns_fourth_field_of_100_lines(spark, tables):
    fields = (
        connect_duckdb(tables)
        .sql("SELECT line_id, nullif(string_split(line, ' ')[4], '') FROM hit_lines")
        .fetchall()
    )
    preview = set(collect_rows(hits.hit_field_preview(spark, tables)))
    assert len(preview) == 100 and preview <= set(fields)


def test_similarity_summary_matches_matrix_statistics(spark, tables):
    matrix = connect_duckdb(tables).sql(
        load_equivalent_sql(topics.topic_bhattacharyya_matrix)
    )
    scores = sorted(score for *_, score in matrix.fetchall())
    summary = topics.similarity_summary(spark, tables).first()
    expected = len(scores), fmean(scores), stdev(scores), scores[0], scores[-1]
    assert (
        summary.n,
        summary.mean,
        summary.stddev,
        summary.min_score,
        summary.max_score,
    ) == pytest.approx(expected, rel=1e-9)
    rounded_scores = [round(score, 12) for score in scores]
    for quantile, value in (
        (0.25, summary.p25),
        (0.5, summary.p50),
        (0.75, summary.p75),
    ):
        assert is_approx_quantile(rounded_scores, round(value, 12), quantile, 0.001)


def test_three_hop_reach_estimate_is_within_error_bounds(spark, tables, edges):
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in range(3):
        next_reachable = defaultdict(set)
        for src, dst in edges:
            next_reachable[src] |= reachable[dst]
        reachable = {node: next_reachable[node] | {node} for node in reachable}

    estimates = dict(collect_rows(links.three_hop_reach_estimate(spark, tables)))
    assert estimates.keys() == reachable.keys()
    pairs = [(estimates[node], len(targets)) for node, targets in reachable.items()]
    assert all(
        exact / 2 <= estimate <= exact * 2 and (exact > 1 or estimate == 1)
        for estimate, exact in pairs
    )
    assert (
        fmean(abs(estimate - exact) <= max(1, 0.1 * exact) for estimate, exact in pairs)
        >= 0.95
    )


def test_converged_pagerank_is_within_relative_tolerance(spark, tables, edges):
    all_nodes = {node for edge in edges for node in edge}
    expected = naive.pagerank(
        edges, 200, dict.fromkeys(all_nodes, 1.0), restart=all_nodes
    )
    assert dict(collect_rows(links.pagerank_all_nodes(spark, tables))) == pytest.approx(
        expected, rel=1e-3
    )
