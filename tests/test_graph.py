"""Test graph operators against brute-force results, using tiny tasks so that high-degree nodes get split."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linkloom.jobs.link_analysis import settle_ranks
from linkloom.operators.graph import edges as edge_tables
from linkloom.operators.graph import cores, fixed_point, index, strong
from linkloom.operators.graph.components import connected_components
from linkloom.operators.graph.hubs import compute_hits_scores
from linkloom.operators.graph.pagerank import PageRank, RankHistory
from linkloom.operators.graph.strong import find_strong_components
from linkloom.operators.graph.structure import build_adjacency_pages
from linkloom.operators.graph.traversal import (
    breadth_first_search,
    find_terminal_nodes,
    transitive_closure,
)
from tests import naive
from tests.support import assert_rows_equal, get_final_plan, create_df, collect_rows
from tests.work import measured

SMALL_GRAPH_EDGES = [tuple(edge) for edge in ("ab", "ac", "bc", "ca", "ce", "dc")]


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(index, "LEAST_EDGES_PER_TASK", 16)


def generate_sparse_edges(seed: int) -> list[tuple[int, int]]:
    """Return sparse random edges plus a high-degree node, a path leading into a cycle, and an isolated self-loop."""
    rng = random.Random(seed)
    edges = {(rng.randrange(-5, 45), rng.randrange(-5, 45)) for _ in range(60)}
    edges |= {(0, target) for target in range(25, 60)}
    edges |= {(node, node + 1) for node in range(100, 112)} | {(112, 106), (200, 200)}
    return sorted(edges)


def create_edges_df(spark, edges):
    return create_df(
        spark,
        edges,
        "links" if isinstance(edges[0][0], str) else "src bigint, dst bigint",
    )


def test_high_degree_node_is_split_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    with index.EdgeIndex(
        create_edges_df(spark, [(0, target) for target in range(400)])
    ) as edges:
        messages_df = edges.send(
            create_df(spark, [(0, "news")], "node bigint, message string")
        )
        partition_sizes = [
            count
            for _, count in collect_rows(
                messages_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_pagerank_iteration_adds_one_shuffle_and_does_not_reshuffle_edges(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with PageRank(
        create_edges_df(spark, [(node, (node + 1) % 100) for node in range(100)])
    ) as pagerank:
        plans = [
            get_final_plan(pagerank.update(pagerank.start(), times=iterations))
            for iterations in (1, 2)
        ]
    shuffles = [
        set(re.findall(r"ENSURE_REQUIREMENTS, \[plan_id=(\d+)", plan)) for plan in plans
    ]
    assert [len(plan_ids) for plan_ids in shuffles] == [2, 3]


def test_pagerank_with_fixed_iterations_and_warm_start(spark):
    edges = generate_sparse_edges(1)
    with PageRank(create_edges_df(spark, edges)) as pagerank:
        intermediate_df = pagerank.ranks(4)
        final_df = pagerank.ranks(9)
        resumed_df = pagerank.ranks(5, initial=intermediate_df)
    assert_rows_equal(intermediate_df, naive.pagerank(edges, 4).items())
    assert_rows_equal(final_df, naive.pagerank(edges, 9).items())
    assert_rows_equal(resumed_df, final_df)


def test_pagerank_eventually_returns_no_rows_for_acyclic_graph(spark):
    with PageRank(create_edges_df(spark, [("a", "b"), ("b", "c")])) as pagerank:
        assert_rows_equal(pagerank.ranks(2), [("c", 1.0)])
        assert pagerank.ranks(3).isEmpty()


def test_default_convergence_checks_only_total_rank(spark, tmp_path):
    expected = [("a", 0.575, 1), ("b", 0.575, 1), ("c", 2.275, 1), ("e", 0.575, 1)]
    assert_rows_equal(
        settle_ranks(create_edges_df(spark, SMALL_GRAPH_EDGES), str(tmp_path)), expected
    )


def test_per_node_convergence_uses_absolute_rank_changes(spark, tmp_path):
    def compute_l1_delta(iterations: int) -> float:
        before = naive.pagerank(SMALL_GRAPH_EDGES, iterations - 1)
        after = naive.pagerank(SMALL_GRAPH_EDGES, iterations)
        return sum(abs(after.get(node, 0) - before.get(node, 0)) for node in "abcde")

    with PageRank(create_edges_df(spark, SMALL_GRAPH_EDGES)) as pagerank:
        iterations = RankHistory(pagerank, str(tmp_path)).settle(
            tolerance=0.2, node_by_node=True
        )
    assert iterations > 1 and iterations == next(
        count for count in range(1, 100) if compute_l1_delta(count) <= 0.2 * 5
    )


def test_pagerank_resumes_from_checkpoint_only_for_same_graph(
    spark, tmp_path, monkeypatch
):
    edges = [(1, 2), (2, 1), (2, 3), (1, 3)]
    settle_ranks(create_edges_df(spark, edges), str(tmp_path), max_updates=3)

    calls, original_update = [], PageRank.update
    monkeypatch.setattr(
        PageRank, "update", lambda *args: calls.append(1) or original_update(*args)
    )
    resumed_df = settle_ranks(create_edges_df(spark, edges[::-1]), str(tmp_path))
    iterations = resumed_df.first().updates
    assert iterations > 3 and len(calls) == iterations - 3
    assert_rows_equal(
        resumed_df.drop("updates"), naive.pagerank(edges, iterations).items()
    )

    recomputed_df = settle_ranks(
        create_edges_df(spark, edges[:3]), str(tmp_path), max_updates=2
    )
    assert_rows_equal(
        recomputed_df.drop("updates"), naive.pagerank(edges[:3], 2).items()
    )


@pytest.mark.parametrize(
    ("scaling", "hubs", "authorities"),
    [
        (
            "sqrt_ratio",
            [0.639722, 0.502017, 0.536660, 0.502017, None],
            [0.381506, 0.416531, 0.667684, None, 0.381506],
        ),
        (
            "l2",
            [0.707104, 0.499998, 0.002787, 0.499998, None],
            [0.002575, 0.382681, 0.923873, None, 0.002575],
        ),
    ],
)
def test_hits_hub_and_authority_scores(spark, scaling, hubs, authorities):
    scores_df = compute_hits_scores(
        create_edges_df(spark, SMALL_GRAPH_EDGES), scaling=scaling
    )
    assert_rows_equal(
        scores_df, zip("abcde", hubs, authorities, strict=True), tolerance=1e-6
    )


def test_weakly_connected_components_of_sparse_graph_and_long_path(spark):
    edges = generate_sparse_edges(2) + [(node + 1, node) for node in range(1000, 1500)]
    assert_rows_equal(
        connected_components(create_edges_df(spark, edges)), naive.components(edges)
    )


@pytest.mark.parametrize("seed", [3, 4])
def test_strongly_connected_components(spark, seed):
    edges = generate_sparse_edges(seed)
    distances = naive.shortest_path_lengths(edges)
    components = {
        node: {other for other in reachable if node in distances[other]}
        for node, reachable in distances.items()
    }
    expected = [
        (node, min(members), len(members), len(members) == len(distances[node]))
        for node, members in components.items()
    ]
    assert_rows_equal(find_strong_components(create_edges_df(spark, edges)), expected)


def test_transitive_closure_returns_all_pairs_shortest_path_lengths(spark):
    edges = generate_sparse_edges(5)
    distances = naive.shortest_path_lengths(edges)
    expected = [
        (src, dst, hops)
        for src, reachable in distances.items()
        for dst, hops in reachable.items()
        if hops
    ]
    assert_rows_equal(transitive_closure(create_edges_df(spark, edges * 2)), expected)


def test_bfs_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    edges = generate_sparse_edges(6)
    sources = [0, 30, 109, 999]
    distances = naive.shortest_path_lengths([*edges, (999, 999)])
    nodes = {node for source in sources for node in distances[source]}
    expected = [
        (
            node,
            *min(
                (distances[source][node], source)
                for source in sources
                if node in distances[source]
            ),
        )
        for node in nodes
    ]
    assert_rows_equal(
        breadth_first_search(
            create_edges_df(spark, edges),
            create_df(spark, zip(sources * 2), "node bigint"),
        ),
        expected,
    )


def test_bfs_on_symmetric_edges_does_not_revisit_nodes(spark):
    edges = sorted(
        {
            edge
            for src, dst in generate_sparse_edges(6)
            for edge in ((src, dst), (dst, src))
        }
    )
    expected = [
        (node, hops, source)
        for source in (0, 103)
        for node, hops in naive.shortest_path_lengths(edges)[source].items()
    ]
    sources_df = create_df(spark, [(0,), (103,)], "node bigint")
    assert_rows_equal(
        breadth_first_search(create_edges_df(spark, edges), sources_df, symmetric=True),
        expected,
    )


def test_finds_terminal_nodes_and_rejects_cycles(spark):
    edges = [(node, node + 1) for node in range(20)] + [(50, 7), (60, 61)]
    assert_rows_equal(
        find_terminal_nodes(create_edges_df(spark, edges)),
        [(src, 61 if src == 60 else 20) for src, _ in edges],
    )
    with pytest.raises(ValueError, match="cycle"):
        find_terminal_nodes(create_edges_df(spark, [(1, 2), (2, 1)]))


def test_adjacency_pages_contain_each_neighbor_once(spark):
    edges = [(0, target) for target in range(200)]
    pages = [
        row.neighbors
        for row in build_adjacency_pages(create_edges_df(spark, edges), 20)
        .filter("direction = 'out'")
        .collect()
    ]
    assert sorted(node for page in pages for node in page) == list(range(200))
    assert max(map(len, pages)) < 40


def test_subtract_matches_except_all_for_heavily_duplicated_edges(spark, monkeypatch):
    monkeypatch.setattr(edge_tables, "COPIES_PER_ROW", 4)
    edges = create_edges_df(spark, [(1, 2)] * 11 + [(2, 1)] * 8 + [(3, 3)])
    removed_edges = create_edges_df(spark, [(1, 2), (3, 3), (3, 3), (4, 5)])
    assert_rows_equal(
        edge_tables.subtract(edges, removed_edges), edges.exceptAll(removed_edges)
    )


def test_core_numbers_converge_in_few_iterations_on_long_path(spark, monkeypatch):
    calls, original_h_indexes = [], cores._h_indexes
    monkeypatch.setattr(cores, "STEPS_PER_COLLAPSE", 4)
    monkeypatch.setattr(
        cores, "_h_indexes", lambda *args: calls.append(1) or original_h_indexes(*args)
    )
    edges = (
        generate_sparse_edges(6)
        + [(node, node + 1) for node in range(1000, 1300)]
        + [(a, b) for a in range(6) for b in range(6)]
    )
    assert_rows_equal(
        cores.core_numbers(create_edges_df(spark, edges)), naive.core_numbers(edges)
    )
    assert len(calls) < 12


def generate_dense_edges(seed: int) -> list[tuple[int, int]]:
    """Return a dense random graph linked by one edge to the graph from `generate_sparse_edges`."""
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(300, 450), rng.randrange(300, 450)) for _ in range(3000)}
        | {(300, 0), *generate_sparse_edges(seed)}
    )


def test_pagerank_solve_splits_high_degree_node_and_avoids_shuffling_every_node_per_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(fixed_point, "BLOCK_EDGES", 600)
    edges = (
        [(0, node) for node in range(1, 2000)]
        + [(node, node + 1) for node in range(1, 5)]
        + [(-1, 0)]
    )
    all_nodes = set(range(-1, 2000))
    with measured(spark) as metrics, PageRank(
        create_edges_df(spark, edges)
    ) as pagerank:
        actual = collect_rows(pagerank.solve())
    assert_rows_equal(
        actual,
        naive.pagerank(
            edges, 20, dict.fromkeys(all_nodes, 1.0), restart=all_nodes
        ).items(),
    )
    assert metrics.shuffled < 12 * len(edges)


def test_core_numbers_avoid_shuffling_every_node_per_iteration(spark, monkeypatch):
    monkeypatch.setattr(cores, "BLOCK_EDGES", 2000)
    rng = random.Random(9)
    edges = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(3000)]
    with measured(spark) as metrics:
        assert_rows_equal(
            cores.core_numbers(create_edges_df(spark, edges)), naive.core_numbers(edges)
        )
    assert metrics.shuffled < 10 * len(edges)


def test_flood_filled_component_is_pruned_early_from_propagation_loop(
    spark, monkeypatch
):
    state_sizes, original_spread = [], strong._spread
    monkeypatch.setattr(strong, "LEAST_FLOODED_EDGES", 1000)
    monkeypatch.setattr(
        strong,
        "_spread",
        lambda edges, state: state_sizes.append(state.count())
        or original_spread(edges, state),
    )
    edges = [
        *generate_dense_edges(10),
        (301, 500),
        *((node, node + 1) for node in range(500, 520)),
        (520, 302),
    ]
    distances = naive.shortest_path_lengths(edges)
    components = {
        node: {other for other in reachable if node in distances[other]}
        for node, reachable in distances.items()
    }
    expected = [
        (node, min(members), len(members), len(members) == len(distances[node]))
        for node, members in components.items()
    ]
    assert_rows_equal(find_strong_components(create_edges_df(spark, edges)), expected)
    # The loop state has two rows per remaining node.
    assert max(state_sizes) < len(distances)
