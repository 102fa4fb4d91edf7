"""Check the schema discovery, bow-tie and backbone jobs against hand-computed and brute-force results."""

import random
from collections import Counter

import pytest

from linkloom.jobs.knowledge_graph import discover_schema
from linkloom.jobs.link_analysis import map_bowtie
from linkloom.jobs.social_graph import extract_backbone
from tests import naive
from tests.support import assert_rows_equal, create_df


def test_shape_ids_are_ordered_by_size_then_min_subject(spark, tmp_path):
    facts = [
        *[("bo", "knows", "al")] * 2,
        ("bo", "knows", "cy"),
        ("cy", "knows", "bo"),
        ("cy", "knows", "cy"),
        ("al", "knows", "bo"),
        ("al", "age", "7"),
        ("", "age", "7"),
        ("bo", "age", None),
    ]
    results = discover_schema(create_df(spark, facts, "facts"), str(tmp_path))
    assert_rows_equal(results["subjects"], [("bo", 1), ("cy", 1), ("", 2), ("al", 3)])
    expected = [
        (1, "knows", 1, 3, 2, ["knows"], 2),
        (1, "knows", 3, 1, 1, ["knows"], 2),
        (2, "age", 0, 1, 1, ["age"], 1),
        (3, "age", 0, 1, 1, ["age", "knows"], 1),
        (3, "knows", 1, 1, 1, ["age", "knows"], 1),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "summary")), expected)


def add_region_sizes(regions: dict[str, str]) -> list[tuple]:
    sizes = Counter(regions.values())
    return [(node, region, sizes[region]) for node, region in regions.items()]


@pytest.mark.parametrize("reverse", [False, True])
def test_bowtie_assigns_all_regions_and_reversing_edges_swaps_in_and_out(
    spark, tmp_path, reverse
):
    chain = [f"in{i:03d}" for i in range(200)]
    edges = [
        tuple(edge) for edge in "ab ba ia bo it tu ut uo ie fo fg xy yx zz".split()
    ]
    edges += zip(chain, [*chain[1:], "i"], strict=True)
    in_label, out_label = ("out", "in") if reverse else ("in", "out")
    members = {
        "core": "ab",
        in_label: ["i", *chain],
        out_label: "o",
        "tube": "tu",
        "tendril": "efg",
        "disconnected": "xyz",
    }
    links_df = create_df(
        spark,
        [edge[:: -1 if reverse else 1] for edge in edges] + [("a", None)],
        "links",
    )
    expected = add_region_sizes(
        {node: region for region, nodes in members.items() for node in nodes}
    )
    assert_rows_equal(map_bowtie(links_df, str(tmp_path)), expected)


def test_bowtie_matches_brute_force_on_random_graph(spark, tmp_path):
    rng = random.Random(4)
    edges = [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(200)]
    reachable = naive.shortest_path_lengths(edges)
    components = {node: label for node, label, _ in naive.components(edges)}
    pivot = min(
        reachable,
        key=lambda node: (
            -sum(node in reachable[other] for other in reachable[node]),
            node,
        ),
    )
    upstream = {node for node in reachable if pivot in reachable[node]}
    downstream = set(reachable[pivot])

    def classify_node(node: str) -> str:
        if node in upstream | downstream:
            return (
                "out"
                if node not in upstream
                else "core" if node in downstream else "in"
            )
        if (
            any(node in reachable[other] for other in upstream)
            and downstream & reachable[node].keys()
        ):
            return "tube"
        return "tendril" if components[node] == components[pivot] else "disconnected"

    expected = add_region_sizes({node: classify_node(node) for node in reachable})
    assert_rows_equal(
        map_bowtie(create_df(spark, edges, "links"), str(tmp_path)), expected
    )


def test_backbone_matches_kruskal_with_ties_hub_and_long_chain(spark, tmp_path):
    rng = random.Random(2)
    person_ids = [None, *range(-20, 100)]
    counts = [None, -1, 0, 1, 1, 2, 2, 3, 2**31 - 1]
    rows = [
        (
            *rng.choices(person_ids, k=2),
            rng.choice(["friend", None]),
            rng.choice(counts),
        )
        for _ in range(200)
    ]
    rows += [(person_id, 7, "follows", 2) for person_id in range(60)]
    rows += rows[:30] + [(b, a, *rest) for a, b, *rest in rows[:60]]
    rows += [(i, i + 1, "family", i) for i in range(1000, 1200)]

    edge_weights = Counter()
    for src, dst, _, interactions in set(rows):
        if None not in (src, dst, interactions) and src != dst and interactions > 0:
            edge_weights[min(src, dst), max(src, dst)] += interactions
    trees, forest_edges = {}, []
    for a, b in sorted(edge_weights, key=lambda edge: (-edge_weights[edge], edge)):
        if b not in trees.get(a, ()):
            forest_edges.append((a, b))
            trees |= dict.fromkeys(
                merged := trees.get(a, {a}) | trees.get(b, {b}), merged
            )
    expected = [(a, b, edge_weights[a, b], min(trees[a])) for a, b in forest_edges]
    assert_rows_equal(
        extract_backbone(create_df(spark, rows, "contacts"), str(tmp_path)), expected
    )
