"""Brute-force reference implementations of the operators, intended for small inputs."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np

Vector = dict[str, float]


def pagerank(
    edges: Iterable[tuple],
    iterations: int,
    ranks: dict | None = None,
    restart: set | None = None,
) -> dict:
    edges = set(edges)
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(out_degree, 1.0) if ranks is None else ranks
    for _ in range(iterations):
        new_ranks = defaultdict(float)
        for src, dst in edges:
            if src in ranks:
                new_ranks[dst] += 0.85 * ranks[src] / out_degree[src]
        for node in list(new_ranks) if restart is None else restart:
            new_ranks[node] += 0.15
        ranks = dict(new_ranks)
    return ranks


def shortest_path_lengths(edges: Iterable[tuple]) -> dict:
    """Return the minimum hop count from each node to every node reachable from it, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        successors.setdefault(dst, set())
    distances = {}
    for source in successors:
        hops, queue = {source: 0}, [source]
        for node in queue:
            for target in successors[node] - hops.keys():
                hops[target] = hops[node] + 1
                queue.append(target)
        distances[source] = hops
    return distances


def components(edges: list[tuple]) -> list[tuple]:
    distances = shortest_path_lengths([*edges, *((dst, src) for src, dst in edges)])
    return [(node, min(members), len(members)) for node, members in distances.items()]


def dot(x: Vector, y: Vector) -> float:
    return sum(x[term] * y[term] for term in x.keys() & y.keys())


def shared_cosine(x: Vector, y: Vector) -> float:
    shared_terms = x.keys() & y.keys()
    return dot(x, y) / math.sqrt(
        sum(x[term] ** 2 for term in shared_terms)
        * sum(y[term] ** 2 for term in shared_terms)
    )


def unit(x: Vector) -> Vector:
    return {term: weight / math.hypot(*x.values()) for term, weight in x.items()}


def matrix(
    queries: dict, candidates: dict, score_fn: Callable[[Vector, Vector], float] = dot
) -> list[tuple]:
    return [
        (a, b, score_fn(x, y))
        for a, x in queries.items()
        for b, y in candidates.items()
        if x.keys() & y.keys()
    ]


def top_k_per_item(scored_pairs: Iterable[tuple], k: int) -> list[tuple]:
    """Return the `k` highest-scoring pairs for each `a` as (a, b, score, rank) rows."""
    counts, top_rows = Counter(), []
    for a, b, score in sorted(
        scored_pairs, key=lambda row: (-round(row[2], 9), row[1])
    ):
        counts[a] += 1
        if counts[a] <= k:
            top_rows.append((a, b, score, counts[a]))
    return top_rows


def core_numbers(edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, degree, core number) rows, computed by repeatedly removing a minimum-degree node."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbors[src].add(dst)
            neighbors[dst].add(src)
    remaining, core, result = set(neighbors), 0, []
    while remaining:
        node = min(remaining, key=lambda node: len(neighbors[node] & remaining))
        core = max(core, len(neighbors[node] & remaining))
        result.append((node, len(neighbors[node]), core))
        remaining.remove(node)
    return result


def betweenness(edges: list[tuple]) -> dict:
    """Compute betweenness centrality directly from the distance and shortest-path count matrices."""
    nodes, edge_indices = np.unique(edges, return_inverse=True)
    n = len(nodes)
    adjacency, path_counts, frontier = np.zeros((n, n)), np.eye(n), np.eye(n)
    adjacency[tuple(edge_indices.T)] = 1
    distances = np.where(path_counts, 0, np.nan).astype(np.float32)
    while (frontier := frontier @ adjacency * (path_counts == 0)).any():
        path_counts += frontier
        distances[frontier > 0] = np.nanmax(distances) + 1
    np.fill_diagonal(distances, np.nan)

    def centrality(node: int) -> float:
        src, dst = np.nonzero(distances[:, [node]] + distances[node] == distances)
        return (
            float(
                np.sum(
                    path_counts[src, node]
                    * path_counts[node, dst]
                    / path_counts[src, dst]
                )
            )
            / (n - 1)
            / (n - 2)
        )

    return dict(zip(nodes.tolist(), map(centrality, range(n)), strict=True))
