"""Score histograms built from signed weights and pairwise product counts, without materializing every score."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.vectors.overlaps import Tile

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin i covers scores in (edges[i - 1], edges[i]]. `shortfall` is the sum of 1 - cosine.
BIN_SCHEMA = (
    "bin long, n long, total double, squares double, shortfall double, least double"
)

SignedScores = tuple[np.ndarray, np.ndarray, np.ndarray | float]
"""(scores, weights, cosines), where each weight is the number of pairs to add or, if negative, to retract."""


def bin_scores(batches: Iterable[SignedScores], edges: np.ndarray) -> pa.Table:
    """Aggregate signed scores into a `BIN_SCHEMA` histogram. Retracted scores do not count toward the minimum."""
    n_bins = len(edges) + 1
    counts = np.zeros(n_bins, np.int64)
    sums = np.zeros((3, n_bins))
    min_score = np.inf
    for scores, weights, cosines in batches:
        bin_indices = np.searchsorted(edges, scores)
        np.add.at(counts, bin_indices, weights)
        sums += [
            np.bincount(bin_indices, weights * values, n_bins)
            for values in (scores, scores * scores, 1.0 - cosines)
        ]
        min_score = scores.min(initial=min_score, where=weights >= 0)
    return pa.table(
        [np.arange(n_bins), counts, *sums, np.full(n_bins, min_score)],
        [field.split()[0] for field in BIN_SCHEMA.split(",")],
    )


def bin_rows(signed_scores: DataFrame, edges: np.ndarray) -> DataFrame:
    """Aggregate (score, weight, cosine) rows into one `BIN_SCHEMA` histogram per partition."""

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from bin_scores(
            ([column.to_numpy() for column in batch.columns] for batch in batches),
            edges,
        ).to_batches()

    return signed_scores.mapInArrow(bin_partition, BIN_SCHEMA)


def bin_tile(tile: Tile, edges: np.ndarray) -> pa.Table:
    """Build a `BIN_SCHEMA` histogram of a tile's overlapping pairs, retracting each pair's per-term products."""

    def iter_signed_scores() -> Iterator[SignedScores]:
        for pairs in tile.overlapping():
            weights = pairs.forwards + pairs.backwards
            yield pairs.score, weights, pairs.cosine
            yield pairs.products, np.repeat(-weights, pairs.n_shared), 1.0
        yield np.array([min(tile.least_single(), 1.0)]), np.zeros(1, np.int64), 1.0

    return bin_scores(iter_signed_scores(), edges)


def group_tile(tile: Tile) -> pa.Table:
    """Return (group_a, group_b, n, shortfall) corrections to the group totals for a tile's overlapping pairs."""
    left, right = (
        block.groups.dictionary_encode("encode") for block in (tile.left, tile.right)
    )
    left_codes = left.indices.to_numpy()
    right_codes = right.indices.to_numpy()
    shape = 2, len(left.dictionary), len(right.dictionary)
    counts = np.zeros(shape, np.int64)
    shortfall = np.zeros(shape)
    for pairs in tile.overlapping():
        cells = left_codes[pairs.a] * shape[2] + right_codes[pairs.b]
        for direction, weights in enumerate([pairs.forwards, pairs.backwards]):
            np.add.at(counts[direction].ravel(), cells, weights * (1 - pairs.n_shared))
            np.add.at(shortfall[direction].ravel(), cells, weights * (1 - pairs.cosine))

    def build_table(direction: int) -> pa.Table:
        cells = np.nonzero(counts[direction])
        groups = left.dictionary.take(cells[0]), right.dictionary.take(cells[1])
        totals = {
            "n": counts[direction][cells],
            "shortfall": shortfall[direction][cells],
        }
        return pa.table(
            {"group_a": groups[direction], "group_b": groups[1 - direction], **totals}
        )

    return pa.concat_tables([build_table(0), build_table(1)])


def estimate_product_ranks(
    postings: DataFrame, edges: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Estimate, for each edge, how many ordered pairs within a `term` have a `root` product at or below it.

    The count is exact for terms whose `n_holders` is at most `sketch_size`. More frequent terms are approximated by
    that many quantiles, which miscounts at most 2 / `sketch_size` of their pairs.
    """
    rare_postings, frequent_postings = (
        postings.filter(f"n_holders {op} {sketch_size}") for op in ("<=", ">")
    )
    sketches = rare_postings.groupBy("term").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("root")).alias("roots")
    )
    if not frequent_postings.isEmpty():
        midpoints_expr = f"from_json('{[(i + 0.5) / sketch_size for i in range(sketch_size)]}', 'array<double>')"
        quantiles = F.expr(
            f"percentile_approx(root, {midpoints_expr}, {2 * sketch_size})"
        )
        sketches = sketches.union(
            frequent_postings.groupBy("term").agg(F.count("*"), quantiles)
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(len(edges))
        for batch in batches:
            for n, sketch in zip(batch["n"].to_pylist(), batch["roots"], strict=True):
                roots = sketch.values.to_numpy()
                reciprocals, scale = (
                    1 / roots[::-1].clip(min=1e-300),
                    (n / len(roots)) ** 2,
                )
                ranks += [
                    scale * np.searchsorted(roots, edge * reciprocals, "right").sum()
                    for edge in edges
                ]
        yield pa.record_batch({"edge": np.arange(len(edges)), "rank": ranks})

    ranks = dict(
        sketches.mapInArrow(count_pairs, "edge long, rank double")
        .groupBy("edge")
        .sum("rank")
        .collect()
    )
    return np.array([ranks.get(edge_index, 0.0) for edge_index in range(len(edges))])
