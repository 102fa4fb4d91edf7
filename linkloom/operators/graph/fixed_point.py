"""Solve for the PageRank fixed point using block-partitioned sparse matrix-vector products.

Convergence takes dozens of updates, which amortizes the cost of indexing the nodes and packing the edges. Ranks are
shuffled as sparse vectors (block, slots, values): a node's rank is the teleport term (1 - damping) plus the sum of
its values across all vectors for its block.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import find_run_offsets
from linkloom.operators.graph.blocks import (
    NodeBlocks,
    pack,
    pack_slots,
    unpack,
    unpack_slots,
)
from linkloom.scratch import Staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 1_000_000

_VECTOR_SCHEMA = "block long, slots binary, values binary"
_TILE_SCHEMA = "origin int, piece int, block long, senders binary, shares binary, starts binary, slots binary"


def solve_ranks(
    shares: DataFrame, damping: float, accuracy: float, checkpoint_interval: int
) -> DataFrame:
    """Return (node, rank) for staged edges (src, dst, share), using the convergence criterion of `PageRank.solve`."""
    graph = NodeBlocks(shares, BLOCK_EDGES)
    n_nodes, n_blocks = graph.n_nodes, graph.count

    def to_dense_ranks(block: pa.Scalar, vectors: pa.Table) -> np.ndarray:
        ranks = np.full(len(range(block.as_py(), n_nodes, n_blocks)), 1 - damping)
        for vector in vectors.to_pylist():
            ranks[unpack_slots(vector["slots"])] += unpack(vector["values"])
        return ranks

    def propagate_ranks(key: tuple, tiles: pa.Table, vectors: pa.Table) -> pa.Table:
        ranks = damping * to_dense_ranks(key[0], vectors)
        sums = []
        for tile in tiles.to_pylist():
            contributions = ranks[unpack(tile["senders"])] * unpack(tile["shares"])
            sums.append(
                pack(np.add.reduceat(contributions, unpack_slots(tile["starts"])))
            )
        return tiles.select(["block", "slots"]).append_column(
            "values", pa.array(sums, pa.binary())
        )

    def update_state(key: tuple, checkpoint: pa.Table, vectors: pa.Table) -> pa.Table:
        ranks = to_dense_ranks(key[0], vectors)
        error = np.inf
        if floor := checkpoint["floor"][0].as_py():
            error = (
                np.abs(ranks - to_dense_ranks(key[0], checkpoint)) / unpack(floor)
            ).max(initial=0)
        else:
            floor = pack(ranks)
            ranks = ranks / (1 - damping**checkpoint_interval)
        vector = {
            "slots": pack_slots(np.arange(len(ranks))),
            "values": pack(ranks - (1 - damping)),
        }
        return pa.Table.from_pylist(
            [{"block": key[0].as_py(), **vector, "floor": floor, "error": error}]
        )

    def to_rows(key: tuple, checkpoint: pa.Table) -> pa.Table:
        ranks = to_dense_ranks(key[0], checkpoint)
        return pa.table(
            {
                "block": np.full(len(ranks), key[0].as_py()),
                "slot": np.arange(len(ranks)),
                "rank": ranks,
            }
        )

    tiles, n_pieces_sql = _build_edge_tiles(graph)

    def apply_updates(checkpoint: DataFrame, n_updates: int) -> DataFrame:
        vectors = checkpoint
        for _ in range(n_updates):
            replicas = vectors.selectExpr("int(block) AS origin", "slots", "values")
            replicas = replicas.selectExpr(
                "*", f"explode(sequence(0, {n_pieces_sql} - 1)) AS piece"
            )
            vectors = tiles.groupBy("origin", "piece").cogroup(
                replicas.groupBy("origin", "piece")
            )
            vectors = vectors.applyInArrow(propagate_ranks, _VECTOR_SCHEMA)
        return (
            checkpoint.groupBy("block")
            .cogroup(vectors.groupBy("block"))
            .applyInArrow(update_state, checkpoint.schema)
        )

    empty_array = F.lit(pack(np.zeros(0)))
    max_error = F.max("error")
    initial_columns = {
        "slots": empty_array,
        "values": empty_array,
        "floor": F.lit(b""),
        "error": F.lit(np.inf),
    }
    try:
        state = Staged(
            shares.sparkSession.range(n_blocks)
            .toDF("block")
            .withColumns(initial_columns)
        )
        state = state.replaced_by(
            apply_updates(state.rows, checkpoint_interval - 1), error=max_error
        )
        while state.measured["error"] > accuracy:
            state = state.replaced_by(
                apply_updates(state.rows, checkpoint_interval), error=max_error
            )
    finally:
        tiles.unpersist()
    return graph.named(
        state.rows.groupBy("block").applyInArrow(
            to_rows, "block long, slot long, rank double"
        )
    )


def _build_edge_tiles(graph: NodeBlocks) -> tuple[DataFrame, str]:
    """Return the cached edge tiles from each `origin` to each `block`, and a SQL expression for pieces per origin.

    Blocks skewed by high-degree nodes are split into pieces. Within a tile, the run of edges beginning at offset
    `starts[i]` has destination `slots[i]`.
    """

    def pack_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("dst", "ascending"), ("src", "ascending")])
        src, dst, shares = (tile[name].to_numpy() for name in ("src", "dst", "share"))
        offsets = find_run_offsets(dst)[:-1]
        keys = {name: tile[name][:1] for name in ("origin", "piece", "block")}
        edges = {"senders": [pack(src)], "shares": [pack(shares)]}
        return pa.table(
            keys
            | edges
            | {"starts": [pack_slots(offsets)], "slots": [pack_slots(dst[offsets])]}
        )

    endpoints = (
        graph.block("src"),
        graph.block("dst").cast("long"),
        graph.slot("src"),
        graph.slot("dst"),
    )
    edges = graph.edges.select(*endpoints, "share").toDF(
        "origin", "block", "src", "dst", "share"
    )
    skewed_blocks = (
        edges.groupBy("origin")
        .count()
        .filter(F.col("count") >= 2 * BLOCK_EDGES)
        .collect()
    )
    when_clauses = " ".join(
        f"WHEN {origin} THEN {count // BLOCK_EDGES}" for origin, count in skewed_blocks
    )
    n_pieces_sql = f"CASE origin {when_clauses} ELSE 1 END" if skewed_blocks else "1"
    tiles = edges.selectExpr("*", f"pmod(hash(dst), {n_pieces_sql}) AS piece").groupBy(
        "origin", "piece", "block"
    )
    return (
        tiles.applyInArrow(pack_tile, _TILE_SCHEMA)
        .repartition(2 * graph.count, "origin", "piece")
        .persist(),
        n_pieces_sql,
    )
