"""K-core decomposition by iterated h-index updates (Montresor, De Pellegrini and Miorandi, 2013).

Nodes are partitioned into blocks whose packed adjacency lists are cached. In each superstep, a block sends one
message row to each adjacent block, containing the estimates of its nodes that have a neighbour there.
"""

import itertools
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
)
from linkloom.operators.graph.blocks import NodeBlocks, pack, unpack
from linkloom.operators.graph.components import connected_components
from linkloom.operators.graph.edges import with_reverse_edges, undirected
from linkloom.operators.graph.index import EdgeIndex
from linkloom.operators.joins import skew_join
from linkloom.scratch import Staged, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_EDGES = 500_000
CHECKPOINT_INTERVAL = 5
STEPS_PER_COLLAPSE = 16

# Sentinel `origin` for the message that carries all of a block's own estimates into the next superstep.
_LOCAL_ORIGIN = -1


def core_numbers(links: DataFrame) -> DataFrame:
    """Return (node, degree, core) for each node with a neighbour, ignoring direction, duplicates and self-loops.

    The k-core is the maximal subgraph in which every node has at least k neighbours. Each node's estimate starts
    at its degree and is lowered to the h-index of its neighbours' estimates (the largest k such that k of them
    are at least k) until convergence.
    """
    graph = NodeBlocks(stage(undirected(links)), BLOCK_EDGES)
    edges = with_reverse_edges(graph.edges)
    degrees = stage(edges.groupBy("src").count().toDF("number", "degree"))
    block_edges = edges.select(
        graph.block("src"), graph.slot("src"), graph.block("dst"), graph.slot("dst")
    )
    adjacency = block_edges.toDF("block", "slot", "partner", "far_slot").groupBy(
        "block"
    )
    adjacency = adjacency.applyInArrow(
        _build_block_adjacency,
        "block int, degrees binary, neighbors binary, partners binary, told binary",
    )
    adjacency = adjacency.repartition(2 * graph.count, "block").persist()
    try:
        cores = _settle(graph, adjacency, degrees.toDF("node", "core"))
    finally:
        adjacency.unpersist()
    return (
        graph.numbers.join(degrees, "number")
        .join(cores.toDF("number", "core"), "number")
        .drop("number")
    )


def _settle(graph: NodeBlocks, lists: DataFrame, estimates: DataFrame) -> DataFrame:
    """Lower the (node, core) estimates until convergence. Nodes are identified by their number in `graph`."""

    def send_estimates(rows: DataFrame) -> DataFrame:
        return _apply_by_block(
            lists, rows.withColumn("block", graph.block("node")), _send_block_estimates
        )

    update_count, prev_updates = F.sum("fallen"), 0
    state = Staged(send_estimates(estimates))
    for step in itertools.count(CHECKPOINT_INTERVAL, CHECKPOINT_INTERVAL):
        messages = state.rows
        for _ in range(CHECKPOINT_INTERVAL):
            messages = _h_indexes(lists, messages)
        state = state.replaced_by(messages, fallen=update_count)
        if not state.measured["fallen"]:
            return _extract_estimates(state.rows, graph.count)
        if step % STEPS_PER_COLLAPSE < CHECKPOINT_INTERVAL:
            # If the number of updates keeps halving, the loop converges quickly without collapsing chains.
            is_slow = 2 * state.measured["fallen"] > prev_updates
            prev_updates = state.measured["fallen"]
            if is_slow:
                with EdgeIndex(with_reverse_edges(graph.edges)) as index:
                    lowered = _collapse_chains(
                        index, stage(_extract_estimates(state.rows, graph.count))
                    )
                    state = state.replaced_by(send_estimates(lowered))


def _h_indexes(lists: DataFrame, news: DataFrame) -> DataFrame:
    return _apply_by_block(lists, news, _update_block_estimates)


def _apply_by_block(lists: DataFrame, rows: DataFrame, func: Callable) -> DataFrame:
    cogrouped = lists.groupBy("block").cogroup(rows.groupBy("block"))
    return cogrouped.applyInArrow(
        func, "block int, origin int, cores binary, fallen long"
    )


def _extract_estimates(news: DataFrame, n_blocks: int) -> DataFrame:
    def unpack_block(message: pa.Table) -> pa.Table:
        cores = unpack(message["cores"][0].as_py()).astype(np.int64)
        return pa.table(
            {
                "node": message["block"][0].as_py() + n_blocks * np.arange(len(cores)),
                "core": cores,
            }
        )

    return (
        news.filter(F.col("origin") == _LOCAL_ORIGIN)
        .groupBy("block")
        .applyInArrow(unpack_block, "node long, core long")
    )


def _build_block_adjacency(edges: pa.Table) -> pa.Table:
    """Build the packed adjacency lists and routing table for one block.

    `neighbors` holds indices into the concatenated estimates that the block receives. The estimate in slot
    `told[i]` is sent to block `partners[i]`.
    """
    edges = edges.sort_by("slot")
    src_slots, dst_blocks, dst_slots = (
        edges[name].to_numpy() for name in ("slot", "partner", "far_slot")
    )
    _, neighbors = np.unique(
        dst_blocks.astype(np.int64) << 32 | dst_slots, return_inverse=True
    )
    dst_blocks, send_slots = distinct_pairs(dst_blocks, src_slots)
    arrays = {
        "degrees": np.bincount(src_slots),
        "neighbors": neighbors,
        "partners": dst_blocks,
        "told": send_slots,
    }
    return pa.table(
        {"block": edges["block"][:1]}
        | {name: [pack(array)] for name, array in arrays.items()}
    )


def _send_block_estimates(lists: pa.Table, estimates: pa.Table) -> pa.Table:
    return _build_messages(
        lists, estimates.sort_by("node")["core"].to_numpy(), fallen=0
    )


def _update_block_estimates(lists: pa.Table, news: pa.Table) -> pa.Table:
    cores, *received = map(unpack, news.sort_by("origin")["cores"].to_pylist())
    degrees = unpack(lists["degrees"][0].as_py()).astype(np.int64)
    neighbor_cores = np.concatenate(received)[unpack(lists["neighbors"][0].as_py())]
    offsets = lengths_to_offsets(degrees)
    to_update = np.flatnonzero(
        sums(neighbor_cores >= np.repeat(cores, degrees), offsets, np.int64) < cores
    )

    neighbor_cores = neighbor_cores[
        concat_ranges(offsets[to_update], degrees[to_update])
    ]
    offsets = lengths_to_offsets(degrees[to_update])
    segment_keys = offsets_to_parent_indices(offsets) << 32
    sorted_desc = segment_keys - np.sort(segment_keys - neighbor_cores)
    cores = cores.copy()
    cores[to_update] = sums(
        sorted_desc >= concat_ranges(1, degrees[to_update]), offsets, np.int64
    )
    return _build_messages(lists, cores, len(to_update))


def _build_messages(lists: pa.Table, cores: np.ndarray, fallen: int) -> pa.Table:
    block = lists["block"][0].as_py()
    dst_blocks, send_slots = (
        unpack(lists[name][0].as_py()) for name in ("partners", "told")
    )
    starts = find_run_offsets(dst_blocks)[:-1]
    return pa.table(
        {
            "block": pa.array([block, *dst_blocks[starts].tolist()], pa.int32()),
            "origin": pa.array([_LOCAL_ORIGIN] + [block] * len(starts), pa.int32()),
            "cores": [
                pack(payload)
                for payload in (cores, *np.split(cores[send_slots], starts[1:]))
            ],
            "fallen": [fallen] + [0] * len(starts),
        }
    )


def _collapse_chains(index: EdgeIndex, estimates: DataFrame) -> DataFrame:
    """Apply cascading decrements in one pass, so that a long chain does not need one superstep per edge.

    A node's support is the number of neighbours whose estimate is at least its own. A node is critical if its
    support does not exceed its estimate, so it must be lowered as soon as a neighbour with the same estimate is.
    A connected set of critical nodes with equal estimates is therefore lowered together if any of them has
    insufficient support.
    """
    messages = skew_join(index.send(estimates), estimates.toDF("dst", "own"), "dst")
    support = messages.groupBy("dst", "own").agg(
        F.count_if(F.col("core") >= F.col("own")).alias("support")
    )
    critical = stage(support.filter("support <= own").withColumnRenamed("dst", "node"))
    critical_edges = skew_join(
        index.send(critical),
        critical.selectExpr("node AS dst", "own"),
        ["dst", "own"],
        "left_semi",
    )
    members = connected_components(critical_edges).join(critical, "node")
    to_update = skew_join(
        members,
        members.filter("support < own").select("component").distinct(),
        "component",
    )
    return (
        estimates.union(to_update.selectExpr("node", "own - 1"))
        .groupBy("node")
        .agg(F.min("core").alias("core"))
    )
