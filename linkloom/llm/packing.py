"""Pack documents into training sequences with little padding and balanced compute cost.

A piece of n tokens costs `n + attention * n * n`: dense layers are linear in n, while attention, which does not
cross piece boundaries, is quadratic. Pieces are greedily assigned, longest first, to the lowest-cost sequence with
enough room. That loop is sequential, so documents are hash-partitioned into pools of thousands of sequences. Each
pool is a random sample of the corpus, so all pools end up with about the same cost per sequence.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    find_run_offsets,
)
from linkloom.llm.batches import Batches, broadcast
from linkloom.llm.texts import Texts
from linkloom.llm.token_ids import Encoder
from linkloom.session import get_shuffle_partitions

# Per token and layer, a transformer of width d spends 24 d^2 FLOPs on dense layers and 2 n d on causal attention.
ATTENTION_COST = 1 / (12 * 1024)

PLACEMENT_DTYPE = np.dtype(
    [(name, "i8") for name in ("document", "start", "length", "sequence", "offset")]
)

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ROW_BYTES = 64
_TOKENS_PER_BATCH = 1 << 18


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    attention: float = ATTENTION_COST,
    min_split_tokens: int = 16,
    pool_bytes: int = 1 << 24,
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `length` tokens from position `start` of a document with `doc_tokens` tokens, placed at
    `offset` in sequence `sequence_id`. `ids` holds the token ids as little-endian 32-bit integers. Sequence ids are
    not contiguous. See `pack_balanced` for when documents are split. The result is independent of row order and
    partitioning.

    A null or empty text yields only `end_id`. Duplicate rows are packed separately, a null `doc_id` stays null, other
    columns are ignored, and empty input gives empty output. Only the driver reads `tokenizer_file`.
    """
    if min(capacity, min_split_tokens, pool_bytes) < 1 or attention < 0:
        raise ValueError(
            "The capacity, the least cut and the pool size are positive, and no cost is negative."
        )
    spark = docs.sparkSession
    encoder = broadcast(
        spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.nvl("text", F.lit("")).cast("binary").alias("text"),
    )
    n_pools = math.ceil(
        (docs.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 1) / pool_bytes
    )

    def pack_partition(batches: Batches) -> Batches:
        sequence_counts = {}
        for pool, rows in _iter_pool_chunks(batches, 2 * pool_bytes):
            encoded = [
                encoder.value.encode(Texts.of(chunk)) for chunk in rows["text"].chunks
            ]
            ids = np.concatenate(
                [np.insert(ids, np.cumsum(counts), end_id) for ids, counts in encoded]
            )
            lengths = np.concatenate([counts for _, counts in encoded]) + 1
            placements = pack_balanced(lengths, capacity, attention, min_split_tokens)
            local_indices = placements["sequence"] + sequence_counts.get(pool, 0)
            placements["sequence"], sequence_counts[pool] = (
                local_indices * n_pools + pool,
                local_indices.max() + 1,
            )
            yield from _build_piece_batches(
                placements, rows["doc_id"].combine_chunks(), ids, lengths
            )

    pooled = docs.withColumn("draw", F.xxhash64("doc_id", "text")).withColumn(
        "pool", F.pmod("draw", F.lit(n_pools))
    )
    pooled = pooled.repartitionById(
        min(n_pools, get_shuffle_partitions(spark)), F.col("pool").cast("int")
    )
    return (
        pooled.sortWithinPartitions("pool", "draw", "doc_id")
        .drop("draw")
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, attention: float = ATTENTION_COST
) -> DataFrame:
    """Return one row per training sequence: its unpadded `ids`, its pieces' `doc_ids` and `lengths`, and its `cost`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum(F.col("length") * (1 + attention * F.col("length"))).alias("cost"),
    )


def pack_balanced(
    lengths: np.ndarray, capacity: int, attention: float, min_split_tokens: int
) -> np.ndarray:
    """Bin-pack documents of the given lengths, returning one `PLACEMENT_DTYPE` record per piece.

    Packing starts with the minimum possible number of sequences. A piece that fits nowhere is split to fill the
    emptiest sequence, and the remainder is requeued. If that sequence has fewer than `min_split_tokens` free, a new
    one is opened instead, so average padding stays below that, excluding one sequence. Ties are broken by the lowest
    document and sequence index.
    """
    pending = sorted(
        (-length, document, 0) for document, length in enumerate(lengths.tolist())
    )
    filled = [0] * -(-int(lengths.sum()) // capacity)
    # Pieces only get shorter, so a sequence stays in the fill-ordered heap until one fits, then moves to the cost heap.
    fill_heap = [(0, sequence, 0.0) for sequence in range(len(filled))]
    cost_heap = []
    placements = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        while fill_heap and fill_heap[0][0] - neg_length <= capacity:
            _, sequence, cost = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (cost, sequence))
        if cost_heap:
            cost, sequence = heapq.heappop(cost_heap)
        elif capacity - fill_heap[0][0] >= min(min_split_tokens, capacity):
            _, sequence, cost = heapq.heappop(fill_heap)
        else:
            cost, sequence = 0.0, len(filled)
            filled.append(0)

        length = min(-neg_length, capacity - filled[sequence])
        placements.append((document, start, length, sequence, filled[sequence]))
        filled[sequence] += length
        heapq.heappush(
            fill_heap,
            (filled[sequence], sequence, cost + length + attention * length**2),
        )
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, document, start + length))
    return np.array(placements, PLACEMENT_DTYPE)


def _iter_pool_chunks(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (pool, rows) for each pool. A pool skewed past `max_bytes` by duplicate rows is split into chunks."""

    def iter_runs() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_by_pool = {}
        for batch in batches:
            pools = batch["pool"].to_numpy()
            sizes = np.diff(Texts.of(batch["text"]).bounds) + _ROW_BYTES
            for pool_start, pool_end in pairwise(find_run_offsets(pools).tolist()):
                pool = int(pools[pool_start])
                byte_offsets = lengths_to_offsets(
                    sizes[pool_start:pool_end]
                ) + bytes_by_pool.get(pool, 0)
                chunk_ids, bytes_by_pool[pool] = (
                    byte_offsets[:-1] // max_bytes,
                    byte_offsets[-1],
                )
                for start, end in pairwise(find_run_offsets(chunk_ids).tolist()):
                    yield (pool, chunk_ids[start]), batch[
                        pool_start + start : pool_start + end
                    ]

    for (pool, _), parts in groupby(iter_runs(), key=lambda run: run[0]):
        yield pool, pa.Table.from_batches([part for _, part in parts])


def _build_piece_batches(
    placements: np.ndarray, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray
) -> Batches:
    doc_offsets = lengths_to_offsets(lengths)
    for chunk in (
        placements[part]
        for part in iter_chunk_slices(
            lengths_to_offsets(placements["length"]), _TOKENS_PER_BATCH
        )
    ):
        token_ids = ids.take(
            concat_ranges(
                doc_offsets[chunk["document"]] + chunk["start"], chunk["length"]
            )
        ).astype("<u4")
        columns = {
            "doc_id": doc_ids.take(chunk["document"]),
            "start": chunk["start"],
            "length": chunk["length"],
            "doc_tokens": lengths[chunk["document"]],
            "sequence_id": chunk["sequence"],
            "offset": chunk["offset"],
            "ids": to_binary_array(
                token_ids.view(np.uint8), 4 * lengths_to_offsets(chunk["length"])
            ),
        }
        yield pa.record_batch(columns)
