"""Task-local scoring of vector pairs that share multiple terms, without shuffling the pairs.

Terms are integer-encoded, and each vector is one row of sparse arrays: `terms` (ascending), `roots` (the square roots
of its shares) and `xs` (its cosine coordinates). Each pair is assigned to its first shared term, the pivot. The
vectors containing a pivot are packed into blocks of bounded size, and a tile is a pair of blocks. Within a tile,
bitsets test 64 pairs at a time for shared terms before and after the pivot, so each pair is scored exactly once.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.arrays import (
    lengths_to_offsets,
    find,
    offsets_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    sums,
)
from linkloom.operators.summaries import with_group_aggregates
from linkloom.session import get_shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ENTRIES = 1 << 17

# Each vector counts as at least this many entries, which also bounds the number of vectors per block.
_MIN_ENTRIES = 32
_FILTER_BATCH_ENTRIES = 1 << 13
_COMPARE_BATCH_ENTRIES = 1 << 17


class Block:
    """Vectors containing a pivot term, sorted by that term's root. Vector `i`'s entries start at `bounds[i]`."""

    def __init__(self, holders: pa.StructArray, pivot: int):
        self.groups = holders.field("group")
        self.copies = holders.field("copies").to_numpy()
        arrays = [holders.field(name) for name in ("terms", "roots", "xs")]
        self.terms, self.roots, self.xs = (
            array.flatten().to_numpy() for array in arrays
        )
        self.bounds = lengths_to_offsets(arrays[0].value_lengths().to_numpy())
        self.pivots = np.flatnonzero(self.terms == pivot)


class Pairs(NamedTuple):
    """A batch of scored pairs, where `a` indexes the left block and `b` the right.

    `forwards` and `backwards` count the ordered pairs that each one represents in either direction.
    A pair's `score` is the sum of its `n_shared` root `products`.
    """

    a: np.ndarray
    b: np.ndarray
    forwards: np.ndarray
    backwards: np.ndarray
    score: np.ndarray
    cosine: np.ndarray
    n_shared: np.ndarray
    products: np.ndarray


class Tile:
    """The vector pairs between two blocks of the same pivot, or within a single block."""

    def __init__(self, left: Block, right: Block):
        self.left, self.right = left, right
        terms, term_indices = np.unique(right.terms, return_inverse=True)
        vector_indices = offsets_to_parent_indices(right.bounds)
        self._left_terms = find(terms, left.terms)
        self._right_entries = vector_indices * (len(terms) + 1) + term_indices
        # One bitset per term, with a bit per right vector. The last row is an empty sentinel for missing terms.
        self._holders = np.zeros((len(terms) + 1, len(right.copies) // 64 + 1), "<u8")
        np.bitwise_or.at(
            self._holders,
            (term_indices, vector_indices >> 6),
            _bit_mask(vector_indices),
        )

    def overlapping(self) -> Iterator[Pairs]:
        """Yield the pairs that share no term before the pivot and at least one after it."""
        for row_offset, shares_earlier, shares_later in self._sift():
            row, word = np.nonzero(pair_mask := shares_later & ~shares_earlier)
            set_bits = np.flatnonzero(
                np.unpackbits(pair_mask[row, word].view(np.uint8), bitorder="little")
            )
            a = row_offset + row[set_bits >> 6]
            b = word[set_bits >> 6] * 64 + (set_bits & 63)
            if self.left is self.right:
                a, b = a[a <= b], b[a <= b]
            suffix_lengths = self.left.bounds[a + 1] - self.left.pivots[a]
            for chunk in iter_chunk_slices(
                lengths_to_offsets(suffix_lengths), _COMPARE_BATCH_ENTRIES
            ):
                yield self._score(a[chunk], b[chunk], suffix_lengths[chunk])

    def least_single(self) -> float:
        """Return the minimum score among pairs that share only the pivot, or infinity if there are none."""
        right_roots = np.append(self.right.roots[self.right.pivots], np.inf)
        min_score = np.inf
        for row_offset, shares_earlier, shares_later in self._sift():
            pivot_only = ~(shares_earlier | shares_later)
            word = (pivot_only != 0).argmax(axis=1)
            bits = pivot_only[np.arange(len(word)), word]
            min_right_roots = right_roots[
                word * 64 + np.bitwise_count(~bits & (bits - 1))
            ]
            left_roots = self.left.roots[
                self.left.pivots[row_offset : row_offset + len(word)]
            ]
            min_score = np.fmin.reduce(left_roots * min_right_roots, initial=min_score)
        return min_score

    def _sift(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row offset, earlier bitsets, later bitsets) for each chunk of left vectors.

        The bitsets mark the right vectors that share a term with each left vector before and after the pivot.
        """
        left, terms = self.left, self._left_terms.copy()
        terms[left.pivots] = -1
        for chunk in iter_chunk_slices(
            lengths_to_offsets(np.diff(left.bounds).clip(min=_MIN_ENTRIES)),
            _FILTER_BATCH_ENTRIES,
        ):
            start, end = left.bounds[[chunk.start, chunk.stop]]
            segment_starts = (
                np.column_stack([left.bounds[chunk], left.pivots[chunk]]).ravel()
                - start
            )
            # If no term precedes the pivot, reduceat returns the pivot's row, mapped to the empty sentinel above.
            bitsets = np.bitwise_or.reduceat(
                self._holders[terms[start:end]], segment_starts
            )
            yield chunk.start, bitsets[0::2], bitsets[1::2]

    def _score(self, a: np.ndarray, b: np.ndarray, suffix_lengths: np.ndarray) -> Pairs:
        left, right = self.left, self.right
        left_entries = concat_ranges(left.pivots[a], suffix_lengths)
        right_vectors = np.repeat(b, suffix_lengths)
        terms = self._left_terms[left_entries]
        is_shared = (
            self._holders[terms, right_vectors >> 6] & _bit_mask(right_vectors) != 0
        )
        n_shared = sums(is_shared, lengths_to_offsets(suffix_lengths), np.int64)
        left_entries = left_entries[is_shared]
        offsets = lengths_to_offsets(n_shared)
        right_entries = np.searchsorted(
            self._right_entries,
            right_vectors[is_shared] * len(self._holders) + terms[is_shared],
        )

        products = left.roots[left_entries] * right.roots[right_entries]
        x = left.xs[left_entries]
        y = right.xs[right_entries]
        norm_products = np.sqrt(sums(x * x, offsets)) * np.sqrt(sums(y * y, offsets))
        cosine = np.divide(
            sums(x * y, offsets),
            norm_products,
            out=np.ones(len(a)),
            where=norm_products > 0,
        ).clip(max=1)
        forward_counts = left.copies[a] * right.copies[b]
        backward_counts = forward_counts * (a != b) if left is right else forward_counts
        return Pairs(
            a,
            b,
            forward_counts,
            backward_counts,
            sums(products, offsets).clip(max=1),
            cosine,
            n_shared,
            products,
        )


def map_tiles(
    holders: DataFrame, func: Callable[[Tile], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `func` to every tile of each `pivot`.

    Each row of `holders` represents `copies` identical vectors in one `group`. It contains the sparse arrays, the
    `root` of its pivot, and a hash, `draw`, that assigns it to a block.
    """
    n_entries = F.sum(F.greatest(F.size("terms"), F.lit(_MIN_ENTRIES)))
    with_block_counts = with_group_aggregates(
        holders, ["pivot"], extent=F.ceil(n_entries / BLOCK_ENTRIES)
    )
    packed = F.sort_array(
        F.collect_list(
            F.struct("root", "draw", "group", "copies", "terms", "roots", "xs")
        )
    )
    blocks = with_block_counts.groupBy(
        "pivot", "extent", F.pmod("draw", "extent").alias("block")
    ).agg(packed.alias("holders"))
    tiles = blocks.withColumn("other", F.expr("explode(sequence(0, extent - 1))"))
    tiles = tiles.selectExpr(
        "pivot",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "holders",
    )

    def process_tile(table: pa.Table) -> pa.Table:
        tile_blocks = [
            Block(block.values, table["pivot"][0].as_py()) for block in table["holders"]
        ]
        return func(Tile(tile_blocks[0], tile_blocks[-1]))

    # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce the partitions.
    tiles = tiles.repartition(
        get_shuffle_partitions(holders.sparkSession), "pivot", "low", "high"
    )
    return tiles.groupBy("pivot", "low", "high").applyInArrow(process_tile, schema)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
