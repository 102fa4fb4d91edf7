"""Vectors packed as many terms per row, which is much cheaper to store and shuffle than one row per weight."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import arrays
from linkloom.operators.joins import skew_join
from linkloom.scratch import Staged, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedVectors:
    """Vectors read once and staged as (item, entries) rows, with one (term, weight) entry per weight.

    `narrow` has one packed row per vector with at most `most_terms` terms. `wide` has the remaining vectors in long
    format, or is None if there are none. `rows` has all vectors in long format.

    The input need not be sorted. A vector whose rows are already contiguous is packed without a shuffle.
    """

    def __init__(self, vectors: DataFrame, most_terms: int):
        entries = vectors.select("item", F.struct("term", "weight").alias("entries"))
        schema = entries.withColumn("entries", F.array("entries")).schema
        chunks = stage(entries.mapInArrow(partial(_pack_batches, most_terms), schema))
        self.rows = _unpack_entries(chunks)

        is_wide = (F.sum(F.size("entries")) > most_terms).alias("is_wide")
        item_stats = chunks.groupBy("item").agg(F.count("*").alias("n_pieces"), is_wide)
        wide_or_split = Staged(
            item_stats.filter("is_wide OR n_pieces > 1"), n_wide=F.count_if("is_wide")
        )

        def get_chunks(items: DataFrame) -> DataFrame:
            return skew_join(chunks, items.select("item"), "item", "left_semi")

        self.narrow = chunks
        if wide_or_split.count:
            split_chunks = get_chunks(wide_or_split.rows.filter("NOT is_wide"))
            merged = split_chunks.groupBy("item").agg(
                F.flatten(F.collect_list("entries"))
            )
            self.narrow = stage(
                skew_join(
                    chunks, wide_or_split.rows.select("item"), "item", "left_anti"
                ).union(merged)
            )
        self.wide = (
            _unpack_entries(get_chunks(wide_or_split.rows.filter("is_wide")))
            if wide_or_split.measured["n_wide"]
            else None
        )


def _unpack_entries(chunks: DataFrame) -> DataFrame:
    return chunks.select("item", F.inline("entries"))


def _pack_batches(
    most_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of the same item into chunks of at most `most_terms` entries, one row per chunk.

    The last chunk of each batch is carried over, since it may continue in the next batch.
    """

    def pack(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        columns = [
            rows["item"].take(offsets[:-1]),
            arrays.lists(rows["entries"], offsets),
        ]
        return pa.record_batch(columns, rows.schema.names)

    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        run_offsets = np.flatnonzero(
            np.r_[True, _may_differ_from_previous(rows["item"]), True]
        )
        chunk_starts = np.flatnonzero(
            arrays.concat_ranges(0, np.diff(run_offsets)) % max(most_terms, 1) == 0
        )
        yield pack(rows, chunk_starts)
        carryover = [rows.slice(chunk_starts[-1])]
    for rows in carryover:
        yield pack(rows, np.array([0, len(rows)]))


def _may_differ_from_previous(values: pa.Array) -> np.ndarray:
    """Return a flag for each value after the first, False only if it is known to equal the previous value."""
    if pa.types.is_struct(values.type):
        return np.any(
            [_may_differ_from_previous(field) for field in values.flatten()], axis=0
        )
    if pa.types.is_nested(values.type):
        return np.ones(len(values) - 1, bool)
    return (
        pc.not_equal(values[1:], values[:-1])
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
