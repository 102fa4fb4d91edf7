"""Helpers for applying NumPy functions to a DataFrame by row, partition, group or bucket."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.arrays import to_binary_array, mix64, iter_chunk_slices, find_run_offsets
from linkloom.llm.texts import Texts
from linkloom.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, so batches are sliced to this size.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 15 * SLICE_BYTES

_SUM_BLOCK_SIZE = 1 << 13
_FAN_IN = 256


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class pickled by value, since executors may be unable to import it."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, because a task holds several off-heap copies."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def group_batches(batches: Batches, batches_per_table: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, for operations that benefit from processing more rows at once."""
    while chunk := list(islice(batches, batches_per_table)):
        yield pa.Table.from_batches(chunk)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their `text` in slices of about `slice_bytes` bytes. A longer text gets its own slice."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        for row_slice in iter_chunk_slices(texts.bounds, slice_bytes):
            yield batch[row_slice], texts[row_slice]


def apply_text_udf(
    column: str, func: Callable[[Texts], list[pa.Array]], schema: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF that returns a struct. No other column leaves the JVM."""
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    @F.arrow_udf(return_type)
    def compute(values: pa.Array) -> pa.Array:
        texts = Texts.of(values)
        results = (
            func(texts[row_slice])
            for row_slice in iter_chunk_slices(texts.bounds, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, field_names) for arrays in results]
        )

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    return compute.asNondeterministic()(F.col(column).cast("binary"))


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int, dtype: type
) -> np.ndarray:
    """Apply `func` to each partition and return the element-wise sum of the results, which must have length `size`.

    Executors sum the arrays block by block, using a two-level tree aggregation on large clusters, so the driver
    receives a single array regardless of the number of tasks.
    """
    schema = "block int, entries binary"

    def encode_blocks(blocks: dict[int, np.ndarray]) -> Batches:
        entries = [
            block.astype(dtype, copy=False).tobytes() for block in blocks.values()
        ]
        yield pa.record_batch(
            {
                "block": pa.array(blocks, pa.int32()),
                "entries": pa.array(entries, pa.binary()),
            }
        )

    def decode_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for start, entries in zip(
                batch["block"].to_pylist(), batch["entries"], strict=True
            ):
                yield start, np.frombuffer(entries.as_buffer(), dtype)

    def compute_blocks(batches: Batches) -> Batches:
        array = func(batches)
        blocks = (
            (start, array[start : start + _SUM_BLOCK_SIZE])
            for start in range(0, size, _SUM_BLOCK_SIZE)
        )
        yield from encode_blocks(
            {start: block for start, block in blocks if block.any()}
        )

    def sum_blocks(batches: Batches) -> Batches:
        totals = {}
        for start, block in decode_blocks(batches):
            totals[start] = totals.get(start, 0) + block
        yield from encode_blocks(totals)

    total = np.zeros(size, dtype)
    partial_sums = df.mapInArrow(compute_blocks, schema)
    if (n_groups := get_shuffle_partitions(df.sparkSession) // _FAN_IN) > 1:
        partial_sums = partial_sums.withColumn(
            "group", F.spark_partition_id() % n_groups
        )
        partial_sums = partial_sums.repartition("block", "group").mapInArrow(
            sum_blocks, schema
        )
    for start, block in decode_blocks(
        partial_sums.repartition("block")
        .mapInArrow(sum_blocks, schema)
        .toArrow()
        .to_batches()
    ):
        total[start : start + len(block)] = block
    return total


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by an integer `key`. The caller must limit the group size.

    Unlike `applyInArrow`, this avoids one Python call per group, which is costly with millions of small groups.
    """

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield from func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            elif pending and pending[-1][key][0] != batch[key][0]:
                yield from func(pa.concat_batches(pending))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        df.repartition(n_partitions, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def map_buckets(
    df: DataFrame,
    map_func: Callable[[Batches], Iterator[np.ndarray]],
    record_dtype: np.dtype,
    n_buckets: int,
    reduce_func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition the small records from `map_func` by their first field and apply `reduce_func` to each bucket.

    Records for the same bucket are packed into one binary row, which is much cheaper to shuffle than a row per record.
    """

    def pack_records(batches: Batches) -> Batches:
        for records in map_func(batches):
            bucket_ids = (
                mix64(records[record_dtype.names[0]].astype(np.uint64)) % n_buckets
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            offsets = find_run_offsets(bucket_ids[order])
            packed = to_binary_array(
                records.take(order).view(np.uint8), offsets * record_dtype.itemsize
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[offsets[:-1]]].view(np.int64),
                    "records": packed,
                }
            )

    def reduce_bucket(table: pa.Table) -> pa.Table:
        return reduce_func(
            np.concatenate(
                [Texts.of(chunk).data for chunk in table["records"].chunks]
            ).view(record_dtype)
        )

    return (
        df.mapInArrow(pack_records, "bucket long, records binary")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )
