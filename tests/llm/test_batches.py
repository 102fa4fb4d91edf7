"""Tests for the helpers that apply NumPy functions to batches of Spark rows."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_groups,
    sum_over_partitions,
)
from linkloom.llm.texts import ALPHANUMERIC, Texts
from tests.support import assert_rows_equal


@given(st.lists(st.none() | st.text("aB0é _\n", max_size=40)))
def test_tokenization_respects_text_boundaries_and_hashes_by_content(strings):
    words = Texts.of(pa.array(["skipped", *strings], pa.string())[1:]).words(
        ALPHANUMERIC
    )
    expected = [re.findall("[^ _\n]+", (text or "").lower()) for text in strings]
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    assert (tokens, np.diff(words.bounds).tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes(), strict=True)))
    )


@pytest.mark.parametrize("partitions", ["2", "600"])
def test_sums_arrays_with_one_or_two_aggregation_levels(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    total = sum_over_partitions(
        spark.range(5, numPartitions=5), lambda _: np.arange(20_000), 20_000, np.int64
    )
    assert np.array_equal(total, 5 * np.arange(20_000))


def test_limits_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "1g")
    limit_arrow_batch_size(spark)
    configured_value = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    limit_arrow_batch_size(spark)
    assert (configured_value, spark.conf.get(config_key)) == ("1g", str(BATCH_BYTES))


def test_map_groups_never_splits_a_group_across_batches(spark, configure):
    def count_by_key(batch: pa.RecordBatch):
        yield pa.record_batch(
            list(np.unique(batch["key"], return_counts=True)), ["key", "n"]
        )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    df = spark.range(100).selectExpr("floor(sqrt(id)) AS key")
    assert_rows_equal(
        map_groups(df, "key", count_by_key, "key long, n long"),
        [(key, 2 * key + 1) for key in range(10)],
    )
