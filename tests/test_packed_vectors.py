"""Tests that vector packing is lossless and the similarity join is exact, regardless of row order or batching."""

import random

import pytest

from linkloom.operators.vectors import threshold
from linkloom.operators.vectors.packed import PackedVectors
from tests import naive
from tests.support import assert_rows_equal, create_df, collect_rows

LONG_FORMAT_SCHEMA = "item bigint, term string, weight double"


@pytest.fixture(autouse=True)
def tiny_batches(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


@pytest.mark.parametrize("scattered", [False, True])
def test_packs_narrow_vectors_into_one_row_and_keeps_wide_vectors_in_long_format(
    spark, scattered
):
    rows = [
        (item, str(term), term + 1.0) for item in range(1, 25) for term in range(item)
    ]
    if scattered:
        random.Random(1).shuffle(rows)
    packed = PackedVectors(create_df(spark, rows, LONG_FORMAT_SCHEMA), 10)
    assert_rows_equal(packed.rows, rows)
    assert_rows_equal(
        packed.narrow.selectExpr("item", "size(entries)"),
        [(item, item) for item in range(1, 11)],
    )
    assert_rows_equal(
        packed.narrow.selectExpr("item", "inline(entries)").union(packed.wide), rows
    )


def test_supports_array_item_keys(spark):
    rows = [([1], "x", 0.6), ([1], "y", 0.8), ([2], "y", 1.0)]
    vectors_df = create_df(spark, rows, "item array<int>, term string, weight double")
    assert_rows_equal(
        threshold.ThresholdSimilarityJoin(vectors_df, 0.8).links, [([1], [2], 0.8)]
    )


def test_empty_input_returns_no_pairs(spark):
    assert (
        collect_rows(
            threshold.ThresholdSimilarityJoin(
                create_df(spark, [], LONG_FORMAT_SCHEMA), 0.9
            ).pairs()
        )
        == []
    )


def test_handles_term_hash_collisions(spark):
    terms_df = spark.range(300_000).selectExpr(
        "md5(string(id)) AS term", "hash(md5(string(id))) AS hash"
    )
    x, y = (
        terms_df.groupBy("hash")
        .agg({"term": "collect_list"})
        .toDF("hash", "all")
        .filter("size(all) = 2")
        .first()["all"]
    )
    rows = [
        (0, x, 1.0),
        (1, y, 1.0),
        (2, x, 0.6),
        (2, y, 0.8),
        (3, x, 0.8),
        (3, y, 0.6),
    ]
    assert_rows_equal(
        threshold.ThresholdSimilarityJoin(
            create_df(spark, rows, LONG_FORMAT_SCHEMA), 0.9
        ).links,
        [(2, 3, 0.96)],
    )


def test_similarity_join_is_exact_when_frequent_terms_exceed_lookup_limit(
    spark, monkeypatch
):
    for name, value in {
        "BANDED_TERMS": 3,
        "RARE_HOLDERS": 2,
        "PACKED_TERMS": 4,
        "WEIGHTS_AT_ONCE": 6,
    }.items():
        monkeypatch.setattr(threshold, name, value)
    rng = random.Random(2)
    term_sets = (rng.sample("abcdefgh", rng.randint(1, 6)) for _ in range(80))
    unit_vectors = {
        item: naive.unit({term: rng.uniform(1, 3) for term in terms})
        for item, terms in enumerate(term_sets)
    }
    rows = [
        (item, *entry)
        for item, vector in unit_vectors.items()
        for entry in vector.items()
    ]
    rng.shuffle(rows)
    expected = [
        row
        for row in naive.matrix(unit_vectors, unit_vectors)
        if round(row[2], 9) >= 0.8
    ]
    assert_rows_equal(
        threshold.ThresholdSimilarityJoin(
            create_df(spark, rows, LONG_FORMAT_SCHEMA), 0.8
        ).pairs(),
        expected,
    )
