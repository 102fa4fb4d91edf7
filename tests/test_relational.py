"""Tests for join, ranking and summary operators, including how their query plans handle key skew."""

import pytest
from pyspark.sql import functions as F

from linkloom.operators import joins
from linkloom.operators.ranking import (
    order_by_score_desc,
    add_row_numbers,
    top_per_group,
)
from linkloom.operators.summaries import (
    distribution,
    find_frequent_values,
    with_group_aggregates,
)
from tests.support import assert_rows_equal, get_final_plan, create_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(30_000, numPartitions=10)
    return ids_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_with_group_aggregates_splits_skewed_partition(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    agg_df = (
        with_group_aggregates(skewed, ["key"], n=F.count("*"))
        .groupBy("key")
        .agg(F.sum("n"), F.max("text"))
    )
    assert "skew=true" in get_final_plan(agg_df)
    assert agg_df.filter("key = 0").first()[1] == 10_000**2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(spark, how):
    left = create_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, x string"
    )
    right = create_df(
        spark, [(1, "p"), (1, "q"), (3, "r"), (None, "s")], "key int, y string"
    )
    assert_rows_equal(
        joins.skew_join(left, right, "key", how), left.join(right, "key", how)
    )


def test_joins_match_int_and_bigint_keys(spark):
    left = create_df(spark, [(1, "a")], "key int, x string")
    right = create_df(spark, [(1, "p")], "key bigint, y string")
    assert_rows_equal(joins.skew_join(left, right, "key"), [(1, "a", "p")])
    assert_rows_equal(joins.tiled_join(left, right, "key"), [(1, "a", "p")])


def test_tiled_join_distributes_hot_key_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 8)
    configure({"spark.sql.shuffle.partitions": "8"})
    left = create_df(
        spark,
        [(0, x) for x in range(90)] + [(1, 0), (1, 0), (None, 0)] + [(2, 0)] * 20,
        "key int, x int",
    )
    right = create_df(
        spark,
        [(0, y) for y in range(70)] + [(1, y) for y in range(20)] + [(None, 0)],
        "key int, y int",
    )
    joined_df = joins.tiled_join(left, right, "key")
    assert_rows_equal(joined_df, left.join(right, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("tile_rows", [2, 100])
def test_many_to_many_join_keeps_unmatched_rows_once(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    left = create_df(
        spark, [(key, x) for key in (0, 1, None) for x in range(5)], "key int, x int"
    )
    right = create_df(
        spark, [(key, y) for key in (0, 2, None) for y in range(5)], "key int, y int"
    )
    assert_rows_equal(
        joins.many_to_many_join(left, right, "key", keep_unmatched=True),
        left.join(right, "key", "left"),
    )


@pytest.mark.parametrize(
    ("n_left", "n_right", "value"), [(3000, 3000, "0L"), (100_000, 512, "id")]
)
def test_many_to_many_join_balances_duplicate_rows_and_asymmetric_skew(
    spark, configure, n_left, n_right, value
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    left = spark.range(n_left).selectExpr("id div 1000000 AS key", f"{value} AS x")
    right = spark.range(n_right).selectExpr("id div 1000000 AS key", f"{value} AS y")
    checksum = F.sum(F.hash("x", "y"))
    joined_df = joins.many_to_many_join(left, right, "key")
    _, counts, sums = zip(
        *joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), checksum)
        .collect(),
        strict=True,
    )
    assert (sum(counts), sum(sums)) == tuple(
        left.join(right, "key").agg(F.count("*"), checksum).first()
    )
    assert max(counts) < sum(counts) / 3


def test_tiled_self_join_emits_each_pair_once_in_consistent_order(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 8)
    configure({"spark.sql.shuffle.partitions": "4"})
    df = create_df(
        spark,
        [(key, x) for key, size in enumerate((40, 12, 3)) for x in range(size)],
        "key int, x int",
    )
    pairs_df = joins.tiled_self_join(df, "key", "x").selectExpr(
        "key", "first.x AS a", "second.x AS b"
    )
    expected = [
        (key, a, b)
        for key, size in enumerate((40, 12, 3))
        for b in range(size)
        for a in range(b + 1)
    ]
    assert_rows_equal(
        pairs_df.selectExpr("key", "least(a, b)", "greatest(a, b)"), expected
    )
    assert pairs_df.select("a", "b").distinct().count() == 40 * 41 / 2


def test_top_per_group_applies_group_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert "WindowGroupLimit" in get_final_plan(top_df).partition("Exchange")[2]
    assert_rows_equal(
        top_df.filter("key = 0").select("position", "id"), [(1, 29_997), (2, 29_994)]
    )


def test_scores_equal_to_nine_decimals_are_tied(spark):
    scores = [(0, "b", 0.1 + 0.2), (0, "a", 0.3), (0, "c", 0.300000002)]
    df = create_df(spark, scores, "key int, name string, score double")
    top_df = top_per_group(df, ["key"], order_by_score_desc("score", "name"), 3)
    assert_rows_equal(top_df.select("position", "name"), [(1, "c"), (2, "a"), (3, "b")])


def test_row_numbers_are_consecutive_across_partitions(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    texts = sorted(row.text for row in skewed.collect())
    assert_rows_equal(
        add_row_numbers(skewed, ["text"], "number").select("number", "text"),
        enumerate(texts),
    )


def test_distribution_handles_large_single_row_and_empty_inputs(spark):
    large, single, empty = (
        distribution(spark.range(n).selectExpr("double(id) AS x"), "x").first()
        for n in (10**5, 1, 0)
    )
    assert tuple(large) == pytest.approx(
        (10**5, 49_999.5, 28_867.66, 0, 25_000, 50_000, 75_000, 99_999), abs=11
    )
    assert tuple(single) == (1, 0, None, 0, 0, 0, 0, 0)
    assert tuple(empty) == (0, *[None] * 7)


def test_finds_frequent_values_in_long_tailed_data(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 450 THEN -2 WHEN id >= 29552 THEN -3 ELSE id END AS value"
    df = spark.range(30_000, numPartitions=7).selectExpr(value_expr)
    assert_rows_equal(
        find_frequent_values(df, "value", share=0.01), [(-1, 10_000), (-2, 300)]
    )
