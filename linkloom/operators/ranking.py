"""Top-k selection and row numbering that avoid sending a whole group or table through a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import round_for_ranking
from linkloom.scratch import stage

SortOrder = Sequence[Column | str]


def order_by_score_desc(score_col: str, *tiebreakers: str) -> SortOrder:
    """Return a sort order: descending by score rounded to nine decimals, then ascending by `tiebreakers`."""
    return [round_for_ranking(F.col(score_col)).desc(), *tiebreakers]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    For `k` below 1000 Spark also applies the limit before the shuffle (`WindowGroupLimit`), so
    even a very large group shuffles only `k` rows from each input task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group according to `order`."""
    return top_per_group(df, keys, order, 1).drop("position")


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows overall, with a 1-based `position`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def add_row_numbers(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers following `order`, which must have no ties.

    After a range sort, each partition is numbered independently. Per-partition row counts then give
    the offsets that convert those local numbers to global ones.
    """
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    ordered = stage(df.orderBy(*order).withColumns(id_columns))
    partition_stats = (
        ordered.groupBy("_partition").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets, running_total = {}, 0
    for partition, min_id, count in sorted(partition_stats):
        offsets[partition] = running_total - min_id
        running_total += count
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    return ordered.select(
        *df.columns,
        F.expr(f"_serial + array({offsets_sql})[_partition]").alias(output_col),
    )
