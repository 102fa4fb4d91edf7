"""Summary statistics for a table or its groups."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import skew_join
from linkloom.scratch import Staged


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_counts(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames of counts into one row, using 0 for a sum or maximum over empty input."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in unioned.columns)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row with a join, since a window would put each group in a single task.

    Rows with a null key are dropped.
    """
    per_group = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(df, per_group, keys)


def distribution(
    df: DataFrame, column: str, accuracy: int = 10_000, **extra_aggs: Column
) -> DataFrame:
    """Return one row with a column's exact count, mean, stddev, min and max, approximate quartiles and any `extra_aggs`.

    Each quartile is a value from the column with a rank error of at most `n / accuracy`.
    """
    stats = df.agg(
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("stddev"),
        F.min(column).alias(f"min_{column}"),
        F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
        F.max(column).alias(f"max_{column}"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    quartiles = (
        F.get("quartiles", index).alias(name)
        for index, name in enumerate(["p25", "p50", "p75"])
    )
    return stats.select(
        "n", "mean", "stddev", f"min_{column}", *quartiles, f"max_{column}", *extra_aggs
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that occur in at least `share` of the rows (heavy hitters), with their exact `n_rows`.

    The first pass counts rows in a fixed number of hash buckets. A frequent value must be in a frequent
    bucket, of which there are at most `1 / share`, so the second pass counts only the values in those
    buckets. This keeps most of the long tail of rare values out of the shuffle.
    """
    bucketed = df.select(
        column, F.pmod(F.xxhash64(column), math.ceil(32 / share)).alias("_bucket")
    )
    sketch = Staged(
        bucketed.groupBy("_bucket").agg(F.count("*").alias("n_rows")),
        total=F.sum("n_rows"),
    )
    is_frequent = F.col("n_rows") >= share * (sketch.measured["total"] or 0)
    candidates = bucketed.join(
        F.broadcast(sketch.rows.filter(is_frequent)), "_bucket", "left_semi"
    )
    return (
        candidates.groupBy(column).agg(F.count("*").alias("n_rows")).filter(is_frequent)
    )
