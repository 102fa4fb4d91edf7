"""Aggregations over count-log records (site, page, hits).

All of them use map-side partial aggregation, so a site or prefix that accounts for most of the log does not
cause shuffle skew.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.text import prefix_of
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import top_per_group


def aggregate_by_site(records: DataFrame) -> DataFrame:
    """Return line counts and total hits per site as (site, prefix, n_lines, total). Supports streaming input."""
    totals = records.groupBy("site").agg(
        F.count("*").alias("n_lines"), F.sum("hits").alias("total")
    )
    return totals.select("site", prefix_of("site").alias("prefix"), "n_lines", "total")


def aggregate_by_prefix(site_totals: DataFrame) -> DataFrame:
    """Roll up site totals to (prefix, n_lines, total)."""
    return site_totals.groupBy("prefix").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("total").alias("total")
    )


def aggregate_by_hour(records: DataFrame, late_hours: int = 3) -> DataFrame:
    """Count lines, hits and late-arriving lines per prefix and hour of `logged_hour`. Supports streaming input."""
    logged_hour = F.col("logged_hour")
    is_late = F.col("received_at") > logged_hour + F.make_dt_interval(
        hours=F.lit(late_hours)
    )
    return (
        records.filter(logged_hour.isNotNull())
        .groupBy(
            F.to_date(logged_hour).alias("day"),
            F.hour(logged_hour).alias("hour"),
            prefix_of("site").alias("prefix"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("hits").alias("total"),
            F.count_if(is_late).alias("n_late"),
        )
    )


def aggregate_daily_page_hits(records: DataFrame) -> DataFrame:
    """Return total hits as (day, site, page, total), where `day` is the date of `logged_hour`."""
    return records.groupBy(F.to_date("logged_hour").alias("day"), "site", "page").agg(
        F.sum("hits").alias("total")
    )


def spikes(
    daily: DataFrame, lookback_days: int, min_total: int, factor: float
) -> DataFrame:
    """Return daily totals that are at least `min_total` and at least `factor` times their `baseline`.

    The baseline is the page's mean over the preceding `lookback_days`, counting only days on which anything was
    logged. A day with no logged days in its lookback window has no spikes. The comparison uses exact arithmetic.
    Each window partition holds at most one row per day.
    """
    window = Window.orderBy(F.unix_date("day")).rangeBetween(-lookback_days, -1)
    day_counts = (
        daily.select("day")
        .distinct()
        .withColumn("n_days", F.count("*").over(window))
        .filter("n_days > 0")
    )
    prior_total = F.nvl(
        F.sum("total").over(window.partitionBy("site", "page")), F.lit(0)
    )
    candidates = skew_join(
        daily.withColumn("earlier", prior_total).filter(F.col("total") >= min_total),
        day_counts,
        "day",
    )

    total, prior_total = (
        F.col(name).cast("decimal(19, 0)") for name in ("total", "earlier")
    )
    numerator, denominator = Fraction(str(factor)).as_integer_ratio()
    spikes_df = candidates.filter(
        total * F.col("n_days") * denominator >= prior_total * numerator
    )
    return spikes_df.selectExpr(
        "day", "site", "page", "total", "earlier / n_days AS baseline"
    )


def top_pages(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` pages by hits for each prefix, along with the prefix's total hits."""
    pages = records.groupBy(prefix_of("site").alias("prefix"), "page").agg(
        F.sum("hits").alias("total")
    )
    top_k = top_per_group(pages, ["prefix"], [F.desc("total"), "page"], k)
    totals = pages.groupBy("prefix").agg(F.sum("total").alias("prefix_total"))
    return top_k.join(totals, "prefix").select(
        "prefix", "position", "page", "total", "prefix_total"
    )


def estimate_traffic_stats(records: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each prefix's line count, approximate distinct page count, and approximate median and p99 hits.

    Uses bounded-size sketches built in a single scan. At 14 bits the typical page count error is 0.8%.
    """
    # Hash the page first, because the HLL sketch ignores empty strings.
    n_pages = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("page"), precision_bits)
    )
    stats = records.groupBy(prefix_of("site").alias("prefix")).agg(
        F.count("*").alias("n_lines"),
        n_pages.alias("n_pages"),
        F.percentile_approx("hits", [0.5, 0.99], 2_000).alias("hits"),
    )
    return stats.withColumns(
        {"p50_hits": F.col("hits")[0], "p99_hits": F.col("hits")[1]}
    ).drop("hits")
