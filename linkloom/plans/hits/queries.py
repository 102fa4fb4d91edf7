"""Queries that load and aggregate the hourly hit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import field_at
from linkloom.jobs.hit_log import report_spikes, roll_up_hits
from linkloom.jobs.loads import load_hits
from linkloom.operators import hits
from linkloom.operators.summaries import union_by_name
from linkloom.scratch import create_scratch_folder
from linkloom.sources.archive import restore_text
from linkloom.sources.feeds import HITS
from linkloom.sources.tables import read_table


def hit_log_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Run the rollup job on the archived log and return total hits per site and per site prefix."""
    log = restore_text(read_table(spark, tables, "hit_lines"), HITS)
    results = roll_up_hits(spark, log, create_scratch_folder(spark, "report").path)
    return union_by_name(
        results[table].select(
            F.lit(level).alias("level"), F.col(level).alias("name"), "total"
        )
        for level, table in (("site", "sites"), ("prefix", "prefixes"))
    )


def page_spike_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pages whose daily hits reach both 100 and five times their mean over the preceding week."""
    return report_spikes(
        read_table(spark, tables, "hit_lines"),
        create_scratch_folder(spark, "report").path,
    )["spikes"]


def hit_records_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the log into a typed table partitioned by day, and read it back."""
    return load_hits(
        read_table(spark, tables, "hit_lines"),
        create_scratch_folder(spark, "store").path,
    )


def top_pages_per_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most requested pages for each site prefix."""
    return hits.top_pages(HITS.records(read_table(spark, tables, "hit_lines")), k=10)


def distinct_pages_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct page count and the median and 99th-percentile hits per line for each site prefix."""
    return hits.estimate_traffic_stats(
        HITS.records(read_table(spark, tables, "hit_lines"))
    )


def hit_field_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fourth field of 100 arbitrary lines, to preview a large log without a full scan."""
    extra = field_at(F.col("line"), HITS.separator, HITS.names.index("extra"))
    return (
        read_table(spark, tables, "hit_lines")
        .limit(100)
        .select("line_id", extra.alias("extra"))
    )
