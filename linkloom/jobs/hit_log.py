"""Hit log reports: aggregate totals and spike detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.output import OutputWriter, Results
from linkloom.operators import hits
from linkloom.scratch import stage
from linkloom.sources.feeds import HITS


def roll_up_hits(
    spark: SparkSession, log: str, output: str, *, strict: bool = False
) -> Results:
    """Aggregate a space-delimited hit log by site and by prefix.

    Writes `sites` and `prefixes`. The prefix totals are rolled up from `sites` rather than from the raw log.
    """
    writer = OutputWriter(spark, output, strict)
    site_totals = writer.write(
        "sites", hits.aggregate_by_site(writer.load(HITS, log, "site", "hits"))
    )
    writer.write("prefixes", hits.aggregate_by_prefix(site_totals))
    return writer.results


def report_spikes(
    lines: DataFrame,
    output: str,
    *,
    days: int = 7,
    least_total: int = 100,
    factor: float = 5.0
) -> Results:
    """Detect pages whose daily hits spike above their trailing mean over the previous `days` days.

    Reads archived lines with their `logged_hour`. Writes the `daily` totals for all pages, the `spikes`, and
    the malformed or undated lines as `rejected`.
    """
    writer = OutputWriter(lines.sparkSession, output)
    reason = F.coalesce("reason", F.when(F.col("logged_hour").isNull(), "undated"))
    parsed = stage(
        HITS.parse(lines).withColumns(
            {"reason": reason, "line": F.when(reason.isNotNull(), F.col("line"))}
        )
    )
    rejected_df = parsed.filter("reason IS NOT NULL").drop(*HITS.names)
    valid_df = parsed.filter("reason IS NULL")
    writer.write_all(
        {"rejected": rejected_df, "daily": hits.aggregate_daily_page_hits(valid_df)}
    )
    writer.write(
        "spikes", hits.spikes(writer.results["daily"], days, least_total, factor)
    )
    return writer.results
