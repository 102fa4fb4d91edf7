"""Queries that validate raw feeds and parse their files into typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.summaries import union_by_name
from linkloom.scratch import create_scratch_folder
from linkloom.sources import feeds
from linkloom.sources.archive import restore_text
from linkloom.sources.formats import LineFormat, discover_json_schema
from linkloom.sources.tables import read_table

DELIMITED_ARCHIVES = {
    feeds.HITS: "hit_lines",
    feeds.FACTS: "fact_lines",
    feeds.LINKS: "link_lines",
    feeds.PERSONS: "social_lines",
    feeds.CONTACTS: "social_lines",
}


def delimited_feed_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return every line of the delimited feeds that would fail a strict load, with the rejection reason."""
    rejects = union_by_name(
        feed.rejects(read_table(spark, tables, table)).withColumn(
            "feed", F.lit(feed.feed)
        )
        for feed, table in DELIMITED_ARCHIVES.items()
    )
    return rejects.select("feed", "line_id", "line", "reason")


def json_schema_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the fields and value types of each JSON Lines feed, reporting type conflicts and corrupt lines."""
    return discover_json_schema(read_table(spark, tables, "model_lines"))


def scan_count_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid records from the hit log."""
    return _load_archived_feed(spark, tables, "hit_lines", feeds.HITS)


def scan_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Read the triples from the raw dump, including duplicates."""
    return _load_archived_feed(spark, tables, "fact_lines", feeds.FACTS)


def scan_edge_list(spark: SparkSession, tables: str) -> DataFrame:
    """Read the links feed, including duplicates."""
    return _load_archived_feed(spark, tables, "link_lines", feeds.LINKS)


def scan_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Read the persons feed and drop exact duplicates. An ID may still have several versions."""
    return _load_archived_feed(spark, tables, "social_lines", feeds.PERSONS).distinct()


def scan_property_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Read the contacts feed and drop exact duplicates."""
    return _load_archived_feed(spark, tables, "social_lines", feeds.CONTACTS).distinct()


def scan_json(spark: SparkSession, tables: str) -> DataFrame:
    """Read the papers from the topic model feed."""
    return _load_archived_feed(spark, tables, "model_lines", feeds.PAPERS)


def _load_archived_feed(
    spark: SparkSession, tables: str, archive_table: str, feed: LineFormat
) -> DataFrame:
    files = restore_text(read_table(spark, tables, archive_table), feed)
    return feed.load(
        spark, files, quarantine=create_scratch_folder(spark, "rejected").path
    )
