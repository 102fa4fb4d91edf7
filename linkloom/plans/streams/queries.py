"""Queries that return each stream's final result after replaying all archived lines.

The archive is replayed in arrival order. The stream stops after each batch and restarts from its
checkpoint for the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.facts.queries import COUNTRY, PLAYS_FOR
from linkloom.scratch import create_scratch_folder
from linkloom.sources.archive import split_into_batches
from linkloom.sources.tables import read_table
from linkloom.streaming.base import LineStream
from linkloom.streaming.facts import NewFacts, PatternMatches
from linkloom.streaming.hits import HourlyHits, SiteTotals
from linkloom.streaming.links import LinkComponents, LinkDegrees
from linkloom.streaming.social import NeighborMeanAge
from linkloom.streaming.topics import TopicSuccessors

NUM_REPLAY_BATCHES = 2


def stream_site_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return running hit totals per site."""
    return _replay_archive(spark, tables, "hit_lines", SiteTotals)


def stream_hourly_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly hit totals per site prefix, corrected for late-arriving files."""
    return _replay_archive(spark, tables, "hit_lines", HourlyHits)


def stream_new_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated incoming triples that are not already in the stored facts."""
    return _replay_archive(
        spark, tables, "fact_lines", NewFacts, read_table(spark, tables, "facts")
    )


def stream_pattern_matches(
    spark: SparkSession, tables: str, country: str = COUNTRY
) -> DataFrame:
    """Return the players of clubs in `country`, emitting each match once both of its facts have arrived."""
    matches = _replay_archive(
        spark,
        tables,
        "fact_lines",
        PatternMatches,
        PLAYS_FOR,
        ("?club", "<isLocatedIn>", country),
    )
    return matches.selectExpr(
        "first_line_id AS plays_line_id",
        "second_line_id AS located_line_id",
        "club",
        "player",
    )


def stream_link_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's out-degree and in-degree over the streamed links."""
    return _replay_archive(spark, tables, "link_lines", LinkDegrees)


def stream_link_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored graph's connected components, incrementally merged by the streamed links."""
    return _replay_archive(
        spark, tables, "link_lines", LinkComponents, read_table(spark, tables, "links")
    )


def stream_neighbor_mean_age(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stored person's mean neighbor age over the streamed contacts."""
    return _replay_archive(
        spark,
        tables,
        "social_lines",
        NeighborMeanAge,
        read_table(spark, tables, "persons"),
    ).drop("age_sum")


def stream_topic_successors(spark: SparkSession, tables: str) -> DataFrame:
    """Return each topic's next-year successor, updated as a model export arrives in batches."""
    return _replay_archive(spark, tables, "model_lines", TopicSuccessors)


def _replay_archive(
    spark: SparkSession,
    tables: str,
    archive_table: str,
    stream_cls: type[LineStream],
    *args,
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream").path
    stream = stream_cls(spark, f"{folder}/inbox", f"{folder}/home", *args)
    return stream.replay(
        split_into_batches(read_table(spark, tables, archive_table), NUM_REPLAY_BATCHES)
    )
