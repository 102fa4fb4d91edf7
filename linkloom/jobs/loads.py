"""Incrementally load batches of raw lines (line_id, received_at, line, ...) into stored tables.

Each job maintains its target table, and a `rejected` table of malformed lines, under `store`. Every change is a
single atomic commit and the jobs are idempotent, so they can be interrupted at any point and rerun. The `initial`
rows seed a table that does not exist yet and are ignored afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.periods import is_year
from linkloom.operators.facts import TRIPLE
from linkloom.operators.ranking import first_per_group
from linkloom.operators.social.property_graph import deduplicate_vertices
from linkloom.operators.topics.model import clean_weights
from linkloom.scratch import stage
from linkloom.sources.commits import CommitTable, KeyedTable, PartitionOverwriteTable
from linkloom.sources.feeds import FACTS, HITS, PERSONS, WEIGHTS
from linkloom.sources.formats import LineFormat
from linkloom.sources.tables import SCHEMAS


def load_hits(lines: DataFrame, store: str) -> DataFrame:
    """Append hit log lines to a typed table partitioned by day, and return the table.

    Previously loaded lines are skipped by `line_id`; the lookup is pruned to the batch's date range.
    """
    _quarantine_rejects(lines, HITS, store)
    day = F.col("day")
    dated_lines = lines.withColumn("day", F.to_date("logged_hour"))
    records = HITS.records(dated_lines, "line_id", "day")
    table = CommitTable(
        lines.sparkSession, f"{store}/hits", records.schema, partition="day"
    )
    if table.commits():
        min_day, max_day = dated_lines.agg(F.min(day), F.max(day)).first()
        records = records.join(
            table.read().filter(day.between(min_day, max_day) | day.isNull()),
            "line_id",
            "left_anti",
        )
    table.commit(records.hint("rebalance", "day"))
    return table.read()


def merge_facts(initial: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Insert incoming triples that are not yet in the fact table, and return the table.

    `origin` is 'stored' for initial facts, 'delivered' for facts added by a batch, and 'both' for initial facts
    that also appear in this batch.
    """
    table = CommitTable(
        lines.sparkSession, f"{store}/facts", f"{SCHEMAS['facts']}, origin string"
    )
    table.commit(
        initial.select(*TRIPLE)
        .dropna()
        .distinct()
        .withColumn("origin", F.lit("stored")),
        number=0,
    )
    _quarantine_rejects(lines, FACTS, store)

    incoming_df = stage(FACTS.records(lines).distinct())
    table.commit(
        incoming_df.join(table.read(), [*TRIPLE], "left_anti").withColumn(
            "origin", F.lit("delivered")
        )
    )
    flagged_df = table.read().join(
        incoming_df.withColumn("in_delivery", F.lit(True)), [*TRIPLE], "left"
    )
    in_both = (F.col("origin") == "stored") & F.col("in_delivery")
    return flagged_df.select(
        *TRIPLE, F.when(in_both, "both").otherwise(F.col("origin")).alias("origin")
    )


def upsert_persons(initial: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Upsert the latest incoming record for each person, and return the full table.

    Each row is versioned by its source line, so a late-arriving older batch cannot overwrite newer data.
    `action` is the change relative to the initial persons: 'inserted', 'updated' or 'unchanged'.
    """
    version_cols = ["received_at", "line_id"]
    schema = f"{SCHEMAS['persons']}, version struct<received_at: timestamp_ntz, line_id: bigint>"
    table = KeyedTable(
        lines.sparkSession, f"{store}/persons", schema, key=["person_id"]
    )
    table.commit(
        deduplicate_vertices(initial).withColumn("version", F.lit(None)), number=0
    )
    _quarantine_rejects(lines, PERSONS, store)

    incoming_df = PERSONS.records(lines, *version_cols).select(
        *PERSONS.names, F.struct(*version_cols).alias("version")
    )
    latest_df = first_per_group(incoming_df, ["person_id"], [F.desc("version")])
    applied_versions = table.read().select(
        "person_id", F.col("version").alias("applied")
    )
    table.commit(
        latest_df.join(applied_versions, "person_id", "left").filter(
            "applied IS NULL OR applied < version"
        )
    )

    person_struct = F.struct(*PERSONS.names)
    joined_df = table.read().join(
        table.read(as_of=0).select("person_id", person_struct.alias("before")),
        "person_id",
        "left",
    )
    action = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") == person_struct, "unchanged"
    )
    return joined_df.select(*PERSONS.names, action.otherwise("updated").alias("action"))


def replace_periods(initial: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Overwrite the topic model partitions for the periods present in an export, and return the model.

    Partitions for other periods are neither read nor rewritten.
    """
    period = F.col("period")
    # Periods are free text and may not be valid directory names, so hash any that are not years.
    partition_key = F.when(is_year(period), period).otherwise(F.md5(period))

    def prepare_weights(weights: DataFrame, origin: str) -> DataFrame:
        df = clean_weights(weights).withColumns(
            {"origin": F.lit(origin), "period_key": partition_key}
        )
        return df.hint("rebalance", "period_key")

    initial_df = prepare_weights(initial, "stored")
    table = PartitionOverwriteTable(
        lines.sparkSession,
        f"{store}/weights",
        initial_df.schema,
        partition="period_key",
    )
    table.commit(initial_df, number=0)
    _quarantine_rejects(lines, WEIGHTS, store)
    table.commit(prepare_weights(WEIGHTS.records(lines), "delivered"))
    return table.read().drop("period_key")


def _quarantine_rejects(lines: DataFrame, line_format: LineFormat, store: str) -> None:
    rejected_df = line_format.rejects(lines)
    table = CommitTable(
        lines.sparkSession, f"{store}/rejected/{line_format.feed}", rejected_df.schema
    )
    table.commit(rejected_df.join(table.read(), "line_id", "left_anti"))
