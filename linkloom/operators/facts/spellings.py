"""Normalize term spellings that differ only in case or in surrounding spaces and angle brackets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.facts import TRIPLE
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import with_group_aggregates


def is_well_formed() -> Column:
    """Check that all three terms are non-null and non-empty after trimming spaces and brackets. Never returns null."""
    return F.forall(
        F.array(*TRIPLE), lambda term: (_strip_brackets(term) != "").eqNullSafe(True)
    )


def respellings(facts: DataFrame) -> DataFrame:
    """Return (spelling, preferred) for each non-canonical spelling.

    The preferred spelling is the most frequent one with the same normalized form, with ties broken by sort order.
    """
    counts = (
        facts.select(F.explode(F.array(*TRIPLE)).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    preferred = F.min(F.struct((-F.col("count")).alias("rarity"), "spelling"))[
        "spelling"
    ]
    grouped = with_group_aggregates(
        counts.withColumn("form", _strip_brackets(F.lower("spelling"))),
        ["form"],
        preferred=preferred,
    )
    return grouped.filter("spelling != preferred").select("spelling", "preferred")


def normalize_terms(facts: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply spelling replacements and deduplicate the resulting triples.

    `n_rows` counts the input rows merged into each triple, and `n_respelled` counts those that were changed.
    """
    triples = facts.select(*TRIPLE, F.lit(False).alias("changed"))
    for position in TRIPLE:
        triples = skew_join(
            triples, replacements.toDF(position, "preferred"), position, "left"
        )
        updates = {
            position: F.nvl("preferred", position),
            "changed": F.expr("changed OR preferred IS NOT NULL"),
        }
        triples = triples.withColumns(updates).drop("preferred")
    return triples.groupBy(*TRIPLE).agg(
        F.count("*").alias("n_rows"), F.count_if("changed").alias("n_respelled")
    )


def _strip_brackets(term: Column) -> Column:
    return F.btrim(term, F.lit(" <>"))
