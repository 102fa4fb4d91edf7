"""Knowledge graph profiling: statistics per predicate, per predicate pair and per subject."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.facts import TRIPLE
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import first_per_group
from linkloom.scratch import stage


def predicate_profile(facts: DataFrame) -> DataFrame:
    """Return each predicate's row count, distinct counts, multi-valued subject count and most frequent object."""
    distinct_facts = stage(facts.groupBy(*TRIPLE).agg(F.count("*").alias("n_rows")))
    subjects = distinct_facts.groupBy("predicate", "subject").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n")
    )
    objects = distinct_facts.groupBy("predicate", "object").agg(F.count("*").alias("n"))

    subject_stats = subjects.groupBy("predicate").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_facts"),
        F.count("*").alias("n_subjects"),
        F.count_if(F.col("n") > 1).alias("n_multi_valued"),
    )
    object_stats = objects.groupBy("predicate").agg(F.count("*").alias("n_objects"))
    top_objects = first_per_group(objects, ["predicate"], [F.desc("n"), "object"])
    profile = subject_stats.join(object_stats, "predicate").join(
        top_objects, "predicate"
    )
    return profile.select(
        "predicate",
        "n_rows",
        "n_facts",
        "n_subjects",
        "n_objects",
        "n_multi_valued",
        F.col("object").alias("top_object"),
        F.col("n").alias("top_object_subjects"),
    )


def count_two_hop_paths(facts: DataFrame) -> DataFrame:
    """Count two-hop paths and their distinct middle terms for each pair of predicates.

    Counts are computed as in-degree times out-degree of each middle term, so paths are never materialized.
    """

    def count_hops(middle_col: str, predicate_col: str, count_col: str) -> DataFrame:
        grouped = facts.groupBy(
            F.col(middle_col).alias("middle"), F.col("predicate").alias(predicate_col)
        )
        return grouped.agg(F.count("*").alias(count_col))

    return (
        skew_join(
            count_hops("object", "first_predicate", "n_in"),
            count_hops("subject", "second_predicate", "n_out"),
            "middle",
        )
        .groupBy("first_predicate", "second_predicate")
        .agg(
            F.sum(F.col("n_in") * F.col("n_out")).alias("n_paths"),
            F.count("*").alias("n_middles"),
        )
    )


def mine_implication_rules(facts: DataFrame) -> DataFrame:
    """Mine rules where `x premise y` implies `x conclusion y` ('same') or `y conclusion x` ('inverse').

    Support is the number of (x, y) pairs with both facts. Confidence is support divided by the number of
    distinct premise facts.
    """
    distinct_facts = stage(facts.select(*TRIPLE).distinct())
    premises = distinct_facts.toDF("x", "premise", "y")
    same = distinct_facts.toDF("x", "conclusion", "y").withColumn(
        "direction", F.lit("same")
    )
    inverse = distinct_facts.toDF("y", "conclusion", "x").withColumn(
        "direction", F.lit("inverse")
    )
    rules = (
        premises.join(same.unionByName(inverse), ["x", "y"])
        .filter(
            (F.col("direction") == "inverse")
            | (F.col("premise") != F.col("conclusion"))
        )
        .groupBy("premise", "conclusion", "direction")
        .agg(F.count("*").alias("support"))
    )
    totals = premises.groupBy("premise").agg(F.count("*").alias("n_facts"))
    return (
        rules.join(totals, "premise")
        .withColumn("confidence", F.col("support") / F.col("n_facts"))
        .drop("n_facts")
    )


def build_property_table(facts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per subject, with fact and predicate counts and a sorted object array per requested column.

    `columns` maps output column names to predicates. Facts with other predicates are only counted, so tasks
    collect only the objects that appear in the output.
    """
    predicate = F.col("predicate")
    selected_object = F.when(predicate.isin(*columns.values()), F.col("object"))
    per_predicate = (
        facts.select(*TRIPLE)
        .distinct()
        .groupBy("subject", "predicate")
        .agg(
            F.count("*").alias("n_facts"),
            F.sort_array(F.collect_list(selected_object)).alias("objects"),
        )
    )
    property_cols = (
        F.flatten(
            F.collect_list(F.when(predicate == target_predicate, F.col("objects")))
        ).alias(name)
        for name, target_predicate in columns.items()
    )
    return per_predicate.groupBy("subject").agg(
        F.sum("n_facts").alias("n_facts"),
        F.count("*").alias("n_predicates"),
        *property_cols
    )
