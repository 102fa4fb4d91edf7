"""Knowledge graph constraint checks. Each takes distinct facts and the predicates to check, and returns violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.facts import TRIPLE
from linkloom.operators.graph.components import relabel
from linkloom.operators.graph.strong import find_strong_components
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import with_group_aggregates


def find_functional_violations(
    facts: DataFrame, predicates: Sequence[str]
) -> DataFrame:
    """Return all facts whose (subject, predicate) pair has more than one object."""
    counted = with_group_aggregates(
        _filter_by_predicates(facts, predicates),
        ["subject", "predicate"],
        n=F.count("*"),
    )
    return counted.filter("n > 1").select(*TRIPLE)


def find_symmetry_violations(facts: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return facts that have no counterpart with the subject and object swapped."""
    filtered = _filter_by_predicates(facts, predicates)
    return filtered.join(
        filtered.select(*reversed(TRIPLE)).toDF(*TRIPLE), [*TRIPLE], "left_anti"
    )


def find_range_violations(
    facts: DataFrame, predicates: Sequence[str], required_predicate: str
) -> DataFrame:
    """Return facts whose object is not the subject of any fact with `required_predicate`."""
    valid_objects = (
        _filter_by_predicates(facts, [required_predicate])
        .select(F.col("subject").alias("object"))
        .distinct()
    )
    return skew_join(
        _filter_by_predicates(facts, predicates), valid_objects, "object", "left_anti"
    ).select(*TRIPLE)


def find_cycle_violations(facts: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return facts that form a self-loop or lie on a cycle of facts with the same predicate.

    These are the edges within a strongly connected component. All predicates are processed together, as disjoint
    graphs.
    """
    endpoints = (
        "to_json(array(predicate, subject)) AS src",
        "to_json(array(predicate, object)) AS dst",
    )
    edges = _filter_by_predicates(facts, predicates).selectExpr("*", *endpoints)
    return (
        relabel(edges, find_strong_components(edges).select("node", "component"))
        .filter("src = dst")
        .select(*TRIPLE)
    )


def _filter_by_predicates(facts: DataFrame, predicates: Sequence[str]) -> DataFrame:
    return facts.filter(F.col("predicate").isin(list(predicates))).select(*TRIPLE)
