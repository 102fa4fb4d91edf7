"""Triple pattern matching.

A pattern is a tuple of three terms, such as `("?player", "<playsFor>", "?club")`. A term that starts
with `?` is a variable. Constants become filters on the scan, and shared variables become join keys.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.facts import TRIPLE
from linkloom.operators.joins import many_to_many_join, skew_join
from linkloom.operators.vectors.pairs import join_shared_terms
from linkloom.scratch import stage

Pattern = Sequence[str]


def bindings(facts: DataFrame, pattern: Pattern, *keep: str) -> DataFrame:
    """Return one row per fact matching `pattern`, with the `keep` columns and one column per variable."""
    positions: dict[str, str] = {}
    for position, term in zip(TRIPLE, pattern, strict=True):
        if not term.startswith("?"):
            facts = facts.filter(F.col(position) == term)
        elif term in positions:
            facts = facts.filter(F.col(position) == F.col(positions[term]))
        else:
            positions[term] = position
    return facts.select(
        *keep,
        *(F.col(position).alias(term[1:]) for term, position in positions.items()),
    )


def count_bindings(facts: DataFrame, pattern: Pattern, count_col: str) -> DataFrame:
    """Return the distinct bindings of `pattern`, with the number of matching facts in `count_col`."""
    rows = bindings(facts, pattern)
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_col))


def join_bindings(tables: Iterable[DataFrame]) -> DataFrame:
    """Join binding tables on their shared variables. Each table must share a variable with an earlier one."""
    return reduce(
        lambda left, right: many_to_many_join(
            left, right, _shared_variables(left, right)
        ),
        tables,
    )


def match(
    facts: DataFrame,
    patterns: Sequence[Pattern],
    *,
    without: Sequence[Pattern] = (),
    optional: Sequence[Pattern] = (),
    distinct: bool = False,
) -> DataFrame:
    """Return the bindings that match all `patterns` and none of `without`, left-joined with each `optional` pattern.

    Patterns are joined in the order given, and each must share a variable with an earlier one.
    Duplicate facts multiply the matches unless `distinct` is set, which deduplicates before the joins.
    """

    def get_bindings(pattern: Pattern) -> DataFrame:
        rows = bindings(facts, pattern)
        return rows.distinct() if distinct else rows

    matches = join_bindings(map(get_bindings, patterns))
    for rows in (bindings(facts, pattern) for pattern in without):
        join_keys = _shared_variables(matches, rows)
        matches = skew_join(
            matches, rows.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    for rows in map(get_bindings, optional):
        matches = many_to_many_join(
            matches, rows, _shared_variables(matches, rows), keep_unmatched=True
        )
    return matches


def roll_up_paths(
    facts: DataFrame, first_predicate: str, second_predicate: str
) -> DataFrame:
    """Aggregate two-hop paths by end node, returning (end, n_paths, n_middles, n_starts).

    A path matches `?start first_predicate ?middle` and `?middle second_predicate ?end`. For each end, the middle
    node with the most starts contributes only its count. Starts are enumerated only for the other middle nodes,
    which avoids a cross product at a hub with many starts and many ends.
    """
    first_hops = stage(
        count_bindings(facts, ("?start", first_predicate, "?middle"), "n_in")
    )
    middle_stats = first_hops.groupBy("middle").agg(
        F.sum("n_in").alias("n_in"), F.count("*").alias("n_starts")
    )
    second_hops = stage(
        skew_join(
            count_bindings(facts, ("?middle", second_predicate, "?end"), "n_out"),
            middle_stats,
            "middle",
        )
    )
    end_stats = second_hops.groupBy("end").agg(
        F.sum(F.col("n_in") * F.col("n_out")).alias("n_paths"),
        F.count("*").alias("n_middles"),
        F.max(F.struct("n_starts", "middle")).alias("busiest"),
    )

    other_hops = (
        skew_join(second_hops, end_stats, "end")
        .filter("middle != busiest.middle")
        .select("middle", "end", "busiest")
    )
    other_starts = many_to_many_join(first_hops, other_hops, "middle").select(
        "end", "start", "busiest.middle"
    )
    extra_counts = (
        other_starts.join(first_hops, ["start", "middle"], "left_anti")
        .groupBy("end")
        .agg(F.count_distinct("start"))
    )
    return end_stats.join(extra_counts.toDF("end", "n_more"), "end", "left").selectExpr(
        "end",
        "n_paths",
        "n_middles",
        "busiest.n_starts + coalesce(n_more, 0) AS n_starts",
    )


def linked_with_shared_object(
    facts: DataFrame, link_predicate: str, predicate: str
) -> DataFrame:
    """Find linked subjects that share an object, returning (a, b, shared, n_matches).

    Matches the triangle `?a link_predicate ?b`, `?a predicate ?shared`, `?b predicate ?shared`. Joining the
    patterns one by one would produce the cross product of each subject's links and objects. This expands only
    the endpoint with fewer objects.
    """
    links = count_bindings(facts, ("?a", link_predicate, "?b"), "n_links")
    objects = count_bindings(facts, ("?item", predicate, "?term"), "weight")
    n_matches = F.col("n_links") * F.col("weight_a") * F.col("weight_b")
    return join_shared_terms(links, objects).select(
        "a", "b", F.col("term").alias("shared"), n_matches.alias("n_matches")
    )


def _shared_variables(left: DataFrame, right: DataFrame) -> list[str]:
    shared = [name for name in right.columns if name in left.columns]
    if not shared:
        raise ValueError(
            f"The pattern over {right.columns} shares no variable with those before it."
        )
    return shared
