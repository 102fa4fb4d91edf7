"""Exact top-k set overlap search, with linear work regardless of how many similarly sized hubs the sets share.

A hub is a term with a long posting list. Score bounds cannot prune several hubs of similar weight, so items are
grouped by hub combination instead. Every item containing a given combination of a set's hubs scores at least that
combination's weight against the set, so only the first few can reach its top k, unless they share other terms too.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import round_for_ranking
from linkloom.operators.joins import prefilter_by_keys, skew_join
from linkloom.operators.ranking import order_by_score_desc, top_per_group
from linkloom.operators.summaries import union_by_name, with_group_aggregates
from linkloom.operators.vectors.search import best_matches
from linkloom.scratch import Staged, stage
from linkloom.session import get_shuffle_partitions

HUB_HOLDERS = 128
MOST_COMBINED_HUBS = 8
PAIRS_PER_TASK = 1 << 19


def find_top_overlaps(
    sets: DataFrame, k: int, minimum: float, excluded: DataFrame
) -> DataFrame:
    """Return (a, b, score, position) for each item's top `k` matches by the total weight of its terms they contain.

    Tie-breaking, `minimum` and `excluded` work as in `best_matches`, which is also the fallback for pairs involving
    heavy items (`is_busy`): those with more than `MOST_COMBINED_HUBS` hubs or more than `HUB_HOLDERS` excluded pairs.
    Inputs are read several times, so pass staged DataFrames.
    """
    sets = sets.select("item", "term", "weight").filter(
        "item IS NOT NULL AND term IS NOT NULL"
    )
    is_hub = F.col("n_holders") > HUB_HOLDERS
    n_pairs = F.sum(F.when(~is_hub, F.col("n_holders") * F.col("n_holders")))
    term_counts = Staged(
        sets.groupBy("term").agg(F.count("*").alias("n_holders")), n_pairs=n_pairs
    )
    # The prefilter keeps or drops all rows of a term, so recounting separates hubs from false positives.
    prefiltered = prefilter_by_keys(sets, term_counts.rows.filter(is_hub), "term")
    hub_postings = with_group_aggregates(
        prefiltered, ["term"], n_holders=F.count("*")
    ).filter(is_hub)
    excluded = excluded.select(
        *(F.col(side).try_cast(sets.schema["item"].dataType) for side in ("a", "b"))
    )
    items = Staged(
        _find_hub_or_heavy_items(hub_postings, excluded), busy=F.count_if("is_busy")
    )
    flagged_postings = stage(
        skew_join(sets, items.rows.drop("n_excluded"), "item", "left").fillna(
            {"is_busy": False}
        )
    )

    non_hub_postings = flagged_postings.filter(
        "NOT is_busy AND (hubs IS NULL OR NOT array_contains(hubs.term, term))"
    )
    non_hub_candidates = _candidates_from_non_hub_terms(non_hub_postings)
    hub_candidates = _candidates_from_hub_terms(
        items.rows.filter("NOT is_busy"), k, minimum
    )
    heavy_items = stage(items.rows.filter("is_busy").select(F.col("item").alias("a")))
    exclusions = skew_join(excluded, heavy_items, "a", "left_anti")
    scores = _score_candidate_lists(
        non_hub_candidates.union(hub_candidates),
        exclusions,
        term_counts.measured["n_pairs"] or 0,
    )
    matches = [scores.filter(round_for_ranking(F.col("score")) >= minimum)]
    if items.measured["busy"]:
        fallback_postings = stage(
            prefilter_by_keys(
                flagged_postings.drop("hubs"),
                flagged_postings.filter("is_busy"),
                "term",
            )
        )
        for side, query_filter, candidate_filter in (
            ("a", "is_busy", "true"),
            ("b", "NOT is_busy", "is_busy"),
        ):
            queries = fallback_postings.filter(query_filter).select(
                "item", "term", "weight"
            )
            candidates = fallback_postings.filter(candidate_filter).selectExpr(
                "item", "term", "1D AS weight"
            )
            exclusions = prefilter_by_keys(excluded, heavy_items.toDF(side), side)
            matches.append(
                best_matches(
                    queries, candidates, k, minimum=minimum, excluded=exclusions
                ).drop("position")
            )
    return top_per_group(
        union_by_name(matches), ["a"], order_by_score_desc("score", "b"), k
    )


def _find_hub_or_heavy_items(hub_postings: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return (item, hubs, n_excluded, is_busy) for items that contain a hub or are heavy.

    For heavy items, `hubs` may be truncated.
    """
    hubs = top_per_group(
        hub_postings, ["item"], ["term"], MOST_COMBINED_HUBS + 1
    ).groupBy("item")
    hubs = hubs.agg(
        F.expr("sort_array(collect_list(struct(term, weight))) AS hubs"),
        F.count("*").alias("n_hubs"),
    )
    exclusion_counts = excluded.groupBy("a").count().toDF("item", "n_excluded")
    items = hubs.join(exclusion_counts, "item", "full").fillna(
        0, ["n_hubs", "n_excluded"]
    )
    is_heavy = (F.col("n_hubs") > MOST_COMBINED_HUBS) | (
        F.col("n_excluded") > HUB_HOLDERS
    )
    return (
        items.withColumn("is_busy", is_heavy)
        .filter("is_busy OR n_hubs > 0")
        .drop("n_hubs")
    )


def _candidates_from_non_hub_terms(postings: DataFrame) -> DataFrame:
    """Return (a, partners, plain, by_hubs) with the items containing each non-hub term of `a`, grouped by hub set.

    A non-hub term has at most `HUB_HOLDERS` rows, so the windows are small, and they share one shuffle and sort.
    """
    hub_set_window = Window.partitionBy("term", "held").orderBy("item")
    partners = F.collect_list("item").over(
        hub_set_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    postings = postings.repartition("term").withColumn("held", F.col("hubs.term"))
    postings = postings.withColumns(
        {"partners": partners, "is_first": F.row_number().over(hub_set_window) == 1}
    )
    partner_lists = F.collect_list(
        F.when(F.col("is_first"), F.struct("held", "partners"))
    ).over(Window.partitionBy("term"))
    exploded = postings.withColumn("lists", partner_lists).select(
        "item", "weight", "hubs", F.inline("lists")
    )
    shared_hub_weight = _hub_weight_expr(
        "filter(hubs, hub -> array_contains(held, hub.term))"
    )
    return exploded.selectExpr(
        "item AS a", "partners", "weight AS plain", shared_hub_weight
    )


def _candidates_from_hub_terms(items: DataFrame, k: int, minimum: float) -> DataFrame:
    """Return (a, partners, plain, by_hubs) with the first items containing each combination of the hubs of `a`.

    Combinations whose total weight is below `minimum` are skipped.
    """
    combinations = items.withColumn(
        "choice", F.expr("explode(sequence(1, shiftleft(1, size(hubs)) - 1))")
    )
    combinations = combinations.withColumn(
        "hubs", F.expr("filter(hubs, (hub, at) -> getbit(choice, at) = 1)")
    )
    combinations = stage(
        combinations.selectExpr(
            "item", "n_excluded", "hubs.term AS combination", _hub_weight_expr("hubs")
        )
    )
    heads = top_per_group(
        combinations, ["combination"], ["item"], k + HUB_HOLDERS
    ).groupBy("combination")
    heads = heads.agg(F.sort_array(F.collect_list("item")).alias("head"))
    queries = combinations.filter(round_for_ranking(F.col("by_hubs")) >= minimum)
    partners_expr = f"slice(head, 1, int({k} + n_excluded)) AS partners"
    return skew_join(queries, heads, "combination").selectExpr(
        "item AS a", partners_expr, "0D AS plain", "by_hubs"
    )


def _hub_weight_expr(hubs_expr: str) -> str:
    return f"nvl(aggregate({hubs_expr}, 0D, (total, hub) -> total + hub.weight), 0D) AS by_hubs"


def _score_candidate_lists(
    candidate_lists: DataFrame, excluded: DataFrame, n_pairs: int
) -> DataFrame:
    """Return (a, b, score) for pairs not in `excluded`, scored as `sum(plain) + max(by_hubs)`.

    The lists are repartitioned by `a` before being exploded, so pairs are aggregated locally and never shuffled.
    """
    exclusions = excluded.selectExpr("a", "array(b) AS partners", "true AS is_excluded")
    shuffle_partitions = get_shuffle_partitions(candidate_lists.sparkSession)
    # Each task holds both the partial and final aggregates of its pairs, so use at least twice the usual partitions.
    n_partitions = min(
        max(n_pairs // PAIRS_PER_TASK, 2 * shuffle_partitions), 32 * shuffle_partitions
    )
    pairs = (
        union_by_name([candidate_lists, exclusions])
        .repartition(n_partitions, "a")
        .withColumn("b", F.explode("partners"))
        .groupBy("a", "b")
    )
    scores = pairs.agg(
        (F.sum("plain") + F.max("by_hubs")).alias("score"),
        F.max("is_excluded").alias("is_excluded"),
    )
    return scores.filter("is_excluded IS NULL").drop("is_excluded")
