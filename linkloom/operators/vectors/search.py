"""Exact top-k search between two sets of sparse vectors, without generating every pair that shares a term.

The candidates containing a term form its posting list. A long list is split into a short head, which
every query scans, and a tail, which a query scans only if it could still change the result. This is
MaxScore pruning (Turtle and Flood, 1995) expressed as joins. If the tails would at most double the
work, the lists are scanned in full. Inputs are read several times, so pass staged DataFrames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import SCORE_ROUNDING_SCALE, round_for_ranking
from linkloom.operators.joins import prefilter_by_keys, skew_join, tiled_join
from linkloom.operators.ranking import (
    SortOrder,
    first_per_group,
    order_by_score_desc,
    top_per_group,
)
from linkloom.operators.vectors.metrics import shared_cosine
from linkloom.operators.vectors.pairs import rename_for_side, compute_fingerprints
from linkloom.scratch import Staged, stage
from linkloom.session import get_shuffle_partitions

HEAD_LENGTH = 128


def best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 1,
    *,
    minimum: float = 0.0,
    excluded: DataFrame | None = None,
    gather: bool = False,
) -> DataFrame:
    """Return (a, b, score, position) for each query's top `k` candidates by dot product.

    Scores are compared at nine decimal places, with ties broken by the smallest candidate ID. A match must
    share a term, score at least `minimum` and not appear in `excluded`, a set of distinct (a, b) pairs.

    If each query fits in a task, set `gather` to shuffle packed posting lists to it instead of one row per pair.
    """
    query_postings = rename_for_side(queries, "a")
    if (
        pairs := _try_join_full_postings(
            query_postings, rename_for_side(candidates, "b"), gather
        )
    ) is not None:
        scores = _sum_scores(
            pairs.selectExpr("a", "b", "weight_a * weight_b AS score"), excluded
        )
    else:
        if excluded is None:
            candidates = _limit_duplicates(candidates, k)
        scores = _score_candidates(
            query_postings,
            rename_for_side(candidates, "b"),
            k,
            minimum,
            excluded,
            gather,
        )
    return top_per_group(
        scores.filter(round_for_ranking(F.col("score")) >= minimum),
        ["a"],
        order_by_score_desc("score", "b"),
        k,
    )


def best_by_shared_cosine(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (a, b, score) for each query's best candidate by cosine over shared terms, with ties to the smallest ID.

    This score is not additive, but it never exceeds 1 and equals 1 whenever exactly one term is shared. Heads
    therefore hold the smallest IDs, and a query terminates early if a candidate preceding all its tails scores 1.
    """
    query_postings = rename_for_side(queries, "a")

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a", "b").agg(
            shared_cosine(F.col("weight_a"), F.col("weight_b")).alias("score")
        )

    def select_best(scores: DataFrame) -> DataFrame:
        return first_per_group(
            scores.select("a", "b", "score"), ["a"], order_by_score_desc("score", "b")
        )

    if (
        pairs := _try_join_full_postings(
            query_postings, rename_for_side(candidates, "b")
        )
    ) is not None:
        return select_best(score_pairs(pairs))

    candidate_postings = rename_for_side(_limit_duplicates(candidates, 1), "b")
    heads, tails = _split_postings(candidate_postings, ["b"])
    tail_starts = skew_join(
        query_postings, tails.groupBy("term").agg(F.min("b").alias("b")), "term"
    )
    min_tail_ids = tail_starts.groupBy("a").agg(F.min("b").alias("horizon"))
    is_optimal = (F.col("b") < F.col("horizon")) & (
        round_for_ranking(F.col("score")) == 1
    )
    head_scores = skew_join(
        score_pairs(tiled_join(query_postings, heads, "term")),
        min_tail_ids,
        "a",
        "left",
    )
    resolved = stage(
        select_best(head_scores.filter(F.col("horizon").isNull() | is_optimal))
    )
    return resolved.union(
        select_best(
            score_pairs(
                tiled_join(
                    stage(skew_join(query_postings, resolved, "a", "left_anti")),
                    candidate_postings,
                    "term",
                )
            )
        )
    )


def _score_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    minimum: float,
    excluded: DataFrame | None,
    gather: bool,
) -> DataFrame:
    """Return full scores (a, b, score) for a superset of every query's top `k` matches."""
    heads, tails = _split_postings(candidates, [F.desc("weight_b"), "b"])
    head_scores = stage(
        _sum_scores(_compute_term_products(queries, heads, gather), excluded)
    )
    kth_best = top_per_group(
        head_scores, ["a"], order_by_score_desc("score", "b"), k
    ).filter(F.col("position") == k)

    length_band = F.floor(4 * F.log2(F.count("*"))).alias("band")
    tail_stats = tails.groupBy("term").agg(
        length_band, F.max("weight_b").alias("peak"), F.min("b").alias("first")
    )
    tail_queries = skew_join(queries, tail_stats, "term")
    pruning_bounds = stage(_find_prunable_tails(tail_queries, kth_best, minimum))
    is_skipped = F.coalesce(F.col("band") >= F.col("from_band"), F.lit(False)).alias(
        "is_skipped"
    )
    tail_queries = stage(
        skew_join(tail_queries, pruning_bounds, "a", "left").select(
            *queries.columns, is_skipped
        )
    )

    partial_scores = _sum_scores(
        head_scores.unionByName(
            _compute_term_products(tail_queries.filter("NOT is_skipped"), tails)
        ),
        excluded,
    )
    is_prunable = (
        F.col("score") + F.col("slack") < F.col("bar") - 2 / SCORE_ROUNDING_SCALE
    )
    unpruned = stage(
        skew_join(partial_scores, pruning_bounds, "a", "left")
        .filter(~is_prunable.eqNullSafe(True))
        .select("a", "b", "score")
    )
    lookups = skew_join(
        unpruned.select("a", "b"), tail_queries.filter("is_skipped"), "a"
    )
    skipped_products = skew_join(lookups, tails, ["term", "b"]).selectExpr(
        "a", "b", "weight_a * weight_b AS score"
    )
    return _sum_scores(unpruned.unionByName(skipped_products))


def _find_prunable_tails(
    tail_queries: DataFrame, kth_best: DataFrame, minimum: float
) -> DataFrame:
    """Return (a, from_band, slack, bar), identifying the longest tails that each query can skip.

    Together they add at most `slack` to any score, too little for an unseen candidate to beat the threshold
    `bar`. Tails are grouped into bands of similar length to keep each query's window partition small.
    """
    bands = tail_queries.groupBy("a", "band").agg(
        F.sum(F.col("weight_a") * F.col("peak")).alias("slack"),
        F.min("first").alias("first"),
    )
    longest_first = Window.partitionBy("a").orderBy(F.desc("band"))
    cumulative_columns = {
        "slack": F.sum("slack").over(longest_first),
        "first": F.min("first").over(longest_first),
    }

    upper_bound = round_for_ranking(F.col("slack"))
    kth_score = round_for_ranking(F.col("score"))
    is_prunable = (
        (upper_bound < minimum)
        | (upper_bound < kth_score)
        | ((upper_bound == kth_score) & (F.col("first") > F.col("b")))
    )
    return (
        bands.withColumns(cumulative_columns)
        .join(kth_best, "a", "left")
        .filter(is_prunable)
        .groupBy("a")
        .agg(
            F.min("band").alias("from_band"),
            F.max("slack").alias("slack"),
            F.greatest(F.max("score"), F.lit(minimum)).alias("bar"),
        )
    )


def _try_join_full_postings(
    queries: DataFrame, candidates: DataFrame, gather: bool = False
) -> DataFrame | None:
    """Join queries to full posting lists, or return None if that yields over twice as many pairs as the heads alone.

    The same counts determine whether any term is skewed enough to need a tiled join.
    """
    tagged_terms = queries.selectExpr("term", "1D AS asks", "0D AS offers").union(
        candidates.selectExpr("term", "0D", "1D")
    )
    term_counts = tagged_terms.groupBy("term").agg(
        F.sum("asks").alias("asks"), F.sum("offers").alias("offers")
    )
    tails_dominate, is_skewed = term_counts.selectExpr(
        f"sum(asks * offers) > 2 * sum(asks * least(offers, {HEAD_LENGTH}))",
        f"max(asks * offers) > {HEAD_LENGTH**2}",
    ).first()
    if tails_dominate:
        return None
    return (
        _join_packed_postings(queries, candidates)
        if gather
        else (tiled_join if is_skewed else skew_join)(queries, candidates, "term")
    )


def _join_packed_postings(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (a, weight_a, b, weight_b) per shared term, partitioned by `a` so summing and ranking need no shuffle.

    Each posting list is shuffled as one row and exploded in the query's task. Long lists are split into chunks and
    matched to queries with a tiled join. In a self-join, a short list already contains its queries, so needs no join.
    """
    chunk_counts = candidates.groupBy("term").agg(
        F.ceil(F.count("*") / HEAD_LENGTH).alias("n_pieces")
    )
    long_terms = Staged(chunk_counts.filter("n_pieces > 1"))
    chunk_id = F.pmod(F.xxhash64("b"), "n_pieces")
    short_lists = _pack_postings(
        skew_join(
            candidates.filter("term IS NOT NULL"), long_terms.rows, "term", "left_anti"
        ),
        "term",
    )
    if queries.sameSemantics(candidates):
        query_entries = F.arrays_zip(
            F.col("b").alias("a"), F.col("weight_b").alias("weight_a")
        )
        joined = short_lists.select("*", F.inline(query_entries))
    else:
        # Force a sort-merge join: Spark sizes the lists by compressed bytes and could broadcast far more than estimated.
        joined = skew_join(queries, short_lists.hint("merge"), "term")
    if long_terms.count:
        long_term_queries = skew_join(
            prefilter_by_keys(queries, long_terms.rows, "term"),
            long_terms.rows,
            "term",
            "left_semi",
        )
        chunks = skew_join(
            prefilter_by_keys(candidates, long_terms.rows, "term"),
            long_terms.rows,
            "term",
        ).withColumn("piece", chunk_id)
        joined = joined.unionByName(
            tiled_join(
                long_term_queries,
                stage(_pack_postings(chunks, "term", "piece")),
                "term",
            ).drop("piece")
        )
    repartitioned = joined.repartition(
        get_shuffle_partitions(queries.sparkSession), "a"
    )
    return repartitioned.select(
        "a", "weight_a", F.inline(F.arrays_zip("b", "weight_b"))
    )


def _pack_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and collect `b` and `weight_b` into parallel arrays."""
    posting_lists = (
        postings.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("b", "weight_b")).alias("list"))
    )
    return posting_lists.select(*keys, "list.b", "list.weight_b")


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k` smallest IDs among identical vectors. Duplicates always tie, so the rest cannot reach the top `k`."""
    retained_items = top_per_group(
        compute_fingerprints(vectors), ["fingerprint"], ["item"], k
    ).select("item")
    return stage(skew_join(vectors, retained_items, "item", "left_semi"))


def _split_postings(
    postings: DataFrame, order: SortOrder
) -> tuple[DataFrame, DataFrame]:
    heads = stage(
        top_per_group(postings, ["term"], order, HEAD_LENGTH).drop("position")
    )
    return heads, stage(postings.join(heads, ["term", "b"], "left_anti"))


def _compute_term_products(
    queries: DataFrame, candidates: DataFrame, gather: bool = False
) -> DataFrame:
    pairs = (
        _join_packed_postings(queries, candidates)
        if gather
        else tiled_join(queries, candidates, "term")
    )
    return pairs.selectExpr("a", "b", "weight_a * weight_b AS score")


def _sum_scores(
    partial_scores: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    scores = partial_scores.groupBy("a", "b").agg(F.sum("score").alias("score"))
    return (
        scores if excluded is None else scores.join(excluded, ["a", "b"], "left_anti")
    )
