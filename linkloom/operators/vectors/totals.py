"""Statistics over all ordered pairs of vectors that share a term, without materializing the pairs of hot terms.

A term is hot if it occurs in more than `HOT_HOLDERS` vectors, and cold otherwise. Any number of terms may be hot.
A sum over the pairs has three parts, where the last two correct the first:

1. For each hot term, all pairs of vectors containing it, as if they shared no other term. This factorizes into sums
   over individual vectors.
2. Pairs that share several hot terms and no cold term. Each row includes the vector's sparse term set, so these
   pairs are scored and aggregated within the tiles of `overlaps`. Identical vectors are deduplicated into one row.
3. Pairs that share a cold term. Only these pairs are shuffled, fewer than `HOT_HOLDERS` per posting. Unless both
   vectors contain a hot term, they are shuffled as one neighbor array per posting instead of one row per pair.

A vector with more than `WIDE_TERMS` terms is too large to replicate to each term, so all its pairs belong to part 3.
"""

import math
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import prefilter_by_keys, skew_join, tiled_join
from linkloom.operators.ranking import add_row_numbers, top_per_group
from linkloom.operators.summaries import distribution, with_group_aggregates
from linkloom.operators.vectors import tallies
from linkloom.operators.vectors.metrics import (
    BHATTACHARYYA,
    RESCALE_FACTOR,
    SHARED_COSINE,
    cap_at_one,
    cosine,
    unit_dot,
)
from linkloom.operators.vectors.overlaps import map_tiles
from linkloom.operators.vectors.pairs import (
    self_join_on_term,
    rename_for_side,
    mirror_pairs,
    compute_score_matrix,
    join_shared_terms,
)
from linkloom.scratch import Staged, stage
from linkloom.session import get_shuffle_partitions

HOT_HOLDERS = 1024
WIDE_TERMS = 4096
TERM_PAIRS_PER_TASK = 4_000_000

# A quartile's rank error is at most this fraction of the pair count, plus one.
RANK_ERROR = 1e-3
FIRST_PROBES = 20_000

_QUARTILES = np.array([0.25, 0.5, 0.75])
_MAX_ATTEMPTS = 6
_LIGHTEST = 8
_TIE_TOLERANCE = 1e-12

Grouping = Callable[[Column], Column]


def compute_pair_totals(
    vectors: DataFrame, keep_matrix: bool = False
) -> "ListedTotals | FactoredTotals":
    """Aggregate the Bhattacharyya coefficient and the shared-term cosine over pairs of staged, normalized vectors.

    Set `keep_matrix` if the score matrix will be read more than once. When no term is hot, this stages its upper
    triangle.
    """
    if (
        not vectors.groupBy("term")
        .count()
        .filter(F.col("count") > HOT_HOLDERS)
        .isEmpty()
    ):
        return FactoredTotals(vectors)
    matrix = compute_score_matrix(vectors, score=BHATTACHARYYA, cosine=SHARED_COSINE)
    return ListedTotals(
        mirror_pairs(stage(matrix.filter("a <= b"))) if keep_matrix else matrix
    )


class ListedTotals:
    """Pair statistics when no term is hot. Only part 3 applies, which is the full `matrix` (a, b, score, cosine)."""

    def __init__(self, matrix: DataFrame):
        self.matrix = matrix

    def cosines(self, group: Grouping) -> DataFrame:
        """Return (group_a, group_b, n, mean_cosine): the pair count and mean cosine for each pair of groups."""
        return self.matrix.groupBy(*_group_columns(group)).agg(
            F.count("*").alias("n"), F.avg("cosine").alias("mean_cosine")
        )

    def summary(self) -> DataFrame:
        """Return one row with the `distribution` of the Bhattacharyya `score` and the `mean_cosine`."""
        return distribution(self.matrix, "score", mean_cosine=F.avg("cosine"))


class FactoredTotals:
    """The same statistics as `ListedTotals`, computed from all three parts."""

    def __init__(self, vectors: DataFrame):
        postings = vectors.select(
            "item",
            "term",
            F.sqrt("share").alias("root"),
            (F.col("unit") * RESCALE_FACTOR).alias("x"),
        )
        term_stats = postings.groupBy("term").agg(
            F.count("*").alias("n_holders"), F.min("root").alias("floor")
        )
        is_cold = F.col("n_holders") <= HOT_HOLDERS
        pair_count = F.pow("n_holders", 2)
        term_stats = Staged(
            term_stats,
            cold=F.count_if(is_cold),
            all=F.sum(pair_count),
            listed=F.sum(F.when(is_cold, pair_count)),
        )
        self._first_hot = term_stats.measured["cold"]
        self._meetings = term_stats.measured["all"]
        num_tasks = math.ceil(
            (term_stats.measured["listed"] or 0) / TERM_PAIRS_PER_TASK
        )
        self._tasks = max(num_tasks, get_shuffle_partitions(vectors.sparkSession))

        # Number terms by ascending frequency. No pair is joined on its last term, so the most frequent are rarely pivots.
        postings = skew_join(
            postings,
            add_row_numbers(term_stats.rows, ["n_holders", "term"], "number"),
            "term",
        )
        postings = with_group_aggregates(
            postings.withColumn("term", F.col("number")), ["item"], n_terms=F.count("*")
        )
        is_wide = F.col("n_terms") > WIDE_TERMS
        postings = Staged(
            postings.withColumn("is_wide", is_wide).drop("number", "n_terms"),
            wide=F.count_if("is_wide"),
        )
        self._postings = postings.rows
        self._has_wide = postings.measured["wide"] > 0
        self._holders = self._postings.filter(
            f"NOT is_wide AND term >= {self._first_hot}"
        )

        entries = F.sort_array(F.collect_list(F.struct("term", "root", "x", "floor")))
        array_columns = (
            entries[name].alias(f"{name}s") for name in ("term", "root", "x", "floor")
        )
        term_sets = (
            self._postings.filter("NOT is_wide").groupBy("item").agg(*array_columns)
        )
        self._sets = stage(
            term_sets.filter(F.element_at("terms", -1) >= self._first_hot)
        )

    def cosines(self, group: Grouping) -> DataFrame:
        group_counts = stage(
            self._holders.groupBy("term", group(F.col("item")).alias("group")).count()
        )
        factored = tiled_join(
            rename_for_side(group_counts, "a"),
            rename_for_side(group_counts, "b"),
            "term",
        )
        factored = factored.selectExpr(
            "group_a", "group_b", "count_a * count_b AS n", "0D AS shortfall"
        )
        tiled = map_tiles(
            self._pivots(group), tallies.group_tile, factored.schema.toNullable()
        )
        explicit_pairs = mirror_pairs(self._listed).select(
            *_group_columns(group), 1 - F.size("products"), 1 - F.col("cosine")
        )
        mean_cosine = 1 - F.sum("shortfall") / F.sum("n")
        partial_sums = factored.union(tiled).union(explicit_pairs)
        return partial_sums.groupBy("group_a", "group_b").agg(
            F.sum("n").alias("n"), mean_cosine.alias("mean_cosine")
        )

    def summary(self) -> DataFrame:
        """Return one row with the score distribution and the mean cosine.

        Sampling only supplies candidate scores for the quartiles. Their ranks are computed over all pairs.
        """
        power_sums = self._holders.groupBy("term").agg(
            *(F.sum(F.pow("root", power)) for power in range(3))
        )
        power_sums = power_sums.toDF("term", "n", "total", "squares").withColumn(
            "n", F.col("n").cast("long")
        )
        factored = power_sums.selectExpr(
            "NULL", "n * n", "total * total", "squares * squares", "0D", "1D"
        )

        for attempt in range(_MAX_ATTEMPTS):
            scores, cdf = self._probe(FIRST_PROBES * 4**attempt, seed=attempt)
            # Each attempt reduces the sampling error and widens the range of candidates.
            target_quantiles = _QUARTILES[:, None] + RANK_ERROR / 2 * np.arange(
                -40 << attempt, (40 << attempt) + 1
            )
            candidates = np.unique(
                scores.take(np.searchsorted(cdf, target_quantiles), mode="clip")
            )
            edges = np.unique(
                [candidates * (1 - _TIE_TOLERANCE), candidates * (1 + _TIE_TOLERANCE)]
            )

            min_score_bound = min(scores[0], self._light_score)
            bins = (
                self._corrections(edges, min_score_bound).union(factored).groupBy("bin")
            )
            bins = bins.agg(
                *map(F.sum, ("n", "total", "squares", "shortfall")), F.min("least")
            ).collect()
            n, total, sum_squares, cosine_distance_sum = (
                sum(row[i] for row in bins) for i in range(1, 5)
            )

            sketch_size = math.ceil(8 * self._meetings / (RANK_ERROR * n))
            bin_counts = {row.bin: row[1] for row in bins}
            ranks = np.cumsum([bin_counts.get(i, 0) for i in range(len(edges))])
            ranks = ranks + tallies.estimate_product_ranks(
                self._holders, edges, sketch_size
            )
            if (
                quartiles := _select_quartiles(candidates, edges, ranks, n)
            ) is not None:
                break
        else:
            raise ArithmeticError("No sampled score lies close enough to a quartile.")

        min_score = float(min(min_score_bound, *(row[-1] for row in bins)))
        stddev = min(
            math.sqrt(max(sum_squares - total**2 / n, 0) / (n - 1)), 1 - min_score
        )
        stats = {
            "n": F.lit(n).cast("long"),
            "mean": total / n,
            "stddev": stddev,
            "min_score": min_score,
        }
        stats |= zip(("p25", "p50", "p75"), quartiles, strict=True)
        # The maximum is always 1, the score of a self-pair.
        stats |= {"max_score": 1.0, "mean_cosine": 1 - cosine_distance_sum / n}
        one_row = self._sets.sparkSession.range(1, numPartitions=1)
        return one_row.select(
            *(F.lit(value).alias(name) for name, value in stats.items())
        )

    def _corrections(self, edges: np.ndarray, bound: float) -> DataFrame:
        """Return parts 2 and 3 as `tallies.BIN_SCHEMA` rows. `least` is exact if any pair scores below `bound`."""
        pivots = self._pivots(lambda _: F.lit(0), bound * (1 - _TIE_TOLERANCE))
        exploded_scores = self._listed.selectExpr(
            "*", "posexplode(array_prepend(products, score))"
        )
        weighted_scores = exploded_scores.selectExpr(
            "col", "if(pos = 0, 1L, -1L) * if(a = b, 1, 2)", "if(pos = 0, cosine, 1D)"
        )
        tiled = map_tiles(
            pivots, partial(tallies.bin_tile, edges=edges), tallies.BIN_SCHEMA
        )
        return tiled.union(
            tallies.bin_rows(weighted_scores.toDF("score", "weight", "cosine"), edges)
        )

    def _pivots(self, group: Grouping, bound: float = 0.0) -> DataFrame:
        """Explode each distinct vector into one row per pivot term.

        A pivot is a hot term that is not the vector's last term, or that could score below `bound` on its own.
        """
        distinct_vectors = self._sets.groupBy(
            group(F.col("item")).alias("group"), "terms", "roots", "xs", "floors"
        )
        distinct_vectors = distinct_vectors.agg(
            F.count("*").alias("copies"), F.min(F.xxhash64("item")).alias("draw")
        )
        exploded = distinct_vectors.selectExpr(
            "*", "posexplode(terms) AS (at, pivot)"
        ).withColumn("root", F.expr("roots[at]"))
        is_eligible = F.expr("at < size(terms) - 1") | (
            F.expr("root * floors[at]") < bound
        )
        return exploded.filter((F.col("pivot") >= self._first_hot) & is_eligible).drop(
            "at", "floors"
        )

    @cached_property
    def _listed(self) -> DataFrame:
        """The pairs of part 3, in one direction: (a, b, score, cosine) and the `products` already counted in part 1."""
        hot_entries_sql = f"filter(arrays_zip(terms, roots, xs), entry -> entry.terms >= {self._first_hot})"
        hot_entries = self._sets.selectExpr(
            "item", f"{hot_entries_sql} AS hot"
        ).selectExpr("item", "hot.terms", "hot.roots", "hot.xs")
        cold = self._postings.filter(
            f"NOT is_wide AND term < {self._first_hot}"
        ).select("item", "term", "root", "x")

        def select_shared_values(name: str, side: str) -> Column:
            """Return one side's values for the hot terms that both vectors contain."""
            values_sql = f"transform(shared, term -> element_at({name}_{side}, int(array_position(terms_{side}, term))))"
            return F.expr(f"nvl({values_sql}, array()) AS {name}_{side}")

        cold = stage(skew_join(cold, hot_entries, "item", "left"))
        joined = self_join_on_term(cold.filter("terms IS NOT NULL"))
        joined = joined.withColumn("shared", F.array_intersect("terms_a", "terms_b"))
        shared_columns = [
            select_shared_values(name, side)
            for name in ("roots", "xs")
            for side in "ab"
        ]
        joined = joined.select(
            "a", "b", "root_a", "root_b", "x_a", "x_b", *shared_columns
        )
        if self._has_wide:
            wide_pairs = tiled_join(
                rename_for_side(self._postings.filter("is_wide"), "a"),
                rename_for_side(self._postings, "b"),
                "term",
            )
            joined = joined.union(
                wide_pairs.filter("NOT is_wide_b OR a <= b").select(
                    *joined.columns[:6], *[F.array()] * len(shared_columns)
                )
            )

        def multiply_elementwise(name: str, left: str, right: str) -> Column:
            return F.zip_with(f"{name}s_{left}", f"{name}s_{right}", lambda x, y: x * y)

        def dot(name: str, left: str, right: str) -> Column:
            joined_sum = F.sum(F.col(f"{name}_{left}") * F.col(f"{name}_{right}"))
            return F.aggregate(
                multiply_elementwise(name, left, right),
                joined_sum,
                lambda acc, product: acc + product,
            )

        with_hot_terms = joined.groupBy("a", "b", *joined.columns[6:]).agg(
            cap_at_one(dot("root", *"ab")).alias("score"),
            F.nvl(
                cosine(*(dot("x", *sides) for sides in ("ab", "aa", "bb"))), F.lit(1.0)
            ).alias("cosine"),
            multiply_elementwise("root", *"ab").alias("products"),
        )
        return with_hot_terms.drop(*joined.columns[6:]).union(self._cold_pairs(cold))

    def _cold_pairs(self, cold: DataFrame) -> DataFrame:
        """Return the rows of `_listed` where `a` has no hot term. Partitioning by `a` keeps the aggregation local."""
        posting = F.struct(
            F.col("terms").isNotNull().alias("is_hot"), "item", "root", "x"
        )
        posting_lists = cold.groupBy("term").agg(
            F.sort_array(F.collect_list(posting)).alias("holders")
        )
        posting_lists = posting_lists.select(
            "holders", F.posexplode("holders").alias("at", "own")
        ).filter("NOT own.is_hot")
        suffix_exprs = (
            f"slice(holders.{name}, at + 1, size(holders)) AS {name}"
            for name in ("item", "root", "x")
        )
        neighbors = posting_lists.selectExpr(
            "own.item AS a", "own.root AS root_a", "own.x AS x_a", *suffix_exprs
        )
        pairs = neighbors.repartition(self._tasks, "a")
        pairs = pairs.selectExpr(
            "a",
            "root_a",
            "x_a",
            "inline(arrays_zip(item, root, x)) AS (b, root_b, x_b)",
        )
        dot_products = (
            F.expr(f"sum(x_{left} * x_{right})") for left, right in ("ab", "aa", "bb")
        )
        scores = pairs.groupBy("a", "b").agg(
            unit_dot(F.col("root_a"), F.col("root_b")),
            F.nvl(cosine(*dot_products), F.lit(1.0)),
        )
        return scores.withColumn("products", F.array())

    def _probe(self, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample about `size` random pairs and return their sorted scores with the estimated CDF at each score."""
        num_cells = math.ceil(self._meetings / size)

        def build_join_side(name: str) -> DataFrame:
            cell = F.pmod(
                F.xxhash64(F.lit(f"{name}{seed}"), "item", "term"), F.lit(num_cells)
            )
            return self._postings.select(
                F.col("item").alias(name), "term", cell.alias("cell")
            )

        sampled_pairs = (
            build_join_side("a")
            .join(build_join_side("b"), ["term", "cell"])
            .groupBy("a", "b")
            .count()
        )
        # Reweight, since a pair can be sampled once per shared term. A score of 1 always exists, even if not sampled.
        sample = (
            self._scored(sampled_pairs)
            .selectExpr("score", "count / n_shared AS weight")
            .toArrow()
            .sort_by("score")
        )
        scores = np.append(sample["score"], 1.0)
        weights = np.append(sample["weight"], _TIE_TOLERANCE)
        return scores, weights.cumsum() / weights.sum()

    @cached_property
    def _light_score(self) -> float:
        """The minimum score among each hot term's lowest-weight vectors. This is often the global minimum."""
        lowest_postings = top_per_group(
            self._holders, ["term"], ["root", "item"], _LIGHTEST
        ).select("item", "term")
        pairs = (
            rename_for_side(lowest_postings, "a")
            .join(rename_for_side(lowest_postings, "b"), "term")
            .filter("a <= b")
            .select("a", "b")
            .distinct()
        )
        return self._scored(pairs).agg(F.least(F.min("score"), F.lit(1.0))).first()[0]

    def _scored(self, pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs)
        postings = prefilter_by_keys(
            self._postings,
            pairs.select(F.explode(F.array("a", "b")).alias("item")),
            "item",
        )
        shared_terms = join_shared_terms(
            pairs, postings.withColumnRenamed("root", "weight")
        ).groupBy(*pairs.columns)
        return shared_terms.agg(
            unit_dot(F.col("weight_a"), F.col("weight_b")).alias("score"),
            F.count("*").alias("n_shared"),
        )


def _group_columns(group: Grouping) -> list[Column]:
    return [group(F.col(side)).alias(f"group_{side}") for side in "ab"]


def _select_quartiles(
    scores: np.ndarray, edges: np.ndarray, ranks: np.ndarray, n: int
) -> list[float] | None:
    """Select the sorted score closest to each quartile, using the `ranks` of the bin edges around each score.

    Return None if any quartile's rank error exceeds the tolerance.
    """
    lower_ranks, upper_ranks = (
        ranks[np.searchsorted(edges, scores * (1 + sign * _TIE_TOLERANCE))]
        for sign in (-1, 1)
    )
    target_ranks = _QUARTILES[:, None] * n
    rank_errors = np.maximum(
        lower_ranks * (scores > 0) + 1 - target_ranks, target_ranks - upper_ranks
    )
    # A quarter of the error budget is reserved for the sketches.
    if rank_errors.min(axis=1).max() > 0.75 * RANK_ERROR * n + 1:
        return None
    return scores[rank_errors.argmin(axis=1)].tolist()
