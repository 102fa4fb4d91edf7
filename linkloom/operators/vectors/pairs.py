"""Joins that align pairs of vectors on their shared terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import skew_join, tiled_self_join
from linkloom.operators.vectors.metrics import Metric


def rename_for_side(vectors: DataFrame, side: str) -> DataFrame:
    """Rename `item` to `side` ('a' or 'b') and add that suffix to every other column except `term`."""
    return vectors.toDF(
        *(
            {"item": side, "term": "term"}.get(name, f"{name}_{side}")
            for name in vectors.columns
        )
    )


def compute_score_matrix(vectors: DataFrame, **metrics: Metric) -> DataFrame:
    """Return (a, b, one column per metric) for every ordered pair of normalized vectors that share a term.

    Pairs come from a self-join on the term, so disjoint vectors are never paired. Half the matrix is
    computed and then mirrored. Its size is quadratic in the frequency of the most common term: if only
    the best or closest pairs are needed, `search` and `threshold` find them without building it.
    """
    coordinates = list(dict.fromkeys(metric.coordinate for metric in metrics.values()))
    postings = vectors.select(
        "item",
        "term",
        *(F.expr(expr).alias(f"x{index}") for index, expr in enumerate(coordinates)),
    )

    def build_score(metric: Metric, left_side: str, right_side: str) -> Column:
        index = coordinates.index(metric.coordinate)
        return metric.score(
            F.col(f"x{index}_{left_side}"), F.col(f"x{index}_{right_side}")
        )

    reverse_columns = {
        name: f"{name}_backwards"
        for name, metric in metrics.items()
        if not metric.symmetric
    }
    scores = [
        build_score(metric, "a", "b").alias(name) for name, metric in metrics.items()
    ]
    scores += [
        build_score(metrics[name], "b", "a").alias(reverse_name)
        for name, reverse_name in reverse_columns.items()
    ]
    return mirror_pairs(
        self_join_on_term(postings).groupBy("a", "b").agg(*scores), **reverse_columns
    ).select("a", "b", *metrics)


def self_join_on_term(postings: DataFrame) -> DataFrame:
    """Return one row per term and unordered pair of items containing it, with columns as in `rename_for_side`."""
    columns = [
        F.col(struct_name)[name].alias(side if name == "item" else f"{name}_{side}")
        for struct_name, side in (("first", "a"), ("second", "b"))
        for name in postings.drop("term").columns
    ]
    return tiled_self_join(postings, "term", "item").select("term", *columns)


def mirror_pairs(pairs: DataFrame, **reverse_columns: str) -> DataFrame:
    """Return each pair (a, b, ...) and, if its items differ, the mirrored pair (b, a, ...), in a single pass.

    `reverse_columns` maps each order-dependent column to the column that supplies its value in the mirrored row.
    """
    flip_flags = F.when(F.col("a") == F.col("b"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    swapped_columns = {
        name: F.when(F.col("_flipped"), F.col(reverse_name)).otherwise(F.col(name))
        for name, reverse_name in {"a": "b", "b": "a", **reverse_columns}.items()
    }
    return (
        pairs.withColumn("_flipped", F.explode(flip_flags))
        .withColumns(swapped_columns)
        .drop("_flipped")
    )


def join_shared_terms(
    pairs: DataFrame, vectors: DataFrame, *, shorter_first: bool = False
) -> DataFrame:
    """Expand each pair (a, b, ...) to one row per shared term, with `weight_a` and `weight_b`.

    The shorter vector's terms are looked up in the longer one, so a very large vector is not expanded for
    every pair it is in. If `a` is known to be the shorter, set `shorter_first` to skip the length joins.
    """
    if shorter_first:
        postings_a, postings_b = (
            rename_for_side(vectors.select("item", "term", "weight"), side)
            for side in ("a", "b")
        )
        shared = skew_join(skew_join(pairs, postings_a, "a"), postings_b, ["b", "term"])
        return shared.select(*pairs.columns, "term", "weight_a", "weight_b")

    lengths = vectors.groupBy("item").count()
    with_lengths = pairs
    for side in ("a", "b"):
        with_lengths = skew_join(
            with_lengths, lengths.toDF(side, f"_length_{side}"), side
        )

    def pick_column(if_a_is_shorter: str, otherwise: str) -> Column:
        return F.when(
            F.col("_length_a") <= F.col("_length_b"), F.col(if_a_is_shorter)
        ).otherwise(F.col(otherwise))

    postings = vectors.select("item", "term", "weight")
    with_lengths = with_lengths.withColumns(
        {"_short": pick_column("a", "b"), "_long": pick_column("b", "a")}
    )
    expanded = skew_join(with_lengths, postings.toDF("_short", "term", "_x"), "_short")
    shared = skew_join(
        expanded, postings.toDF("_long", "term", "_y"), ["_long", "term"]
    )
    return shared.select(
        *pairs.columns,
        "term",
        pick_column("_x", "_y").alias("weight_a"),
        pick_column("_y", "_x").alias("weight_b"),
    )


def compute_fingerprints(vectors: DataFrame) -> DataFrame:
    """Return (item, fingerprint), where the fingerprint is a 128-bit hash that is equal for identical vectors."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "term", "weight")).alias(f"half{seed}")
        for seed in (0, 1)
    )
    return vectors.groupBy("item").agg(F.struct(*hashes).alias("fingerprint"))
