"""Exact all-pairs similarity search for unit vectors whose dot product meets a threshold."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom import arrays
from linkloom.functions.numbers import SCORE_ROUNDING_SCALE, round_for_ranking
from linkloom.operators.graph.components import (
    connected_components,
    canonicalize_labels,
)
from linkloom.operators.joins import (
    many_to_many_join,
    prefilter_by_keys,
    skew_join,
    tiled_join,
)
from linkloom.operators.summaries import with_group_aggregates
from linkloom.operators.vectors.metrics import unit_dot
from linkloom.operators.vectors.packed import PackedVectors
from linkloom.operators.vectors.pairs import (
    rename_for_side,
    compute_fingerprints,
    mirror_pairs,
    join_shared_terms,
)
from linkloom.scratch import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS_PER_BAND = 16
SIGNATURE_CELLS = 48
RARE_HOLDERS = 64
PACKED_TERMS = 1024
BANDED_TERMS = 1 << 20
WEIGHTS_AT_ONCE = 1 << 18

# The norms in a signature are quantized to this many steps, rounding up, so that each fits in a byte.
_QUANTIZATION_STEPS = 126

# Squared weights are rounded up to multiples of this value, so that a cumulative sum over many vectors is exact.
_PRECISION = 2.0**-40


class ThresholdSimilarityJoin:
    """Find all pairs of unit vectors with a similarity of at least `threshold`, rounded to nine decimals.

    Identical vectors are deduplicated before comparison: the smallest item, the `original`, represents them all.
    `members` holds (item, original), and `links` holds (a, b, score) for similar representatives with a < b.
    The input is read only once, so it does not need to be staged.
    """

    def __init__(self, vectors: DataFrame, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold lies above 0 and is at most 1.")
        packed = PackedVectors(vectors, PACKED_TERMS)
        grouped = with_group_aggregates(
            compute_fingerprints(packed.rows), ["fingerprint"], original=F.min("item")
        )
        self.members = stage(grouped.select("item", "original"))
        self._originals = self.members.filter("item = original").select("item")
        duplicates = self.members.filter("item != original").select("item")
        self.links = stage(_find_similar_pairs(packed, duplicates, threshold))

    def original_pairs(self) -> DataFrame:
        """Return (a, b, score) for the representatives, in both directions and including self-pairs."""
        return self._completed(self.links)

    def pairs(self, scored_links: DataFrame | None = None) -> DataFrame:
        """Return (a, b, score) for all vectors, in both directions and including self-pairs.

        To use other symmetric scores with a self-similarity of 1, pass `links` with those scores as `scored_links`.
        Duplicates inherit their representative's scores, so the many pairs among them are never scored.
        """
        links = self.links if scored_links is None else scored_links
        representative_pairs = self._completed(links).withColumnsRenamed(
            {"a": "first", "b": "second"}
        )
        left_expanded = skew_join(
            self.members.toDF("a", "first"), representative_pairs, "first"
        )
        return many_to_many_join(
            left_expanded, self.members.toDF("b", "second"), "second"
        ).select(*links.columns)

    def groups(self) -> DataFrame:
        """Return (node, component, n_nodes): each vector's connected component in the similarity graph."""
        components = connected_components(
            self.links.select("a", "b").toDF("src", "dst")
        )
        labelled = skew_join(
            self.members,
            components.withColumnRenamed("node", "original"),
            "original",
            "left",
        )
        return canonicalize_labels(
            labelled.select("item", F.coalesce("component", "original")).toDF(
                "node", "label"
            )
        )

    def _completed(self, links: DataFrame) -> DataFrame:
        self_scores = (F.lit(1.0) for _ in links.drop("a", "b").columns)
        return mirror_pairs(links).union(
            self._originals.select("item", "item", *self_scores)
        )


def _find_similar_pairs(
    vectors: PackedVectors, copies: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidates by prefix filtering (Bayardo, Ma and Srikant, 2007), then score each one exactly.

    The duplicate items in `copies` are excluded. Terms are bucketed from rare to frequent. The norms of two
    vectors' suffixes, starting at their first shared term, bound their dot product. So only a vector's prefix
    can generate a similar pair, and frequent terms, which sort last, generate almost no candidates.

    Terms are also hashed into cells, and a vector's signature (the `outline` column) holds its norm in each cell.
    The dot product of two signatures bounds that of the vectors, so most pairs are pruned in the join, before any
    further shuffle. The bounds use only term hashes: collisions can add false positives but never false negatives,
    and the exact score distinguishes the colliding terms.

    A vector of up to `PACKED_TERMS` terms is packed into one row, as is a pair of such vectors. Wider vectors stay
    distributed across tasks, and their pairs are scored term by term.
    """
    threshold_sq = max(threshold - 2 / SCORE_ROUNDING_SCALE, 0.0) ** 2
    bands = stage(_build_frequency_bands(vectors.rows))
    non_null_entries = F.filter("entries", lambda entry: entry["term"].isNotNull())
    packed = vectors.narrow.filter("item IS NOT NULL").withColumn(
        "entries", non_null_entries
    )
    signatures = stage(
        skew_join(
            _compute_signatures(packed, bands, threshold_sq),
            copies,
            "item",
            "left_anti",
        )
    )
    prefixes = signatures.select(
        "item", "outline", F.inline("openings"), F.lit(False).alias("is_wide")
    )

    if vectors.wide is not None:
        wide = stage(
            _with_buckets(skew_join(vectors.wide, copies, "item", "left_anti"), bands)
        )
        candidates = stage(
            _generate_candidates(
                prefixes.unionByName(stage(_compute_wide_prefixes(wide, threshold_sq))),
                threshold_sq,
            )
        )
        scores = _score_packed_pairs(candidates.filter("NOT is_wide"), packed)
        scores = scores.union(
            _score_unpacked_pairs(candidates.filter("is_wide"), vectors.rows)
        )
    else:
        scores = _score_packed_pairs(
            _generate_candidates(prefixes, threshold_sq), packed
        )
    return scores.filter(round_for_ranking(F.col("score")) >= threshold)


def _hash_terms(vectors: DataFrame) -> DataFrame:
    return vectors.filter("term IS NOT NULL").withColumn("term", F.hash("term"))


def _build_frequency_bands(vectors: DataFrame) -> DataFrame:
    """Return (term, band) for the most frequent term hashes. All other terms fall into the first band.

    Prefix filtering is exact under any term order, so capping the size of this table loses no results.
    """
    frequent_terms = (
        _hash_terms(vectors)
        .groupBy("term")
        .count()
        .filter(F.col("count") > RARE_HOLDERS)
    )
    top_terms = frequent_terms.orderBy(F.desc("count"), "term").limit(BANDED_TERMS)
    return top_terms.select(
        "term", F.floor(2 * F.log2("count")).cast("int").alias("band")
    )


def _with_buckets(vectors: DataFrame, bands: DataFrame) -> DataFrame:
    """Hash each term and add its `bucket` column."""
    bucket = F.coalesce("band", F.lit(0)) * BUCKETS_PER_BAND + F.pmod(
        "term", BUCKETS_PER_BAND
    )
    return (
        skew_join(_hash_terms(vectors), bands, "term", "left")
        .withColumn("bucket", bucket)
        .drop("band")
    )


def _compute_signatures(
    packed: DataFrame, bands: DataFrame, threshold_sq: float
) -> DataFrame:
    """Compute (item, outline, openings) for each packed vector, without shuffling the vectors.

    `outline` is the signature. `openings` is the prefix: the terms, in bucket order, whose squared suffix norm
    (`rest`) is at least `threshold_sq`.
    """
    band_table = bands.toArrow().sort_by("term")
    lookup = band_table["term"].to_numpy(), np.append(
        band_table["band"].to_numpy(), np.int32(0)
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(
                batch["terms"].offsets.to_numpy(), WEIGHTS_AT_ONCE
            ):
                yield _compute_batch_signatures(batch[chunk], *lookup, threshold_sq)

    signature_ddl = "outline array<tinyint>, openings array<struct<bucket int, term int, rest double>>"
    hashed = packed.selectExpr(
        "item",
        "transform(entries, e -> hash(e.term)) AS terms",
        "entries.weight AS weights",
    )
    return hashed.mapInArrow(
        process_batches,
        StructType([packed.schema["item"], *StructType.fromDDL(signature_ddl)]),
    )


def _compute_batch_signatures(
    batch: pa.RecordBatch,
    frequent_terms: np.ndarray,
    bands: np.ndarray,
    threshold_sq: float,
) -> pa.RecordBatch:
    """Compute the signatures and prefixes of one Arrow batch.

    `bands` holds the band of each of the sorted `frequent_terms`, followed by the default band for all other terms.
    """
    offsets = arrays.lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
    row_indices = arrays.offsets_to_parent_indices(offsets)
    terms = batch["terms"].flatten().to_numpy()
    squares = (
        np.nan_to_num(
            batch["weights"].flatten().to_numpy(zero_copy_only=False).astype(float)
        )
        ** 2
    )
    cell_sq_norms = np.bincount(
        row_indices * SIGNATURE_CELLS + terms % SIGNATURE_CELLS,
        squares,
        len(batch) * SIGNATURE_CELLS,
    )
    signatures = arrays.lists(
        np.ceil(_QUANTIZATION_STEPS * np.sqrt(cell_sq_norms)).astype(np.int8),
        np.arange(len(offsets)) * SIGNATURE_CELLS,
    )

    buckets = (
        bands[arrays.find(frequent_terms, terms)] * BUCKETS_PER_BAND
        + terms % BUCKETS_PER_BAND
    )
    order = np.lexsort((terms, buckets, row_indices))
    cumulative_squares = arrays.lengths_to_offsets(
        np.ceil(squares[order] / _PRECISION).astype(np.int64)
    )
    suffix_sq_norms = (
        cumulative_squares[offsets[row_indices + 1]] - cumulative_squares[:-1]
    ) * _PRECISION
    in_prefix = suffix_sq_norms >= threshold_sq
    fields = {
        "bucket": buckets[order[in_prefix]],
        "term": terms[order[in_prefix]],
        "rest": suffix_sq_norms[in_prefix],
    }
    prefixes = arrays.lists(
        pa.record_batch(fields).to_struct_array(),
        arrays.lengths_to_offsets(in_prefix)[offsets],
    )
    return pa.record_batch(
        {"item": batch["item"], "outline": signatures, "openings": prefixes}
    )


def _compute_wide_prefixes(vectors: DataFrame, threshold_sq: float) -> DataFrame:
    """Return the terms in each wide vector's prefix buckets.

    A task holds one row per bucket and cell, regardless of the vector's width.
    """
    sq_norm = F.sum(F.col("weight") * F.col("weight")).alias("square")
    partial_sq_norms = vectors.groupBy(
        "item", "bucket", F.pmod("term", SIGNATURE_CELLS).alias("cell")
    ).agg(sq_norm)
    prefix_buckets = F.collect_set(
        F.when(F.col("rest") >= threshold_sq, F.struct("bucket", "rest"))
    )
    cell_norm_sql = "sqrt(aggregate(filter(parts, part -> part.cell = at), 0D, (total, part) -> total + part.square))"
    signature_sql = f"transform(sequence(0, {SIGNATURE_CELLS - 1}), at -> tinyint(ceil({_QUANTIZATION_STEPS} * {cell_norm_sql})))"
    signatures = (
        partial_sq_norms.withColumn(
            "rest",
            F.sum("square").over(Window.partitionBy("item").orderBy(F.desc("bucket"))),
        )
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("cell", "square")).alias("parts"),
            prefix_buckets.alias("openings"),
        )
        .withColumn("outline", F.expr(signature_sql))
    )
    prefixes = skew_join(
        vectors,
        signatures.select("item", "outline", F.inline("openings")),
        ["item", "bucket"],
    )
    return prefixes.select(
        "item", "outline", "bucket", "term", "rest", F.lit(True).alias("is_wide")
    )


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join.

    Spark estimates the size of packed rows from their compressed files, and would otherwise broadcast
    an entire model through the driver.
    """
    return rows.hint("merge")


def _generate_candidates(prefixes: DataFrame, threshold_sq: float) -> DataFrame:
    """Return (a, b, is_wide) for the pairs that pass the suffix norm and signature filters.

    Rare terms occur in too few vectors to need a tiled join.
    """

    def build_join_sides(condition: Column) -> list[DataFrame]:
        return [
            rename_for_side(prefixes.filter(condition).drop("bucket"), side)
            for side in ("a", "b")
        ]

    is_rare = F.col("bucket") < BUCKETS_PER_BAND
    upper_bound = F.expr(
        "aggregate(zip_with(outline_a, outline_b, (x, y) -> int(x) * y), 0, (total, xy) -> total + xy)"
    )
    return (
        skew_join(*map(_disable_broadcast, build_join_sides(is_rare)), "term")
        .unionByName(tiled_join(*build_join_sides(~is_rare), "term"))
        .filter(
            (F.col("a") < F.col("b"))
            & (F.col("rest_a") * F.col("rest_b") >= threshold_sq)
        )
        .filter(upper_bound >= threshold_sq**0.5 * _QUANTIZATION_STEPS**2)
        .selectExpr("a", "b", "is_wide_a OR is_wide_b AS is_wide")
        .distinct()
    )


def _score_packed_pairs(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    weights = _disable_broadcast(
        packed.select(
            "item", F.map_from_entries(F.sort_array("entries")).alias("weights")
        )
    )
    for side in ("a", "b"):
        pairs = skew_join(pairs, rename_for_side(weights, side), side)
    products_sql = (
        "map_values(map_zip_with(weights_a, weights_b, (term, x, y) -> nvl(x * y, 0D)))"
    )
    return pairs.selectExpr(
        "a",
        "b",
        f"least(aggregate({products_sql}, 0D, (total, xy) -> total + xy), 1D) AS score",
    )


def _score_unpacked_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    candidate_vectors = prefilter_by_keys(
        vectors, pairs.select(F.explode(F.array("a", "b")).alias("item")), "item"
    )
    score = unit_dot(F.col("weight_a"), F.col("weight_b"))
    return (
        join_shared_terms(pairs.select("a", "b"), candidate_vectors)
        .groupBy("a", "b")
        .agg(score.alias("score"))
    )
