"""An n-gram Jaccard self-join using MinHash LSH (Broder, 1997; Leskovec, Rajaraman and Ullman, chapter 3).

Exact duplicates are first collapsed to one representative. Representatives that agree on a signature band share a
bucket, where their full shingle sets are compared. Large buckets are split into tiles of bounded size. Pairs are
never materialised outside a tile: each tile returns only its members' link counts and a spanning forest.

A large group of near duplicates produces a large bucket in every band. These are combined into one merged bucket
(the `crowd` column), whose members are first compared with its most central member, the pivot. Members close to the
pivot form the core, which is provably a clique, so its links are counted arithmetically and only pairs involving a
non-core member are verified in tiles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import map_groups, apply_text_udf
from linkloom.llm.columns import DOC_KEY, doc_key_columns, select_by_doc_key, sieve
from linkloom.llm.minhash import LshConfig, verify_tiles
from linkloom.llm.staging import distilled
from linkloom.operators.graph.components import connected_components
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import first_per_group
from linkloom.operators.summaries import union_by_name, with_group_aggregates
from linkloom.scratch import Staged, stage
from linkloom.session import get_shuffle_partitions


@distilled
def jaccard_classes(docs: DataFrame, banding: LshConfig = LshConfig()) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per distinct (doc_id, text).

    The output columns are the document key, `doc_id`, `copy_of`, `class_id`, `n_links` and `is_first`.

    `n_links` counts the other documents linked to this one, including exact duplicates. A cluster is a connected
    component of the link graph. `class_id` is its smallest id, and `is_first` flags that document. `copy_of` is the
    smallest id with the same shingles. Texts without words are exact duplicates of each other, and duplicate rows
    count as one document.
    """
    sketch = apply_text_udf(
        "text", banding.sketch, "size long, digest binary, bands array<long>"
    )
    sketches = stage(
        docs.select(*doc_key_columns(), "doc_id", sketch.alias("sketch")).select(
            *DOC_KEY, "doc_id", "sketch.*"
        )
    )
    members = sketches.select(*DOC_KEY, "doc_id", "digest").distinct()
    copy_counts = members.groupBy("digest").agg(F.count("*").alias("copies"))
    representatives = stage(
        first_per_group(sketches, ["digest"], DOC_KEY).join(copy_counts, "digest")
    )

    links = _find_links(
        representatives, docs.select(*doc_key_columns(), "text"), banding
    )
    link_counts = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = link_counts.join(
        connected_components(
            links.filter("src <> dst").select("src", "dst").distinct()
        ),
        "node",
    )
    clusters = representatives.withColumn("node", F.struct(*DOC_KEY)).join(
        components, "node", "left"
    )
    clusters = clusters.select(
        "digest",
        F.col("doc").alias("copy_of"),
        F.nvl("component", "node").alias("first"),
        (F.nvl("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    is_first = (F.struct(*DOC_KEY) == F.col("first")).alias("is_first")
    return skew_join(members, clusters, "digest").select(
        *DOC_KEY,
        "doc_id",
        "copy_of",
        F.col("first.doc").alias("class_id"),
        "n_links",
        is_first
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, preserving the input schema."""
    return select_by_doc_key(
        docs, jaccard_classes(docs, banding).filter("is_first").select(*DOC_KEY)
    )


def _find_links(
    representatives: DataFrame, texts: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return (src, dst, n_links) edges that span the link graph, where `n_links` sums to each `src`'s link count."""
    banded = representatives.select(
        *DOC_KEY, "size", F.posexplode("bands").alias("band", "bucket")
    )
    banded = stage(
        skew_join(
            banded, banded.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    is_large = F.col("count") > banding.crowd_rows
    merged = _merge_large_buckets(banded.filter(is_large), texts, banding)

    # Treat each merged bucket as a bucket in an extra band that precedes the others.
    banded = union_by_name(
        [
            banded.filter(~is_large),
            banded.filter(is_large).join(merged, DOC_KEY, "left_anti"),
        ]
    )
    banded = banded.selectExpr(
        *DOC_KEY, "size", "band + 1 AS band", "bucket", "false AS is_core"
    )
    assignments = _assign_tiles(
        banded.union(merged.selectExpr(*DOC_KEY, "size", "0", "crowd", "is_core")),
        banding,
    )
    bands = F.array_prepend("bands", F.nvl("crowd", F.xxhash64(*DOC_KEY))).alias(
        "bands"
    )
    assignments = (
        assignments.join(representatives, DOC_KEY)
        .join(merged, DOC_KEY, "left")
        .select(*DOC_KEY, "places", "copies", bands)
    )

    tile_members = _join_texts(stage(assignments), texts).select(
        *DOC_KEY, "copies", "bands", "text", F.inline("places")
    )
    schema = "src struct<doc: long, version: int>, dst struct<doc: long, version: int>, n_links long"
    verified = stage(
        map_groups(
            tile_members, "tile", lambda tiles: verify_tiles(tiles, banding), schema
        )
    )

    cores = with_group_aggregates(
        merged.filter("is_core").join(representatives, DOC_KEY),
        ["crowd"],
        total=F.sum("copies"),
    )
    return verified.union(
        stage(
            cores.selectExpr(
                "struct(doc, version) AS src", "pivot", "total - copies AS n_links"
            )
        )
    )


def _merge_large_buckets(
    large_buckets: DataFrame, texts: DataFrame, banding: LshConfig
) -> DataFrame:
    """Merge overlapping buckets where that reduces candidate pairs. Return (doc, version, size, crowd, pivot, is_core)."""
    aggregates = (
        F.min("bucket").alias("node"),
        F.max("size").alias("size"),
        F.sum("count").alias("partners"),
    )
    members = Staged(large_buckets.groupBy(*DOC_KEY).agg(*aggregates))
    if not members.count:
        return members.rows.selectExpr(
            "*", "node AS crowd", "struct(doc, version) AS pivot", "false AS is_core"
        )

    overlaps = (
        large_buckets.join(members.rows, DOC_KEY)
        .selectExpr("bucket AS src", "node AS dst")
        .distinct()
    )
    merged = skew_join(
        members.rows,
        connected_components(overlaps).withColumnRenamed("component", "crowd"),
        "node",
    )
    pivot = F.max(F.struct("partners", *DOC_KEY)).dropFields("partners")
    merged = with_group_aggregates(
        merged, ["crowd"], pivot=pivot, is_cheaper=F.count("*") <= F.avg("partners")
    )
    merged = stage(_join_texts(stage(merged.filter("is_cheaper")), texts))

    pivots = merged.filter(F.struct(*DOC_KEY) == F.col("pivot")).selectExpr(
        "crowd", "text AS pivot_text"
    )
    is_core = F.arrow_udf(banding.is_core, "boolean")("text", "pivot_text").alias(
        "is_core"
    )
    return stage(
        skew_join(merged, pivots, "crowd").select(
            *DOC_KEY, "size", "crowd", "pivot", is_core
        )
    )


def _assign_tiles(banded: DataFrame, banding: LshConfig) -> DataFrame:
    """Assign bucket members to tiles, returning each document's `places` as an array of (tile, band, side)."""
    is_core = F.col("is_core")
    target_blocks = math.sqrt(8 * get_shuffle_partitions(banded.sparkSession))

    def n_blocks(condition: Column) -> Column:
        """Return enough blocks for each tile to fit in a task and for a large bucket's tiles to occupy all tasks."""
        count = F.count_if(condition)
        size = F.sum(F.when(condition, F.col("size")))
        parallel_blocks = F.least(count / banding.crowd_rows, F.lit(target_blocks))
        return F.least(
            count,
            F.ceil(
                F.greatest(
                    count / banding.tile_rows,
                    size / banding.tile_bytes,
                    parallel_blocks,
                )
            ),
        )

    buckets = banded.groupBy("bucket", "band").agg(
        n_blocks(~is_core).alias("loose"),
        n_blocks(is_core).alias("core"),
        F.min("doc").alias("least"),
        F.bit_xor(F.xxhash64(*DOC_KEY)).alias("checksum"),
    )
    # Similar texts collide in many bands. Deduplicate buckets with identical members, since they add no new pairs.
    buckets = first_per_group(
        buckets.filter("loose > 0"), ["least", "checksum"], ["band"]
    )

    doc_hash = F.xxhash64(*DOC_KEY)
    other_block = F.col("other")
    block = F.when(is_core, F.col("loose") + F.pmod(doc_hash, "core")).otherwise(
        F.pmod(doc_hash, "loose")
    )
    assignment = F.struct(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        "band",
        F.signum(block - other_block).cast("byte").alias("side"),
    )
    other_blocks = F.expr("explode(sequence(0, loose + if(is_core, 0, core) - 1))")
    assignments = skew_join(banded, buckets, ["bucket", "band"]).withColumn(
        "other", other_blocks
    )
    return assignments.groupBy(*DOC_KEY).agg(F.collect_list(assignment).alias("places"))


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return df.join(sieve(texts, df), DOC_KEY).dropDuplicates(DOC_KEY)
