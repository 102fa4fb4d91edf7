"""Equi-joins that stay balanced across the cluster when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.session import get_shuffle_partitions

Keys = str | Sequence[str]

TILE_ROWS = 512
BLOOM_FILTER_WORDS = 1 << 18


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot keys. Put the skewed side on the left.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffles
    and no downstream operator relies on their partitioning. Joining rows to their own aggregate breaks
    the first condition, and grouping by the key afterwards breaks the second. Adding a temporary
    derived join key restores both. A side that turns out to be small is still broadcast.
    """
    keys = _listed(on)
    derived_key = F.hash(F.col(keys[0]).try_cast(left.schema[keys[0]].dataType)).alias(
        "_own_key"
    )
    return (
        left.select("*", derived_key)
        .join(right.select("*", derived_key), [*keys, "_own_key"], how)
        .drop("_own_key")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, repeats: bool = False
) -> DataFrame:
    """Inner join with partitions balanced by output size (fragment-and-replicate join).

    AQE detects skew from input bytes, so it misses a key whose few thousand rows per side produce
    millions of pairs. This join splits such a key's pairs into a grid of tiles: a left row is assigned
    to one grid row and replicated across its columns, and vice versa for a right row. Each pair is
    produced in exactly one tile. Both inputs are read twice.

    Rows are assigned by a hash of their values. Set `repeats` if the inputs may contain duplicate rows:
    duplicates are then counted, distributed round-robin over the grid, and re-expanded in their tiles.
    """
    keys = _listed(on)
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def count_tiles(side: str, other: str) -> Column:
        """Count the tiles on one axis. A narrow grid may be longer, since it takes many tiles to balance the partitions."""
        return _tile_count(
            F.col(side),
            F.greatest(
                F.lit(num_partitions),
                16 * num_partitions / _tile_count(F.col(other) + 1, num_partitions),
            ),
        )

    grid_dims = {
        "_rows": count_tiles("_left", "_right"),
        "_columns": count_tiles("_right", "_left"),
    }
    grids = (
        _count_rows_per_key(left, right, keys)
        .withColumns(grid_dims)
        .filter("_rows > 1 OR _columns > 1")
        .drop("_left", "_right")
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        # Avoid hashing floats: a recomputed value may differ in its last bit and move a retried row to another tile.
        hash_cols = [
            name
            for name, dtype in df.dtypes
            if "float" not in dtype and "double" not in dtype
        ] or keys
        axis_size = f"greatest({salt_axis}s, 1)"
        salt = F.hash(*hash_cols).cast("long")
        if repeats:
            df = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        df = skew_join(df, grids, keys, "left")
        if repeats:
            df = df.withColumn(
                "_turn", F.expr(f"explode(sequence(0, least(_n, {axis_size}) - 1))")
            )
            df, salt = df.withColumn(
                "_n", F.expr(f"(_n - _turn - 1) div {axis_size} + 1")
            ), salt + F.col("_turn")
        df = (
            df.withColumn(salt_axis, F.pmod(salt, F.expr(axis_size)).cast("int"))
            .withColumn(
                replica_axis,
                F.expr(f"explode(sequence(0, greatest({replica_axis}s, 1) - 1))"),
            )
            .drop("_rows", "_columns", "_turn")
            .repartition(num_partitions, *keys, "_row", "_column")
        )
        return (
            df.withColumn("_n", F.expr("explode(array_repeat(true, int(_n)))")).drop(
                "_n"
            )
            if repeats
            else df
        )

    pairs = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), [*keys, "_row", "_column"]
    )
    return pairs.drop("_row", "_column")


def tiled_self_join(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return (key, first, second) for each unordered pair of rows sharing a key, as structs, including self-pairs.

    Only tiles on and above the diagonal are generated. The order within a pair depends only on the two
    values of `id_col`, which must be unique per key.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    grids = (
        df.groupBy(key)
        .agg(_tile_count(F.count("*"), num_partitions).alias("extent"))
        .filter("extent > 1")
    )
    id_hash = F.pmod(F.xxhash64(id_col), F.lit(1 << 32)).alias("draw")
    bucketed = skew_join(
        df.select(key, F.struct(*df.drop(key).columns).alias("row"), id_hash),
        grids,
        key,
        "left",
    )
    bucketed = bucketed.fillna({"extent": 1}).withColumn(
        "block", F.expr("int(shiftright(draw * extent, 32))")
    )

    def build_side(name: str, *tile_exprs: str) -> DataFrame:
        return bucketed.selectExpr(
            key, f"row AS {name}", f"draw AS {name}_draw", *tile_exprs
        ).repartition(num_partitions, key, "i", "j")

    first = build_side(
        "first", "block AS i", "explode(sequence(block, extent - 1)) AS j"
    )
    second = build_side("second", "explode(sequence(0, block)) AS i", "block AS j")
    is_ordered = f"first_draw < second_draw OR first_draw = second_draw AND first.{id_col} <= second.{id_col}"
    return (
        first.join(second, [key, "i", "j"])
        .filter(is_ordered)
        .select(key, "first", "second")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Keys, keep_unmatched: bool = False
) -> DataFrame:
    """Inner or left join where both sides may contain duplicate keys and duplicate rows.

    A single count picks the strategy: tiling is used only if some key fans its left rows out to more than one tile of pairs.
    """
    keys = _listed(on)
    max_pairs = (
        _count_rows_per_key(left, right, keys)
        .filter("_right > 1")
        .agg(F.expr("max(double(_left) * _right)"))
        .first()[0]
    )
    if (max_pairs or 0) <= TILE_ROWS**2:
        return skew_join(left, right, keys, "left" if keep_unmatched else "inner")
    matched = tiled_join(left, right, keys, repeats=True)
    if keep_unmatched:
        unmatched = skew_join(left, right.select(*keys).distinct(), keys, "left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True)
    return matched


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Bloom-filter `df` to the keys in `keys_df` without shuffling `df`. False positives are possible.

    Use before an exact join with far fewer keys than there are rows. Only a bounded-size bitset is broadcast,
    regardless of the number of keys. Key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*_listed(on))
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    tagged = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    return tagged.groupBy(*keys).agg(
        F.expr("count_if(_is_left) AS _left"),
        F.expr("count_if(NOT _is_left) AS _right"),
    )


def _tile_count(count: Column, max_tiles: Column | int) -> Column:
    return F.least(F.ceil(count / TILE_ROWS), F.lit(max_tiles)).cast("int")


def _listed(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
