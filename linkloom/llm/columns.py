"""Document keys, and helpers for joining results to documents while preserving their existing columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "version"]

_BLOOM_FILTER_WORDS = 1 << 20

ColumnBuilder = Callable[[Column], dict[str, Column]]


def doc_key_columns() -> list[Column]:
    """Return the `doc` and `version` columns, which identify and order documents even with null or duplicate ids.

    `doc` is the id or, if that is null, a surrogate id near the top of the long range, derived from a hash of the
    text. `version` is a hash of the text.
    """
    surrogate_id = F.lit(2**63 - 1) - F.pmod(F.xxhash64("text"), F.lit(2**40))
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc"),
        F.hash("text").alias("version"),
    ]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def attach_results(
    docs: DataFrame, results: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left join `results` on the document key and add columns built from the matching row (null if unmatched)."""
    joined, key_cols, result_col = _join_on_doc_key(docs, results, "left")
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        *key_cols, result_col
    )


def select_by_doc_key(
    docs: DataFrame, selected: DataFrame, build_columns: ColumnBuilder = lambda _: {}
) -> DataFrame:
    """Return one row of `docs` per document key in `selected`, adding columns built from the matching row."""
    joined, key_cols, result_col = _join_on_doc_key(docs, selected, "inner")
    # Rows with the same id and text are interchangeable, even if their other columns differ.
    return (
        joined.dropDuplicates(key_cols)
        .withColumns(build_columns(F.col(result_col)))
        .drop(*key_cols, result_col)
    )


def sieve(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Prefilter `docs` to rows whose document key may be in `doc_keys`, so that a later join shuffles less data.

    Uses a Bloom filter, broadcast as at most `_BLOOM_FILTER_WORDS` rows. A saturated filter passes every row.
    """
    key_hash = F.xxhash64(*DOC_KEY)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = doc_keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return docs.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def _join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, list[str], str]:
    result_col = unused_column_name(docs)
    key_cols = [result_col + name for name in DOC_KEY]
    packed = results.select(*DOC_KEY, F.struct("*")).toDF(*key_cols, result_col)
    return (
        docs.withColumns(dict(zip(key_cols, doc_key_columns(), strict=True))).join(
            packed, key_cols, how
        ),
        key_cols,
        result_col,
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once where Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), func)[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
