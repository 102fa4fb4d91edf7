"""The prefix-filtered join of `decontamination` for benchmarks too large to broadcast, with windows in a DataFrame.

The corpus is scanned twice regardless of benchmark size: once to locate the windows' shingles, and once to read the
words around the shingles chosen as prefixes. Only a fixed-size bitmap prefilter passes through the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import (
    lengths_to_offsets,
    lists,
    offsets_to_parent_indices,
    concat_ranges,
)
from linkloom.llm.batches import (
    Batches,
    broadcast,
    sum_over_partitions,
    iter_text_slices,
)
from linkloom.llm.columns import DOC_KEY, doc_key_columns, sieve
from linkloom.llm.staging import distilled
from linkloom.llm.texts import ALPHANUMERIC, Words, shingle_hashes
from linkloom.operators.joins import skew_join
from linkloom.scratch import stage

_PREFILTER_BITS = 25
_SPANS_PER_BATCH = 1 << 16


@distilled
def join_windows(
    docs: DataFrame, items: DataFrame, window: int, shingle_words: int
) -> DataFrame:
    """Return the document key, `hit_words` and `items` of each distinct text that contains a benchmark window."""
    docs = docs.select(*doc_key_columns(), "text")
    windows = stage(_build_windows(items, window, shingle_words))
    shingles = windows.select(
        "words", "length", F.posexplode("shingles").alias("offset", "shingle")
    )
    widths = [
        width
        for (width,) in windows.select(F.least("length", F.lit(shingle_words)))
        .distinct()
        .collect()
    ]
    postings = stage(_postings(docs, shingles.select("shingle"), widths))

    shingle_counts = skew_join(
        shingles, postings.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest_shingles = shingle_counts.groupBy("words").agg(
        F.min(F.struct("count", "offset", "shingle", "length")).alias("prefix")
    )
    # Windows with the same prefix at the same offset need the same span of a text, so deduplicate to read it once.
    prefixes = rarest_shingles.select("prefix.*").filter("count > 0").distinct()

    spans = skew_join(postings, prefixes, "shingle").withColumn(
        "start", F.col("place") - F.col("offset")
    )
    spans = spans.filter("start >= 0 AND start + length <= n_words").groupBy(*DOC_KEY)
    spans = stage(spans.agg(F.collect_set(F.struct("start", "length")).alias("spans")))
    span_words = _explode_spans(
        sieve(docs, spans).dropDuplicates(DOC_KEY).join(spans, DOC_KEY)
    )
    hits = stage(skew_join(span_words, windows.select("words"), "words", "left_semi"))

    hit_positions = hits.select(
        *DOC_KEY, F.expr("explode(sequence(start, start + length - 1)) AS place")
    )
    hit_items = skew_join(
        hits.select(*DOC_KEY, "words").distinct(),
        windows.select("words", "item_id").distinct(),
        "words",
    )
    hits_by_doc = hit_positions.unionByName(
        hit_items.drop("words"), allowMissingColumns=True
    ).groupBy(*DOC_KEY)
    agg_exprs = (F.sort_array(F.collect_set(name)) for name in ("place", "item_id"))
    return hits_by_doc.agg(*agg_exprs).toDF(*DOC_KEY, "hit_words", "items")


def _build_windows(items: DataFrame, window: int, shingle_words: int) -> DataFrame:
    def extract_windows(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            words = texts.words(ALPHANUMERIC)
            word_counts = np.diff(words.bounds)
            window_counts = np.where(
                word_counts > 0, np.maximum(word_counts - window, 0) + 1, 0
            )
            starts = concat_ranges(words.bounds[:-1], window_counts)
            lengths = np.repeat(np.minimum(word_counts, window), window_counts)
            widths = np.repeat(
                np.minimum(word_counts, min(window, shingle_words)), word_counts
            )
            hashes = shingle_hashes(
                words.hashes(), np.arange(len(widths)), widths
            ).view(np.int64)
            shingle_counts = np.maximum(lengths - shingle_words, 0) + 1
            item_ids = rows["item_id"].take(
                offsets_to_parent_indices(lengths_to_offsets(window_counts))
            )
            shingles = hashes[concat_ranges(starts, shingle_counts)]
            columns = [
                item_ids,
                _join_words(words, starts, lengths),
                lengths,
                lists(shingles, lengths_to_offsets(shingle_counts)),
            ]
            yield pa.record_batch(columns, ["item_id", "words", "length", "shingles"])

    return items.mapInArrow(
        extract_windows,
        "item_id string, words binary, length long, shingles array<long>",
    )


def _postings(docs: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """Return the positions of document shingles that pass the bitmap prefilter. If it saturates, all of them pass."""

    def build_bitmap(batches: Batches) -> np.ndarray:
        bitmap = np.zeros(1 << _PREFILTER_BITS, bool)
        for batch in batches:
            bitmap[batch["shingle"].to_numpy() & (len(bitmap) - 1)] = True
        return bitmap

    prefilter = broadcast(
        docs.sparkSession,
        sum_over_partitions(shingles, build_bitmap, 1 << _PREFILTER_BITS, bool),
    )

    def find_postings(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            words = texts.words(ALPHANUMERIC)
            word_hashes = words.hashes()
            word_counts = np.diff(words.bounds)
            for width in widths:
                shingle_counts = np.maximum(word_counts - width + 1, 0)
                doc_shingles = shingle_hashes(
                    word_hashes, concat_ranges(words.bounds[:-1], shingle_counts), width
                ).view(np.int64)
                is_candidate = prefilter.value[
                    doc_shingles & (len(prefilter.value) - 1)
                ]
                text_indices = offsets_to_parent_indices(
                    lengths_to_offsets(shingle_counts)
                )[is_candidate]
                columns = {
                    "n_words": word_counts[text_indices],
                    "place": concat_ranges(0, shingle_counts)[is_candidate],
                    "shingle": doc_shingles[is_candidate],
                }
                yield pa.record_batch(
                    {name: rows[name].take(text_indices) for name in DOC_KEY} | columns
                )

    return docs.mapInArrow(
        find_postings, "doc long, version int, n_words long, place long, shingle long"
    )


def _explode_spans(candidates: DataFrame) -> DataFrame:
    """Explode each text's `spans` into one row per span, with the `words` that the span covers."""

    def extract_span_words(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            words = texts.words(ALPHANUMERIC)
            spans = rows["spans"]
            flat_spans = np.array(
                [
                    offsets_to_parent_indices(
                        lengths_to_offsets(spans.value_lengths().to_numpy())
                    ),
                    *spans.flatten().flatten(),
                ]
            )
            for batch_start in range(0, flat_spans.shape[1], _SPANS_PER_BATCH):
                text_indices, starts, lengths = flat_spans[
                    :, batch_start : batch_start + _SPANS_PER_BATCH
                ]
                columns = {
                    "start": starts,
                    "length": lengths,
                    "words": _join_words(
                        words, words.bounds[text_indices] + starts, lengths
                    ),
                }
                yield pa.record_batch(
                    {name: rows[name].take(text_indices) for name in DOC_KEY} | columns
                )

    return candidates.mapInArrow(
        extract_span_words,
        "doc long, version int, start long, length long, words binary",
    )


def _join_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join the words of each (start, length) span with spaces."""
    return pc.binary_join(
        lists(
            words.spellings().take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        ),
        b" ",
    )
