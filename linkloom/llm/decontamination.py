"""Detect benchmark contamination in documents using a set containment join with prefix filtering.

A window is 13 consecutive words of a benchmark item, or the whole item if it is shorter. Its shingles are ordered
by corpus frequency. A document that contains the window contains all of them, so the prefix filter only needs the
first, rarest shingle, which serves as the join key between documents and windows. The offset of that shingle in
the window determines the candidate span in the document, which is then verified word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    find,
    lists,
    offsets_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    sums,
)
from linkloom.llm.batches import (
    Batches,
    broadcast,
    sum_over_partitions,
    apply_text_udf,
    iter_text_slices,
)
from linkloom.llm.columns import attach_results, unused_column_name
from linkloom.llm.texts import ALPHANUMERIC, Texts, Words, shingle_hashes
from linkloom.llm.window_join import join_windows

SHINGLE_WORDS = 3

_PREFILTER_BITS = 24
_CANDIDATES_PER_BATCH = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add columns describing the overlap of each document's full text with the items of `benchmark` (item_id, text).

    `n_words` is the word count, and `hit_words` lists the zero-based positions of words covered by a matching
    window. `items` holds the ids of the matching items as sorted strings, excluding nulls. `contaminated` is true if
    at least one word, and at least `min_percent` percent of all words, are covered. Items without words match nothing.

    A benchmark of up to `broadcast_bytes` is broadcast, which takes two scans of the corpus. A larger one is joined
    as a table by `window_join`, which gives the same result in three scans.
    """
    match_col = unused_column_name(docs)
    results = {
        name: F.col(match_col)[name] for name in ("n_words", "hit_words", "items")
    }
    matched = _with_matches(docs, match_col, benchmark, window_size, broadcast_bytes)
    return matched.withColumns(
        {**results, "contaminated": _is_contaminated(F.col(match_col), min_percent)}
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, without adding any columns."""
    match_col = unused_column_name(docs)
    matched = _with_matches(docs, match_col, benchmark, window_size, broadcast_bytes)
    return matched.filter(~_is_contaminated(F.col(match_col), min_percent)).drop(
        match_col
    )


def _is_contaminated(matches: Column, min_percent: int) -> Column:
    n_hits = F.size(matches["hit_words"]).cast("long")
    return (n_hits > 0) & (100 * n_hits >= min_percent * matches["n_words"])


def _with_matches(
    docs: DataFrame,
    match_col: str,
    benchmark: DataFrame,
    window_size: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Add `match_col`, a struct of `n_words`, `hit_words` and `items`."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    if (
        items.agg(F.sum(F.octet_length(F.concat_ws("", *items.columns)))).first()[0]
        or 0
    ) <= broadcast_bytes:
        return docs.withColumn(
            match_col,
            _build_match_column(docs, Windows.of(items.toArrow(), window_size)),
        )

    word_counts = apply_text_udf(
        "text",
        lambda texts: [pa.array(np.diff(texts.words(ALPHANUMERIC).bounds))],
        "n_words long",
    )

    def build_columns(matches: Column) -> dict[str, Column]:
        fields = (
            F.nvl(matches[field], F.array()).alias(field)
            for field in ("hit_words", "items")
        )
        return {match_col: F.struct(word_counts["n_words"].alias("n_words"), *fields)}

    # Reserve the column name first, so that the join's temporary columns do not collide with it.
    return attach_results(
        docs.withColumn(match_col, F.lit(None)),
        join_windows(docs, items, window_size, SHINGLE_WORDS),
        build_columns,
    )


def _build_match_column(docs: DataFrame, windows: "Windows") -> Column:
    """Count shingle frequencies in the corpus and return a column that matches each window by its rarest shingle."""
    windows_bc = broadcast(docs.sparkSession, windows)
    n_shingles = len(windows.shingles)

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_shingles, np.int64)
        for _, texts in iter_text_slices(batches):
            np.add.at(
                counts, windows_bc.value.shingles_in(texts.words(ALPHANUMERIC))[1], 1
            )
        return counts

    frequencies = sum_over_partitions(
        docs.select("text"), count_shingles, n_shingles, np.int64
    )
    prefix_index_bc = broadcast(docs.sparkSession, windows.prefixes(frequencies))
    schema = "n_words long, hit_words array<long>, items array<string>"
    return apply_text_udf(
        "text",
        lambda texts: windows_bc.value.search(texts, prefix_index_bc.value),
        schema,
    )


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index from each shingle to the windows that use it as their prefix.

    Consecutive `bounds` delimit a shingle's postings: the `windows`, and its `offsets` within them.
    """

    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding word windows over the benchmark items.

    Window `k` covers `lengths[k]` words of `spellings` starting at `starts[k]`, and belongs to `item_ids[items[k]]`.
    `shingle_at` maps each word to the index, in the sorted `shingles`, of the shingle starting at that word. `sieve`
    is a bitmap over the high bits of the shingle hashes, which rejects most non-matching shingles without a search.
    """

    item_ids: pa.Array
    spellings: pa.Array
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    widths: list[int]
    shingles: np.ndarray
    shingle_at: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "Windows":
        items = items.sort_by("item_id")
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = Texts.of(items["text"].combine_chunks()).words(ALPHANUMERIC)
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window_size)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        widths = np.repeat(np.minimum(lengths, SHINGLE_WORDS), word_counts)
        shingles = shingle_hashes(words.hashes(), np.arange(len(widths)), widths)
        shingles, shingle_at = np.unique(shingles, return_inverse=True)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[shingles >> (64 - _PREFILTER_BITS)] = True
        return cls(
            encoded_ids.dictionary,
            words.spellings(),
            np.repeat(encoded_ids.indices.to_numpy(), window_counts),
            concat_ranges(words.bounds[:-1], window_counts).astype(np.int32),
            np.repeat(lengths, window_counts).astype(np.int32),
            np.unique(widths).tolist() or [1],
            shingles,
            shingle_at.astype(np.int32),
            prefilter,
        )

    def shingles_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions where a benchmark shingle starts, and the index of the shingle at each."""
        word_hashes = words.hashes()
        words_remaining = np.repeat(
            words.bounds[1:], np.diff(words.bounds)
        ) - np.arange(len(word_hashes))
        positions, shingle_ids = [], []
        for width in self.widths:
            starts = np.flatnonzero(words_remaining >= width)
            doc_shingles = shingle_hashes(word_hashes, starts, width)
            candidates = np.flatnonzero(
                self.sieve[(doc_shingles >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            positions.append(starts[candidates])
            shingle_ids.append(find(self.shingles, doc_shingles[candidates]))
        positions = np.concatenate(positions)
        shingle_ids = np.concatenate(shingle_ids)
        return positions[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]

    def prefixes(self, frequencies: np.ndarray) -> PrefixIndex:
        """Index each window by its rarest shingle, breaking ties by earliest position."""
        frequency_at = frequencies[self.shingle_at]
        max_offsets = np.maximum(self.lengths - SHINGLE_WORDS, 0)
        rarest = self.starts
        for offset in range(1, max_offsets.max(initial=0) + 1):
            candidate = self.starts + np.minimum(offset, max_offsets)
            rarest = np.where(
                frequency_at[candidate] < frequency_at[rarest], candidate, rarest
            )
        order = np.argsort(self.shingle_at[rarest]).astype(np.int32)
        bounds = lengths_to_offsets(
            np.bincount(self.shingle_at[rarest], minlength=len(self.shingles))
        )
        return PrefixIndex(bounds, order, (rarest - self.starts)[order])

    def search(self, texts: Texts, prefix_index: PrefixIndex) -> list[pa.Array]:
        """Return the word count, matched word positions and matched item ids of each text."""
        words = texts.words(ALPHANUMERIC)
        word_to_text = offsets_to_parent_indices(words.bounds)
        is_hit = np.zeros(len(word_to_text), bool)
        text_indices = item_indices = np.zeros(0, np.int32)
        for starts, windows in self._occurrences(words, word_to_text, prefix_index):
            is_hit[concat_ranges(starts, self.lengths[windows])] = True
            text_indices, item_indices = distinct_pairs(
                np.append(text_indices, word_to_text[starts]),
                np.append(item_indices, self.items[windows]),
            )

        hit_positions = np.flatnonzero(is_hit)
        has_id = item_indices < len(self.item_ids) - self.item_ids.null_count
        return [
            pa.array(np.diff(words.bounds)),
            lists(
                hit_positions - words.bounds[word_to_text[hit_positions]],
                np.searchsorted(hit_positions, words.bounds),
            ),
            lists(
                self.item_ids.take(item_indices[has_id]),
                np.searchsorted(text_indices[has_id], np.arange(len(texts) + 1)),
            ),
        ]

    def _occurrences(
        self, words: Words, word_to_text: np.ndarray, prefix_index: PrefixIndex
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of verified matches as (start word positions, window indices)."""
        positions, shingle_ids = self.shingles_in(words)
        posting_starts = prefix_index.bounds[shingle_ids]
        posting_counts = prefix_index.bounds[shingle_ids + 1] - posting_starts
        tokens = words.spellings()
        for chunk in iter_chunk_slices(
            lengths_to_offsets(posting_counts), _CANDIDATES_PER_BATCH
        ):
            postings = concat_ranges(posting_starts[chunk], posting_counts[chunk])
            anchors = np.repeat(positions[chunk], posting_counts[chunk])
            starts = anchors - prefix_index.offsets[postings]
            windows = prefix_index.windows[postings]
            text_indices = word_to_text[anchors]
            in_bounds = (starts >= words.bounds[text_indices]) & (
                starts + self.lengths[windows] <= words.bounds[text_indices + 1]
            )
            starts = starts[in_bounds]
            windows = windows[in_bounds]

            lengths = self.lengths[windows]
            expected = self.spellings.take(concat_ranges(self.starts[windows], lengths))
            is_equal = pc.equal(
                tokens.take(concat_ranges(starts, lengths)), expected
            ).to_numpy(zero_copy_only=False)
            is_match = sums(is_equal, lengths_to_offsets(lengths), np.int64) == lengths
            yield starts[is_match], windows[is_match]
