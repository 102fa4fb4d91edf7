"""Remove near-duplicate lines using an exact set-similarity join (Xiao et al., 2008).

Each line is treated as a set of words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
With words sorted by ascending frequency, two similar sets must share one of their first few words (the prefix), so
lines are joined on prefix words. Length, positional and bitmap filters (Sandes et al., 2017) prune most candidate
pairs, and the rest are verified against the actual words.

A single earlier match is enough to remove a line, so the first pass stops at two candidates per prefix word.
This resolves large clusters of similar lines in linear time. Only the lines left unresolved are then joined
to all their candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct_pairs,
    find,
    lists,
    mix64,
    offsets_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    to_structured_array,
    find_run_offsets,
    sums,
)
from linkloom.llm.batches import (
    Batches,
    broadcast,
    map_buckets,
    sum_over_partitions,
    iter_text_slices,
)
from linkloom.llm.columns import (
    DOC_KEY,
    doc_key_columns,
    attach_results,
    once,
    sieve,
    unused_column_name,
)
from linkloom.llm.staging import distilled
from linkloom.llm.texts import ALPHANUMERIC, Texts
from linkloom.operators.joins import many_to_many_join, skew_join
from linkloom.operators.ranking import first_per_group
from linkloom.operators.summaries import find_frequent_values
from linkloom.scratch import Staged, stage

_LINE_KEY = [*DOC_KEY, "line"]
_EARLIER_LINE_KEY = [f"earlier_{name}" for name in _LINE_KEY]

_COUNT_BITS = 22
_MAX_INITIAL_CANDIDATES = 2
_MAX_HOT_WORDS = 1 << 20
_PAIRS_PER_BATCH = 1 << 18
_TOLERANCE = 1e-7

# One posting per prefix word per line. `place` is the word's position in the prefix. `size` is the line's set size,
# negated if the word is a hot key, in which case the posting is compared with only some of that word's postings.
_POSTING_DTYPE = np.dtype(
    [
        ("token", "i4"),
        ("place", "i4"),
        ("doc", "i8"),
        ("version", "i4"),
        ("line", "i4"),
        ("size", "i4"),
    ]
    + [("low_bits", "i8"), ("high_bits", "i8")]
)


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_rows: int = 1 << 17
) -> DataFrame:
    """Remove from `text` each line with a Jaccard similarity of at least `threshold` to an earlier line.

    Lines are ordered by document id, then line number; a removed line still counts as a match for later lines.
    Lines are split on `\\n`, and those without words are always kept. Adds `n_lines` and `n_removed`. A null text
    stays null and has zero lines. Duplicate rows count as one document, and different texts with the same id are
    ordered by hash. Each task holds about `bucket_rows` prefix words at a time, regardless of corpus size.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        n_lines = F.nvl(F.size(_split_lines()), F.lit(0)).cast("long")
        n_removed = F.greatest(
            n_lines - F.size(_retained_line_numbers(result)), F.lit(0)
        )
        return {
            "text": _build_deduped_text(result),
            "n_lines": n_lines,
            "n_removed": n_removed,
        }

    return attach_results(
        docs, _find_retained_lines(docs, threshold, bucket_rows), build_columns
    )


def strip_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, bucket_rows: int = 1 << 17
) -> DataFrame:
    """Like `dedup_lines`, but adds no columns and drops documents that lose all their words."""
    drop_flag_col = unused_column_name(docs)

    def build_columns(result: Column) -> dict[str, Column]:
        had_words = (
            F.col("text")
            .rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
            .eqNullSafe(True)
        )
        return {
            "text": _build_deduped_text(result),
            drop_flag_col: ~result["has_words"].eqNullSafe(True) & had_words,
        }

    return (
        attach_results(
            docs, _find_retained_lines(docs, threshold, bucket_rows), build_columns
        )
        .filter(~F.col(drop_flag_col))
        .drop(drop_flag_col)
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _retained_line_numbers(result: Column) -> Column:
    return F.nvl(result["kept"], F.array())


def _build_deduped_text(result: Column) -> Column:
    retained_lines = once(
        _split_lines(),
        lambda lines: F.transform(_retained_line_numbers(result), lambda i: lines[i]),
    )
    return F.when(F.col("text").isNotNull(), F.array_join(retained_lines, "\n"))


@distilled
def _find_retained_lines(
    docs: DataFrame, threshold: float, bucket_rows: int
) -> DataFrame:
    """Return, per document key, the retained line numbers (`kept`) and whether any has words (`has_words`)."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = docs.select(*doc_key_columns(), "text")
    # Deduplicate identical word sets first. Only the earliest line can be retained, and it represents the rest in joins.
    lines = first_per_group(
        _compute_line_signatures(docs, threshold), ["digest"], _LINE_KEY
    ).drop("digest")
    lines = Staged(lines, postings=F.sum(F.size("prefix")))

    candidates_df = stage(
        _find_initial_candidates(
            lines.rows, lines.measured["postings"] or 1, threshold, bucket_rows
        )
    )
    duplicates_df = stage(
        _verify_candidates(docs, candidates_df.filter("earlier_line >= 0"), threshold)
    )
    unresolved = Staged(
        candidates_df.filter("earlier_line < 0")
        .select(*_LINE_KEY)
        .join(duplicates_df, _LINE_KEY, "left_anti")
    )
    if unresolved.count:
        all_candidates_df = _find_all_candidates(
            stage(lines.rows.join(unresolved.rows, _LINE_KEY)), lines.rows, threshold
        )
        duplicates_df = duplicates_df.union(
            stage(_verify_candidates(docs, stage(all_candidates_df), threshold))
        )

    retained_by_doc = lines.rows.join(duplicates_df, _LINE_KEY, "left_anti").groupBy(
        *DOC_KEY
    )
    return retained_by_doc.agg(
        F.sort_array(F.collect_list("line")).alias("kept"),
        (F.max("size") > 0).alias("has_words"),
    )


def _compute_line_signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """Return one row per line with the `size`, `digest`, bitmap and `prefix` of its word set."""

    def hash_to_slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _COUNT_BITS)).view(np.int64)

    def count_words(batches: Batches) -> np.ndarray:
        counts = np.zeros(1 << _COUNT_BITS, np.float32)
        for _, texts in iter_text_slices(batches):
            np.add.at(
                counts, hash_to_slot(texts.words(ALPHANUMERIC).hashes()), np.float32(1)
            )
        return counts

    # Prefix filtering is correct for any fixed word order, so hash collisions and one-byte quantized counts are safe.
    counts = sum_over_partitions(
        docs.select("text"), count_words, 1 << _COUNT_BITS, np.float32
    )
    log_counts_bc = broadcast(
        docs.sparkSession, (5 * np.log2(counts.clip(1, 2.0**50))).astype(np.uint8)
    )

    def compute_signatures(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            newlines = np.flatnonzero(texts.data == ord("\n"))
            n_lines = np.diff(np.searchsorted(newlines, texts.bounds)) + 1
            words = Texts(
                texts.data, np.sort(np.concatenate([texts.bounds, newlines]))
            ).words(ALPHANUMERIC)

            encoded = pa.array(words.hashes()).dictionary_encode()
            hashes = encoded.dictionary.to_numpy()
            sort_keys = (
                log_counts_bc.value[hash_to_slot(hashes)].astype(np.uint64) << 56
                | hashes >> 8
            )
            order = np.argsort(sort_keys)
            ranks = np.empty(len(order), np.int32)
            ranks[order] = np.arange(len(order))
            line_ids, word_ranks = distinct_pairs(
                offsets_to_parent_indices(words.bounds),
                ranks[encoded.indices.to_numpy()],
            )
            offsets = np.searchsorted(line_ids, np.arange(len(words.bounds)))

            line_keys = {
                name: np.repeat(batch[name].to_numpy(), n_lines) for name in DOC_KEY
            }
            line_keys["line"] = concat_ranges(0, n_lines).astype(np.int32)
            is_unique = word_ranks < np.count_nonzero(sort_keys < 1 << 56)
            yield pa.record_batch(
                line_keys
                | _build_signature_columns(
                    hashes[order][word_ranks], is_unique, offsets, line_keys, threshold
                )
            )

    schema = "doc long, version int, line int, size int, digest binary, low_bits long, high_bits long, "
    return docs.mapInArrow(
        compute_signatures, schema + "skipped int, prefix array<int>"
    )


def _build_signature_columns(
    word_hashes: np.ndarray,
    is_unique: np.ndarray,
    offsets: np.ndarray,
    line_keys: dict,
    threshold: float,
) -> dict:
    """Build the signature columns from sets of word hashes sorted by ascending frequency.

    Words that occur only once in the corpus are dropped from the prefix and counted in `skipped`.
    """
    sizes = np.diff(offsets)
    digests = np.column_stack(
        [sums(word_hashes, offsets), sums(mix64(word_hashes), offsets)]
    )
    # A line without words must never match another line, so use its unique line key as the digest.
    empty_line_keys = to_structured_array(
        np.dtype("i8, i4, i4"), *(column[sizes == 0] for column in line_keys.values())
    )
    digests[sizes == 0] = empty_line_keys.view(np.uint64).reshape(-1, 2)

    def build_bitmap(selector: np.ndarray) -> np.ndarray:
        cumulative_xor = np.bitwise_xor.accumulate(
            np.append(np.uint64(0), (selector & 1) << (word_hashes & 63))
        )
        return (cumulative_xor[offsets[1:]] ^ cumulative_xor[offsets[:-1]]).view(
            np.int64
        )

    prefix_lengths = np.minimum(
        sizes, sizes - np.ceil(threshold * sizes - _TOLERANCE).astype(np.int64) + 1
    )
    n_skipped = np.minimum(sums(is_unique, offsets, np.int64), prefix_lengths)
    tokens = word_hashes[
        concat_ranges(offsets[:-1] + n_skipped, prefix_lengths - n_skipped)
    ].astype(np.int32)
    return {
        "size": sizes.astype(np.int32),
        "digest": to_binary_array(digests.view(np.uint8), 16 * np.arange(len(offsets))),
        "low_bits": build_bitmap(word_hashes >> 6),
        "high_bits": build_bitmap(~word_hashes >> 6),
        "skipped": n_skipped.astype(np.int32),
        "prefix": lists(tokens, lengths_to_offsets(prefix_lengths - n_skipped)),
    }


def _find_initial_candidates(
    lines_df: DataFrame, n_postings: int, threshold: float, bucket_rows: int
) -> DataFrame:
    """Return a limited number of candidate pairs per line. An `earlier_line` of -1 means the line may have more."""
    # Salt hot words to spread their postings over several groups. These are not searched exhaustively in this pass.
    min_frequency = max(bucket_rows / n_postings, 1 / _MAX_HOT_WORDS)
    hot_words = find_frequent_values(
        lines_df.select(F.explode("prefix").alias("token")), "token", min_frequency
    )
    hot_words = np.array(sorted(hot_words.collect()), np.int64).reshape(-1, 2)
    hot_words_bc = broadcast(
        lines_df.sparkSession,
        (hot_words[:, 0].copy(), -(-hot_words[:, 1] // bucket_rows)),
    )

    def build_postings(batches: Batches) -> Iterator[np.ndarray]:
        hot_words, n_salts = hot_words_bc.value
        for batch in batches:
            lengths = batch["prefix"].value_lengths().to_numpy()
            tokens = batch["prefix"].flatten().to_numpy()
            positions = concat_ranges(batch["skipped"].to_numpy(), lengths)
            line_columns = (
                np.repeat(batch[name].to_numpy(), lengths)
                for name in _POSTING_DTYPE.names[2:]
            )
            postings = to_structured_array(
                _POSTING_DTYPE, tokens, positions, *line_columns
            )
            hot_word_idx = find(hot_words, tokens)
            hot_rows = np.flatnonzero(hot_word_idx >= 0)
            line_hashes = mix64(
                (postings["doc"][hot_rows] * 1021 + postings["line"][hot_rows]).view(
                    np.uint64
                )
            )
            postings["token"][hot_rows] += (
                line_hashes.view(np.int64) % n_salts[hot_word_idx[hot_rows]]
            ).astype(np.int32)
            postings["size"][hot_rows] *= -1
            yield postings

    schema = "doc long, version int, line int, earlier_doc long, earlier_version int, earlier_line int"
    n_buckets = math.ceil(n_postings / bucket_rows)
    return map_buckets(
        lines_df,
        build_postings,
        _POSTING_DTYPE,
        n_buckets,
        lambda postings: _scan_postings(postings, threshold),
        schema,
    ).distinct()


def _scan_postings(postings: np.ndarray, threshold: float) -> pa.Table:
    """Find earlier candidates for each posting, scanning those with the same word and a compatible size in growing windows."""
    order = np.argsort(
        sort_keys := postings["token"].astype(np.int64) << 32 | np.abs(postings["size"])
    )
    sort_keys, postings = sort_keys[order], postings.take(order)
    low_bits = postings["low_bits"].astype(np.uint64)
    high_bits = postings["high_bits"].astype(np.uint64)
    sizes = np.abs(postings["size"])
    is_salted = postings["size"] < 0
    line_ranks = np.empty(len(postings), np.int64)
    line_ranks[np.lexsort([postings[name] for name in reversed(_LINE_KEY)])] = (
        np.arange(len(postings))
    )

    # Positional filter: the overlap must come from the words at or after this position, which caps the candidate's size.
    max_sizes = (
        (sizes - postings["place"]) * (1 + threshold) / threshold - sizes + _TOLERANCE
    ).astype(np.int64)
    min_sizes = np.ceil(threshold * sizes - _TOLERANCE).astype(np.int64)
    distance_budget = (1 - threshold) / (1 + threshold) * sizes + _TOLERANCE
    cursors = np.searchsorted(sort_keys, sort_keys - sizes + min_sizes)
    ends = np.searchsorted(
        sort_keys, sort_keys - sizes + max_sizes.clip(max=2**31), "right"
    )

    n_candidates = np.zeros(len(postings), np.int64)
    window_size = _MAX_INITIAL_CANDIDATES
    pairs = [np.zeros((2, 0), np.int64)]
    while len(
        active := np.flatnonzero(
            (cursors < ends) & (n_candidates < _MAX_INITIAL_CANDIDATES)
        )
    ):
        counts = np.minimum(ends[active] - cursors[active], window_size)
        for chunk in iter_chunk_slices(lengths_to_offsets(counts), _PAIRS_PER_BATCH):
            probes, candidates = np.repeat(active[chunk], counts[chunk]), concat_ranges(
                cursors[active[chunk]], counts[chunk]
            )
            # Bitmap filter: each word flips one bit, so the Hamming distance is a lower bound on the differing words.
            distance = sum(
                np.bitwise_count(bits[probes] ^ bits[candidates])
                for bits in (low_bits, high_bits)
            )
            within_budget = np.flatnonzero(
                distance <= distance_budget[probes] + distance_budget[candidates]
            )
            probes, candidates = probes[within_budget], candidates[within_budget]
            is_eligible = (line_ranks[candidates] < line_ranks[probes]) & (
                sizes[probes] <= max_sizes[candidates]
            )
            probes, candidates = probes[is_eligible], candidates[is_eligible]
            within_limit = (
                n_candidates[probes]
                + concat_ranges(0, np.diff(find_run_offsets(probes)))
                < _MAX_INITIAL_CANDIDATES
            )
            pairs.append(np.array([probes[within_limit], candidates[within_limit]]))
            np.add.at(n_candidates, probes, 1)
        cursors[active] += counts
        window_size *= 4

    truncated = np.flatnonzero(
        is_salted | (cursors < ends) | (n_candidates > _MAX_INITIAL_CANDIDATES)
    )
    later, earlier = postings.take(
        np.concatenate([[truncated, truncated], *pairs], axis=1)
    )
    earlier["line"][: len(truncated)] = -1
    return pa.table(
        [side[name].copy() for side in (later, earlier) for name in _LINE_KEY],
        _LINE_KEY + _EARLIER_LINE_KEY,
    )


def _find_all_candidates(
    probes_df: DataFrame, lines_df: DataFrame, threshold: float
) -> DataFrame:
    """Return every (probe, earlier line) pair that passes the prefix, length, positional and bitmap filters."""

    def explode_postings(df: DataFrame, alias: str) -> DataFrame:
        df = df.select("*", F.posexplode("prefix").alias("at", "token"))
        n_remaining = (F.col("size") - F.col("skipped") - F.col("at")).alias("rest")
        posting = F.struct(
            F.struct(*_LINE_KEY).alias("id"),
            "size",
            n_remaining,
            "low_bits",
            "high_bits",
        )
        return df.select("token", posting.alias(alias))

    later_df = explode_postings(probes_df, "a")
    earlier_df = stage(
        skew_join(
            explode_postings(lines_df, "b"),
            stage(later_df.select("token").distinct()),
            "token",
            "left_semi",
        )
    )
    total_size = F.col("a.size") + F.col("b.size")
    min_overlap = threshold / (1 + threshold) * total_size - _TOLERANCE
    distance = F.expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    is_candidate = (
        F.expr("b.id < a.id")
        & (F.least("a.rest", "b.rest") >= min_overlap)
        & (distance <= total_size - 2 * min_overlap)
    )
    pairs_df = many_to_many_join(earlier_df, later_df, "token").filter(is_candidate)
    return (
        pairs_df.select("a.id.*", "b.id.*")
        .toDF(*_LINE_KEY, *_EARLIER_LINE_KEY)
        .distinct()
    )


def _verify_candidates(
    docs: DataFrame, pairs_df: DataFrame, threshold: float
) -> DataFrame:
    """Re-read each pair's text and return the later line's key if the exact Jaccard similarity meets the threshold."""
    line_numbers_df = pairs_df.select(*_LINE_KEY).union(
        pairs_df.select(*_EARLIER_LINE_KEY)
    )
    line_numbers_df = stage(
        line_numbers_df.groupBy(*DOC_KEY).agg(F.collect_set("line").alias("wanted"))
    )
    line_texts = once(
        _split_lines(),
        lambda lines: F.transform("wanted", lambda i: F.struct(i, lines[i])),
    )
    candidate_docs = (
        sieve(docs, line_numbers_df)
        .join(line_numbers_df, DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    line_texts = stage(
        candidate_docs.select(*DOC_KEY, F.inline(line_texts).alias("line", "text"))
    )

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        translation = bytes(
            byte if is_word_byte else 32
            for byte, is_word_byte in enumerate(ALPHANUMERIC)
        ).lower()
        word_sets = zip(
            *(
                (set(line.translate(translation).split()) for line in Texts.of(side))
                for side in (left, right)
            )
        )
        return pa.array(
            [len(a & b) >= threshold * len(a | b) - _TOLERANCE for a, b in word_sets],
            pa.bool_(),
        )

    text_pairs_df = skew_join(
        pairs_df.join(line_texts, _LINE_KEY),
        line_texts.toDF(*_EARLIER_LINE_KEY, "earlier_text"),
        _EARLIER_LINE_KEY,
    )
    return (
        text_pairs_df.filter(is_similar.asNondeterministic()("text", "earlier_text"))
        .select(*_LINE_KEY)
        .distinct()
    )
