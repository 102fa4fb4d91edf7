"""Exact substring deduplication across documents (Lee et al., 2022), using a distributed suffix sort.

The corpus is parsed as described in `prefix_free`, and an initial shuffle of hashes builds the dictionary. Each
distinct phrase, together with the bytes that follow it, gets an entry for the first document that contains it.
Later copies match that entry in every suffix. An entry cannot match anything if no other document has an entry
for its trigger. The remaining (contested) entries are fetched and grouped by trigger, and each group's suffixes
are sorted. Within a run of equal suffixes, those outside the earliest document are duplicates.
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
    lists,
    mix64,
    concat_ranges,
    to_structured_array,
    find_run_offsets,
    sums,
)
from linkloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    group_batches,
    map_buckets,
    map_groups,
    iter_text_slices,
)
from linkloom.llm.columns import DOC_KEY, doc_key_columns, attach_results, once
from linkloom.llm.prefix_free import PrefixFreeParser
from linkloom.llm.staging import distilled
from linkloom.llm.texts import Texts, hash_spans, leading_bytes
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import union_by_name
from linkloom.scratch import Staged, read_staged_tables, stage
from linkloom.session import get_shuffle_partitions

# A phrase occurrence: 48 bits of the trigger hash (`key` and `check`), the context hash, and the location.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u4"), ("check", "u2"), ("context", "u8"), ("state", "u1")]
    + [("doc", "i8"), ("version", "i4"), ("start", "i4"), ("length", "i4")]
)
_ALONE, _CONTESTED, _COPY = range(3)

_SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("version", "i4"), ("start", "i4"), ("end", "i4")]
)

# Each row is either a phrase with its context, grouped by `key`, or a span to remove (null context).
_PHRASE_SCHEMA = (
    "doc long, version int, start int, end int, key long, lead int, context binary"
)

_RECORDS_PER_BUCKET = 1 << 17
_SMALL_GROUP_SIZE = 64


def dedup_substrings(
    docs: DataFrame, length: int = 50, group_rows: int = 10_000, waves: int = 2
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs in a document with a smaller id.

    Adds `removed`, the maximal spans of such bytes as (start, end), and `kept`, the remaining bytes of the UTF-8
    text. `kept` is binary because a span may end inside a character. Substrings are matched against the original
    input, not the deduplicated text. Duplicates within a document are kept, and rows with the same id do not
    affect each other.

    A trigger with more than `group_rows` phrases, or more than half a task's share of all phrases, is salted and
    sorted in parts. The dictionary is built in `waves` passes. Each pass scans the corpus, and more passes need
    proportionally less disk. Pass a stored or staged table so that a retried task reads the same batches.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed = F.nvl(result["spans"], F.array())
        starts = F.concat(F.array(F.lit(0)), removed["end"])
        ends = F.concat(removed["start"], F.array(F.octet_length("text")))

        def extract_kept_segments(data: Column) -> Column:
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.substring(data, start + 1, end - start).cast(
                    "string"
                ),
            )

        return {
            "removed": removed,
            "kept": F.array_join(
                once(F.col("text").cast("binary"), extract_kept_segments), ""
            ).cast("binary"),
        }

    return attach_results(
        docs,
        _find_repeated_spans(
            docs.select(*doc_key_columns(), "text"),
            PrefixFreeParser(length),
            group_rows,
            waves,
        ),
        build_output_columns,
    )


@distilled
def _find_repeated_spans(
    docs: DataFrame, parsing: PrefixFreeParser, group_rows: int, waves: int
) -> DataFrame:
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(total_bytes * 4 / parsing.depth / waves / _RECORDS_PER_BUCKET)
    classified = [
        Staged(_classify_phrases(docs, parsing, n_buckets, wave, waves))
        for wave in range(waves)
    ]
    copies, contested = (
        read_staged_tables(classified).filter(F.col("state") == state)
        for state in (_COPY, _CONTESTED)
    )

    phrases = Staged(_fetch_phrases(docs, contested, parsing))
    group_rows = min(
        group_rows,
        phrases.count // get_shuffle_partitions(docs.sparkSession) // 2
        + _SMALL_GROUP_SIZE,
    )
    hot_keys = (
        phrases.rows.groupBy("key")
        .agg(F.ceil(F.count("*") / group_rows).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("doc", "start"), "parts")
    salted = skew_join(phrases.rows, stage(hot_keys), "key", "left").withColumn(
        "key", F.xxhash64("key", salt)
    )

    def sort_groups(df: DataFrame, is_salted: Column) -> DataFrame:
        df = df.withColumn("is_part", is_salted).drop("parts")
        return map_groups(
            df,
            "key",
            lambda batch: _sort_group_suffixes(batch, parsing),
            _PHRASE_SCHEMA,
        )

    # Duplicates found within a salted part are final. Each part's first occurrences are compared in a second sort.
    first_pass = phrases.replaced_by(sort_groups(salted, F.col("parts").isNotNull()))
    second_pass = stage(
        sort_groups(
            first_pass.rows.filter("context IS NOT NULL").distinct(), F.lit(False)
        )
    )
    spans = union_by_name(
        [copies, first_pass.rows.filter("context IS NULL"), second_pass]
    )
    return _merge_spans(
        spans, sum(staged.count for staged in (*classified, first_pass))
    )


def _classify_phrases(
    docs: DataFrame, parsing: PrefixFreeParser, n_buckets: int, wave: int, waves: int
) -> DataFrame:
    """Return (doc, version, start, end, state) for the copies and contested entries in one wave of triggers."""

    def emit_occurrences(batches: Batches) -> Iterator[np.ndarray]:
        for batch, _ in iter_text_slices(batches, 16 * SLICE_BYTES):
            occurrences = np.concatenate(
                [
                    _build_occurrences(*chunk, parsing, wave, waves)
                    for chunk in iter_text_slices([batch])
                ]
            )
            # Occurrences resolved within the batch can go to any bucket, so rekey them to avoid hot triggers.
            # One representative per trigger keeps its key so that it is still compared with other batches.
            representatives = _classify_occurrences(occurrences)
            is_resolved = occurrences["state"] != _ALONE
            is_resolved[representatives] = False
            occurrences["key"][is_resolved] = mix64(
                occurrences["doc"][is_resolved].view(np.uint64)
            )
            yield occurrences

    def classify_bucket(occurrences: np.ndarray) -> pa.Table:
        _classify_occurrences(occurrences)
        matches = occurrences[occurrences["state"] != _ALONE]
        columns = {name: matches[name].copy() for name in (*DOC_KEY, "start")}
        return pa.table(
            columns
            | {
                "end": matches["start"] + matches["length"],
                "state": matches["state"].astype(np.int8),
            }
        )

    schema = "doc long, version int, start int, end int, state byte"
    return map_buckets(
        docs, emit_occurrences, _OCCURRENCE_DTYPE, n_buckets, classify_bucket, schema
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    texts: Texts,
    parsing: PrefixFreeParser,
    wave: int,
    waves: int,
) -> np.ndarray:
    phrases = parsing.phrases(texts)
    in_wave = (
        mix64(
            leading_bytes(
                texts.data, phrases.triggers, phrases.triggers + parsing.width
            )
        )
        % waves
        == wave
    )
    text_idx, triggers, starts, ends = (field[in_wave] for field in phrases)
    keys = hash_spans(texts.data, triggers, triggers + parsing.width)
    context_hashes = hash_spans(texts.data, starts, ends)
    location = (
        *(batch[name].to_numpy()[text_idx] for name in DOC_KEY),
        starts - texts.bounds[text_idx],
        ends - starts,
    )
    return to_structured_array(
        _OCCURRENCE_DTYPE, keys, keys >> 32, context_hashes, _ALONE, *location
    )


def _classify_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Update states in place based on these occurrences, and return the index of one entry per repeated trigger."""
    keys = occurrences["key"].astype(np.uint64) << 16 | occurrences["check"]
    order = np.argsort(keys)
    group_sizes = np.diff(find_run_offsets(keys[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    order = order[np.lexsort([occurrences["context"][order], keys[order]])]
    doc_ids = occurrences["doc"][order]
    states = occurrences["state"][order]

    def is_after_first_doc(bounds: np.ndarray) -> np.ndarray:
        return doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
        )

    trigger_bounds = find_run_offsets(keys[order])
    is_copy = (states == _COPY) | is_after_first_doc(
        find_run_offsets(keys[order], occurrences["context"][order])
    )
    n_conflicts = sums(
        (states == _CONTESTED) | (is_after_first_doc(trigger_bounds) & ~is_copy),
        trigger_bounds,
        np.int64,
    )
    occurrences["state"][order] = np.select(
        [is_copy, np.repeat(n_conflicts, np.diff(trigger_bounds)) > 0],
        [_COPY, _CONTESTED],
    )
    entries = order[~is_copy]
    return entries[find_run_offsets(keys[entries])[:-1]]


def _fetch_phrases(
    docs: DataFrame, locations: DataFrame, parsing: PrefixFreeParser
) -> DataFrame:
    """Fetch the contexts of the phrases at the given (doc, version, start) locations."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            phrases = parsing.phrases(texts)
            text_starts = np.repeat(
                texts.bounds[:-1], batch["starts"].value_lengths().to_numpy()
            )
            phrase_idx = np.searchsorted(
                phrases.starts, text_starts + batch["starts"].flatten().to_numpy()
            )
            text_idx, triggers, starts, ends = (field[phrase_idx] for field in phrases)
            keys = hash_spans(texts.data, triggers, triggers + parsing.width)
            location = (
                batch.select(DOC_KEY).take(text_idx),
                starts - text_starts,
                ends - text_starts,
            )
            yield _rows(
                *location,
                keys,
                triggers - starts,
                _extract_spans(texts.data, starts, ends - starts),
            )

    locations = stage(
        locations.groupBy(*DOC_KEY).agg(F.collect_set("start").alias("starts"))
    )
    return docs.join(locations, DOC_KEY).mapInArrow(extract_contexts, _PHRASE_SCHEMA)


def _sort_group_suffixes(phrases: pa.RecordBatch, parsing: PrefixFreeParser) -> Batches:
    """Yield each phrase's duplicate span, if any, then the unresolved suffixes of phrases in salted groups."""
    doc_ids, starts, trigger_offsets = (
        phrases[name].to_numpy() for name in ("doc", "start", "lead")
    )
    encoded = phrases["context"].dictionary_encode()
    contexts = Texts.of(encoded.dictionary)
    context_idx = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(contexts), np.iinfo(np.int64).max)
    context_trigger_offsets = np.empty(len(contexts), np.int64)
    np.minimum.at(min_doc_ids, context_idx, doc_ids)
    context_trigger_offsets[context_idx] = trigger_offsets

    counts = np.diff(contexts.bounds) - parsing.depth + 1
    bounds = lengths_to_offsets(counts)
    offsets = concat_ranges(0, counts)
    order, run_bounds = parsing.sort_suffixes(contexts, context_trigger_offsets)
    suffix_doc_ids = np.repeat(min_doc_ids, counts)[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, run_bounds[:-1]), np.diff(run_bounds)
    )

    # The suffixes of a phrase overlap, so its duplicates form a single span.
    is_copy = doc_ids > min_doc_ids[context_idx]
    min_offsets = (
        np.minimum.reduceat(
            np.where(is_duplicate, offsets, parsing.depth), bounds[:-1]
        )[context_idx]
        * ~is_copy
    )
    max_offsets = np.maximum.reduceat(np.where(is_duplicate, offsets, -1), bounds[:-1])[
        context_idx
    ]
    max_offsets = np.where(is_copy, counts[context_idx] - 1, max_offsets)
    match_idx = np.flatnonzero(min_offsets <= max_offsets)
    yield _rows(
        phrases.select(DOC_KEY).take(match_idx),
        (starts + min_offsets)[match_idx],
        (starts + max_offsets + parsing.depth)[match_idx],
    )

    phrase_idx = np.flatnonzero(
        phrases["is_part"].to_numpy(zero_copy_only=False) & ~is_copy
    )
    suffix_idx = concat_ranges(
        bounds[context_idx[phrase_idx]], counts[context_idx[phrase_idx]]
    )
    phrase_idx = np.repeat(phrase_idx, counts[context_idx[phrase_idx]])[
        ~is_duplicate[suffix_idx]
    ]
    suffix_offsets = offsets[suffix_idx][~is_duplicate[suffix_idx]]
    buffer_starts = contexts.bounds[context_idx[phrase_idx]] + suffix_offsets
    doc_starts = starts[phrase_idx] + suffix_offsets
    keys = hash_spans(contexts.data, buffer_starts, buffer_starts + parsing.depth)
    substrings = _extract_spans(
        contexts.data, buffer_starts, np.full(len(buffer_starts), parsing.depth)
    )
    location = (
        phrases.select(DOC_KEY).take(phrase_idx),
        doc_starts,
        doc_starts + parsing.depth,
    )
    yield _rows(
        *location, keys, trigger_offsets[phrase_idx] - suffix_offsets, substrings
    )


def _extract_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    return to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _rows(
    doc_keys: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray | None = None,
    trigger_offsets: np.ndarray | None = None,
    contexts: pa.Array | None = None,
) -> pa.RecordBatch:
    columns = {
        "start": (starts, pa.int32()),
        "end": (ends, pa.int32()),
        "key": (None if keys is None else keys.view(np.int64), pa.int64()),
        "lead": (trigger_offsets, pa.int32()),
        "context": (contexts, pa.binary()),
    }
    for name, (values, data_type) in columns.items():
        column = (
            pa.nulls(len(starts), data_type)
            if values is None
            else pa.array(values, data_type)
        )
        doc_keys = doc_keys.append_column(name, column)
    return doc_keys


def _merge_spans(spans: DataFrame, estimated_rows: int) -> DataFrame:
    """Merge overlapping or adjacent (doc, version, start, end) rows into a sorted `spans` array per document."""

    def to_records(batches: Batches) -> Iterator[np.ndarray]:
        for table in group_batches(batches, 32):
            yield to_structured_array(
                _SPAN_DTYPE, *(table[name].to_numpy() for name in _SPAN_DTYPE.names)
            )

    def merge_bucket(records: np.ndarray) -> pa.Table:
        records = records.take(
            np.lexsort([records["start"], records["version"], records["doc"]])
        )
        doc_bounds = find_run_offsets(records["doc"], records["version"])
        doc_shift = np.repeat(np.arange(len(doc_bounds) - 1) << 32, np.diff(doc_bounds))
        max_ends = np.maximum.accumulate(records["end"] + doc_shift)
        first_idx = np.flatnonzero(
            records["start"] + doc_shift > np.append(-1, max_ends[:-1])
        )
        last_idx = np.append(first_idx[1:], len(records)) - 1
        merged = pa.StructArray.from_arrays(
            [records["start"][first_idx], max_ends[last_idx].astype(np.int32)],
            ["start", "end"],
        )
        columns = {name: records[name][doc_bounds[:-1]] for name in DOC_KEY}
        return pa.table(
            columns | {"spans": lists(merged, np.searchsorted(first_idx, doc_bounds))}
        )

    schema = "doc long, version int, spans array<struct<start: int, end: int>>"
    return map_buckets(
        spans.select(*_SPAN_DTYPE.names),
        to_records,
        _SPAN_DTYPE,
        estimated_rows // _RECORDS_PER_BUCKET + 1,
        merge_bucket,
        schema,
    )
