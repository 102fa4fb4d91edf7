"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter
from fractions import Fraction

from tests.llm.corpora import Documents, nulls_last_key


def _encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _encode_utf8(text).lower())


def _is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - overlap
    )


def remove_repeated_substrings(rows: Documents, length: int = 50) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each document."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        data, doc_key = _encode_utf8(text), nulls_last_key(doc_id)
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first_seen.setdefault(data[i : i + length], doc_key) < doc_key:
                mask[i : i + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def detect_contamination(rows: Documents, benchmark_items: Documents) -> list[tuple]:
    """Return (doc_id, word count, matched word positions, matched item IDs, is contaminated) for each document."""
    ngram_index, results = {}, []
    for item_id, text in benchmark_items:
        words = alphanumeric_words(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[i : i + 13]), set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                sorted(positions),
                sorted(map(str, matched_ids)),
                0 < len(words) <= 20 * len(positions),
            )
        )
    return results


def cluster_by_jaccard(rows: Documents) -> list[tuple]:
    """Return (doc_id, minimum doc_id in its connected component, neighbor count) for each distinct document."""
    rows = sorted(set(rows), key=lambda row: nulls_last_key(row[0]))
    tokens = [_encode_utf8(text).lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokens
    ]
    adjacency = [
        [
            i
            for i, other in enumerate(shingle_sets)
            if _is_similar(shingles, other, Fraction(4, 5))
        ]
        for shingles in shingle_sets
    ]
    labels = list(range(len(rows)))
    while labels != (
        new_labels := [min(labels[i] for i in neighbors) for neighbors in adjacency]
    ):
        labels = new_labels
    return [
        (row[0], rows[label][0], len(neighbors) - 1)
        for row, label, neighbors in zip(rows, labels, adjacency, strict=True)
    ]


def deduplicate_lines(rows: Documents, threshold: Fraction) -> list[tuple]:
    """Return (doc_id, remaining text, line count, removed line count) for each document."""
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = set(alphanumeric_words(line))
            if not words or not any(
                _is_similar(words, other, threshold) for other in seen
            ):
                kept_lines.append(line)
            seen.append(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return [results[row] for row in rows]


def unigram_scores(rows: Documents, training_rows: Documents) -> list[tuple]:
    """Return (doc_id, token count, in-vocabulary count, add-one smoothed log10 probability) for each document."""

    def tokenize(text: str | None) -> list:
        return [*_encode_utf8(text).lower().split(), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    frequencies_by_doc = (
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    )
    return [
        (
            doc_id,
            len(frequencies),
            sum(map(bool, frequencies)),
            math.fsum(math.log10((count + 1) / total) for count in frequencies),
        )
        for doc_id, frequencies in frequencies_by_doc
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[i + 1] + 1,
                    previous_row[i] + (source_char != target_char),
                )
            )
    return row[-1]
