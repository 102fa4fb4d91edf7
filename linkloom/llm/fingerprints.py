"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few bytes determines the chunk boundaries, so an edit only moves nearby boundaries. Each
chunk is hashed to one character of a signature, and similar texts have signatures with a small edit distance. A
fingerprint has the form `block:fine:coarse`: the block size (mean chunk length), followed by the signatures for
that block size and for twice that size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.arrays import lengths_to_offsets, mix64
from linkloom.llm.batches import apply_text_udf
from linkloom.llm.texts import Texts, hash_spans, rolling_hashes

WINDOW = 7

# The initial block size targets at most this many chunks. It is halved while there are fewer than a quarter as
# many, and doubled while there are more than twice as many.
TARGET_CHUNKS = 128

# The Base64 alphabet.
_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)


def fingerprint(column: str) -> Column:
    """Compute a fingerprint over all bytes of a text column. Null or empty text gives `1::`."""
    return apply_text_udf(
        column,
        lambda texts: [pa.array(compute_fingerprints(texts))],
        "fingerprint string",
    )["fingerprint"]


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Apply `compare_fingerprints` to two fingerprint columns. Returns null if either value is null."""

    @F.arrow_udf("double")
    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array(
            [compare_fingerprints(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return compare_batch(first, second)


def compute_fingerprints(texts: Texts) -> list[str]:
    """Return the fingerprint of each text in a batch."""
    padding_offsets = (WINDOW - 1) * np.arange(len(texts))
    data = np.insert(texts.data, np.repeat(texts.bounds[:-1], WINDOW - 1), 0)
    context_hashes = rolling_hashes(data, WINDOW)
    data = data[WINDOW - 1 :]

    block_sizes, chunk_offsets = [], []
    for start, end in zip(
        texts.bounds[:-1] + padding_offsets,
        texts.bounds[1:] + padding_offsets,
        strict=True,
    ):
        text_hashes = context_hashes[start:end]
        block_size = 1 << (max(len(text_hashes) - 1, 0) // TARGET_CHUNKS).bit_length()
        while (
            len(fine_offsets := _find_chunk_offsets(text_hashes, block_size))
            <= TARGET_CHUNKS // 4
            and block_size > 1
        ):
            block_size //= 2
        while len(fine_offsets) - 1 > 2 * TARGET_CHUNKS:
            block_size *= 2
            fine_offsets = _find_chunk_offsets(text_hashes, block_size)
        block_sizes.append(block_size)
        chunk_offsets += [
            start + fine_offsets,
            start + _find_chunk_offsets(text_hashes, 2 * block_size),
        ]

    starts = np.concatenate([offsets[:-1] for offsets in chunk_offsets])
    ends = np.concatenate([offsets[1:] for offsets in chunk_offsets])
    # Mix in the rolling hash at the end of each chunk, so that even single-byte chunks rarely match by chance.
    chars = (
        _BASE64_ALPHABET[
            mix64(hash_spans(data, starts, ends) + context_hashes[ends - 1]) >> 58
        ]
        .tobytes()
        .decode()
    )
    signatures = [
        chars[a:b]
        for a, b in pairwise(
            lengths_to_offsets(
                np.array([len(offsets) - 1 for offsets in chunk_offsets])
            ).tolist()
        )
    ]
    return [
        f"{block_size}:{signatures[2 * i]}:{signatures[2 * i + 1]}"
        for i, block_size in enumerate(block_sizes)
    ]


def _find_chunk_offsets(context_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return chunk offsets. A chunk ends at a byte whose rolling hash is in the lowest `1 / block_size` of the range.

    A repeated word or line would trigger a boundary at every repetition, so such chunks are merged until they reach
    the block size. Repetitive text then contributes characters in proportion to its length and does not dominate
    the signature.
    """
    triggers = np.flatnonzero(context_hashes[:-1] <= 0xFFFFFFFF // block_size)
    offsets, last_offset_by_hash = [0], {}
    for offset, context_hash in zip(
        (triggers + 1).tolist(), context_hashes[triggers].tolist(), strict=True
    ):
        if offset - last_offset_by_hash.get(context_hash, -block_size) >= block_size:
            last_offset_by_hash[context_hash] = offset
            offsets.append(offset)
    return np.array(
        [*offsets, len(context_hashes)] if len(context_hashes) else offsets, np.int64
    )


def compare_fingerprints(first: str, second: str) -> float:
    """Return a similarity from 0 to 1: one minus the signatures' edit distance, normalized by the longer length.

    Signatures are compared at the smallest block size the fingerprints share. Returns 0 if they share none.
    """
    if first == second:
        return 1.0
    finer, coarser = sorted(
        (first.split(":"), second.split(":")), key=lambda parts: int(parts[0])
    )
    ratio = int(coarser[0]) // int(finer[0])
    if ratio > 2:
        return 0.0
    a, b = finer[ratio], coarser[1]
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance, using two bit vectors to encode each column of the DP table (Myers, 1999)."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in b:
        match_or_neg = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((diag_zero & vert_pos) << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()
