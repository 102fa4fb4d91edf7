"""Batches of texts and their words, stored in a single UTF-8 buffer to avoid a Python object per item."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from linkloom.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all other bytes to 0."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Two definitions of a word: a run of anything but ASCII whitespace, or of ASCII letters, digits and non-ASCII bytes.
NON_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column. Nulls are treated as empty texts."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def words(self, char_class: bytes, lower: bool = True) -> "Words":
        """Split the texts into maximal runs of a `byte_class`, lowercasing ASCII letters by default."""
        text_bytes = self.data.tobytes().lower() if lower else self.data.tobytes()
        in_word = np.frombuffer(text_bytes.translate(char_class), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(
            np.frombuffer(text_bytes, np.uint8),
            in_word,
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """Word spans in a batch. Word `j` is `data[starts[j]:ends[j]]`; text `i` has words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.BinaryArray:
        return to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )


def leading_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the first eight bytes of each span as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each entire span, reading eight bytes at a time."""
    lengths = ends - starts
    hashes = (
        leading_bytes(data, starts, ends) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) >> 3
    chunk_idx = concat_ranges(1, n_extra_chunks)
    chunks = leading_bytes(
        data,
        np.repeat(starts[long_idx], n_extra_chunks) + 8 * chunk_idx,
        np.repeat(ends[long_idx], n_extra_chunks),
    )
    hashes[long_idx] += sums(
        mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_extra_chunks),
    )
    return mix64(hashes)


def shingle_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of the `widths` consecutive word hashes at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(widths, initial=0)):
        extended = hashes * GOLDEN_RATIO_64 + word_hashes.take(
            starts + offset, mode="clip"
        )
        hashes = (
            extended
            if np.all(widths > offset)
            else np.where(widths > offset, extended, hashes)
        )
    return mix64(hashes)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of every full sliding window of `width` bytes. `width` must be at most eight."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = (
        np.ndarray(max(len(data) - width + 1, 0), "<u8", padded, strides=(1,))
        & _LOW_BYTE_MASKS[width]
    )
    windows += GOLDEN_RATIO_64
    windows *= GOLDEN_RATIO_64
    windows >>= 32
    return windows.astype(np.uint32)
