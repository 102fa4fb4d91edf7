"""NumPy kernels for the Jaccard similarity join: MinHash LSH banding and candidate pair verification within tiles.

A shingle is a word n-gram. Words are split on whitespace, and ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from linkloom.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct_pairs,
    lists,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
)
from linkloom.llm.batches import iter_text_slices
from linkloom.llm.columns import DOC_KEY
from linkloom.llm.texts import NON_BLANK, Texts, shingle_hashes

_MAX_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if their sets of `shingle_words`-grams have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. A bucket of more than `crowd_rows` texts is split into tiles, and each side of a tile is
    limited to roughly `tile_rows` texts and `tile_bytes` bytes.

    Words are split on whitespace and keep their punctuation. ASCII letters are lowercased.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 192
    crowd_rows: int = 64
    tile_rows: int = 1024
    tile_bytes: int = 4 << 20

    @property
    def shape(self) -> tuple[int, int]:
        """The (bands, rows) that meet the recall target with the most rows per band, minimising false positives."""
        for rows in range(self.most_hashes, 0, -1):
            bands = math.ceil(
                math.log1p(-self.recall)
                / math.log1p(-min(self.threshold**rows + 1e-300, self.recall))
            )
            if bands * rows <= self.most_hashes:
                return bands, rows
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach a recall of {self.recall}."
        )

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and per-text offsets. A text with too few words, or none, yields one shingle."""
        words = texts.words(NON_BLANK)
        widths = np.minimum(np.diff(words.bounds), self.shingle_words)
        counts = np.diff(words.bounds) - widths + 1
        starts = concat_ranges(words.bounds[:-1], counts)
        return shingle_hashes(
            words.hashes(), starts, np.repeat(widths, counts)
        ), lengths_to_offsets(counts)

    def sketch(self, texts: Texts) -> list[pa.Array]:
        """Return each text's size in bytes, a 128-bit digest of its shingles, and its LSH band hashes."""
        shingles, offsets = self.shingles(texts)
        digests = np.column_stack(
            [sums(shingles, offsets), sums(mix64(shingles + GOLDEN_RATIO_64), offsets)]
        )
        bands, rows = self.shape
        hashes32 = (shingles >> 32).astype(np.uint32) | 1
        permuted = np.empty(len(shingles), np.uint32)
        multipliers = (
            mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        band_hashes = np.repeat(
            mix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None], len(texts), axis=1
        )
        for row in multipliers.reshape(rows, bands):
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(hashes32, factor, out=permuted), offsets[:-1]
                )
                for factor in row
            ]
            band_hashes = mix64(band_hashes + np.array(minhashes))
        return [
            pa.array(np.diff(texts.bounds)),
            pa.array(map(bytes, digests), pa.binary()),
            lists(
                band_hashes.T.ravel().view(np.int64), bands * np.arange(len(texts) + 1)
            ),
        ]

    def shingles_of_each(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each text, computing them one slice at a time."""
        for _, text_slice in iter_text_slices([pa.record_batch({"text": texts})]):
            shingles, offsets = self.shingles(text_slice)
            yield from np.split(shingles, offsets[1:-1])

    def is_core(self, texts: pa.Array, pivots: pa.Array) -> pa.Array:
        """Check whether each text is similar enough to its pivot that any two such texts must be linked.

        Two texts share at least the pivot shingles that both contain, so each may use half of the allowed slack.
        """
        overlap_ratio = self.threshold / (1 + self.threshold)
        is_close = []
        for shingle_pair in zip(
            self.shingles_of_each(texts), self.shingles_of_each(pivots), strict=True
        ):
            text_set, pivot_set = (set(shingles.tolist()) for shingles in shingle_pair)
            is_close.append(
                len(pivot_set - text_set) + overlap_ratio * len(text_set)
                <= len(pivot_set) / 2
            )
        return pa.array(is_close, pa.bool_())


def verify_tiles(tiles: pa.RecordBatch, banding: LshConfig) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each tile by computing their exact Jaccard similarity.

    Yields one row per linked text and tile: its key (`src`), the root of its component in that tile (`dst`), and the
    number of documents it links to there, including their exact duplicates (`n_links`).
    """
    shingles = list(banding.shingles_of_each(tiles["text"]))
    bands = tiles["bands"].flatten().to_numpy().reshape(len(tiles), -1)
    band, sides, copies = (
        tiles[name].to_numpy() for name in ("band", "side", "copies")
    )

    roots, n_links = np.zeros((2, len(tiles)), np.int64)
    for start, end in pairwise(find_run_offsets(tiles["tile"].to_numpy()).tolist()):
        adjacency = _unchecked_pair_mask(
            bands[start:end, : band[start]], sides[start:end]
        )
        if not len(active := np.flatnonzero(adjacency.any(axis=0))):
            continue
        rows = start + active
        adjacency = adjacency[active][:, active]
        adjacency &= _jaccard_adjacency(
            [shingles[row] for row in rows], banding.threshold
        )
        n_links[rows] = np.einsum("ij,j->i", adjacency, copies[rows])
        for component in _iter_components(adjacency):
            roots[rows[component]] = rows[component[0]]

    matched = np.flatnonzero(n_links)
    nodes = (
        tiles.select(DOC_KEY)
        .to_struct_array()
        .cast(pa.struct({"doc": pa.int64(), "version": pa.int32()}))
    )
    yield pa.record_batch(
        {
            "src": nodes.take(matched),
            "dst": nodes.take(roots[matched]),
            "n_links": n_links[matched],
        }
    )


def _unchecked_pair_mask(earlier_bands: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to verify: on opposite sides (or both on side 0) and sharing no earlier bucket."""
    mask = sides[:, None] == -sides
    np.fill_diagonal(mask, False)
    for band in np.ascontiguousarray(earlier_bands.T):
        mask &= band[:, None] != band
    return mask


def _jaccard_adjacency(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return the adjacency matrix of sets that meet the Jaccard threshold, using incidence matrix products."""
    n_sets = len(sets)
    shingles = np.concatenate(sets)
    offsets = lengths_to_offsets(np.array([len(s) for s in sets]))
    shingle_ids, set_ids = distinct_pairs(
        pa.array(shingles).dictionary_encode().indices.to_numpy(),
        offsets_to_parent_indices(offsets),
    )
    sizes = np.bincount(set_ids)
    doc_freqs = np.bincount(shingle_ids)
    set_ids = set_ids[doc_freqs[shingle_ids] > 1]
    shingle_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])

    overlaps = np.zeros((n_sets, n_sets), np.int32)
    for start in range(
        0, len(shingle_offsets) - 1, chunk_size := _MAX_MATRIX_ENTRIES // n_sets
    ):
        chunk_offsets = shingle_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(chunk_offsets) - 1, n_sets), np.float32)
        incidence[
            offsets_to_parent_indices(chunk_offsets),
            set_ids[chunk_offsets[0] : chunk_offsets[-1]],
        ] = 1
        np.add(overlaps, incidence.T @ incidence, out=overlaps, casting="unsafe")
    scaled_sizes = threshold / (1 + threshold) * sizes
    return np.array(
        [
            row >= scaled + scaled_sizes - 1e-7
            for row, scaled in zip(overlaps, scaled_sizes, strict=True)
        ]
    )


def _iter_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the nodes of each connected component using breadth-first search, skipping isolated nodes."""
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        levels = [unvisited.argmax(keepdims=True)]
        while len(levels[-1]):
            unvisited[levels[-1]] = False
            levels.append(np.flatnonzero(adjacency[levels[-1]].any(axis=0) & unvisited))
        yield np.concatenate(levels)
