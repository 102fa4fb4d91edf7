"""Nested token classes for a hierarchical softmax over the vocabulary (Goodman, 2001).

Each frequent word is its own outcome. All other tokens, including unknown ones, are range-partitioned by byte order
into cells, with one outcome per cell. The outcomes are sorted in byte order and split recursively into classes of
roughly equal frequency until each outcome is a leaf. More frequent words have shorter paths from the root.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from linkloom.llm.texts import NON_BLANK, Texts, Words, leading_bytes

# The number of children per class, chosen so that a feature's weights for one softmax fill one cache line.
FAN_OUT = 16
CELLS = 256

_INDEX_BITS = 17


def tokenize_with_eos(texts: Texts) -> Words:
    """Split each text into words and append an end-of-sequence token, represented as the empty word."""
    words = texts.words(NON_BLANK)
    starts, ends = (
        np.insert(offsets, words.bounds[1:], texts.bounds[1:])
        for offsets in (words.starts, words.ends)
    )
    return replace(
        words,
        starts=starts,
        ends=ends,
        bounds=words.bounds + np.arange(len(words.bounds)),
    )


def as_tokens(texts: Texts) -> Words:
    """Treat each text in a batch as a single token."""
    offsets = texts.bounds
    return Words(
        texts.data,
        np.ones(offsets[-1], bool),
        offsets[:-1],
        offsets[1:],
        np.arange(len(offsets)),
    )


@dataclass(frozen=True)
class Outcomes:
    """The cells, followed by the words in order of their sorted `hashes`. `keys` holds their byte-order sort keys."""

    n_cells: int
    hashes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, words: Words, counts: np.ndarray) -> "Outcomes":
        keys, key_indices = np.unique(_sort_keys(words), return_inverse=True)
        cell_edges = keys[
            _equal_mass_boundaries(np.bincount(key_indices, counts, len(keys)), CELLS)
        ]
        hashes, first_indices = np.unique(words.hashes(), return_index=True)
        return cls(
            len(cell_edges) + 1,
            hashes,
            np.concatenate(
                [np.zeros(1, np.uint64), cell_edges, keys[key_indices[first_indices]]]
            ),
        )

    def locate(
        self, tokens: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and outcome index of each token."""
        bucket_starts, padded_hashes, word_cells = self._index
        word_indices = bucket_starts.take(
            (hashes >> (64 - _INDEX_BITS)).view(np.int64)
        ).astype(np.intp)
        needs_search = np.flatnonzero(padded_hashes.take(word_indices) < hashes)
        word_indices[needs_search] = np.searchsorted(self.hashes, hashes[needs_search])

        cells = word_cells.take(word_indices)
        outcomes = self.n_cells + word_indices
        oov_indices = np.flatnonzero(
            (padded_hashes.take(word_indices) != hashes)
            | (word_indices == len(self.hashes))
        )
        oov_tokens = replace(
            tokens, starts=tokens.starts[oov_indices], ends=tokens.ends[oov_indices]
        )
        cells[oov_indices] = outcomes[oov_indices] = self._cells(_sort_keys(oov_tokens))
        return cells, outcomes

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys[1 : self.n_cells], keys, "right")

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables: the first word index per hash prefix, the padded word hashes, and the padded word cells.

        Indexing by a hash's top bits avoids most binary searches.
        """
        bucket_starts = np.searchsorted(
            self.hashes,
            np.arange(1 << _INDEX_BITS, dtype=np.uint64) << (64 - _INDEX_BITS),
        )
        padded_hashes = np.append(self.hashes, ~np.uint64(0))
        word_cells = np.append(self._cells(self.keys[self.n_cells :]), 0)
        return (
            bucket_starts.astype(np.min_scalar_type(len(self.hashes))),
            padded_hashes,
            word_cells,
        )


@dataclass(frozen=True)
class ClassTree:
    """A tree of classes, numbered breadth-first, over `outcomes` and their smoothed counts, `masses`.

    `routes[level, outcome]` is `class * FAN_OUT + child`, or -1 once the outcome's leaf has been reached.
    `biases[class, child]` is the log of the total mass under that child.
    """

    outcomes: Outcomes
    masses: np.ndarray
    routes: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, outcomes: Outcomes, masses: np.ndarray) -> "ClassTree":
        classes = [(0, np.argsort(outcomes.keys, kind="stable"))]
        routes = []
        biases = []
        for class_id, (level, members) in enumerate(classes):
            if level == len(routes):
                routes.append(np.full(len(masses), -1, np.int32))
            biases.append(np.full(FAN_OUT, -np.inf, np.float32))
            splits = (
                _equal_mass_boundaries(masses[members], FAN_OUT)
                if len(members) > FAN_OUT
                else range(1, len(members))
            )
            for child, (start, end) in enumerate(pairwise([0, *splits, len(members)])):
                routes[level][members[start:end]] = class_id * FAN_OUT + child
                biases[-1][child] = np.log(masses[members[start:end]].sum())
                if end - start > 1:
                    classes.append((level + 1, members[start:end]))
        return cls(outcomes, masses, np.array(routes), np.array(biases))


def _sort_keys(tokens: Words) -> np.ndarray:
    """Return integer keys that sort tokens by their first eight bytes."""
    return leading_bytes(tokens.data, tokens.starts, tokens.ends).byteswap()


def _equal_mass_boundaries(masses: np.ndarray, max_bins: int) -> np.ndarray:
    """Return split points for at most `max_bins` bins of roughly equal mass. A heavy element gets its own bin."""
    target_mass = max(masses.sum() / max_bins, 1)
    while True:
        is_heavy = masses >= target_mass
        bin_indices = (
            np.cumsum(light_masses := np.where(is_heavy, 0, masses)) - light_masses / 2
        ) // target_mass
        is_boundary = is_heavy[1:] | is_heavy[:-1] | (np.diff(bin_indices) > 0)
        if np.count_nonzero(is_boundary) < max_bins:
            return np.flatnonzero(is_boundary) + 1
        target_mass *= 1.05
