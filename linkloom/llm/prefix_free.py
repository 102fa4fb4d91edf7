"""Suffix sorting with prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is a short string selected by a rolling hash, regardless of where it occurs. A phrase extends from one
trigger to the end of the next. No proper suffix of a phrase is a prefix of another, since that would require a
trigger in the middle of a phrase. Two corpus suffixes are therefore ordered by the remainder of the phrases they
start in, with ties broken by the parse that follows. As a result, bytes only need to be sorted in the dictionary
of distinct phrases. The parse (a sequence of dictionary ranks) gets its own suffix array through prefix doubling,
which reduces sorting all suffixes to sorting integer pairs.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linkloom.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from linkloom.llm.texts import Texts, rolling_hashes


class Phrases(NamedTuple):
    """The phrases in a batch: `texts` holds their text indices and `triggers` their closing trigger positions.

    `data[starts[k]:ends[k]]` is the context of phrase `k`. It covers every suffix, truncated to the sort depth,
    that starts after the previous trigger and no later than this one.
    """

    texts: np.ndarray
    triggers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for sorting suffixes by their first `depth` bytes. Shorter suffixes are excluded.

    A string of `width` bytes is a trigger if its minimum rolling hash is at either end (a closed syncmer; Edgar,
    2021). Unlike a modulo test, this guarantees a trigger in every string of `depth` bytes. Equal suffixes
    therefore share the same next trigger, and each trigger's phrases can be sorted independently.
    """

    depth: int

    def __post_init__(self):
        if self.depth < 8:
            raise ValueError("Strings must be at least 8 bytes long.")

    @property
    def _core(self) -> int:
        return 5 + self.depth % 2

    @property
    def width(self) -> int:
        return (self.depth + self._core + 1) // 2

    def _triggers(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and byte position of every trigger."""
        hashes = min_hashes = rolling_hashes(texts.data, self._core)
        window_size = self.width - self._core + 1
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        triggers = np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[window_size - 1 :])
        )
        return (
            offsets_to_parent_indices(np.searchsorted(triggers, texts.bounds)),
            triggers,
        )

    def phrases(self, texts: Texts) -> Phrases:
        text_idx, triggers = self._triggers(texts)
        starts = np.maximum(np.append(0, triggers + 1)[:-1], texts.bounds[text_idx])
        ends = np.minimum(triggers + self.depth, texts.bounds[text_idx + 1])
        valid_idx = np.flatnonzero(ends - starts >= self.depth)
        return Phrases(
            text_idx[valid_idx], triggers[valid_idx], starts[valid_idx], ends[valid_idx]
        )

    def sort_suffixes(
        self, contexts: Texts, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of `contexts` and the offsets of its runs of equal suffixes.

        `trigger_offsets` holds the number of bytes before each context's trigger. Suffixes are numbered
        consecutively across contexts.
        """
        starts = contexts.bounds[:-1]
        ends = contexts.bounds[1:]
        counts = ends - starts - self.depth + 1
        context_idx = np.repeat(np.arange(len(contexts)), counts)
        suffix_offsets = concat_ranges(0, counts)
        phrase_ends = starts + trigger_offsets + self.width

        # Build the phrase dictionary and rank its suffixes.
        phrases = _to_fixed_width(contexts.data, starts, phrase_ends, self.depth)
        _, entries, entry_idx = np.unique(
            phrases, return_index=True, return_inverse=True
        )
        suffix_counts = trigger_offsets[entries] + 1
        suffix_spans = concat_ranges(starts[entries], suffix_counts), np.repeat(
            phrase_ends[entries], suffix_counts
        )
        _, ranks = np.unique(
            _to_fixed_width(contexts.data, *suffix_spans, self.depth),
            return_inverse=True,
        )
        dict_ranks = ranks[
            lengths_to_offsets(suffix_counts)[entry_idx][context_idx] + suffix_offsets
        ]

        # Rank the parse after each phrase. Sorted suffixes with equal `prefix_classes[:, n]` share their first n bytes.
        tail_width = self.depth - self.width
        _, unique_idx, parse_ranks = np.unique(
            self._rank_parse(contexts), return_index=True, return_inverse=True
        )
        tails = _to_fixed_width(
            contexts.data, phrase_ends[unique_idx], ends[unique_idx], tail_width
        )
        tails = tails.view(np.uint8).reshape(-1, tail_width)
        parse_ranks = parse_ranks[context_idx]
        prefix_classes = np.zeros((len(tails), tail_width + 1), np.int32)
        np.cumsum(
            np.logical_or.accumulate(tails[1:] != tails[:-1], axis=1),
            axis=0,
            out=prefix_classes[1:, 1:],
        )

        order = np.argsort(dict_ranks * len(tails) + parse_ranks)
        tail_classes = prefix_classes[
            parse_ranks, tail_width - trigger_offsets[context_idx] + suffix_offsets
        ]
        return order, find_run_offsets(dict_ranks[order], tail_classes[order])

    def _rank_parse(self, contexts: Texts) -> np.ndarray:
        """Return the rank, among all parse suffixes, of the suffix starting at each context's first trigger."""
        context_idx, triggers = self._triggers(contexts)
        in_bounds = triggers + self.width <= contexts.bounds[context_idx + 1]
        context_idx = context_idx[in_bounds]
        triggers = triggers[in_bounds]
        bounds = find_run_offsets(context_idx)
        n_remaining = bounds[context_idx + 1] - np.arange(len(context_idx)) - 1

        # The last phrase extends to the end of its context, so it sorts before any longer phrase with that prefix.
        ends = np.where(
            n_remaining > 0,
            np.roll(triggers, -1) + self.width,
            contexts.bounds[context_idx + 1],
        )
        _, ranks = np.unique(
            _to_fixed_width(contexts.data, triggers, ends, self.depth),
            return_inverse=True,
        )
        for step in 1 << np.arange(int(n_remaining.max()).bit_length()):
            next_ranks = (np.roll(ranks, -step) + 1) * (n_remaining >= step)
            _, ranks = np.unique(
                ranks * (len(ranks) + 1) + next_ranks, return_inverse=True
            )
        return ranks[bounds[:-1]]


def _to_fixed_width(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Convert spans to zero-padded, fixed-width NumPy byte strings."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[ends - starts]
    return rows.view(f"S{width}").ravel()
