"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np

from linkloom.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
)
from linkloom.llm.batches import SLICE_BYTES
from linkloom.llm.texts import NON_BLANK, Texts, leading_bytes

_WORDS_PER_CALL = 256


class Encoder:
    """Encodes texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words. In
    that case words are cached, and only cache misses are sent to the tokenizer. The cache uses 24 bytes per slot
    plus the ids. It is cleared when half full, which costs time but does not affect the results.
    """

    def __init__(self, tokenizer_json: str, slots: int = 1 << 22):
        self._definition = tokenizer_json
        self._slots = slots
        self._known: _WordCache | None = None

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        parts = [
            self._encode_slice(texts[rows])
            for rows in iter_chunk_slices(texts.bounds, SLICE_BYTES)
        ]
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    @cached_property
    def _tokenizer(self):
        # Import lazily: only this operator needs the package, and the others must be importable without it.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        words = ["One", "2", "three,", "!", "é"]
        per_word_ids = list(chain.from_iterable(self._run(word).ids for word in words))
        return all(
            self._run(sep.join(["", *words, ""])).ids == per_word_ids
            for sep in [*" \t\n\v\f\r", " \n "]
        )

    def _run(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_slice(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not self._goes_by_words:
            ids = [
                np.array(self._run(text.decode(errors="replace")).ids, np.int32)
                for text in texts
            ]
            return np.concatenate(ids), np.array(list(map(len, ids)))
        if len(texts.data) <= SLICE_BYTES:
            return self._by_words(texts)
        ids = np.concatenate(
            [self._by_words(chunk)[0] for chunk in _split_at_whitespace(texts.data)]
        )
        return ids, np.array([len(ids)])

    def _by_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words(NON_BLANK, lower=False)
        if not self._known or not self._known.has_room(len(words.starts)):
            self._known = _WordCache(max(self._slots, 2 * len(words.starts)))
        hashes = words.hashes() | 1
        prefixes = leading_bytes(words.data, words.starts, words.ends)
        slots = self._known.find(hashes, prefixes)

        # Uncached words that collide on the same empty slot are inserted in successive iterations.
        while len(misses := np.flatnonzero(self._known.table["hash"][slots] == 0)):
            new_slots, first_idx = np.unique(slots[misses], return_index=True)
            spans = zip(
                words.starts[misses[first_idx]].tolist(),
                words.ends[misses[first_idx]].tolist(),
                strict=True,
            )
            raw = words.data.tobytes()
            ids, counts = self._encode_words(
                [raw[start:end].decode(errors="replace") for start, end in spans]
            )
            self._known.add(
                new_slots,
                hashes[misses[first_idx]],
                prefixes[misses[first_idx]],
                ids,
                counts,
            )
            slots[misses] = self._known.find(hashes[misses], prefixes[misses])
        ids, counts = self._known.ids_at(slots)
        return ids, np.diff(lengths_to_offsets(counts)[words.bounds])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, using token offsets to map each token back to its word."""
        ids, counts = [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._run(" ".join(batch))
            char_to_word = offsets_to_parent_indices(
                lengths_to_offsets([len(word) + 1 for word in batch])
            )
            counts.append(
                np.bincount(
                    char_to_word[[start for start, _ in encoding.offsets]],
                    minlength=len(batch),
                )
            )
            ids += encoding.ids
        return np.array(ids, np.int32), np.concatenate(counts)


class _WordCache:
    """Open-addressing hash table that maps a word, keyed by its hash and first eight bytes, to its token ids."""

    def __init__(self, slots: int):
        self.table = np.zeros(
            slots, [("hash", "u8"), ("head", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(3 * slots, np.int32)
        self._n_words = self._n_ids = 0

    def has_room(self, n_words: int) -> bool:
        return 2 * (self._n_words + n_words) <= len(
            self.table
        ) and self._n_ids < 3 * len(self.table)

    def find(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return each word's slot, or the empty slot where linear probing stopped if the word is not cached."""
        slots = ((hashes >> 32) * len(self.table) >> 32).view(np.int64)
        pending = np.arange(len(slots))
        while len(pending):
            entries = self.table.take(slots[pending])
            is_collision = (entries["hash"] != 0) & (
                (entries["hash"] != hashes) | (entries["head"] != prefixes)
            )
            pending = pending[is_collision]
            hashes = hashes[is_collision]
            prefixes = prefixes[is_collision]
            slots[pending] = (slots[pending] + 1) % len(self.table)
        return slots

    def add(
        self,
        slots: np.ndarray,
        hashes: np.ndarray,
        prefixes: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        starts = self._n_ids + lengths_to_offsets(counts)[:-1]
        end = self._n_ids + len(ids)
        for name, values in zip(
            self.table.dtype.names, (hashes, prefixes, starts, counts), strict=True
        ):
            self.table[name][slots] = values
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._n_ids : end] = ids
        self._n_words, self._n_ids = self._n_words + len(slots), end

    def ids_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = self.table.take(slots)
        return (
            self._ids.take(concat_ranges(entries["start"], entries["count"])),
            entries["count"],
        )


def _split_at_whitespace(data: np.ndarray) -> Iterator[Texts]:
    """Split one long text at whitespace into chunks of about `SLICE_BYTES` bytes."""
    is_word = data.tobytes().translate(NON_BLANK)
    split_points = [0]
    while (whitespace_pos := is_word.find(0, split_points[-1] + SLICE_BYTES)) >= 0:
        split_points.append(whitespace_pos)
    for start, end in pairwise([*split_points, len(data)]):
        yield Texts(data[start:end], np.array([0, end - start]))
