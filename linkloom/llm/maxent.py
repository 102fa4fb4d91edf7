"""NumPy kernels for a hashed maximum-entropy language model (Mikolov et al., 2011).

Token probabilities use a hierarchical softmax: a product of small softmaxes, one per branch on the path to the
token's outcome in the `word_classes` tree. Each logit sums the weights of hashed context features. A branch's bias
is the log of its mass, so with zero weights this reduces to a unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkloom.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from linkloom.llm.texts import Words
from linkloom.llm.word_classes import FAN_OUT, ClassTree, Outcomes

# Skip-gram features predict the word class rather than the word, so deeper tree levels use only n-gram features.
N_GRAM_TEMPLATES, SKIP_LEVELS = 3, 2

_BATCH_TOKENS = 4096


@dataclass(frozen=True)
class Events:
    """Per-token examples: hashed `features[template, token]` and the target `outcomes`.

    The n-gram features are the previous word, the previous two words, and the previous byte combined with the coarse
    cells of the previous two words. The skip-gram features are the cells of the words two and three positions back.
    """

    features: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def of(cls, tokens: Words, vocabulary: Outcomes) -> "Events":
        hashes = tokens.hashes()
        doc_lengths = np.diff(tokens.bounds)
        cells, outcomes = vocabulary.locate(tokens, hashes)

        def lag(values: np.ndarray, steps: int) -> np.ndarray:
            lagged = np.roll(values, steps)
            lagged[concat_ranges(tokens.bounds[:-1], doc_lengths.clip(max=steps))] = 0
            return lagged

        cell = cells.view(np.uint64) + 1
        coarse_cell = cells.view(np.uint64) // FAN_OUT + 1
        last_byte = (
            np.append(tokens.data, np.uint8(0)).take(tokens.ends - 1).astype(np.uint64)
        )
        prev_word = lag(hashes, 1)
        coarse_context = lag(last_byte << 16 | coarse_cell << 8, 1) | lag(
            coarse_cell, 2
        )
        templates = [
            prev_word,
            prev_word * GOLDEN_RATIO_64 + lag(hashes, 2),
            coarse_context,
            lag(cell, 2),
            lag(cell, 3),
        ]
        salts = mix64(np.arange(1, len(templates) + 1, dtype=np.uint64))
        features = [
            (template + salt) * GOLDEN_RATIO_64 >> 34
            for template, salt in zip(templates, salts, strict=True)
        ]
        return cls(np.array(features, np.int32), outcomes)

    def shuffled(self) -> "Events":
        order = np.random.default_rng(0).permutation(len(self.outcomes))
        return Events(self.features.take(order, axis=1), self.outcomes.take(order))

    def batches(self) -> Iterator["Events"]:
        for start in range(0, len(self.outcomes), _BATCH_TOKENS):
            yield Events(
                self.features[:, start : start + _BATCH_TOKENS],
                self.outcomes[start : start + _BATCH_TOKENS],
            )


class _LevelPredictions(NamedTuple):
    """Predictions at one tree level for the `tokens` that reach it.

    `buckets` indexes the weight rows, `chances[branch, token]` holds the probabilities, and `truth` holds the flat
    indices of the target branches in `chances`.
    """

    tokens: np.ndarray
    buckets: np.ndarray
    chances: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A model with `weights[bucket, branch]`, where a bucket is a feature hash plus a class index from `tree`."""

    tree: ClassTree
    weights: np.ndarray

    def events(self, tokens: Words) -> Events:
        return Events.of(tokens, self.tree.outcomes)

    def log_odds(self, events: Events) -> np.ndarray:
        """Return `log(P(outcome | history) / mass)` per token. Add the token's log count to get its full score."""
        log_ratios = []
        for batch in events.batches():
            log_ratios.append(-np.log(self.tree.masses[batch.outcomes]))
            for level in self._predict(batch):
                log_ratios[-1][level.tokens] += np.log(level.chances.take(level.truth))
        return np.concatenate(log_ratios)

    def descend(self, events: Events, update_counts: np.ndarray, rate: float) -> None:
        """Update the weights in place by gradient descent on shuffled mini-batches.

        `update_counts[bucket]` tracks the updates so far. Step sizes decay with its square root, as in AdaGrad.
        """
        for batch in events.shuffled().batches():
            for _, buckets, gradients, target_indices in self._predict(batch):
                gradients.ravel()[target_indices] -= 1
                counts_before = update_counts.take(buckets)
                np.add.at(update_counts, buckets.ravel(), np.float32(1))
                counts_after = update_counts.take(buckets)
                # Average rather than sum the gradients of a feature that occurs in much of the batch.
                steps = -np.minimum(
                    rate / np.sqrt(counts_after),
                    2 / np.maximum(counts_after - counts_before, 1),
                )
                _scatter_add_gradients(self.weights, buckets, steps, gradients)

    def _predict(self, events: Events) -> Iterator[_LevelPredictions]:
        tokens = np.arange(len(events.outcomes))
        for level, routes in enumerate(self.tree.routes):
            routes = routes.take(events.outcomes.take(tokens))
            active = np.flatnonzero(routes >= 0)
            tokens = tokens.take(active)
            routes = routes.take(active).astype(np.intp)
            classes = routes // FAN_OUT
            branches = routes & (FAN_OUT - 1)
            features = (
                events.features
                if level < SKIP_LEVELS
                else events.features[:N_GRAM_TEMPLATES]
            )
            buckets = (features.take(tokens, axis=1) + classes) & (
                len(self.weights) - 1
            )
            scores = self.tree.biases.take(classes, axis=0)
            for template_buckets in buckets:
                scores += self.weights.take(template_buckets, axis=0)
            scores = scores.T.copy()
            scores -= scores.max(axis=0)
            np.exp(scores.clip(min=-60, out=scores), out=scores)
            scores /= scores.sum(axis=0)
            yield _LevelPredictions(
                tokens, buckets, scores, branches * len(tokens) + np.arange(len(tokens))
            )


def _scatter_add_gradients(
    weights: np.ndarray, buckets: np.ndarray, steps: np.ndarray, gradients: np.ndarray
) -> None:
    """Add each token's step-scaled gradients to its buckets' rows, packing two branches into each complex number."""
    weight_pairs = weights.view(np.complex64).ravel()
    row_offsets = buckets.ravel() * (FAN_OUT // 2)
    steps = steps.astype(np.complex64)
    gradient_pair = np.empty(gradients.shape[1], np.complex64)
    for i in range(FAN_OUT // 2):
        gradient_pair.real, gradient_pair.imag = gradients[2 * i : 2 * i + 2]
        np.add.at(weight_pairs[i:], row_offsets, (steps * gradient_pair).ravel())
