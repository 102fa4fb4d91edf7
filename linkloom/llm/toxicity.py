"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence is toxic with probability `sigmoid(bias + weights of its words)`, and a document's probability is the
noisy-or of its sentences, `1 - product(1 - p)`. Only documents are labelled; fitting the noisy-or to those labels
identifies the words, and therefore the sentences, that explain them. The code works with hazards, `-log(1 - p)`,
because a document's hazard is simply the sum of its sentence hazards.

Even a non-toxic sentence has a small hazard, the leak term of the noisy-or. Summing these would flag any long
document, so the leak is capped per document at `LEAK_SENTENCES` times the mean hazard of its non-toxic sentences.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    find,
    lists,
    mix64,
    offsets_to_parent_indices,
    sums,
)
from linkloom.llm.batches import broadcast, apply_text_udf, iter_text_slices
from linkloom.llm.columns import with_struct_fields
from linkloom.llm.texts import ALPHANUMERIC, Texts, byte_class, leading_bytes
from linkloom.operators.summaries import union_by_name

FEATURE_BITS = 22

# Word prefixes of these byte lengths are features alongside the whole word, so inflected forms share weights.
STEM_BYTES = (5, 7)

LEAK_SENTENCES = 256

# The hazard at which a sentence's probability of being toxic reaches 0.5.
_OFFENDING_THRESHOLD = np.log(2)

_SENTENCE_TERMINATORS = byte_class(rb"[.!?]")


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch, split at line breaks and at whitespace following `.`, `!` or `?`.

    Sentence `holders[k]` has the hashed feature `features[k]`, and `bounds` holds each text's sentence offsets.
    `starts` and `ends` are byte offsets from the start of the batch.
    """

    holders: np.ndarray
    features: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts, feature_mask: np.ndarray | None = None) -> "Sentences":
        """Split texts into sentences and extract hashed features, keeping only those in `feature_mask` if given."""
        words = texts.words(ALPHANUMERIC)
        is_break = texts.data == ord("\n")
        is_break[1:] |= np.frombuffer(
            texts.data.tobytes().translate(_SENTENCE_TERMINATORS), bool
        )[:-1] & (texts.data[1:] <= 32)
        word_offsets = np.union1d(
            np.searchsorted(words.starts, np.flatnonzero(is_break)), words.bounds
        )

        sentence_indices = [offsets_to_parent_indices(word_offsets)]
        hashes = [words.hashes()]
        for width in STEM_BYTES:
            long_words = np.flatnonzero(words.ends - words.starts >= width)
            sentence_indices.append(sentence_indices[0][long_words])
            hashes.append(
                mix64(
                    leading_bytes(
                        words.data,
                        words.starts[long_words],
                        words.starts[long_words] + width,
                    )
                )
            )
        features = (np.concatenate(hashes) >> (64 - FEATURE_BITS)).view(np.int64)
        selected = slice(None) if feature_mask is None else feature_mask[features]
        return cls(
            *distinct_pairs(
                np.concatenate(sentence_indices)[selected], features[selected]
            ),
            np.searchsorted(word_offsets, words.bounds),
            words.starts[word_offsets[:-1]],
            words.ends[word_offsets[1:] - 1],
        )

    def indexed_by(self, vocabulary: np.ndarray) -> "Sentences":
        """Map each feature to its index in the sorted `vocabulary`, dropping out-of-vocabulary features."""
        indices = find(vocabulary, self.features).astype(np.int32)
        return replace(
            self, holders=self.holders[indices >= 0], features=indices[indices >= 0]
        )

    def hazards(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.logaddexp(
            0,
            bias + np.bincount(self.holders, weights[self.features], len(self.starts)),
        )

    def shares(self, hazards: np.ndarray) -> np.ndarray:
        """Return each sentence's weight in its text's hazard: 1 if offending, otherwise scaled to cap the leak."""
        counts = np.diff(self.bounds)
        return np.where(
            hazards >= _OFFENDING_THRESHOLD,
            1,
            np.repeat(LEAK_SENTENCES / counts.clip(min=LEAK_SENTENCES), counts),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed `features`, their `weights`, and the `bias`: the log-odds of a sentence with none of the features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 10 << 20,
    l1_penalty: float = 0.2,
    steps: int = 100,
) -> ToxicityModel:
    """Fit the model to the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Each class is sampled deterministically, up to `sample_rows` documents and `sample_bytes` of whole,
    deduplicated texts. An id with both labels is treated as toxic. Weights are non-negative, so harmless
    words never lower a sentence's score, and `l1_penalty` keeps most of them at 0. If there are no toxic
    examples, the model scores everything as non-toxic.
    """
    labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample = _sample_training_docs(docs, labels, sample_rows, sample_bytes).toArrow()
    batches = [
        (Sentences.of(texts), rows["toxic"].to_numpy() == 1)
        for rows, texts in iter_text_slices(sample.to_batches())
    ]

    toxic_doc_freq = np.zeros(1 << FEATURE_BITS, np.int32)
    for sentences, is_toxic in batches:
        text_indices, features = distinct_pairs(
            offsets_to_parent_indices(sentences.bounds)[sentences.holders],
            sentences.features,
        )
        np.add.at(toxic_doc_freq, features[is_toxic[text_indices]], np.int32(1))
    # A feature seen in only one toxic document would fit it perfectly without generalizing.
    vocabulary = np.flatnonzero(toxic_doc_freq > 1)
    if not toxic_doc_freq.any():
        return ToxicityModel(vocabulary, np.zeros(0), -np.inf)
    batches = [
        (sentences.indexed_by(vocabulary), is_toxic) for sentences, is_toxic in batches
    ]

    # The minority class is sampled at a higher rate. Reweight the clean examples to correct for that.
    n_clean, n_toxic = labels.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    n_toxic_sampled = sum(is_toxic.sum() for _, is_toxic in batches)
    clean_weight = (
        n_clean / max(len(sample) - n_toxic_sampled, 1) * n_toxic_sampled / n_toxic
    )

    # Adam with linear learning rate decay. An epsilon of 1 lets well-supported features move first.
    parameters, momentum, variance = np.zeros((3, len(vocabulary) + 1))
    parameters[-1] = np.log(
        n_toxic_sampled / sum(len(sentences.starts) for sentences, _ in batches)
    )
    for step in range(steps):
        gradient = sum(
            _gradient(sentences, is_toxic, parameters, clean_weight)
            for sentences, is_toxic in batches
        )
        gradient[:-1] -= l1_penalty
        momentum += 0.2 * (gradient - momentum)
        variance += 0.05 * (gradient**2 - variance)
        parameters += 0.5 * (1 - step / steps) * momentum / (np.sqrt(variance) + 1)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        vocabulary[nonzero], parameters[nonzero], float(parameters[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `offending`, its likely toxic sentences.

    Each offending sentence has `start` and `end` offsets in UTF-8 bytes and its own `score`. A text without words
    scores 0. Length alone stops raising the score after `LEAK_SENTENCES` sentences, and never dilutes an
    offending sentence.
    """
    return with_struct_fields(docs, _build_toxicity_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with the input schema unchanged."""
    return docs.filter(
        _build_toxicity_column(docs.sparkSession, model)["score"] < threshold
    )


def _build_toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    feature_mask = np.zeros(1 << FEATURE_BITS, bool)
    feature_mask[model.features] = True
    broadcast_model = broadcast(spark, (model, feature_mask))

    def score_batch(texts: Texts) -> list[pa.Array]:
        model, feature_mask = broadcast_model.value
        sentences = Sentences.of(texts, feature_mask).indexed_by(model.features)
        hazards = sentences.hazards(model.weights, model.bias)
        probabilities = -np.expm1(-hazards)
        is_offending = hazards >= _OFFENDING_THRESHOLD
        text_starts = texts.bounds[
            offsets_to_parent_indices(sentences.bounds)[is_offending]
        ]
        spans = [
            sentences.starts[is_offending] - text_starts,
            sentences.ends[is_offending] - text_starts,
            probabilities[is_offending],
        ]
        spans = pa.StructArray.from_arrays(spans, ["start", "end", "score"])
        span_counts = sums(is_offending, sentences.bounds, np.int64)
        doc_hazards = sums(hazards * sentences.shares(hazards), sentences.bounds)
        return [
            pa.array(0 - np.expm1(-doc_hazards)),
            lists(spans, lengths_to_offsets(span_counts)),
        ]

    schema = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return apply_text_udf("text", score_batch, schema)


def _gradient(
    sentences: Sentences,
    is_toxic: np.ndarray,
    parameters: np.ndarray,
    clean_weight: float,
) -> np.ndarray:
    """Return the gradient of the document labels' log-likelihood with respect to the weights, then the bias."""
    weights, bias = parameters[:-1], parameters[-1]
    hazards = sentences.hazards(weights, bias)
    shares = sentences.shares(hazards)
    doc_grad = np.where(
        is_toxic,
        1 / np.expm1(sums(hazards * shares, sentences.bounds).clip(1e-12, 50)),
        -clean_weight,
    )
    sentence_grad = (
        -np.expm1(-hazards) * shares * np.repeat(doc_grad, np.diff(sentences.bounds))
    )
    return np.append(
        np.bincount(sentences.features, sentence_grad[sentences.holders], len(weights)),
        sentence_grad.sum(),
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a (text, toxic) sample. Selects by id and then by length, so only the sampled texts are shuffled."""
    sample_order = F.xxhash64("doc_id")
    ids = union_by_name(
        labels.filter(F.col("toxic") == label).orderBy(sample_order).limit(max_rows)
        for label in (0, 1)
    )

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).filter(
        "text <> ''"
    )
    lengths = docs.join(F.broadcast(ids), "doc_id").groupBy("toxic", "digest")
    lengths = lengths.agg(
        F.min("doc_id").alias("doc_id"), F.max(F.octet_length("text")).alias("length")
    )
    lengths = lengths.filter(F.col("length") <= max_bytes).toArrow().sort_by("digest")
    class_tables = (lengths.filter(pc.field("toxic") == label) for label in (0, 1))
    sampled = pa.concat_tables(
        table.filter(np.cumsum(table["length"].to_numpy()) <= max_bytes)
        for table in class_tables
    )
    sampled = F.broadcast(docs.sparkSession.createDataFrame(sampled))
    return docs.join(sampled, ["doc_id", "digest"]).select("text", "toxic").distinct()
