"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import lengths_to_offsets, sums
from linkloom.llm.batches import (
    Batches,
    broadcast,
    group_batches,
    apply_text_udf,
    iter_text_slices,
)
from linkloom.llm.columns import with_struct_fields
from linkloom.llm.texts import Texts

UNDETERMINED = "und"

# Maximum number of entries (4 bytes each) in the broadcast matrix.
MAX_MATRIX_ENTRIES = 1 << 26

# Translation table that lowercases ASCII letters, maps other ASCII to the separator 0 and preserves non-ASCII bytes.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of 1 to `order` code points into `2 ** bits` buckets. Separator-only n-grams map to bucket 0."""

    order: int = 4
    bits: int = 18

    def of(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket id at every position and the offsets of the texts in that array."""
        padding = "\0" * (self.order - 1)
        padded = [
            padding + text.translate(_LETTERS_ONLY).decode(errors="replace").lower()
            for text in texts
        ]
        offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), "<u4"
        )
        hashes = np.zeros(offsets[-1], np.uint32)
        for shift in range(self.order):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            yield (hashes >> (32 - self.bits)).astype(np.intp), offsets


@dataclass(frozen=True)
class LanguageProfiles:
    """Naive Bayes parameters for the sorted `languages`: `log_likelihoods[language, bucket]`, `log_priors[language]`."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, texts: Texts) -> np.ndarray:
        """Return posterior probabilities indexed by [language, text].

        N-grams overlap, so the log-likelihood is divided by the number of n-grams that contain each character.
        """
        log_likelihood = np.zeros((len(self.languages), len(texts)))
        for bucket_ids, offsets in self.grams.of(texts):
            log_likelihood += [
                sums(row.take(bucket_ids), offsets, np.float64)
                for row in self.log_likelihoods
            ]
        scores = (
            log_likelihood / sum(range(self.grams.order + 1)) + self.log_priors[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)


def train_language_profiles(
    labeled_df: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.01,
) -> LanguageProfiles:
    """Train language profiles from the n-gram counts of (text, lang) rows, skipping rows where either is null.

    `smoothing` is the fraction of each language's probability mass spread uniformly over the buckets. Unlike
    additive smoothing, it penalizes an unseen n-gram equally in all languages, regardless of training data size.
    Raises ValueError if the number of languages times the number of buckets exceeds `MAX_MATRIX_ENTRIES`.
    """
    labeled_df = labeled_df.select("text", F.col("lang").cast("string")).dropna()
    n_buckets = 1 << hasher.bits
    doc_counts = sorted(
        labeled_df.groupBy("lang").count().take(MAX_MATRIX_ENTRIES // n_buckets + 1)
    )
    if len(doc_counts) * n_buckets > MAX_MATRIX_ENTRIES:
        raise ValueError(
            f"More than {len(doc_counts) - 1} languages need fewer than {hasher.bits} bits."
        )
    languages = [language for language, _ in doc_counts]

    def count_ngrams(batches: Batches) -> Batches:
        for table in group_batches(batches, 4):
            for language in pc.unique(table["lang"]):
                counts = np.zeros(n_buckets, np.int64)
                for _, texts in iter_text_slices(
                    table.filter(pc.equal(table["lang"], language)).to_batches()
                ):
                    for bucket_ids, _ in hasher.of(texts):
                        np.add.at(counts, bucket_ids, 1)
                nonzero = np.flatnonzero(counts[1:]) + 1
                yield pa.record_batch(
                    {
                        "cell": languages.index(language.as_py()) * n_buckets + nonzero,
                        "n": counts[nonzero],
                    }
                )

    cells = (
        labeled_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros((len(languages), n_buckets), np.float32)
    matrix.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    matrix *= (1 - smoothing) / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    matrix += smoothing / n_buckets
    np.log(matrix, out=matrix)
    return LanguageProfiles(
        hasher, languages, np.log([n_docs for _, n_docs in doc_counts]), matrix
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

    Ties go to the first language in sorted order. Texts that are null or contain no letters get `und` with a
    score of 0, as do all texts if `profiles` has no languages.
    """
    if not profiles.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    profiles_bc = broadcast(docs.sparkSession, profiles)

    def predict(texts: Texts) -> list[pa.Array]:
        posteriors = profiles_bc.value.posteriors(texts)
        has_letter = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        predictions = pa.array(profiles_bc.value.languages).take(
            posteriors.argmax(axis=0)
        )
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pa.array(posteriors.max(axis=0) * has_letter),
        ]

    return with_struct_fields(
        docs, apply_text_udf("text", predict, "lang_pred string, score double")
    )
