"""Train the `maxent` language model on a corpus and use it to score documents.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended.
The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words are broadcast;
the rest are looked up with a join.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.arrays import lengths_to_offsets, lists, iter_chunk_slices, sums
from linkloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    broadcast,
    group_batches,
    sum_over_partitions,
    iter_text_slices,
)
from linkloom.llm.maxent import MaxEnt
from linkloom.llm.staging import distilled, workspace
from linkloom.llm.texts import Texts
from linkloom.llm.word_classes import (
    FAN_OUT,
    ClassTree,
    Outcomes,
    as_tokens,
    tokenize_with_eos,
)
from linkloom.operators.joins import skew_join
from linkloom.scratch import stage

# Initial update count for each feature, which prevents large gradient steps on rare features.
_PRIOR_UPDATES = 32

_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `vocabulary` holds (token, count) rows covering all `n_tokens` training tokens, `common` holds its most frequent
    rows, and `context` is the maximum entropy model.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    common: pa.Table
    context: MaxEnt


def train_language_model(
    docs: DataFrame,
    feature_bits: int = 17,
    n_rounds: int = 3,
    learning_rate: float = 1.0,
    outcome_words: int = 1 << 14,
    common_words: int = 1 << 18,
    task_tokens: int = 1 << 21,
) -> LanguageModel:
    """Build the vocabulary, then train the model with one epoch of SGD over all tokens.

    The `outcome_words` most frequent words are predicted individually, and the rest by their cell and then their count.
    The epoch is split into `n_rounds` rounds. In each, every shard of about `task_tokens` tokens runs SGD from the
    broadcast weights, and the updates are averaged, weighted by token count (McDonald, Hall and Mann, 2010). Texts are
    assigned to shards and sorted within them by hash, so the model does not depend on the input partitioning.
    If there are no documents, every token is out of vocabulary and has probability 1.
    """
    vocabulary = _count_tokens(docs.select("text"))
    n_distinct, n_tokens = vocabulary.agg(
        F.count("*"), F.nvl(F.sum("count"), F.lit(0))
    ).first()
    frequent_words = _select_frequent_words(
        vocabulary, max(common_words, outcome_words)
    )
    top_words = frequent_words[:outcome_words]
    outcomes = Outcomes.of(
        as_tokens(Texts.of(top_words["token"].combine_chunks())),
        top_words["count"].to_numpy(),
    )
    n_shards = math.ceil(n_tokens / n_rounds / task_tokens)
    hashed_df = docs.select("text", F.xxhash64("doc_id", "text").alias("draw"))

    with workspace(docs.sparkSession):
        tree = ClassTree.of(outcomes, _smoothed_outcome_counts(vocabulary, outcomes))
        maxent = MaxEnt(tree, np.zeros((1 << feature_bits, FAN_OUT), np.float32))
        for round_idx in range(n_rounds if n_tokens else 0):
            round_df = hashed_df.filter(F.pmod("draw", F.lit(n_rounds)) == round_idx)
            round_df = round_df.repartitionById(
                n_shards, F.expr(f"int(pmod(draw div {n_rounds}, {n_shards}))")
            )
            maxent = _run_sgd_round(
                round_df.sortWithinPartitions("draw"),
                maxent,
                learning_rate / (round_idx + 1),
            )
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, frequent_words[:common_words], maxent
    )


@distilled
def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text. Within a cell, each rare word is weighted by its count plus
    one, and all out-of-vocabulary words count as one extra word. `base_score` is the log10 probability under a unigram
    model with add-one smoothing. A null or empty text consists of just the EOS token.
    """
    model_bc = broadcast(
        docs.sparkSession, (model.context, model.common.combine_chunks())
    )

    def compute_partial_scores(batches: Batches) -> Batches:
        maxent, frequent_words = model_bc.value
        log_counts = np.append(np.log10(frequent_words["count"].to_numpy() + 1), 0)
        n_cells = maxent.tree.outcomes.n_cells
        # For a word with its own outcome, the mass is already its count plus one, so only other words need a lookup.
        log_masses = np.log10(maxent.tree.masses) * (
            np.arange(len(maxent.tree.masses)) >= n_cells
        )
        for batch, texts in iter_text_slices(batches, 16 * SLICE_BYTES):
            totals, cell_words = [], []
            for chunk in iter_chunk_slices(texts.bounds, SLICE_BYTES):
                events = maxent.events(tokens := tokenize_with_eos(texts[chunk]))
                token_stats = (
                    maxent.log_odds(events),
                    log_masses.take(events.outcomes),
                    events.outcomes < n_cells,
                )
                totals.append(
                    [
                        np.diff(tokens.bounds),
                        *(
                            sums(stat, tokens.bounds, np.float64)
                            for stat in token_stats
                        ),
                    ]
                )
                cell_words.append(tokens.spellings().filter(token_stats[-1]))
            token_counts, log_odds, outcome_log_counts, n_cell_words = map(
                np.concatenate, zip(*totals, strict=True)
            )
            offsets = lengths_to_offsets(n_cell_words.astype(np.int64))
            cell_words = pa.concat_arrays(cell_words)
            indices = (
                pc.index_in(cell_words, frequent_words["token"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_words = lists(
                cell_words.filter(indices < 0),
                lengths_to_offsets(sums(indices < 0, offsets, np.int64)),
            )
            columns = [
                batch["doc_id"],
                token_counts,
                log_odds / math.log(10),
                outcome_log_counts + sums(log_counts[indices], offsets),
                rare_words,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_tokens", "log_odds", "log_counts", "rare"]
            )

    schema = "doc_id long, n_tokens long, log_odds double, log_counts double, rare array<binary>"
    scores_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute_partial_scores, schema
    )
    scores_df = stage(
        scores_df.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )

    rare_df = skew_join(
        scores_df.select("row", F.explode("rare").alias("token")),
        model.vocabulary,
        "token",
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_found"), F.sum(F.log10(F.col("count") + 1)).alias("found")
    )
    log_counts = F.col("log_counts") + F.nvl("found", F.lit(0.0))
    return scores_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.nvl("n_found", F.lit(0))).alias(
            "n_known"
        ),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_odds")).alias("score"),
    )


@distilled
def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for table in group_batches(batches, 4):
            token_arrays = [
                tokenize_with_eos(texts).spellings()
                for _, texts in iter_text_slices(table.to_batches())
            ]
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(token_arrays)).flatten(),
                ["token", "count"],
            )

    return (
        docs.mapInArrow(count_partition, "token binary, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _select_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` of the most frequent short words, taking only whole log2(count) buckets."""
    vocabulary = vocabulary.filter(F.length("token") <= _MAX_COMMON_WORD_LENGTH)
    log2_bucket = F.floor(F.log2("count")).alias("octave")
    min_bucket, n_words = 64, 0
    for bucket, size in sorted(
        vocabulary.groupBy(log2_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        if (n_words := n_words + size) <= max_words:
            min_bucket = bucket
    return (
        vocabulary.filter(log2_bucket >= min_bucket)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )


def _smoothed_outcome_counts(vocabulary: DataFrame, outcomes: Outcomes) -> np.ndarray:
    """Sum the add-one smoothed word counts per outcome, adding one to each cell for out-of-vocabulary words."""
    n_outcomes = len(outcomes.keys)

    def sum_counts(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_outcomes)
        for batch in batches:
            tokens = as_tokens(Texts.of(batch["token"]))
            counts += np.bincount(
                outcomes.locate(tokens, tokens.hashes())[1],
                batch["count"].to_numpy() + 1,
                n_outcomes,
            )
        return counts

    return sum_over_partitions(vocabulary, sum_counts, n_outcomes, np.float64) + (
        np.arange(n_outcomes) < outcomes.n_cells
    )


def _run_sgd_round(texts_df: DataFrame, model: MaxEnt, learning_rate: float) -> MaxEnt:
    model_bc = broadcast(texts_df.sparkSession, model)

    def train_partition(batches: Batches) -> np.ndarray:
        """Return the flattened weight delta scaled by the token count, with the token count appended."""
        # A plain copy would keep the unpickled dtype object, which makes `np.add.at` ten times slower.
        local_model = replace(
            model_bc.value, weights=model_bc.value.weights.astype(np.float32)
        )
        n_tokens = 0
        update_counts = np.full(len(local_model.weights), _PRIOR_UPDATES, np.float32)
        for _, texts in iter_text_slices(batches):
            tokens = tokenize_with_eos(texts)
            local_model.descend(
                local_model.events(tokens), update_counts, learning_rate
            )
            n_tokens += len(tokens.starts)
        return (
            np.append(local_model.weights - model_bc.value.weights, np.float32(1))
            * n_tokens
        )

    total = sum_over_partitions(
        texts_df, train_partition, model.weights.size + 1, np.float32
    )
    model_bc.destroy()
    return replace(
        model,
        weights=model.weights
        + total[:-1].reshape(model.weights.shape) / max(total[-1], 1),
    )
