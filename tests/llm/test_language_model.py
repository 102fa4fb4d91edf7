import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.language_model import score_documents, train_language_model
from linkloom.llm.maxent import N_GRAM_TEMPLATES, SKIP_LEVELS, Events
from linkloom.llm.texts import Texts
from linkloom.llm.word_classes import FAN_OUT, tokenize_with_eos
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import assert_rows_equal


def generate_skip_gram_text(rng: random.Random) -> str:
    """Generate text in which each `open<N>` token determines the token two positions later."""
    numbers = [rng.randrange(20) for _ in range(60)]
    return " ".join(
        f"open{number} {generate_text(rng, 1)} shut{number}" for number in numbers
    )


@pytest.mark.parametrize("common_words", [1 << 18, 30])
def test_counts_are_exact_and_context_improves_held_out_scores(spark, common_words):
    rng = random.Random(5)
    train_rows = [(doc_id, generate_skip_gram_text(rng)) for doc_id in range(300)] + [
        (300, None)
    ]
    test_rows = [
        (doc_id, generate_skip_gram_text(rng)) for doc_id in range(20)
    ] + edge_case_documents()
    model = train_language_model(
        documents(spark, train_rows), common_words=common_words, task_tokens=10_000
    )
    result = score_documents(documents(spark, test_rows), model)
    unigram_stats = result.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows_equal(unigram_stats, brute_force.unigram_scores(test_rows, train_rows))

    assert result.filter("NOT score < 0 OR score = double('-inf')").isEmpty()
    # Predicting only which of the three token types comes next would gain log10(3) = 0.48 per token.
    assert result.filter(
        "doc_id BETWEEN 0 AND 19 AND score - base_score < 0.6 * n_tokens"
    ).isEmpty()


def tokenize_texts(*texts: str):
    return tokenize_with_eos(Texts.of(pa.array(texts)))


def reference_probabilities(
    model, counts: Counter, history: list[str]
) -> tuple[list[float], Counter]:
    """Return each outcome's hierarchical softmax probability given `history`, and its smoothed count."""
    tree = model.context.tree
    weights = model.context.weights
    smoothed_counts = Counter(range(tree.outcomes.n_cells))
    vocabulary = tokenize_texts(*counts)
    outcomes = Events.of(vocabulary, tree.outcomes).outcomes[vocabulary.bounds[:-1]]
    for outcome, count in zip(outcomes.tolist(), counts.values(), strict=True):
        smoothed_counts[outcome] += count + 1
    features = (
        Events.of(tokenize_texts(" ".join(history)), tree.outcomes)
        .features[:, -1]
        .tolist()
    )

    probabilities = [1.0] * len(smoothed_counts)
    for level, routes in enumerate(tree.routes.tolist()):
        route_scores, normalizers = Counter(), Counter()
        for outcome, route in enumerate(routes):
            node, branch = divmod(route, FAN_OUT)
            active_features = (
                features if level < SKIP_LEVELS else features[:N_GRAM_TEMPLATES]
            )
            score = smoothed_counts[outcome] * math.exp(
                sum(
                    weights[(feature + node) % len(weights), branch]
                    for feature in active_features
                )
            )
            route_scores[route] += score
            normalizers[node] += score
        for outcome, route in enumerate(routes):
            probabilities[outcome] *= (
                route_scores[route] / normalizers[route // FAN_OUT]
            )
    return probabilities, smoothed_counts


def test_scores_match_normalized_reference_and_updates_follow_gradient(spark):
    rng = random.Random(6)
    train_texts = [generate_skip_gram_text(rng) for _ in range(50)]
    text = "open3 ka shut3 unheard open7 lomitur shut8"
    model = train_language_model(
        documents(spark, list(enumerate(train_texts))), outcome_words=300
    )
    counts = Counter(
        token for train_text in train_texts for token in [*train_text.split(), ""]
    )

    expected, words = 0.0, text.split()
    for i, outcome in enumerate(
        Events.of(tokenize_texts(text), model.context.tree.outcomes).outcomes
    ):
        probabilities, smoothed_counts = reference_probabilities(
            model, counts, words[:i]
        )
        assert sum(probabilities) == pytest.approx(1)
        expected += math.log10(
            probabilities[outcome]
            * (counts[[*words, ""][i]] + 1)
            / smoothed_counts[outcome]
        )
    assert score_documents(
        documents(spark, [(1, text)]), model
    ).first().score == pytest.approx(expected, rel=1e-5)

    # A step of 0.001 times the gradient increases the log-likelihood by about 1000 times the step's squared norm.
    updated = replace(model.context, weights=model.context.weights.copy())
    events = updated.events(tokenize_texts(text))
    updated.descend(events, np.full(len(updated.weights), 1e6, np.float32), rate=1.0)
    log_likelihood_gain = (
        updated.log_odds(events).sum() - model.context.log_odds(events).sum()
    )
    assert log_likelihood_gain == pytest.approx(
        1000 * np.sum((updated.weights - model.context.weights) ** 2), rel=0.02
    )


def test_two_word_context_distinguishes_words_with_common_prefix_regardless_of_partitioning(
    spark,
):
    def make_phrase(first: int, second: int, shift: int = 0) -> str:
        return f"beforehand{first}x beforehand{second}x consequence{(first + second + shift) % 2}"

    rng = random.Random(1)
    train_rows = [
        (doc_id, " ".join(make_phrase(*rng.choices([0, 1], k=2)) for _ in range(200)))
        for doc_id in range(200)
    ]
    test_docs = documents(
        spark,
        [
            (shift, make_phrase(a, b, shift))
            for shift in (0, 1)
            for a in (0, 1)
            for b in (0, 1)
        ],
    )
    single_partition_scores, multi_partition_scores = (
        score_documents(
            test_docs,
            train_language_model(
                documents(spark, train_rows).repartition(n), task_tokens=20_000
            ),
        )
        for n in (1, 4)
    )
    assert_rows_equal(single_partition_scores, multi_partition_scores, tolerance=1e-5)
    assert (
        single_partition_scores.selectExpr(
            "sum(if(doc_id = 0, score, -score)) / 4"
        ).first()[0]
        > 0.3
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    assert_rows_equal(
        score_documents(documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
        tolerance=1e-3,
    )
