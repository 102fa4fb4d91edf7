import math
import random

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.texts import Texts
from linkloom.llm.toxicity import (
    Sentences,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["zork", "blarghish", "qüix"]


def generate_document(rng: random.Random, is_toxic: bool) -> tuple[str, list[str]]:
    """Return a random document and the toxic sentences it contains."""
    toxic_sentences = [
        f"{generate_text(rng, 3)} {rng.choice(INSULTS)} {generate_text(rng, 3)}"
    ] * is_toxic
    sentences = [generate_text(rng, 7) for _ in range(8)] + toxic_sentences
    rng.shuffle(sentences)
    return ". ".join(sentences) + "!", toxic_sentences


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(9)
    rows = [
        (i, generate_document(rng, i % 4 == 0)[0]) for i in range(400)
    ] + edge_case_documents()
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    labels += [(0, 0), (1, 0), (9001, 1), (9004, 1), (None, 1), (2, None)]
    return documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA)


def test_learns_toxic_sentences_from_document_labels(spark, training):
    rng = random.Random(10)
    samples = [generate_document(rng, i % 2 == 0) for i in range(40)]
    result_df = score_toxicity(
        documents(spark, list(enumerate(text for text, _ in samples))),
        train_toxicity_model(*training),
    )
    for row in result_df.collect():
        flagged_sentences = [
            row.text.encode()[span.start : span.end].decode() for span in row.offending
        ]
        assert flagged_sentences == samples[row.doc_id][1]
        assert (row.score >= 0.5) == bool(flagged_sentences)
        assert all(row.score >= span.score for span in row.offending)
    assert_columns_preserved(result_df)


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_ending(spark, training):
    long_text = ". ".join(
        generate_text(random.Random(seed), 700) for seed in range(150)
    )
    docs_df = documents(spark, [*edge_case_documents(), (1, f"{long_text}. ZORK")])
    result_df = drop_toxic(docs_df, train_toxicity_model(*training))
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), edge_case_documents())


def test_long_clean_text_is_flagged_only_when_insult_is_appended(spark, training):
    rng = random.Random(11)
    long_text = ". ".join(generate_text(rng, 7) for _ in range(20_000))
    docs_df = documents(spark, [(1, long_text), (2, f"{long_text}. Zork")])
    clean_row, toxic_row = (
        score_toxicity(docs_df, train_toxicity_model(*training))
        .orderBy("doc_id")
        .collect()
    )
    assert clean_row.score < 0.5 <= toxic_row.score
    assert [
        toxic_row.text.encode()[span.start : span.end] for span in toxic_row.offending
    ] == [b"Zork"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, training):
    model = train_toxicity_model(*training)
    rng = random.Random(12)
    weights = dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))

    def non_toxic_probability(sentence: str) -> float:
        features = Sentences.of(Texts.of(pa.array([sentence]))).features.tolist()
        return 1 / (
            1
            + math.exp(
                model.bias + sum(weights.get(feature, 0) for feature in features)
            )
        )

    texts = [generate_document(rng, i % 2 == 0)[0] for i in range(10)]
    expected = [
        (i, 1 - math.prod(map(non_toxic_probability, text.split(". "))))
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        score_toxicity(documents(spark, list(enumerate(texts))), model).select(
            "doc_id", "score"
        ),
        expected,
    )


def test_bounded_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    model_a, model_b = (
        train_toxicity_model(
            docs_df.repartition(n), labels_df, sample_rows=80, sample_bytes=25_000
        )
        for n in (1, 4)
    )
    assert np.array_equal(model_a.features, model_b.features)
    assert model_a.weights == pytest.approx(model_b.weights)


def test_empty_tables(spark):
    model = train_toxicity_model(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, "zork"), (2, None)]), model).select(
            "score"
        ),
        [(0.0,), (0.0,)],
    )
