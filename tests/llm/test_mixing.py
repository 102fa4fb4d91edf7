import random
import re
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import mixing
from linkloom.llm.mixing import (
    MixtureTargetError,
    sample_mixture,
    train_domain_classifier,
    plan_mixture,
)
from tests.llm.corpora import assert_columns_preserved, documents, edge_case_documents
from tests.support import assert_rows_equal, create_df

LABELLED_SCHEMA = "text string, domain string"
DOMAINS = ("code", "news", "poems")


def generate_text(rng: random.Random, *domains: str) -> str:
    return " ".join(
        f"{domain}{rng.randrange(9)}" for domain in domains * rng.randint(2, 30)
    )


@pytest.fixture
def classifier(spark):
    rng = random.Random(11)
    labelled = [(generate_text(rng, domain), domain) for domain in DOMAINS * 20]
    return train_domain_classifier(
        create_df(spark, [*labelled, (None, "other"), ("news1", None)], LABELLED_SCHEMA)
    )


@pytest.fixture
def rows():
    rng = random.Random(12)
    doc_domains = (
        [("news",)] * 12
        + [("code",)] * 2
        + [("poems",), ("news", "poems"), ("code", "news")]
    )
    return [
        (doc_id, generate_text(rng, *domains))
        for doc_id, domains in enumerate(doc_domains * 60)
    ]


def compute_expected_tokens(plan, column: str) -> list[float]:
    return list(
        plan.selectExpr(
            *(f"sum({column} * n_tokens * posteriors.{domain})" for domain in DOMAINS)
        ).first()
    )


def test_sampling_rates_meet_targets_and_sample_matches_plan(spark, classifier, rows):
    docs = documents(spark, rows)
    plan = plan_mixture(
        docs, classifier, {"code": 3, "news": 4, "poems": 3}, tokens=20_000
    )
    assert not plan.filter("posteriors.news BETWEEN 0.2 AND 0.8").isEmpty()
    assert plan.filter("rate < 0 OR abs(copies - rate) >= 1").isEmpty()
    assert compute_expected_tokens(plan, "rate") == pytest.approx(
        [6000, 8000, 6000], rel=0.002
    )
    assert compute_expected_tokens(plan, "copies") == pytest.approx(
        [6000, 8000, 6000], rel=0.08
    )

    sampled = sample_mixture(docs, plan)
    expected_copies = [
        (row.doc_id, copy + 1) for row in plan.collect() for copy in range(row.copies)
    ]
    assert_rows_equal(sampled.select("doc_id", "copy"), expected_copies)
    assert_columns_preserved(sampled)


def test_rare_domain_is_upsampled_to_meet_target(spark, classifier):
    doc_domains = ["news"] * 150 + ["code"] * 149 + ["poems"]
    plan = plan_mixture(
        documents(
            spark,
            [
                (doc_id, f"{domain}1 " * 100)
                for doc_id, domain in enumerate(doc_domains)
            ],
        ),
        classifier,
    )
    assert compute_expected_tokens(plan, "rate") == pytest.approx(
        [10_000] * 3, rel=0.002
    )


def test_rates_are_clipped_when_target_is_infeasible(spark, classifier, rows):
    plan = plan_mixture(
        documents(spark, rows), classifier, {"poems": 1}, most_repeats=2
    )
    assert_rows_equal(
        plan.filter("posteriors.poems > 0.9").selectExpr("min(rate)", "max(rate)"),
        [(2.0, 2.0)],
    )
    assert plan.filter("posteriors.poems < 0.0001 AND rate > 0.001").isEmpty()


def test_warns_when_domain_is_missing_from_corpus(spark, classifier):
    docs = documents(
        spark,
        [
            (doc_id, f"{domain}1 " * 300)
            for doc_id, domain in enumerate(["news", "code"])
        ],
    )
    with pytest.warns(
        MixtureTargetError, match="code 200 of 200, news 200 of 200, poems 0 of 200"
    ):
        plan_mixture(docs, classifier)


@pytest.mark.parametrize(
    "moves", [[(1.0, 0.0)], mixing.MOVES], ids=["plain", "searched"]
)
def test_rates_match_numpy_projected_gradient_descent(
    spark, classifier, rows, monkeypatch, moves
):
    monkeypatch.setattr(mixing, "MOVES", moves)
    with pytest.warns(MixtureTargetError):
        plan = plan_mixture(
            documents(spark, rows),
            classifier,
            {"poems": 1},
            most_repeats=4,
            tolerance=0,
            most_steps=3,
        )
    plan = plan.collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in DOMAINS] for row in plan]
    )
    domain_tokens, rates = posteriors * [[row.n_tokens] for row in plan], np.ones(
        len(plan)
    )
    targets, available_tokens, prev_rates = (
        [0, 0, domain_tokens.sum()],
        domain_tokens.sum(axis=0),
        rates,
    )
    for _ in range(3):
        gradient = posteriors @ ((rates @ domain_tokens - targets) / available_tokens)
        candidates = [
            (rates - step_size * gradient + momentum * (rates - prev_rates)).clip(0, 4)
            for step_size, momentum in moves
        ]
        prev_rates, rates = rates, min(
            candidates,
            key=lambda candidate: (
                (candidate @ domain_tokens - targets) ** 2 / available_tokens
            ).sum(),
        )
    assert [row.rate for row in plan] == pytest.approx(rates.tolist())


def test_overlapping_domains_converge_in_few_iterations(spark, classifier, monkeypatch):
    shared_text = "code1 news1 poems1 " * 30
    docs = documents(
        spark,
        [
            (doc_id, f"{shared_text}{domain}1")
            for doc_id, domain in enumerate(["news"] * 8 + ["code", "poems"])
        ],
    )
    targets = [910 / 3] * 3
    assert compute_expected_tokens(
        plan_mixture(docs, classifier, most_steps=12), "rate"
    ) == pytest.approx(targets, rel=0.01)

    monkeypatch.setattr(mixing, "MOVES", mixing.MOVES[:1])
    with pytest.warns(MixtureTargetError):
        plan_mixture(docs, classifier, most_steps=12)


def test_edge_case_documents(spark, classifier):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    plan = plan_mixture(docs, classifier, most_steps=3)
    token_counts = [
        (doc_id, len(re.findall(r"\w+", text or ""))) for doc_id, text in set(rows)
    ]
    assert_rows_equal(plan.select("doc_id", "n_tokens"), token_counts)
    assert plan.filter("n_tokens = 0 AND rate <> 0 OR rate IS NULL").isEmpty()
    sample_counts = Counter(
        (row.doc_id, row.text, row["copy"])
        for row in sample_mixture(docs, plan).collect()
    )
    assert set(sample_counts.values()) == {1}


def test_rejects_unknown_domains(spark, classifier):
    with pytest.raises(ValueError, match="domains"):
        plan_mixture(documents(spark, []), classifier, {"recipes": 1})


def test_empty_tables(spark, classifier):
    assert plan_mixture(documents(spark, []), classifier).isEmpty()
    empty_classifier = train_domain_classifier(create_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        plan_mixture(documents(spark, [(1, "a b")]), empty_classifier).select(
            "rate", "copies"
        ),
        [(1.0, 1)],
    )
