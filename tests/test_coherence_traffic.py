"""Test that topic coherence shuffles each word pair only a few times and is independent of the paper block size."""

import math
import random
from itertools import combinations

import pytest

from linkloom.operators.topics import coherence
from tests.support import assert_rows_equal, create_df, collect_rows
from tests.work import measured

PAPERS_SCHEMA = "paper_id bigint, title string, abstract string"


def compute_coherence_scores(
    spark, topics: list[list[str]], papers: list[tuple]
) -> list[tuple]:
    weights = [
        ((topic_id, "2017"), word, 1.0)
        for topic_id, words in enumerate(topics)
        for word in words
    ]
    vectors_df = create_df(
        spark,
        weights,
        "item struct<topic_id: bigint, period: string>, term string, weight double",
    )
    vocabulary_df = create_df(
        spark, [(word, word) for word in set().union(*topics)], "id string, term string"
    )
    return collect_rows(
        coherence.compute_topic_coherence(
            vectors_df, vocabulary_df, create_df(spark, papers, PAPERS_SCHEMA)
        )
    )


def expected(topics: list[list[str]], papers: list[tuple]) -> list[tuple]:
    tokenized = [
        (paper_id, f"{title or ''} {text or ''}".split())
        for paper_id, title, text in papers
        if paper_id is not None
    ]
    n = len({paper_id for paper_id, _ in tokenized})
    postings = {
        word: {paper_id for paper_id, words in tokenized if word in words}
        for word in set().union(*topics)
    }

    def npmi(x: str, y: str) -> float:
        joint_count = len(postings[x] & postings[y])
        return (
            math.log(n * joint_count / len(postings[x]) / len(postings[y]))
            / math.log(n / joint_count)
            if joint_count
            else -1.0
        )

    topic_scores = [
        [npmi(*pair) for pair in combinations(words, 2)] for words in topics
    ]
    return [
        ("2017", i, len(topics[i]), sum(scores) / len(scores) if scores else None)
        for i, scores in enumerate(topic_scores)
    ]


def test_word_pairs_are_not_reshuffled_to_look_up_rarer_word(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    topics = [rng.sample(words, 10) for _ in range(200)]
    papers = [
        (paper_id, None, " ".join(rng.sample(words, 30))) for paper_id in range(50)
    ]
    with measured(spark) as metrics:
        actual = compute_coherence_scores(spark, topics, papers)
    assert_rows_equal(actual, expected(topics, papers))
    assert metrics.shuffled < 7 * math.comb(10, 2) * len(topics)


@pytest.mark.parametrize("block_papers", [2, 1024])
def test_handles_duplicate_and_null_papers_and_zero_cooccurrence(
    spark, monkeypatch, block_papers
):
    monkeypatch.setattr(coherence, "BLOCK_PAPERS", block_papers)
    topics = [["a", "b", "c", "unseen"], ["c", "d"], ["b", "c"], ["a"]]
    papers = [
        (1, "a", None),
        (1, None, "b a"),
        (2, "a b", "a"),
        (None, "c d", "b"),
        (3, None, None),
        (4, "d", ""),
    ]
    papers += [(paper_id, "a", "c") for paper_id in range(5, 8)] + [(8, "a", "")] * 2
    assert_rows_equal(
        compute_coherence_scores(spark, topics, papers), expected(topics, papers)
    )
