import random
from fractions import Fraction

import pytest

from linkloom.llm.line_dedup import dedup_lines, strip_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    mutate_text,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("threshold", "bucket_rows"), [("0.8", 1 << 17), ("0.8", 16), ("0.55", 500)]
)
def test_matches_brute_force_near_similarity_threshold(spark, threshold, bucket_rows):
    rng = random.Random(2)
    templates = [
        generate_text(rng, n_words) for n_words in (1, 3, 5, 9, 10, 18, 40, 400)
    ]

    def generate_line() -> str:
        template = rng.choice(templates)
        mutated = mutate_text(
            rng, template, rng.randint(0, 2 + template.count(" ") // 6)
        )
        return f"{mutated} {generate_text(rng, rng.randint(0, 2))}"

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(90)
    ] + edge_case_documents()
    result = dedup_lines(documents(spark, rows), float(threshold), bucket_rows)
    expected = brute_force.deduplicate_lines(rows, Fraction(threshold))
    assert_rows_equal(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert_columns_preserved(result)


def test_strip_repeated_lines_drops_only_documents_with_all_words_removed(spark):
    rows = [
        (1, "a b c d\n\nD, C, B, A!"),
        (2, "a b c d e\n---"),
        (3, "own\n\nb c d e\na b c x y"),
    ]
    docs = documents(spark, [*rows, (4, "---"), (5, None)])
    result = strip_repeated_lines(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(1, "a b c d\n"), (3, "own\n\na b c x y"), (4, "---"), (5, None)],
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
