import random

import pytest

from linkloom.llm.decontamination import drop_contaminated, find_contamination
from linkloom.scratch import stage
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    mutate_text,
)
from tests.support import assert_rows_equal, create_df
from tests.work import measured

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("broadcast_bytes", [8 << 20, 16])
def test_matches_brute_force_with_broadcast_or_join(spark, broadcast_bytes):
    rng = random.Random(4)
    passages = [generate_text(rng, n_words) for n_words in (2, 3, 12, 13, 14, 40)]
    items = [
        *enumerate(passages, 7),
        (100, passages[-1]),
        (7, "kalo"),
        (None, "Tur, en!"),
        (1, None),
        (2, ".."),
    ]
    items += [items[0], (3, "a " * 20)]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 6 * doc_id)} {mutate_text(rng, rng.choice(passages), doc_id % 2).upper()}; tur en",
        )
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, passage.replace(" ", " -\n"))
        for doc_id, passage in enumerate(passages, 70)
    ]
    rows += [(80, "a " * 12), (81, "a " * 500), *edge_case_documents()]

    result = find_contamination(
        documents(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    actual = result.select("doc_id", "n_words", "hit_words", "items", "contaminated")
    assert_rows_equal(actual, brute_force.detect_contamination(rows, items))
    assert_columns_preserved(result)


def test_benchmark_too_large_to_broadcast_needs_at_most_three_scans(spark):
    docs = stage(
        spark.range(50_000).selectExpr(
            "id AS doc_id", "'this is number ' || id AS text"
        )
    )
    items = create_df(
        spark,
        [(item_id, f"is number {1000 * item_id}") for item_id in range(50)],
        ITEM_SCHEMA,
    )
    with measured(spark) as metrics:
        assert drop_contaminated(docs, items, broadcast_bytes=16).count() == 49_950
    assert metrics.read < 3.1 * 50_000


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(
        spark,
        [
            (1, "red fox " + "x " * 38),
            (2, "red fox " + "x " * 39),
            (3, "red"),
            (4, "fox"),
        ],
    )
    result = drop_contaminated(docs, create_df(spark, [(1, "Red fox")], ITEM_SCHEMA))
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id"), [(2,), (3,), (4,)])


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "a"), (2, None)]), create_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 2
    )
