import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.prefix_free import PrefixFreeParser
from linkloom.llm.substring_dedup import dedup_substrings
from linkloom.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    mutate_text,
)
from tests.support import assert_rows_equal


@given(
    st.lists(st.text("ab\0é", max_size=90), min_size=1, max_size=6),
    st.sampled_from([8, 9, 21, 50]),
)
def test_sorted_phrase_suffixes_match_suffix_array(strings, depth):
    strings = [text.encode() for text in [*strings, strings[0] * 3, "x" * depth]]
    parser = PrefixFreeParser(depth)
    texts = Texts.of(pa.array(strings))
    phrases = parser.phrases(texts)
    contexts = [
        texts.data[start:end].tobytes()
        for start, end in zip(phrases.starts, phrases.ends, strict=True)
    ]
    order, group_offsets = parser.sort_suffixes(
        Texts.of(pa.array(contexts)), phrases.triggers - phrases.starts
    )

    def get_suffixes(byte_strings: list[bytes]) -> list[bytes]:
        return [
            text[i : i + depth]
            for text in byte_strings
            for i in range(len(text) - depth + 1)
        ]

    actual = np.array(get_suffixes(contexts), object)[order].tolist()
    assert actual == sorted(get_suffixes(strings))
    assert [actual[i] for i in group_offsets[:-1]] == sorted(set(actual))


@pytest.mark.parametrize("group_rows", [10_000, 4])
def test_matches_brute_force_with_and_without_trigger_splitting(spark, group_rows):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 12)
    base_text = generate_text(rng, 80)
    rows = [
        (i, f"{generate_text(rng, 9)} {shared_passage} {generate_text(rng, 9)}")
        for i in range(40)
    ]
    rows += [
        (100 - i, mutate_text(rng, base_text, i % 5)) for i in range(30)
    ] + edge_case_documents()
    result_df = dedup_substrings(documents(spark, rows), group_rows=group_rows)
    assert_rows_equal(
        result_df.select("doc_id", "removed", "kept"),
        brute_force.remove_repeated_substrings(rows),
    )
    assert_columns_preserved(result_df, "kept")


def test_duplicate_requires_50_byte_match_in_one_earlier_document(spark):
    text = "".join(map(chr, range(48, 123)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, f"{text} {text}"),
        (4, f"[{text[:49]}]"),
        (5, f"({text[:50]})"),
    ]
    deduped_texts = dict(
        dedup_substrings(documents(spark, rows))
        .selectExpr("doc_id", "string(kept)")
        .collect()
    )
    assert deduped_texts == dict(rows) | {5: "()"}


def test_empty_table(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
