"""Test conversation repair against an exhaustive search over edits. All chat turns are synthetic."""

import random
import re
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm import trails
from linkloom.llm.conversations import repair_conversations
from linkloom.llm.turn_grammar import EditCosts
from tests.support import create_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"


def repair_brute_force(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    """Repair one conversation's (turn, role, text) rows by trying every edit at every position."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row))
    defects = []
    for i, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
        defects.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else None if non_whitespace[-1] in ".!?" else "truncated"
            )
        )

    @cache
    def repair_suffix(i: int, prev_role_code: str, n_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if i == len(rows) and prev_role_code in ("", "a")
            else [(float("inf"), "", ())]
        )

        def try_edit(edit_code: str, cost: int, message: tuple | None) -> None:
            role_code = message[1][:1] if message else prev_role_code
            if not message or (
                role_code and prev_role_code + role_code in ("s", "u", "su", "ua", "au")
            ):
                suffix = (
                    repair_suffix(i, role_code, n_inserts + 1)
                    if edit_code == "I"
                    else repair_suffix(i + 1, role_code, 0)
                )
                candidates.append(
                    (
                        cost + suffix[0],
                        edit_code + suffix[1],
                        (message,) * bool(message) + suffix[2],
                    )
                )

        for role in ("user", "assistant") if n_inserts < 3 else ():
            try_edit("I", costs.insert, (None, role, ""))
        if i < len(rows):
            try_edit("D", costs.delete, None)
            if defects[i] not in ("blank", "duplicate"):
                truncation_penalty = costs.truncated * (defects[i] == "truncated")
                try_edit("K", truncation_penalty, rows[i])
                for role in ("user", "assistant"):
                    try_edit(
                        "R",
                        truncation_penalty + costs.rerole,
                        (rows[i][0], role, rows[i][2]),
                    )
        return min(candidates, key=lambda candidate: candidate[:2])

    cost, audit, messages = repair_suffix(0, "", 0)
    turn_numbers = {row[0] for row in rows} - {None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "messages": list(messages),
    }


def generate_malformed_turns(rng: random.Random, count: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "unknown",
        "User",
        "",
        None,
    ]
    endings = [".", ".", "?", "! \n", "", "…"]

    def generate_turn_text() -> str | None:
        sentence = f"say {rng.randrange(2 * count)}{rng.choice(endings)}"
        return rng.choice([sentence] * 9 + [None, "", " \t\r"])

    turn_numbers = [None, *range(-2, 2 * count)]
    return [
        (rng.choice(turn_numbers), rng.choice(roles), generate_turn_text())
        for _ in range(count)
    ]


def run_repair(spark, conversations: dict, **options) -> dict:
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    turns = (
        create_df(spark, rows, TURN_SCHEMA)
        .repartition(3)
        .withColumns(dict.fromkeys(["key", "audit", "segment"], F.lit(1)))
    )
    results = {}
    for segment in sorted(
        repair_conversations(turns, **options).collect(), key=lambda row: row.segment
    ):
        merged = results.setdefault(
            segment.conv_id,
            {**dict.fromkeys(COUNT_COLUMNS, 0), "audit": "", "messages": []},
        )
        for column in merged:
            merged[column] += segment[column]
    return results


def test_worked_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (1, "user", "Why?"),
        (2, "user", "Because."),
        (5, "user", " "),
        (6, "assistant", "And so"),
    ]
    messages = [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (2, "assistant", "Because."),
    ]
    expected = dict(
        zip(COUNT_COLUMNS, (2, 1, 1, 1, 3, 7), strict=True),
        audit="KKDRDD",
        messages=messages,
    )
    assert run_repair(spark, {1: rows}) == {1: expected}


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(1, 1, 1, 1),
        EditCosts(rerole=9, delete=4, insert=1, truncated=0),
    ],
)
@pytest.mark.parametrize("segment_turns", [1024, 4])
def test_repairs_match_brute_force_regardless_of_segment_size(
    spark, costs, segment_turns
):
    rng = random.Random(segment_turns)
    conversations = {
        conv_id: generate_malformed_turns(rng, rng.randint(1, 9))
        for conv_id in range(300)
    }
    conversations |= {
        None: generate_malformed_turns(rng, 30),
        -1: generate_malformed_turns(rng, 60),
        -2: [(3, "user", "Again.")] * 20,
    }
    conversations[-3] = [(0, "user", "long " * 400_000 + "."), (1, "assistant", "Yes.")]
    expected = {
        conv_id: repair_brute_force(rows, costs)
        for conv_id, rows in conversations.items()
    }
    assert (
        run_repair(spark, conversations, costs=costs, segment_turns=segment_turns)
        == expected
    )


def test_skewed_conversation_is_split_into_bounded_segments(spark):
    role_expr = "if(id % 2 = 0 OR id = 20001, 'user', 'assistant') AS role"
    turns = spark.range(30_000).selectExpr(
        "7 AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    segments = (
        repair_conversations(turns)
        .orderBy("segment")
        .select("audit", "n_segments")
        .collect()
    )
    assert (
        "".join(segment.audit for segment in segments)
        == "K" * 20_001 + "R" + "K" * 9_998
    )
    assert max(len(segment.audit) for segment in segments) == 1024 and {
        segment.n_segments for segment in segments
    } == {len(segments)}


def test_empty_table_returns_no_rows(spark):
    assert run_repair(spark, {}) == {}


@pytest.mark.parametrize("modulus", [trails.MODULUS, 3, 1])
@given(st.lists(st.text("DIKR", max_size=70), min_size=4, max_size=4))
def test_trails_compare_lexicographically_despite_hash_collisions(modulus, parts):
    prefix, common_infix, left, right = parts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trails, "MODULUS", modulus)
        prefix_trail = trails.Trail() + prefix
        first = prefix_trail + common_infix + left
        second = prefix_trail + common_infix + right
    assert str(first) == prefix + common_infix + left
    assert (first < second, second < first) == (left < right, right < left)
