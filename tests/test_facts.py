"""Test triple pattern matching and dictionary encoding."""

import random

import pytest
from pyspark.sql import functions as F

from linkloom.jobs.knowledge_graph import encode_facts
from linkloom.operators import joins
from linkloom.operators.facts.dictionary import decode
from linkloom.operators.facts.patterns import (
    linked_with_shared_object,
    match,
    roll_up_paths,
)
from linkloom.plans.facts.queries import triple_path_join
from tests import awkward
from tests.support import assert_rows_equal, get_data_dir, get_final_plan, create_df


@pytest.fixture
def facts(spark):
    return create_df(spark, awkward.FACTS, "facts")


def test_duplicate_facts_multiply_matches_unless_distinct(facts):
    patterns = [
        ("<bob>", "<playsFor>", "?club"),
        ("?club", "<isLocatedIn>", "<United_Kingdom>"),
    ]
    assert_rows_equal(match(facts, patterns), [("<club>",)] * 4)
    assert_rows_equal(match(facts, patterns, distinct=True), [("<club>",)])


def test_repeated_variable_in_pattern_binds_to_same_value(facts):
    assert_rows_equal(
        match(facts, [("?x", "?p", "?x")]),
        [("<bob>", "<marriedTo>"), ("<far>", "<isLocatedIn>")],
    )


def test_negated_pattern_allows_local_variables(facts):
    no_birthplace_df = match(
        facts,
        [("?who", "<playsFor>", "?club")],
        without=[("?who", "<bornIn>", "?anywhere")],
    )
    assert_rows_equal(no_birthplace_df, [("", "<far>"), ("<eve>", "<club>")])


def test_rejects_disconnected_patterns(facts):
    with pytest.raises(ValueError, match="shares no variable"):
        match(facts, [("?a", "<livesIn>", "?b"), ("?c", "<playsFor>", "?d")])


@pytest.fixture
def hub_facts(spark, monkeypatch):
    """Return skewed random facts in which one entity accounts for about a third of the subjects and objects."""
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    rng = random.Random(1)
    entities = ["hub"] * 10 + [f"e{i}" for i in range(20)]
    return create_df(
        spark,
        [
            (rng.choice(entities), rng.choice("pq"), rng.choice(entities))
            for _ in range(300)
        ],
        "facts",
    )


def test_optimized_cycle_query_matches_pattern_join(hub_facts):
    cycles_df = match(
        hub_facts, [("?a", "p", "?b"), ("?a", "q", "?shared"), ("?b", "q", "?shared")]
    )
    assert_rows_equal(
        linked_with_shared_object(hub_facts, "p", "q"),
        cycles_df.groupBy("a", "b", "shared").count(),
    )


def test_path_rollup_matches_aggregated_pattern_join(hub_facts):
    paths_df = match(hub_facts, [("?start", "p", "?middle"), ("?middle", "q", "?end")])
    expected_df = paths_df.groupBy("end").agg(
        F.count("*"), F.count_distinct("middle"), F.count_distinct("start")
    )
    assert_rows_equal(roll_up_paths(hub_facts, "p", "q"), expected_df)


def test_constant_filters_are_pushed_down_to_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(triple_path_join(spark, get_data_dir("sf0.001")))
    assert (
        "EqualTo(predicate,<playsFor>)" in plan
        and "EqualTo(object,<United_Kingdom>)" in plan
    )


def test_dictionary_encoding_round_trip(facts, tmp_path):
    outputs = encode_facts(facts, str(tmp_path))
    assert {dtype for _, dtype in outputs["triples"].dtypes} == {"bigint"}
    assert_rows_equal(decode(outputs["triples"], outputs["dictionary"]), awkward.FACTS)
