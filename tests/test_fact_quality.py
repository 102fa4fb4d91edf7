"""Test constraint checks, inference and spelling normalization on synthetic facts."""

import pytest

from linkloom.jobs.fact_quality import check_constraints, clean_facts
from linkloom.operators.facts.inference import infer
from tests.support import assert_rows_equal, create_df
from tests.work import measured


def create_facts_df(spark, text: str):
    return create_df(spark, [fact.split() for fact in text.split(",")], "facts")


def test_reports_violations_for_each_constraint(spark, tmp_path):
    facts_df = create_facts_df(
        spark,
        "a born x, a born y, b born x, b born x, a wed b, b wed a, a wed c, a home x, a home nowhere,"
        "w in x, x in y, y in x, y in z, s in s, z over y",
    )
    constraints = {
        "single_value": ["born"],
        "symmetric": ["wed"],
        "object_located": ["home"],
        "acyclic": ["in", "over"],
    }
    expected = (
        "single_value a born x, single_value a born y, symmetric a wed c, object_located a home nowhere,"
        "acyclic x in y, acyclic y in x, acyclic s in s"
    )
    assert_rows_equal(
        check_constraints(facts_df, str(tmp_path), location="in", **constraints),
        map(str.split, expected.split(",")),
    )


def test_inference_returns_minimum_depth_and_reaches_fixpoint(spark):
    rules = [
        ([("?a", "in", "?b"), ("?b", "in", "?c")], ("?a", "in", "?c")),
        ([("0", "?p", "4")], ("?p", "is", "long")),
    ]
    facts_df = create_facts_df(spark, "0 in 1, 1 in 2, 1 in 2, 2 in 3, 3 in 4")
    derived_df = infer(facts_df, rules)
    transitive_facts = [
        (a, "in", b, int(depth))
        for a, b, depth in ("021", "131", "241", "032", "142", "042")
    ]
    assert_rows_equal(derived_df, [*transitive_facts, ("in", "is", "long", 3)])
    assert infer(facts_df.union(derived_df.drop("depth")), rules).isEmpty()


def test_rejects_unbound_variable_in_rule_head(spark):
    with pytest.raises(ValueError, match="bind"):
        infer(
            create_facts_df(spark, "a in b"),
            [([("?a", "in", "?b")], ("?a", "in", "?c"))],
        )


def test_clean_facts_writes_spelling_changes_and_quarantined_rows(spark, tmp_path):
    valid_rows = [
        ("<Ann>", "<in>", "Rome"),
        ("<Ann>", "<in>", "<rome>"),
        ("ann ", "<IN>", "<Ann>"),
    ]
    invalid_rows = [("ann ", None, "ann "), ("ann ", "< >", "ann ")]
    results = clean_facts(
        create_df(spark, valid_rows + invalid_rows, "facts"), str(tmp_path)
    )
    assert_rows_equal(
        results["facts"],
        [("<Ann>", "<in>", "<rome>", 2, 1), ("<Ann>", "<in>", "<Ann>", 1, 1)],
    )
    assert_rows_equal(
        results["respellings"],
        [("Rome", "<rome>"), ("ann ", "<Ann>"), ("<IN>", "<in>")],
    )
    assert_rows_equal(results["quarantine"], invalid_rows)


def test_iteration_with_small_delta_does_not_shuffle_all_facts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unaffected_facts = [(f"person{i}", "home", "island") for i in range(5000)]
    facts_df = create_df(
        spark,
        [
            *unaffected_facts,
            ("ann", "home", "0"),
            *((f"{i}", "in", f"{i + 1}") for i in range(5)),
        ],
        "facts",
    )
    with measured(spark) as metrics:
        derived_df = infer(
            facts_df,
            [([("?a", "home", "?b"), ("?b", "in", "?c")], ("?a", "home", "?c"))],
        )
    assert_rows_equal(
        derived_df, [("ann", "home", str(depth), depth) for depth in range(1, 6)]
    )
    assert metrics.shuffled < 3 * len(unaffected_facts)
