"""Forward-chaining inference: apply rules to a knowledge graph until a fixpoint is reached."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.facts import TRIPLE
from linkloom.operators.facts.patterns import Pattern, bindings, join_bindings
from linkloom.operators.joins import prefilter_by_keys
from linkloom.operators.summaries import union_by_name
from linkloom.scratch import Staged, read_staged_tables

# (premises, conclusion). Each premise after the first must share a variable with an earlier one.
Rule = tuple[Sequence[Pattern], Pattern]


def infer(facts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (subject, predicate, object, depth) for each inferred triple that is not already in `facts`.

    Input facts have depth 0. A derived fact has depth 1 greater than the deepest premise of its shortest derivation.
    Each iteration evaluates only derivations that use a fact from the previous one (semi-naive evaluation). Known
    facts are prefiltered by key before the anti join that removes them from the derived facts.
    """
    if not rules:
        raise ValueError("At least one rule is needed.")
    for premises, conclusion in rules:
        if not premises or {
            term for term in conclusion if term.startswith("?")
        }.difference(*premises):
            raise ValueError(
                f"The premises of {conclusion} must bind all its variables."
            )

    predicates = [
        pattern[1]
        for premises, conclusion in rules
        for pattern in (*premises, conclusion)
    ]
    if not any(predicate.startswith("?") for predicate in predicates):
        facts = facts.filter(F.col("predicate").isin(predicates))
    variants = [
        (rule, delta_idx) for rule in rules for delta_idx in range(len(rule[0]))
    ]
    metrics = {
        f"way{i}": _count_matching_facts(premises[delta_idx])
        for i, ((premises, _), delta_idx) in enumerate(variants)
    }
    levels = [
        Staged(facts.select(*TRIPLE, F.lit(0).alias("depth")).distinct(), **metrics)
    ]
    while True:
        known, delta, depth = read_staged_tables(levels), levels[-1], len(levels) - 1
        active = [
            (rule, delta_idx)
            for i, (rule, delta_idx) in enumerate(variants)
            if delta.measured[f"way{i}"]
        ]
        active = [
            (rule, delta_idx) for rule, delta_idx in active if depth or not delta_idx
        ]
        if not active:
            return known.filter("depth > 0")
        derived = Staged(
            union_by_name(
                _apply_rule(*variant, delta.rows, known, depth) for variant in active
            ).distinct()
        )
        new_facts = derived.rows.join(
            prefilter_by_keys(known, derived.rows, TRIPLE), [*TRIPLE], "left_anti"
        )
        levels.append(
            derived.replaced_by(
                new_facts.withColumn("depth", F.lit(depth + 1)), **metrics
            )
        )


def _count_matching_facts(pattern: Pattern) -> Column:
    """Return an aggregate expression that counts the facts matching the pattern's constants."""
    condition = F.lit(True)
    for position, term in zip(TRIPLE, pattern, strict=True):
        if not term.startswith("?"):
            condition &= F.col(position) == term
    return F.count_if(condition)


def _apply_rule(
    rule: Rule, delta_idx: int, delta: DataFrame, known: DataFrame, depth: int
) -> DataFrame:
    """Return the triples derived when the premise at `delta_idx` is the first to match a fact in `delta`."""
    premises, conclusion = rule
    terms = [
        F.col(term[1:]) if term.startswith("?") else F.lit(term) for term in conclusion
    ]
    sources = (
        [known.filter(F.col("depth") < depth)] * delta_idx
        + [delta]
        + [known] * (len(premises) - delta_idx - 1)
    )
    return join_bindings(map(bindings, sources, premises)).select(*terms).toDF(*TRIPLE)
