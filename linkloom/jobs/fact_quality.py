"""Jobs for validation, cleaning and rule-based inference on the stored facts of a knowledge graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.jobs.output import OutputWriter, Results
from linkloom.operators.facts import constraints, spellings
from linkloom.operators.facts.inference import Rule, infer
from linkloom.operators.summaries import union_by_name
from linkloom.scratch import stage


def check_constraints(
    facts: DataFrame,
    output: str,
    *,
    single_value: Sequence[str] = (),
    symmetric: Sequence[str] = (),
    object_located: Sequence[str] = (),
    acyclic: Sequence[str] = (),
    location: str = "<isLocatedIn>",
) -> DataFrame:
    """Write and return `violations`: every fact that violates a constraint, with the constraint's name.

    Each constraint argument lists the predicates it applies to. `single_value` requires one object per subject,
    `symmetric` requires the reverse fact, `object_located` requires the object to have a `location`, and `acyclic`
    forbids cycles. Facts containing nulls are dropped and the rest are deduplicated.
    """
    is_relevant = F.col("predicate").isin(
        [*single_value, *symmetric, *object_located, *acyclic, location]
    )
    facts = stage(facts.dropna().filter(is_relevant).distinct())
    violations_by_rule = {
        "single_value": constraints.find_functional_violations(facts, single_value),
        "symmetric": constraints.find_symmetry_violations(facts, symmetric),
        "object_located": constraints.find_range_violations(
            facts, object_located, location
        ),
        "acyclic": constraints.find_cycle_violations(facts, acyclic),
    }
    violations = union_by_name(
        df.select(F.lit(rule).alias("rule"), "*")
        for rule, df in violations_by_rule.items()
    )
    return OutputWriter(facts.sparkSession, output).write("violations", violations)


def infer_facts(facts: DataFrame, output: str, rules: Sequence[Rule]) -> DataFrame:
    """Apply inference rules to a fixpoint, then write and return the `derived` facts with their depth.

    A rule consists of a list of premise patterns and a conclusion. Facts containing nulls are dropped.
    """
    return OutputWriter(facts.sparkSession, output).write(
        "derived", infer(facts.dropna(), rules)
    )


def clean_facts(facts: DataFrame, output: str) -> Results:
    """Normalize each term to its most frequent spelling so that patterns do not miss matches.

    Writes the cleaned `facts`, the `respellings` that were applied, and a `quarantine` table of rows with a
    null or blank term.
    """
    writer = OutputWriter(facts.sparkSession, output)
    is_valid = spellings.is_well_formed()
    writer.write_all(
        {
            "quarantine": facts.filter(~is_valid),
            "respellings": spellings.respellings(facts.filter(is_valid)),
        }
    )
    writer.write(
        "facts",
        spellings.normalize_terms(
            facts.filter(is_valid), writer.results["respellings"]
        ),
    )
    return writer.results
