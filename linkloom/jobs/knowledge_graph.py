"""Knowledge graph jobs: triple pattern matching, dictionary encoding and schema discovery."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.output import OutputWriter, Results
from linkloom.operators.facts import TRIPLE
from linkloom.operators.facts.dictionary import build_dictionary, encode
from linkloom.operators.facts.patterns import Pattern, match
from linkloom.operators.facts.shapes import find_shapes, summarize_shapes
from linkloom.scratch import stage
from linkloom.session import run_concurrently
from linkloom.sources.feeds import FACTS


def answer_patterns(
    spark: SparkSession,
    dump: str,
    output: str,
    questions: Mapping[str, Sequence[Pattern]],
    *,
    strict: bool = False,
) -> Results:
    """Run named triple pattern queries against a tab-separated dump.

    Writes `matches/<name>`, with one column per variable, and `summary` with the triple count. The
    dump is parsed once into a columnar copy, which each pattern then filters.
    """
    writer = OutputWriter(spark, output, strict)
    triples = writer.load(FACTS, dump)

    def write_matches(name: str) -> None:
        writer.write(f"matches/{name}", match(triples, questions[name]))

    write_summary = partial(
        writer.write, "summary", triples.selectExpr("count(*) AS n_triples")
    )
    run_concurrently(
        spark, *(partial(write_matches, name) for name in questions), write_summary
    )
    return writer.results


def encode_facts(facts: DataFrame, output: str) -> Results:
    """Dictionary-encode facts as triples of integers.

    Writes `dictionary` and `triples`. Facts containing nulls are dropped.
    """
    writer = OutputWriter(facts.sparkSession, output)
    facts = facts.dropna()
    writer.write(
        "triples", encode(facts, writer.write("dictionary", build_dictionary(facts)))
    )
    return writer.results


def discover_schema(facts: DataFrame, output: str) -> Results:
    """Group subjects into shapes by their predicate sets, and count the facts linking the shapes.

    Writes `shapes`, `subjects` (each with its shape) and `summary`. Facts containing nulls are dropped and the
    rest are deduplicated.
    """
    writer = OutputWriter(facts.sparkSession, output)
    facts = stage(facts.select(*TRIPLE).dropna().distinct())
    shapes, subjects = find_shapes(facts)
    results = writer.write_all({"shapes": shapes, "subjects": subjects})
    writer.write(
        "summary", summarize_shapes(facts, results["shapes"], results["subjects"])
    )
    return writer.results
