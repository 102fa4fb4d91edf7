"""Order-preserving dictionary encoding of terms as dense integers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.facts import TRIPLE
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import add_row_numbers


def build_dictionary(facts: DataFrame) -> DataFrame:
    """Return (term, code, n_uses) for every term used as a subject, predicate or object."""
    terms = (
        facts.select(F.explode(F.array(*TRIPLE)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_uses"))
    )
    return add_row_numbers(terms, ["term"], "code").select("term", "code", "n_uses")


def encode(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each term with its dictionary code, preserving duplicate facts."""
    return _map_terms(facts, dictionary.select("term", "code"))


def decode(encoded_facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each dictionary code with its term. This is the inverse of `encode`."""
    return _map_terms(encoded_facts, dictionary.select("code", "term"))


def _map_terms(triples: DataFrame, mapping: DataFrame) -> DataFrame:
    # Few terms are predicates, so filtering the mapping to them lets Spark broadcast it and avoid a shuffle.
    predicate_mapping = mapping.toDF("predicate", "translated").join(
        triples.select("predicate").distinct(), "predicate"
    )
    for position, lookup in (
        ("predicate", predicate_mapping),
        ("subject", mapping),
        ("object", mapping),
    ):
        triples = skew_join(triples, lookup.toDF(position, "translated"), position)
        triples = triples.drop(position).withColumnRenamed("translated", position)
    return triples.select(*TRIPLE)
