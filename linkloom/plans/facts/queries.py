"""Pattern, path and statistics queries on the knowledge graph. Facts containing a null are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.text import is_entity
from linkloom.jobs.fact_quality import check_constraints, clean_facts, infer_facts
from linkloom.jobs.knowledge_graph import answer_patterns, discover_schema, encode_facts
from linkloom.jobs.loads import merge_facts
from linkloom.operators.facts import profiles
from linkloom.operators.facts.patterns import (
    bindings,
    linked_with_shared_object,
    match,
    roll_up_paths,
)
from linkloom.operators.graph.edges import degrees
from linkloom.operators.graph.pagerank import PageRank
from linkloom.operators.graph.traversal import breadth_first_search, transitive_closure
from linkloom.operators.joins import skew_join
from linkloom.operators.summaries import find_frequent_values, union_by_name
from linkloom.scratch import create_scratch_folder, stage
from linkloom.sources.archive import restore_text
from linkloom.sources.feeds import FACTS
from linkloom.sources.tables import read_table

COUNTRY = "<United_Kingdom>"
PLAYS_FOR = ("?player", "<playsFor>", "?club")
QUESTIONS = {
    "capital": [("?a", "<hasCapital>", "<Nantes>")],
    "describe": [("<Orlavia_Vexmoor>", "?a", "?b")],
    "leaders": [("?a", "<livesIn>", "<Paris>"), ("?a", "<isLeaderOf>", "?b")],
    "players": [("?b", "<playsFor>", "?a"), ("?a", "<isLocatedIn>", COUNTRY)],
}
CONSTRAINTS = {
    "single_value": ["<bornIn>", "<bornOn>"],
    "symmetric": ["<marriedTo>"],
    "object_located": ["<livesIn>", "<playsFor>"],
    "acyclic": ["<isLocatedIn>", "<parentOf>"],
}
RULES = [
    ([("?a", "<marriedTo>", "?b")], ("?b", "<marriedTo>", "?a")),
    ([("?a", "<playsFor>", "?b")], ("?a", "<memberOf>", "?b")),
    ([("?a", "<hasCapital>", "?b")], ("?b", "<isLocatedIn>", "?a")),
    (
        [("?a", "<livesIn>", "?b"), ("?b", "<isLocatedIn>", "?c")],
        ("?a", "<livesIn>", "?c"),
    ),
]


def fact_pattern_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pattern matching job on the archived dump: a lookup, a describe query, a star join and a path join."""
    dump = restore_text(read_table(spark, tables, "fact_lines"), FACTS)
    results = answer_patterns(
        spark, dump, create_scratch_folder(spark, "report").path, QUESTIONS
    )
    return union_by_name(
        results[f"matches/{name}"].select(F.lit(name).alias("pattern"), "*")
        for name in QUESTIONS
    )


def fact_store_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the incoming dump into a fact store and return each distinct triple with its origin."""
    stored_facts, lines = (
        read_table(spark, tables, name) for name in ("facts", "fact_lines")
    )
    return merge_facts(stored_facts, lines, create_scratch_folder(spark, "store").path)


def fact_store_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize each term to its most frequent spelling and count the rows merged into each fact."""
    return clean_facts(
        read_table(spark, tables, "facts"), create_scratch_folder(spark, "store").path
    )["facts"]


def fact_constraint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report constraint violations.

    Checks for conflicting birth facts, asymmetric marriages, residences and clubs without a location,
    and cycles in location or parent relations.
    """
    return check_constraints(
        read_table(spark, tables, "facts"),
        create_scratch_folder(spark, "report").path,
        **CONSTRAINTS,
    )


def fact_rule_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer marriages, memberships, locations and residences from the stored facts."""
    return infer_facts(
        read_table(spark, tables, "facts"),
        create_scratch_folder(spark, "report").path,
        RULES,
    )


def fact_schema_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the graph's schema: group subjects by predicate set and summarize the facts between the groups."""
    return discover_schema(
        read_table(spark, tables, "facts"), create_scratch_folder(spark, "report").path
    )["summary"]


def fact_dictionary_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Store the facts with order-preserving dictionary encoding and return the dictionary."""
    return encode_facts(
        read_table(spark, tables, "facts"), create_scratch_folder(spark, "store").path
    )["dictionary"]


def triple_subjects(spark: SparkSession, tables: str) -> DataFrame:
    """Return the places (a) whose capital is Nantes."""
    return match(_read_facts(spark, tables), QUESTIONS["capital"])


def triple_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Return every predicate (a) and object (b) of a single subject."""
    return match(_read_facts(spark, tables), QUESTIONS["describe"])


def triple_star_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the leaders (a) who live in Paris and the entities (b) they lead."""
    return match(_read_facts(spark, tables), QUESTIONS["leaders"])


def triple_path_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the clubs (a) with a direct location fact for the United Kingdom, and their players (b)."""
    return match(_read_facts(spark, tables), QUESTIONS["players"])


def leaders_by_residence(spark: SparkSession, tables: str) -> DataFrame:
    """Return each leader's residence and the entities they lead."""
    return match(
        _read_facts(spark, tables),
        [("?leader", "<livesIn>", "?place"), ("?leader", "<isLeaderOf>", "?led")],
    )


def players_by_location(spark: SparkSession, tables: str) -> DataFrame:
    """Count the clubs and players per location."""
    locations = roll_up_paths(_read_facts(spark, tables), "<playsFor>", "<isLocatedIn>")
    return locations.toDF("location", "n_matches", "n_clubs", "n_players")


def couples_sharing_residence(spark: SparkSession, tables: str) -> DataFrame:
    """Return married couples who live in the same place."""
    couples = linked_with_shared_object(
        _read_facts(spark, tables), "<marriedTo>", "<livesIn>"
    )
    return couples.toDF("person", "spouse", "place", "n_matches")


def players_optional_birthplace(spark: SparkSession, tables: str) -> DataFrame:
    """Return players who are not recorded as members of their club, with their birthplace where known."""
    return match(
        _read_facts(spark, tables),
        [PLAYS_FOR],
        without=[("?player", "<memberOf>", "?club")],
        optional=[("?player", "<bornIn>", "?birthplace")],
        distinct=True,
    )


def location_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Return the transitive closure of the location facts: every place that contains each entity."""
    edges = bindings(_read_facts(spark, tables), ("?src", "<isLocatedIn>", "?dst"))
    return transitive_closure(edges).toDF("entity", "place", "hops")


def players_within_country(
    spark: SparkSession, tables: str, country: str = COUNTRY
) -> DataFrame:
    """Return the players of clubs located anywhere in `country`, using BFS from it over reversed location edges."""
    facts = _read_facts(spark, tables)
    reversed_edges = bindings(facts, ("?dst", "<isLocatedIn>", "?src")).distinct()
    reachable = breadth_first_search(
        reversed_edges, sources=bindings(facts, ("?node", "<isLocatedIn>", country))
    )
    clubs = reachable.select(
        F.col("node").alias("club"), (F.col("hops") + 1).alias("hops")
    )
    return skew_join(match(facts, [PLAYS_FOR], distinct=True), clubs, "club")


def entity_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Return each entity's in-degree and its PageRank after four iterations over the fact graph."""
    facts = _read_facts(spark, tables).filter(
        is_entity(F.col("subject")) & is_entity(F.col("object"))
    )
    edges = stage(facts.select("subject", "object").toDF("src", "dst").distinct())
    with PageRank(edges) as pagerank:
        ranks = pagerank.ranks(updates=4)
    return ranks.join(degrees(edges), "node").select(
        F.col("node").alias("entity"), "rank", "in_degree"
    )


def entity_property_table(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the facts to one row per subject, with a column listing the objects of each main predicate."""
    columns = {
        "lives_in": "<livesIn>",
        "leader_of": "<isLeaderOf>",
        "plays_for": "<playsFor>",
        "located_in": "<isLocatedIn>",
        "capitals": "<hasCapital>",
    }
    return profiles.build_property_table(_read_facts(spark, tables), columns)


def predicate_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each predicate: row count, duplicates, distinct subjects and objects, multi-valued subjects, top object."""
    return profiles.predicate_profile(_read_facts(spark, tables))


def predicate_path_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the two-hop paths for each pair of predicates."""
    return profiles.count_two_hop_paths(_read_facts(spark, tables))


def predicate_implications(spark: SparkSession, tables: str) -> DataFrame:
    """Mine implication, inverse and symmetry rules for the predicates."""
    return profiles.mine_implication_rules(_read_facts(spark, tables))


def frequent_objects_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Use a sketch to find the objects that occur in at least 0.15% of the facts."""
    return find_frequent_values(_read_facts(spark, tables), "object", share=0.0015)


def _read_facts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "facts").dropna()
