"""Reports on the persons in a social graph and their connections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph.edges import with_reverse_edges, nodes, undirected
from linkloom.operators.joins import skew_join
from linkloom.operators.social.property_graph import PropertyGraph
from linkloom.operators.summaries import combine_counts
from linkloom.operators.vectors.sets import find_top_overlaps
from linkloom.scratch import stage

MAX_AGE = 120
RELATIONS = ("friend", "family", "colleague", "follows")


def is_plausible_age(age: Column) -> Column:
    return age.between(0, MAX_AGE)


def build_friendship_edges(contacts: DataFrame, rel: str = "friend") -> DataFrame:
    """Return (src, dst) edges in both directions for contacts of type `rel`, excluding self-loops."""
    return with_reverse_edges(undirected(contacts.filter(F.col("rel") == rel)))


def find_ids_by_first_name(persons: DataFrame, first_name: str) -> DataFrame:
    """Return the distinct ids, as `node`, that have the given first name in any of their rows."""
    matches = persons.filter(
        (F.col("first_name") == first_name) & F.col("person_id").isNotNull()
    )
    return matches.select(F.col("person_id").alias("node")).distinct()


def audit(persons: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return (finding, n) for eight data quality issues in the raw rows that would break or distort a property graph."""
    person_id = F.col("person_id")
    src = F.col("src")
    dst = F.col("dst")
    versions = persons.groupBy(*persons.columns).count()
    ids = stage(
        versions.groupBy(person_id).agg(
            F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
        )
    )
    edges = stage(contacts.groupBy(*contacts.columns).count())

    person_findings = ids.join(nodes(edges), person_id == F.col("node"), "left").agg(
        F.sum(F.when(person_id.isNull(), F.col("n_rows"))).alias("null_id"),
        F.sum(F.col("n_rows") - F.col("n_versions")).alias("repeated_person"),
        F.count_if(person_id.isNotNull() & (F.col("n_versions") > 1)).alias(
            "conflicting_id"
        ),
        F.count_if(person_id.isNotNull() & F.col("node").isNull()).alias(
            "isolated_person"
        ),
    )
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            ids.select(person_id, F.lit(True)).toDF(endpoint, f"{endpoint}_known"),
            endpoint,
            "left",
        )
    src_unknown, dst_unknown = (
        F.col(endpoint).isNotNull() & F.col(f"{endpoint}_known").isNull()
        for endpoint in ("src", "dst")
    )
    contact_findings = edges.agg(
        F.sum(F.col("count") - 1).alias("repeated_contact"),
        F.count_if(src.isNull() | dst.isNull()).alias("null_end"),
        F.count_if(src_unknown | dst_unknown).alias("unknown_end"),
        F.count_if(src == dst).alias("self_loop"),
    )
    return combine_counts(person_findings, contact_findings).unpivot(
        [], None, "finding", "n"
    )


def count_edges_by_first_name(graph: PropertyGraph) -> DataFrame:
    """Return each first name's minimum person id, person count and number of edges incident to those persons."""
    name_counts = (
        graph.vertices.filter(F.col("first_name").isNotNull())
        .groupBy("first_name")
        .agg(F.min("person_id").alias("person_id"), F.count("*").alias("n_persons"))
    )
    edge_counts = (
        graph.triplets()
        .select(
            F.explode(
                F.array_distinct(F.array("src_first_name", "dst_first_name"))
            ).alias("first_name")
        )
        .groupBy("first_name")
        .agg(F.count("*").alias("n_edges"))
    )
    return name_counts.join(edge_counts, "first_name", "left").fillna({"n_edges": 0})


def compute_age_mixing(graph: PropertyGraph) -> DataFrame:
    """Count edges per relation and pair of age decades, with each count's share of the relation."""
    ages = {endpoint: F.col(f"{endpoint}_age") for endpoint in ("src", "dst")}
    edge_counts = (
        graph.triplets()
        .filter(
            F.col("rel").isNotNull()
            & is_plausible_age(ages["src"])
            & is_plausible_age(ages["dst"])
        )
        .groupBy(
            "rel",
            *(
                (age - age % 10).alias(f"{endpoint}_decade")
                for endpoint, age in ages.items()
            ),
        )
        .agg(F.count("*").alias("n_edges"))
    )
    # A relation has at most 13 x 13 decade pairs, so each window partition is small.
    return edge_counts.withColumn(
        "share", F.col("n_edges") / F.sum("n_edges").over(Window.partitionBy("rel"))
    )


def recommend_by_mutual_friends(
    friends: DataFrame, k: int, minimum: float = 0.0
) -> DataFrame:
    """Return (person_id, position, candidate_id, score) for each person's top `k` non-friends by mutual friends.

    `friends` has rows (src, dst, weight) in both directions, and each mutual friend contributes the weight
    of the edge pointing to them. The result is exact, but avoids enumerating every pair of a
    high-degree vertex's friends: see `find_top_overlaps`.
    """
    friends = stage(friends)
    self_pairs = stage(friends.select("src").distinct()).withColumn("dst", F.col("src"))
    excluded = friends.select("src", "dst").union(self_pairs).toDF("a", "b")
    top_matches = find_top_overlaps(
        friends.select("src", "dst", "weight").toDF("item", "term", "weight"),
        k,
        minimum,
        excluded,
    )
    return top_matches.select(
        F.col("a").alias("person_id"),
        "position",
        F.col("b").alias("candidate_id"),
        "score",
    )


def compute_contact_weights(contacts: DataFrame) -> DataFrame:
    """Return (src, dst, weight) with src < dst, summing each pair's positive interactions over its distinct contacts."""
    valid_contacts = (
        contacts.select("src", "dst", "rel", "interactions")
        .filter("src != dst AND interactions > 0")
        .distinct()
    )
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return valid_contacts.groupBy(*endpoints).agg(F.sum("interactions").alias("weight"))
