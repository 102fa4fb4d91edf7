"""Queries on persons, contacts and friendships."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.loads import upsert_persons
from linkloom.jobs.people_sql import query_people
from linkloom.jobs.social_graph import describe_social_graph, extract_backbone
from linkloom.operators.graph.edges import common_nodes, subtract
from linkloom.operators.graph.pagerank import PageRank
from linkloom.operators.graph.structure import propagate_labels
from linkloom.operators.graph.traversal import breadth_first_search
from linkloom.operators.social import people
from linkloom.operators.social.property_graph import PropertyGraph
from linkloom.operators.summaries import union_by_name
from linkloom.scratch import create_scratch_folder
from linkloom.sources.archive import restore_text
from linkloom.sources.feeds import CONTACTS, PERSONS
from linkloom.sources.tables import read_table

FIRST_NAME = "Kendall"
LOW_INTERACTION_THRESHOLD = 10


def adults_sql_report(spark: SparkSession, tables: str) -> DataFrame:
    """Select the persons older than 18 using Spark SQL."""
    persons = read_table(spark, tables, "persons").select(
        F.col("first_name").alias("name"), "age"
    )
    view = f"people_{uuid.uuid4().hex}"
    return query_people(
        spark, persons, f"SELECT name, age FROM {view} WHERE age > 18", view=view
    )


def social_graph_report(
    spark: SparkSession, tables: str, first_name: str = FIRST_NAME
) -> DataFrame:
    """Run the social graph job on the archived files.

    The report contains the person, contact count and friends found for `first_name`, plus mean ages.
    """
    lines = read_table(spark, tables, "social_lines")
    input_paths = (restore_text(lines, feed) for feed in (PERSONS, CONTACTS))
    results = describe_social_graph(
        spark, *input_paths, create_scratch_folder(spark, "report").path, first_name
    )
    sections = {
        "lookup": results["lookup"],
        "incident": results["incident"].toDF("value"),
        "friend": results["neighbors"],
        "mean_age": results["mean_ages"].withColumnRenamed("mean_age", "value"),
    }
    return union_by_name(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )


def contact_backbone_report(spark: SparkSession, tables: str) -> DataFrame:
    """Reduce the social graph to the strongest contacts that preserve the connectivity of the interaction graph."""
    return extract_backbone(
        read_table(spark, tables, "contacts"),
        create_scratch_folder(spark, "report").path,
    )


def person_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the incoming persons into a copy of the persons table and return the outcome for each person."""
    stored_persons, lines = (
        read_table(spark, tables, name) for name in ("persons", "social_lines")
    )
    return upsert_persons(
        stored_persons, lines, create_scratch_folder(spark, "store").path
    )


def social_graph_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count conflicting person records, unknown endpoints, duplicates, self-loops and isolated persons."""
    return people.audit(
        read_table(spark, tables, "persons"), read_table(spark, tables, "contacts")
    )


def contact_triplets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each contact with the attributes of its source and destination vertices."""
    return _read_graph(spark, tables).triplets()


def vertex_lookup(
    spark: SparkSession, tables: str, first_name: str = FIRST_NAME
) -> DataFrame:
    """Return the stored person with the lowest id among those named `first_name`."""
    return _read_graph(spark, tables).find(F.col("first_name") == first_name)


def incident_edge_count(
    spark: SparkSession, tables: str, first_name: str = FIRST_NAME
) -> DataFrame:
    """Count the stored contacts incident to any person named `first_name`."""
    return (
        _read_graph(spark, tables)
        .incident(F.col("first_name") == first_name)
        .agg(F.count("*").alias("n"))
    )


def neighbors_by_relation(
    spark: SparkSession, tables: str, first_name: str = FIRST_NAME
) -> DataFrame:
    """Return the neighbor on each stored friendship edge of the persons named `first_name`."""
    return _read_graph(spark, tables).neighbors(
        F.col("first_name") == first_name, along=F.col("rel") == "friend"
    )


def first_name_incidence(spark: SparkSession, tables: str) -> DataFrame:
    """For each first name, return one matching person and the number of contacts incident to anyone with that name."""
    return people.count_edges_by_first_name(_read_graph(spark, tables))


def neighbor_mean_age(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stored person who has contacts, with the mean age of their neighbors."""
    return _read_graph(spark, tables).with_neighbor_mean("age")


def neighbor_age_by_relation(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's neighbor count and neighbor age statistics by relation type."""
    stats_df = (
        _read_graph(spark, tables)
        .neighbor_statistics("age", "rel")
        .filter(F.col("rel").isNotNull())
    )
    renames = {
        "n": "n_ages",
        "total": "age_sum",
        "least": "min_age",
        "greatest": "max_age",
        "mean": "mean_age",
    }
    return stats_df.withColumnsRenamed(renames)


def age_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate contacts by relation type and the age decade of each endpoint."""
    return people.compute_age_mixing(_read_graph(spark, tables))


def shared_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the person ids that have both a friend contact and a low-interaction contact."""
    return common_nodes(*_read_friend_and_low_interaction_edges(spark, tables)).toDF(
        "person_id"
    )


def merge_edge_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Union the friend contacts and the low-interaction contacts into one multigraph."""
    return union_by_name(_read_friend_and_low_interaction_edges(spark, tables))


def remove_subgraph(spark: SparkSession, tables: str) -> DataFrame:
    """Subtract the low-interaction contacts from the friend contacts as a multiset difference."""
    return subtract(*_read_friend_and_low_interaction_edges(spark, tables))


def personalized_pagerank(
    spark: SparkSession, tables: str, first_name: str = FIRST_NAME
) -> DataFrame:
    """Compute personalized PageRank seeded from the persons named `first_name`, weighting contacts by interactions."""
    contacts = (
        read_table(spark, tables, "contacts")
        .dropna(subset=["src", "dst"])
        .filter("interactions > 0")
    )
    weighted_edges = (
        contacts.distinct()
        .groupBy("src", "dst")
        .agg(F.sum("interactions").alias("interactions"))
    )
    seeds = people.find_ids_by_first_name(
        read_table(spark, tables, "persons"), first_name
    )
    with PageRank(weighted_edges, weight="interactions") as pagerank:
        return pagerank.personalized(seeds, updates=9).toDF("person_id", "score")


def hops_from_named_persons(
    spark: SparkSession, tables: str, first_name: str = FIRST_NAME
) -> DataFrame:
    """Return the number of friendship hops from each person to the nearest person named `first_name`."""
    seeds = people.find_ids_by_first_name(
        read_table(spark, tables, "persons"), first_name
    )
    return breadth_first_search(
        _read_friendships(spark, tables), seeds, symmetric=True
    ).toDF("person_id", "hops", "nearest_seed")


def friend_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities in the friendship graph with five iterations of label propagation."""
    return propagate_labels(
        _read_friendships(spark, tables), iterations=5
    ).withColumnRenamed("node", "person_id")


def friend_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend up to five friends per person, ranked by mutual friend count (minimum three)."""
    friendships = _read_friendships(spark, tables).withColumn("weight", F.lit(1.0))
    suggestions = people.recommend_by_mutual_friends(friendships, k=5, minimum=3.0)
    return suggestions.withColumn("n_mutual", F.col("score").cast("bigint")).drop(
        "score"
    )


def _read_graph(spark: SparkSession, tables: str) -> PropertyGraph:
    return PropertyGraph.from_rows(
        read_table(spark, tables, "persons"), read_table(spark, tables, "contacts")
    )


def _read_friendships(spark: SparkSession, tables: str) -> DataFrame:
    return people.build_friendship_edges(read_table(spark, tables, "contacts"))


def _read_friend_and_low_interaction_edges(
    spark: SparkSession, tables: str
) -> list[DataFrame]:
    """Return the friend edges and the low-interaction edges as two DataFrames, keeping duplicates."""
    contacts = read_table(spark, tables, "contacts").dropna(subset=["src", "dst"])
    conditions = (
        F.col("rel") == "friend",
        F.col("interactions") <= LOW_INTERACTION_THRESHOLD,
    )
    return [contacts.filter(condition).select("src", "dst") for condition in conditions]
