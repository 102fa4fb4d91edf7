"""Social graph jobs: neighbourhood reports by first name, and backbone extraction from the strongest contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.output import OutputWriter, Results
from linkloom.operators.graph.forest import maximum_spanning_forest
from linkloom.operators.social.people import compute_contact_weights
from linkloom.operators.social.property_graph import PropertyGraph, deduplicate_vertices
from linkloom.scratch import stage
from linkloom.session import run_concurrently
from linkloom.sources.feeds import CONTACTS, PERSONS


def describe_social_graph(
    spark: SparkSession,
    persons: str,
    contacts: str,
    output: str,
    first_name: str,
    *,
    rel: str = "friend",
    strict: bool = False,
) -> Results:
    """Build a property graph from comma-separated person and contact files and report on a first name.

    Writes `lookup` (the matching person with the lowest id), `incident` (the number of edges incident to
    matching persons), `neighbors` (the other endpoint of each such edge with relation `rel`) and `mean_ages`
    (the mean neighbour age for every person).
    """
    writer = OutputWriter(spark, output, strict)
    vertices, edges = run_concurrently(
        spark,
        lambda: stage(deduplicate_vertices(writer.load(PERSONS, persons))),
        lambda: stage(writer.load(CONTACTS, contacts).distinct()),
    )
    graph = PropertyGraph(vertices, edges)
    matches_name = F.col("first_name") == first_name
    return writer.write_all(
        {
            "lookup": graph.find(matches_name),
            "incident": graph.incident(matches_name).agg(
                F.count("*").alias("n_contacts")
            ),
            "neighbors": graph.neighbors(matches_name, along=F.col("rel") == rel),
            "mean_ages": graph.with_neighbor_mean("age"),
        }
    )


def extract_backbone(contacts: DataFrame, output: str) -> DataFrame:
    """Write and return the `backbone`: the maximum spanning forest of the interaction-weighted contact graph.

    Ties are broken in favour of lower ids. Each `component` is labelled with its lowest person id.
    """
    forest = maximum_spanning_forest(compute_contact_weights(contacts)).toDF(
        "person_a", "person_b", "strength", "component"
    )
    return OutputWriter(contacts.sparkSession, output).write("backbone", forest)
