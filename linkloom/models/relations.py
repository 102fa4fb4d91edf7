"""Classify contacts as friends, family, colleagues or followers."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph.edges import degrees, distinct_edges, reverse
from linkloom.operators.joins import skew_join
from linkloom.operators.social.people import RELATIONS, is_plausible_age
from linkloom.operators.social.property_graph import PropertyGraph, deduplicate_vertices
from linkloom.scratch import Staged, stage
from linkloom.session import get_shuffle_partitions

_MISSING_VALUE = -1.0
_FEATURES = (
    "interactions",
    "src_last_name = dst_last_name",
    "abs(src_age - dst_age)",
    "is_returned",
    "src_out_degree",
    "src_in_degree",
    "dst_out_degree",
    "dst_in_degree",
)


def predict_relations(
    persons: DataFrame, contacts: DataFrame, held_out: Column
) -> DataFrame:
    """Return each distinct contact with non-null `src` and `dst`, adding `held_out` and `predicted_rel`.

    A decision tree is trained on the contacts whose `rel` is one of `RELATIONS`. Its features are the
    endpoints' interactions, whether they share a last name, their age gap, their degrees and whether the
    contact is reciprocated. No feature depends on any `rel`.
    """
    contacts = contacts.dropna(subset=["src", "dst"]).distinct()
    label = (
        F.nullif(F.array_position(F.lit(list(RELATIONS)), F.col("rel")), F.lit(0)) - 1
    )
    feature_values = F.array(
        *(
            F.coalesce(F.expr(feature).cast("double"), F.lit(_MISSING_VALUE))
            for feature in _FEATURES
        )
    )
    features = _build_contact_triplets(persons, contacts).select(
        *contacts.columns,
        held_out.alias("held_out"),
        F.when(~held_out, label).alias("label"),
        feature_values.alias("values")
    )
    examples = Staged(features, labelled=F.count("label"))

    df = examples.rows.withColumn("features", array_to_vector("values"))
    if examples.measured["labelled"]:
        tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=10, seed=0)
        # The tree samples rows to choose split thresholds; fixed partitioning and sort order make that deterministic.
        training = df.filter("label IS NOT NULL").repartition(
            get_shuffle_partitions(df.sparkSession), *contacts.columns
        )
        df = tree.fit(training.sortWithinPartitions(*contacts.columns)).transform(df)
    else:
        df = df.withColumn("prediction", F.lit(0))
    predicted_rel = F.get(F.lit(list(RELATIONS)), F.col("prediction").cast("int"))
    return df.select(
        *contacts.columns, "held_out", predicted_rel.alias("predicted_rel")
    )


def _build_contact_triplets(persons: DataFrame, contacts: DataFrame) -> DataFrame:
    edges = stage(distinct_edges(contacts))
    age = F.when(is_plausible_age(F.col("age")), F.col("age")).alias("age")
    person_attributes = deduplicate_vertices(persons).select(
        F.col("person_id").alias("node"), "last_name", age
    )
    flagged_contacts = skew_join(
        contacts,
        reverse(edges).withColumn("is_returned", F.lit(True)),
        ["src", "dst"],
        "left",
    )
    return PropertyGraph(
        degrees(edges).join(person_attributes, "node", "left"),
        flagged_contacts,
        key="node",
    ).triplets()
