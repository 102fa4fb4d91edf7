"""Estimate a person's age from the ages of their contacts."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import weighted_sum
from linkloom.operators.graph.edges import with_reverse_edges
from linkloom.operators.joins import skew_join
from linkloom.operators.social.people import MAX_AGE, RELATIONS, is_plausible_age
from linkloom.operators.social.property_graph import deduplicate_vertices
from linkloom.scratch import Staged, stage

_RELATION_TYPES = (*RELATIONS, "other")


def predict_ages(
    persons: DataFrame, contacts: DataFrame, held_out: Column
) -> DataFrame:
    """Return (person_id, age, held_out, predicted_age) for every person, training only on plausible ages.

    A linear regression learns a weight for the median neighbour age of each relation type. A person with no
    neighbour of known age is predicted to be roughly the mean age.
    """
    label = F.when(
        ~held_out & is_plausible_age(F.col("age")), F.col("age").cast("double")
    )
    all_persons = deduplicate_vertices(persons).select(
        "person_id", "age", held_out.alias("held_out"), label.alias("label")
    )
    all_persons = Staged(all_persons, mean=F.avg("label"))
    mean_age = all_persons.measured["mean"]
    if mean_age is None:
        return all_persons.rows.drop("label").withColumn(
            "predicted_age", F.lit(MAX_AGE / 2)
        )

    features = all_persons.rows.join(
        _neighbor_age_features(all_persons.rows, contacts, mean_age),
        "person_id",
        "left",
    )
    features = stage(features.fillna(0.0, _RELATION_TYPES))
    training = features.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector(F.array(*_RELATION_TYPES))
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(training)
    raw_prediction = weighted_sum(
        map(F.col, _RELATION_TYPES), model.coefficients, model.intercept
    )
    prediction = F.least(
        F.greatest(F.round(raw_prediction, 2), F.lit(0)), F.lit(MAX_AGE)
    )
    return features.select(
        "person_id", "age", "held_out", prediction.alias("predicted_age")
    )


def _neighbor_age_features(
    persons: DataFrame, contacts: DataFrame, mean_age: float
) -> DataFrame:
    """Return median neighbour age minus `mean_age` per person and relation type, shrunk to 0 for small samples."""
    relation_type = F.when(F.col("rel").isin(*RELATIONS), F.col("rel")).otherwise(
        "other"
    )
    edges = with_reverse_edges(
        contacts.filter("src != dst").select("src", "dst", relation_type.alias("kind"))
    ).distinct()
    labels = persons.filter("label IS NOT NULL").select(
        F.col("person_id").alias("dst"), "label"
    )
    offset = (
        (F.percentile_approx("label", 0.5) - mean_age)
        * F.count("*")
        / (F.count("*") + 1)
    )
    return (
        skew_join(edges, labels, "dst")
        .groupBy(F.col("src").alias("person_id"), "kind")
        .agg(offset.alias("offset"))
        .groupBy("person_id")
        .pivot("kind", list(_RELATION_TYPES))
        .max("offset")
    )
