"""Schema discovery for a knowledge graph. A shape (characteristic set) is a subject's exact set of predicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import add_row_numbers
from linkloom.scratch import stage


def find_shapes(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the shapes as (shape, predicates, size) and each subject's shape as (subject, shape).

    Shapes are numbered from 1 in descending order of size, with ties broken by the minimum subject.
    """
    subjects = stage(
        facts.groupBy("subject").agg(
            F.sort_array(F.collect_set("predicate")).alias("predicates")
        )
    )
    shapes = subjects.groupBy("predicates").agg(
        F.count("*").alias("size"), F.min("subject").alias("least")
    )
    shapes = add_row_numbers(shapes, [F.desc("size"), "least"], "number")
    shapes = shapes.selectExpr("number + 1 AS shape", "predicates", "size")
    return shapes, skew_join(subjects, shapes, "predicates").select("subject", "shape")


def summarize_shapes(
    facts: DataFrame, shapes: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Count facts and subjects per (subject_shape, predicate, object_shape), given distinct facts.

    Objects that never appear as a subject are assigned shape 0.
    """
    enriched = skew_join(
        facts, subjects.toDF("object", "object_shape"), "object", "left"
    ).fillna({"object_shape": 0})
    by_subject = enriched.groupBy("subject", "predicate", "object_shape").count()
    counts = (
        skew_join(by_subject, subjects.toDF("subject", "subject_shape"), "subject")
        .groupBy("subject_shape", "predicate", "object_shape")
        .agg(F.sum("count").alias("n_facts"), F.count("*").alias("n_subjects"))
    )
    return skew_join(
        counts,
        shapes.toDF("subject_shape", "shape_predicates", "shape_size"),
        "subject_shape",
    )
