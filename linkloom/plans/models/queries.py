"""Models that impute missing values in the stored tables. Each holds out some known values for evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from linkloom.models.ages import predict_ages
from linkloom.models.categories import predict_categories
from linkloom.models.friendships import recommend_friends
from linkloom.models.relations import predict_relations
from linkloom.operators.social.people import build_friendship_edges
from linkloom.scratch import create_scratch_folder
from linkloom.sources.tables import read_table


def person_age_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each person's age from their neighbors, to impute missing and implausible ages."""
    persons, contacts = (
        read_table(spark, tables, name) for name in ("persons", "contacts")
    )
    return predict_ages(persons, contacts, held_out=_is_holdout("person_id"))


def contact_relation_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each contact's relation type, to label contacts whose relation is missing or malformed."""
    persons, contacts = (
        read_table(spark, tables, name) for name in ("persons", "contacts")
    )
    return predict_relations(persons, contacts, held_out=_is_holdout("src"))


def friend_link_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten friends per person. Friendships whose ids sum to a multiple of ten are held out."""
    is_holdout = (F.col("src") % 10 + F.col("dst") % 10) % 10 == 0
    return recommend_friends(
        build_friendship_edges(read_table(spark, tables, "contacts")).filter(
            ~is_holdout
        ),
        k=10,
    )


def paper_category_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each paper's primary category, to label uncategorized papers."""
    return predict_categories(
        read_table(spark, tables, "papers"), held_out=_is_holdout("paper_id")
    )


def _is_holdout(key_col: str) -> Column:
    return F.col(key_col) % 5 == 0
