"""Incremental topic matching over a stream of topic model weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.periods import is_year, parse_year
from linkloom.operators.topics import model
from linkloom.operators.vectors.metrics import BHATTACHARYYA
from linkloom.operators.vectors.search import best_matches
from linkloom.scratch import stage
from linkloom.sources.commits import KeyedTable
from linkloom.sources.feeds import WEIGHTS
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import LineStream


class TopicSuccessors(LineStream):
    """Maintain each topic's successor (its best match in the next year) as term weights arrive.

    Each micro-batch recomputes the changed topics and any previous-year topics that share a term with them.
    A topic that loses its successor gets a tombstone row with null successor columns, which `result` filters out.
    The model is stored twice, sorted by topic and by term, so that a batch looks up only the affected rows.
    """

    line_schema = SCHEMAS["model_lines"]
    line_format = WEIGHTS
    result_schema = (
        "topic_a bigint, period_a string, topic_b bigint, period_b string, score double"
    )
    result_key = ("topic_a", "period_a")

    def __init__(self, spark: SparkSession, inbox: str, home: str):
        super().__init__(spark, inbox, home)
        schema = SCHEMAS["topic_weights"]
        key = model.WEIGHT_KEY
        self.sums = KeyedTable(spark, f"{home}/weights", schema, key, sorted_by=key)
        self.roots = KeyedTable(
            spark,
            f"{home}/roots",
            schema,
            key,
            sorted_by=["period", "term_id", "topic_id"],
        )

    def result(self) -> DataFrame:
        return super().result().filter(F.col("topic_b").isNotNull())

    def _updates(self, lines: DataFrame) -> DataFrame:
        return model.sum_weights(
            WEIGHTS.records(lines).filter(is_year(F.col("period")))
        )

    def _changes(self, updates: DataFrame, commit_number: int) -> DataFrame:
        batch_df = self._settle(updates)
        self.sums.commit(batch_df, commit_number)

        # Load every term the changed topics have ever had: a new total changes all of a topic's normalized
        # weights, and a term whose sum dropped to zero may have been its only overlap with an earlier topic.
        weights_df = stage(self.sums.lookup(batch_df.select("period", "topic_id")))
        sqrt_weights_df = BHATTACHARYYA.view(
            model.weights_to_vectors(weights_df)
        ).selectExpr("item.*", "term AS term_id", "weight")
        self.roots.commit(
            weights_df.drop("weight").join(
                sqrt_weights_df, [*model.WEIGHT_KEY], "left"
            ),
            commit_number,
        )

        previous_year_df = self.roots.lookup(
            weights_df.select(*_shifted_term_columns(years=-1))
        )
        affected_df = stage(
            weights_df.unionByName(previous_year_df)
            .select("period", "topic_id")
            .distinct()
        )
        queries_df = BHATTACHARYYA.view(
            model.stage_topic_vectors(self.sums.lookup(affected_df))
        )
        queries_df = queries_df.selectExpr("item.*", "term AS term_id", "weight")
        candidates_df = stage(
            self.roots.lookup(
                queries_df.select(*_shifted_term_columns(years=1))
            ).filter("weight IS NOT NULL")
        )
        matches_df = best_matches(
            _to_shifted_vectors(queries_df, years=1),
            _to_shifted_vectors(candidates_df, years=0),
        )
        return model.flatten_pairs(
            affected_df.select(model.topic_key().alias("a")).join(
                matches_df, "a", "left"
            )
        )


def _shifted_term_columns(years: int) -> list[Column]:
    """Return the `period` and `term_id` columns, with `period` shifted forward by `years`."""
    return [
        F.format_string("%04d", parse_year(F.col("period")) + years).alias("period"),
        F.col("term_id"),
    ]


def _to_shifted_vectors(weights_df: DataFrame, years: int) -> DataFrame:
    return weights_df.select(
        model.topic_key(), F.struct(*_shifted_term_columns(years)), "weight"
    ).toDF("item", "term", "weight")
