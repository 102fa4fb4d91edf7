"""Run ad hoc SQL queries against a table of people."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[str | None, int | None]]


def query_people(
    spark: SparkSession, people: DataFrame | Rows, sql: str, *, view: str = "people"
) -> DataFrame:
    """Run SQL against a DataFrame, or a list of (name, age) rows, registered as the temp view `view`.

    The view is dropped once the query has been analyzed, and never replaces an existing temp view.
    """
    if not isinstance(people, DataFrame):
        people = spark.createDataFrame(people, "name string, age int")
    people.select("*").createTempView(view)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(view)
