"""Schemas and reader for the stored tables. Each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "hit_lines": "line_id bigint, received_at timestamp_ntz, logged_hour timestamp_ntz, line string",
    "fact_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "link_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "social_lines": "line_id bigint, received_at timestamp_ntz, feed string, line string",
    "model_lines": "line_id bigint, received_at timestamp_ntz, feed string, line string",
    "facts": "subject string, predicate string, object string",
    "links": "src string, dst string",
    "persons": "person_id bigint, first_name string, last_name string, age int",
    "contacts": "src bigint, dst bigint, rel string, interactions int",
    "topic_weights": "period string, term_id string, topic_id bigint, weight double",
    "vocabulary": "id string, term string",
    "papers": "paper_id bigint, period string, title string, abstract string, categories array<string>",
}


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{base_dir}/{table_name}.parquet"
    )
