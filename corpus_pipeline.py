"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a SparkSession, the output of the previous stage, and the directory of corpus tables described in
`linkloom.llm.queries`. Models are always trained on the labelled documents in that directory.

Every stage passes extra columns through and returns empty output for empty input. Null and empty texts are treated
as clean and as duplicates of each other; they have no tokens, so they are never sampled into the mixture. Duplicate
rows remain until near-duplicate removal, which prefers documents with an id over those without. Two columns are
added, overwriting any of the same name: `n_chars` after line deduplication, and `copy` in the mixture.

Line deduplication runs before near-duplicate detection. A duplicate with the same line breaks is therefore reduced to
the lines that differ, or dropped if none do, and near-duplicate detection catches those with different line breaks.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import scratch
from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.line_dedup import strip_repeated_lines
from linkloom.llm.mixing import sample_mixture, plan_mixture
from linkloom.llm.near_duplicates import drop_near_duplicates
from linkloom.llm.queries import (
    build_domain_classifier,
    read_corpus_table,
    build_toxicity_model,
)
from linkloom.llm.staging import workspace
from linkloom.llm.toxicity import drop_toxic
from linkloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being toxic exceeds 0.5."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and drop documents with no lines left."""
    return strip_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to give the domains equal shares; `copy` indexes the repeats."""
    return sample_mixture(
        docs, plan_mixture(docs, build_domain_classifier(spark, sf_dir))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_name, stage_fn in STAGES:
        stage_dir = scratch.create_scratch_folder(spark, stage_name)
        with workspace(spark):
            docs = scratch.write_and_read(stage_fn(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
