"""Queries that run the operators with production settings on a folder of corpus tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html), each stored as `<table>.parquet`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.batches import limit_arrow_batch_size
from linkloom.llm.columns import DOC_KEY, in_fold
from linkloom.llm.decontamination import find_contamination
from linkloom.llm.language_id import identify_languages, train_language_profiles
from linkloom.llm.language_model import score_documents, train_language_model
from linkloom.llm.line_dedup import dedup_lines
from linkloom.llm.main_text import extract_main_text
from linkloom.llm.mixing import DomainClassifier, train_domain_classifier, plan_mixture
from linkloom.llm.near_duplicates import jaccard_classes
from linkloom.llm.packing import pack_documents
from linkloom.llm.substring_dedup import dedup_substrings
from linkloom.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity

# Each model's held-out fold as (fold index, number of folds), so the model can be evaluated from the query output.
LANGUAGE_MODEL_FOLD = 2, 7
TOXICITY_FOLD = 0, 5
LANGUAGE_FOLD = 2, 4


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. Rows can be large, so this also limits the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return train_toxicity_model(read_corpus_table(spark, folder, "documents"), labels)


def build_domain_classifier(
    spark: SparkSession, folder: str, sample_rows: int = 20_000
) -> DomainClassifier:
    """Train a domain classifier on up to `sample_rows` documents labelled high quality, with language as the domain."""
    high_quality_ids = (
        read_corpus_table(spark, folder, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    sample_ids = F.broadcast(
        high_quality_ids.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    )
    train_docs = read_corpus_table(spark, folder, "documents").join(
        sample_ids, "doc_id"
    )
    return train_domain_classifier(
        train_docs.select("text", F.col("lang").alias("domain"))
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with earlier documents, and hash the remaining text."""
    docs = dedup_substrings(read_corpus_table(spark, folder, "documents"))
    n_bytes = F.nvl(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that give all domains an equal share of the current total token count."""
    plan = plan_mixture(
        read_corpus_table(spark, folder, "documents"),
        build_domain_classifier(spark, folder),
    )
    top_domain = F.array_max(
        F.transform(
            F.map_entries("posteriors"), lambda entry: F.struct(entry.value, entry.key)
        )
    )
    top_domain = top_domain.cast("struct<posterior: double, domain: string>")
    return plan.withColumns(
        {name: top_domain[name] for name in ("domain", "posterior")}
    ).drop(*DOC_KEY, "posteriors")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    clusters = jaccard_classes(read_corpus_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id", "n_links", "copy_of")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus and under a unigram baseline."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the byte ranges of its offending sentences."""
    docs = score_toxicity(
        read_corpus_table(spark, folder, "documents"),
        build_toxicity_model(spark, folder),
    )
    byte_ranges = F.transform(
        "offending",
        lambda sentence: F.concat_ws("-", sentence["start"], sentence["end"]),
    )
    return docs.select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(byte_ranges, ",").alias("offending_bytes"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from each document."""
    return dedup_lines(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids.

    The vocabulary is read from `tokenizer_folder`, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = pack_documents(
        read_corpus_table(spark, folder, "documents"), vocab_path, end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
