"""Test the corpus queries and pipeline on the sample tables."""

import os
import re
import zlib
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkloom.llm import queries
from linkloom.llm.main_text import extract_main_text
from linkloom.plans.catalog import load_equivalent_sql
from linkloom.scratch import stage
from tests.llm import brute_force
from tests.llm.corpora import assert_columns_preserved, documents, edge_case_documents
from tests.support import assert_rows_equal, get_data_dir, collect_rows


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def table(spark, folder):
    return lambda name: queries.read_corpus_table(spark, folder, name)


@pytest.fixture(scope="module")
def rows(table):
    return collect_rows(table("documents").select("doc_id", "text"))


def test_repeated_substrings(spark, folder, rows):
    expected = [
        (
            doc_id,
            sum(span["end"] - span["start"] for span in spans),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, spans, deduped_text in brute_force.remove_repeated_substrings(rows)
    ]
    assert_rows_equal(
        queries.repeated_substrings(spark, folder).drop("n_bytes"), expected
    )


def test_page_texts(spark, folder, table):
    def extract_article(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )

    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in collect_rows(table("pages"))
    ]
    assert_rows_equal(queries.page_texts(spark, folder), expected)

    # Without semantic tags or class names, the ratio heuristics only miss articles barely longer than the ad or footer.
    generic_html_expr = "regexp_replace(replace(html, '\"ad\"', '\"qz\"'), '<(/?)(article|nav|footer)>', '<$1div>') AS html"
    extracted_df = extract_main_text(
        table("pages").selectExpr("page_id", generic_html_expr)
    ).select("page_id", "text")
    assert len(
        set(collect_rows(extracted_df))
        & {(page_id, text) for page_id, _, text, _ in expected}
    ) > 0.93 * len(expected)


def test_benchmark_contamination(spark, folder, table, rows):
    expected = [
        (
            doc_id,
            n_words,
            len(matches),
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            flagged,
        )
        for doc_id, n_words, matches, items, flagged in brute_force.detect_contamination(
            rows, collect_rows(table("benchmark"))
        )
    ]
    actual = collect_rows(queries.benchmark_contamination(spark, folder))
    assert_rows_equal(actual, expected)

    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_rows_equal(
            actual,
            connection.sql(
                load_equivalent_sql(queries.benchmark_contamination)
            ).fetchall(),
        )


def test_mixture_rates(spark, folder, table):
    rates_df = queries.mixture_rates(spark, folder).join(table("documents"), "doc_id")
    totals = [
        total
        for _, total in rates_df.selectExpr("lang", "rate * n_tokens")
        .groupBy("lang")
        .sum()
        .collect()
    ]
    assert totals == pytest.approx([sum(totals) / 4] * 4, rel=0.03)


def test_near_duplicate_classes(spark, folder, rows):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, folder).drop("copy_of"),
        brute_force.cluster_by_jaccard(rows),
    )


def test_language_model_scores(spark, folder, rows):
    result_df = queries.language_model_scores(spark, folder)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    unigram_df = result_df.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows_equal(unigram_df, brute_force.unigram_scores(rows, train_rows))
    assert (
        result_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.3
    )


def test_toxicity_scores_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "sum(toxic * predicted) / sum(predicted)",
        "sum(toxic * predicted) / sum(toxic)",
    )
    precision, recall = (
        predictions_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert precision > 0.95 and recall > 0.85


def test_document_languages_on_held_out_documents(spark, folder, table):
    predictions_df = (
        queries.document_languages(spark, folder)
        .join(table("documents"), "doc_id")
        .filter("held_out")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_each_pipeline_stage_removes_expected_documents(spark, folder, table):
    # Synthetic documents. Documents 1 and 4 differ only in their line breaks.
    tokens = [f"n{i}" for i in range(60)]
    synthetic_rows = [
        (1, " ".join(tokens)),
        (2, "You stupid idiot, you worthless clown."),
        (3, " ".join(reversed(tokens))),
        (4, "\n".join(tokens)),
        (5, table("benchmark").first().text),
    ]
    docs_df = documents(spark, synthetic_rows + edge_case_documents()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    remaining_ids = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        columns, docs_df = docs_df.columns, stage(stage_fn(spark, docs_df, folder))
        assert docs_df.columns == columns
        remaining_ids.append(
            sorted(
                row.doc_id for row in docs_df.filter("doc_id BETWEEN 1 AND 5").collect()
            )
        )
    assert remaining_ids == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1]]
    assert_columns_preserved(corpus_pipeline.mix_domains(spark, docs_df, folder))


def test_stages_overwrite_existing_n_chars_and_copy_columns(spark, folder):
    docs_df = documents(spark, [(1, "one two\none two")]).selectExpr(
        "*", "'mine' AS n_chars", "'mine' AS copy"
    )
    assert_rows_equal(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, folder).select(
            "n_chars", "copy"
        ),
        [(7, "mine")],
    )
    mixed_df = corpus_pipeline.mix_domains(spark, docs_df, folder)
    assert mixed_df.select("n_chars", "copy").dtypes == [
        ("n_chars", "string"),
        ("copy", "bigint"),
    ]


def test_every_stage_handles_empty_input(spark, folder, table):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert stage_fn(spark, stage(table("documents").limit(0)), folder).isEmpty()


def test_pipeline_output_is_balanced_across_languages(spark, folder):
    mixture_df = corpus_pipeline.run(spark, folder).selectExpr(
        "lang", r"regexp_count(text, '\\S+') AS n_tokens"
    )
    totals = [total for _, total in mixture_df.groupBy("lang").sum().collect()]
    assert totals == pytest.approx([sum(totals) / 4] * 4, rel=0.2)


def test_packed_pieces(spark, folder, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    n_tokens = sum(map(len, ids_by_doc.values()))
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) == n_tokens > 0.99 * 4096 * n_sequences
