import math
import random
import re
from collections import Counter

from linkloom.llm.language_id import (
    CharNgramHasher,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages. The first two differ only in character order.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ab cd ef gh".split(),
    "bb": "ba dc fe hg".split(),
    "cc": "жи ра 日 本".split(),
}


def test_posteriors_match_naive_bayes_over_unhashed_ngrams(spark):
    def extract_ngrams(text: str) -> list[str]:
        """Return character n-grams with leading separators stripped, since those do not affect the hash."""
        padded = f"   {re.sub('[ ,.]', ' ', text.lower())}   "
        return [
            ngram
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
            if (ngram := padded[start:][:n].lstrip())
        ]

    def compute_likelihood(text: str, ngram_counts: Counter) -> float:
        return math.prod(
            0.99 * ngram_counts[ngram] / ngram_counts.total() + 0.01 / 2**22
            for ngram in extract_ngrams(text)
        )

    labelled = [("abc abd", "x"), ("Cab, жа", "x"), ("bad cab.", "y")]
    counts = {
        lang: Counter(
            ngram
            for text, label in labelled
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in "xy"
    }
    texts, expected = ["cab", "a BAD", "жа d"], []
    for text in texts:
        x = 2 * compute_likelihood(text, counts["x"]) ** 0.1
        y = compute_likelihood(text, counts["y"]) ** 0.1
        expected.append((text, "x" if x >= y else "y", max(x, y) / (x + y)))
    profiles = train_language_profiles(
        create_df(spark, labelled, LABELLED_SCHEMA), CharNgramHasher(bits=22)
    )
    result = identify_languages(documents(spark, list(enumerate(texts))), profiles)
    assert_rows_equal(
        result.select("text", "lang_pred", "score"), expected, tolerance=1e-5
    )


def test_classifies_unseen_texts_and_edge_cases(spark):
    rng = random.Random(8)
    labelled = [
        (generate_text(rng, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in ["aa"] * 40 + ["bb", "cc"] * 3
    ]
    profiles = train_language_profiles(
        create_df(spark, [*labelled, (None, "dd"), ("ab", None)], LABELLED_SCHEMA)
    )
    assert profiles.languages == list(SYLLABLES_BY_LANGUAGE)

    expected_labels = list(enumerate(list(SYLLABLES_BY_LANGUAGE) * 10))
    rows = [
        (doc_id, generate_text(rng, 4, SYLLABLES_BY_LANGUAGE[lang]).upper())
        for doc_id, lang in expected_labels
    ] + edge_case_documents()
    result = identify_languages(documents(spark, rows), profiles)
    assert_rows_equal(
        result.filter("doc_id BETWEEN 0 AND 99").select("doc_id", "lang_pred"),
        expected_labels,
    )
    expected_undetermined = [
        (doc_id, 0.0) for doc_id in (9001, 9002, 9003, 9004, 2**62, None)
    ]
    assert_rows_equal(
        result.filter("lang_pred = 'und'").select("doc_id", "score"),
        expected_undetermined,
    )
    assert result.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_columns_preserved(result)


def test_ties_are_broken_alphabetically(spark):
    profiles = train_language_profiles(
        create_df(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    result = identify_languages(documents(spark, [(1, "same")]), profiles)
    assert_rows_equal(result.select("lang_pred", "score"), [("x", 0.5)])


def test_empty_tables(spark):
    profiles = train_language_profiles(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, "a")]), profiles).first().lang_pred
        == "und"
    )
