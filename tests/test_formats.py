"""Tests for line format parsing. The malformed lines are synthetic test data."""

import json
import random
from collections import Counter

import pytest

from linkloom.sources.feeds import CONTACTS, FACTS, HITS, LINKS, PAPERS, WEIGHTS
from linkloom.sources.formats import MalformedLineError, discover_json_schema
from tests.support import (
    create_archive_df,
    assert_rows_equal,
    create_df,
    write_text_file,
)

JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def test_preserves_quotes_whitespace_and_empty_fields(spark):
    lines_df = create_lines_df(spark, ['"a", b', ",b", "a,,c", "a,b,,", "a,", ""])
    assert_rows_equal(
        LINKS.records(lines_df), [('"a"', " b"), ("", "b"), ("a", ""), ("a", "b")]
    )
    assert_rows_equal(LINKS.rejects(lines_df), [("a,", "short"), ("", "short")])


def test_integer_fields_require_signed_ascii_digits_in_range(spark):
    valid = {
        "+7": 7,
        "-0": 0,
        "0" * 30 + "12": 12,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = ["2147483648", "3.0", "1e3", "-", "+-1", "3\t", "٣", "0x1", "3L"]
    lines_df = create_lines_df(
        spark, [f"en Home {hits}" for hits in [*valid, *invalid]]
    )
    assert_rows_equal(
        HITS.records(lines_df).select("hits"), [(hits,) for hits in valid.values()]
    )
    assert_rows_equal(
        HITS.rejects(lines_df), [(f"en Home {hits}", "bad_number") for hits in invalid]
    )


def test_ignores_lines_from_other_feeds(spark):
    lines_df = create_archive_df(
        spark,
        "social_lines",
        [("persons", "1,2,x,3"), ("persons", "x"), ("contacts", "1,2,x,4")],
    )
    assert_rows_equal(CONTACTS.records(lines_df), [(1, 2, "x", 4)])
    assert CONTACTS.rejects(lines_df).isEmpty()


def test_strict_load_error_includes_malformed_line(spark, tmp_path):
    with pytest.raises(MalformedLineError, match="short: 'a b c'"):
        FACTS.load(spark, write_text_file(tmp_path / "dump", ["a\tb\tc", "a b c"]))


def test_lenient_load_quarantines_malformed_lines(spark, tmp_path):
    quarantine_path = str(tmp_path / "rejected")
    records_df = FACTS.load(
        spark,
        write_text_file(tmp_path / "dump", ["a\tb\tc", "", "a b c", "a\tb\tc"]),
        quarantine_path,
    )
    assert_rows_equal(records_df, [("a", "b", "c")] * 2)
    assert_rows_equal(
        spark.read.parquet(quarantine_path), [("", "short"), ("a b c", "short")]
    )


def test_json_fields_must_match_declared_type(spark):
    template = '{"period":%s,"termId":"7","topicId":%s,"weight":%s}'
    valid = [
        ('"2017"', "1", "2"),
        ('"s\\u00e9"', "-1", "2.5e-1"),
        ('1,"period":"last"', "1", "1"),
    ]
    invalid = [
        ("2017", "1", "1"),
        ('"p"', '"1"', "1"),
        ('"p"', "1.0", "1"),
        ('"p"', "1e2", "1"),
        ('"p"', "9" * 20, "1"),
    ]
    invalid += [
        ('"p"', "1", weight)
        for weight in ('"1"', '"NaN"', "null", "true", "[1]", "1e999")
    ]
    lines_df = create_lines_df(spark, [template % values for values in valid + invalid])
    assert_rows_equal(
        WEIGHTS.records(lines_df),
        [("2017", "7", 1, 2.0), ("sé", "7", -1, 0.25), ("last", "7", 1, 1.0)],
    )
    assert_rows_equal(
        WEIGHTS.rejects(lines_df),
        [(template % values, "bad_member") for values in invalid],
    )


def test_json_lines_round_trip(spark, tmp_path):
    papers = [(1, "2017", 'a "b"\n\\ é', ["s", None, '"']), (2, None, None, None)]
    PAPERS.write(
        create_df(spark, [(*row[:3], "", row[3]) for row in papers], "papers"),
        str(tmp_path / "papers"),
    )
    assert_rows_equal(PAPERS.load(spark, str(tmp_path / "papers")), papers)


def test_schema_discovery_matches_strict_parser_on_fuzzed_lines(spark):
    def infer_field_types(line: str) -> list[tuple[str, str]]:
        try:
            parsed = json.loads(line, parse_constant=int)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return [("", "corrupt")]
        return [
            (name, JSON_TYPE_NAMES.get(type(value), "null"))
            for name, value in parsed.items()
        ]

    valid_lines = [
        '{"a":1,"b":"x\\"\\\\","a":[1,{"c":null}],"":-2.5e3, "end":{"d":"}"},"e":true,"f":null}',
        "{}",
        '{"a":10}',
    ]
    lines = [
        *valid_lines,
        "",
        "null",
        '{"a":NaN}',
        "{'a':1}",
        '{},{"end":0}',
        '{},{"end":0}]}',
        '{"a":' + "9" * 50 + "}",
    ]
    rng = random.Random(1)
    for _ in range(3000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\ \t0e.-+s'])
                + line[pos + rng.randint(0, 2) :]
            )
        lines.append(line)

    numbered_lines = [
        (str(line_number), line) for line_number, line in enumerate(lines)
    ]
    expected = Counter(
        (feed, *field)
        for feed, line in numbered_lines
        for field in infer_field_types(line)
    )
    actual_df = discover_json_schema(
        create_df(spark, numbered_lines, "feed string, line string")
    )
    assert_rows_equal(actual_df, [(*key, count) for key, count in expected.items()])


def test_parses_long_escaped_string_without_truncation(spark):
    title = 'é"x' * 100_000
    lines_df = create_lines_df(spark, [json.dumps({"id": 1, "title": title})])
    assert PAPERS.records(lines_df).first().title == title
