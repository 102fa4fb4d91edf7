"""Text parsing expressions. Whitespace and quotes are treated as data, so fields are never trimmed or unquoted."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on a single-character separator, ignoring trailing separators."""
    if len(separator) != 1:
        raise ValueError(f"A separator is one character, not {separator!r}.")
    return F.split(F.rtrim(line, F.lit(separator)), re.escape(separator))


def field_at(line: Column, separator: str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return F.nullif(F.get(split_fields(line, separator), index), F.lit(""))


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Parse an optional sign and ASCII digits as `int` or `bigint`. Return null if malformed or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def prefix_of(key: Column | str, separator: str = ".") -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(key, separator, 1)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words made of letters, digits and hyphens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}-]+"), 0)


def is_entity(term: Column) -> Column:
    """Check whether a knowledge graph term is an entity rather than a literal."""
    return term.startswith("<") & term.endswith(">")


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not each re-evaluate it."""
    return F.explode(F.array(value))
