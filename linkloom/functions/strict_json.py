"""Parse a line as exactly one JSON object while preserving the JSON types of its values.

By default, `from_json` coerces the number 7 to the string "7" and ignores trailing content after the
object. Two preprocessing steps prevent this:

* Every string literal is prefixed with a marker. A value read as a string is then either a marked
  string or the raw JSON of another type, which `json_type_of` and `cast_json_value` can tell apart.
* The line is wrapped in an array and followed by a sentinel. The sentinel's key has no marker, so input
  cannot spoof it, and it is the second element only if the line was a single complete value.

If a line has duplicate keys, the last value is used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from linkloom.functions.numbers import is_finite
from linkloom.functions.text import parse_strict_integer

_STRING_MARKER = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def extract_json_values(line: Column, keys: Sequence[str]) -> Column:
    """Return an array of the values for `keys`, or null if the line is not a single valid object."""
    marked_keys = [_STRING_MARKER + key for key in keys]
    schema = StructType(
        [StructField(key, StringType()) for key in [*marked_keys, "end"]]
    )
    return _parse_object(
        line, schema, lambda obj: F.array(*(obj[key] for key in marked_keys))
    )


def members(line: Column) -> Column:
    """Return an array of top-level (name, value) structs, or null if the line is not a single valid object."""

    def to_member(entry: Column) -> Column:
        return F.struct(
            _strip_marker(entry["key"]).alias("name"), entry["value"].alias("value")
        )

    def extract_members(obj: Column) -> Column:
        entries = F.map_entries(obj)
        keys = F.map_keys(obj)
        deduped = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"]) + i
            == F.size(keys),
        )
        entries = F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduped)
        return F.transform(entries, to_member)

    return _parse_object(line, MapType(StringType(), StringType()), extract_members)


def json_type_of(value: Column) -> Column:
    """Return the JSON type of a value: null, string, array, object, boolean, integer or float."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a value to the given Spark type, or return null if its JSON type does not match."""
    match data_type:
        case "string":
            return F.when(value.startswith(_STRING_MARKER), _strip_marker(value))
        case "int" | "bigint":
            return parse_strict_integer(value, data_type)
        case "double":
            number = value.try_cast("double")
            return F.when(is_finite(number), number)
        case "array<string>":
            return F.transform(
                F.from_json(value, data_type),
                lambda element: cast_json_value(element, "string"),
            )
    raise ValueError(f"JSON members cannot be read as {data_type}.")


def _parse_object(
    line: Column, schema: DataType, extract: Callable[[Column], Column]
) -> Column:
    marked = F.regexp_replace(line, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    wrapped = F.concat(F.lit('{"values":['), marked, F.lit(',{"end":0}]}'))
    parsed = F.from_json(
        wrapped,
        StructType().add("values", ArrayType(schema)).add("error", "string"),
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(envelope: Column) -> Column:
        obj, sentinel = (F.get(envelope["values"], i) for i in (0, 1))
        return F.when(
            envelope["error"].isNull() & sentinel["end"].isNotNull() & obj.isNotNull(),
            extract(obj),
        )

    # Bind the parsed value to a lambda variable so it is evaluated once, however often it is referenced.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))
