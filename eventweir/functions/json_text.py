"""Strict validation and profiling of JSON lines, which the permissive event scan skips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parser accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE = " \t\r\n"
_UNESCAPED_CHARS = r'(?>[^"\\\x00-\x1f]*)'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING_BODY = f"{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+"


def is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)) == ""


def starts_with_bracket(line: Column, bracket: str) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)).startswith(bracket)


def parse_json_line(line: Column, ddl_type: str) -> Column:
    """Parse a line into a struct with a `value` of type `ddl_type` and a `closed` flag.

    Spark stops after the first JSON value and ignores trailing text. To detect that, the line is
    wrapped in an object ending in a sentinel key, `closed`, which is reached only if the syntax is
    valid. Valid JSON of another type gives a null `value`. Pass the result to `is_valid_json`.
    """
    wrapped = F.concat(F.lit('{"value":'), line, F.lit(',"closed":true}'))
    return F.from_json(
        wrapped, f"value {ddl_type}, closed boolean", STRICT_JSON_OPTIONS
    )


def is_valid_json(line: Column, parsed: Column) -> Column:
    """Check whether the line is exactly one JSON value, given its `parse_json_line` result.

    Text such as ``1, "a": 2`` parses inside the wrapper object, so the line must also parse as a
    single array element.
    """
    element_count = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    return parsed["closed"].eqNullSafe(True) & element_count.eqNullSafe(1)


def shape(line: Column) -> Column:
    """Normalise a line by emptying string values and truncating integers to their first digit.

    Keys are preserved, and the result is valid JSON if and only if the line is. A producer emits
    few distinct shapes, so lines can be counted by shape and each shape parsed only once.
    """
    key = rf'("{_STRING_BODY}"\s*:\s*)'
    string = f'("){_STRING_BODY}(")'
    number = r"(-?[1-9])\d*"
    return F.regexp_replace(
        line, f"{key}(?:{string}|{number})?|{string}", "$1$2$3$4$5$6"
    )


def top_level_field_types(object_shape: Column) -> Column:
    """Return the distinct top-level (field_name, json_type) pairs in an object's `shape`."""
    entries = F.map_entries(F.from_json(object_shape, "map<string,string>"))
    fields = F.transform(
        entries,
        lambda entry: F.struct(
            entry["key"].alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )
    return F.array_distinct(fields)


def _json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.rlike(r"\A-?\d\z"), "integer")
        .otherwise("fraction")
    )
