"""Strict validation of JSON in string columns. Spark's built-in parser is too permissive for this."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _SPACE
_STRING_ARRAY = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}(?:,{_SPACE}{_STRING})*+)?\]{_SPACE}\z"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of document"


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array of strings, preserving order. Return null for any other input."""
    return when(text.rlike(_STRING_ARRAY), from_json(text, "array<string>"))


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is a single well-formed JSON object.

    Spark ignores trailing content after the first value, so the text is parsed as the first element of an array,
    followed by a sentinel that the parser must also reach.
    """
    elements = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return text.rlike(rf"\A{_SPACE}\{{") & get(elements, 1).eqNullSafe(_END_SENTINEL)
