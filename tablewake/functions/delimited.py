"""Splitting, decoding and encoding the fields of delimited text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    TimestampType,
)

from tablewake.functions.stamps import to_naive_timestamp


class DialectColumns(NamedTuple):
    """Dialect settings as columns, so that one query plan can decode rows with different dialects."""

    separator: Column
    quote: Column
    escape: Column
    null_token: Column


class DialectPatterns(NamedTuple):
    """The regular expressions of a dialect. Build them once per file, not once per line."""

    separator: Column
    field: Column
    escaped: Column
    record: Column


def build_patterns(dialect: DialectColumns) -> DialectPatterns:
    separator, quote, escape = (
        regexp_replace(text, r"([^A-Za-z0-9])", r"\\$1")
        for text in (dialect.separator, dialect.quote, dialect.escape)
    )
    # Possessive quantifiers avoid a stack overflow on long fields.
    quoted_pattern = "%2$s(?:[^%2$s%3$s]++|%3$s[%2$s%3$s]|[^%2$s])*+%2$s"
    # Match a quoted or unquoted field, up to a separator.
    field_pattern = f"(?s)({quoted_pattern}|.*?)%1$s"
    # Match up to the first line ending outside a quoted field.
    record_pattern = rf"((?:[^%2$s\r\n]++|(?<=\A|\n|%1$s){quoted_pattern}(?=%1$s|\r?\n|\z)|%2$s|\r(?!\n))*+)(?:\r?\n|\z)"
    return DialectPatterns(
        separator,
        format_string(field_pattern, separator, quote, escape),
        format_string("%2$s([%1$s%2$s])", quote, escape),
        format_string(record_pattern, separator, quote, escape),
    )


def split_fields(
    line: Column, dialect: DialectColumns, patterns: DialectPatterns
) -> Column:
    """Split a line into fields, preserving quotes. Most lines have no quotes and use a plain split."""
    matched_fields = regexp_extract_all(
        concat(line, dialect.separator), patterns.field, 1
    )
    return when(line.contains(dialect.quote), matched_fields).otherwise(
        split(line, patterns.separator)
    )


def _is_quoted(field: Column, dialect: DialectColumns) -> Column:
    return (
        field.startswith(dialect.quote)
        & field.endswith(dialect.quote)
        & (field != dialect.quote)
    )


def has_unclosed_quote(field: Column, dialect: DialectColumns) -> Column:
    """Check whether a field has an opening quote but no closing quote."""
    return field.startswith(dialect.quote) & ~_is_quoted(field, dialect)


def unquote(
    field: Column, dialect: DialectColumns, patterns: DialectPatterns
) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(
        _is_quoted(field, dialect), regexp_replace(inner, patterns.escaped, "$1")
    ).otherwise(field)


def decode_field(
    field: Column, dialect: DialectColumns, patterns: DialectPatterns
) -> Column:
    """Decode a field to text. The null token and unquoted empty fields become null; quoted empty fields do not."""
    text = unquote(field, dialect, patterns)
    return when((field != "") & ~text.eqNullSafe(dialect.null_token), text)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, or return null if invalid. Integers allow only ASCII digits and a leading minus."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BinaryType):
        return try_to_binary(text, lit("base64"))
    if isinstance(data_type, IntegralType):
        return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def format_field(value: Column, data_type: DataType) -> Column:
    """Format a value as text that round-trips through ``parse_field``."""
    if isinstance(data_type, BinaryType):
        return translate(base64(value), "\r\n", "")
    if isinstance(data_type, TimestampType):
        return concat(to_naive_timestamp(value, data_type).cast("string"), lit("Z"))
    return value.cast("string")


def encode_field(text: Column, dialect: DialectColumns) -> Column:
    """Encode text as a field, quoting it only if a reader could otherwise parse it incorrectly."""
    separator, quote, escape, null_token = dialect
    escaped_text = when(escape == quote, text).otherwise(
        replace(text, escape, concat(escape, escape))
    )
    quoted_text = concat(
        quote, replace(escaped_text, quote, concat(escape, quote)), quote
    )
    needs_quoting = text.rlike(r"\A\z|\A[ \x{feff}]| \z|[\x00-\x1f]")
    for special_char in (separator, quote, escape):
        needs_quoting |= text.contains(special_char)
    return (
        when(text.isNull(), null_token).when(needs_quoting, quoted_text).otherwise(text)
    )
