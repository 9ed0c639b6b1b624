"""Audit timestamp helpers and cursor serialization, all independent of the session time zone.

A cursor is a naive ``datetime``. It is compared as is with ``TIMESTAMP_NTZ`` columns, and interpreted as UTC
when compared with ``TIMESTAMP_LTZ`` columns.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    replace,
    rpad,
    substring,
    unix_micros,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tablewake.errors import DefinitionError

TIMESTAMP_TYPES = (TimestampNTZType, TimestampType, DateType)

# Saved cursor format: a date, 'T' or a space, a time of day and up to seven fractional digits.
_CURSOR_PATTERN = r"(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,7}))?"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_cursor(text: str | None, round_up: bool = False) -> datetime | None:
    """Parse a saved cursor, returning ``None`` for null or empty text.

    Spark timestamps have six fractional digits. To select the same rows as a seven-digit cursor, round down
    for a strict comparison and round up for an inclusive one.
    """
    if not text:
        return None
    match = re.fullmatch(_CURSOR_PATTERN, text)
    if not match:
        raise DefinitionError(
            f"cursor {text!r} is not of the form 2024-01-31T08:15:00.1234560"
        )
    micros, remainder = divmod(int((match[2] or "").ljust(7, "0")), 10)
    try:
        return datetime.fromisoformat(match[1]) + timedelta(
            microseconds=micros + (round_up and remainder > 0)
        )
    except (ValueError, OverflowError) as error:
        raise DefinitionError(f"cursor {text!r} is not a real moment") from error


def format_cursor(moment: datetime | None) -> str | None:
    return moment and moment.isoformat(timespec="microseconds") + "0"


def format_cursor_column(moment: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` column like ``format_cursor``. ``date_format`` would use the session time zone."""
    text = replace(moment.cast("string"), lit(" "), lit("T"))
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), 7, "0")
    )


def is_valid_cursor(text: Column) -> Column:
    return (
        text.rlike(rf"\A{_CURSOR_PATTERN}\z")
        & text.try_cast("timestamp_ntz").isNotNull()
    )


def timestamp_literal(
    moment: datetime, data_type: DataType = TimestampNTZType()
) -> Column:
    """Convert a cursor to a literal that allows predicate pushdown on a column of the given type."""
    if isinstance(data_type, TimestampType):
        return expr(f"TIMESTAMP_LTZ'{moment.isoformat()}Z'")
    return expr(f"TIMESTAMP_NTZ'{moment.isoformat()}'")


def from_epoch_micros(micros: str, data_type: DataType) -> str:
    """Return SQL that converts microseconds since the Unix epoch to ``TIMESTAMP_LTZ`` or ``TIMESTAMP_NTZ``."""
    if isinstance(data_type, TimestampType):
        return f"timestamp_micros({micros})"
    return f"{_EPOCH} + {_MICROSECOND} * ({micros})"


def to_naive_timestamp(stamp: Column, data_type: DataType) -> Column:
    """Convert a timestamp to the ``TIMESTAMP_NTZ`` representation used by cursors."""
    if isinstance(data_type, TimestampType):
        return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(stamp)
    return stamp.cast("timestamp_ntz")


def truncate_to_hour(stamp: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the hour. ``date_trunc`` would use the session time zone."""
    return stamp.cast("date").cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(
        stamp
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")
