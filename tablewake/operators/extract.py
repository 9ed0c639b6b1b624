"""Incremental extraction based on audit timestamps and a high-watermark cursor.

Every filter compares a plain column with a literal, so it can be pushed down to a Parquet or JDBC scan.
A null timestamp never counts as a change, and a cursor of ``None`` selects every row.
"""

import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, lit, struct, when
from pyspark.sql.types import DataType

from tablewake.errors import DefinitionError
from tablewake.functions.columns import quote_identifiers, column, require_columns
from tablewake.functions.stamps import (
    TIMESTAMP_TYPES,
    timestamp_literal,
    to_naive_timestamp,
)


def _get_timestamp_types(rows: DataFrame, stamps: Sequence[str]) -> dict[str, DataType]:
    if not stamps:
        raise DefinitionError("at least one timestamp column is needed")
    require_columns(rows, stamps, "timestamp")
    types = {name: rows.schema[name].dataType for name in stamps}
    for name, data_type in types.items():
        if not isinstance(data_type, TIMESTAMP_TYPES):
            raise DefinitionError(
                f"column {name!r} is {data_type.simpleString()}, not a timestamp"
            )
    return types


def _filter_since_cursor(
    rows: DataFrame, cursor: datetime | None, stamps: Sequence[str], compare: Callable
) -> DataFrame:
    types = _get_timestamp_types(rows, stamps)
    if cursor is None:
        return rows
    predicates = (
        compare(column(name), timestamp_literal(cursor, data_type))
        for name, data_type in types.items()
    )
    return rows.filter(reduce(operator.or_, predicates))


def created_since(
    rows: DataFrame, cursor: datetime | None, created_col: str = "created_on"
) -> DataFrame:
    """Return rows created strictly after the cursor. Intended for append-only tables."""
    return _filter_since_cursor(rows, cursor, [created_col], operator.gt)


def changed_since(
    rows: DataFrame,
    cursor: datetime | None,
    created_col: str = "created_on",
    modified_col: str = "modified_on",
) -> DataFrame:
    """Return rows created or modified strictly after the cursor. Late-arriving rows at the cursor are missed."""
    return _filter_since_cursor(rows, cursor, [created_col, modified_col], operator.gt)


def changed_since_inclusive(
    rows: DataFrame, cursor: datetime | None, stamps: Sequence[str]
) -> DataFrame:
    """Return rows with any timestamp at or after the cursor. Rows at the cursor are resent to avoid data loss."""
    return _filter_since_cursor(rows, cursor, stamps, operator.ge)


def filter_up_to_cursor(
    rows: DataFrame, cursor: datetime | None, stamps: Sequence[str]
) -> DataFrame:
    """Exclude rows with any timestamp after the cursor, deferring them to the next run."""
    if cursor is None:
        return rows
    predicates = (
        column(name).isNull() | (column(name) <= timestamp_literal(cursor, data_type))
        for name, data_type in _get_timestamp_types(rows, stamps).items()
    )
    return rows.filter(reduce(operator.and_, predicates))


def _greatest(values: list[Column]) -> Column:
    return greatest(*values) if len(values) > 1 else values[0]


def compute_cursor(rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
    """Return one row whose ``cursor`` is the latest value across the timestamp columns, or null if there is none.

    Taking the greatest of the column maxima gives the same result as an unpivot, without multiplying the rows.
    """
    maxima = [
        to_naive_timestamp(F.max(column(name)), data_type)
        for name, data_type in _get_timestamp_types(rows, stamps).items()
    ]
    return rows.agg(_greatest(maxima).alias("cursor"))


def compute_created_cursor(
    rows: DataFrame, created_col: str = "created_on"
) -> DataFrame:
    return compute_cursor(rows, [created_col])


def compute_created_modified_cursor(
    rows: DataFrame, created_col: str = "created_on", modified_col: str = "modified_on"
) -> DataFrame:
    return compute_cursor(rows, [created_col, modified_col])


def take_cursor(
    rows: DataFrame, stamps: Sequence[str], expected_from: datetime | None = None
) -> datetime | None:
    """Return the latest timestamp across all rows.

    If ``expected_from`` is given, rows at or after it are queried first, so the source can use its index or
    file statistics. Falls back to a full table scan only if no rows match.
    """
    cursor = compute_cursor(
        changed_since_inclusive(rows, expected_from, stamps), stamps
    ).first()[0]
    if cursor is None and expected_from is not None:
        return take_cursor(rows, stamps)
    return cursor


def backlog_stats(
    rows: DataFrame, stamps: Sequence[str], cursor: datetime | None
) -> Column:
    """Build an aggregate struct of the row count, the latest timestamp and the count of rows after the cursor."""
    types = _get_timestamp_types(rows, stamps) if stamps else {}
    null_ts = lit(None).cast("timestamp_ntz")
    latest_ts = _greatest(
        [
            null_ts,
            *(
                to_naive_timestamp(column(name), data_type)
                for name, data_type in types.items()
            ),
        ]
    )
    return struct(
        count("*"),
        F.max(latest_ts),
        count_if(latest_ts > (timestamp_literal(cursor) if cursor else null_ts)),
    )


def profile_cursor(
    rows: DataFrame, stamps: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``max_<column>`` for each timestamp column, ``cursor`` and ``n_on_cursor`` per group.

    ``n_on_cursor`` counts the rows that an inclusive sync resends on every run. Each group represents a
    source table. The first scan collects the group cursors, so the second shuffles only a few counts.
    """
    timestamps = {
        name: to_naive_timestamp(column(name), data_type)
        for name, data_type in _get_timestamp_types(rows, stamps).items()
    }
    group_cols = quote_identifiers(group_by)
    latest_ts = _greatest(list(timestamps.values()))
    cursors = {
        row[-1] for row in rows.groupBy(*group_cols).agg(F.max(latest_ts)).collect()
    } - {None}
    matched_cursor = when(
        latest_ts.isin([timestamp_literal(cursor) for cursor in cursors]), latest_ts
    )
    counts_df = rows.groupBy(*group_cols, matched_cursor.alias("cursor")).agg(
        count("*").alias("n_rows"),
        *(F.max(value).alias(f"max_{name}") for name, value in timestamps.items()),
    )
    return counts_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.max(column(f"max_{name}")).alias(f"max_{name}") for name in timestamps),
        F.max("cursor").alias("cursor"),
        expr("coalesce(max_by(n_rows, cursor), 0)").alias("n_on_cursor"),
    )
