"""Bulk DML with change data capture (CDC). Each statement returns the new table and its change log entries.

A statement changes each key at most once, so its entries share one log position and need no relative ordering.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    UPDATE,
    quote_identifiers,
    any_null,
    column,
    require_columns,
)
from tablewake.operators.changelog import (
    DEFAULT_FORMAT,
    LogFormat,
    Position,
    position_literal,
)
from tablewake.operators.markers import as_expression
from tablewake.operators.schema import align_to_schema
from tablewake.operators.skew import scan_by_key, join_lookup, row_number


class CaptureResult(NamedTuple):
    """The new table and its log entries. For inserts, ``offers`` holds every candidate row with its outcome."""

    table: DataFrame
    log: DataFrame
    offers: DataFrame | None = None


def _to_log_entries(
    df: DataFrame, lsn: Position, marker: int, log_format: LogFormat
) -> DataFrame:
    position = position_literal(lsn).cast(
        "binary" if isinstance(lsn, str) else "bigint"
    )
    sequence = (
        [lit(0).cast("bigint").alias(log_format.sequence)]
        if log_format.sequence
        else []
    )
    operation = lit(log_format.code_of(marker)).alias(log_format.operation)
    return df.select(position.alias(log_format.position), *sequence, operation, "*")


def classify_insert_candidates(
    target_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the candidate rows with ``offer_no``, their row number within each key, and ``outcome``.

    The first candidate for a new key is ``inserted`` and later duplicates are ``repeated``. The outcome is
    ``exists`` if the key is already in the target, and ``null_key`` if any key column is null. Candidates are
    ranked by ``order_by``, which defaults to all of their columns.

    The target is first semi-joined to the candidate keys, so a small insert scans the target's key columns but
    does not shuffle them.
    """
    quoted_keys = quote_identifiers(keys)
    existing_keys_df = target_df.select(*quoted_keys).join(
        candidates_df.select(*quoted_keys).distinct(), list(keys), "left_semi"
    )
    ranked_df = scan_by_key(
        candidates_df, keys, order_by or candidates_df.columns, offer_no=row_number()
    )
    joined_df = join_lookup(
        ranked_df,
        existing_keys_df.withColumn("__taken__", lit(True)),
        keys,
        ["offer_no"],
        sized_by=candidates_df,
    )
    outcome = when(any_null(keys), "null_key").otherwise(
        expr(
            "CASE WHEN __taken__ THEN 'exists' WHEN offer_no = 1 THEN 'inserted' ELSE 'repeated' END"
        )
    )
    return joined_df.select(
        *quote_identifiers(ranked_df.columns), outcome.alias("outcome")
    )


def capture_insert(
    target_df: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    lsn: Position,
    order_by: Sequence[str] | None = None,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> CaptureResult:
    """Insert the rows that preserve key uniqueness and reject the rest; see ``classify_insert_candidates``."""
    return capture_classified_inserts(
        target_df,
        classify_insert_candidates(target_df, candidates_df, keys, order_by),
        lsn,
        log_format,
    )


def capture_classified_inserts(
    target_df: DataFrame,
    classified_df: DataFrame,
    lsn: Position,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> CaptureResult:
    """Run the insert step of ``capture_insert``, for callers that persist the classified candidates first."""
    accepted_df = align_to_schema(
        classified_df.filter("outcome = 'inserted'"), target_df.schema.toNullable()
    )
    return CaptureResult(
        target_df.union(accepted_df),
        _to_log_entries(accepted_df, lsn, INSERT, log_format),
        classified_df,
    )


def capture_update(
    target_df: DataFrame,
    condition: Column | str,
    assignments: Mapping[str, Column | str],
    lsn: Position,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> CaptureResult:
    """Update the rows matching ``condition``. The condition and all assignments use the pre-update values."""
    require_columns(target_df, assignments, "assigned")
    predicate = as_expression(condition)
    new_values = {
        name: as_expression(value).cast(target_df.schema[name].dataType)
        for name, value in assignments.items()
    }
    updated_df = target_df.withColumns(
        {
            name: when(predicate, value).otherwise(column(name))
            for name, value in new_values.items()
        }
    )
    return CaptureResult(
        updated_df,
        _to_log_entries(
            target_df.filter(predicate).withColumns(new_values), lsn, UPDATE, log_format
        ),
    )


def capture_delete(
    target_df: DataFrame,
    condition: Column | str,
    lsn: Position,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> CaptureResult:
    """Delete the rows matching ``condition``. Rows where it evaluates to null are kept."""
    predicate = as_expression(condition)
    return CaptureResult(
        target_df.filter(~predicate.eqNullSafe(True)),
        _to_log_entries(target_df.filter(predicate), lsn, DELETE, log_format),
    )
