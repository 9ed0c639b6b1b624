"""Reconstruct row history from a table snapshot and its CDC log.

``snapshot_df`` is always the table's state before the first log entry. Its rows are prepended to the log
as entries with a null position, so an entry's before image is simply the previous row for its key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    UPDATE,
    quote_identifiers,
    column,
    comparable,
    quote_identifier,
)
from tablewake.operators.changelog import DEFAULT_FORMAT, LogFormat, get_all_changes
from tablewake.operators.conform import any_of, first_reject_reason
from tablewake.operators.markers import mark, mark_only_insert
from tablewake.operators.schema import union_evolving
from tablewake.operators.skew import scan_by_key, next_row, previous_row, running_sum

_BEFORE = "__before__"
_WAS_PRESENT = f"coalesce({_BEFORE}.{MARKER} != {DELETE}, false)"


def _union_snapshot_and_log(
    snapshot_df: DataFrame, log_df: DataFrame, log_format: LogFormat
) -> DataFrame:
    return union_evolving(
        [
            mark(get_all_changes(log_df, form=log_format), log_format.marker),
            mark_only_insert(snapshot_df),
        ]
    )


def _non_key_columns(
    log_df: DataFrame, keys: Sequence[str], log_format: LogFormat
) -> list[str]:
    return [name for name in log_format.table_columns(log_df) if name not in keys]


def _with_before_image(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    keys: Sequence[str],
    log_format: LogFormat,
) -> DataFrame:
    before_image = previous_row(MARKER, *_non_key_columns(log_df, keys, log_format))
    history_df = scan_by_key(
        _union_snapshot_and_log(snapshot_df, log_df, log_format),
        keys,
        log_format.order,
        sized_by=log_df,
        **{_BEFORE: before_image},
    )
    return history_df.filter(column(log_format.position).isNotNull())


def _is_column_changed(log_df: DataFrame, name: str) -> Column:
    field = log_df.schema[name]
    return expr(f"NOT ({comparable(field)} <=> {comparable(field, _BEFORE)})")


def find_inconsistent_entries(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    keys: Sequence[str],
    log_format: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return log entries that conflict with the row's previous state, indicating that CDC missed a change.

    ``problem`` is ``insert_of_present``, ``update_of_absent``, ``delete_of_absent`` or, for a delete whose
    logged values differ from the previous state, ``delete_mismatch``.
    """
    was_present = expr(_WAS_PRESENT)
    marker = col(MARKER)
    problem = first_reject_reason(
        insert_of_present=(marker == INSERT) & was_present,
        update_of_absent=(marker == UPDATE) & ~was_present,
        delete_of_absent=(marker == DELETE) & ~was_present,
        delete_mismatch=(marker == DELETE)
        & any_of(
            _is_column_changed(log_df, name)
            for name in _non_key_columns(log_df, keys, log_format)
        ),
    )
    entries_df = _with_before_image(snapshot_df, log_df, keys, log_format)
    return entries_df.select(
        *quote_identifiers(log_df.columns), problem.alias("problem")
    ).filter("problem IS NOT NULL")


def get_column_changes(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    keys: Sequence[str],
    log_format: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Return one audit row per update and changed ``column_name``, with ``old_value`` and ``new_value`` as strings."""
    payload_cols = _non_key_columns(log_df, keys, log_format)
    column_diffs = (
        struct(
            lit(name).alias("column_name"),
            expr(f"string({_BEFORE}.{quote_identifier(name)}) AS old_value"),
            expr(f"string({quote_identifier(name)}) AS new_value"),
            _is_column_changed(log_df, name).alias("__changed__"),
        )
        for name in payload_cols
    )
    updates_df = _with_before_image(snapshot_df, log_df, keys, log_format).filter(
        f"{MARKER} = {UPDATE} AND {_WAS_PRESENT}"
    )
    entry_cols = quote_identifiers(
        name for name in log_df.columns if name not in payload_cols
    )
    return (
        updates_df.select(*entry_cols, inline(array(*column_diffs)))
        .filter("__changed__")
        .drop("__changed__")
    )


def build_row_versions(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    keys: Sequence[str],
    log_format: LogFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Build the SCD Type 2 history of each row, with ``version_no``, ``valid_from``, ``valid_to`` and ``ended_by``.

    Validity intervals use commit timestamps, or log positions if the log has none. ``valid_from`` is null
    for rows from the initial snapshot, and ``valid_to`` is null for current versions.
    """
    validity_col = log_format.committed or log_format.position
    is_version = col(MARKER) != DELETE
    history_df = scan_by_key(
        _union_snapshot_and_log(snapshot_df, log_df, log_format),
        keys,
        log_format.order,
        sized_by=log_df,
        version_no=running_sum(is_version.cast("int")),
        __next__=next_row(validity_col, log_format.operation),
    )
    return history_df.filter(is_version).selectExpr(
        *quote_identifiers(log_format.table_columns(log_df)),
        "version_no",
        f"{quote_identifier(validity_col)} AS valid_from",
        f"__next__.{quote_identifier(validity_col)} AS valid_to",
        f"__next__.{quote_identifier(log_format.operation)} AS ended_by",
    )
