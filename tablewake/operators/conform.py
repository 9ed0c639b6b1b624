"""Validate change rows and split them into valid and rejected rows."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StringType, StructField

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    MARKERS,
    RAW,
    REASON,
    any_null,
    column,
)
from tablewake.functions.delimited import parse_field
from tablewake.operators.markers import mark, mark_only_insert
from tablewake.sources.manifest import Manifest


class ConformResult(NamedTuple):
    """Each input row is either valid or rejected. Rejected rows keep their original values, plus ``__reason__``."""

    valid: DataFrame
    rejected: DataFrame


def any_of(conditions: Iterable[Column]) -> Column:
    """OR the conditions as a balanced tree. A linear chain on a very wide table would overflow the planner's stack."""
    conditions = list(conditions) or [lit(False)]
    middle = len(conditions) // 2
    return (
        any_of(conditions[:middle]) | any_of(conditions[middle:])
        if middle
        else conditions[0]
    )


def first_reject_reason(**reject_conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    (name, condition), *remaining = reject_conditions.items()
    reason = when(condition, name)
    for name, condition in remaining:
        reason = reason.when(condition, name)
    return reason


def is_valid(keys: Sequence[str]) -> Column:
    """Check that a typed change row has non-null keys and a known marker. Keyless tables allow only inserts."""
    allowed_markers = ", ".join(map(str, MARKERS if keys else (INSERT,)))
    return ~any_null(keys) & expr(
        f"{MARKER} IS NOT NULL AND {MARKER} IN ({allowed_markers})"
    )


def filter_valid_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.filter(is_valid(keys))


def conform_batch(changes: DataFrame, manifest: Manifest) -> ConformResult:
    """Cast rows to the manifest's types and reject invalid ones, each with the first matching reason.

    The reasons are ``field_count``, ``bad_type``, ``null_key``, ``bad_marker``, ``needs_key`` (a non-insert
    on a keyless table) and ``null_required`` (not checked for deletes).
    """
    if MARKER not in changes.columns:
        changes = mark_only_insert(changes)
    input_types = {field.name: field.dataType for field in changes.schema}
    target_fields = list(manifest.schema or ())

    def cast_field(field: StructField) -> Column:
        if field.name not in input_types:
            return lit(None).cast(field.dataType)
        if input_types[field.name] == StringType():
            return parse_field(column(field.name), field.dataType)
        return column(field.name).try_cast(field.dataType)

    casts = {
        field.name: cast_field(field)
        for field in target_fields
        if input_types.get(field.name) != field.dataType
    }

    def is_null(name: str) -> Column:
        if name in casts:
            return casts[name].isNull()
        return column(name).isNull() if name in input_types else lit(True)

    def marker_in(*markers: int) -> Column:
        values = map(str, markers) if input_types[MARKER] == StringType() else markers
        return expr(
            f"{MARKER} IS NOT NULL AND {MARKER} IN ({', '.join(map(repr, values))})"
        )

    reject_conditions = {
        "field_count": [col(RAW).isNotNull()] if RAW in input_types else [],
        "bad_type": [
            column(name).isNotNull() & is_null(name)
            for name in casts
            if name in input_types
        ],
        "null_key": [is_null(name) for name in manifest.keys],
        "bad_marker": [~marker_in(*MARKERS)],
        "needs_key": [] if manifest.keys else [~marker_in(INSERT)],
        "null_required": [
            is_null(field.name) & ~marker_in(DELETE)
            for field in target_fields
            if not field.nullable
        ],
    }
    reject_conditions = {
        name: any_of(conditions)
        for name, conditions in reject_conditions.items()
        if conditions
    }
    # Filter on the conditions rather than the derived reason so a Parquet scan can skip row groups with no rejects.
    is_rejected = any_of(reject_conditions.values())
    valid_rows = mark(
        changes.filter(~is_rejected).withColumns(casts).drop(RAW),
        col(MARKER).cast("int"),
    )
    # Rejected rows are sparse, so rebalance them to avoid writing one small file per task.
    return ConformResult(
        valid_rows,
        changes.filter(is_rejected)
        .withColumn(REASON, first_reject_reason(**reject_conditions))
        .hint("rebalance"),
    )
