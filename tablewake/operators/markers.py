"""Convert rows to change records by adding an operation marker, which is always the last column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    UPDATE,
    UPSERT,
    column,
    payload_columns,
    quote_identifier,
)


def as_expression(expression: Column | str) -> Column:
    """Convert a Spark SQL string to a Column, or return an existing Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def mark(df: DataFrame, marker: Column | int) -> DataFrame:
    other_cols = [quote_identifier(name) for name in df.columns if name != MARKER]
    return df.select(*other_cols, lit(marker).alias(MARKER))


def mark_only_insert(df: DataFrame) -> DataFrame:
    return mark(df, INSERT)


def mark_upserts(df: DataFrame) -> DataFrame:
    return mark(df, UPSERT)


def mark_by_condition(df: DataFrame, condition: Column | str) -> DataFrame:
    """Mark rows as updates where the condition is true, and as inserts where it is false or null."""
    return mark(df, when(as_expression(condition), UPDATE).otherwise(INSERT))


def mark_by_modified(df: DataFrame, modified_col: str = "modified_on") -> DataFrame:
    """Mark rows with a modified timestamp as updates, even if not yet replicated, and the rest as inserts."""
    return mark_by_condition(df, column(modified_col).isNotNull())


def mark_deletes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark rows as deletes, keeping the keys and setting all other data columns to typed nulls."""
    return nullify_delete_payloads(mark(df, DELETE), keys)


def nullify_delete_payloads(
    changes_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Set the data columns of delete records to null, except those in ``keep_cols``."""
    payload_cols = set(payload_columns(changes_df, keep_cols))
    return changes_df.selectExpr(
        *(
            (
                f"IF({MARKER} = {DELETE}, NULL, {quote_identifier(name)}) AS {quote_identifier(name)}"
                if name in payload_cols
                else quote_identifier(name)
            )
            for name in changes_df.columns
        )
    )
