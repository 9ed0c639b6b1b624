"""Apply change rows to a table.

Changes are ordered by batch number, then by position within the batch. A delete removes its key, and every
other marker upserts the full row. Extraction can resend rows and emit updates for rows it never sent;
these rules handle both cases safely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, max_by

from tablewake.functions.columns import (
    BATCH_ORDER,
    DELETE,
    INSERT,
    MARKER,
    SEQ,
    UPDATE,
    UPSERT,
    quote_identifiers,
    column,
    data_columns,
    order_keys_for_grouping,
    quote_identifier,
    struct_of,
)
from tablewake.operators.markers import nullify_delete_payloads, mark, mark_only_insert
from tablewake.operators.schema import union_evolving


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = BATCH_ORDER,
    keep_order: bool = True,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with any extra per-key ``aggregates`` appended.

    Uses an aggregation instead of a window: partial aggregation runs before the shuffle, so even a heavily
    skewed key sends only one row per task. The ``order_by`` columns are shuffled twice, as the sort key and
    as part of the row, unless ``keep_order`` is False, which omits them from the result.
    """
    output_cols = [
        name
        for name in df.columns
        if keep_order or name in keys or name not in order_by
    ]
    value_cols = [name for name in output_cols if name not in keys]
    is_single_col = len(value_cols) == 1
    latest_value = max_by(
        column(value_cols[0]) if is_single_col else struct_of(value_cols),
        struct_of(order_by),
    )
    aggregated_df = df.groupBy(*order_keys_for_grouping(df, keys)).agg(
        latest_value.alias("__last__"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    value_exprs = {
        name: (
            col("__last__").alias(name)
            if is_single_col
            else f"__last__.{quote_identifier(name)}"
        )
        for name in value_cols
    }
    return aggregated_df.select(
        *(value_exprs.get(name, quote_identifier(name)) for name in output_cols),
        *quote_identifiers(aggregates),
    )


def drop_deletes(changes_df: DataFrame) -> DataFrame:
    """Filter out deletes and drop the marker column."""
    return changes_df.filter(f"{MARKER} != {DELETE}").drop(MARKER)


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``. Only the key columns of ``other_df`` are read."""
    return df.join(
        other_df.select(*quote_identifiers(keys)), list(keys), "left_anti"
    ).select(*quote_identifiers(df.columns))


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply changes of any type to the target, adding any new columns. Expects at most one change per key."""
    return union_evolving(
        [anti_join_on_keys(target_df, changes_df, keys), drop_deletes(changes_df)]
    )


def _apply_marker(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], marker: int
) -> DataFrame:
    return apply_changes(target_df, changes_df.filter(f"{MARKER} = {marker}"), keys)


def apply_inserts(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Append the inserts, or all rows if there is no marker column. With ``keys``, inserts replace matching rows."""
    if MARKER not in changes_df.columns:
        changes_df = mark_only_insert(changes_df)
    if keys:
        return _apply_marker(target_df, changes_df, keys, INSERT)
    return union_evolving(
        [target_df, changes_df.filter(f"{MARKER} = {INSERT}").drop(MARKER)]
    )


def apply_updates(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the updates in ``changes_df`` as full-row replacements."""
    return _apply_marker(target_df, changes_df, keys, UPDATE)


def apply_deletes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the deletes in ``changes_df`` by key, ignoring their payload columns."""
    return _apply_marker(
        target_df, changes_df.select(*quote_identifiers(keys), MARKER), keys, DELETE
    )


def apply_upserts(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts in ``changes_df``, replacing matching rows and inserting the rest."""
    return _apply_marker(target_df, changes_df, keys, UPSERT)


def replay_changes(
    changes_df: DataFrame,
    keys: Sequence[str],
    base_df: DataFrame | None = None,
    upto_seq: int | None = None,
) -> DataFrame:
    """Replay any number of valid changes. Each resulting row has the batch and position of its latest change."""
    if upto_seq is not None:
        changes_df = changes_df.filter(col(SEQ) <= upto_seq)
    latest_df = latest_per_key(changes_df, keys)
    return (
        drop_deletes(latest_df)
        if base_df is None
        else apply_changes(base_df, latest_df, keys)
    )


def compact_changes(
    changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Compact valid changes to one upsert or delete per key, preserving their net effect on any table."""
    latest_df = latest_per_key(changes_df, keys, order_by).drop(*order_by)
    latest_df = latest_df.select(*quote_identifiers(data_columns(latest_df)), MARKER)
    return nullify_delete_payloads(
        mark(latest_df, expr(f"IF({MARKER} = {DELETE}, {DELETE}, {UPSERT})")), keys
    )


def merge_effects(
    before_df: DataFrame,
    after_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the post-merge row, ``effect`` and ``n_changes`` for each key in ``changes_df``.

    The effect is ``inserted``, ``replaced``, ``deleted`` or, for a key present neither before nor after,
    ``absent``.
    """
    change_counts_df = changes_df.groupBy(*quote_identifiers(keys)).agg(
        count("*").alias("n_changes")
    )
    flagged_before_df = before_df.selectExpr(
        *quote_identifiers(keys), "true AS __before__"
    )
    flagged_after_df = after_df.withColumn("__after__", lit(True))
    effect_expr = """CASE WHEN __before__ AND __after__ THEN 'replaced' WHEN __after__ THEN 'inserted'
                     WHEN __before__ THEN 'deleted' ELSE 'absent' END AS effect"""
    joined_df = change_counts_df.join(flagged_before_df, list(keys), "left").join(
        flagged_after_df, list(keys), "left"
    )
    return joined_df.selectExpr(
        *quote_identifiers(data_columns(after_df)), effect_expr, "n_changes"
    )


def classify_merged_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Label every post-merge row with its ``effect``: ``inserted``, ``replaced`` or ``untouched``."""
    quoted_keys = quote_identifiers(keys)
    flagged_keys_df = before_df.selectExpr(*quoted_keys, "false AS __change__").union(
        changes_df.selectExpr(*quoted_keys, "true AS __change__")
    )
    effect_expr = """CASE WHEN bool_and(__change__) THEN 'inserted' WHEN bool_or(__change__) THEN 'replaced'
                     ELSE 'untouched' END AS effect"""
    effects_df = flagged_keys_df.groupBy(*quoted_keys).agg(expr(effect_expr))
    return after_df.join(effects_df, list(keys)).select(
        *quote_identifiers(data_columns(after_df)), "effect"
    )
