"""Derive a table's history across landed batches from the change rows alone.

``changes_df`` holds valid rows with ``__seq__`` and ``__pos__``. Where only the state after each batch matters,
rows are first deduplicated per key and batch, so a key's window partition holds at most one row per batch
however often the key changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tablewake.functions.columns import (
    BATCH_ORDER,
    DELETE,
    INSERT,
    MARKER,
    POS,
    SEQ,
    UPDATE,
    quote_identifiers,
    column,
    comparable,
    order_keys_for_grouping,
    payload_columns,
    struct_of,
)
from tablewake.operators.apply import latest_per_key
from tablewake.operators.compare import NEW, OLD, to_change_images
from tablewake.operators.markers import mark_only_insert
from tablewake.operators.schema import union_evolving
from tablewake.operators.skew import scan_by_key, previous_row

EFFECT = "__effect__"
EFFECTS = ("created", "changed", "unchanged", "removed", "missed")
_IS_EFFECTIVE_CHANGE = f"{EFFECT} IN ('created', 'changed', 'removed')"
_BEFORE = "__before__"


def list_batch_numbers(changes_df: DataFrame) -> list[int]:
    """Collect the sorted numbers of non-empty batches. The result scales with batch count, not row count."""
    return sorted(row[0] for row in changes_df.select(SEQ).distinct().collect())


def running_aggregate(aggregate: Column, order_by: str = SEQ) -> Column:
    """Return a cumulative aggregate, including the current row, over a summary with one row per batch."""
    return aggregate.over(
        Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    )


def _classify_effect(changes_df: DataFrame, keys: Sequence[str]) -> Column:
    fields = (changes_df.schema[name] for name in payload_columns(changes_df, keys))
    is_unchanged = (
        " AND ".join(
            f"{comparable(field)} <=> {comparable(field, _BEFORE)}" for field in fields
        )
        or "true"
    )
    was_absent = f"coalesce({_BEFORE}.{MARKER}, {DELETE}) = {DELETE}"
    return expr(
        f"""CASE WHEN {MARKER} = {DELETE} THEN IF({was_absent}, 'missed', 'removed')
                           WHEN {was_absent} THEN 'created' WHEN {is_unchanged} THEN 'unchanged' ELSE 'changed' END"""
    )


def with_effects(
    changes_df: DataFrame, keys: Sequence[str], base_df: DataFrame | None = None
) -> DataFrame:
    """Add ``__effect__``, each row's actual effect on its key regardless of its marker.

    Deletes are ``removed``, or ``missed`` if the key is absent. Other rows are ``created``, ``changed`` or
    ``unchanged``. ``base_df`` is the table before the changes and only needs the rows for the changed keys.
    """
    history_df = (
        changes_df
        if base_df is None
        else union_evolving([changes_df, mark_only_insert(base_df.drop(*BATCH_ORDER))])
    )
    before_image = previous_row(MARKER, *payload_columns(history_df, keys))
    with_previous_df = scan_by_key(
        history_df,
        keys,
        BATCH_ORDER,
        sized_by=changes_df,
        may_overlap=True,
        count_while_sampling=True,
        **{_BEFORE: before_image},
    )
    return with_previous_df.filter(f"{SEQ} IS NOT NULL").select(
        *quote_identifiers(changes_df.columns),
        _classify_effect(history_df, keys).alias(EFFECT),
    )


def drop_noop_changes(
    changes_df: DataFrame, keys: Sequence[str], base_df: DataFrame | None = None
) -> DataFrame:
    """Drop re-sent rows and deletes of absent keys. The remaining changes produce the same table."""
    return (
        with_effects(changes_df, keys, base_df)
        .filter(_IS_EFFECTIVE_CHANGE)
        .drop(EFFECT)
    )


def summarize_batch_effects(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per-batch row counts by effect, ``n_mismarked`` and ``replica_rows`` (table size after the batch).

    Mismarked rows are inserts of existing keys and updates of absent keys.
    """
    is_mismarked = f"{MARKER} = IF({EFFECT} = 'created', {UPDATE}, {INSERT})"
    effect_counts = [
        expr(f"count_if({EFFECT} = '{effect}') AS n_{effect}") for effect in EFFECTS
    ]
    summary_df = (
        with_effects(changes_df, keys)
        .groupBy(SEQ)
        .agg(*effect_counts, expr(f"count_if({is_mismarked}) AS n_mismarked"))
    )
    return summary_df.withColumn(
        "replica_rows", running_aggregate(expr("sum(n_created - n_removed)"))
    )


def _latest_per_key_and_batch(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(changes_df, [*keys, SEQ], [POS], keep_order=False)


def _key_history_window(changes_df: DataFrame, keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*order_keys_for_grouping(changes_df, keys)).orderBy(SEQ)


def build_key_versions(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: one row per key version, valid from ``from_batch`` until ``to_batch`` (null if current).

    Re-sent rows and changes reverted within the same batch do not create a new version.
    """
    payload_cols = payload_columns(changes_df, keys)
    key_window = _key_history_window(changes_df, keys)
    effective_changes_df = (
        _latest_per_key_and_batch(changes_df, keys)
        .withColumn(_BEFORE, lag(struct_of([MARKER, *payload_cols])).over(key_window))
        .withColumn(EFFECT, _classify_effect(changes_df, keys))
        .filter(_IS_EFFECTIVE_CHANGE)
    )
    versions_df = effective_changes_df.withColumns(
        {"from_batch": col(SEQ), "to_batch": lead(SEQ).over(key_window)}
    )
    return versions_df.filter(f"{MARKER} != {DELETE}").select(
        *quote_identifiers([*keys, *payload_cols]), "from_batch", "to_batch"
    )


def build_change_feed(
    changes_df: DataFrame, keys: Sequence[str], from_seq: int, to_seq: int | None = None
) -> DataFrame:
    """Return before and after images of rows that differ between the snapshots at ``from_seq`` and ``to_seq``.

    A single aggregation finds both states of every key, which avoids building and joining the two snapshots.
    """
    if to_seq is not None:
        changes_df = changes_df.filter(col(SEQ) <= to_seq)
    row_image = when(
        col(MARKER) != DELETE, struct_of(payload_columns(changes_df, keys) or keys)
    )
    sort_key = struct_of(BATCH_ORDER)
    image_pairs_df = changes_df.groupBy(*order_keys_for_grouping(changes_df, keys)).agg(
        max_by(row_image, when(col(SEQ) <= from_seq, sort_key)).alias(OLD),
        max_by(row_image, sort_key).alias(NEW),
    )
    return to_change_images(
        image_pairs_df.filter(f"{OLD} IS NOT NULL OR {NEW} IS NOT NULL"), keys
    )


def totals_by_batch(
    changes_df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    amount_col: str,
    batch_numbers: Sequence[int],
) -> DataFrame:
    """Return ``n_rows`` and ``total`` for every non-empty group as of each batch in the sorted ``batch_numbers``.

    Totals are computed incrementally instead of rebuilding the table per batch. Each state of a key is added in
    the batch that writes it and retracted in the batch that supersedes it, then the deltas are summed cumulatively.
    """
    group_cols = quote_identifiers(group_by)
    required_cols = quote_identifiers(dict.fromkeys([*keys, *group_by, *BATCH_ORDER]))
    # Coalesce null amounts to zero so null can represent a delete, which avoids shuffling the marker column.
    amount_or_zero = coalesce(
        column(amount_col), lit(0).cast(changes_df.schema[amount_col].dataType)
    )
    contribution = when(col(MARKER) != DELETE, amount_or_zero).alias("__amount__")
    states_df = _latest_per_key_and_batch(
        changes_df.select(*required_cols, contribution), keys
    )
    end_seq = lead(SEQ).over(_key_history_window(changes_df, keys))
    deltas_df = (
        states_df.withColumn("__ended__", end_seq)
        .filter("__amount__ IS NOT NULL")
        .selectExpr(
            *group_cols,
            "__amount__",
            f"stack(2, {SEQ}, 1, __ended__, -1) AS (seq, sign)",
        )
        .filter("seq IS NOT NULL")
        .groupBy(*group_cols, "seq")
        .agg(
            F.sum("sign").alias("n_rows"),
            expr("sum(IF(sign > 0, __amount__, -__amount__)) AS total"),
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("seq")
    running_totals_df = deltas_df.select(
        *group_cols,
        "seq",
        lead("seq").over(group_window).alias("next_seq"),
        F.sum("n_rows").over(group_window).alias("n_rows"),
        zeroifnull(F.sum("total").over(group_window)).alias("total"),
    )
    all_batches = expr(f"array({', '.join(map(str, batch_numbers))})").cast(
        "array<bigint>"
    )
    batches_in_range = F.filter(
        all_batches,
        lambda n: (n >= col("seq")) & coalesce(n < col("next_seq"), lit(True)),
    )
    return running_totals_df.filter("n_rows > 0").select(
        explode(batches_in_range).alias(SEQ), *group_cols, "n_rows", "total"
    )
