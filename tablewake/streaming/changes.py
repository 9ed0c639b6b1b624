"""Stateful processing of streaming change rows, which carry ``__seq__``, ``__pos__`` and a marker.

Keys never expire, so the state is as large as the table. It is stored in a replica rather than in Spark's
state store: each micro-batch is reduced before it is merged into the state, output and state commit atomically,
and the state remains a queryable table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tablewake.functions.columns import (
    BATCH_ORDER,
    MARKER,
    POS,
    SEQ,
    quote_identifiers,
    column,
    order_keys_for_grouping,
    struct_of,
)
from tablewake.operators.apply import drop_deletes
from tablewake.operators.batch_history import drop_noop_changes
from tablewake.operators.conform import filter_valid_changes
from tablewake.operators.schema import align_to_schema, union_evolving
from tablewake.sinks.replica import Replica
from tablewake.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch

FORWARDED = "forwarded"
TOTALS = "totals"


def forward_effective_changes(
    changes: DataFrame,
    target: str,
    keys: Sequence[str],
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Drop no-op changes and append the rest to the ``forwarded`` table of the store at ``target``.

    Batches must arrive complete and in order; replayed batches are skipped. A duplicate row is dropped
    no matter how long ago its key last changed.
    """
    state = Replica(changes.sparkSession, target, keys)
    state.declare(
        changes.drop(POS, MARKER).schema, alongside={FORWARDED: changes.schema}
    )

    def forward_batch(micro_batch: MicroBatch) -> None:
        parent = state.version()
        applied_seq = parent.progress.get("applied_seq")
        new_changes = (
            micro_batch.rows
            if applied_seq is None
            else micro_batch.rows.filter(col(SEQ) > applied_seq)
        )
        effective_changes = drop_noop_changes(
            new_changes, keys, state.lookup(new_changes, parent)
        )
        seq_observation = Observation()
        written = state.store.write(
            effective_changes.observe(seq_observation, F.max(SEQ).alias(SEQ))
        )
        if written.rows:
            # The forwarded rows produce the same state as the full micro-batch, with fewer rows to apply.
            forwarded = state.store.scan(written)
            tables = {FORWARDED: parent.tables[FORWARDED] + written}
            state.commit(
                state.prepare(
                    parent,
                    forwarded,
                    alongside=tables,
                    applied_seq=seq_observation.get[SEQ],
                )
            )

    return for_each_micro_batch(
        filter_valid_changes(changes, keys), forward_batch, checkpoint, trigger
    )


def _build_signed_deltas(
    changes: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each changed key's before image with ``__sign__`` -1 and its after image with +1."""
    tagged_dfs = [
        changes.withColumn("__known__", lit(False)),
        existing.withColumn("__known__", lit(True)),
    ]
    row = struct_of(changes.columns)
    order_key = struct_of(BATCH_ORDER)
    images = (
        union_evolving(tagged_dfs)
        .groupBy(*order_keys_for_grouping(changes, keys))
        .agg(
            max_by(row, when(col("__known__"), order_key)).alias("__old__"),
            max_by(row, order_key).alias("__new__"),
        )
    )
    signed_images = images.selectExpr(
        "stack(2, -1, __old__, 1, __new__) AS (__sign__, image)"
    )
    return drop_deletes(signed_images.select("__sign__", "image.*"))


def maintain_totals(
    changes: DataFrame,
    target: str,
    keys: Sequence[str],
    group_by: Sequence[str],
    sums: Mapping[str, Column],
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally maintain ``n_rows`` and the named ``sums`` per group in the ``totals`` table at ``target``.

    Changes may arrive out of order. Each micro-batch retracts its keys' previous contributions and adds their
    new ones, so the full table is never re-aggregated.
    """
    state = Replica(changes.sparkSession, target, keys, versioned_by=BATCH_ORDER)
    measures = {"n_rows": lit(1), **sums}
    is_after_image = col("__sign__") > 0
    signed_sums = [
        zeroifnull(F.sum(when(is_after_image, v).otherwise(-v))).alias(name)
        for name, v in measures.items()
    ]
    schema = (
        changes.withColumn("__sign__", lit(1))
        .groupBy(*quote_identifiers(group_by))
        .agg(*signed_sums)
        .schema
    )
    state.declare(changes.schema, alongside={TOTALS: schema})

    def update_totals(micro_batch: MicroBatch) -> None:
        parent = state.version()
        if micro_batch.is_in(parent):
            return
        row_deltas = _build_signed_deltas(
            micro_batch.rows, state.lookup(micro_batch.rows, parent), keys
        )
        group_deltas = row_deltas.groupBy(*quote_identifiers(group_by)).agg(
            *signed_sums
        )
        groups = group_deltas.union(state.store.read(TOTALS, parent)).groupBy(
            *quote_identifiers(group_by)
        )
        totals = align_to_schema(
            groups.agg(*(F.sum(column(name)).alias(name) for name in measures)), schema
        )
        tables = {TOTALS: totals.filter("n_rows > 0")}
        state.commit(
            state.prepare(
                parent, micro_batch.rows, alongside=tables, **micro_batch.progress
            )
        )

    return for_each_micro_batch(
        filter_valid_changes(changes, keys), update_totals, checkpoint, trigger
    )
