"""Jobs that detect and repair timestamp sync drift: deletes, late-arriving rows and updates with no new timestamp."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewake.functions.columns import DELETE, INSERT, MARKER
from tablewake.jobs.tables import (
    MERCHANT_KEY,
    RUNS,
    TIMESTAMP_COLUMNS,
    TXN_KEY,
    read_landed_rows,
    load,
    merchants_at,
    payments_at,
    txns_at,
    rename_report_columns,
)
from tablewake.operators.apply import latest_per_key
from tablewake.operators.compare import (
    CHANGED_COLUMNS,
    diff_keyless,
    diff_snapshots,
    find_drift_ranges,
    profile_column_changes,
    reconcile_totals,
)
from tablewake.operators.estimates import change_shares
from tablewake.operators.extract import (
    changed_since,
    changed_since_inclusive,
    take_cursor,
)
from tablewake.plans.sync import mirror_table, sync_incremental
from tablewake.plans.upkeep import publish_vanished, repair_drift
from tablewake.session import run_concurrently, new_work_folder
from tablewake.sinks.publish import write_snapshot

RANGE_WIDTHS = (32768, 2048, 128, 8)


def _compare_consecutive_runs(
    spark: SparkSession, data_dir: str, compare: Callable[..., DataFrame]
) -> DataFrame:
    """Compare transaction snapshots from consecutive runs, labeling each result with the later ``run_no``."""

    def compare_runs(previous_run: int, current_run: int) -> DataFrame:
        result = compare(
            txns_at(spark, data_dir, previous_run),
            txns_at(spark, data_dir, current_run),
            TXN_KEY,
        )
        return result.select(lit(current_run).alias("run_no"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(compare_runs, *pair) for pair in pairwise(RUNS))
        ),
    )


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per transaction column between runs, and how many left ``modified_on`` unchanged."""
    return _compare_consecutive_runs(
        spark, data_dir, partial(profile_column_changes, stamp="modified_on")
    )


def approx_change_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction insert, update and delete rates to help choose between a snapshot diff and a reload."""
    return _compare_consecutive_runs(spark, data_dir, change_shares)


def merchant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants inserted, deleted or updated between the first and last runs, with the changed columns."""
    first_df = merchants_at(spark, data_dir, RUNS[0])
    last_df = merchants_at(spark, data_dir, RUNS[-1])
    return rename_report_columns(
        diff_snapshots(first_df, last_df, MERCHANT_KEY, explain=True)
    )


def locate_drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ID ranges to re-extract to bring a replica of run 2 up to date with run 3."""
    return find_drift_ranges(
        txns_at(spark, data_dir, 3), txns_at(spark, data_dir, 2), "txn_id", RANGE_WIDTHS
    )


def _get_max_timestamps(snapshots: Sequence[DataFrame], stamps: Sequence[str]) -> list:
    return run_concurrently(
        snapshots[0].sparkSession,
        (partial(take_cursor, df, stamps) for df in snapshots),
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and replica counts and amounts per day and currency after exclusive timestamp syncs."""
    snapshots = [txns_at(spark, data_dir, run) for run in RUNS]
    max_timestamps = _get_max_timestamps(snapshots[:-1], TIMESTAMP_COLUMNS)
    batches = (
        changed_since(
            df, max(filter(None, max_timestamps[:i]), default=None)
        ).withColumn("sent_in", lit(i))
        for i, df in enumerate(snapshots)
    )
    columns = ["created_on", "currency", "amount"]
    replica = latest_per_key(
        reduce(DataFrame.union, batches).select(*TXN_KEY, *columns, "sent_in"),
        TXN_KEY,
        ["sent_in"],
    )
    group_by = {
        "created_day": col("created_on").cast("date"),
        "currency": col("currency"),
    }
    return reconcile_totals(
        snapshots[-1].select(*columns), replica.select(*columns), group_by, "amount"
    )


def diff_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments duplicated or missed by inclusive timestamp syncs."""
    snapshots = [payments_at(spark, data_dir, run) for run in RUNS]
    cursors = [None, *_get_max_timestamps(snapshots[:-1], ["created_on"])]
    batches = (
        changed_since_inclusive(df, cursor, ["created_on"])
        for df, cursor in zip(snapshots, cursors)
    )
    return diff_keyless(snapshots[-1], reduce(DataFrame.union, batches))


def repair_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the transactions by timestamp, then publish, apply and return a batch that repairs the drift."""
    work_dir = new_work_folder(spark, "repair")
    landing_path = f"{work_dir}/landing"
    replica_path = f"{work_dir}/replica"
    *previous_snapshots, current_df = (txns_at(spark, data_dir, run) for run in RUNS)
    for txns in previous_snapshots:
        sync_incremental(txns, landing_path, TXN_KEY, keys_enforced=True)
    mirror_table(current_df, landing_path, replica_path, TXN_KEY, keys_enforced=True)
    drift_expr = f"CASE {MARKER} WHEN {INSERT} THEN 'missing' WHEN {DELETE} THEN 'ghost' ELSE 'stale' END AS drift"
    repair_df = repair_drift(current_df, landing_path, replica_path)
    return rename_report_columns(
        repair_df.selectExpr(
            *current_df.columns,
            MARKER,
            drift_expr,
            f"{CHANGED_COLUMNS} AS stale_columns",
        )
    )


def publish_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all transactions from runs 1 and 2, then publish and return deletes for those missing in run 3."""
    work_dir = new_work_folder(spark, "deletes")
    landing_path = f"{work_dir}/landing"
    snapshot = latest_per_key(
        load(spark, data_dir, "txn_states").filter("run_no IN (1, 2)"),
        TXN_KEY,
        ["run_no"],
    )
    initial_load = write_snapshot(
        snapshot.drop("run_no"), landing_path, TXN_KEY, one_row_per_key=True
    )
    source = txns_at(spark, data_dir, 3)
    publish_vanished(source, landing_path, f"{work_dir}/replica")
    return read_landed_rows(
        spark, landing_path, source.schema, after_seq=initial_load.last_seq
    ).drop("batch_seq")
