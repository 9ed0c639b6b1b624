"""Jobs that apply landing batches to stored replicas and build reports from them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, zeroifnull
from pyspark.sql.types import StructField, StructType

from tablewake.functions.columns import DELETE, INSERT, MARKER, REASON, SEQ, UPDATE
from tablewake.jobs.tables import (
    ACCOUNT_COLUMNS,
    ACCOUNT_KEY,
    ACCOUNT_SCHEMA,
    MERCHANT_KEY,
    RUNS,
    TXN_KEY,
    load_account_changes,
    load,
    merchants_at,
    txns_at,
    load_valid_account_changes,
    rename_report_columns,
)
from tablewake.operators import apply, quality
from tablewake.operators.apply import (
    latest_per_key,
    merge_effects,
    replay_changes,
    classify_merged_rows,
)
from tablewake.operators.batch_history import (
    summarize_batch_effects,
    list_batch_numbers,
    build_change_feed,
    build_key_versions,
    running_aggregate,
    totals_by_batch,
)
from tablewake.operators.conform import conform_batch, filter_valid_changes
from tablewake.operators.markers import mark_upserts
from tablewake.operators.skew import join_lookup
from tablewake.plans.consume import apply_batches
from tablewake.plans.sync import mirror_table, sync_incremental
from tablewake.plans.upkeep import compact_landing
from tablewake.session import run_concurrently, new_work_folder
from tablewake.sinks.replica import Replica
from tablewake.sinks.store import Store
from tablewake.sources.batches import read_landing_parquet
from tablewake.sources.manifest import Manifest


def landing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account batch: rows by marker, invalid rows, distinct keys, latest change and arrival time."""
    changes = load_account_changes(spark, data_dir, "landed_at")
    status = quality.summarize_landing_batches(
        changes, ACCOUNT_KEY, ["modified_on"], landed_at=F.max("landed_at")
    )
    return rename_report_columns(status)


def replica_as_of_batch(
    spark: SparkSession, data_dir: str, batch_seq: int = 7
) -> DataFrame:
    """Return the accounts as of ``batch_seq``, each with the batch and row position of its latest change."""
    return rename_report_columns(
        replay_changes(
            load_valid_account_changes(spark, data_dir), ACCOUNT_KEY, upto_seq=batch_seq
        )
    )


def replica_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each distinct account version with the batch range in which it was valid (SCD Type 2)."""
    store = Store(spark, new_work_folder(spark, "account-history"))
    store.save(
        history=build_key_versions(
            load_valid_account_changes(spark, data_dir), ACCOUNT_KEY
        )
    )
    return store.read("history")


def replica_change_feed(
    spark: SparkSession, data_dir: str, since_batch: int = 4
) -> DataFrame:
    """Return before and after images of the accounts with a net change since ``since_batch``."""
    return build_change_feed(
        load_valid_account_changes(spark, data_dir), ACCOUNT_KEY, since_batch
    )


def batch_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's actual effect on the accounts, which may differ from what its row markers indicate."""
    return rename_report_columns(
        summarize_batch_effects(
            load_valid_account_changes(spark, data_dir), ACCOUNT_KEY
        )
    )


def branch_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count and total balance per branch after each batch."""
    changes = load_account_changes(spark, data_dir)
    valid_changes = filter_valid_changes(changes, ACCOUNT_KEY)
    totals = totals_by_batch(
        valid_changes, ACCOUNT_KEY, ["branch"], "balance", list_batch_numbers(changes)
    )
    return rename_report_columns(totals).selectExpr(
        "batch_seq",
        "branch",
        "n_rows AS n_accounts",
        "CAST(total AS DECIMAL(24,2)) AS total_balance",
    )


def compact_landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the accounts into a landing table with one full load and one change batch; return the change batch."""
    landing_path = new_work_folder(spark, "compacted")
    receipt = compact_landing(
        load_account_changes(spark, data_dir), ACCOUNT_KEY, landing_path
    )
    return rename_report_columns(
        read_landing_parquet(spark, landing_path, receipt.seq - 1).select(
            *ACCOUNT_COLUMNS, MARKER
        )
    )


def merge_batch_into_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into a replica built from all earlier batches and report its effect on each key."""
    replica_path = new_work_folder(spark, "merge")
    changes = load_account_changes(spark, data_dir)
    is_latest_batch = col(SEQ) == changes.agg(F.max(SEQ)).first()[0]
    old_version = apply_batches(
        changes.filter(~is_latest_batch), replica_path, ACCOUNT_KEY
    )
    new_version = apply_batches(
        changes.filter(is_latest_batch), replica_path, ACCOUNT_KEY
    )
    batch = filter_valid_changes(changes.filter(is_latest_batch), ACCOUNT_KEY)
    replica = Replica(spark, replica_path)
    return merge_effects(
        replica.lookup(batch, old_version),
        replica.lookup(batch, new_version),
        batch,
        ACCOUNT_KEY,
    )


def apply_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert run 3's modified transactions into a replica of run 1 and return all rows with their merge effect."""
    replica = Replica(spark, new_work_folder(spark, "upsert"), TXN_KEY)
    old_version = replica.load(txns_at(spark, data_dir, 1))
    changes = mark_upserts(
        txns_at(spark, data_dir, 3).filter("modified_on IS NOT NULL")
    )
    new_version = replica.merge(changes, one_row_per_key=True)
    return classify_merged_rows(
        replica.read(old_version), replica.read(new_version), changes, TXN_KEY
    )


def _load_snapshot_and_changes(
    spark: SparkSession, data_dir: str, marker: int
) -> tuple[DataFrame, DataFrame]:
    """Return the account snapshot after the full load and each key's latest later change of type ``marker``."""
    changes = load_valid_account_changes(spark, data_dir)
    snapshot = replay_changes(changes, ACCOUNT_KEY, upto_seq=1)
    latest_changes = latest_per_key(
        changes.filter(f"{SEQ} > 1 AND {MARKER} = {marker}"), ACCOUNT_KEY
    )
    return snapshot, latest_changes


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only inserts to the initial account snapshot; an insert for an existing key replaces its row."""
    return rename_report_columns(
        apply.apply_inserts(
            *_load_snapshot_and_changes(spark, data_dir, INSERT), ACCOUNT_KEY
        )
    )


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only updates to the initial account snapshot, so no account is ever removed."""
    return rename_report_columns(
        apply.apply_updates(
            *_load_snapshot_and_changes(spark, data_dir, UPDATE), ACCOUNT_KEY
        )
    )


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only deletes to the initial account snapshot, leaving the remaining rows unchanged."""
    return rename_report_columns(
        apply.apply_deletes(
            *_load_snapshot_and_changes(spark, data_dir, DELETE), ACCOUNT_KEY
        )
    )


def rejected_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that fail validation when ``holder`` is required, with the rejection reason."""
    required_columns = (*ACCOUNT_KEY, "holder")
    schema = StructType(
        [
            StructField(f.name, f.dataType, f.name not in required_columns)
            for f in ACCOUNT_SCHEMA
        ]
    )
    rejected = conform_batch(
        load_account_changes(spark, data_dir), Manifest(ACCOUNT_KEY, schema)
    ).rejected
    return rename_report_columns(rejected).withColumnRenamed(REASON, "reason")


def append_keyless_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account batches to a keyless replica and report appended and rejected row counts per batch."""
    replica_path = new_work_folder(spark, "keyless")
    apply_batches(load_account_changes(spark, data_dir), replica_path, keys=())
    replica = Replica(spark, replica_path)
    appended = replica.read(with_seq=True).selectExpr(
        SEQ, "true AS appended", "balance"
    )
    batch_totals = (
        appended.union(replica.quarantine().selectExpr(SEQ, "false", "NULL"))
        .groupBy(SEQ)
        .agg(
            expr("count_if(appended) AS n_appended"),
            expr("count_if(NOT appended) AS n_refused"),
            F.sum("balance").alias("balance"),
        )
    )
    return batch_totals.select(
        col(SEQ).alias("batch_seq"),
        "n_appended",
        "n_refused",
        running_aggregate(F.sum("n_appended")).alias("replica_rows"),
        zeroifnull(running_aggregate(F.sum("balance")))
        .cast("decimal(24,2)")
        .alias("replica_balance"),
    )


def replica_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror transactions and merchants, then report daily spend per category and currency from the replicas."""
    work_dir = new_work_folder(spark, "spend")

    def build_replica(
        table_name: str, load_snapshot: Callable, keys: tuple[str, ...]
    ) -> DataFrame:
        landing_path = f"{work_dir}/landing/{table_name}"
        replica_path = f"{work_dir}/replicas/{table_name}"
        *earlier_snapshots, latest_snapshot = (
            load_snapshot(spark, data_dir, run) for run in RUNS
        )
        for snapshot in earlier_snapshots:
            sync_incremental(snapshot, landing_path, keys, keys_enforced=True)
        return mirror_table(
            latest_snapshot, landing_path, replica_path, keys, keys_enforced=True
        ).read()

    txns, merchants = run_concurrently(
        spark,
        [
            partial(build_replica, "txns", txns_at, TXN_KEY),
            partial(build_replica, "merchants", merchants_at, MERCHANT_KEY),
        ],
    )
    spend = join_lookup(
        txns,
        merchants.select(*MERCHANT_KEY, "category"),
        MERCHANT_KEY,
        spread_by=TXN_KEY,
    )
    return spend.groupBy(
        col("created_on").cast("date").alias("created_day"), "category", "currency"
    ).agg(
        count("*").alias("n_txns"),
        count_distinct("card_id").alias("n_cards"),
        F.sum("amount").alias("total_amount"),
    )


def replica_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts that are referenced by payments but were never mirrored or have since been deleted."""
    orphans = quality.find_orphans(
        load(spark, data_dir, "payments"),
        load_valid_account_changes(spark, data_dir),
        ACCOUNT_KEY,
        on=["account_id"],
        total_amount=F.sum("amount"),
        last_created_on=F.max("created_on"),
    )
    return orphans.withColumnRenamed("n_rows", "n_payments")
