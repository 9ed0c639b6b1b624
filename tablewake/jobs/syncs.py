"""Jobs that incrementally sync the card issuer's tables over successive runs."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when, zeroifnull

from tablewake.functions.columns import SEQ, create_local_df
from tablewake.functions.stamps import format_cursor_column, parse_cursor
from tablewake.jobs.tables import (
    MERCHANT_KEY,
    RUNS,
    SOURCE_TABLES,
    TIMESTAMP_COLUMNS,
    TXN_KEY,
    read_landed_rows,
    load,
    count_rows_by_marker,
    merchants_at,
    payments_at,
    load_source_snapshot,
    load_source_catalog,
    txns_at,
    rename_report_columns,
)
from tablewake.operators.definitions import CONDITION, ONLY_INSERT, MirrorSpec
from tablewake.operators.extract import profile_cursor
from tablewake.plans import project
from tablewake.plans.consume import Consumer, apply_landing
from tablewake.plans.detectors import AuditStamps, Comparison, ChangeDetector, Lookback
from tablewake.plans.sync import SyncRun, mirror_table, set_cursor, sync_table
from tablewake.plans.table_list import sync_tables
from tablewake.session import new_work_folder
from tablewake.sinks.control import ControlTable
from tablewake.sinks.publish import write_snapshot
from tablewake.sinks.replica import Replica
from tablewake.sources.landing import LandingTable, table_path
from tablewake.sources.manifest import Manifest

CARDS_PROJECT = "cards"
LOOKBACK = timedelta(hours=72)

TXN_DETAILS = MirrorSpec(
    name="txn_details",
    base_query="""
        SELECT t.txn_id, t.merchant_id, t.amount, t.created_on, t.modified_on,
               m.merchant_name, m.modified_on AS merchant_modified_on
        FROM txns t JOIN merchants m ON m.merchant_id = t.merchant_id""",
    keys=TXN_KEY,
    stamps=[*TIMESTAMP_COLUMNS, "merchant_modified_on"],
    mode=CONDITION,
    condition="modified_on > created_on OR merchant_modified_on > created_on",
)
ALL_PAYMENTS = MirrorSpec(
    name="payments",
    base_query="SELECT * FROM payments",
    keys=[],
    stamps=["created_on"],
    mode=ONLY_INSERT,
)


def _sync_each_run(
    spark: SparkSession,
    data_dir: str,
    table_at: Callable,
    keys: tuple[str, ...],
    detector: ChangeDetector,
) -> DataFrame:
    landing_path = new_work_folder(spark, "sync")
    for run in RUNS:
        snapshot = table_at(spark, data_dir, run)
        sync_table(snapshot, landing_path, keys, detector, keys_enforced=True)
    return read_landed_rows(spark, landing_path, snapshot.schema)


def sync_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync transactions on each run using their created and modified timestamps, and return all landed rows."""
    return _sync_each_run(spark, data_dir, txns_at, TXN_KEY, AuditStamps())


def sync_created_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the keyless, append-only payments table on each run and return all landed rows."""
    return _sync_each_run(spark, data_dir, payments_at, (), AuditStamps())


def sync_comparison_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync transactions by snapshot comparison and return all landed rows.

    Comparison also detects deletes, as well as updates that leave the audit timestamps unchanged.
    """
    return _sync_each_run(spark, data_dir, txns_at, TXN_KEY, Comparison())


def _sync_definition(
    spark: SparkSession, data_dir: str, spec: MirrorSpec, runs: tuple[int, ...]
) -> DataFrame:
    root = new_work_folder(spark, "definition")
    for run in runs:
        project.sync_definition(
            spark, spec, load_source_snapshot(spark, data_dir, run), root
        )
    return read_landed_rows(spark, table_path(root, spec.name))


def sync_condition_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror transactions joined to merchants, republishing a row when either side of the join changes."""
    return _sync_definition(spark, data_dir, TXN_DETAILS, RUNS)


def sync_only_insert_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror payments using an inclusive cursor, with one extra run against the unchanged source."""
    return _sync_definition(spark, data_dir, ALL_PAYMENTS, (*RUNS, RUNS[-1]))


def sync_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror transactions with a three-day lookback window and return the incremental batches."""
    work_dir = new_work_folder(spark, "lookback")
    landing_path = f"{work_dir}/landing"
    replica_path = f"{work_dir}/replica"
    for run in RUNS:
        txns = txns_at(spark, data_dir, run)
        mirror_table(
            txns,
            landing_path,
            replica_path,
            TXN_KEY,
            Lookback(TIMESTAMP_COLUMNS, LOOKBACK, replica_path),
            keys_enforced=True,
        )
    return read_landed_rows(spark, landing_path, after_seq=1)


def mirror_source_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and apply transactions on each run, and return the replica with the run that published each row."""
    work_dir = new_work_folder(spark, "mirror")
    run_exprs = []
    for run in RUNS:
        txns = txns_at(spark, data_dir, run)
        replica = mirror_table(
            txns,
            f"{work_dir}/landing",
            f"{work_dir}/replica",
            TXN_KEY,
            keys_enforced=True,
        )
        run_exprs.append(
            when(col(SEQ) <= replica.version().progress.get("applied_seq", 0), run)
        )
    return replica.read(with_seq=True).select(
        *txns.columns, coalesce(*run_exprs).alias("sent_run")
    )


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the keyless payments table through three simulated crashes and return the replica's totals.

    Each crash stops a workflow between steps, and the workflow then resumes from persisted state. A keyless
    table is never deduplicated, so the totals expose any duplicated batch.
    """
    work_dir = new_work_folder(spark, "resume")
    landing_path = f"{work_dir}/landing"
    replica_path = f"{work_dir}/replica"
    first_snapshot, second_snapshot, third_snapshot = (
        payments_at(spark, data_dir, run) for run in RUNS
    )
    mirror_table(first_snapshot, landing_path, replica_path, keys=())

    # Simulate a crash after publishing the batch but before saving the cursor.
    sync_run = SyncRun(second_snapshot, landing_path, keys=())
    if extract := sync_run.extract(AuditStamps()):
        sync_run.publish(extract, sync_run.stage(extract))
    mirror_table(second_snapshot, landing_path, replica_path, keys=())

    # Simulate a crash after staging the batch but before publishing it.
    sync_run = SyncRun(third_snapshot, landing_path, keys=())
    if extract := sync_run.extract(AuditStamps()):
        sync_run.stage(extract)
    apply_landing(spark, landing_path, replica_path)
    sync_table(third_snapshot, landing_path, (), AuditStamps())

    # Simulate a crash after appending rows to the replica but before committing them.
    Consumer(spark, landing_path, replica_path).prepare()
    apply_landing(spark, landing_path, replica_path)

    grouped = Replica(spark, replica_path).read(with_seq=True).groupBy(SEQ, "currency")
    return rename_report_columns(
        grouped.agg(count("*").alias("n_rows"), F.sum("amount").alias("total_amount"))
    )


def mirror_delimited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror merchants by snapshot comparison through delimited batches; return the replica, which matches run 3."""
    work_dir = new_work_folder(spark, "mirror-text")
    landing_path = f"{work_dir}/landing"
    replica_path = f"{work_dir}/replica"
    snapshots = [merchants_at(spark, data_dir, run) for run in RUNS]
    LandingTable(spark, landing_path).ensure_manifest(
        Manifest.delimited(snapshots[0].schema, MERCHANT_KEY)
    )
    for merchants in snapshots:
        sync_table(
            merchants, landing_path, MERCHANT_KEY, Comparison(), keys_enforced=True
        )
    apply_landing(spark, landing_path, replica_path)
    return Replica(spark, replica_path).read()


def mirror_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror transactions through the flat, numbered files that external consumers need, and return the replica."""
    work_dir = new_work_folder(spark, "mirror-flat")
    landing_path = f"{work_dir}/landing"
    write_snapshot(
        txns_at(spark, data_dir, RUNS[0]),
        landing_path,
        TXN_KEY,
        one_row_per_key=True,
        flat=True,
    )
    set_cursor(spark, landing_path, None)
    latest_txns = txns_at(spark, data_dir, RUNS[-1])
    return mirror_table(
        latest_txns,
        landing_path,
        f"{work_dir}/replica",
        TXN_KEY,
        Comparison(),
        keys_enforced=True,
    ).read()


def sync_table_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all source tables on each run and return one progress row per published batch."""
    root = new_work_folder(spark, "table-list")
    catalog = load_source_catalog(spark, data_dir)
    published = [
        (run, table)
        for run in RUNS
        for table in sync_tables(
            spark,
            load_source_snapshot(spark, data_dir, run),
            SOURCE_TABLES,
            root,
            catalog,
        )
        if table.receipt
    ]
    progress = create_local_df(
        spark,
        [
            (i, t.name, t.receipt.seq, run, parse_cursor(t.receipt.notes["cursor"]))
            for i, (run, t) in enumerate(published)
        ],
        "publication bigint, table_name string, batch_seq bigint, run_no int, saved_cursor timestamp_ntz",
    )
    counts = count_rows_by_marker(
        spark,
        {i: (table.path, table.receipt) for i, (_, table) in enumerate(published)},
    )
    report = progress.join(counts, "publication")
    return report.select(
        "table_name", "batch_seq", "run_no", "n_inserts", "n_updates", "saved_cursor"
    )


def sync_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the cards project from the run 3 source using a copy of the control table; return one row per definition."""
    work_dir = new_work_folder(spark, "project")
    control = ControlTable.create(
        load(spark, data_dir, "mirror_defs"), f"{work_dir}/control"
    )
    source = load_source_snapshot(spark, data_dir, 3)
    last_published = load_source_snapshot(spark, data_dir, 2)
    runs = project.sync_project(
        spark,
        control,
        CARDS_PROJECT,
        source,
        f"{work_dir}/landing",
        baseline=last_published,
    )

    def build_report_row(run: project.RunOutcome) -> tuple:
        seq, cursor = (
            (run.receipt.seq, run.receipt.notes["cursor"])
            if run.receipt
            else (None, None)
        )
        return run.spec.def_id, run.spec.name, run.outcome, seq, parse_cursor(cursor)

    schema = "def_id bigint, query_name string, outcome string, batch_seq bigint, max_stamp timestamp_ntz"
    published = {
        run.spec.def_id: (run.landing.root.path, run.receipt)
        for run in runs
        if run.receipt
    }
    counts = count_rows_by_marker(spark, published)
    count_exprs = (
        f"IF(batch_seq IS NULL, NULL, zeroifnull({c})) AS {c}"
        for c in ("n_rows", "n_updates", "n_deletes")
    )
    report = create_local_df(spark, map(build_report_row, runs), schema).join(
        counts, expr("def_id = publication"), "left"
    )
    return report.selectExpr(
        "def_id", "query_name", "outcome", "batch_seq", *count_exprs, "max_stamp"
    )


def source_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor each run would save for each source table and the number of rows at that timestamp."""
    runs_sql = ", ".join(map(str, RUNS))
    timestamps = reduce(
        DataFrame.union,
        [
            load(spark, data_dir, "txn_states").selectExpr(
                "'txns' AS table_name", "run_no", *TIMESTAMP_COLUMNS
            ),
            load(spark, data_dir, "merchant_states").selectExpr(
                "'merchants'", "run_no", *TIMESTAMP_COLUMNS
            ),
            load(spark, data_dir, "payments")
            .withColumn("run_no", expr(f"explode(array({runs_sql}))"))
            .filter("first_run <= run_no")
            .selectExpr(
                "'payments'", "run_no", "created_on", "CAST(NULL AS TIMESTAMP_NTZ)"
            ),
        ],
    )
    table_runs = create_local_df(
        spark,
        [(t, run) for t in SOURCE_TABLES for run in RUNS],
        "table_name string, run_no int",
    )
    return table_runs.join(
        profile_cursor(timestamps, TIMESTAMP_COLUMNS, table_runs.columns),
        table_runs.columns,
        "left",
    ).select(
        *table_runs.columns,
        zeroifnull("n_rows").alias("n_rows"),
        "max_created_on",
        "max_modified_on",
        format_cursor_column(col("cursor")).alias("cursor_text"),
        zeroifnull("n_on_cursor").alias("n_on_cursor"),
    )
