"""Jobs that mirror the cards table from a CDC capture table whose oldest entries have been pruned."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewake.errors import LogExpiredError
from tablewake.functions.columns import create_local_df
from tablewake.jobs.changelog import EARLIER_LSN, LATER_LSN
from tablewake.jobs.tables import (
    EMPLOYEE_KEY,
    SCHEMAS,
    read_landed_rows,
    load,
    count_rows_by_marker,
    rename_report_columns,
)
from tablewake.operators.changelog import CAPTURE_TABLE_FORMAT, entries_between
from tablewake.operators.definitions import CHANGE_LOG, MirrorSpec
from tablewake.plans.detectors import LogChanges
from tablewake.plans.log_definitions import LOG_START
from tablewake.plans.project import RunOutcome, sync_project
from tablewake.plans.sync import mirror_table
from tablewake.session import new_work_folder
from tablewake.sinks.control import ControlTable
from tablewake.sources.database import SparkSource
from tablewake.sources.landing import table_path

CARD_KEY = ("card_id",)
CARD_LOG_FORMAT = replace(
    CAPTURE_TABLE_FORMAT,
    position="start_lsn",
    sequence="seq_val",
    operation="operation",
)
CAPTURE_PROJECT = "capture"
# Saved LSN of a mirror that last ran before the log was pruned.
STALE_LSN = "0000FFE4000000000000"


def _build_cdc_spec(
    name: str, table: str, log: str, keys: tuple[str, ...], **spec_kwargs
) -> MirrorSpec:
    return MirrorSpec(
        name=name,
        base_query=f"SELECT * FROM {table}",
        keys=keys,
        stamps=(),
        mode=CHANGE_LOG,
        position_query=f"SELECT MAX(start_lsn) AS new_lsn, MIN(start_lsn) AS min_lsn FROM {log}",
        changes_query=f"SELECT * FROM {log} WHERE start_lsn > :saved_lsn AND start_lsn <= :new_lsn",
        **spec_kwargs,
    )


CARDS = _build_cdc_spec(
    "cards",
    "cards",
    "card_log",
    CARD_KEY,
    reading="all",
    next_seq=2,
    cursor=EARLIER_LSN,
)
STALE_CARDS = replace(CARDS, name="cards_stale", cursor=STALE_LSN)
IDLE_EMPLOYEES = _build_cdc_spec("quiet", "employees", "quiet_log", EMPLOYEE_KEY)
ACTIVE_CARDS = replace(
    CARDS,
    name="active_cards",
    position_query="SELECT MAX(start_lsn) FROM card_log",
    reading=None,
    columns=["card_id", "account_id", "credit_limit"],
    condition="card_status = 'active'",
)


def _load_log_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    log_df = load(spark, data_dir, "card_log")
    return [entries_between(log_df, None, LATER_LSN, CARD_LOG_FORMAT), log_df]


def sync_log_after_live_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log from an LSN captured before the initial load of the cards, and return the replica.

    The load already includes some later changes, so each key's latest entry is published instead of its net change.
    The net change would miss a card that was inserted, included in the load and then deleted.
    """
    work_dir = new_work_folder(spark, "live-load")
    cards_df = load(spark, data_dir, "card_load")
    log_snapshots = _load_log_snapshots(spark, data_dir)
    initial_detector = LogChanges(
        log_snapshots[0], form=CARD_LOG_FORMAT, complete_through=EARLIER_LSN
    )
    for detector in (
        initial_detector,
        *(
            LogChanges(log_df, "last", CARD_LOG_FORMAT, skip_empty=False)
            for log_df in log_snapshots
        ),
    ):
        replica = mirror_table(
            cards_df,
            f"{work_dir}/landing",
            f"{work_dir}/replica",
            CARD_KEY,
            detector,
            keys_enforced=True,
        )
    return rename_report_columns(replica.read(with_seq=True))


def sync_filtered_query_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror active cards' credit limits in two runs using only the change log, and return all landed rows."""
    work_dir = new_work_folder(spark, "active-cards")
    control = ControlTable(spark, f"{work_dir}/control")
    control.add_specs(CAPTURE_PROJECT, [ACTIVE_CARDS])
    for log_df in _load_log_snapshots(spark, data_dir):
        source = SparkSource({"card_log": log_df})
        sync_project(
            spark,
            control,
            CAPTURE_PROJECT,
            source,
            f"{work_dir}/landing",
            form=CARD_LOG_FORMAT,
            skip_empty=False,
        )
    return read_landed_rows(spark, table_path(f"{work_dir}/landing", ACTIVE_CARDS.name))


def _get_run_outcome(run: RunOutcome) -> str:
    if run.outcome == "incremental":
        return "changes" if run.receipt else "idle"
    return "expired" if isinstance(run.error, LogExpiredError) else run.outcome


def sync_log_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a current, an expired and an idle CDC definition three times, and return one row per definition and run."""
    work_dir = new_work_folder(spark, "log-ranges")
    control = ControlTable(spark, f"{work_dir}/control")
    control.add_specs(CAPTURE_PROJECT, [CARDS, STALE_CARDS, IDLE_EMPLOYEES])
    empty_log_df = create_local_df(
        spark,
        [],
        f"start_lsn binary, seq_val bigint, operation int, {SCHEMAS['employees']}",
    )
    partial_log_df, full_log_df = _load_log_snapshots(spark, data_dir)
    report_rows, published_batches = [], {}
    for run_no, log_df in enumerate((partial_log_df, full_log_df, full_log_df), 1):
        source = SparkSource(
            {
                "card_log": log_df,
                "employees": load(spark, data_dir, "employees"),
                "quiet_log": empty_log_df,
            }
        )
        runs = sync_project(
            spark,
            control,
            CAPTURE_PROJECT,
            source,
            f"{work_dir}/landing",
            form=CARD_LOG_FORMAT,
        )
        cursors = dict(
            control.read()
            .selectExpr("def_id", f"nullif(saved_cursor, '{LOG_START}')")
            .collect()
        )
        for run in runs:
            if run.receipt:
                published_batches[len(report_rows)] = run.landing.root.path, run.receipt
            batch_seq = run.receipt and run.receipt.seq
            report_rows.append(
                (
                    len(report_rows),
                    run.spec.name,
                    run_no,
                    _get_run_outcome(run),
                    batch_seq,
                    cursors[run.spec.def_id],
                )
            )

    schema = "publication bigint, query_name string, run_no int, outcome string, batch_seq bigint, saved_lsn string"
    report_df = create_local_df(spark, report_rows, schema).join(
        count_rows_by_marker(spark, published_batches), "publication", "left"
    )
    count_exprs = (
        f"zeroifnull({name}) AS {name}"
        for name in ("n_inserts", "n_updates", "n_deletes")
    )
    return report_df.selectExpr(
        "query_name", "run_no", "outcome", "batch_seq", *count_exprs, "saved_lsn"
    )
