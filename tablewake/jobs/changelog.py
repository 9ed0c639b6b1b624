"""Jobs that read, audit and mirror the employee change log."""

import math
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tablewake.functions.columns import MARKER
from tablewake.jobs.tables import EMPLOYEE_KEY, read_landed_rows, load
from tablewake.operators import changelog
from tablewake.operators.changelog import (
    DEFAULT_FORMAT,
    LogFormat,
    entries_between,
    log_to_markers,
    check_saved_positions,
)
from tablewake.operators.definitions import CHANGE_LOG, MirrorSpec
from tablewake.operators.log_history import (
    get_column_changes,
    find_inconsistent_entries,
    build_row_versions,
)
from tablewake.operators.skew import number_rows
from tablewake.plans.backlog import catch_up, catch_up_report, prune_log
from tablewake.plans.detectors import LogChanges
from tablewake.plans.project import sync_project
from tablewake.plans.sync import mirror_table, sync_cdc
from tablewake.session import new_work_folder
from tablewake.sinks.control import ControlTable
from tablewake.sinks.store import Store
from tablewake.sources.database import SparkSource

EMPLOYEE_COLUMNS = ("emp_id", "emp_name", "salary")

# The log's end LSN at two consecutive syncs, and the LSNs saved by three other consumers.
EARLIER_LSN = "0000FFF6000000000000"
LATER_LSN = "0001000A000000000000"
CONSUMER_LSNS = ("0000FFE0000000000000", "0000FFF6000000000000", "00010020000000000000")

RETAINED_FROM = datetime(2024, 2, 1)

STAFF_PROJECT = "staff"
CAPTURED_EMPLOYEES = MirrorSpec(
    name="employees",
    base_query="SELECT * FROM employees",
    keys=EMPLOYEE_KEY,
    stamps=(),
    mode=CHANGE_LOG,
    connection="cards",
    position_query="SELECT MAX(start_lsn) FROM employee_log",
    changes_query="SELECT * FROM employee_log",
)

_LSN = "hex(start_lsn) AS lsn"


def _load_employees_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "employees"), load(spark, data_dir, "employee_log")


def _build_log_snapshots(log: DataFrame) -> list[DataFrame]:
    """Return snapshots of the log at the initial load and at three subsequent syncs."""
    return [
        log.limit(0),
        *(
            entries_between(log, None, end_lsn)
            for end_lsn in (EARLIER_LSN, LATER_LSN, None)
        ),
    ]


def log_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's LSN range and whether each consumer is current, is behind or needs a full reload."""
    return check_saved_positions(load(spark, data_dir, "employee_log"), CONSUMER_LSNS)


def all_changes(
    spark: SparkSession,
    data_dir: str,
    from_lsn: str = EARLIER_LSN,
    to_lsn: str = LATER_LSN,
) -> DataFrame:
    """Return all changes between two LSNs."""
    changes = changelog.get_all_changes(
        load(spark, data_dir, "employee_log"), from_lsn, to_lsn
    )
    return changes.selectExpr(_LSN, "seq_val", "op", *EMPLOYEE_COLUMNS)


def net_changes(
    spark: SparkSession,
    data_dir: str,
    from_lsn: str = EARLIER_LSN,
    to_lsn: str = LATER_LSN,
) -> DataFrame:
    """Return the net change for each employee between two LSNs."""
    changes = changelog.get_net_changes(
        load(spark, data_dir, "employee_log"), EMPLOYEE_KEY, from_lsn, to_lsn
    )
    return changes.selectExpr(*EMPLOYEE_COLUMNS, "op AS net_op", _LSN)


def changes_from_lsn(
    spark: SparkSession,
    data_dir: str,
    saved_lsn: str = LATER_LSN,
    op_codes: Mapping[str, int] = DEFAULT_FORMAT.op_codes,
) -> DataFrame:
    """Return the changes after ``saved_lsn`` as numbered landing rows, with the next LSN to save."""
    log = load(spark, data_dir, "employee_log")
    log_format = LogFormat(op_codes=op_codes)
    entries, new_lsn = changelog.get_changes_after_lsn(
        log, EMPLOYEE_KEY, saved_lsn, form=log_format
    )
    df = number_rows(
        log_to_markers(entries, EMPLOYEE_KEY, log_format, keep=log_format.order),
        log_format.order,
        "row_no",
    )
    return df.select(
        "row_no",
        *EMPLOYEE_COLUMNS,
        col(MARKER).alias("row_marker"),
        lit(new_lsn).alias("new_lsn"),
    )


def log_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log entries inconsistent with the employee's previous state, a sign that CDC missed changes."""
    violations = find_inconsistent_entries(
        *_load_employees_and_log(spark, data_dir), EMPLOYEE_KEY
    )
    return violations.selectExpr(_LSN, "seq_val", "emp_id", "op", "problem")


def log_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each name or salary changed by an update."""
    changes = get_column_changes(
        *_load_employees_and_log(spark, data_dir), EMPLOYEE_KEY
    )
    return changes.selectExpr(
        _LSN,
        "seq_val",
        "column_name",
        "emp_id",
        "committed_at",
        "old_value",
        "new_value",
    )


def log_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SCD Type 2 employee history: each row version with its validity period."""
    store = Store(spark, new_work_folder(spark, "employee-history"))
    store.save(
        history=build_row_versions(
            *_load_employees_and_log(spark, data_dir), EMPLOYEE_KEY
        )
    )
    return store.read("history")


def prune_change_log(
    spark: SparkSession, data_dir: str, retained_from: datetime = RETAINED_FROM
) -> DataFrame:
    """Compact expired log entries into the base snapshot and return it with the compacted entry count per employee."""
    employees, log = _load_employees_and_log(spark, data_dir)
    store_path = new_work_folder(spark, "pruned")
    cutoff_lsn = prune_log(
        employees, log, EMPLOYEE_KEY, retained_from, store_path
    ).progress.get("pruned_through")
    compacted_entries = (
        log.limit(0)
        if cutoff_lsn is None
        else changelog.get_all_changes(log, to_lsn=cutoff_lsn)
    )
    counts = compacted_entries.groupBy(*EMPLOYEE_KEY).agg(count("*").alias("n_folded"))
    return (
        Store(spark, store_path)
        .read("base")
        .join(counts, list(EMPLOYEE_KEY), "left")
        .fillna(0, "n_folded")
    )


def sync_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employees, publish net changes in three incremental syncs, and return all landed rows."""
    employees, log = _load_employees_and_log(spark, data_dir)
    landing_path = new_work_folder(spark, "log-sync")
    for log_snapshot in _build_log_snapshots(log):
        sync_cdc(
            employees,
            log_snapshot,
            landing_path,
            EMPLOYEE_KEY,
            reading="net",
            keys_enforced=True,
        )
    return read_landed_rows(spark, landing_path)


def mirror_log_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employees, publish and apply all changes in two incremental syncs, and return the replica."""
    employees, log = _load_employees_and_log(spark, data_dir)
    work_dir = new_work_folder(spark, "log-mirror")
    landing_path = f"{work_dir}/landing"
    replica_path = f"{work_dir}/replica"
    for log_snapshot in (log.limit(0), entries_between(log, None, LATER_LSN), log):
        detector = LogChanges(log_snapshot, reading="all", keep=["start_lsn"])
        replica = mirror_table(
            employees,
            landing_path,
            replica_path,
            EMPLOYEE_KEY,
            detector,
            keys_enforced=True,
        )
    return replica.read().selectExpr(*EMPLOYEE_COLUMNS, "hex(start_lsn) AS last_lsn")


def sync_log_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-based definition from the control table on each log snapshot and return the progress per run."""
    employees, log = _load_employees_and_log(spark, data_dir)
    work_dir = new_work_folder(spark, "log-definition")
    control = ControlTable(spark, f"{work_dir}/control")
    control.add_specs(STAFF_PROJECT, [CAPTURED_EMPLOYEES])
    progress = []
    for run_no, log_snapshot in enumerate(_build_log_snapshots(log), 1):
        source = SparkSource({"employees": employees, "employee_log": log_snapshot})
        (result,) = sync_project(
            spark, control, STAFF_PROJECT, source, f"{work_dir}/landing"
        )
        n_rows = result.receipt.rows if result.receipt else 0
        run_exprs = [
            f"{run_no} AS run_no",
            f"'{result.outcome}' AS outcome",
            f"{n_rows}L AS n_rows",
        ]
        progress.append(
            control.read().selectExpr(*run_exprs, "next_file_sequence", "saved_cursor")
        )
    return reduce(DataFrame.union, progress)


def catch_up_in_rounds(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Process the entire log backlog in roughly ``parts`` batches and return one progress row per batch."""
    employees, log = _load_employees_and_log(spark, data_dir)
    work_dir = new_work_folder(spark, "catch-up")
    batch_size = math.ceil(changelog.get_all_changes(log).count() / parts)
    catch_up(
        employees,
        log,
        f"{work_dir}/landing",
        f"{work_dir}/replica",
        EMPLOYEE_KEY,
        batch_size,
    )
    return catch_up_report(spark, f"{work_dir}/landing", f"{work_dir}/replica")
