"""Jobs that run bulk DML statements on tables with change data capture (CDC)."""

from pyspark.sql import DataFrame, SparkSession

from tablewake.jobs.tables import EMPLOYEE_KEY, TXN_KEY, load, txns_at
from tablewake.operators.apply import latest_per_key
from tablewake.operators.changelog import (
    DEFAULT_FORMAT,
    get_all_changes,
    get_net_changes,
)
from tablewake.plans.statements import (
    STATEMENT_LOG,
    CapturedTable,
    Delete,
    Insert,
    Update,
)
from tablewake.session import new_work_folder

EXPIRE_PENDING = Update(
    where="txn_status = 'pending' AND amount > 0",
    assignments={"txn_status": "'expired'", "amount": "0", "memo": "txn_status"},
)
PURGE_OLD = Delete(
    where="created_on < TIMESTAMP_NTZ'2024-01-15 00:00:00' AND txn_status != 'disputed'"
)
SALARY_REVISION = (
    Update(where="salary < 5000", assignments={"salary": "salary + 1000"}),
    Update(
        where="salary BETWEEN 5000 AND 5500",
        assignments={"salary": "5500", "emp_name": "emp_name || ' (revised)'"},
    ),
    Delete(where="salary > 5900"),
)


def _create_employees_table(spark: SparkSession, data_dir: str) -> CapturedTable:
    return CapturedTable(
        spark,
        new_work_folder(spark, "employees"),
        EMPLOYEE_KEY,
        load(spark, data_dir, "employees"),
    )


def _load_new_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load(spark, data_dir, "employee_log")
        .filter("op = 'I'")
        .drop("op", "committed_at")
    )


def _capture_statement_log(
    spark: SparkSession, data_dir: str, statement: Update | Delete
) -> DataFrame:
    txns = CapturedTable(
        spark, new_work_folder(spark, "txns"), TXN_KEY, txns_at(spark, data_dir, 3)
    )
    txns.execute(statement)
    return txns.log()


def capture_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk insert all new hires into the employees table and return the outcome for each input row."""
    employees = _create_employees_table(spark, data_dir)
    employees.execute(Insert(_load_new_hires(spark, data_dir), DEFAULT_FORMAT.order))
    return employees.offers().select(
        "emp_id", "emp_name", "salary", "offer_no", "outcome"
    )


def capture_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire pending transactions and return the change log entries (after images)."""
    return _capture_statement_log(spark, data_dir, EXPIRE_PENDING)


def capture_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge old, undisputed transactions and return the change log entries (before images)."""
    return _capture_statement_log(spark, data_dir, PURGE_OLD)


def capture_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the latest hires, revise salaries, and return both ``all`` and ``net`` changes from the change log."""
    employees = _create_employees_table(spark, data_dir)
    hires = latest_per_key(
        _load_new_hires(spark, data_dir), EMPLOYEE_KEY, DEFAULT_FORMAT.order
    )
    employees.execute(Insert(hires, DEFAULT_FORMAT.order), *SALARY_REVISION)
    change_log = employees.log()
    all_changes = get_all_changes(change_log, form=STATEMENT_LOG).selectExpr(
        "'all' AS reading", "*"
    )
    return all_changes.union(
        get_net_changes(change_log, EMPLOYEE_KEY, form=STATEMENT_LOG).selectExpr(
            "'net'", "*"
        )
    )
