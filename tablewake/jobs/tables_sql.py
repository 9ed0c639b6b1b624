"""Common table expressions shared by the expected-result SQL of several jobs (DuckDB dialect)."""

TXN_PAYLOAD = (
    "card_id, merchant_id, amount, currency, txn_status, memo, created_on, modified_on"
)
TXN_COLUMNS = f"txn_id, {TXN_PAYLOAD}"
PAYMENT_COLUMNS = "payment_id, account_id, amount, currency, pay_method, created_on"
ACCOUNT_PAYLOAD = "holder, balance, acct_status, modified_on, risk_tier"
ACCOUNT_COLUMNS = f"branch, account_id, {ACCOUNT_PAYLOAD}"


def of(alias: str, columns: str) -> str:
    """Qualify each column in a comma-separated list with a table alias."""
    return ", ".join(f"{alias}.{name}" for name in columns.split(", "))


def any_column_differs(left: str, right: str, columns: str) -> str:
    predicates = (
        f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in columns.split(", ")
    )
    return f"({' OR '.join(predicates)})"


def format_cursor_sql(stamp: str) -> str:
    return f"strftime({stamp}, '%Y-%m-%dT%H:%M:%S.%f') || '0'"


PAYMENT_STATES_CTE = f"""payment_states AS (
    SELECT run_no, {PAYMENT_COLUMNS}, NULL::TIMESTAMP AS modified_on
    FROM payments JOIN (VALUES (1), (2), (3)) runs(run_no) ON first_run <= run_no)"""

SOURCE_TIMESTAMPS_CTE = f"""{PAYMENT_STATES_CTE},
source_stamps AS (
    SELECT 'txns' AS table_name, run_no, created_on, modified_on FROM txn_states
    UNION ALL SELECT 'merchants', run_no, created_on, modified_on FROM merchant_states
    UNION ALL SELECT 'payments', run_no, created_on, modified_on FROM payment_states)"""


def exclusive_cursor_rows_sql(
    states_table: str, same_table_condition: str = "true"
) -> str:
    """Build SQL for the rows runs 1 to 3 sync with an exclusive cursor: those newer than anything read before."""
    return f"""
    SELECT * EXCLUDE (cursor_before) FROM (
        SELECT *, (SELECT max(greatest(e.created_on, e.modified_on)) FROM {states_table} e
                   WHERE e.run_no BETWEEN 1 AND s.run_no - 1 AND {same_table_condition}) AS cursor_before
        FROM {states_table} s WHERE run_no BETWEEN 1 AND 3)
    WHERE cursor_before IS NULL OR created_on > cursor_before OR modified_on > cursor_before"""


def inclusive_cursor_rows_sql(states_table: str, cursor_filter: str = "true") -> str:
    """Build SQL for the rows runs 1 to 3 sync with an inclusive cursor, set by earlier rows ``e`` passing the filter."""
    return f"""
    SELECT * EXCLUDE (cursor_before) FROM (
        SELECT *, (SELECT max(greatest(e.created_on, e.modified_on)) FROM {states_table} e
                   WHERE e.run_no BETWEEN 1 AND s.run_no - 1 AND {cursor_filter}) AS cursor_before
        FROM {states_table} s WHERE run_no BETWEEN 1 AND 3)
    WHERE cursor_before IS NULL OR created_on >= cursor_before OR modified_on >= cursor_before"""


def latest_synced_rows_sql(states_table: str, key: str) -> str:
    return f"""
    SELECT * FROM ({exclusive_cursor_rows_sql(states_table)}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_no DESC) = 1"""


ACCOUNT_CHANGES_CTE = """marked AS (
    SELECT *, CASE WHEN has_marker THEN row_marker ELSE 0 END AS marker FROM account_batches),
checked AS (
    SELECT *, coalesce(branch IS NOT NULL AND account_id IS NOT NULL AND marker IN (0, 1, 2, 4), false) AS is_valid
    FROM marked),
valid AS (SELECT * FROM checked WHERE is_valid)"""


def account_snapshot_sql(condition: str = "true") -> str:
    """Build SQL for each account's latest valid change matching ``condition``, excluding deleted accounts."""
    return f"""
    SELECT * FROM (
        SELECT * FROM valid WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY branch, account_id ORDER BY batch_seq DESC, row_pos DESC) = 1)
    WHERE marker <> 2"""


LOG_ENTRIES_CTE = "entries AS (SELECT *, hex(start_lsn) AS lsn FROM employee_log WHERE op IN ('I', 'U', 'D'))"


def employee_snapshot_sql(condition: str = "true") -> str:
    """Build SQL for the employee snapshot after applying the log entries that match ``condition``."""
    return f"""
    SELECT emp_id, emp_name, salary, lsn AS last_lsn FROM (
        SELECT * FROM entries WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY lsn DESC, seq_val DESC) = 1)
    WHERE op <> 'D'
    UNION ALL
    SELECT emp_id, emp_name, salary, NULL FROM employees
    WHERE emp_id NOT IN (SELECT emp_id FROM entries WHERE {condition})"""


PRIMARY_KEYS_CTE = """primary_keys AS (
    SELECT t.*, coalesce((
        SELECT list(c.column_name ORDER BY i.index_id, i.key_ordinal)
        FROM catalog_indexes i JOIN catalog_columns c USING (object_id, column_id)
        WHERE i.object_id = t.object_id AND i.is_primary_key), []) AS key_columns
    FROM catalog_tables t)"""
