"""DuckDB SQL queries that compute the expected results of ``jobs.statements``."""

from tablewake.jobs.changelog_sql import net_changes_sql
from tablewake.jobs.tables_sql import LOG_ENTRIES_CTE, TXN_COLUMNS

OFFER_OUTCOMES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT emp_id, emp_name, salary, row_number() OVER (PARTITION BY emp_id ORDER BY lsn, seq_val) AS offer_no,
       CASE WHEN emp_id IN (SELECT emp_id FROM employees) THEN 'exists' WHEN offer_no = 1 THEN 'inserted'
            ELSE 'repeated' END AS outcome
FROM entries WHERE op = 'I'"""

EXPIRY_ENTRIES = """
SELECT 1::BIGINT AS lsn, 'U' AS op, txn_id, card_id, merchant_id, 0::DECIMAL(12,2) AS amount, currency,
       'expired' AS txn_status, t.txn_status AS memo, created_on, modified_on
FROM txn_states t WHERE run_no = 3 AND t.txn_status = 'pending' AND t.amount > 0"""

PURGE_ENTRIES = f"""
SELECT 1::BIGINT AS lsn, 'D' AS op, {TXN_COLUMNS}
FROM txn_states WHERE run_no = 3 AND created_on < TIMESTAMP '2024-01-15' AND txn_status <> 'disputed'"""

SALARY_REVISION_READINGS = f"""
WITH {LOG_ENTRIES_CTE},
hired AS (
    SELECT emp_id, emp_name, salary FROM entries WHERE op = 'I' AND emp_id NOT IN (SELECT emp_id FROM employees)
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY lsn DESC, seq_val DESC) = 1),
staff AS (SELECT emp_id, emp_name, salary FROM employees UNION ALL SELECT * FROM hired),
raised AS (SELECT emp_id, emp_name, salary + 1000 AS salary FROM staff WHERE salary < 5000),
after_raise AS (SELECT * FROM raised UNION ALL SELECT * FROM staff WHERE salary >= 5000),
logged AS (
    SELECT 1::BIGINT AS lsn, 'I' AS op, * FROM hired
    UNION ALL SELECT 2, 'U', * FROM raised
    UNION ALL SELECT 3, 'U', emp_id, emp_name || ' (revised)', 5500 FROM after_raise WHERE salary BETWEEN 5000 AND 5500
    UNION ALL SELECT 4, 'D', * FROM after_raise WHERE salary > 5900)
SELECT 'all' AS reading, * FROM logged
UNION ALL
SELECT 'net', lsn, net_op, emp_id, emp_name, salary FROM ({net_changes_sql("logged", order="lsn")})"""
