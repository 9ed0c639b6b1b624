"""DuckDB SQL queries that compute the expected results of ``jobs.changelog``."""

from tablewake.jobs.changelog import (
    CONSUMER_LSNS,
    EARLIER_LSN,
    LATER_LSN,
    RETAINED_FROM,
)
from tablewake.jobs.tables_sql import LOG_ENTRIES_CTE, employee_snapshot_sql


def landing_columns(op_column: str) -> str:
    return f"""emp_id, CASE WHEN {op_column} <> 'D' THEN emp_name END AS emp_name,
       CASE WHEN {op_column} <> 'D' THEN salary END AS salary,
       CASE {op_column} WHEN 'I' THEN 0 WHEN 'U' THEN 1 ELSE 2 END AS row_marker"""


def net_changes_sql(
    relation: str, partition_by: str = "emp_id", order: str = "lsn, seq_val"
) -> str:
    """Build a query for each partition's last entry and ``net_op``, excluding rows inserted and then deleted."""
    return f"""
    SELECT *, CASE WHEN first_op = 'I' THEN 'I' WHEN op = 'D' THEN 'D' ELSE 'U' END AS net_op FROM (
        SELECT *, first_value(op) OVER history AS first_op FROM {relation}
        WINDOW history AS (PARTITION BY {partition_by} ORDER BY {order}) QUALIFY lead(op) OVER history IS NULL)
    WHERE NOT (first_op = 'I' AND op = 'D')"""


_RUN_NO = f"(lsn > '{EARLIER_LSN}')::INT + (lsn > '{LATER_LSN}')::INT"
_ENTRIES_IN_RANGE = (
    f"(SELECT * FROM entries WHERE lsn BETWEEN '{EARLIER_LSN}' AND '{LATER_LSN}')"
)

_PREVIOUS_STATE_CTE = f"""{LOG_ENTRIES_CTE},
compared AS (
    SELECT l.*, coalesce(lag(op) OVER history <> 'D', e.emp_id IS NOT NULL) AS present,
           lag(l.emp_name, 1, e.emp_name) OVER history AS old_name,
           lag(l.salary, 1, e.salary) OVER history AS old_salary
    FROM entries l LEFT JOIN employees e USING (emp_id)
    WINDOW history AS (PARTITION BY emp_id ORDER BY lsn, seq_val))"""

CONSUMER_STATES = f"""
WITH positions AS (SELECT hex(start_lsn) AS lsn FROM employee_log)
SELECT saved_lsn, (SELECT min(lsn) FROM positions) AS min_lsn, (SELECT max(lsn) FROM positions) AS max_lsn,
       count(lsn) AS n_pending, count(DISTINCT lsn) AS n_pending_txns,
       CASE WHEN saved_lsn < (SELECT min(lsn) FROM positions) THEN 'expired' WHEN count(lsn) > 0 THEN 'behind'
            ELSE 'current' END AS position_state
FROM unnest({list(CONSUMER_LSNS)}) saved(saved_lsn) LEFT JOIN positions ON lsn > saved_lsn
GROUP BY saved_lsn"""

CHANGES_IN_RANGE = f"""
WITH {LOG_ENTRIES_CTE} SELECT lsn, seq_val, op, emp_id, emp_name, salary FROM {_ENTRIES_IN_RANGE}"""

NET_CHANGES_IN_RANGE = f"""
WITH {LOG_ENTRIES_CTE} SELECT emp_id, emp_name, salary, net_op, lsn FROM ({net_changes_sql(_ENTRIES_IN_RANGE)})"""

NUMBERED_PENDING_CHANGES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY lsn, seq_val) AS row_no, {landing_columns("op")},
       (SELECT max(hex(start_lsn)) FROM employee_log) AS new_lsn
FROM entries WHERE lsn > '{LATER_LSN}'"""

CONTRADICTORY_ENTRIES = f"""
WITH {_PREVIOUS_STATE_CTE}
SELECT lsn, seq_val, emp_id, op,
       CASE WHEN op = 'I' AND present THEN 'insert_of_present'
            WHEN op = 'U' AND NOT present THEN 'update_of_absent'
            WHEN op = 'D' AND NOT present THEN 'delete_of_absent'
            WHEN op = 'D' AND (emp_name IS DISTINCT FROM old_name OR salary IS DISTINCT FROM old_salary)
            THEN 'delete_mismatch' END AS problem
FROM compared WHERE problem IS NOT NULL"""

CHANGED_VALUES = f"""
WITH {_PREVIOUS_STATE_CTE}, updates AS (SELECT * FROM compared WHERE op = 'U' AND present)
SELECT lsn, seq_val, 'emp_name' AS column_name, emp_id, committed_at, old_name AS old_value, emp_name AS new_value
FROM updates WHERE emp_name IS DISTINCT FROM old_name
UNION ALL
SELECT lsn, seq_val, 'salary', emp_id, committed_at, old_salary::VARCHAR, salary::VARCHAR
FROM updates WHERE salary IS DISTINCT FROM old_salary"""

EMPLOYEE_VERSIONS = f"""
WITH {LOG_ENTRIES_CTE},
followed AS (
    SELECT *, lead(committed_at) OVER history AS valid_to, lead(op) OVER history AS ended_by
    FROM (SELECT * FROM entries UNION ALL BY NAME SELECT * FROM employees)
    WINDOW history AS (PARTITION BY emp_id ORDER BY lsn NULLS FIRST, seq_val))
SELECT emp_id, emp_name, salary,
       row_number() OVER (PARTITION BY emp_id ORDER BY lsn NULLS FIRST, seq_val) AS version_no,
       committed_at AS valid_from, valid_to, ended_by
FROM followed WHERE op IS DISTINCT FROM 'D'"""

PRUNED_BASE = f"""
WITH {LOG_ENTRIES_CTE},
cut AS (SELECT max(hex(start_lsn)) FROM employee_log WHERE committed_at < TIMESTAMP '{RETAINED_FROM}')
SELECT emp_id, emp_name, salary,
       (SELECT count(*) FROM entries e WHERE e.emp_id = base.emp_id AND lsn <= (FROM cut)) AS n_folded
FROM ({employee_snapshot_sql("lsn <= (FROM cut)")}) base"""

NET_CHANGE_BATCHES = f"""
WITH {LOG_ENTRIES_CTE},
seen AS (SELECT *, {_RUN_NO} AS run_no FROM entries)
SELECT 1::BIGINT AS batch_seq, emp_id, emp_name, salary, NULL::INT AS row_marker FROM employees
UNION ALL
SELECT 1 + dense_rank() OVER (ORDER BY run_no), {landing_columns("net_op")}
FROM ({net_changes_sql("seen", "run_no, emp_id")})"""

LOG_DEFINITION_PROGRESS = f"""
WITH {LOG_ENTRIES_CTE},
positions AS (SELECT hex(start_lsn) AS lsn, 2 + {_RUN_NO} AS run_no FROM employee_log),
seen AS (SELECT *, 2 + {_RUN_NO} AS run_no FROM entries),
sent AS (SELECT 1 AS run_no FROM employees UNION ALL SELECT run_no FROM seen GROUP BY run_no, emp_id)
SELECT run_no, CASE WHEN run_no = 1 THEN 'full' ELSE 'incremental' END AS outcome,
       (SELECT count(*) FROM sent s WHERE s.run_no = r.run_no) AS n_rows,
       (SELECT 2 + count(DISTINCT p.run_no) FROM positions p WHERE p.run_no <= r.run_no) AS next_file_sequence,
       (SELECT coalesce(max(lsn), '00') FROM positions p WHERE p.run_no <= r.run_no) AS saved_cursor
FROM (VALUES (1), (2), (3), (4)) r(run_no)"""

CURRENT_EMPLOYEES = f"WITH {LOG_ENTRIES_CTE} {employee_snapshot_sql()}"

CATCH_UP_PROGRESS = f"""
WITH RECURSIVE {LOG_ENTRIES_CTE},
transactions AS (SELECT lsn, count(*) AS size, sum(count(*)) OVER (ORDER BY lsn) AS reached FROM entries GROUP BY lsn),
spans(round_no, taken, reached) AS (
    SELECT 0, 0::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT round_no + 1, s.reached,
           (SELECT max(t.reached) FROM transactions t
            WHERE t.reached <= s.reached + (SELECT (count(*) + 7) // 8 FROM entries) OR t.reached - size = s.reached)
    FROM spans s WHERE s.reached < (SELECT count(*) FROM entries)),
bounds AS (
    SELECT round_no, min(lsn) AS first_lsn, max(lsn) AS last_lsn, sum(size)::BIGINT AS n_changes
    FROM spans s JOIN transactions t ON t.reached > s.taken AND t.reached <= s.reached GROUP BY round_no),
states AS (
    SELECT round_no, op, lsn >= first_lsn AS is_touched
    FROM bounds JOIN (SELECT * FROM entries UNION ALL BY NAME SELECT *, '' AS lsn, 'I' AS op FROM employees)
      ON lsn <= last_lsn
    QUALIFY row_number() OVER (PARTITION BY round_no, emp_id ORDER BY lsn DESC, seq_val DESC) = 1)
SELECT bounds.*, count(*) FILTER (is_touched) AS n_keys, count(*) FILTER (op <> 'D') AS replica_rows
FROM bounds JOIN states USING (round_no) GROUP BY ALL"""
