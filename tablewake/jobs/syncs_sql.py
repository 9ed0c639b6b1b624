"""DuckDB SQL queries that compute the expected results of ``jobs.syncs``."""

from tablewake.jobs.tables_sql import (
    PAYMENT_COLUMNS,
    PAYMENT_STATES_CTE,
    SOURCE_TIMESTAMPS_CTE,
    TXN_COLUMNS,
    TXN_PAYLOAD,
    format_cursor_sql,
    any_column_differs,
    latest_synced_rows_sql,
    of,
    exclusive_cursor_rows_sql,
)

AUDIT_COLUMN_BATCHES = f"""
SELECT dense_rank() OVER (ORDER BY run_no) AS batch_seq, {TXN_COLUMNS}, (modified_on IS NOT NULL)::INT AS row_marker
FROM ({exclusive_cursor_rows_sql("txn_states")})"""

CREATED_ONLY_BATCHES = f"""
WITH {PAYMENT_STATES_CTE}
SELECT dense_rank() OVER (ORDER BY run_no) AS batch_seq, {PAYMENT_COLUMNS}, 0 AS row_marker
FROM ({exclusive_cursor_rows_sql("payment_states")})"""

COMPARISON_BATCHES = f"""
WITH n AS (SELECT * FROM txn_states WHERE run_no BETWEEN 1 AND 3),
o AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM txn_states WHERE run_no IN (1, 2))
SELECT run_no::BIGINT AS batch_seq, txn_id, {of("n", TXN_PAYLOAD)},
       CASE WHEN run_no = 1 THEN NULL WHEN o.txn_id IS NULL THEN 0 WHEN n.txn_id IS NULL THEN 2 ELSE 1 END
       AS row_marker
FROM n FULL JOIN o USING (run_no, txn_id)
WHERE o.txn_id IS NULL OR n.txn_id IS NULL OR {any_column_differs("o", "n", TXN_PAYLOAD)}"""

CONDITION_BATCHES = """
WITH details AS (
    SELECT run_no, txn_id, merchant_id, amount, t.created_on, t.modified_on, merchant_name,
           m.modified_on AS merchant_modified_on, greatest(t.created_on, t.modified_on, m.modified_on) AS stamp
    FROM txn_states t JOIN merchant_states m USING (merchant_id, run_no) WHERE run_no BETWEEN 1 AND 3),
cursors AS (SELECT run_no + 1 AS run_no, max(stamp) AS saved FROM details GROUP BY details.run_no)
SELECT run_no::BIGINT AS batch_seq, txn_id, merchant_id, amount, created_on, modified_on, merchant_name,
       merchant_modified_on,
       CASE WHEN run_no = 1 THEN NULL WHEN modified_on > created_on OR merchant_modified_on > created_on THEN 1
            ELSE 0 END AS row_marker
FROM details LEFT JOIN cursors USING (run_no) WHERE saved IS NULL OR stamp >= saved"""

ONLY_INSERT_BATCHES = f"""
WITH seen AS (SELECT * FROM payments JOIN range(1, 5) syncs(batch_seq) ON first_run <= least(batch_seq, 3)),
cursors AS (SELECT batch_seq + 1 AS batch_seq, max(created_on) AS saved FROM seen GROUP BY seen.batch_seq)
SELECT batch_seq, {PAYMENT_COLUMNS}, CASE WHEN batch_seq > 1 THEN 0 END AS row_marker
FROM seen LEFT JOIN cursors USING (batch_seq) WHERE saved IS NULL OR created_on >= saved"""

# A candidate row is skipped only if it matches the replica, so the replica always holds each key's latest candidate.
LOOKBACK_BATCHES = f"""
WITH stamped AS (
    SELECT *, (SELECT max(greatest(e.created_on, e.modified_on)) FROM txn_states e
               WHERE e.run_no BETWEEN 1 AND s.run_no - 1) - INTERVAL 72 HOUR AS horizon
    FROM txn_states s WHERE run_no BETWEEN 1 AND 3),
candidates AS (
    SELECT *, lag(run_no) OVER (PARTITION BY txn_id ORDER BY run_no) AS held_run FROM stamped
    WHERE horizon IS NULL OR greatest(created_on, modified_on) >= horizon)
SELECT n.run_no::BIGINT AS batch_seq, {of("n", TXN_COLUMNS)}, 4 AS row_marker
FROM candidates n LEFT JOIN candidates o ON o.txn_id = n.txn_id AND o.run_no = n.held_run
WHERE n.run_no > 1 AND (o.txn_id IS NULL OR {any_column_differs("o", "n", TXN_PAYLOAD)})"""

STAMP_SYNCED_REPLICA = f"""
SELECT {TXN_COLUMNS}, run_no AS sent_run FROM ({latest_synced_rows_sql("txn_states", "txn_id")})"""

PAYMENT_TOTALS_PER_BATCH = f"""
WITH {PAYMENT_STATES_CTE}
SELECT dense_rank() OVER (ORDER BY run_no) AS batch_seq, currency, count(*) AS n_rows,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM ({exclusive_cursor_rows_sql("payment_states")}) GROUP BY run_no, currency"""

CURRENT_MERCHANTS = "SELECT * EXCLUDE (run_no) FROM merchant_states WHERE run_no = 3"

CURRENT_TXNS = f"SELECT {TXN_COLUMNS} FROM txn_states WHERE run_no = 3"

TABLE_LIST_PROGRESS = f"""
WITH {SOURCE_TIMESTAMPS_CTE}
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY run_no) AS batch_seq, run_no,
       count(*) - count(modified_on) AS n_inserts, count(modified_on) AS n_updates,
       max(greatest(created_on, modified_on)) AS saved_cursor
FROM ({exclusive_cursor_rows_sql("source_stamps", "e.table_name = s.table_name")})
GROUP BY table_name, run_no"""

CURSORS_PER_RUN = f"""
WITH {SOURCE_TIMESTAMPS_CTE},
expected AS (
    SELECT table_name, unnest([1, 2, 3]) AS run_no
    FROM (VALUES ('txns'), ('merchants'), ('payments')) listed(table_name)),
stamped AS (
    SELECT *, max(greatest(created_on, modified_on)) OVER (PARTITION BY table_name, run_no) AS newest
    FROM source_stamps)
SELECT table_name, run_no, count(s.run_no) AS n_rows, max(created_on) AS max_created_on,
       max(modified_on) AS max_modified_on, {format_cursor_sql("max(newest)")} AS cursor_text,
       count(*) FILTER (created_on = newest OR modified_on = newest) AS n_on_cursor
FROM expected LEFT JOIN stamped s USING (table_name, run_no) GROUP BY table_name, run_no"""
