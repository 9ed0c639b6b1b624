"""DuckDB SQL queries that compute the expected results of ``jobs.projects``."""

from tablewake.jobs.tables_sql import inclusive_cursor_rows_sql

BATCHES_AFTER_RELOAD = f"""
SELECT 'txns' AS table_name, 1::BIGINT AS batch_seq, txn_id AS row_id, created_on, modified_on, NULL::INT AS row_marker
FROM txn_states WHERE run_no = 3
UNION ALL
SELECT 'merchants', run_no, merchant_id, created_on, modified_on,
       CASE WHEN run_no > 1 THEN (modified_on IS NOT NULL)::INT END
FROM ({inclusive_cursor_rows_sql("merchant_states")})"""

_PREVIOUS_RUN_CONDITION = "e.run_no = s.run_no - 1"

DELIMITED_ZONE_REPLICAS = f"""
SELECT * REPLACE (nullif(label, 'N/A') AS label) FROM (
    SELECT 'txns' AS table_name, txn_id AS row_id, memo AS label, amount, created_on, modified_on,
           run_no::BIGINT AS batch_seq
    FROM ({inclusive_cursor_rows_sql("txn_states", _PREVIOUS_RUN_CONDITION)})
    UNION ALL
    SELECT 'merchants', merchant_id, merchant_name, NULL, created_on, modified_on, run_no - 1
    FROM ({inclusive_cursor_rows_sql("(FROM merchant_states WHERE run_no > 1)", _PREVIOUS_RUN_CONDITION)}))
QUALIFY batch_seq = max(batch_seq) OVER (PARTITION BY table_name, row_id)"""
