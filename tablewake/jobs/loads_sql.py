"""DuckDB SQL queries that compute the expected results of ``jobs.loads``."""

from tablewake.jobs.tables_sql import (
    PAYMENT_COLUMNS,
    PRIMARY_KEYS_CTE,
    SOURCE_TIMESTAMPS_CTE,
    TXN_COLUMNS,
    format_cursor_sql,
)

LOADED_TABLES = f"""
WITH {SOURCE_TIMESTAMPS_CTE}, {PRIMARY_KEYS_CTE},
listed(table_name, column_list) AS (VALUES
    ('txns', '{TXN_COLUMNS}'),
    ('merchants', 'merchant_id, merchant_name, category, created_on, modified_on'),
    ('payments', '{PAYMENT_COLUMNS}'))
SELECT l.table_name, '00000000000000000001.parquet' AS batch_name,
       coalesce((SELECT arg_min(key_columns, object_id) FROM primary_keys k
                 WHERE connection_name = 'cards' AND schema_name = 'dbo' AND k.table_name = l.table_name),
                []) AS key_columns,
       string_split(column_list, ', ') AS column_names,
       count(s.run_no) AS n_rows, min(created_on) AS min_created_on, max(created_on) AS max_created_on
FROM listed l LEFT JOIN source_stamps s ON s.table_name = l.table_name AND s.run_no = 3
GROUP BY l.table_name, column_list"""

FIRST_LOAD_WITH_CURSOR = f"""
SELECT {TXN_COLUMNS}, 1::BIGINT AS batch_seq,
       {format_cursor_sql("max(greatest(created_on, modified_on)) OVER ()")} AS saved_cursor
FROM txn_states WHERE run_no = 1"""

DELIMITED_ROUND_TRIP = """
SELECT 1::BIGINT AS batch_seq, txn_id, card_id, merchant_id, amount, nullif(currency, 'N/A') AS currency,
       nullif(txn_status, 'N/A') AS txn_status, nullif(memo, 'N/A') AS memo, created_on, modified_on,
       (modified_on IS NOT NULL)::INT AS row_marker
FROM txn_states WHERE run_no = 3"""

REPLICA_AFTER_RESTART = f"""
WITH reload AS (SELECT max(greatest(created_on, modified_on)) AS newest FROM txn_states WHERE run_no = 2)
SELECT {TXN_COLUMNS}, (run_no - 1)::BIGINT AS batch_seq
FROM txn_states
WHERE run_no = 2 OR run_no = 3 AND ((SELECT newest FROM reload) IS NULL
                                    OR greatest(created_on, modified_on) >= (SELECT newest FROM reload))
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY run_no DESC) = 1"""
