"""DuckDB SQL queries that compute the expected results of ``jobs.drift``."""

from tablewake.jobs.tables_sql import (
    PAYMENT_COLUMNS,
    PAYMENT_STATES_CTE,
    TXN_PAYLOAD,
    any_column_differs,
    latest_synced_rows_sql,
    of,
)

_MERCHANT_PAYLOAD = "merchant_name, category, created_on, modified_on"


def _changed_columns(columns: str) -> str:
    cases = ", ".join(
        f"CASE WHEN {any_column_differs('o', 'n', name)} THEN '{name}' END"
        for name in columns.split(", ")
    )
    return f"[name FOR name IN [{cases}] IF name IS NOT NULL AND o.run_no IS NOT NULL AND n.run_no IS NOT NULL]"


COLUMN_CHANGE_COUNTS = "\nUNION ALL".join(f"""
SELECT runs.run_no, '{name}' AS column_name, count(n.txn_id) AS n_compared,
       count(*) FILTER (o.{name} IS DISTINCT FROM n.{name}) AS n_changed,
       count(*) FILTER (o.{name} IS NOT NULL AND n.{name} IS NULL) AS n_to_null,
       count(*) FILTER (o.{name} IS NULL AND n.{name} IS NOT NULL) AS n_from_null,
       count(*) FILTER (o.{name} IS DISTINCT FROM n.{name} AND o.modified_on IS NOT DISTINCT FROM n.modified_on)
       AS n_unstamped
FROM (VALUES (2), (3)) runs(run_no)
LEFT JOIN (txn_states n JOIN txn_states o ON o.txn_id = n.txn_id AND o.run_no = n.run_no - 1)
       ON n.run_no = runs.run_no
GROUP BY runs.run_no""" for name in TXN_PAYLOAD.split(", ") if name != "modified_on")

DIFFERING_RANGES = f"""
WITH ids AS (
    SELECT txn_id, o.txn_id AS in_replica, n.txn_id AS in_source, unnest([32768, 2048, 128, 8]) AS range_width,
           o.txn_id IS NULL OR n.txn_id IS NULL OR {any_column_differs("o", "n", TXN_PAYLOAD)} AS drifted
    FROM (FROM txn_states WHERE run_no = 2) o FULL JOIN (FROM txn_states WHERE run_no = 3) n USING (txn_id))
SELECT range_width, txn_id >> log2(range_width)::INT AS range_no,
       count(in_replica) AS replica_rows, count(in_source) AS source_rows
FROM ids GROUP BY range_width, range_no HAVING bool_or(drifted)"""

DAILY_CONTROL_TOTALS = f"""
WITH sides AS (
    SELECT created_on, currency, amount, true AS in_source FROM txn_states WHERE run_no = 3
    UNION ALL SELECT created_on, currency, amount, false FROM ({latest_synced_rows_sql("txn_states", "txn_id")}))
SELECT created_on::DATE AS created_day, currency,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS replica_rows,
       coalesce(sum(amount) FILTER (in_source), 0)::DECIMAL(22,2) AS source_amount,
       coalesce(sum(amount) FILTER (NOT in_source), 0)::DECIMAL(22,2) AS replica_amount,
       source_rows = replica_rows AND source_amount = replica_amount AS agrees
FROM sides GROUP BY created_day, currency"""

KEYLESS_COPY_COUNTS = f"""
WITH {PAYMENT_STATES_CTE},
cursors AS (SELECT run_no + 1 AS run_no, max(created_on) AS saved FROM payment_states p GROUP BY p.run_no)
SELECT {PAYMENT_COLUMNS}, count(*) FILTER (run_no = 3) AS source_copies,
       count(*) FILTER (saved IS NULL OR created_on >= saved) AS replica_copies
FROM payment_states LEFT JOIN cursors USING (run_no)
GROUP BY {PAYMENT_COLUMNS} HAVING source_copies <> replica_copies"""

REPAIR_BATCH = f"""
SELECT txn_id, {of("n", TXN_PAYLOAD)},
       CASE WHEN o.txn_id IS NULL THEN 0 WHEN n.txn_id IS NULL THEN 2 ELSE 1 END AS row_marker,
       ['missing', 'stale', 'ghost'][row_marker + 1] AS drift, {_changed_columns(TXN_PAYLOAD)} AS stale_columns
FROM ({latest_synced_rows_sql("txn_states", "txn_id")}) o FULL JOIN (FROM txn_states WHERE run_no = 3) n USING (txn_id)
WHERE o.txn_id IS NULL OR n.txn_id IS NULL OR {any_column_differs("o", "n", TXN_PAYLOAD)}"""

MERCHANT_DIFFERENCES = f"""
SELECT merchant_id, {of("n", _MERCHANT_PAYLOAD)}, {_changed_columns(_MERCHANT_PAYLOAD)} AS changed_columns,
       CASE WHEN o.run_no IS NULL THEN 0 WHEN n.run_no IS NULL THEN 2 ELSE 1 END AS row_marker
FROM (FROM merchant_states WHERE run_no = 1) o
FULL JOIN (FROM merchant_states WHERE run_no = 3) n USING (merchant_id)
WHERE o.run_no IS NULL OR n.run_no IS NULL OR {any_column_differs("o", "n", _MERCHANT_PAYLOAD)}"""

DELETED_KEYS = f"""
SELECT txn_id, {of("n", TXN_PAYLOAD)}, 2 AS row_marker
FROM (SELECT DISTINCT txn_id FROM txn_states WHERE run_no IN (1, 2)) o
LEFT JOIN (FROM txn_states WHERE run_no = 3) n USING (txn_id)
WHERE n.txn_id IS NULL"""
