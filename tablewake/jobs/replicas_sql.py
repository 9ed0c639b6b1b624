"""DuckDB SQL queries that compute the expected results of ``jobs.replicas``."""

from tablewake.jobs.tables_sql import (
    ACCOUNT_CHANGES_CTE,
    ACCOUNT_COLUMNS,
    ACCOUNT_PAYLOAD,
    TXN_COLUMNS,
    account_snapshot_sql,
    any_column_differs,
    latest_synced_rows_sql,
    of,
)

BATCH_STATUS = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT batch_seq, count(*) AS n_rows,
       count(*) FILTER (is_valid AND marker = 0) AS n_inserts, count(*) FILTER (is_valid AND marker = 1) AS n_updates,
       count(*) FILTER (is_valid AND marker = 2) AS n_deletes, count(*) FILTER (is_valid AND marker = 4) AS n_upserts,
       count(*) FILTER (NOT is_valid) AS n_invalid, count(DISTINCT (branch, account_id)) FILTER (is_valid) AS n_keys,
       max(modified_on) FILTER (is_valid) AS max_modified_on, max(landed_at) AS landed_at
FROM checked GROUP BY batch_seq"""

ACCOUNTS_AS_OF_BATCH = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT {ACCOUNT_COLUMNS}, batch_seq, row_pos FROM ({account_snapshot_sql("batch_seq <= 7")})"""

ACCOUNT_VERSIONS = f"""
WITH {ACCOUNT_CHANGES_CTE},
states AS (
    SELECT *, CASE WHEN marker <> 2 THEN struct_pack({ACCOUNT_PAYLOAD}) END AS state FROM valid
    QUALIFY row_number() OVER (PARTITION BY branch, account_id, batch_seq ORDER BY row_pos DESC) = 1),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY branch, account_id ORDER BY batch_seq))
SELECT {ACCOUNT_COLUMNS}, batch_seq AS from_batch,
       lead(batch_seq) OVER (PARTITION BY branch, account_id ORDER BY batch_seq) AS to_batch
FROM turns QUALIFY marker <> 2"""

ACCOUNT_CHANGE_IMAGES = f"""
WITH {ACCOUNT_CHANGES_CTE}, o AS ({account_snapshot_sql("batch_seq <= 4")}), n AS ({account_snapshot_sql()})
SELECT {of("n", ACCOUNT_COLUMNS)}, CASE WHEN o.marker IS NULL THEN 'insert' ELSE 'update_after' END AS change_type
FROM n LEFT JOIN o USING (branch, account_id) WHERE o.marker IS NULL OR {any_column_differs("o", "n", ACCOUNT_PAYLOAD)}
UNION ALL
SELECT {of("o", ACCOUNT_COLUMNS)}, CASE WHEN n.marker IS NULL THEN 'delete' ELSE 'update_before' END
FROM o LEFT JOIN n USING (branch, account_id) WHERE n.marker IS NULL OR {any_column_differs("o", "n", ACCOUNT_PAYLOAD)}"""

BATCH_EFFECTS = f"""
WITH {ACCOUNT_CHANGES_CTE},
compared AS (
    SELECT batch_seq, marker, coalesce(lag(marker) OVER history <> 2, false) AS present,
           struct_pack({ACCOUNT_PAYLOAD}) IS DISTINCT FROM lag(struct_pack({ACCOUNT_PAYLOAD})) OVER history AS altered
    FROM valid WINDOW history AS (PARTITION BY branch, account_id ORDER BY batch_seq, row_pos)),
counted AS (
    SELECT batch_seq, count(*) FILTER (marker <> 2 AND NOT present) AS n_created,
           count(*) FILTER (marker <> 2 AND present AND altered) AS n_changed,
           count(*) FILTER (marker <> 2 AND present AND NOT altered) AS n_unchanged,
           count(*) FILTER (marker = 2 AND present) AS n_removed,
           count(*) FILTER (marker = 2 AND NOT present) AS n_missed,
           count(*) FILTER (marker = 0 AND present OR marker = 1 AND NOT present) AS n_mismarked
    FROM compared GROUP BY batch_seq)
SELECT *, (sum(n_created - n_removed) OVER (ORDER BY batch_seq))::BIGINT AS replica_rows FROM counted"""

BRANCH_TOTALS_PER_BATCH = f"""
WITH {ACCOUNT_CHANGES_CTE},
deciding AS (
    SELECT b.batch_seq, branch, balance, marker
    FROM (SELECT DISTINCT batch_seq FROM account_batches) b JOIN valid v ON v.batch_seq <= b.batch_seq
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_seq, branch, account_id ORDER BY v.batch_seq DESC, row_pos DESC) = 1)
SELECT batch_seq, branch, count(*) AS n_accounts, coalesce(sum(balance), 0)::DECIMAL(24,2) AS total_balance
FROM deciding WHERE marker <> 2 GROUP BY batch_seq, branch"""

COMPACTED_BATCH = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT branch, account_id, {ACCOUNT_PAYLOAD}, CASE WHEN marker IS NULL THEN 2 ELSE 4 END AS row_marker
FROM (SELECT DISTINCT branch, account_id FROM valid WHERE batch_seq > 1)
LEFT JOIN ({account_snapshot_sql("batch_seq > 1")}) USING (branch, account_id)"""

NEWEST_BATCH_EFFECTS = f"""
WITH {ACCOUNT_CHANGES_CTE}, newest AS (SELECT max(batch_seq) FROM account_batches),
touched AS (
    SELECT branch, account_id, count(*) AS n_changes FROM valid WHERE batch_seq = (FROM newest)
    GROUP BY branch, account_id)
SELECT branch, account_id, {of("n", ACCOUNT_PAYLOAD)},
       CASE WHEN o.marker IS NULL AND n.marker IS NULL THEN 'absent' WHEN o.marker IS NULL THEN 'inserted'
            WHEN n.marker IS NULL THEN 'deleted' ELSE 'replaced' END AS effect, n_changes
FROM touched
LEFT JOIN ({account_snapshot_sql("batch_seq < (FROM newest)")}) o USING (branch, account_id)
LEFT JOIN ({account_snapshot_sql()}) n USING (branch, account_id)"""

UPSERTED_TXNS = f"""
SELECT {TXN_COLUMNS},
       CASE WHEN run_no = 1 THEN 'untouched' WHEN count(*) OVER (PARTITION BY txn_id) = 2 THEN 'replaced'
            ELSE 'inserted' END AS effect
FROM txn_states WHERE run_no = 1 OR run_no = 3 AND modified_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY run_no DESC) = 1"""

LOAD_WITH_INSERTS, LOAD_WITH_UPDATES, LOAD_WITH_DELETES = (
    f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT {ACCOUNT_COLUMNS}, batch_seq, row_pos FROM ({account_snapshot_sql(f"batch_seq <= 1 OR marker = {marker}")})"""
    for marker in (0, 1, 2)
)

REJECTED_ACCOUNT_ROWS = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT {ACCOUNT_COLUMNS}, batch_seq, row_pos, marker AS row_marker,
       CASE WHEN branch IS NULL OR account_id IS NULL THEN 'null_key' WHEN NOT is_valid THEN 'bad_marker'
            ELSE 'null_required' END AS reason
FROM checked WHERE NOT is_valid OR holder IS NULL AND marker <> 2"""

KEYLESS_APPENDS = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT batch_seq, count(*) FILTER (marker = 0) AS n_appended, count(*) - n_appended AS n_refused,
       (SELECT count(*) FROM marked e WHERE e.marker = 0 AND e.batch_seq <= m.batch_seq) AS replica_rows,
       (SELECT coalesce(sum(e.balance), 0)::DECIMAL(24,2) FROM marked e
        WHERE e.marker = 0 AND e.batch_seq <= m.batch_seq) AS replica_balance
FROM marked m GROUP BY batch_seq"""

DAILY_SPEND = f"""
SELECT t.created_on::DATE AS created_day, category, currency, count(*) AS n_txns,
       count(DISTINCT card_id) AS n_cards, sum(amount)::DECIMAL(22,2) AS total_amount
FROM ({latest_synced_rows_sql("txn_states", "txn_id")}) t
LEFT JOIN ({latest_synced_rows_sql("merchant_states", "merchant_id")}) m USING (merchant_id)
GROUP BY created_day, category, currency"""

ORPHANED_PAYMENTS = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT account_id,
       CASE WHEN account_id IN (SELECT account_id FROM valid) THEN 'deleted' ELSE 'never_landed' END AS reason,
       count(*) AS n_payments, sum(amount)::DECIMAL(22,2) AS total_amount, max(created_on) AS last_created_on
FROM payments
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM ({account_snapshot_sql()}))
GROUP BY account_id"""
