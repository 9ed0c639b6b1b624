"""The expected results of ``jobs.cards`` in DuckDB SQL."""

from tablewake.jobs.cards import STALE_LSN
from tablewake.jobs.changelog import EARLIER_LSN, LATER_LSN

_PENDING_CTE = f"""pending AS (
    SELECT *, (2 + (hex(start_lsn) > '{LATER_LSN}')::INT)::BIGINT AS batch_seq,
           row_number() OVER (ORDER BY hex(start_lsn), seq_val, operation) AS place
    FROM card_log WHERE hex(start_lsn) > '{EARLIER_LSN}' AND operation BETWEEN 1 AND 4)"""

CURRENT_CARDS = f"""
WITH {_PENDING_CTE}
SELECT card_id, account_id, embossed_name, card_status, credit_limit, batch_seq FROM (
    FROM (FROM pending WHERE operation <> 3
          UNION ALL BY NAME SELECT *, 1::BIGINT AS batch_seq, 0 AS place, 2 AS operation FROM card_load)
    QUALIFY place = max(place) OVER (PARTITION BY card_id))
WHERE operation <> 1"""

ACTIVE_CARD_BATCHES = f"""
WITH {_PENDING_CTE},
ends AS (
    SELECT *, place = min(place) OVER card AS is_first, place = max(place) OVER card AS is_last
    FROM pending WINDOW card AS (PARTITION BY batch_seq, card_id)),
o AS (FROM ends WHERE is_first AND operation IN (1, 3) AND card_status = 'active'),
n AS (FROM ends WHERE is_last AND operation IN (2, 4) AND card_status = 'active')
SELECT batch_seq, card_id, n.account_id, n.credit_limit,
       CASE WHEN o.place IS NULL THEN 0 WHEN n.place IS NULL THEN 2 ELSE 1 END AS row_marker
FROM o FULL JOIN n USING (batch_seq, card_id)
WHERE row_marker <> 1 OR o.account_id IS DISTINCT FROM n.account_id OR o.credit_limit IS DISTINCT FROM n.credit_limit"""


def _run_progress_sql(run_no: int, log_filter: str = "true") -> str:
    """Build the CTEs that derive one run's report rows for the card definitions from those of the previous run."""
    return f"""
seen_{run_no} AS (SELECT hex(start_lsn) AS lsn, operation FROM card_log WHERE {log_filter}),
run_{run_no} AS (
    SELECT query_name, {run_no} AS run_no,
           CASE WHEN expired THEN 'expired' WHEN count(lsn) > 0 THEN 'changes' ELSE 'idle' END AS outcome,
           CASE WHEN count(lsn) > 0 THEN due END AS batch_seq, count(*) FILTER (operation = 2) AS n_inserts,
           count(*) FILTER (operation = 4) AS n_updates, count(*) FILTER (operation = 1) AS n_deletes,
           CASE WHEN count(lsn) > 0 THEN (SELECT max(lsn) FROM seen_{run_no}) ELSE saved END AS saved_lsn,
           due + (count(lsn) > 0)::INT AS next_seq
    FROM (SELECT query_name, saved_lsn AS saved, next_seq AS due,
                 saved_lsn < (SELECT min(lsn) FROM seen_{run_no}) AS expired FROM run_{run_no - 1})
    LEFT JOIN (FROM seen_{run_no} WHERE operation IN (1, 2, 4)) ON lsn > CASE WHEN NOT expired THEN saved END
    GROUP BY query_name, saved, due, expired)"""


LOG_RANGE_PROGRESS = f"""
WITH run_0(query_name, saved_lsn, next_seq) AS (
    VALUES ('cards', '{EARLIER_LSN}', 2::BIGINT), ('cards_stale', '{STALE_LSN}', 2)),
{_run_progress_sql(1, f"lsn <= '{LATER_LSN}'")}, {_run_progress_sql(2)}, {_run_progress_sql(3)}
SELECT * EXCLUDE (next_seq) FROM (FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3)
UNION ALL SELECT 'quiet', 1, 'full', 1, count(*), 0, 0, NULL FROM employees
UNION ALL SELECT 'quiet', unnest([2, 3]), 'idle', NULL, 0, 0, 0, NULL"""
