"""DuckDB SQL queries that compute the expected results of ``jobs.planning``, for jobs with an exact result."""

# With a weekend indicator, the regression fits two parallel lines through the weekday and weekend means.
HOURLY_FORECAST = """
WITH arrivals AS (
    SELECT 'txns' AS table_name, date_trunc('hour', created_on) AS hour_start FROM txn_states WHERE run_no = 3
    UNION ALL SELECT 'payments', date_trunc('hour', created_on) FROM payments),
hours AS (
    SELECT table_name, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-08', INTERVAL 1 HOUR)) AS hour_start
    FROM (VALUES ('txns'), ('payments')) listed(table_name)),
counted AS (
    SELECT table_name, hour_start, hour(hour_start) AS hour_no, isodow(hour_start) >= 6 AS weekend,
           date_diff('day', TIMESTAMP '2024-01-01', hour_start) AS day_no, count(a.table_name) AS n
    FROM hours LEFT JOIN arrivals a USING (table_name, hour_start) GROUP BY table_name, hour_start),
means AS (
    SELECT table_name, hour_no, weekend, avg(day_no) AS mean_day, avg(n) AS mean_n
    FROM counted WHERE day_no < 60 GROUP BY ALL),
slopes AS (
    SELECT table_name, hour_no, sum((day_no - mean_day) * (n - mean_n)) / sum((day_no - mean_day) ** 2) AS slope
    FROM counted JOIN means USING (table_name, hour_no, weekend) WHERE day_no < 60 GROUP BY ALL)
SELECT table_name, hour_start, mean_n + slope * (day_no - mean_day) AS predicted_rows
FROM counted JOIN means USING (table_name, hour_no, weekend) JOIN slopes USING (table_name, hour_no)
WHERE day_no >= 60"""
