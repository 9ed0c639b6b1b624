"""Edge-case variants of the sample tables. All anomalies introduced here are synthetic test data."""

from pathlib import Path

from tablewake.jobs.tables import SCHEMAS
from tests.support import connect_duckdb, get_sample_data_dir

# Hot keys, missing runs and batches, negative IDs, timestamps in a daylight saving gap, and unknown codes.
_EDGE_CASE_QUERIES = {
    "txn_states": """
        SELECT * REPLACE (
            (txn_id - (SELECT median(txn_id)::BIGINT FROM txn_states)) * 3 AS txn_id,
            CASE WHEN run_no > 1 THEN created_on + to_hours(700 - 110 * run_no) END AS created_on,
            CASE WHEN run_no > 1 THEN modified_on + INTERVAL 12 DAY END AS modified_on,
            CASE WHEN txn_id % 3 > 0 THEN merchant_id END AS merchant_id,
            CASE txn_id % 40 WHEN 0 THEN e'x\\r' WHEN 1 THEN e'\\r\\n' || '\\' ELSE memo END AS memo)
        FROM txn_states""",
    "merchant_states": "FROM merchant_states WHERE run_no > 1",
    "payments": """
        SELECT * REPLACE (
            CASE WHEN hash(amount) % 3 > 0 THEN payment_id END AS payment_id,
            CASE WHEN hash(payment_id) % 3 = 0 THEN 7 ELSE account_id END AS account_id,
            CASE WHEN first_run = 2 THEN 3 WHEN hash(amount) % 50 = 1 THEN 4 ELSE first_run END AS first_run,
            CASE hash(payment_id) % 7 WHEN 0 THEN NULL WHEN 1 THEN TIMESTAMP '2024-03-10 02:30:00'
                 ELSE created_on + INTERVAL 11 DAY END AS created_on)
        FROM payments""",
    "account_batches": """
        SELECT * REPLACE (
            CASE WHEN row_pos % 3 = 0 THEN 'HOT' ELSE branch END AS branch,
            CASE WHEN row_pos % 3 = 0 THEN 7 ELSE account_id END AS account_id,
            row_pos * 1000003 - 77 AS row_pos,
            CASE WHEN batch_seq = 3 THEN 9 ELSE row_marker END AS row_marker,
            has_marker AND (batch_seq <> 7 OR row_pos % 2 = 0) AS has_marker)
        FROM account_batches WHERE batch_seq <> 9""",
    "employee_log": """
        SELECT * REPLACE (
            CASE hash(start_lsn, seq_val) % 20 WHEN 0 THEN 'u' WHEN 1 THEN 'I' WHEN 2 THEN 'D' ELSE op END AS op,
            CASE WHEN hash(salary) % 3 = 0 THEN (SELECT min(emp_id) FROM employees) ELSE emp_id END AS emp_id,
            CASE WHEN hash(salary) % 11 = 0 THEN TIMESTAMP '2024-03-10 02:30:00'
                 ELSE committed_at + to_hours((hash(emp_id) % 400)::INT) END AS committed_at,
            seq_val - 5 AS seq_val)
        FROM employee_log""",
    "card_log": """
        SELECT * REPLACE (
            CASE WHEN operation = 3 AND seq_val % 3 = 0 THEN [1, 2, 9][1 + (hash(start_lsn) % 3)::INT]
                 ELSE operation END AS operation,
            CASE WHEN hash(start_lsn, seq_val) % 3 = 0 THEN 7 ELSE card_id END AS card_id,
            CASE WHEN hash(credit_limit) % 4 > 0 THEN credit_limit END AS credit_limit)
        FROM card_log""",
    "landing_files": """
        SELECT * REPLACE (
            CASE WHEN file_name = '_metadata.json' THEN file_text ELSE
                CASE hash(folder, file_name) % 9
                    WHEN 0 THEN ''
                    WHEN 1 THEN replace(file_text, e',1\\n', e',01\\n')
                    WHEN 2 THEN replace(replace(file_text, e',2\\n', e',"2"\\n'), 'N/A', '"N/A"')
                    WHEN 3 THEN replace(file_text, 'zona', 'Zona')
                    ELSE file_text END END AS file_text)
        FROM landing_files
        UNION ALL
        SELECT folder, unnest(['00000000000000000000.csv', e'00000000000000000077.csv\\n']), landed_at, file_text
        FROM landing_files WHERE file_name = '00000000000000000002.csv'""",
    "catalog_tables": """
        FROM catalog_tables
        UNION ALL SELECT * REPLACE (object_id + 900000 AS object_id) FROM catalog_tables WHERE object_id % 3 = 1""",
    "catalog_columns": """
        SELECT * REPLACE (replace(column_name, 'merchant_id', 'shop_id') AS column_name) FROM catalog_columns
        UNION ALL
        SELECT * REPLACE (column_id + 9000 AS column_id, 'x' AS data_type) FROM catalog_columns
        WHERE column_id % 7 = 0""",
    "mirror_defs": """
        FROM mirror_defs
        UNION ALL
        SELECT d.* REPLACE (100 + n AS def_id, 'p' || n AS project_name, keys AS unique_keys, saved AS saved_cursor)
        FROM mirror_defs d JOIN (VALUES
            (1, '[1]', '2024-02-30 00:00:00'), (2, '["a",null]', '2024-02-15 24:00:00'),
            (3, '["a",]', '2024-02-15 00:00:60'), (4, '[''a'']', '2024-02-15T00:00:00.12345678'),
            (5, '["a"] x', '2024-02-15T00:00:00.'), (6, ' [ "a\\n" , "\\u00e9" ] ', e'2024-02-15 00:00:00\\n'),
            (7, 'null', '2024-03-10 02:30:00'), (8, '{}', '0000-01-01 00:00:00'), (9, '[["a"]]', '2024-02-15')
        ) odd(n, keys, saved) ON def_id = 1""",
}


def _write(output_dir: Path, queries: dict[str, str]) -> str:
    with connect_duckdb(get_sample_data_dir("sf0.001")) as connection:
        for name in SCHEMAS:
            original = connection.view(name)
            casts = ", ".join(
                f"{column}::{dtype} AS {column}"
                for column, dtype in zip(original.columns, original.types)
            )
            modified = connection.sql(queries.get(name, f"FROM {name}"))
            modified.project(casts).write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    return _write(output_dir, _EDGE_CASE_QUERIES)


def write_empty_tables(output_dir: Path) -> str:
    return _write(
        output_dir,
        {name: f"FROM {name} LIMIT 0" for name in SCHEMAS if name != "mirror_defs"},
    )
