"""DuckDB SQL queries that compute the expected results of ``jobs.catalog``."""

from tablewake.jobs.tables_sql import PAYMENT_COLUMNS, PRIMARY_KEYS_CTE

_LIVE_COLUMNS_CTE = """live AS (
    SELECT object_id, connection_name, schema_name || '.' || table_name AS object_name, column_id, column_name,
           data_type
    FROM catalog_columns JOIN catalog_tables USING (object_id))"""

_COLUMN_LISTS_CTE = f"""{_LIVE_COLUMNS_CTE},
column_lists AS (
    SELECT object_id, list(column_name ORDER BY column_id) AS names,
           list(column_name ORDER BY column_id) FILTER (unique_key) AS chosen
    FROM live
    LEFT JOIN (SELECT DISTINCT connection_name, object_name, column_name, unique_key FROM source_columns
               WHERE unique_key) USING (connection_name, object_name, column_name)
    GROUP BY object_id)"""

TABLE_KEYS = f"""
WITH {PRIMARY_KEYS_CTE} SELECT object_id, connection_name, schema_name, table_name, key_columns FROM primary_keys"""

TABLE_STRATEGIES = f"""
WITH {_COLUMN_LISTS_CTE}
SELECT object_id, connection_name, schema_name, table_name, is_tracked_by_cdc, coalesce(names, []) AS column_names,
       coalesce(chosen, []) AS chosen_keys, list_contains(column_names, 'modified_on') AS has_modified_on,
       CASE WHEN is_tracked_by_cdc THEN 'change_log'
            WHEN list_contains(column_names, 'created_on') AND has_modified_on THEN 'condition'
            WHEN list_contains(column_names, 'created_on') THEN 'only_insert'
            WHEN chosen_keys <> [] THEN 'comparation' ELSE 'full_load' END AS strategy
FROM catalog_tables LEFT JOIN column_lists USING (object_id)"""

REGISTRY_OUTCOMES = f"""
WITH {_LIVE_COLUMNS_CTE},
matched AS (
    SELECT connection_name, object_name, column_name, l.data_type, entry_id, unique_key IS TRUE AS unique_key,
           CASE WHEN entry_id IS NULL THEN 'added' WHEN e.data_type = l.data_type THEN 'kept' ELSE 'retyped' END
           AS outcome
    FROM live l LEFT JOIN source_columns e USING (connection_name, object_name, column_name)
    QUALIFY row_number() OVER (PARTITION BY object_id, column_id ORDER BY entry_id) = 1)
SELECT * FROM matched
UNION ALL
SELECT connection_name, object_name, column_name, data_type, entry_id, unique_key IS TRUE, 'removed'
FROM source_columns ANTI JOIN matched USING (entry_id)"""

CAPTURED_SOURCE_OUTCOMES = f"""
WITH {PRIMARY_KEYS_CTE}, {_COLUMN_LISTS_CTE}
SELECT object_id, connection_name, schema_name || '.' || table_name AS object_name,
       coalesce(chosen, k.key_columns) AS key_columns,
       CASE WHEN chosen IS NOT NULL THEN 'chosen' WHEN k.key_columns <> [] THEN 'primary' ELSE 'none' END
       AS key_origin,
       CASE WHEN EXISTS (FROM mirror_defs d WHERE d.connection_name = k.connection_name
                                              AND d.query_name = schema_name || '.' || table_name) THEN 'exists'
            WHEN key_origin = 'none' THEN 'no_key' ELSE 'added' END AS outcome
FROM primary_keys k LEFT JOIN column_lists USING (object_id) WHERE is_tracked_by_cdc"""


def _parse_string_array_sql(column: str) -> str:
    return f"""CASE WHEN NOT json_valid({column}) OR regexp_matches({column}, ',\\s*\\]\\s*$') THEN NULL
                WHEN json_type({column}) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type({column}, '$[*]'))
                THEN from_json({column}, '["VARCHAR"]') END"""


DEFINITION_PROBLEMS = rf"""
WITH decoded AS (
    SELECT *, change_detection_mode AS mode, {_parse_string_array_sql("unique_keys")} AS key_columns,
           {_parse_string_array_sql("timestamp_keys")} AS timestamp_columns,
           count(*) OVER (PARTITION BY project_name, query_name) AS namesakes,
           regexp_full_match(saved_cursor, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,7}})?')
               AND year(try_cast(left(saved_cursor, 10) AS DATE)) > 0 AS is_moment
    FROM mirror_defs)
SELECT def_id, key_columns, timestamp_columns,
       [problem FOR problem IN [
           CASE WHEN key_columns IS NULL THEN 'bad_keys' END,
           CASE WHEN timestamp_columns IS NULL THEN 'bad_timestamps' END,
           CASE WHEN mode NOT IN ('condition', 'only_insert', 'comparation') THEN 'unknown_mode' END,
           CASE WHEN mode IN ('condition', 'only_insert') AND timestamp_columns = [] THEN 'no_timestamps' END,
           CASE WHEN mode = 'condition' AND coalesce(trim(change_detection_code, ' '), '') = ''
                THEN 'no_condition' END,
           CASE WHEN mode = 'comparation' AND key_columns = [] THEN 'no_keys' END,
           CASE WHEN saved_cursor <> '' AND is_moment IS NOT TRUE THEN 'bad_cursor' END,
           CASE WHEN namesakes > 1 THEN 'name_clash' END] IF problem IS NOT NULL] AS problems,
       CASE WHEN coalesce(saved_cursor, '') = '' OR coalesce(next_file_sequence, 0) < 2 THEN 'full'
            ELSE 'incremental' END AS next_load
FROM decoded"""

KEY_VIOLATIONS = """
SELECT card_id, created_on,
       CASE WHEN card_id IS NULL OR created_on IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS n_rows, min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id
FROM txn_states WHERE run_no = 3
GROUP BY card_id, created_on HAVING count(*) > 1 OR card_id IS NULL OR created_on IS NULL"""

# Column sets are encoded as bitmasks, with the first column in the most significant bit to match grouping().
_COLUMN_BITS = {name: 32 >> i for i, name in enumerate(PAYMENT_COLUMNS.split(", "))}
_NULL_MASK = " + ".join(
    f"({name} IS NULL)::INT * {bit}" for name, bit in _COLUMN_BITS.items()
)
_NAMES_IN_MASK = ", ".join(
    f"CASE WHEN mask & {bit} > 0 THEN '{name}' END"
    for name, bit in _COLUMN_BITS.items()
)

MINIMAL_UNIQUE_SETS = f"""
WITH different AS (SELECT DISTINCT {PAYMENT_COLUMNS} FROM payments),
repeating AS (
    SELECT 63 - grouping({PAYMENT_COLUMNS}) FROM different GROUP BY CUBE ({PAYMENT_COLUMNS}) HAVING count(*) > 1),
unique_sets AS (SELECT mask FROM range(1, 64) masks(mask) WHERE mask NOT IN (FROM repeating))
SELECT concat_ws(',', {_NAMES_IN_MASK}) AS key_columns, bit_count(mask)::INT AS n_columns,
       (SELECT count(*) FROM different WHERE ({_NULL_MASK}) & mask > 0) AS n_null_rows
FROM unique_sets u
WHERE NOT EXISTS (FROM unique_sets smaller WHERE smaller.mask <> u.mask AND smaller.mask & u.mask = smaller.mask)"""

REGISTRY_AFTER_CHOICES = """
WITH captured AS (
    SELECT object_id, connection_name, schema_name || '.' || table_name AS object_name
    FROM catalog_tables WHERE is_tracked_by_cdc),
chosen AS (
    SELECT DISTINCT connection_name, object_name, column_name, is_primary_key
    FROM captured JOIN catalog_indexes USING (object_id) JOIN catalog_columns USING (object_id, column_id)
    WHERE is_primary_key),
flagged AS (
    SELECT *, CASE WHEN is_covered THEN coalesce(is_primary_key, false) ELSE unique_key END AS flag
    FROM source_columns
    LEFT JOIN (SELECT DISTINCT connection_name, object_name, true AS is_covered FROM captured)
        USING (connection_name, object_name)
    LEFT JOIN chosen USING (connection_name, object_name, column_name))
SELECT entry_id, connection_name, object_name, column_name, data_type, flag AS unique_key,
       CASE WHEN (flag IS TRUE) = (flagged.unique_key IS TRUE) THEN 'kept' WHEN flag THEN 'set' ELSE 'cleared' END
       AS outcome
FROM flagged"""
