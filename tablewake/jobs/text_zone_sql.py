"""DuckDB SQL for the expected results of ``jobs.text_zone``."""

_BATCH_FILES_CTE = r"""documents AS MATERIALIZED (
    SELECT folder, file_text::JSON AS doc FROM landing_files
    WHERE CASE WHEN file_name = '_metadata.json' AND json_valid(file_text) THEN json_type(file_text) = 'OBJECT' END),
manifests AS (
    SELECT folder, from_json(coalesce(doc->'KeyColumns', doc->'keyColumns'), '["VARCHAR"]') AS key_columns,
           from_json(doc->'$.SchemaDefinition.Columns',
                     '[{"Name": "VARCHAR", "DataType": "VARCHAR", "IsNullable": "BOOLEAN"}]') AS declared,
           doc->>'FileExtension' AS extension,
           doc->>'$.FileFormatTypeProperties.ColumnSeparator' AS sep,
           doc->>'$.FileFormatTypeProperties.QuoteCharacter' AS quo,
           doc->>'$.FileFormatTypeProperties.EscapeCharacter' AS esc,
           doc->>'$.FileFormatTypeProperties.NullValue' AS null_token
    FROM documents),
batches AS (
    SELECT *, try_cast(left(file_name, 20) AS BIGINT) AS batch_seq FROM landing_files JOIN manifests USING (folder)
    WHERE regexp_full_match(file_name, '[0-9]{20}\.' || regexp_escape(extension)) AND batch_seq IS NOT NULL)"""

_FIELDS_CTE = rf"""{_BATCH_FILES_CTE},
lines AS (
    SELECT * EXCLUDE (file_text, parts), unnest(parts) AS raw_line, generate_subscripts(parts, 1)::BIGINT AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS parts FROM batches)),
tokens AS (
    SELECT *, regexp_extract_all(raw_line || sep, format('(?s)({{1}}(?:{{2}}.|[^{{1}}{{2}}])*{{1}}|.*?){{0}}',
              regexp_escape(sep), regexp_escape(quo), regexp_escape(esc)), 1) AS raw_fields,
           format('{{1}}([{{0}}{{1}}])', regexp_escape(quo), regexp_escape(esc)) AS escaped
    FROM lines WHERE raw_line <> ''),
fielded AS MATERIALIZED (
    SELECT *, [CASE WHEN len(f) > 1 AND f[1] = quo AND f[-1] = quo THEN regexp_replace(f[2:-2], escaped, '\1', 'g')
                    ELSE nullif(f, '') END FOR f IN raw_fields] AS fields
    FROM tokens),
headers AS (SELECT folder, batch_seq, fields AS header FROM fielded WHERE line_no = 1)"""


def _get_field_sql(name_expr: str) -> str:
    return f"nullif(fields[list_position(header, {name_expr})], null_token)"


def _parse_integer_sql(text_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+') THEN try_cast({text_expr} AS INT) END"


DECODED_RECORDS_CTE = f"""{_FIELDS_CTE},
records AS (
    SELECT folder, batch_seq, line_no, raw_line, key_columns, {_get_field_sql("'zona'")} AS zona, {_get_field_sql("'id'")} AS id_text,
           {_parse_integer_sql("id_text")} AS id, {_get_field_sql("'name'")} AS name, {_get_field_sql("'email'")} AS email,
           {_get_field_sql("'seqNum'")} AS seq_num, {_get_field_sql("'channel'")} AS channel,
           CASE WHEN list_contains(header, '__rowMarker__') THEN {_get_field_sql("'__rowMarker__'")} ELSE '0' END AS marker,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN id_text IS NOT NULL AND id IS NULL THEN 'bad_type'
                WHEN list_bool_or([{_get_field_sql("k")} IS NULL FOR k IN key_columns]) THEN 'null_key'
                WHEN marker IS NULL OR marker NOT IN ('0', '1', '2', '4') THEN 'bad_marker'
                WHEN marker <> '2' AND list_bool_or(
                    [c.IsNullable IS NOT TRUE AND {_get_field_sql("c.Name")} IS NULL FOR c IN declared]) THEN 'null_required'
           END AS reason
    FROM fielded JOIN headers USING (folder, batch_seq) WHERE line_no > 1)"""

_CONTIGUOUS_BATCHES_CTE = """unbroken AS (
    SELECT folder, batch_seq FROM batches WHERE batch_seq >= 1
    QUALIFY batch_seq = row_number() OVER (PARTITION BY folder ORDER BY batch_seq))"""

VALID_RECORDS = f"""
WITH {DECODED_RECORDS_CTE}
SELECT folder, batch_seq, line_no, zona, id, name, email, seq_num, channel, {_parse_integer_sql("marker")} AS row_marker
FROM records WHERE reason IS DISTINCT FROM 'field_count'"""

REJECTED_RECORDS = f"""
WITH {DECODED_RECORDS_CTE}
SELECT folder, batch_seq, line_no, reason, raw_line FROM records WHERE reason IS NOT NULL"""

CONTACT_REPLICAS = f"""
WITH {DECODED_RECORDS_CTE}, {_CONTIGUOUS_BATCHES_CTE}
SELECT folder, zona, id, name, email, seq_num, channel, batch_seq
FROM records JOIN unbroken USING (folder, batch_seq) WHERE reason IS NULL
QUALIFY marker <> '2' AND 1 = row_number() OVER (
    PARTITION BY folder, id, CASE WHEN list_contains(key_columns, 'zona') THEN zona END
    ORDER BY batch_seq DESC, line_no DESC)"""

SEQUENCE_AUDIT = f"""
WITH {_BATCH_FILES_CTE}, {_CONTIGUOUS_BATCHES_CTE},
figures AS (
    SELECT folder, count(batch_seq) AS n_batches, coalesce(max(batch_seq), 0) AS last_seq,
           (SELECT count(*) FROM unbroken u WHERE u.folder = f.folder) AS ready_seq,
           last_seq - count(*) FILTER (batch_seq >= 1) AS n_missing,
           count(*) FILTER (EXISTS (FROM batches h WHERE h.folder = b.folder AND h.batch_seq > b.batch_seq
                                                     AND h.landed_at < b.landed_at)) AS n_late,
           count(*) FILTER (batch_seq IS NULL AND file_name <> '_metadata.json') AS n_strays,
           lpad((last_seq + 1)::VARCHAR, 20, '0') AS next_name
    FROM landing_files f LEFT JOIN batches b USING (folder, file_name) GROUP BY folder)
SELECT folder, key_columns, figures.* EXCLUDE (folder) FROM figures LEFT JOIN manifests USING (folder)"""

HEADER_DRIFT = f"""
WITH {_FIELDS_CTE},
named AS (
    SELECT folder, column_name, count(DISTINCT batch_seq) AS n_named, min(batch_seq) AS first_seq,
           max(batch_seq) AS last_seq
    FROM (SELECT folder, batch_seq, unnest(header) AS column_name FROM headers) GROUP BY folder, column_name),
stated AS (
    SELECT folder, c.Name AS column_name, c.DataType AS declared_type
    FROM (SELECT folder, unnest(declared) AS c FROM manifests))
SELECT folder, column_name, declared_type, coalesce(n_named, 0) AS n_with,
       coalesce(n_batches, 0) - n_with AS n_without, first_seq, last_seq
FROM named FULL JOIN stated USING (folder, column_name)
LEFT JOIN (SELECT folder, count(*) AS n_batches FROM batches GROUP BY folder) USING (folder)
WHERE column_name <> '__rowMarker__'"""
