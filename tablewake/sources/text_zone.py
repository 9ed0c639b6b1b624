"""Decode all delimited tables in a landing zone at once.

The input is a DataFrame with one row per file: ``folder``, ``file_name``, ``landed_at`` and ``file_text``.
Manifests are rows in the same DataFrame and are joined to their batches, so a single plan decodes any number of
folders, each with its own keys, dialect and headers.

A batch is one file, or a folder of part files named ``<batch>/<part>``. A record ends at the first unquoted LF or
CRLF. Each file must fit in a row; use ``plans.consume.apply_tables`` for zones with larger files.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    decode,
    exists,
    expr,
    from_json,
    inline_outer,
    lit,
    nullif,
    regexp_replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, StringType, TimestampType

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    MARKERS,
    POS,
    RAW,
    REASON,
    SEQ,
    create_local_df,
)
from tablewake.functions.delimited import (
    DialectPatterns,
    DialectColumns,
    decode_field,
    has_unclosed_quote,
    parse_field,
    build_patterns,
    split_fields,
    unquote,
)
from tablewake.functions.json_text import is_json_object
from tablewake.functions.stamps import to_naive_timestamp
from tablewake.operators.conform import any_of, first_reject_reason
from tablewake.session import prepare_lookup, run_concurrently, repartition_if_needed
from tablewake.sources.files import (
    BINARY_FILES,
    ListedFile,
    Location,
    escape_glob,
    url_decode_sql,
)
from tablewake.sources.formats import ROW_BITS
from tablewake.sources.landing import COMPLETION_MARKER, TABLE_FOLDER_GLOB
from tablewake.sources.manifest import DELIMITED_FORMAT, MANIFEST_NAME, Dialect, is_utf8
from tablewake.sources.zone_columns import FOLDER, KEY, Family

FILES_SCHEMA = (
    "folder string, file_name string, landed_at timestamp_ntz, file_text string"
)
IS_PART = "contains(file_name, '/')"

_BATCH_NAME = "substring_index(file_name, '/', 1)"
_BATCH_GLOB = f"{TABLE_FOLDER_GLOB}/[0-9]*"
# Part files are ordered by the first number in their name, then by Spark's per-task file counter if present.
_PART_NUMBER = """zeroifnull(try_cast(regexp_extract(file_name, '/[^0-9]*([0-9]{1,6})') AS BIGINT)) * 1000
                  + zeroifnull(try_cast(regexp_extract(file_name, '/.*[-.]c([0-9]{3})[.]') AS BIGINT))"""
_LINES_PER_BLOCK = 2000

_MANIFEST_SCHEMA = """
    KeyColumns array<string>, FileFormat string, FileExtension string,
    SchemaDefinition struct<Columns: array<struct<Name: string, DataType: string, IsNullable: boolean>>>,
    FileFormatTypeProperties struct<FirstRowAsHeader: boolean, ColumnSeparator: string, QuoteCharacter: string,
                                    EscapeCharacter: string, NullValue: string>"""


def _read_data_files(
    reader: DataFrameReader | DataStreamReader, root: str, encoding: str
) -> DataFrame:
    data_glob = (
        f"{escape_glob(root.rstrip('/'))}/{{{TABLE_FOLDER_GLOB},{_BATCH_GLOB}/[^._]*}}"
    )
    binary_files = reader.format("binaryFile").schema(BINARY_FILES).load(data_glob)
    name, parent, grandparent = (
        expr(url_decode_sql(f"split_part(_metadata.file_path, '/', -{n})"))
        for n in (1, 2, 3)
    )
    is_part = parent.rlike(r"\A[0-9]{20}\.")
    # Unlike decode(), a cast does not fail on an unexpected binary file.
    text = (
        col("content").cast("string")
        if is_utf8(encoding)
        else decode("content", encoding)
    )
    return binary_files.select(
        when(is_part, grandparent).otherwise(parent).alias("folder"),
        concat_ws("/", when(is_part, parent), name).alias("file_name"),
        to_naive_timestamp(col("modificationTime"), TimestampType()).alias("landed_at"),
        text.alias("file_text"),
    )


def _to_files_df(
    spark: SparkSession, files_with_text: Iterable[tuple[ListedFile, str]]
) -> DataFrame:
    epoch = datetime(1970, 1, 1)
    rows = (
        (*file.names[:2], epoch + timedelta(milliseconds=file.modified_at), text)
        for file, text in files_with_text
    )
    return create_local_df(spark, rows, FILES_SCHEMA)


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifests under ``root`` directly, since Spark scans skip names that start with an underscore."""
    zone = Location(spark, root)
    manifest_files = zone.find(f"{TABLE_FOLDER_GLOB}/{MANIFEST_NAME}")
    texts = run_concurrently(
        spark, ((zone / "/".join(file.names)).read_text for file in manifest_files)
    )
    return _to_files_df(spark, zip(manifest_files, texts, strict=True))


def read_zone_files(
    spark: SparkSession, root: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the files in the table folders under ``root``, including the part files of complete batch folders.

    Each complete batch folder also appears as an empty file, so it is counted even if it has no rows.
    Timestamps are in UTC.
    """
    zone = Location(spark, root)
    complete_folders = _to_files_df(
        spark,
        ((marker, "") for marker in zone.find(f"{_BATCH_GLOB}/{COMPLETION_MARKER}")),
    )
    # Spark scans skip empty files, so list them separately.
    empty_files = _to_files_df(
        spark, ((file, "") for file in zone.find(_BATCH_GLOB) if not file.size)
    )
    files = _read_data_files(spark.read, root, encoding).withColumn(
        "batch", expr(_BATCH_NAME)
    )
    complete_batches = complete_folders.selectExpr(
        "folder", "file_name AS batch", "true AS is_whole"
    )
    files = files.join(complete_batches, ["folder", "batch"], "left")
    files = files.filter(f"is_whole OR NOT {IS_PART}").select(complete_folders.columns)
    return (
        files.union(complete_folders)
        .union(empty_files)
        .union(read_manifest_files(spark, root))
    )


def stream_zone_files(
    spark: SparkSession, root: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Stream data files and part files as they arrive, excluding manifests."""
    return _read_data_files(spark.readStream, root, encoding)


def parse_zone_manifests(files: DataFrame) -> DataFrame:
    """Return parsed settings and ``manifest_at`` for each folder whose manifest is a well-formed JSON object."""
    text = col("file_text")
    # KeyColumns and keyColumns differ only in case, so one struct cannot hold both.
    parsed = files.filter(
        (col("file_name") == MANIFEST_NAME) & is_json_object(text)
    ).select(
        "folder",
        "landed_at",
        from_json(text, _MANIFEST_SCHEMA).alias("stated"),
        from_json(text, "keyColumns array<string>").alias("respelled"),
    )

    def get_format_property(name: str, default: str) -> Column:
        return coalesce(
            nullif(col(f"stated.FileFormatTypeProperties.{name}"), lit("")),
            lit(default),
        )

    dialect = DialectColumns(
        separator=get_format_property("ColumnSeparator", Dialect.separator),
        quote=get_format_property("QuoteCharacter", Dialect.quote),
        escape=get_format_property("EscapeCharacter", Dialect.escape),
        null_token=expr("nullif(stated.FileFormatTypeProperties.NullValue, '')"),
    )
    manifests = parsed.select(
        "folder",
        expr("landed_at AS manifest_at"),
        expr("coalesce(stated.KeyColumns, respelled.keyColumns) AS key_columns"),
        expr(
            "filter(coalesce(stated.SchemaDefinition.Columns, array()), c -> c.Name IS NOT NULL) AS declared"
        ),
        expr(
            f"coalesce(stated.FileExtension, IF(stated.FileFormat = '{DELIMITED_FORMAT}', 'csv', 'parquet'))"
        ).alias("extension"),
        expr(
            "stated.FileFormatTypeProperties.FirstRowAsHeader IS NOT FALSE AS has_header"
        ),
        *(value.alias(name) for name, value in dialect._asdict().items()),
    )
    patterns = build_patterns(_dialect_columns()[0])._asdict()
    return prepare_lookup(
        manifests.withColumns(
            {f"{name}_pattern": pattern for name, pattern in patterns.items()}
        )
    )


def _dialect_columns() -> tuple[DialectColumns, DialectPatterns]:
    return DialectColumns(*map(col, DialectColumns._fields)), DialectPatterns(
        *(col(f"{name}_pattern") for name in DialectPatterns._fields)
    )


def classify_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Left join files to their folder's manifest and add ``__seq__``, which is null for non-batch files."""
    is_batch = f"left(file_name, 20) RLIKE '[0-9]{{20}}' AND substring({_BATCH_NAME}, 21) = '.' || extension"
    seq = expr(f"CASE WHEN {is_batch} THEN try_cast(left(file_name, 20) AS BIGINT) END")
    return files.join(manifests, "folder", "left").withColumn(SEQ, seq)


def select_batch_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the delimited batch files with a ``header`` column listing each file's field names in order.

    Headerless files use the declared columns, plus the marker column if the first record has one extra field.
    """
    dialect, patterns = _dialect_columns()
    batches = classify_files(files, manifests).filter(
        f"{SEQ} IS NOT NULL AND extension != 'parquet'"
    )
    first_line = regexp_replace(
        substring_index("file_text", "\n", 1), r"\A\x{feff}|\r\z", ""
    )
    first_record = when(col("has_header"), first_line).otherwise(
        expr("regexp_extract(file_text, record_pattern)")
    )
    fields = split_fields(col("first"), dialect, patterns)
    declared_names = col("declared.Name")
    parsed_header = when(
        col("first") != "",
        transform(fields, lambda name: unquote(name, dialect, patterns)),
    )
    inferred_header = when(
        size(fields) == size(declared_names) + 1, array_append(declared_names, MARKER)
    ).otherwise(declared_names)
    header = when(col("has_header"), parsed_header.otherwise(array())).otherwise(
        inferred_header
    )
    return (
        batches.withColumn("first", first_record)
        .withColumn("header", header)
        .drop("first")
    )


def _extract_raw_records(batches: DataFrame, evenly: bool) -> DataFrame:
    """Explode each file into one row per record, with the record's text in ``__raw__``.

    ``__pos__`` holds the part number in its high bits and the line number, ignoring quoted newlines, in its low bits.
    If ``evenly`` is set, blocks of records are repartitioned as needed so that one large file does not cause skew.
    """
    passthrough_columns = [name for name in batches.columns if name != "file_text"]
    blocks = (
        batches.select(
            *passthrough_columns,
            expr("regexp_extract_all(file_text, record_pattern) AS lines"),
        )
        .withColumn(
            "first_no",
            expr(f"explode(sequence(1, array_size(lines), {_LINES_PER_BLOCK}))"),
        )
        .withColumn("lines", expr(f"slice(lines, first_no, {_LINES_PER_BLOCK})"))
        .withColumn(
            "first_pos", expr(f"shiftleft({_PART_NUMBER}, {ROW_BITS}) + first_no")
        )
    )
    blocks = (
        repartition_if_needed(blocks, "folder", SEQ, "first_pos") if evenly else blocks
    )
    lines = blocks.selectExpr("*", f"posexplode(lines) AS (offset, {RAW})")
    records = lines.filter(f"{RAW} != '' AND (first_no + offset > 1 OR NOT has_header)")
    return records.selectExpr(*passthrough_columns, f"first_pos + offset AS {POS}", RAW)


def split_records(batches: DataFrame, evenly: bool = True) -> DataFrame:
    """Split ``select_batch_files`` output into records with decoded ``fields``, ``is_whole`` and ``marker_text``.

    ``is_whole`` is true if the field count matches the header and all quotes are closed. Records in a file without
    a marker column are treated as inserts.
    """
    dialect, patterns = _dialect_columns()
    records = _extract_raw_records(
        batches.withColumns(
            {"marker_at": _header_index(MARKER), "width": size("header")}
        ),
        evenly,
    )

    def decode_and_validate(fields: Column) -> Column:
        has_bad_quoting = col(RAW).contains(dialect.quote) & exists(
            fields, lambda field: has_unclosed_quote(field, dialect)
        )
        values = transform(fields, lambda field: decode_field(field, dialect, patterns))
        return struct(
            values.alias("fields"),
            ((size(fields) == col("width")) & ~has_bad_quoting).alias("is_whole"),
        )

    # A generator blocks predicate pushdown, so downstream filters cannot cause a record to be split again.
    singleton_array = transform(
        array(split_fields(col(RAW), dialect, patterns)), decode_and_validate
    )
    decoded = records.select("*", inline_outer(singleton_array))
    return decoded.withColumn(
        "marker_text", expr(f"IF(marker_at < 0, '{INSERT}', get(fields, marker_at))")
    )


def _header_index(name: str) -> Column:
    return (array_position("header", lit(name)) - 1).cast("int")


def decode_records(batches: DataFrame, table_group: Family) -> DataFrame:
    """Decode a table group's records from ``select_batch_files`` output into typed rows.

    Fields are resolved by header name and validated against their folder's manifest.

    In addition to the data columns and the marker, each row has ``__folder__``, ``__seq__``, ``__pos__`` (line
    position), ``__raw__``, ``__key__`` (the values of the folder's key columns, as a string) and ``__reason__``.
    The reason is null for a valid record, and otherwise the first failed check among ``field_count``, ``bad_type``,
    ``null_key``, ``bad_marker`` and ``null_required``.
    """
    columns = list(table_group.columns.values())
    indices = range(len(columns))
    # Column metadata is computed once per file, in helper columns suffixed with the column's index.
    column_metadata = {}
    required_names = expr("filter(declared, c -> c.IsNullable IS NOT TRUE).Name")
    for n, column in enumerate(columns):
        column_metadata[f"at_{n}"] = _header_index(column.name)
        column_metadata[f"declared_{n}"] = array_contains("declared.Name", column.name)
        column_metadata[f"required_{n}"] = array_contains(required_names, column.name)
        column_metadata[f"key_{n}"] = array_contains("key_columns", column.name)
    records = (
        split_records(
            batches.filter(col("folder").isin(table_group.folders)).withColumns(
                column_metadata
            )
        )
        .withColumns({f"text_{n}": expr(f"get(fields, at_{n})") for n in indices})
        .withColumns(
            {
                f"value_{n}": parse_field(col(f"text_{n}"), columns[n].data_type)
                for n in indices
            }
        )
    )

    non_string_indices = [n for n in indices if columns[n].data_type != StringType()]
    key_indices = sorted(
        (n for n in indices if columns[n].is_key), key=lambda n: columns[n].name
    )
    marker = col("marker_text")
    reason = first_reject_reason(
        field_count=~col("is_whole"),
        bad_type=any_of(
            expr(f"declared_{n} AND text_{n} IS NOT NULL AND value_{n} IS NULL")
            for n in non_string_indices
        ),
        null_key=any_of(expr(f"key_{n} AND text_{n} IS NULL") for n in key_indices),
        bad_marker=~marker.isin(*map(str, MARKERS)).eqNullSafe(True),
        null_required=any_of(
            expr(f"required_{n} AND text_{n} IS NULL") for n in indices
        )
        & (marker != str(DELETE)),
    )
    key_values = [
        expr(f"IF(key_{n}, string(value_{n}), NULL)").alias(columns[n].name)
        for n in key_indices
    ]
    return records.select(
        col("folder").alias(FOLDER),
        *(col(f"value_{n}").alias(columns[n].label) for n in indices),
        when(
            size("key_columns") > 0,
            to_json(struct(*key_values)) if key_indices else lit(""),
        ).alias(KEY),
        SEQ,
        POS,
        RAW,
        reason.alias(REASON),
        parse_field(marker, IntegerType()).alias(MARKER),
    )
