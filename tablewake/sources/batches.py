"""Read the batches of a landing table as a single DataFrame of change rows.

Every row gets ``__seq__``, its batch sequence number, and ``__pos__``, which orders rows within the batch:
the high bits hold the part file number and the low bits hold the row index within that file.

Batches with the same schema share one scan. A batch without a marker column contains only inserts. Its marker
is added before the union, so that a missing column cannot be confused with a null marker.
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error, shiftright, when, zeroifnull
from pyspark.sql.types import DecimalType, DoubleType, IntegralType, StructType

from tablewake.errors import DefinitionError, MirrorError
from tablewake.functions.columns import (
    MARKER,
    POS,
    RAW,
    SEQ,
    quote_identifiers,
    column,
    data_columns,
)
from tablewake.operators.conform import ConformResult, conform_batch
from tablewake.operators.schema import (
    align_to_schema,
    empty_frame,
    merge_schemas,
    union_evolving,
)
from tablewake.session import prepare_lookup
from tablewake.sources.files import escape_glob, url_decode_sql
from tablewake.sources.formats import (
    ROW_BITS,
    ROW_MASK,
    DelimitedBatchReader,
    ParquetBatchReader,
)
from tablewake.sources.landing import Batch, LandingTable, sort_part_files

# Spark part file names consist of the task number, a fixed-length job ID and a per-task file counter.
_SPARK_PART = re.compile(r"part-[0-9]{5,6}-[0-9a-f-]{36}[-.]c[0-9]{3}\.")
_TASK = "substring_index(substring(_metadata.file_name, 6, 6), '-', 1)"
_SPARK_PART_NUMBER = (
    f"BIGINT({_TASK} || substring(_metadata.file_name, 45 + length({_TASK}), 3))"
)


def _part_number_sql(batches: Sequence[Batch]) -> str:
    """Build a SQL expression for a number that orders the part files within a batch."""
    if all(len(batch.parts or ()) <= 1 for batch in batches):
        return "0L"
    file_names = sort_part_files({name for batch in batches for name in batch.parts})
    if all(map(_SPARK_PART.match, file_names)):
        return _SPARK_PART_NUMBER
    name_literals = ", ".join(
        f"string(X'{name.encode().hex()}')" for name in file_names
    )
    return f"array_position(array({name_literals}), {url_decode_sql('_metadata.file_name')})"


def _cast_numeric_columns(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Cast doubles to their declared types. pandas stores decimals, and integer columns with nulls, as doubles."""
    double_cols = {field.name for field in df.schema if field.dataType == DoubleType()}
    for field in declared_schema:
        if field.name in double_cols and isinstance(field.dataType, IntegralType):
            value = column(field.name)
            error = raise_error(f"integer column {field.name!r} holds a fraction")
            df = df.withColumn(
                field.name,
                when(value % 1 != 0, error).otherwise(value.cast(field.dataType)),
            )
        elif field.name in double_cols and isinstance(field.dataType, DecimalType):
            df = df.withColumn(field.name, column(field.name).cast(field.dataType))
    return df


def read_batches(
    landing: LandingTable,
    batches: Sequence[Batch],
    schema: StructType | None = None,
    new_columns: str = "add",
) -> DataFrame:
    """Read the given batches as stored and union them by column name.

    ``schema`` declares the expected columns, and ``new_columns`` controls how others are handled; see
    ``merge_schemas``.
    """
    if not (batches or schema):
        raise MirrorError(
            f"{landing.root.path} has no complete batch from which to take its columns"
        )
    spark, manifest = landing.spark, landing.manifest
    reader = (
        DelimitedBatchReader(spark, manifest)
        if manifest.dialect
        else ParquetBatchReader(spark)
    )
    groups = defaultdict(list)
    for batch in batches:
        groups[
            reader.columns_of(batch), batch.is_folder, batch.receipt is not None
        ].append(batch)

    scans = []
    for (batch_schema, is_folder, has_commit), group in groups.items():
        seq_from_path = f"BIGINT(left(substring_index(_metadata.file_path, '/', {-2 if is_folder else -1}), 20))"
        metadata_exprs = [
            f"{seq_from_path if len(group) > 1 else f'{group[0].seq}L'} AS {SEQ}",
            f"shiftleft({_part_number_sql(group)}, {ROW_BITS}) + {reader.row_index} AS {POS}",
        ]
        if MARKER not in batch_schema.names:
            metadata_exprs.append(f"{reader.insert_marker} AS {MARKER}")
        scan = reader.scan(
            [escape_glob(batch.path) for batch in group],
            batch_schema,
            has_commit,
            metadata_exprs,
        )
        scans.append(_cast_numeric_columns(scan, schema) if schema else scan)

    expected_schemas = [reader.as_stored(schema)] if schema else []
    if not scans:
        metadata_exprs = [
            f"0L AS {SEQ}",
            f"0L AS {POS}",
            f"{reader.insert_marker} AS {MARKER}",
        ]
        scans.append(
            empty_frame(spark, *expected_schemas).selectExpr("*", *metadata_exprs)
        )
    merged_schema = merge_schemas(
        [*expected_schemas, *(scan.schema for scan in scans)], new_columns
    )
    df = union_evolving([align_to_schema(scan, merged_schema) for scan in scans])
    return df.select(
        *quote_identifiers(data_columns(df)),
        *([RAW] if manifest.dialect else []),
        SEQ,
        POS,
        MARKER,
    )


def _read_range(
    landing: LandingTable,
    after_seq: int,
    upto_seq: int | None,
    schema: StructType | None,
) -> DataFrame:
    batches = landing.batches(after_seq, upto_seq)
    if batches or schema:
        return read_batches(landing, batches, schema)
    return read_batches(landing, landing.batches()[-1:]).limit(0)


def read_landing_parquet(
    spark: SparkSession,
    path: str,
    after_seq: int = 0,
    upto_seq: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read all rows, valid or not, from the complete Parquet batches in a range. No other batch is scanned.

    The columns of ``schema`` come first and are included even if no batch contains them.
    """
    landing = LandingTable(spark, path)
    if landing.required_manifest.dialect:
        raise DefinitionError(f"{path} holds delimited text, not Parquet")
    return _read_range(landing, after_seq, upto_seq, schema)


def read_landing_csv(
    spark: SparkSession, path: str, after_seq: int = 0, upto_seq: int | None = None
) -> ConformResult:
    """Read a range of delimited batches, casting each record to the manifest schema or rejecting it with a reason."""
    landing = LandingTable(spark, path)
    manifest = landing.required_manifest
    if not manifest.dialect:
        raise DefinitionError(f"{path} holds Parquet, not delimited text")
    return conform_batch(
        _read_range(landing, after_seq, upto_seq, manifest.schema), manifest
    )


def with_row_numbers(changes: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number within each batch, without sorting rows. Requires unfiltered Parquet batches.

    The row number is the row's position in its file plus the row counts of the preceding files. The window
    runs only over the per-file counts, and no file contains more rows than a single task wrote.
    """
    indexed_df = changes.withColumn("__file__", shiftright(POS, ROW_BITS))
    preceding_files = (
        Window.partitionBy(SEQ)
        .orderBy("__file__")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_counts = indexed_df.groupBy(SEQ, "__file__").count()
    offsets = row_counts.select(
        SEQ,
        "__file__",
        zeroifnull(F.sum("count").over(preceding_files)).alias("__offset__"),
    )
    row_number = expr(f"__offset__ + ({POS} & {ROW_MASK}) + 1")
    joined_df = indexed_df.join(prepare_lookup(offsets), [SEQ, "__file__"], "left")
    return joined_df.select(
        *quote_identifiers(changes.columns), row_number.alias(output_col)
    )
