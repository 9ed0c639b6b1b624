"""Parquet and delimited text readers that infer batch schemas and scan batches that share a schema."""

import csv
import json
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, nullif, when
from pyspark.sql.types import (
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablewake.errors import SchemaConflictError
from tablewake.functions.columns import INSERT, MARKER, RAW, column, quote_identifier
from tablewake.functions.stamps import from_epoch_micros
from tablewake.sources.files import Location
from tablewake.sources.landing import Batch
from tablewake.sources.manifest import Manifest

# Number of bits reserved for a row's index within its file or Spark partition.
ROW_BITS = 33
ROW_MASK = (1 << ROW_BITS) - 1

_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_NANOSECONDS = "nanoseconds"


def _list_batch_files(spark: SparkSession, batch: Batch) -> list[Location]:
    location = Location(spark, batch.path)
    return [location / name for name in batch.parts] if batch.is_folder else [location]


def _read_footer(file: Location) -> pq.FileMetaData:
    """Read a Parquet footer. The file ends with the metadata, its length and a four-byte magic number."""
    length = int.from_bytes(file.tail(8)[:4], "little")
    return pq.read_metadata(pa.BufferReader(file.tail(length + 8)))


class ParquetBatchReader:
    """Reads Parquet batches, including pandas output: nanosecond timestamps, null-typed columns and 64-bit markers."""

    row_index = "_metadata.row_index"
    insert_marker = f"{INSERT}"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def as_stored(self, schema: StructType) -> StructType:
        return schema

    def columns_of(self, batch: Batch) -> StructType:
        """Return the schema from the commit record, or else one footer. Spark's inference would run a job per batch."""
        if batch.receipt:
            return batch.schema
        files = _list_batch_files(self.spark, batch)
        if not files:
            return StructType()
        footer = _read_footer(files[0])
        if _SPARK_SCHEMA in (footer.metadata or {}):
            return StructType.fromJson(
                json.loads(footer.metadata[_SPARK_SCHEMA])
            ).toNullable()
        int96_cols = {
            leaf.path for leaf in footer.schema if leaf.physical_type == "INT96"
        }

        def to_spark_field(arrow_field: pa.Field) -> StructField:
            if arrow_field.name in int96_cols:
                return StructField(arrow_field.name, TimestampType())
            is_ns_timestamp = (
                pa.types.is_timestamp(arrow_field.type)
                and arrow_field.type.unit == "ns"
            )
            data_type = from_arrow_type(arrow_field.type, prefer_timestamp_ntz=True)
            return StructField(
                arrow_field.name,
                data_type,
                metadata={_NANOSECONDS: True} if is_ns_timestamp else {},
            )

        return StructType(list(map(to_spark_field, footer.schema.to_arrow_schema())))

    def scan(
        self,
        paths: list[str],
        schema: StructType,
        has_commit: bool,
        metadata_exprs: list[str],
    ) -> DataFrame:
        read_schema, select_exprs = StructType(), []
        for field in schema:
            name = quote_identifier(field.name)
            if field.dataType == NullType():
                select_exprs.append(
                    f"{'INT(NULL)' if field.name == MARKER else 'NULL'} AS {name}"
                )
            elif _NANOSECONDS in field.metadata:
                read_schema.add(field.name, LongType())
                micros = f"({name} - pmod({name}, 1000)) DIV 1000"
                select_exprs.append(
                    f"{from_epoch_micros(micros, field.dataType)} AS {name}"
                )
            else:
                read_schema.add(field)
                select_exprs.append(
                    f"try_cast({name} AS INT) AS {name}"
                    if field.name == MARKER
                    else name
                )
        return (
            self.spark.read.schema(read_schema)
            .parquet(*paths)
            .selectExpr(*select_exprs, *metadata_exprs)
        )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


class DelimitedBatchReader:
    """Reads every field as a string. Records with the wrong field count also keep their raw text in ``__raw__``."""

    # Spark never splits a multiline CSV file, so this numbers its rows in order.
    row_index = f"(monotonically_increasing_id() & {ROW_MASK})"
    insert_marker = f"'{INSERT}'"

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.dialect = manifest.dialect
        self.declared = (
            manifest.schema.names if manifest.schema else list(manifest.keys)
        )
        # Fall back to a sentinel: with an empty null token, Spark would also read quoted empty strings as null.
        self.null_token = self.dialect.null_token or "\0null\0"

    def as_stored(self, schema: StructType) -> StructType:
        return _string_schema([*schema.names, RAW])

    def columns_of(self, batch: Batch) -> StructType:
        if batch.receipt:
            return _string_schema(batch.schema.names)
        dialect = self.dialect
        lines = (
            line
            for file in _list_batch_files(self.spark, batch)
            for line in file.lines(dialect.encoding)
        )
        escape = None if dialect.escape == dialect.quote else dialect.escape
        records = csv.reader(
            lines,
            delimiter=dialect.separator,
            quotechar=dialect.quote,
            escapechar=escape,
        )
        names = next(filter(None, records), [])
        lines.close()
        if not dialect.header or not names:
            names = self.declared + [MARKER] * (len(names) > len(self.declared))
        if len(set(names)) < len(names):
            raise SchemaConflictError(f"the header of {batch.path} repeats a name")
        return _string_schema(names)

    def scan(
        self,
        paths: list[str],
        schema: StructType,
        has_commit: bool,
        metadata_exprs: list[str],
    ) -> DataFrame:
        dialect = self.dialect
        # External producers use LF or CRLF regardless of their manifest, and Spark drops rows if given the
        # wrong separator. Split their files on LF and strip any trailing CR afterwards.
        normalize_newlines = not has_commit and dialect.row_separator in ("\n", "\r\n")
        reader = self.spark.read.schema(self.as_stored(schema)).options(
            header=dialect.header,
            sep=dialect.separator,
            lineSep="\n" if normalize_newlines else dialect.row_separator,
            quote=dialect.quote,
            escape=dialect.escape,
            charToEscapeQuoteEscaping=dialect.escape,
            encoding=dialect.encoding,
            nullValue=self.null_token,
            multiLine=True,
            columnNameOfCorruptRecord=RAW,
        )
        df = reader.csv(paths).selectExpr("*", *metadata_exprs)
        if not normalize_newlines:
            return df
        last_col = column(schema.names[-1])
        stripped = nullif(
            nullif(left(last_col, F.length(last_col) - 1), lit("")),
            lit(self.null_token),
        )
        df = df.where(~column(schema.names[0]).eqNullSafe("\r"))
        return df.withColumn(
            schema.names[-1],
            when(last_col.endswith("\r"), stripped).otherwise(last_col),
        )
