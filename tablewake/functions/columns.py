"""Metadata columns and markers for change rows, and helpers that handle arbitrary column names."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, MapType, StructField, StructType

from tablewake.errors import DefinitionError

# The landing format's marker column and its values.
MARKER = "__rowMarker__"
INSERT = 0
UPDATE = 1
DELETE = 2
UPSERT = 4
MARKERS = (INSERT, UPDATE, DELETE, UPSERT)

# Added by readers: a row's batch number, its position in that batch, and its rejection reason.
SEQ = "__seq__"
POS = "__pos__"
REASON = "__reason__"
RAW = "__raw__"
BATCH_ORDER = (SEQ, POS)
METADATA_COLUMNS = (MARKER, SEQ, POS, REASON, RAW)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    return col(quote_identifier(name))


def struct_of(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct. Struct comparison is field by field and null-safe."""
    return expr(f"struct({', '.join(quote_identifiers(names))})")


def any_null(names: Iterable[str]) -> Column:
    return expr(
        " OR ".join(f"{name} IS NULL" for name in quote_identifiers(names)) or "false"
    )


def comparable(field: StructField, parent: str | None = None) -> str:
    """Return SQL for a column, or a field of the struct ``parent``, in a form that supports equality comparison."""
    name = (
        f"{quote_identifier(parent)}.{quote_identifier(field.name)}"
        if parent
        else quote_identifier(field.name)
    )
    return (
        f"array_sort(map_entries({name}))"
        if isinstance(field.dataType, MapType)
        else name
    )


def hash_row(fields: Iterable[StructField]) -> Column:
    """Compute a 64-bit row hash. Spark's hash functions skip nulls, so each value is paired with its null flag."""
    hash_inputs = (f"{value} IS NULL, {value}" for value in map(comparable, fields))
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in METADATA_COLUMNS]


def payload_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the non-key data columns."""
    return [name for name in data_columns(df) if name not in keys]


def order_keys_for_grouping(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the quoted key columns, with integer data columns first to speed up grouping.

    Spark sorts on the first column alone wherever it can. In a composite key such as (region, id), the integer
    column has the higher cardinality, so it goes first.
    """
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return quote_identifiers(
        sorted(
            keys, key=lambda name: name not in integer_cols or name in METADATA_COLUMNS
        )
    )


def require_columns(df: DataFrame, names: Iterable[str], role: str) -> None:
    available_cols = df.columns
    missing_cols = [name for name in names if name not in available_cols]
    if missing_cols:
        raise DefinitionError(
            f"{role} columns {missing_cols} are not among {available_cols}"
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results as a local relation, which needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
