"""Schema evolution: merge schemas, widen types and union DataFrames with schema drift."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from tablewake.errors import SchemaConflictError
from tablewake.functions.columns import METADATA_COLUMNS, column, quote_identifier

NEW_COLUMN_POLICIES = ("add", "ignore", "error")

_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
_MAX_DECIMAL_DIGITS = 38


def wider_type(col_name: str, old_type: DataType, new_type: DataType) -> DataType:
    """Return a lossless common type. Spark's built-in coercion would also cast strings to numbers."""
    if new_type == NullType() or old_type.simpleString() == new_type.simpleString():
        return old_type
    if old_type == NullType():
        return new_type
    for chain in _WIDENING_CHAINS:
        if old_type in chain and new_type in chain:
            return max(old_type, new_type, key=chain.index)
    if isinstance(old_type, DecimalType) and isinstance(new_type, DecimalType):
        scale = max(old_type.scale, new_type.scale)
        precision = scale + max(
            old_type.precision - old_type.scale, new_type.precision - new_type.scale
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    raise SchemaConflictError(
        f"column {col_name!r} cannot be both {old_type.simpleString()} and {new_type.simpleString()}"
    )


def merge_schemas(
    schemas: Iterable[StructType], new_column_policy: str = "add"
) -> StructType:
    """Merge schemas, keeping columns in order of first appearance.

    ``new_column_policy`` applies to data columns missing from the first schema: ``add`` keeps them,
    ``ignore`` drops them and ``error`` raises ``SchemaConflictError``.
    """
    if new_column_policy not in NEW_COLUMN_POLICIES:
        raise ValueError(
            f"new_columns must be one of {NEW_COLUMN_POLICIES}, not {new_column_policy!r}"
        )
    base_schema, *other_schemas = (schema.toNullable() for schema in schemas)
    types = {field.name: field.dataType for field in base_schema}
    for field in (field for schema in other_schemas for field in schema):
        if field.name in types:
            types[field.name] = wider_type(
                field.name, types[field.name], field.dataType
            )
        elif new_column_policy == "add" or field.name in METADATA_COLUMNS:
            types[field.name] = field.dataType
        elif new_column_policy == "error":
            raise SchemaConflictError(f"column {field.name!r} is new")
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}

    def align_column(field: StructField):
        if source_types.get(field.name) == field.dataType:
            return quote_identifier(field.name)
        value = column(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return df.select(*map(align_column, schema))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return align_to_schema(spark.range(1).limit(0).select(), schema)


def union_evolving(
    batches: Sequence[DataFrame], new_column_policy: str = "add"
) -> DataFrame:
    """Union batches whose columns may have been added, dropped, widened or reordered."""
    schema = merge_schemas((batch.schema for batch in batches), new_column_policy)
    return reduce(
        lambda acc, df: acc.union(df),
        (align_to_schema(batch, schema) for batch in batches),
    )
