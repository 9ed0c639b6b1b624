"""The manifest of a landing table: its key columns and, for delimited text, its schema and dialect."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewake.errors import DefinitionError, ManifestUnavailableError
from tablewake.functions.columns import METADATA_COLUMNS

MANIFEST_NAME = "_metadata.json"
DELIMITED_FORMAT = "DelimitedText"

# Type names that a manifest may declare. Decimals are written as Decimal(precision,scale).
MANIFEST_TYPES = {
    "String": StringType(),
    "Boolean": BooleanType(),
    "Int8": ByteType(),
    "Int16": ShortType(),
    "Int32": IntegerType(),
    "Int64": LongType(),
    "Single": FloatType(),
    "Double": DoubleType(),
    "Date": DateType(),
    "DateTime": TimestampNTZType(),
    "DateTimeOffset": TimestampType(),
    "ByteArray": BinaryType(),
}

# Maps manifest property names to Dialect fields.
DIALECT_PROPERTIES = {
    "FirstRowAsHeader": "header",
    "RowSeparator": "row_separator",
    "ColumnSeparator": "separator",
    "QuoteCharacter": "quote",
    "EscapeCharacter": "escape",
    "NullValue": "null_token",
    "Encoding": "encoding",
}


def to_spark_type(name: str) -> DataType:
    if name in MANIFEST_TYPES:
        return MANIFEST_TYPES[name]
    if decimal_match := re.fullmatch(r"Decimal\((\d+), ?(\d+)\)", name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    raise DefinitionError(f"unknown manifest type {name!r}")


def to_manifest_type(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return f"Decimal({data_type.precision},{data_type.scale})"
    for name, spark_type in MANIFEST_TYPES.items():
        if spark_type == data_type:
            return name
    raise DefinitionError(
        f"delimited text cannot hold {data_type.simpleString()}; use Parquet batches"
    )


def is_utf8(encoding: str) -> bool:
    return encoding.upper() in ("UTF-8", "UTF8")


@dataclass(frozen=True)
class Dialect:
    header: bool = True
    row_separator: str = "\r\n"
    separator: str = ","
    quote: str = '"'
    escape: str = "\\"
    null_token: str | None = None
    encoding: str = "UTF-8"


@dataclass(frozen=True)
class Manifest:
    """The metadata needed to read a landing table. Batches are Parquet unless a dialect is set."""

    keys: tuple[str, ...]
    schema: StructType | None = None
    dialect: Dialect | None = None
    extension: str = "parquet"

    @classmethod
    def delimited(
        cls,
        schema: StructType,
        keys: Sequence[str],
        dialect: Dialect = Dialect(),
        extension: str = "csv",
    ) -> "Manifest":
        """Build a delimited text manifest from the data columns of ``schema``. Only non-key columns are nullable."""
        fields = [
            StructField(field.name, field.dataType, field.name not in keys)
            for field in schema
            if field.name not in METADATA_COLUMNS
        ]
        return cls(tuple(keys), StructType(fields), dialect, extension)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        """Parse a JSON manifest. Producers write either ``KeyColumns`` or ``keyColumns``; both are accepted."""
        try:
            document = json.loads(text)
            keys = tuple(document.get("KeyColumns", document.get("keyColumns", ())))
            fields = [
                StructField(
                    entry["Name"],
                    to_spark_type(entry["DataType"]),
                    entry.get("IsNullable", False),
                )
                for entry in document.get("SchemaDefinition", {}).get("Columns", ())
            ]
            properties = document.get("FileFormatTypeProperties", {})
            settings = {
                attr: properties[name]
                for name, attr in DIALECT_PROPERTIES.items()
                if name in properties
            }
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            raise ManifestUnavailableError(f"unreadable manifest: {error!r}") from error
        schema = StructType(fields) if fields else None
        if document.get("FileFormat") != DELIMITED_FORMAT:
            return cls(keys, schema)
        return cls(
            keys, schema, Dialect(**settings), document.get("FileExtension", "csv")
        )

    def to_json(self) -> str:
        document = {"keyColumns": list(self.keys)}
        if self.schema:
            columns = [
                {
                    "Name": field.name,
                    "DataType": to_manifest_type(field.dataType),
                    "IsNullable": field.nullable,
                }
                for field in self.schema
            ]
            document["SchemaDefinition"] = {"Columns": columns}
        if self.dialect:
            document["FileFormat"] = DELIMITED_FORMAT
            document["FileExtension"] = self.extension
            document["FileFormatTypeProperties"] = {
                name: getattr(self.dialect, attr)
                for name, attr in DIALECT_PROPERTIES.items()
            }
        return json.dumps(document, indent=2)
