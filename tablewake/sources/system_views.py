"""Read a source database's catalog from its ``sys`` views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewake.operators.catalog import Catalog
from tablewake.sources.database import Source, scan_query
from tablewake.sources.ranges import ByKey

# System views that describe tables and their keys, mapped to the columns to select from each.
SYSTEM_VIEWS = {
    "sys.schemas": "schema_id, name",
    "sys.tables": "object_id, schema_id, name, is_tracked_by_cdc",
    "sys.columns": "object_id, column_id, name, user_type_id",
    "sys.types": "user_type_id, name",
    "sys.indexes": "object_id, index_id, is_primary_key",
    "sys.index_columns": "object_id, index_id, column_id, key_ordinal",
}


def read_catalog(spark: SparkSession, source: Source, connection_name: str) -> Catalog:
    """Read one connection's tables, columns and index columns in the format ``operators.catalog`` expects."""

    def read_view(name: str) -> DataFrame:
        by_id = ByKey(SYSTEM_VIEWS[name].split(", ")[:1])
        return scan_query(
            spark,
            source,
            f"SELECT {SYSTEM_VIEWS[name]} FROM {source.relation(name)}",
            by_id,
        )

    schemas = read_view("sys.schemas").withColumnRenamed("name", "schema_name")
    types = read_view("sys.types").withColumnRenamed("name", "data_type")
    tables = (
        read_view("sys.tables")
        .join(schemas, "schema_id")
        .withColumn("connection_name", lit(connection_name))
    )
    columns = read_view("sys.columns").join(types, "user_type_id", "left")
    # Included (non-key) index columns have key_ordinal 0.
    indexes = (
        read_view("sys.index_columns")
        .filter("key_ordinal > 0")
        .join(read_view("sys.indexes"), ["object_id", "index_id"])
    )
    return Catalog(
        tables.selectExpr(
            "object_id",
            "connection_name",
            "schema_name",
            "name AS table_name",
            "is_tracked_by_cdc",
        ),
        columns.selectExpr(
            "object_id", "column_id", "name AS column_name", "data_type"
        ),
        indexes.select(
            "object_id", "index_id", "key_ordinal", "column_id", "is_primary_key"
        ),
    )
