"""Jobs that select the tables and keys to mirror, based on the source catalog and the control table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, size

from tablewake.jobs.tables import load, txns_at, load_full_catalog
from tablewake.operators import catalog, quality
from tablewake.operators.definitions import check_definitions
from tablewake.plans.onboarding import choose_keys, include_captured, refresh_registry
from tablewake.session import new_work_folder
from tablewake.sinks.control import ControlTable


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered primary key columns of each table across all connections."""
    return catalog.discover_keys(*load_full_catalog(spark, data_dir)).drop(
        "is_tracked_by_cdc"
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source table with its columns, selected keys and supported sync strategy."""
    tables, columns, _ = load_full_catalog(spark, data_dir)
    return catalog.build_source_inventory(
        tables, columns, load(spark, data_dir, "source_columns")
    )


def refresh_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the source column registry and report each column as added, retyped, kept or removed."""
    tables, columns, _ = load_full_catalog(spark, data_dir)
    return refresh_registry(
        tables,
        columns,
        load(spark, data_dir, "source_columns"),
        new_work_folder(spark, "registry"),
    )


def store_key_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each CDC-enabled table's primary key as its selected key and return the registry with changes flagged."""
    tables, columns, indexes = load_full_catalog(spark, data_dir)
    primary_keys = catalog.with_object_name(
        catalog.discover_keys(tables.filter("is_tracked_by_cdc"), columns, indexes)
    )
    return choose_keys(
        load(spark, data_dir, "source_columns"),
        primary_keys,
        new_work_folder(spark, "registry"),
    )


def include_captured_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register CDC-enabled tables for log-based sync in a copy of the control table and return one row per table."""
    control = ControlTable.create(
        load(spark, data_dir, "mirror_defs"), new_work_folder(spark, "control")
    )
    sources = include_captured(
        control,
        load_full_catalog(spark, data_dir),
        load(spark, data_dir, "source_columns"),
    )
    return sources.drop("schema_name", "table_name")


def validate_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's parsed column lists, validation errors and next load type (full or incremental)."""
    results = check_definitions(load(spark, data_dir, "mirror_defs"))
    return results.select(
        "def_id", "key_columns", "timestamp_columns", "problems", "next_load"
    )


def validate_keys(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = ("card_id", "created_on"),
) -> DataFrame:
    """Return null and duplicate values of a proposed transaction key, with the min and max transaction ID of each."""
    txns = txns_at(spark, data_dir, 3)
    return quality.validate_keys(
        txns, keys, first_txn_id=F.min("txn_id"), last_txn_id=F.max("txn_id")
    )


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal candidate keys for the payments table, which has no primary key."""
    keys = quality.find_candidate_keys(
        load(spark, data_dir, "payments").drop("first_run")
    )
    return keys.select(
        array_join("key_columns", ",").alias("key_columns"),
        size("key_columns").alias("n_columns"),
        "n_null_rows",
    )
