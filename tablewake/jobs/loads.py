"""Initial load and full reload jobs for the card issuer's tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tablewake.functions.columns import MARKER, SEQ, data_columns
from tablewake.functions.json_text import parse_string_array
from tablewake.jobs.tables import (
    SOURCE_TABLES,
    TIMESTAMP_COLUMNS,
    TXN_KEY,
    load,
    load_source_snapshot,
    load_source_catalog,
    txns_at,
    rename_report_columns,
)
from tablewake.operators.markers import mark_by_modified
from tablewake.plans.detectors import FullLoad, InclusiveStamps
from tablewake.plans.sync import mirror_table, request_restart, saved_cursor, sync_table
from tablewake.plans.table_list import TableOutcome, register_tables, snapshot_tables
from tablewake.session import new_work_folder
from tablewake.sinks.control import ControlTable
from tablewake.sinks.publish import append_batch_csv
from tablewake.sources.batches import (
    read_batches,
    read_landing_csv,
    read_landing_parquet,
)
from tablewake.sources.landing import LandingTable
from tablewake.sources.manifest import Dialect, Manifest

ONBOARDING_PROJECT = "simple_mirroring"


def _describe_loads(spark: SparkSession, loaded: list[TableOutcome]) -> DataFrame:
    def summarize_table(table: TableOutcome) -> DataFrame:
        landing = LandingTable(spark, table.path)
        batches = landing.batches()
        df = read_batches(landing, batches)
        return df.agg(
            lit(table.name).alias("table_name"),
            lit(batches[0].name).alias("batch_name"),
            lit(list(landing.manifest.keys)).cast("array<string>").alias("key_columns"),
            lit(data_columns(df)).alias("column_names"),
            count("*").alias("n_rows"),
            F.min("created_on").alias("min_created_on"),
            F.max("created_on").alias("max_created_on"),
        )

    return reduce(DataFrame.union, map(summarize_table, loaded))


def full_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables as of run 3, using keys from the catalog, and return a summary per table."""
    landing_root = new_work_folder(spark, "full-load")
    source = load_source_snapshot(spark, data_dir, 3)
    catalog = load_source_catalog(spark, data_dir)
    return _describe_loads(
        spark, snapshot_tables(spark, source, SOURCE_TABLES, landing_root, catalog)
    )


def full_load_with_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run 1 transactions and return the landed rows with the cursor saved for incremental syncs."""
    landing_path = new_work_folder(spark, "first-load")
    txns = txns_at(spark, data_dir, 1)
    sync_table(
        txns, landing_path, TXN_KEY, FullLoad(TIMESTAMP_COLUMNS), keys_enforced=True
    )
    cursor = lit(saved_cursor(spark, landing_path)).cast("string").alias("saved_cursor")
    return rename_report_columns(
        read_landing_parquet(spark, landing_path).select(*txns.columns, SEQ, cursor)
    )


def full_load_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables, register a definition for each, and return the definitions with their row counts."""
    work_dir = new_work_folder(spark, "onboarding")
    source = load_source_snapshot(spark, data_dir, 1)
    control = ControlTable.create(
        load(spark, data_dir, "mirror_defs"), f"{work_dir}/control"
    )
    loaded = snapshot_tables(
        spark,
        source,
        SOURCE_TABLES,
        f"{work_dir}/landing",
        load_source_catalog(spark, data_dir),
    )
    new_definitions = register_tables(
        control, source, loaded, ONBOARDING_PROJECT, connection=ONBOARDING_PROJECT
    )
    row_counts = _describe_loads(spark, loaded).selectExpr(
        "table_name AS query_name", "n_rows"
    )
    return new_definitions.join(row_counts, "query_name").select(
        "query_name",
        "def_id",
        "project_name",
        "connection_name",
        "base_query",
        parse_string_array(col("unique_keys")).alias("key_columns"),
        "change_detection_mode",
        "active",
        "n_rows",
    )


def write_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run 3 transactions as CSV and read them back using only the manifest's schema and dialect."""
    path = new_work_folder(spark, "delimited")
    txns = txns_at(spark, data_dir, 3)
    append_batch_csv(
        mark_by_modified(txns),
        path,
        Manifest.delimited(txns.schema, TXN_KEY, Dialect(null_token="N/A")),
    )
    return rename_report_columns(
        read_landing_csv(spark, path).valid.select(SEQ, *txns.columns, MARKER)
    )


def reseed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the transactions, force a full reload at run 2, and return the rebuilt replica."""
    work_dir = new_work_folder(spark, "reseed")
    landing_path = f"{work_dir}/landing"
    replica_path = f"{work_dir}/replica"

    def mirror_run(run_no: int):
        txns = txns_at(spark, data_dir, run_no)
        return mirror_table(
            txns,
            landing_path,
            replica_path,
            TXN_KEY,
            InclusiveStamps(TIMESTAMP_COLUMNS),
            keys_enforced=True,
        )

    mirror_run(1)
    mirror_run(1)
    request_restart(spark, landing_path)
    mirror_run(2)
    return rename_report_columns(mirror_run(3).read(with_seq=True))
