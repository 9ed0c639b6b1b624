"""Schemas and loaders for the card issuer's tables, each stored as ``<name>.parquet`` in one directory.

The source database was read by three sync runs. ``txn_states`` and ``merchant_states`` hold one snapshot per
run, and the append-only ``payments`` table records the first run in which each row appeared.
``account_batches`` holds the rows of one landing table's batches, and ``landing_files`` the raw files of a
delimited landing zone. ``legacy_files`` holds the files of a landing table written by another tool.
``employee_log`` is the change log of ``employees``. ``card_log`` is the CDC table for cards, and ``card_load``
is their initial load, taken during concurrent writes. The remaining tables are the control table and the catalog.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    POS,
    SEQ,
    UPDATE,
    data_columns,
    create_local_df,
)
from tablewake.operators.catalog import REGISTRY_SCHEMA, Catalog
from tablewake.operators.conform import filter_valid_changes
from tablewake.operators.definitions import DEFINITION_SCHEMA
from tablewake.sources.batches import read_batches, read_landing_parquet
from tablewake.sources.database import SparkSource
from tablewake.sources.files import escape_glob
from tablewake.sources.landing import LandingTable, Receipt
from tablewake.sources.text_zone import FILES_SCHEMA

_CARD_DDL = "card_id bigint, account_id bigint, embossed_name string, card_status string, credit_limit decimal(12,2)"
SCHEMAS = {
    "txn_states": """
        txn_id bigint, run_no int, card_id bigint, merchant_id bigint, amount decimal(12,2), currency string,
        txn_status string, memo string, created_on timestamp_ntz, modified_on timestamp_ntz""",
    "merchant_states": """
        merchant_id bigint, run_no int, merchant_name string, category string, created_on timestamp_ntz,
        modified_on timestamp_ntz""",
    "payments": """
        payment_id bigint, account_id bigint, amount decimal(12,2), currency string, pay_method string,
        created_on timestamp_ntz, first_run int""",
    "account_batches": """
        batch_seq bigint, row_pos bigint, branch string, account_id bigint, holder string,
        balance decimal(14,2), acct_status string, modified_on timestamp_ntz, risk_tier string,
        row_marker int, has_marker boolean, landed_at timestamp_ntz""",
    "landing_files": FILES_SCHEMA,
    "employees": "emp_id bigint, emp_name string, salary int",
    "employee_log": """
        start_lsn binary, seq_val bigint, op string, emp_id bigint, emp_name string, salary int,
        committed_at timestamp_ntz""",
    "card_load": _CARD_DDL,
    "card_log": f"start_lsn binary, seq_val bigint, operation int, {_CARD_DDL}",
    "legacy_files": "file_id bigint, file_name string, file_bytes binary",
    "mirror_defs": DEFINITION_SCHEMA,
    "catalog_tables": """
        object_id bigint, connection_name string, schema_name string, table_name string,
        is_tracked_by_cdc boolean""",
    "catalog_columns": "object_id bigint, column_id bigint, column_name string, data_type string",
    "catalog_indexes": """
        object_id bigint, index_id bigint, key_ordinal int, column_id bigint, is_primary_key boolean""",
    "source_columns": REGISTRY_SCHEMA,
}

RUNS = (1, 2, 3)
SOURCE_TABLES = ("txns", "merchants", "payments")
TIMESTAMP_COLUMNS = ("created_on", "modified_on")
TXN_KEY = ("txn_id",)
MERCHANT_KEY = ("merchant_id",)
EMPLOYEE_KEY = ("emp_id",)
ACCOUNT_KEY = ("branch", "account_id")
ACCOUNT_SCHEMA = (
    StructType()
    .add("branch", StringType())
    .add("account_id", LongType())
    .add("holder", StringType())
    .add("balance", DecimalType(14, 2))
    .add("acct_status", StringType())
    .add("modified_on", TimestampNTZType())
    .add("risk_tier", StringType())
)
ACCOUNT_COLUMNS = tuple(ACCOUNT_SCHEMA.names)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def txns_at(spark: SparkSession, data_dir: str, run: int) -> DataFrame:
    return load(spark, data_dir, "txn_states").filter(f"run_no = {run}").drop("run_no")


def merchants_at(spark: SparkSession, data_dir: str, run: int) -> DataFrame:
    return (
        load(spark, data_dir, "merchant_states")
        .filter(f"run_no = {run}")
        .drop("run_no")
    )


def payments_at(spark: SparkSession, data_dir: str, run: int) -> DataFrame:
    return (
        load(spark, data_dir, "payments")
        .filter(f"first_run <= {run}")
        .drop("first_run")
    )


def load_source_snapshot(spark: SparkSession, data_dir: str, run: int) -> SparkSource:
    """Load a snapshot of the source database as of the given sync run."""
    readers = (txns_at, merchants_at, payments_at)
    return SparkSource(
        {name: read(spark, data_dir, run) for name, read in zip(SOURCE_TABLES, readers)}
    )


def load_full_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(
        *(load(spark, data_dir, f"catalog_{field}") for field in Catalog._fields)
    )


def load_source_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the catalog entries for the source database."""
    return load_full_catalog(spark, data_dir).of_schema("cards", "dbo")


def to_account_changes(batches_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert a batch or streaming DataFrame of ``account_batches`` to change rows."""
    marker_expr = f"IF(has_marker, row_marker, {INSERT}) AS {MARKER}"
    return batches_df.selectExpr(
        *ACCOUNT_COLUMNS,
        *extra_columns,
        f"batch_seq AS {SEQ}",
        f"row_pos AS {POS}",
        marker_expr,
    )


def load_account_changes(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return to_account_changes(load(spark, data_dir, "account_batches"), *extra_columns)


def load_valid_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_changes(load_account_changes(spark, data_dir), ACCOUNT_KEY)


def rename_report_columns(df: DataFrame) -> DataFrame:
    """Rename the internal metadata columns to the names used in job output."""
    return df.withColumnsRenamed(
        {SEQ: "batch_seq", POS: "row_pos", MARKER: "row_marker"}
    )


def read_landed_rows(
    spark: SparkSession, path: str, schema: StructType | None = None, after_seq: int = 0
) -> DataFrame:
    """Read published rows as stored: ``batch_seq``, the data columns and the marker (null if the batch has none)."""
    landing = LandingTable(spark, path)
    batches = landing.batches(after_seq)
    df = read_batches(landing, batches, schema)
    seqs_with_marker = [batch.seq for batch in batches if MARKER in batch.schema.names]
    marker = when(col(SEQ).isin(seqs_with_marker), col(MARKER)).alias(MARKER)
    return rename_report_columns(df.select(SEQ, *data_columns(df), marker))


def count_rows_by_marker(
    spark: SparkSession, publications: dict[int, tuple[str, Receipt]]
) -> DataFrame:
    """Count each publication's landed rows by marker, in a single job that reads only the marker column."""
    marker_dfs = (
        read_landing_parquet(spark, path, commit.seq - 1, commit.last_seq).selectExpr(
            f"{publication_id}L", MARKER
        )
        for publication_id, (path, commit) in publications.items()
    )
    combined_df = reduce(
        DataFrame.union,
        marker_dfs,
        create_local_df(spark, [], f"publication bigint, {MARKER} int"),
    )
    marker_codes = {"n_inserts": INSERT, "n_updates": UPDATE, "n_deletes": DELETE}
    return combined_df.groupBy("publication").agg(
        count("*").alias("n_rows"),
        *(
            count_if(col(MARKER) == code).alias(name)
            for name, code in marker_codes.items()
        ),
    )
