"""Jobs that read, audit and apply the delimited landing zone of the contact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewake.functions.columns import MARKER, POS, RAW, REASON, SEQ
from tablewake.jobs.tables import load
from tablewake.operators.models import flag_outliers
from tablewake.operators.schema import align_to_schema
from tablewake.operators.zone_audit import (
    audit_sequences,
    detect_header_drift,
    profile_batches,
)
from tablewake.plans.text_zone import apply_zone, read_zone, screen_zone
from tablewake.session import materialize, new_work_folder
from tablewake.sinks.replica import QUARANTINE
from tablewake.sources.text_zone import parse_zone_manifests
from tablewake.sources.zone_columns import FOLDER

_CONTACT_DDL = (
    "zona string, id int, name string, email string, seq_num string, channel string"
)
_REPORT_NAMES = {
    FOLDER: "folder",
    SEQ: "batch_seq",
    POS: "line_no",
    MARKER: "row_marker",
    REASON: "reason",
    RAW: "raw_line",
    "seqNum": "seq_num",
}


def _to_report(rows: DataFrame, schema: str) -> DataFrame:
    return align_to_schema(
        rows.withColumnsRenamed(_REPORT_NAMES), StructType.fromDDL(schema)
    )


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records whose field count matches their header, with their folder, batch and line number."""
    records_df = read_zone(load(spark, data_dir, "landing_files"))
    well_formed_df = records_df.filter(~col(REASON).eqNullSafe("field_count"))
    return _to_report(
        well_formed_df,
        f"folder string, batch_seq bigint, line_no bigint, {_CONTACT_DDL}, row_marker int",
    )


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected records separately, and return the rejects with their reason and raw text."""
    store = screen_zone(
        load(spark, data_dir, "landing_files"), new_work_folder(spark, "screened")
    )
    return store.read(QUARANTINE).withColumnsRenamed(_REPORT_NAMES)


def apply_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each folder's batches according to its manifest and return the stored replicas."""
    replicas = apply_zone(
        load(spark, data_dir, "landing_files"), new_work_folder(spark, "contacts")
    )
    return _to_report(
        replicas.read(with_seq=True), f"folder string, {_CONTACT_DDL}, batch_seq bigint"
    )


def landing_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's key columns, missing and late batches, unexpected files and next batch name."""
    files_df = load(spark, data_dir, "landing_files")
    return audit_sequences(files_df, parse_zone_manifests(files_df))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per folder and column, whether the manifest declares it and which batch headers include it."""
    files_df = load(spark, data_dir, "landing_files")
    return detect_header_drift(files_df, parse_zone_manifests(files_df))


def flag_unusual_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch's size, marker distribution and rejects, and flag outliers within each folder."""
    files_df = load(spark, data_dir, "landing_files")
    share_columns = {
        f"n_{kind}s": f"{kind}_share"
        for kind in ("insert", "update", "delete", "upsert", "reject")
    }
    profiles_df = materialize(profile_batches(files_df, parse_zone_manifests(files_df)))
    return flag_outliers(profiles_df, share_columns).withColumnsRenamed(_REPORT_NAMES)
