"""Multi-table mirroring jobs: status reporting and restarting one table while the others keep syncing."""

import re
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tablewake.functions.columns import MARKER, SEQ
from tablewake.jobs.syncs import CARDS_PROJECT
from tablewake.jobs.tables import (
    MERCHANT_KEY,
    RUNS,
    TIMESTAMP_COLUMNS,
    TXN_KEY,
    load,
    load_source_snapshot,
    rename_report_columns,
)
from tablewake.operators.definitions import CONDITION, MirrorSpec
from tablewake.plans import status
from tablewake.plans.consume import apply_tables
from tablewake.plans.project import sync_definition, sync_project
from tablewake.plans.sync import request_restart
from tablewake.session import run_concurrently, new_work_folder
from tablewake.sinks.control import ControlTable
from tablewake.sinks.replica import Replica
from tablewake.sources.files import Location, escape_glob
from tablewake.sources.landing import LandingTable, table_path
from tablewake.sources.manifest import Dialect, Manifest

TXNS = MirrorSpec(
    "txns",
    "SELECT * FROM txns",
    TXN_KEY,
    TIMESTAMP_COLUMNS,
    CONDITION,
    "modified_on IS NOT NULL",
)
MERCHANTS = replace(
    TXNS, name="merchants", base_query="SELECT * FROM merchants", keys=MERCHANT_KEY
)


def project_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each definition's lag behind the run 3 source, or that it is disabled, unreadable or awaiting a load."""
    control = ControlTable.create(
        load(spark, data_dir, "mirror_defs"), new_work_folder(spark, "control")
    )
    return status.project_status(
        spark, control, load_source_snapshot(spark, data_dir, RUNS[-1])
    )


def _read_raw_batches(spark: SparkSession, root: str, spec: MirrorSpec) -> DataFrame:
    """Read a table's batches as plain Parquet, discovering them by file name only."""
    folder, (key,) = Location(spark, table_path(root, spec.name)), spec.keys
    reader = spark.read.schema(
        f"{key} bigint, created_on timestamp_ntz, modified_on timestamp_ntz, {MARKER} int"
    )

    def read_batch(file_name: str) -> DataFrame:
        metadata_exprs = [
            f"'{spec.name}' AS table_name",
            f"{int(file_name[:20])}L AS {SEQ}",
        ]
        batch_df = reader.parquet(escape_glob((folder / file_name).path))
        return batch_df.selectExpr(
            *metadata_exprs, f"{key} AS row_id", *TIMESTAMP_COLUMNS, MARKER
        )

    batch_files = [
        name for name in folder.names() if re.fullmatch(r"[0-9]{20}\.parquet", name)
    ]
    return reduce(DataFrame.union, map(read_batch, batch_files))


def reload_for_outside_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the transactions mirror before the project's last run and return the rows in both landing folders."""
    work_dir = new_work_folder(spark, "reload")
    root = f"{work_dir}/landing"
    control = ControlTable(spark, f"{work_dir}/control")
    definitions = control.add_specs(CARDS_PROJECT, [TXNS, MERCHANTS])
    for run in RUNS:
        if run == RUNS[-1]:
            control.restart(
                definitions.filter(definitions.query_name == TXNS.name).first().def_id
            )
        sync_project(
            spark,
            control,
            CARDS_PROJECT,
            load_source_snapshot(spark, data_dir, run),
            root,
        )
    txns, merchants = (
        _read_raw_batches(spark, root, spec) for spec in (TXNS, MERCHANTS)
    )
    return rename_report_columns(txns.union(merchants))


def mirror_delimited_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror two tables through a delimited landing zone, reload the headerless one, and return both replicas."""
    work_dir = new_work_folder(spark, "text-zone")
    landing_root = f"{work_dir}/landing"
    replica_root = f"{work_dir}/replicas"
    sources = [load_source_snapshot(spark, data_dir, run) for run in RUNS]
    for spec in (TXNS, MERCHANTS):
        dialect = Dialect(header=spec is TXNS, null_token="N/A")
        manifest = Manifest.delimited(
            sources[0].tables[spec.name].schema, spec.keys, dialect
        )
        LandingTable(spark, table_path(landing_root, spec.name)).ensure_manifest(
            manifest
        )
    for source in sources:
        if source is sources[1]:
            request_restart(spark, table_path(landing_root, MERCHANTS.name))
        run_concurrently(
            spark,
            (
                partial(sync_definition, spark, spec, source, landing_root)
                for spec in (TXNS, MERCHANTS)
            ),
        )
        apply_tables(spark, landing_root, replica_root)

    def build_report(spec: MirrorSpec, label_expr: str, amount_expr: str) -> DataFrame:
        df = Replica(spark, table_path(replica_root, spec.name)).read(with_seq=True)
        id_exprs = [f"'{spec.name}' AS table_name", f"{spec.keys[0]} AS row_id"]
        return df.selectExpr(
            *id_exprs,
            f"{label_expr} AS label",
            f"{amount_expr} AS amount",
            *TIMESTAMP_COLUMNS,
            SEQ,
        )

    return rename_report_columns(
        build_report(TXNS, "memo", "amount").union(
            build_report(MERCHANTS, "merchant_name", "NULL")
        )
    )
