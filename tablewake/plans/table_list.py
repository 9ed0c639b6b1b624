"""Load and sync a list of source tables, each into its own landing zone folder.

Keys are fetched from the catalog in one query, and the tables are then processed as concurrent Spark jobs.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from tablewake.functions.stamps import parse_cursor
from tablewake.operators.catalog import Catalog, discover_keys
from tablewake.operators.definitions import CONDITION, MirrorSpec
from tablewake.plans.detectors import AuditStamps, FullLoad
from tablewake.plans.sync import SyncRun, request_restart, saved_cursor
from tablewake.session import run_concurrently
from tablewake.sinks.control import ControlTable
from tablewake.sources.database import Source, scan_table
from tablewake.sources.landing import LandingTable, Receipt, table_path
from tablewake.sources.ranges import ByKey

logger = logging.getLogger(__name__)

# The catalog of the source schema, or a user-supplied mapping of table names to key columns.
Keys = Catalog | Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class TableOutcome:
    """The result of a run for one table. ``receipt`` is ``None`` if there was nothing to publish."""

    name: str
    path: str
    keys: list[str]
    stamps: list[str]
    receipt: Receipt | None


def get_primary_keys(catalog: Keys, tables: Sequence[str]) -> dict[str, list[str]]:
    """Return the key columns of each named table, or an empty list for a table without a key."""
    if not isinstance(catalog, Catalog):
        return {name: list(catalog.get(name, ())) for name in tables}
    tables_df = catalog.tables.filter(col("table_name").isin(*tables))
    keys_df = discover_keys(tables_df, catalog.columns, catalog.indexes)
    keys_by_table = dict(
        keys_df.groupBy("table_name").agg(min_by("key_columns", "object_id")).collect()
    )
    return {name: keys_by_table.get(name, []) for name in tables}


def _open_run(
    spark: SparkSession,
    source: Source,
    name: str,
    path: str,
    partitioning: ByKey,
    keys_enforced: bool,
) -> SyncRun:
    """Create a table's sync run. If a stale catalog names missing keys, rows land but consumers cannot apply them."""
    source_df = scan_table(spark, source, name, partitioning)
    if missing_keys := [
        key for key in partitioning.keys if key not in source_df.columns
    ]:
        logger.warning(
            "%s lacks the key columns %s that the catalog names", name, missing_keys
        )
    max_values_fn = source.maxima(spark, f"SELECT * FROM {source.relation(name)}")
    return SyncRun(source_df, path, partitioning.keys, keys_enforced, max_values_fn)


def snapshot_tables(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str],
    root: str,
    catalog: Keys,
    audit: AuditStamps = AuditStamps(),
    reload: bool = False,
) -> list[TableOutcome]:
    """Load each table in full as batch 1, without change markers, and save the cursor for incremental syncs.

    Tables that are already loaded are skipped, so a failed run is safe to retry. Set ``reload`` to force
    a new full load.
    """

    def load(name: str, keys: list[str]) -> TableOutcome:
        path = table_path(root, name)
        if reload:
            request_restart(spark, path)
        run = _open_run(
            spark,
            source,
            name,
            path,
            ByKey(keys),
            keys_enforced=isinstance(catalog, Catalog),
        )
        timestamp_cols = audit.stamps_of(run.source)
        run.complete(FullLoad(timestamp_cols))
        return TableOutcome(
            name, path, keys, timestamp_cols, run.landing.last_receipt()
        )

    return run_concurrently(
        spark,
        (partial(load, *table) for table in get_primary_keys(catalog, tables).items()),
    )


def sync_tables(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str],
    root: str,
    catalog: Keys,
    audit: AuditStamps = AuditStamps(),
) -> list[TableOutcome]:
    """Publish each table's changes using its audit columns. The catalog is queried only for tables new to the zone."""
    manifests = {
        name: LandingTable(spark, table_path(root, name)).manifest for name in tables
    }
    new_tables = [name for name, manifest in manifests.items() if manifest is None]
    discovered_keys = get_primary_keys(catalog, new_tables) if new_tables else {}

    def sync(name: str) -> TableOutcome:
        keys = (
            discovered_keys[name]
            if name in discovered_keys
            else list(manifests[name].keys)
        )
        path = table_path(root, name)
        partitioning = ByKey(
            keys,
            [audit.created, audit.modified],
            parse_cursor(saved_cursor(spark, path)),
        )
        run = _open_run(
            spark,
            source,
            name,
            path,
            partitioning,
            name in discovered_keys and isinstance(catalog, Catalog),
        )
        return TableOutcome(
            name, path, keys, audit.stamps_of(run.source), run.complete(audit)
        )

    return run_concurrently(spark, (partial(sync, name) for name in manifests))


def register_tables(
    control: ControlTable,
    source: Source,
    loaded_tables: Sequence[TableOutcome],
    project: str,
    connection: str,
    audit: AuditStamps = AuditStamps(),
) -> DataFrame:
    """Add and return a definition for each loaded table not yet in the project, set to resume after its load."""

    def build_spec(table: TableOutcome) -> MirrorSpec:
        was_modified = f"{source.identifier(audit.modified)} IS NOT NULL"
        return MirrorSpec(
            name=table.name,
            base_query=f"SELECT * FROM {source.relation(table.name)}",
            keys=table.keys,
            stamps=table.stamps,
            mode=CONDITION,
            condition=was_modified if audit.modified in table.stamps else "1 = 0",
            connection=connection,
            next_seq=table.receipt and table.receipt.last_seq + 1,
            cursor=table.receipt and table.receipt.notes.get("cursor"),
        )

    definitions_df = control.read().filter(col("project_name") == project)
    matching_df = definitions_df.filter(
        col("query_name").isin([table.name for table in loaded_tables])
    )
    existing_names = {
        row.query_name for row in matching_df.select("query_name").distinct().collect()
    }
    return control.add_specs(
        project,
        [
            build_spec(table)
            for table in loaded_tables
            if table.name not in existing_names
        ],
    )
