"""Keep the control database in sync with the source catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, replace, to_json

from tablewake.operators.catalog import (
    COLUMN_IDENTITY,
    Catalog,
    classify_cdc_sources,
    match_registry,
    with_key_choices,
    with_object_name,
)
from tablewake.operators.changelog import CAPTURE_TABLE_FORMAT, LogFormat
from tablewake.operators.definitions import CHANGE_LOG
from tablewake.operators.skew import number_rows
from tablewake.session import materialize
from tablewake.sinks.control import ControlTable
from tablewake.sinks.store import Store

# Name template for a CDC change table, formatted with the source table's schema and name.
CAPTURE_TABLE = '"cdc"."%s_%s_CT"'


def refresh_registry(
    tables: DataFrame, columns: DataFrame, registry: DataFrame, target: str
) -> DataFrame:
    """Save the refreshed ``registry`` and ``sources`` tables, and return the result of ``match_registry``.

    User-selected keys are preserved for columns that still exist. New columns get IDs above the previous
    registry's maximum, so the IDs of removed entries are not reused.
    """
    store = Store(tables.sparkSession, target)
    written = store.write(match_registry(tables, columns, registry))
    outcomes = store.scan(written)
    max_id = registry.agg(F.max("entry_id")).first()[0] or 0
    new_columns = outcomes.filter("outcome = 'added'").drop("entry_id")
    new_entries = number_rows(
        new_columns, [*COLUMN_IDENTITY, "data_type"], "entry_id", after=max_id
    )
    # Source columns with the same name match the same registry entry, so deduplicate them.
    existing_entries = (
        outcomes.filter("outcome IN ('kept', 'retyped')")
        .groupBy("entry_id", *COLUMN_IDENTITY, "unique_key")
        .agg(F.min("data_type").alias("data_type"))
    )
    store.save(
        registry=existing_entries.unionByName(new_entries.drop("outcome")),
        sources=with_object_name(tables).select(
            "object_id", "connection_name", "object_name", "is_tracked_by_cdc"
        ),
        last_refresh=written,
    )
    return outcomes


def choose_keys(registry: DataFrame, key_choices: DataFrame, target: str) -> DataFrame:
    """Atomically apply all key choices to ``registry`` and return the stored rows; see ``with_key_choices``."""
    store = Store(registry.sparkSession, target)
    written = store.write(with_key_choices(registry, key_choices))
    store.save(registry=written.select(*registry.columns))
    return store.scan(written)


def include_captured(
    control: ControlTable,
    catalog: Catalog,
    registry: DataFrame,
    log_format: LogFormat = CAPTURE_TABLE_FORMAT,
    log_table: str = CAPTURE_TABLE,
) -> DataFrame:
    """Add a log-based definition for every CDC-enabled table that has a key and no definition yet.

    Returns the result of ``classify_cdc_sources``. Each connection is its own project. ``log_table`` is the
    change table name template, formatted with the source table's schema and name. Each definition reads only
    its unprocessed LSN range, and fails once the log has been pruned past its saved position.
    """
    sources = materialize(classify_cdc_sources(catalog, registry, control.read()))
    names = [
        replace(part, lit('"'), lit('""')) for part in ("schema_name", "table_name")
    ]
    full_load_query = format_string('SELECT * FROM "%s"."%s"', *names)
    lsn = f'"{log_format.position}"'
    position_query = format_string(
        f"SELECT MAX({lsn}) AS new_lsn, MIN({lsn}) AS min_lsn FROM {log_table}", *names
    )
    changes_query = format_string(
        f"SELECT * FROM {log_table} WHERE {lsn} > :saved_lsn AND {lsn} <= :new_lsn",
        *names,
    )
    control.add(
        sources.filter("outcome = 'added'").select(
            col("connection_name").alias("project_name"),
            col("object_name").alias("query_name"),
            "connection_name",
            full_load_query.alias("base_query"),
            to_json("key_columns").alias("unique_keys"),
            lit("[]").alias("timestamp_keys"),
            lit(CHANGE_LOG).alias("change_detection_mode"),
            position_query.alias("query_new_lsn"),
            full_load_query.alias("query_full"),
            changes_query.alias("query_incremental"),
        )
    )
    return sources
