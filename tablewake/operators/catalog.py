"""The catalog of all source connections: keys, sync strategies and the column registry.

The inputs are these relations:

- tables: object_id, connection_name, schema_name, table_name, is_tracked_by_cdc
- columns: object_id, column_id, column_name, data_type
- indexes: object_id, index_id, key_ordinal, column_id, is_primary_key
- registry: entry_id, connection_name, object_name, column_name, data_type, unique_key

The registry is the control database's column list, in which users flag key columns. All tables are processed
in one pass, and names must match exactly. Only per-table column names are collected into arrays.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    expr,
    size,
    when,
)

from tablewake.operators.definitions import (
    CHANGE_LOG,
    COMPARISON,
    CONDITION,
    ONLY_INSERT,
)

COLUMN_IDENTITY = ["connection_name", "object_name", "column_name"]
REGISTRY_SCHEMA = """
    entry_id bigint, connection_name string, object_name string, column_name string, data_type string,
    unique_key boolean"""


class Catalog(NamedTuple):
    tables: DataFrame
    columns: DataFrame
    indexes: DataFrame

    def of_schema(self, connection: str, schema: str) -> "Catalog":
        in_schema = (col("connection_name") == connection) & (
            col("schema_name") == schema
        )
        return self._replace(tables=self.tables.filter(in_schema))


def with_object_name(tables: DataFrame) -> DataFrame:
    return tables.withColumn("object_name", concat_ws(".", "schema_name", "table_name"))


def _collect_ordered_column_names(order_by: str, where: str = "true") -> Column:
    return expr(
        f"sort_array(collect_list(IF({where}, struct({order_by}, column_name), NULL))).column_name"
    )


def _join_column_lists(tables: DataFrame, column_lists: DataFrame) -> DataFrame:
    empty_if_missing = (
        f"coalesce({name}, array()) AS {name}" for name in column_lists.columns[1:]
    )
    return tables.join(column_lists, "object_id", "left").selectExpr(
        *tables.columns, *empty_if_missing
    )


def _get_live_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    return columns.join(
        with_object_name(tables).select("object_id", "connection_name", "object_name"),
        "object_id",
    )


def discover_keys(
    tables: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Add ``key_columns``: each table's primary key columns in key order, or an empty array if it has none."""
    pk_columns = indexes.filter("is_primary_key").join(
        columns, ["object_id", "column_id"]
    )
    keys = pk_columns.groupBy("object_id").agg(
        _collect_ordered_column_names("index_id, key_ordinal").alias("key_columns")
    )
    return _join_column_lists(tables, keys)


def build_source_inventory(
    tables: DataFrame,
    columns: DataFrame,
    registry: DataFrame,
    created_col: str = "created_on",
    modified_col: str = "modified_on",
) -> DataFrame:
    """Add ``column_names``, ``chosen_keys``, ``has_modified_on`` and the preferred sync ``strategy`` to each table.

    In order of preference: a change log captures all changes, audit columns capture most, and snapshot
    comparison requires a full scan. Tables that support none of these fall back to a full load.
    """
    flagged_keys = (
        registry.filter("unique_key").select(*COLUMN_IDENTITY, "unique_key").distinct()
    )
    column_lists = (
        _get_live_columns(tables, columns)
        .join(flagged_keys, COLUMN_IDENTITY, "left")
        .groupBy("object_id")
        .agg(
            _collect_ordered_column_names("column_id").alias("column_names"),
            _collect_ordered_column_names("column_id", where="unique_key").alias(
                "chosen_keys"
            ),
        )
    )
    has_created, has_modified = (
        array_contains("column_names", name) for name in (created_col, modified_col)
    )
    strategy = (
        when(col("is_tracked_by_cdc"), CHANGE_LOG)
        .when(has_created & has_modified, CONDITION)
        .when(has_created, ONLY_INSERT)
        .when(size("chosen_keys") > 0, COMPARISON)
        .otherwise("full_load")
    )
    return _join_column_lists(tables, column_lists).withColumns(
        {"has_modified_on": has_modified, "strategy": strategy}
    )


def classify_cdc_sources(
    catalog: Catalog, registry: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return each CDC-enabled table with the ``key_columns`` to mirror it on and its registration outcome.

    ``key_origin`` is ``chosen``, ``primary`` or ``none``. ``outcome`` is ``exists`` if a definition already
    has the table's name, ``no_key`` if there is no key to merge its changes on, and otherwise ``added``.
    """
    keyed_tables = discover_keys(
        catalog.tables.filter("is_tracked_by_cdc"), catalog.columns, catalog.indexes
    )
    inventory = build_source_inventory(
        catalog.tables.filter("is_tracked_by_cdc"), catalog.columns, registry
    )
    defined_tables = definitions.selectExpr(
        "connection_name", "query_name AS object_name", "true AS defined"
    ).distinct()
    sources = with_object_name(
        keyed_tables.join(inventory.select("object_id", "chosen_keys"), "object_id")
    )
    return sources.join(
        defined_tables, ["connection_name", "object_name"], "left"
    ).selectExpr(
        "object_id",
        "connection_name",
        "schema_name",
        "table_name",
        "object_name",
        "IF(size(chosen_keys) > 0, chosen_keys, key_columns) AS key_columns",
        """CASE WHEN size(chosen_keys) > 0 THEN 'chosen' WHEN size(key_columns) > 0 THEN 'primary'
                ELSE 'none' END AS key_origin""",
        "CASE WHEN defined THEN 'exists' WHEN key_origin = 'none' THEN 'no_key' ELSE 'added' END AS outcome",
    )


def match_registry(
    tables: DataFrame, columns: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return a registry row with an ``outcome`` for every live source column and every unmatched entry.

    A live column is ``added``, ``retyped`` or ``kept``, and inherits the ID and key flag of its oldest
    entry. All other entries, including duplicates, are ``removed``.
    """
    oldest_entries = registry.groupBy(*COLUMN_IDENTITY).agg(
        expr("min_by(struct(entry_id, data_type, unique_key), entry_id) AS entry")
    )
    matches = _get_live_columns(tables, columns).join(
        oldest_entries, COLUMN_IDENTITY, "left"
    )
    live_entries = matches.selectExpr(
        *COLUMN_IDENTITY,
        "data_type",
        "entry.entry_id",
        "entry.unique_key IS TRUE AS unique_key",
        """CASE WHEN entry IS NULL THEN 'added' WHEN entry.data_type = data_type THEN 'kept'
                ELSE 'retyped' END AS outcome""",
    )
    removed_entries = registry.join(
        live_entries.select("entry_id"), "entry_id", "left_anti"
    ).selectExpr(
        *COLUMN_IDENTITY,
        "data_type",
        "entry_id",
        "unique_key IS TRUE AS unique_key",
        "'removed' AS outcome",
    )
    return live_entries.union(removed_entries)


def with_key_choices(registry: DataFrame, choices: DataFrame) -> DataFrame:
    """Apply user-selected keys to the registry and add an ``outcome``: ``set``, ``cleared`` or ``kept``.

    A choice has ``connection_name``, ``object_name`` and a ``key_columns`` array. It overwrites all key flags of that
    table, so an empty array clears them. Choices for the same table are merged, and other tables keep their flags.
    """
    join_keys = COLUMN_IDENTITY[:2]
    key_names = choices.select(*join_keys, explode_outer("key_columns").alias("name"))
    chosen_keys = key_names.groupBy(*join_keys).agg(collect_set("name").alias("chosen"))
    is_key = expr(
        "IF(chosen IS NULL, unique_key, array_contains(chosen, column_name) IS TRUE)"
    )
    was_key = expr("unique_key IS TRUE")
    outcome = (
        when(is_key & ~was_key, "set")
        .when(was_key & ~is_key, "cleared")
        .otherwise("kept")
    )
    entries = (
        registry.join(chosen_keys, join_keys, "left")
        .withColumn("outcome", outcome)
        .withColumn("unique_key", is_key)
    )
    return entries.select(*registry.columns, "outcome")
