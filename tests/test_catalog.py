import pytest

from tablewake import cli
from tablewake.functions.columns import create_local_df
from tablewake.jobs.tables import SCHEMAS
from tablewake.operators.catalog import discover_keys
from tablewake.plans.onboarding import include_captured, refresh_registry
from tablewake.plans.project import sync_project
from tablewake.plans.table_list import register_tables, snapshot_tables, sync_tables
from tablewake.sinks.control import ControlTable
from tablewake.sinks.store import Store
from tablewake.sources.batches import read_landing_parquet
from tablewake.sources.database import SparkSource
from tablewake.sources.landing import LandingTable
from tablewake.sources.system_views import read_catalog
from tests.support import to_multiset, make_timestamped_df


@pytest.fixture
def system_views(spark):
    """``items`` exists in two schemas with different keys, and ``notes`` has only a secondary index."""
    views = {
        "sys.schemas": "(1, 'dbo'), (2, 'old') t(schema_id, name)",
        "sys.tables": """(10, 1, 'items', true), (20, 2, 'items', false), (30, 1, 'notes', true)
                         t(object_id, schema_id, name, is_tracked_by_cdc)""",
        "sys.columns": """(10, 1, 'id', 56), (10, 2, 'name', 231), (20, 1, 'id', 56), (30, 1, 'id', 56)
                          t(object_id, column_id, name, user_type_id)""",
        "sys.types": "(56, 'int'), (231, 'nvarchar') t(user_type_id, name)",
        "sys.indexes": "(10, 1, true), (20, 1, true), (30, 2, false) t(object_id, index_id, is_primary_key)",
        "sys.index_columns": """(10, 1, 1, 2), (10, 1, 2, 1), (20, 1, 1, 1), (30, 2, 1, 1)
                                t(object_id, index_id, column_id, key_ordinal)""",
    }
    return {name: spark.sql(f"VALUES {sql}") for name, sql in views.items()}


@pytest.fixture
def catalog(spark, system_views):
    return read_catalog(spark, SparkSource(system_views), "shop")


@pytest.fixture
def registry(spark):
    entries = [
        (1, "shop", "dbo.items", "id", "bigint", True),
        (2, "shop", "dbo.items", "id", "int", False),
        (7, "shop", "dbo.gone", "id", "int", None),
    ]
    return create_local_df(spark, entries, SCHEMAS["source_columns"])


def test_keys_are_discovered_per_schema_in_ordinal_order(catalog):
    keys_df = discover_keys(*catalog).select("object_id", "key_columns")
    assert to_multiset(keys_df) == to_multiset(
        [(10, ["name", "id"]), (20, ["id"]), (30, [])]
    )


def test_snapshot_and_registration_are_idempotent_and_later_syncs_are_incremental(
    spark, catalog, path, target
):
    items_df = make_timestamped_df(spark, (1, "a", 1, None), (2, "b", 2, None))
    source = SparkSource({"items": items_df, "notes": items_df.drop("modified_on")})
    args = (spark, source, ["items", "notes"], path, catalog.of_schema("shop", "dbo"))
    control = ControlTable(spark, target)
    added_counts = [
        register_tables(control, source, snapshot_tables(*args), "p", "shop").count()
        for _ in range(2)
    ]
    assert added_counts == [2, 0]
    assert read_landing_parquet(spark, f"{path}/items").count() == 2
    assert [
        LandingTable(spark, f"{path}/{name}").manifest.keys for name in source.tables
    ] == [("name", "id"), ()]
    assert [table.receipt for table in sync_tables(*args)] == [None, None]
    assert [
        (run.outcome, run.receipt.rows)
        for run in sync_project(spark, control, "p", source, path)
    ] == [("incremental", 1)] * 2
    assert [table.receipt.seq for table in snapshot_tables(*args, reload=True)] == [
        1,
        1,
    ]


def test_registry_refresh_preserves_selected_keys_assigns_new_ids_and_is_idempotent(
    spark, catalog, registry, target
):
    refresh_registry(catalog.tables, catalog.columns, registry, target)
    store = Store(spark, target)
    refreshed_df = store.read("registry")
    assert to_multiset(
        refreshed_df.select(
            "entry_id", "object_name", "column_name", "data_type", "unique_key"
        )
    ) == to_multiset(
        [
            (1, "dbo.items", "id", "int", True),
            (8, "dbo.items", "name", "nvarchar", False),
            (9, "dbo.notes", "id", "int", False),
            (10, "old.items", "id", "int", False),
        ]
    )
    assert store.read("sources").filter("is_tracked_by_cdc").count() == 2
    second_refresh_df = refresh_registry(
        catalog.tables, catalog.columns, refreshed_df, target
    )
    assert {row.outcome for row in second_refresh_df.collect()} == {"kept"}


def test_cdc_tables_get_one_runnable_definition(spark, catalog, registry, target):
    control = ControlTable(spark, target)
    for outcome in ("added", "exists"):
        sources_df = include_captured(control, catalog, registry).select(
            "object_name", "key_origin", "outcome"
        )
        assert to_multiset(sources_df) == to_multiset(
            [("dbo.items", "chosen", outcome), ("dbo.notes", "none", "no_key")]
        )
    (spec,) = control.specs("shop")
    assert (spec.keys, spec.active, spec.next_seq, spec.cursor, spec.problems) == (
        ["id"],
        True,
        None,
        None,
        [],
    )
    lsn_predicate = '"__$start_lsn" > :saved_lsn AND "__$start_lsn" <= :new_lsn'
    assert (
        spec.changes_query
        == f'SELECT * FROM "cdc"."dbo_items_CT" WHERE {lsn_predicate}'
    )


def test_include_command_reads_catalog_from_source(
    spark, system_views, tmp_path, target, monkeypatch
):
    for name, view_df in system_views.items():
        view_df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["include", target, "shop", "--parquet", str(tmp_path)]) == 0
    (spec,) = ControlTable(spark, target).specs("shop")
    assert (spec.name, spec.keys) == ("dbo.items", ["name", "id"])
