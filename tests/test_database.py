"""Tests for JDBC sources, using Spark's bundled Derby database running in memory in the test JVM."""

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewake.errors import LogExpiredError
from tablewake.functions.columns import MARKER, create_local_df
from tablewake.jobs.tables import SCHEMAS
from tablewake.operators.catalog import Catalog
from tablewake.operators.changelog import CAPTURE_TABLE_FORMAT
from tablewake.operators.definitions import MirrorSpec
from tablewake.operators.extract import changed_since
from tablewake.plans.consume import apply_landing
from tablewake.plans.detectors import AuditStamps
from tablewake.plans.onboarding import include_captured
from tablewake.plans.project import sync_project
from tablewake.plans.sync import SyncRun, mirror_table
from tablewake.sinks.control import ControlTable
from tablewake.sinks.replica import Replica
from tablewake.sources.batches import read_landing_parquet
from tablewake.sources.database import JdbcSource, SparkSource, scan_query, scan_table
from tests.support import (
    ITEMS_SCHEMA,
    KEY,
    to_multiset,
    day,
    physical_plan,
    make_timestamped_df,
)


@pytest.fixture
def source(spark):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return JdbcSource(url, schema="APP", ranges=3)


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_keyless_table_is_partitioned_evenly_despite_null_skewed_or_unordered_leading_columns(
    spark, source
):
    columns = [
        "INT(NULL) unused",
        "IF(id < 250, 1, id) account",
        "'clob' note",
        "DATE'2024-01-01' + INT(id) day",
    ]
    spark.range(300).selectExpr(*columns).write.jdbc(source.url, '"items"')
    sizes = get_partition_sizes(scan_table(spark, source, "items"))
    assert sum(sizes) == 300 and max(sizes) <= 102


def test_conditions_use_source_sql_dialect(spark, source, path, tmp_path):
    make_timestamped_df(spark, (1, "a", 2, None), (2, "b", 2, 3)).write.jdbc(
        source.url, '"items"'
    )
    control = ControlTable(spark, str(tmp_path / "control"))
    spec_kwargs = {
        "base_query": 'SELECT * FROM "items"',
        "keys": KEY,
        "stamps": ["created_on"],
        "mode": "condition",
    }
    spec_kwargs |= {"next_seq": 2, "cursor": "2024-03-01 00:00:00"}
    conditions = {
        "native": '"modified_on" IS NOT NULL',
        "foreign": "`modified_on` IS NOT NULL",
    }
    control.add_specs(
        "p",
        [
            MirrorSpec(name, condition=condition, **spec_kwargs)
            for name, condition in conditions.items()
        ],
    )
    assert [run.outcome for run in sync_project(spark, control, "p", source, path)] == [
        "incremental",
        "rejected",
    ]
    assert to_multiset(
        read_landing_parquet(spark, f"{path}/native").select("id", MARKER)
    ) == to_multiset([(1, 0), (2, 1)])


def test_literals_are_formatted_per_sql_dialect():
    sources = [
        JdbcSource(f"jdbc:{dialect}://host") for dialect in ("sqlserver", "mysql")
    ]
    literals = [source.literal(value) for source in sources for value in ("\\'", b"\1")]
    assert literals == [r"N'\'''", "0x01", r"'\\'''", "X'01'"]


def test_base_query_is_range_partitioned_with_cursor_predicate_pushdown(spark, source):
    make_timestamped_df(spark, *((n, "x", n, None) for n in range(1, 10))).write.jdbc(
        source.url, '"items"'
    )
    changed_df = changed_since(
        scan_query(spark, source, 'SELECT * FROM "items" WHERE "id" <> 8;'), day(6)
    )
    assert "GreaterThan(created_on" in physical_plan(changed_df)
    assert changed_df.rdd.getNumPartitions() > source.ranges
    assert sorted(row.id for row in changed_df.collect()) == [7, 9]


def test_commits_between_cursor_capture_and_read_are_published_by_next_run(
    spark, source, path, target
):
    make_timestamped_df(spark, (1, "a", 1, None), (2, "b", 2, None)).write.jdbc(
        source.url, '"items"'
    )
    source_df = scan_table(spark, source, "items")
    run = SyncRun(source_df, path, KEY)
    extract = run.extract(AuditStamps())
    connection = spark._jvm.java.sql.DriverManager.getConnection(source.url)
    connection.createStatement().execute(
        """UPDATE "items" SET "modified_on" = '2024-03-04 00:00:00' WHERE "id" = 1"""
    )
    connection.close()
    make_timestamped_df(spark, (3, "c", 3, None)).write.jdbc(
        source.url, '"items"', "append"
    )
    assert run.send(extract).rows == 1
    assert to_multiset(
        mirror_table(source_df, path, target, KEY).read()
    ) == to_multiset(source_df)


def test_included_table_loads_once_then_syncs_via_cdc_and_detects_log_pruning(
    spark, source, path, target, tmp_path
):
    def write_log(*entries, mode="append"):
        schema = f"`__$start_lsn` bigint, `__$seqval` int, `__$operation` int, {ITEMS_SCHEMA}"
        create_local_df(spark, entries, schema).coalesce(1).write.jdbc(
            source.url, '"cdc"."dbo_items_CT"', mode
        )

    create_local_df(spark, [(1, "a"), (2, "b")], ITEMS_SCHEMA).write.jdbc(
        source.url, '"dbo"."items"'
    )
    write_log()
    catalog = Catalog(
        create_local_df(
            spark, [(1, "shop", "dbo", "items", True)], SCHEMAS["catalog_tables"]
        ),
        create_local_df(spark, [(1, 1, "id", "int")], SCHEMAS["catalog_columns"]),
        create_local_df(spark, [(1, 1, 1, 1, True)], SCHEMAS["catalog_indexes"]),
    )
    control = ControlTable(spark, str(tmp_path / "control"))
    include_captured(
        control, catalog, create_local_df(spark, [], SCHEMAS["source_columns"])
    )

    def sync():
        return sync_project(
            spark, control, "shop", source, path, form=CAPTURE_TABLE_FORMAT
        )[0]

    assert (sync().outcome, sync().receipt) == ("full", None)
    write_log((11, 0, 3, 1, "a"), (11, 0, 4, 1, "A"), (12, 0, 1, 2, "b"))
    assert sync().receipt.seq == 2
    apply_landing(spark, f"{path}/dbo.items", target)
    assert to_multiset(Replica(spark, target).read()) == to_multiset([(1, "A")])
    write_log((20, 0, 1, 1, "A"), mode="overwrite")
    assert isinstance(sync().error, LogExpiredError)
    assert control.specs("shop")[0].cursor == "12"


def test_dataframe_queries_support_arbitrary_sql_without_leaking_temp_views(spark):
    sql = "WITH big AS (SELECT * FROM Items WHERE id > 1) SELECT id, '{x}' AS tag FROM big -- a comment"
    assert to_multiset(
        scan_query(spark, SparkSource({"items": spark.range(3)}), sql)
    ) == to_multiset([(2, "{x}")])
    assert not spark.catalog.tableExists("items")
