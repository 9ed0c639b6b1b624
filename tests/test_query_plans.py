"""Tests for physical plan properties that determine job performance on large tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewake.errors import MirrorError
from tablewake.jobs import (
    catalog,
    changelog,
    drift,
    planning,
    replicas,
    syncs,
    text_zone,
)
from tablewake.jobs.tables import TIMESTAMP_COLUMNS, load, txns_at
from tablewake.operators.extract import changed_since, filter_up_to_cursor
from tablewake.operators.markers import mark_upserts
from tablewake.operators.quality import find_key_collisions
from tablewake.plans.detectors import Comparison
from tablewake.plans.sync import SyncRun, sync_table
from tablewake.session import CHECKPOINT_DIR, shared_folder, new_work_folder
from tablewake.sinks.replica import BASE, BUCKET_ROWS_CONF, Replica
from tablewake.sources.database import SparkSource, scan_query
from tablewake.sources.files import format_sequence_number
from tablewake.sources.text_zone import FILES_SCHEMA, parse_zone_manifests
from tablewake.streaming.deliveries import AVAILABLE_NOW
from tablewake.streaming.text_zone import ingest_files
from tests.support import KEY, to_multiset, configured, day, physical_plan


def pushed_filters(df) -> str:
    return " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", physical_plan(df)))


def test_cursor_bounds_are_pushed_down(spark, data_dir):
    filters = pushed_filters(
        filter_up_to_cursor(
            changed_since(txns_at(spark, data_dir, 2), day(1)),
            day(2),
            TIMESTAMP_COLUMNS,
        )
    )
    assert (
        "Or(GreaterThan(created_on" in filters
        and "LessThanOrEqual(modified_on" in filters
    )


def test_lsn_and_batch_sequence_filters_are_pushed_down(spark, data_dir):
    assert "GreaterThanOrEqual(start_lsn" in pushed_filters(
        changelog.net_changes(spark, data_dir)
    )
    assert "LessThanOrEqual(batch_seq,7)" in pushed_filters(
        replicas.replica_as_of_batch(spark, data_dir)
    )


def test_replica_filters_are_pushed_down_to_base_table(spark, target):
    replica = Replica(spark, target, KEY)
    replica.load(spark.range(9).selectExpr("id", "id AS value"))
    replica.merge(mark_upserts(spark.range(1)), one_row_per_key=True)
    assert "EqualTo(value,5)" in pushed_filters(replica.read().where("value = 5"))


@pytest.fixture
def large_tables(spark):
    """Simulate large tables by spreading 1,000 rows over 16 buckets and disabling automatic broadcast joins."""
    with configured(
        spark, {BUCKET_ROWS_CONF: 250, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def test_large_replica_is_read_without_exchange(spark, target, large_tables):
    replica = Replica(spark, target, KEY)
    replica.load(spark.range(1000))
    for start in (900, 1000):
        replica.merge(
            mark_upserts(spark.range(start, start + 200)), one_row_per_key=True
        )
    assert "Exchange" not in physical_plan(replica.read())
    assert to_multiset(replica.read()) == to_multiset(zip(range(1200)))
    assert not spark.catalog.listTables(pattern="tablewake_*")


def test_lookup_reads_and_compaction_rewrites_only_affected_buckets(
    spark, target, large_tables
):
    replica = Replica(spark, target, KEY)
    changed_df = spark.sql("SELECT 7 AS id, 'new' AS name")
    replica.load(spark.range(1000))
    initial_files = set(replica.read().inputFiles())
    replica.merge(mark_upserts(changed_df), one_row_per_key=True)
    matched_df = replica.lookup(changed_df)
    assert (to_multiset(matched_df), len(matched_df.inputFiles())) == (
        to_multiset(changed_df),
        2,
    )
    compacted_version = replica.compact()
    assert (
        len(initial_files),
        len(initial_files & set(replica.read().inputFiles())),
    ) == (16, 15)
    assert compacted_version.rows(BASE) == replica.read().count() == 1000
    assert (
        to_multiset(replica.read().dropna())
        == to_multiset(replica.lookup(changed_df))
        == to_multiset(changed_df)
    )


def test_comparison_skips_applied_batches_and_shuffles_only_the_source_once(
    spark, path, large_tables
):
    for row_count in (1000, 1010):
        sync_table(spark.range(row_count), path, KEY, Comparison())
    for part_file in Path(path, f"{format_sequence_number(1)}.parquet").glob("part-*"):
        # Corrupt the file so that any attempt to read it fails.
        part_file.write_text("no longer Parquet")
    run = SyncRun(spark.range(5, 1012), path, KEY)
    extract = run.extract(Comparison())
    assert physical_plan(extract.rows).count("Exchange") == 1
    assert run.send(extract).rows == 7


@pytest.mark.parametrize(
    "job",
    [
        replicas.replica_as_of_batch,
        replicas.replica_change_feed,
        changelog.net_changes,
        drift.diff_keyless_table,
    ],
    ids=lambda job: job.__name__,
)
def test_aggregations_shuffle_once_after_partial_aggregation(spark, data_dir, job):
    (below_shuffle,) = physical_plan(job(spark, data_dir)).split("Exchange ")[1:]
    assert "partial_" in below_shuffle.splitlines()[1]


def test_sequence_audit_prunes_file_text_column(spark, data_dir):
    assert "file_text" not in physical_plan(
        text_zone.landing_sequence_audit(spark, data_dir)
    )


def test_lines_are_split_once_and_files_are_never_broadcast(spark, data_dir):
    plan = physical_plan(text_zone.read_landing_csv(spark, data_dir))
    assert plan.count("regexp_extract_all(concat(__raw__") == 1
    assert "file_text" not in plan.split("BroadcastExchange")[1]


def ingest_zone(spark, data_dir):
    files_df = spark.readStream.schema(FILES_SCHEMA).parquet(
        data_dir, pathGlobFilter="landing_files.parquet"
    )
    manifests = parse_zone_manifests(load(spark, data_dir, "landing_files"))
    work_dir = new_work_folder(spark, "ingest")
    ingest_files(
        files_df,
        manifests,
        f"{work_dir}/target",
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()


@pytest.mark.parametrize(
    "job", [text_zone.apply_csv_landing, text_zone.quarantine_csv_records, ingest_zone]
)
def test_records_are_decoded_once_for_all_outputs(spark, data_dir, written_plans, job):
    job(spark, data_dir)
    assert "".join(written_plans).count("regexp_extract_all(concat(__raw__") == 1


def test_candidate_keys_are_checked_without_shuffling_whole_rows(spark):
    df = spark.range(9).selectExpr("id", "id % 2 AS parity", "string(id) AS bulky")
    above_explode = physical_plan(
        find_key_collisions(df, [["id"], ["parity"]])
    ).partition("Generate")[0]
    assert "Exchange" in above_explode and "bulky" not in above_explode


def test_skewed_merchant_join_key_is_split_across_tasks(spark):
    timestamp_exprs = [
        f"TIMESTAMP_NTZ'2024-01-01' AS {name}" for name in TIMESTAMP_COLUMNS
    ]
    txn_exprs = ["id AS txn_id", "IF(id % 3 = 0, 0, id) AS merchant_id", "id AS amount"]
    txns_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        *txn_exprs, *timestamp_exprs
    )
    merchants_df = spark.range(60_000).selectExpr(
        "id + 0 AS merchant_id", "'shop' AS merchant_name", *timestamp_exprs
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with configured(spark, skew_join_conf):
        details_df = scan_query(
            spark,
            SparkSource({"txns": txns_df, "merchants": merchants_df}),
            syncs.TXN_DETAILS.base_query,
        )
        assert len(details_df.collect()) == 60_000
        assert "skew=true" in physical_plan(details_df)


@pytest.mark.parametrize(
    "job",
    [
        catalog.source_inventory,
        changelog.changes_from_lsn,
        changelog.log_bounds,
        planning.approx_hot_keys,
        planning.forecast_change_volume,
        replicas.branch_totals_by_batch,
        text_zone.schema_drift_report,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_join_and_no_python_worker(spark, data_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", physical_plan(job(spark, data_dir))
    )


def test_work_folder_uses_checkpoint_dir_which_is_required_on_a_cluster(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert new_work_folder(spark, "job").startswith(checkpoint_dir)
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MirrorError, match=CHECKPOINT_DIR):
        shared_folder(cluster_session)
