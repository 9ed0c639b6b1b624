from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark import TaskContext

from tablewake.errors import DefinitionError, MirrorError, WriteConflictError
from tablewake.functions.stamps import format_cursor
from tablewake.plans.consume import apply_landing
from tablewake.plans.detectors import AuditStamps, Comparison, FullLoad, Lookback
from tablewake.plans.sync import (
    SyncRun,
    mirror_table,
    request_restart,
    saved_cursor,
    set_cursor,
    sync_incremental,
    sync_table,
)
from tablewake.sinks.publish import write_snapshot
from tablewake.sinks.replica import Replica
from tablewake.sources.files import Location
from tablewake.sources.landing import LandingTable
from tablewake.sources.manifest import Manifest
from tests.support import KEY, day, make_timestamped_df

TIMESTAMP_COLUMNS = ["created_on", "modified_on"]


@pytest.fixture
def earlier(spark):
    return make_timestamped_df(
        spark,
        (1, "a", 1, None),
        (2, "b", 2, None),
        (3, "c", 5, None),
        (4, "d", 1, None),
    )


@pytest.fixture
def later(spark):
    """Row 1 is updated, 2 updated without a timestamp change, 4 deleted, 5 inserted, and 6 committed late."""
    return make_timestamped_df(
        spark,
        (1, "A", 1, 8),
        (2, "B", 2, None),
        (3, "c", 5, None),
        (5, "e", 7, None),
        (6, "f", 4, None),
    )


def names(replica: Replica) -> str:
    return "".join(row.name for row in replica.read().orderBy("id").collect())


def test_incremental_sync_resumes_after_full_load_and_reruns_are_noops(
    spark, earlier, later, path
):
    assert sync_table(earlier, path, KEY, FullLoad(TIMESTAMP_COLUMNS)).rows == 4
    assert sync_table(earlier, path, KEY, FullLoad(TIMESTAMP_COLUMNS)) is None
    receipt = sync_incremental(later, path, KEY)
    assert (receipt.seq, receipt.rows, saved_cursor(spark, path)) == (
        2,
        2,
        format_cursor(day(8)),
    )
    assert sync_incremental(later, path, KEY) is None
    assert LandingTable(spark, path).last_seq() == 2


def test_each_detector_captures_expected_changes(earlier, later, tmp_path):
    def mirror_and_read_names(name, detector):
        mirror_table(
            earlier, f"{tmp_path}/{name}", f"{tmp_path}/{name}-replica", KEY, detector
        )
        return names(
            mirror_table(
                later, f"{tmp_path}/{name}", f"{tmp_path}/{name}-replica", KEY, detector
            )
        )

    lookback = Lookback(
        TIMESTAMP_COLUMNS, timedelta(days=2), f"{tmp_path}/lookback-replica"
    )
    assert mirror_and_read_names("stamps", AuditStamps()) == "Abcde"
    assert mirror_and_read_names("lookback", lookback) == "Abcdef"
    assert mirror_and_read_names("comparison", Comparison()) == "ABcef"
    assert sync_table(later, f"{tmp_path}/lookback", KEY, lookback).rows == 0


def test_comparison_rejects_duplicate_keys(earlier, path):
    sync_table(earlier, path, KEY, Comparison())
    with pytest.raises(DefinitionError, match="repeat"):
        sync_table(earlier.union(earlier), path, KEY, Comparison())


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_after(n_moves: int):
    original_move_to = Location.move_to
    remaining_moves = iter(range(n_moves))

    def move_or_crash(location, destination):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move_to(location, destination)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        monkeypatch.setattr(Location, "move_to", move_or_crash)
        yield


@pytest.mark.parametrize("has_stamps", [True, False])
@pytest.mark.parametrize("moves_before_stop", range(5))
def test_crash_at_any_commit_point_does_not_lose_or_duplicate_rows(
    spark, path, target, moves_before_stop, has_stamps
):
    """A run commits with five moves: the receipt, the batch, its marker, the cursor and the replica version."""
    initial_df = make_timestamped_df(
        spark, *[(1, "a", 1 if has_stamps else None, None)] * 2
    )
    updated_df = initial_df.union(make_timestamped_df(spark, (2, "b", 2, None)))
    mirror_table(initial_df, path, target, [])
    with stopped_after(moves_before_stop):
        mirror_table(updated_df, path, target, [])
    assert names(Replica(spark, target)) == "aa"
    assert names(mirror_table(updated_df, path, target, [])) == (
        "aab" if has_stamps else "aaaab"
    )
    assert [batch.seq for batch in LandingTable(spark, path).batches()] == [1, 2]


@pytest.mark.parametrize("moves_before_stop", range(9))
def test_interrupted_reload_recovers_and_preserves_file_format(
    spark, earlier, later, path, target, moves_before_stop
):
    LandingTable(spark, path).ensure_manifest(Manifest.delimited(earlier.schema, KEY))
    sync_incremental(earlier, path, KEY)
    request_restart(spark, path)
    with stopped_after(moves_before_stop):
        sync_incremental(later, path, KEY)
    assert names(mirror_table(later, path, target, KEY)) == "ABcef"
    assert [batch.name[-5:] for batch in LandingTable(spark, path).batches()] == [
        "1.csv"
    ]


def test_only_one_concurrent_reload_replaces_table(spark, earlier, later, path):
    sync_incremental(earlier, path, KEY)
    request_restart(spark, path)
    slow_run = SyncRun(earlier, path, KEY)
    fast_run = SyncRun(later, path, KEY)
    receipt = fast_run.complete(AuditStamps())
    with pytest.raises(WriteConflictError):
        slow_run.complete(AuditStamps())
    assert LandingTable(spark, path).last_receipt() == receipt


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, path, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source_df = spark.range(0, 30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    replica = mirror_table(source_df, path, target, [], FullLoad())
    assert (
        LandingTable(spark, path).last_receipt().rows
        == replica.read().count()
        == 30_000
    )


def test_only_one_concurrent_run_publishes(spark, earlier, path):
    slow_run = SyncRun(earlier, path, [])
    fast_run = SyncRun(earlier, path, [])
    fast_run.complete(AuditStamps())
    with pytest.raises(WriteConflictError):
        slow_run.complete(AuditStamps())
    assert LandingTable(spark, path).last_seq() == 1


def test_restart_requested_during_run_is_not_lost(spark, earlier, path):
    run = SyncRun(earlier, path, KEY)
    request_restart(spark, path)
    with pytest.raises(WriteConflictError):
        run.complete(AuditStamps())
    assert sync_incremental(earlier, path, KEY).seq == 1
    assert len(LandingTable(spark, path).retired_paths()) == 1


def test_existing_batches_without_cursor_require_explicit_set_cursor(
    spark, earlier, later, path
):
    write_snapshot(earlier, path, KEY)
    with pytest.raises(MirrorError, match="no cursor"):
        sync_incremental(later, path, KEY)
    set_cursor(spark, path, "2024-03-07 00:00:00")
    assert sync_incremental(later, path, KEY).rows == 1


def test_restart_with_empty_source_truncates_replica(spark, earlier, path, target):
    replica = mirror_table(earlier, path, target, KEY)
    request_restart(spark, path)
    assert saved_cursor(spark, path) is None
    sync_incremental(earlier.limit(0), path, KEY)
    apply_landing(spark, path, target)
    assert replica.read().isEmpty()
    assert names(mirror_table(earlier, path, target, KEY)) == "abcd"
