import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewake import session
from tablewake.functions.columns import MARKER, POS, SEQ, create_local_df
from tablewake.operators.skew import MIN_SLICE_ROWS
from tablewake.plans.consume import ApplyOptions, ApplyStatus
from tablewake.sinks.publish import append_batch, publish, reseed, stage, write_snapshot
from tablewake.sinks.replica import BUCKET_ROWS_CONF, QUARANTINE, Replica
from tablewake.sinks.store import Store
from tablewake.sources.batches import read_landing_parquet
from tablewake.sources.files import format_sequence_number
from tablewake.sources.landing import LandingTable
from tablewake.sources.text_zone import (
    read_manifest_files,
    stream_zone_files,
    parse_zone_manifests,
)
from tablewake.streaming.changelog import (
    monitor_change_rate,
    publish_log,
    replicate_log,
)
from tablewake.streaming.changes import (
    FORWARDED,
    TOTALS,
    forward_effective_changes,
    maintain_totals,
)
from tablewake.streaming.deliveries import AVAILABLE_NOW
from tablewake.streaming.landing import stream_apply, stream_apply_tables
from tablewake.streaming.text_zone import LEDGER, RECORDS, ingest_files
from tests.support import (
    ITEM_CHANGES_SCHEMA,
    ITEMS_SCHEMA,
    KEY,
    MARKED_ITEMS_SCHEMA,
    to_multiset,
    configured,
    day,
    simulate_external_reload,
)

LOG_SCHEMA = "start_lsn bigint, seq_val bigint, op string, id int, name string, committed_at timestamp_ntz"


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input folder and returns a streaming DataFrame over it."""

    def append_rows(rows, schema):
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
        return spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))

    return append_rows


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a function that fails a query between the sink commit and Spark's checkpoint commit, then restarts it."""
    original_commit = Store.commit

    def commit_and_fail(store, version):
        original_commit(store, version)
        raise OSError("stopped on purpose")

    def fail_and_restart(start_query):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patched.setattr(Store, "commit", commit_and_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def test_stream_apply_handles_late_batches_restarts_and_reseed(
    spark, path, target, checkpoint
):
    def run_stream() -> tuple:
        statuses = []
        stream_apply(
            spark,
            path,
            target,
            checkpoint,
            on_status=statuses.append,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
        return statuses[-1], to_multiset(Replica(spark, target).read())

    write_snapshot(
        create_local_df(spark, [(1, "a"), (2, "b")], ITEMS_SCHEMA), path, KEY
    )
    landing = LandingTable(spark, path)
    publish(
        landing,
        stage(landing, create_local_df(spark, [(1, None, 2)], MARKED_ITEMS_SCHEMA)),
        seq=3,
    )
    assert run_stream() == (ApplyStatus(1, (3,)), to_multiset([(1, "a"), (2, "b")]))
    publish(
        landing,
        stage(
            landing,
            create_local_df(spark, [(1, "A", 1), (2, "B", 1)], MARKED_ITEMS_SCHEMA),
        ),
        seq=2,
    )
    assert run_stream() == (ApplyStatus(3), to_multiset([(2, "B")]))
    reseed(create_local_df(spark, [(5, "e")], ITEMS_SCHEMA), path, KEY)
    append_batch(create_local_df(spark, [(6, "f", 4)], MARKED_ITEMS_SCHEMA), path)
    assert run_stream() == (ApplyStatus(2), to_multiset([(5, "e"), (6, "f")]))


def test_multi_table_stream_handles_new_stalled_and_reloaded_tables(
    spark, path, target, checkpoint
):
    statuses = []
    query = stream_apply_tables(
        spark,
        path,
        target,
        checkpoint,
        statuses.append,
        {"processingTime": "0 seconds"},
    )
    try:
        query.processAllAvailable()
        assert statuses[-1] == {}
        for name in ("stalled", "reloaded"):
            write_snapshot(
                create_local_df(spark, [(1, name)], ITEMS_SCHEMA), f"{path}/{name}", KEY
            )
        query.processAllAvailable()
        stalled_table = LandingTable(spark, f"{path}/stalled")
        publish(
            stalled_table,
            stage(
                stalled_table,
                create_local_df(spark, [(1, None, 2)], MARKED_ITEMS_SCHEMA),
            ),
            seq=3,
        )
        reseed(
            create_local_df(spark, [(5, "e")], ITEMS_SCHEMA), f"{path}/reloaded", KEY
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert statuses[-1] == {"stalled": ApplyStatus(1, (3,)), "reloaded": ApplyStatus(1)}
    assert to_multiset(Replica(spark, f"{target}/stalled").read()) == to_multiset(
        [(1, "stalled")]
    )
    assert to_multiset(Replica(spark, f"{target}/reloaded").read()) == to_multiset(
        [(5, "e")]
    )


@pytest.fixture
def follow(spark, path, target, checkpoint):
    """Yield a function that starts a long-running streaming query.

    That function returns a callable that waits for the query to catch up and returns the replica's sorted IDs.
    """

    def start_query():
        options = ApplyOptions(StructType.fromDDL("id bigint"))
        query = stream_apply(
            spark,
            path,
            target,
            checkpoint,
            options,
            trigger={"processingTime": "50 milliseconds"},
        )

        def get_replica_ids() -> list[int]:
            query.processAllAvailable()
            return sorted(row.id for row in Replica(spark, target).read().collect())

        return get_replica_ids

    yield start_query
    for query in spark.streams.active:
        query.stop()


def test_late_success_marker_is_detected_without_new_data_files(path, follow):
    batch_dir = Path(path, f"{format_sequence_number(1)}.parquet")
    batch_dir.mkdir(parents=True)
    Path(path, "_metadata.json").write_text('{"keyColumns": ["id"]}')
    pq.write_table(pa.table({"id": [5]}), batch_dir / "part-0.parquet")
    get_replica_ids = follow()
    assert get_replica_ids() == get_replica_ids() == []
    (batch_dir / "_SUCCESS").touch()
    assert get_replica_ids() == [5]


@pytest.mark.parametrize("is_manifest_kept", [False, True])
def test_running_stream_detects_reload_with_same_file_names(
    path, follow, is_manifest_kept
):
    simulate_external_reload(path, [[1, 2], [3]])
    get_replica_ids = follow()
    assert get_replica_ids() == [1, 2, 3]
    if not is_manifest_kept:
        Path(path, "_metadata.json").unlink()
        assert get_replica_ids() == [1, 2, 3]
    simulate_external_reload(path, [[10], [11]], is_manifest_kept)
    assert get_replica_ids() == [10, 11]


def test_log_entries_are_published_exactly_once_after_checkpoint_loss(
    spark, deliver, path, tmp_path
):
    stream_df = deliver(
        [(1, 1, "U", 1, "b", day(1)), (1, 0, "I", 1, "a", day(1))], LOG_SCHEMA
    )
    publish_log(
        stream_df, path, KEY, str(tmp_path / "lost"), trigger=AVAILABLE_NOW
    ).awaitTermination()
    for entry in [(2, 0, "X", 1, "b", day(2)), (3, 0, "D", 1, "b", day(3))]:
        publish_log(
            deliver([entry], LOG_SCHEMA),
            path,
            KEY,
            str(tmp_path / "new"),
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
    published_rows = (
        read_landing_parquet(spark, path)
        .orderBy(SEQ, POS)
        .select(SEQ, "name", MARKER)
        .collect()
    )
    assert list(map(tuple, published_rows)) == [(1, "a", 0), (1, "b", 1), (2, None, 2)]


def test_stale_log_entries_do_not_restore_deleted_rows_or_overwrite_newer_ones(
    spark, deliver, target, checkpoint
):
    snapshot_df = create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], ITEMS_SCHEMA)
    newer_entries = [(8, 0, "D", 1, "x", day(8)), (9, 0, "U", 2, "new", day(9))]
    older_entries = [(1, 0, "U", 1, "x", day(1)), (2, 0, "D", 2, "b", day(2))]
    for entries in (newer_entries, older_entries + newer_entries[:1]):
        replicate_log(
            snapshot_df,
            deliver(entries, LOG_SCHEMA),
            target,
            KEY,
            checkpoint,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
    assert to_multiset(
        Replica(spark, target).read().select("id", "name")
    ) == to_multiset([(2, "new"), (3, "c")])


def test_hourly_metrics_count_late_entries_exactly_once(
    spark, deliver, target, checkpoint, stop_after_commit
):
    stream_df = deliver(
        [(5, 0, "I", 1, "a", day(1)), (9, 0, "U", 1, "b", day(20))], LOG_SCHEMA
    )
    monitor_change_rate(
        stream_df, target, checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()
    deliver([(2, 0, "D", 2, "c", day(1))], LOG_SCHEMA)
    stop_after_commit(
        lambda: monitor_change_rate(
            stream_df, target, checkpoint, trigger=AVAILABLE_NOW
        )
    )
    assert to_multiset(Replica(spark, target).read()) == to_multiset(
        [(day(1), 1, 0, 1, 5, day(1)), (day(20), 0, 1, 0, 9, day(20))]
    )


def test_forwarding_preserves_key_state_across_restarts(
    spark, deliver, target, checkpoint, stop_after_commit
):
    stream_df = deliver(
        [(1, "a", 1, 0, 0), (1, "a", 1, 1, 1), (2, None, 1, 2, 0), (3, None, 1, 3, 2)],
        ITEM_CHANGES_SCHEMA,
    )
    forward_effective_changes(
        stream_df, target, KEY, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    deliver(
        [(1, "a", 2, 0, 4), (2, None, 2, 1, 2), (2, None, 2, 2, 2), (2, None, 2, 3, 1)],
        ITEM_CHANGES_SCHEMA,
    )
    stop_after_commit(
        lambda: forward_effective_changes(
            stream_df, target, KEY, checkpoint, AVAILABLE_NOW
        )
    )
    forward_effective_changes(
        stream_df, target, KEY, f"{checkpoint}-anew", AVAILABLE_NOW
    ).awaitTermination()
    assert to_multiset(
        Store(spark, target).read(FORWARDED).select(SEQ, POS)
    ) == to_multiset([(1, 0), (1, 2), (2, 1), (2, 3)])


def test_forwarding_tracks_applied_seq_without_extra_aggregation(
    spark, deliver, target, checkpoint, monkeypatch
):
    def fail_on_agg(*_):
        raise AssertionError("rows were read again for an aggregate")

    monkeypatch.setattr(type(spark.range(0)), "agg", fail_on_agg)
    initial_rows = [
        (1, "a", 1, 0, 0),
        (2, None, 3, 0, 0),
        (2, None, 3, 0, 0),
        (1, "a", 4, 0, 1),
    ]
    ignored_rows = [(None, "a", 5, 0, 0), (1, "b", 5, 1, None), (2, None, 5, 2, 4)]
    for rows, expected_seq in [
        ([], None),
        (initial_rows, 3),
        (ignored_rows, 3),
        ([(1, None, 7, 0, 2)], 7),
    ]:
        stream_df = deliver(rows, ITEM_CHANGES_SCHEMA)
        forward_effective_changes(
            stream_df, target, KEY, checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        assert (
            Store(spark, target).version().progress.get("applied_seq") == expected_seq
        )
    assert to_multiset(
        Store(spark, target).read(FORWARDED).select(SEQ, POS)
    ) == to_multiset([(1, 0), (3, 0), (7, 0)])


def count_forwarding_scans(deliver, rows, target, checkpoint) -> float:
    """Forward one micro-batch and return its scan count. Spark adds to `numInputRows` on every scan."""
    query = forward_effective_changes(
        deliver(rows, ITEM_CHANGES_SCHEMA), target, KEY, checkpoint, AVAILABLE_NOW
    )
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress) / len(rows)


def test_forwarding_counts_and_samples_micro_batch_in_one_scan(
    spark, deliver, target, checkpoint
):
    hot_key_rows = [
        (0, None if pos // 50 % 2 else "a", 1, pos, 1) for pos in range(200)
    ]
    edge_case_rows = [
        (None, "a", 1, 200, 0),
        (1, "a", 1, 201, None),
        (2, None, 1, 202, 0),
        (2, None, 1, 202, 0),
    ]
    with configured(spark, {MIN_SLICE_ROWS: 40}):
        assert (
            count_forwarding_scans(
                deliver, hot_key_rows + edge_case_rows, target, checkpoint
            )
            == 2
        )
    forwarded_df = Store(spark, target).read(FORWARDED)
    assert to_multiset(forwarded_df.select("id", POS)) == to_multiset(
        [(0, 0), (0, 50), (0, 100), (0, 150), (2, 202)]
    )


def test_forwarding_extracts_keys_for_large_state_lookup_in_one_scan(
    spark, deliver, target, checkpoint, monkeypatch
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 10)
    unchanged_rows = [(key, "a", 2, key, 1) for key in range(1, 40)]
    edge_case_rows = [
        (0, None, 2, 40, 1),
        (0, None, 2, 40, 1),
        (None, "a", 2, 41, 0),
        (99, None, 2, 42, 2),
    ]
    with configured(spark, {BUCKET_ROWS_CONF: 30}):
        count_forwarding_scans(
            deliver, [(key, "a", 1, key, 0) for key in range(40)], target, checkpoint
        )
        assert Replica(spark, target).bucketing()
        # One scan each for key extraction, sampling and comparison.
        assert (
            count_forwarding_scans(
                deliver, unchanged_rows + edge_case_rows, target, checkpoint
            )
            == 3
        )
    assert to_multiset(
        Store(spark, target).read(FORWARDED).filter(f"{SEQ} = 2")
    ) == to_multiset(edge_case_rows[:1])


def test_totals_are_updated_when_rows_change_group(
    spark, deliver, target, checkpoint, stop_after_commit
):
    stream_df = deliver(
        [(1, "a", 2, 0, 0), (2, "a", 2, 1, 0), (4, "b", 2, 2, 0), (8, None, 2, 3, 2)],
        ITEM_CHANGES_SCHEMA,
    )

    def start_query():
        return maintain_totals(
            stream_df,
            target,
            KEY,
            ["name"],
            {"ids": col("id")},
            checkpoint,
            AVAILABLE_NOW,
        )

    start_query().awaitTermination()
    deliver(
        [
            (1, None, 3, 0, 1),
            (4, None, 3, 1, 2),
            (2, "stale", 1, 0, 1),
            (8, "stale", 1, 1, 0),
        ],
        ITEM_CHANGES_SCHEMA,
    )
    stop_after_commit(start_query)
    assert to_multiset(Store(spark, target).read(TOTALS)) == to_multiset(
        [("a", 1, 2), (None, 1, 1)]
    )


def test_files_are_ingested_exactly_once_after_checkpoint_loss(
    spark, path, target, tmp_path
):
    folder = Path(path, "items")
    folder.mkdir(parents=True)
    (folder / "_metadata.json").write_text(
        json.dumps({"keyColumns": KEY, "FileFormat": "DelimitedText"})
    )
    manifests = parse_zone_manifests(read_manifest_files(spark, path))
    for seq, text in enumerate(["id,name\n1,a\n2\n", f"id,{MARKER}\n1,2\n1,9\n"], 1):
        (folder / f"{format_sequence_number(seq)}.csv").write_text(text)
        files_df = stream_zone_files(spark, path)
        ingest_files(
            files_df,
            manifests,
            target,
            str(tmp_path / f"checkpoint-{seq}"),
            AVAILABLE_NOW,
        ).awaitTermination()
    store = Store(spark, target)
    counts = {1: (2, 1, 1, 0, 0, 0, 0), 2: (2, 0, 0, 0, 1, 0, 1)}
    assert to_multiset(store.read(LEDGER)) == to_multiset(
        ("items", f"{format_sequence_number(seq)}.csv", seq, *counts[seq])
        for seq in counts
    )
    assert to_multiset(store.read(RECORDS).select("fields")) == to_multiset(
        zip([["1", "a"], ["1", "2"], ["1", "9"]])
    )
    assert to_multiset(store.read(QUARANTINE)) == to_multiset([("items", 1, 3, "2")])
