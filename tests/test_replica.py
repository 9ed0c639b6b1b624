import random

import pytest

from tablewake.errors import (
    DefinitionError,
    InvalidRowsError,
    SchemaConflictError,
    WriteConflictError,
)
from tablewake.functions.columns import (
    BATCH_ORDER,
    MARKERS,
    REASON,
    SEQ,
    create_local_df,
)
from tablewake.operators.markers import mark_upserts
from tablewake.plans.consume import (
    ApplyOptions,
    ApplyStatus,
    Consumer,
    apply_batches,
    apply_landing,
)
from tablewake.sinks import replica as replicas
from tablewake.sinks.publish import append_batch, publish, reseed, stage, write_snapshot
from tablewake.sinks.replica import (
    BASE,
    BUCKET_ROWS_CONF,
    CHANGES,
    COMPACTION_MIN_ROWS_CONF,
    Replica,
)
from tablewake.sources.landing import LandingTable
from tests.support import (
    ITEM_CHANGES_SCHEMA,
    ITEMS_SCHEMA,
    KEY,
    MARKED_ITEMS_SCHEMA,
    to_multiset,
    configured,
    replayed,
)


def random_batches(count: int) -> list[list[tuple]]:
    rng = random.Random(3)
    return [
        [
            (
                rng.randrange(15),
                rng.choice([None, "a", "b"]),
                seq,
                pos,
                rng.choice(MARKERS),
            )
            for pos in range(12)
        ]
        for seq in range(1, count + 1)
    ]


@pytest.fixture(params=[1000, 4], ids=["plain", "bucketed"])
def either_layout(spark, request):
    with configured(spark, {BUCKET_ROWS_CONF: request.param}):
        yield


@pytest.mark.usefixtures("either_layout")
@pytest.mark.parametrize("fold_min_rows", [0, 1000])
def test_incremental_merges_match_full_replay_regardless_of_compaction(
    spark, target, monkeypatch, fold_min_rows
):
    monkeypatch.setattr(replicas, "MAX_CHANGE_FOLDERS", 3)
    replica, history = Replica(spark, target, KEY), []
    with configured(spark, {COMPACTION_MIN_ROWS_CONF: fold_min_rows}):
        for batch in random_batches(6):
            version = replica.merge(create_local_df(spark, batch, ITEM_CHANGES_SCHEMA))
            history += batch
            assert to_multiset(replica.read()) == to_multiset(replayed(history))
            assert (
                CHANGES not in version.tables
                or len(version.tables[CHANGES].folders) < 3
            )


@pytest.mark.parametrize("fold_min_rows", [0, 1000])
def test_keyless_replica_keeps_all_rows_regardless_of_compaction(
    spark, target, monkeypatch, fold_min_rows
):
    monkeypatch.setattr(replicas, "MAX_CHANGE_FOLDERS", 2)
    replica = Replica(spark, target, [])
    with configured(spark, {COMPACTION_MIN_ROWS_CONF: fold_min_rows}):
        for _ in range(4):
            version = replica.merge(
                create_local_df(spark, [(1, "a", 0)] * 2, MARKED_ITEMS_SCHEMA)
            )
    assert to_multiset(replica.read()) == to_multiset([(1, "a")] * 8)
    assert len(version.tables[BASE].folders) == (1 if fold_min_rows else 4)


@pytest.mark.usefixtures("either_layout")
def test_versioned_replica_handles_out_of_order_and_duplicate_batches_across_compaction(
    spark, target
):
    batches = random_batches(3)
    replica = Replica(spark, target, KEY, versioned_by=BATCH_ORDER)
    for n in (2, 0):
        replica.merge(create_local_df(spark, batches[n], ITEM_CHANGES_SCHEMA))
    replica.compact()
    for n in (1, 0):
        replica.merge(create_local_df(spark, batches[n], ITEM_CHANGES_SCHEMA))
    assert to_multiset(
        Replica(spark, target).read().select("id", "name")
    ) == to_multiset(replayed(sum(batches, [])))


def test_merge_writes_only_changes_and_keeps_older_versions_readable(spark, target):
    replica = Replica(spark, target, KEY)
    initial_version = replica.load(spark.range(100))
    merged_version = replica.merge(
        mark_upserts(spark.range(99, 102)), one_row_per_key=True
    )
    assert (
        merged_version.tables[BASE] == initial_version.tables[BASE]
        and merged_version.rows(CHANGES) == 3
    )
    assert replica.store.retired_paths(keep_versions=1) == []
    replica.compact()
    assert len(replica.store.retired_paths(keep_versions=1)) == 2
    assert [replica.read(replica.version(n)).count() for n in (1, 2, 3)] == [
        100,
        102,
        102,
    ]


def test_uncommitted_rows_are_invisible_and_conflicting_commit_fails(spark, target):
    replica = Replica(spark, target, KEY)
    parent = replica.load(spark.range(1))
    first, second = (
        replica.prepare(parent, mark_upserts(spark.range(n)), one_row_per_key=True)
        for n in (2, 3)
    )
    assert replica.read().count() == 1
    replica.commit(first)
    with pytest.raises(WriteConflictError):
        replica.commit(second)
    assert replica.read().count() == 2


@pytest.mark.usefixtures("either_layout")
def test_upsert_matches_existing_rows_after_key_type_widening(spark, target):
    replica = Replica(spark, target, KEY)
    replica.load(create_local_df(spark, [(n, "old") for n in range(9)], ITEMS_SCHEMA))
    replica.merge(
        mark_upserts(spark.range(1, 9).selectExpr("id", "'new' AS name")),
        one_row_per_key=True,
    )
    assert to_multiset(replica.read()) == to_multiset(
        (n, "new" if n else "old") for n in range(9)
    )


def test_changing_replica_key_columns_is_rejected(spark, target):
    Replica(spark, target, KEY).load(create_local_df(spark, [(1, "a")], ITEMS_SCHEMA))
    with pytest.raises(DefinitionError):
        Replica(spark, target, ["name"]).read()


def test_incompatible_type_change_is_rejected_and_leaves_replica_unchanged(
    spark, target
):
    replica = Replica(spark, target, KEY)
    replica.load(create_local_df(spark, [(1, "a")], ITEMS_SCHEMA))
    with pytest.raises(SchemaConflictError):
        replica.merge(
            mark_upserts(create_local_df(spark, [(1, 2)], "id int, name int")),
            one_row_per_key=True,
        )
    assert to_multiset(replica.read()) == to_multiset([(1, "a")])


@pytest.mark.parametrize("keys", [KEY, []])
def test_apply_batches_is_idempotent(spark, target, keys):
    changes_df = create_local_df(spark, sum(random_batches(2), []), ITEM_CHANGES_SCHEMA)
    assert apply_batches(changes_df, target, keys) == apply_batches(
        changes_df, target, keys
    )


def test_batches_after_sequence_gap_wait_for_missing_batch(spark, path, target):
    write_snapshot(create_local_df(spark, [(1, "first")], ITEMS_SCHEMA), path, KEY)
    landing = LandingTable(spark, path)
    publish(
        landing,
        stage(landing, create_local_df(spark, [(1, "third", 1)], MARKED_ITEMS_SCHEMA)),
        seq=3,
    )
    status = apply_landing(spark, path, target)
    assert (status, status.missing_seq) == (ApplyStatus(1, (3,)), 2)
    assert Replica(spark, target).version().progress["waiting"] == [3]
    publish(
        landing,
        stage(landing, create_local_df(spark, [(1, "second", 1)], MARKED_ITEMS_SCHEMA)),
        seq=2,
    )
    assert apply_landing(spark, path, target) == ApplyStatus(3)
    assert to_multiset(Replica(spark, target).read(with_seq=True)) == to_multiset(
        [(1, "third", 3)]
    )


def test_invalid_rows_raise_or_are_quarantined_once(spark, path, target):
    append_batch(
        create_local_df(
            spark, [(1, "a", 0), (None, "b", 0), (2, "c", 7)], MARKED_ITEMS_SCHEMA
        ),
        path,
        KEY,
    )
    with pytest.raises(InvalidRowsError):
        apply_landing(spark, path, target, options=ApplyOptions(stop_on_invalid=True))
    Consumer(spark, path, target).prepare()
    for _ in range(2):
        apply_landing(spark, path, target)
    replica = Replica(spark, target)
    assert replica.version().number == 1
    assert to_multiset(replica.read()) == to_multiset([(1, "a")])
    assert to_multiset(replica.quarantine().select("name", SEQ, REASON)) == to_multiset(
        [("b", 1, "null_key"), ("c", 1, "bad_marker")]
    )


def test_schema_evolution_adds_and_widens_columns_unless_disallowed(
    spark, path, target
):
    items_df = create_local_df(spark, [(1, "a"), (2, "b")], ITEMS_SCHEMA)
    for batch_df in (items_df, items_df.filter("id = 1")):
        append_batch(batch_df, path, KEY)
        apply_landing(spark, path, target)
    append_batch(
        create_local_df(spark, [(2, "x"), (2**40, "y")], "id bigint, note string"), path
    )
    with pytest.raises(SchemaConflictError):
        apply_landing(
            spark,
            path,
            target,
            options=ApplyOptions(items_df.schema, new_columns="error"),
        )
    apply_landing(spark, path, target)
    assert to_multiset(Replica(spark, target).read()) == to_multiset(
        [(1, "a", None), (2, None, "x"), (2**40, None, "y")]
    )


def test_reseed_rebuilds_replica_and_quarantine(spark, path, target):
    for _ in range(2):
        append_batch(
            create_local_df(spark, [(1, "old"), (None, "bad")], ITEMS_SCHEMA), path, KEY
        )
    apply_landing(spark, path, target)
    reseed(create_local_df(spark, [(2, "new")], ITEMS_SCHEMA), path, ["name"])
    assert apply_landing(spark, path, target).applied_seq == 1
    assert to_multiset(Replica(spark, target).read()) == to_multiset([(2, "new")])
    assert Replica(spark, target).quarantine().isEmpty()
