import pytest

from tablewake.errors import DefinitionError, LogExpiredError
from tablewake.functions.columns import create_local_df
from tablewake.operators.capture import capture_insert
from tablewake.operators.changelog import (
    CAPTURE_TABLE_FORMAT,
    LogView,
    get_all_changes,
    get_changes_after_lsn,
    apply_log,
    log_bounds,
    log_to_markers,
    get_net_changes,
    get_view_changes,
)
from tablewake.plans.backlog import (
    TransactionSpan,
    split_into_spans,
    catch_up,
    catch_up_report,
    prune_log,
)
from tablewake.plans.detectors import LogChanges
from tablewake.plans.statements import (
    STATEMENT_LOG,
    CapturedTable,
    Delete,
    Insert,
    Update,
)
from tablewake.plans.sync import mirror_table, saved_cursor, sync_cdc, sync_table
from tablewake.sinks.replica import Replica
from tablewake.sinks.store import Store
from tablewake.sources.landing import LandingTable
from tests.support import ITEMS_SCHEMA, KEY, to_multiset, day

LOG_SCHEMA = "start_lsn bigint, seq_val bigint, op string, id int, name string, committed_at timestamp_ntz"
ENTRIES = [
    (1, 0, "I", 1, "a"),
    (2, 0, "I", 2, "b"),
    (3, 0, "U", 1, "a2"),
    (4, 0, "U", 1, "a3"),
    (4, 1, "D", 9, "old"),
    (4, 2, "I", 9, "back"),
    (5, 0, "U", 2, None),
    (6, 0, "D", 1, "a3"),
]


@pytest.fixture
def log(spark):
    return create_local_df(
        spark, [(*entry, day(entry[0])) for entry in ENTRIES], LOG_SCHEMA
    )


@pytest.fixture
def table(spark):
    return create_local_df(spark, [(8, "kept"), (9, "old")], ITEMS_SCHEMA)


EXPECTED_FINAL_ROWS = to_multiset([(2, None), (8, "kept"), (9, "back")])


def wide(position: int) -> str:
    """Return a 10-byte hex LSN. The high bit is set from position 4 onward, so a signed comparison would fail."""
    return f"{position * 32:02X}" + "00" * 9


@pytest.mark.parametrize("position", [int, wide])
def test_all_and_net_changes_in_lsn_range(log, position):
    if position is wide:
        log = log.selectExpr(
            "unhex(hex(start_lsn * 32) || repeat('00', 9)) AS start_lsn",
            *log.columns[1:],
        )

    def collect_net_changes(start, end):
        return to_multiset(
            get_net_changes(log, KEY, position(start), position(end)).select(
                "op", "id", "name"
            )
        )

    assert tuple(log_bounds(log).first()) == (position(1), position(6))
    assert get_all_changes(log, position(3), position(5)).count() == 5
    assert collect_net_changes(1, 6) == to_multiset([("I", 2, None), ("U", 9, "back")])
    assert collect_net_changes(3, 6) == to_multiset(
        [("D", 1, "a3"), ("U", 2, None), ("U", 9, "back")]
    )
    assert collect_net_changes(1, 3) == to_multiset([("I", 1, "a2"), ("I", 2, "b")])


def test_saved_lsn_is_not_reread(log):
    changes_df, position = get_changes_after_lsn(log, KEY, 4)
    assert (to_multiset(log_to_markers(changes_df, KEY)), position) == (
        to_multiset([(2, None, 1), (1, None, 2)]),
        6,
    )
    changes_df, position = get_changes_after_lsn(log, KEY, 6, net=True)
    assert (changes_df.count(), position) == (0, 6)


def test_capture_table_format_supports_numeric_codes_and_before_images(spark):
    log_format = CAPTURE_TABLE_FORMAT
    entries = [
        (1, 0, 2, 1, "a"),
        (2, 0, 3, 5, "before"),
        (2, 0, 4, 5, "after"),
        (3, 0, 1, 6, "gone"),
    ]
    log_df = create_local_df(
        spark,
        entries,
        f"`__$start_lsn` bigint, `__$seqval` int, `__$operation` int, {ITEMS_SCHEMA}",
    )
    changes_df = log_to_markers(
        get_net_changes(
            log_df.selectExpr("*", "7 AS `__$update_mask`"), KEY, form=log_format
        ),
        KEY,
        log_format,
    )
    assert to_multiset(changes_df) == to_multiset(
        [(1, "a", 0), (5, "after", 1), (6, None, 2)]
    )


@pytest.mark.parametrize("reading", ["last", "net", "all"])
def test_all_read_modes_produce_the_same_replica(table, log, path, target, reading):
    for end_lsn in (0, 3, 6):
        replica = mirror_table(
            table,
            path,
            target,
            KEY,
            LogChanges(log.filter(f"start_lsn <= {end_lsn}"), reading),
        )
    assert to_multiset(replica.read()) == EXPECTED_FINAL_ROWS


def test_empty_net_changes_advance_cursor_without_publishing(spark, table, log, path):
    sync_cdc(table, log.limit(0), path, KEY)
    assert sync_cdc(table, log.filter("id = 1"), path, KEY, "net") is None
    assert saved_cursor(spark, path) == 6


def test_transient_row_captured_by_full_load_is_deleted(table, log, path, target):
    snapshot_df = apply_log(table, log.filter("start_lsn <= 1"), KEY)
    mirror_table(snapshot_df, path, target, KEY, LogChanges(log.limit(0)))
    assert (
        to_multiset(mirror_table(table, path, target, KEY, LogChanges(log)).read())
        == EXPECTED_FINAL_ROWS
    )


def test_pruning_preserves_final_state_and_expires_lagging_consumers(
    spark, table, log, path, target
):
    sync_cdc(table, log.filter("start_lsn <= 2"), path, KEY)
    cutoff_lsn = prune_log(table, log, KEY, day(5), target).progress["pruned_through"]
    store = Store(spark, target)
    assert (cutoff_lsn, store.read("log").count()) == (4, 2)
    assert (
        to_multiset(apply_log(store.read("base"), store.read("log"), KEY))
        == EXPECTED_FINAL_ROWS
    )
    with pytest.raises(LogExpiredError):
        sync_table(
            table, path, KEY, LogChanges(store.read("log"), pruned_through=cutoff_lsn)
        )


def test_expired_mirror_falls_back_to_snapshot_diff_then_resumes_cdc(
    spark, path, target
):
    def mirror_and_collect(rows, *entries, **detector_options):
        log_df = create_local_df(
            spark, [(*entry, None) for entry in entries], LOG_SCHEMA
        )
        detector = LogChanges(log_df, compare_if_expired=True, **detector_options)
        return to_multiset(
            mirror_table(
                create_local_df(spark, rows, ITEMS_SCHEMA), path, target, KEY, detector
            ).read()
        )

    mirror_and_collect([(1, "same"), (2, "old"), (3, "gone")], (1, 0, "I", 1, "same"))
    current_rows = [(1, "same"), (2, "new"), (4, "added")]
    assert mirror_and_collect(
        current_rows, (6, 0, "I", 4, "added"), pruned_through=5
    ) == to_multiset(current_rows)
    assert mirror_and_collect(
        [], (7, 0, "D", 4, "added"), pruned_through=6
    ) == to_multiset(current_rows[:2])
    published = [
        (receipt.rows, receipt.notes["cursor"])
        for receipt in LandingTable(spark, path).receipts(0)
    ]
    assert published == [(3, 1), (3, 6), (1, 7)]


def test_spans_never_split_a_transaction(log):
    assert list(split_into_spans(log, limit=2)) == [
        TransactionSpan(1, 2, 2),
        TransactionSpan(3, 3, 1),
        TransactionSpan(4, 4, 3),
        TransactionSpan(5, 6, 2),
    ]


def test_catch_up_resumes_from_saved_cursor(spark, table, log, path, target):
    assert catch_up(table, log, path, target, KEY, limit=3, max_batches=1) == 1
    assert saved_cursor(spark, path) == 3
    assert catch_up(table, log, path, target, KEY, limit=3) == 2
    assert to_multiset(Replica(spark, target).read()) == EXPECTED_FINAL_ROWS
    expected_report = [
        (1, "1", "3", 3, 2, 4),
        (2, "4", "4", 3, 2, 4),
        (3, "5", "6", 2, 2, 3),
    ]
    assert to_multiset(catch_up_report(spark, path, target)) == to_multiset(
        expected_report
    )


def test_insert_rejects_existing_duplicate_and_null_keys(spark, table):
    incoming_df = create_local_df(
        spark, [(9, "taken"), (1, "a"), (1, "a"), (1, "b"), (None, "c")], ITEMS_SCHEMA
    )
    result = capture_insert(table, incoming_df, KEY, lsn="0A")
    assert to_multiset(result.table) == to_multiset([(1, "a"), (8, "kept"), (9, "old")])
    assert to_multiset(result.log) == to_multiset([(b"\x0a", 0, "I", 1, "a")])
    assert to_multiset(result.offers.select("outcome")) == to_multiset(
        zip(["exists", "inserted", "repeated", "repeated", "null_key"])
    )


def test_replaying_all_or_net_changes_reproduces_stored_table(spark, target):
    initial_df = create_local_df(
        spark, [(1, 10, 20), (2, None, 5), (3, 30, 40)], "id int, a int, b int"
    )
    cdc_table = CapturedTable(spark, target, KEY, initial_df)
    cdc_table.execute(
        Insert(initial_df.selectExpr("id + 2 AS id", "a", "b")),
        Update("a < 30", {"a": "b", "b": "a"}),
    )
    CapturedTable(spark, target, KEY).execute(Delete("a >= 30"))
    expected = to_multiset([(1, 20, 10), (2, None, 5), (4, None, 5)])
    assert to_multiset(cdc_table.rows()) == expected
    assert to_multiset(
        cdc_table.offers().filter("outcome != 'inserted'").select("id", "lsn")
    ) == to_multiset([(3, 1)])
    for changes_df in (
        cdc_table.log(),
        get_net_changes(cdc_table.log(), KEY, form=STATEMENT_LOG),
    ):
        assert (
            to_multiset(apply_log(initial_df, changes_df, KEY, STATEMENT_LOG))
            == expected
        )


def test_failed_statement_rolls_back_transaction(spark, table, target):
    cdc_table = CapturedTable(spark, target, KEY, table)
    cdc_table.execute(Delete("id = 8"))
    with pytest.raises(DefinitionError):
        cdc_table.execute(Delete("true"), Update("true", {"id": "id + 1"}))
    assert to_multiset(cdc_table.rows()) == to_multiset([(9, "old")])


def test_view_without_before_images_emits_upsert_or_delete_per_changed_key(spark):
    entries = [
        (1, 0, "I", 1, "in"),
        (2, 0, "U", 1, "out"),
        (2, 1, "U", 2, "in"),
        (3, 0, "D", 3, "in"),
    ]
    log_df = create_local_df(
        spark,
        entries,
        "start_lsn bigint, seq_val bigint, op string, id int, name string",
    )
    changes_df = get_view_changes(log_df, KEY, LogView(condition="name = 'in'"))
    assert to_multiset(changes_df) == to_multiset(
        [(1, None, 2), (2, "in", 4), (3, None, 2)]
    )
