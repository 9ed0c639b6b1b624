import json
import re
from dataclasses import replace
from datetime import datetime
from functools import partial

import duckdb
import pytest

from tablewake.errors import LogExpiredError
from tablewake.functions.stamps import format_cursor
from tablewake.jobs import loads, projects, syncs
from tablewake.operators.definitions import MirrorSpec
from tablewake.plans.project import sync_project
from tablewake.sinks.control import ControlTable
from tablewake.sources.batches import read_landing_parquet
from tablewake.sources.database import SparkSource
from tablewake.sources.landing import LandingTable
from tests.support import KEY, to_multiset, connect_duckdb, day, make_timestamped_df

ITEMS_SPEC = MirrorSpec(
    "items",
    "SELECT * FROM items",
    KEY,
    ["created_on"],
    "only_insert",
    connection="shop",
)


@pytest.fixture
def source(spark):
    return SparkSource(
        {"items": make_timestamped_df(spark, (1, "a", 1, None), (2, "b", 2, None))}
    )


@pytest.fixture
def control(spark, tmp_path):
    return ControlTable(spark, str(tmp_path / "control"))


def get_sync_states(control):
    return [
        (row.next_file_sequence, row.saved_cursor)
        for row in control.read().orderBy("def_id").collect()
    ]


def test_invalid_definitions_are_rejected_unchanged_while_valid_ones_advance(
    spark, source, control, path
):
    incremental_spec = replace(ITEMS_SPEC, next_seq=2, cursor="2024-03-01 00:00:00")
    invalid_specs = [
        replace(ITEMS_SPEC, name="mode", mode="Only_Insert"),
        replace(ITEMS_SPEC, name="code", mode="condition", condition=" "),
        replace(ITEMS_SPEC, name="table", base_query="SELECT * FROM nowhere"),
        replace(ITEMS_SPEC, name="command", base_query="DROP TABLE items"),
        replace(
            ITEMS_SPEC, name="values", base_query="SELECT *, INT(name) AS n FROM items"
        ),
        replace(ITEMS_SPEC, name="key", keys=["missing"]),
        replace(ITEMS_SPEC, name="../outside"),
        replace(ITEMS_SPEC, name="connection", connection="unknown"),
        replace(incremental_spec, name="cursor", cursor="None"),
        replace(incremental_spec, name="stamps", stamps=[]),
        replace(
            incremental_spec, name="condition", mode="condition", condition="nope >"
        ),
    ]
    control.add_specs(
        "p",
        [ITEMS_SPEC, replace(ITEMS_SPEC, name="paused", active=False), *invalid_specs],
    )
    control.add_specs("other", [ITEMS_SPEC])
    initial_states = get_sync_states(control)
    runs = sync_project(spark, control, "p", {"shop": source}, path)
    assert [run.outcome for run in runs] == ["full", "inactive"] + ["rejected"] * len(
        invalid_specs
    )
    assert get_sync_states(control) == [(2, format_cursor(day(2))), *initial_states[1:]]


def test_restarted_definition_replaces_previous_batches(spark, source, control, path):
    control.add_specs("p", [ITEMS_SPEC])
    outcomes = [
        sync_project(spark, control, "p", source, path)[0].outcome for _ in range(2)
    ]
    control.restart(1)
    outcomes.append(sync_project(spark, control, "p", source, path)[0].outcome)
    assert outcomes == ["full", "incremental", "full"]
    assert LandingTable(spark, f"{path}/items").last_seq() == 1


def test_definitions_with_duplicate_names_do_not_mix_rows(spark, source, control, path):
    control.add_specs(
        "p",
        [
            replace(ITEMS_SPEC, base_query=f"SELECT * FROM items WHERE id = {n}")
            for n in (1, 2)
        ],
    )
    sync_project(spark, control, "p", source, path)
    assert [run.outcome for run in sync_project(spark, control, "p", source, path)] == [
        "rejected",
        "incremental",
    ]
    assert to_multiset(
        read_landing_parquet(spark, f"{path}/items").select("id")
    ) == to_multiset([(2,), (2,)])


def test_empty_source_is_loaded_once_and_cursor_is_monotonic(
    spark, source, control, path
):
    control.add_specs("p", [ITEMS_SPEC])
    sources = [
        SparkSource({"items": source.tables["items"].filter(f"id <= {n}")})
        for n in (0, 2, 1)
    ]
    receipts = [
        sync_project(spark, control, "p", snapshot, path)[0].receipt
        for snapshot in sources
    ]
    assert [(receipt.seq, receipt.rows) for receipt in receipts] == [
        (1, 0),
        (2, 2),
        (3, 0),
    ]
    assert get_sync_states(control) == [(4, format_cursor(day(2)))]


def test_changes_query_receives_saved_and_new_lsn(spark, source, control, path):
    changes_query = (
        "SELECT :new_lsn AS start_lsn, 0 AS seq_val, 'U' AS op, :saved_lsn AS id"
    )
    spec = replace(
        ITEMS_SPEC,
        mode="change_log",
        changes_query=changes_query,
        position_query="SELECT 9L",
        next_seq=2,
        cursor="5",
    )
    control.add_specs("p", [spec])
    sync_project(spark, control, "p", source, path)
    assert (
        read_landing_parquet(spark, f"{path}/items").first().id,
        get_sync_states(control),
    ) == (5, [(3, "9")])


def test_batch_published_before_crash_is_recorded_and_not_republished(
    spark, source, control, path, monkeypatch
):
    control.add_specs("p", [ITEMS_SPEC])
    sync_project(spark, control, "p", source, path)
    with monkeypatch.context() as patched:
        patched.setattr(ControlTable, "advance", lambda *_: None)
        sync_project(spark, control, "p", source, path)
    updated_source = SparkSource(
        {"items": make_timestamped_df(spark, (3, "c", 9, None))}
    )
    sync_project(spark, control, "p", updated_source, path)
    assert get_sync_states(control) == [(3, format_cursor(day(2)))]
    assert read_landing_parquet(spark, f"{path}/items").count() == 3


def test_restart_requested_during_sync_is_not_lost(spark, source, control, path):
    class RestartingSource(SparkSource):
        def query(self, *args):
            control.restart(1)
            return super().query(*args)

    control.add_specs(
        "p", [replace(ITEMS_SPEC, next_seq=2, cursor="2024-03-01 00:00:00")]
    )
    sync_project(spark, control, "p", RestartingSource(source.tables), path)
    assert get_sync_states(control) == [(None, None)]


def test_update_is_retried_on_latest_version_after_write_conflict(
    spark, control, monkeypatch
):
    control.add_specs("p", [ITEMS_SPEC, replace(ITEMS_SPEC, name="other")])
    original_commit = control.store.commit

    def commit_after_concurrent_write(version):
        monkeypatch.undo()
        ControlTable(spark, control.store.root.path).remove(2)
        original_commit(version)

    monkeypatch.setattr(control.store, "commit", commit_after_concurrent_write)
    control.update(1, active=False)
    assert to_multiset(control.read().select("def_id", "active")) == to_multiset(
        [(1, False)]
    )


def test_connection_error_is_raised_after_other_definitions_are_recorded(
    spark, source, control, path
):
    class UnreachableSource(SparkSource):
        def query(self, *args):
            raise ConnectionError

    control.add_specs(
        "p", [replace(ITEMS_SPEC, name="far", connection="far"), ITEMS_SPEC]
    )
    with pytest.raises(ConnectionError):
        sync_project(
            spark, control, "p", {"shop": source, "far": UnreachableSource()}, path
        )
    assert [seq for seq, _ in get_sync_states(control)] == [None, 2]


def test_comparison_without_timestamps_syncs_incrementally_against_published_batches(
    spark, source, control, path
):
    control.add_specs("p", [replace(ITEMS_SPEC, mode="comparation", stamps=[])])
    sync_project(spark, control, "p", source, path)
    (run,) = sync_project(
        spark,
        control,
        "p",
        SparkSource({"items": make_timestamped_df(spark, (1, "a", 1, None))}),
        path,
    )
    assert (run.outcome, run.receipt.seq, run.receipt.rows) == ("incremental", 2, 1)


def test_change_log_definition_is_rejected_when_unread_entries_are_pruned(
    spark, source, control, path
):
    changes_query = "SELECT 9L AS start_lsn, 0 AS seq_val, 'U' AS op, * FROM items"
    spec = replace(
        ITEMS_SPEC,
        mode="change_log",
        changes_query=changes_query,
        position_query="SELECT 9L, 5L",
        next_seq=2,
    )
    control.add_specs(
        "p", [replace(spec, name="slow", cursor="4"), replace(spec, cursor="5")]
    )
    expired_run, current_run = sync_project(spark, control, "p", source, path)
    assert (expired_run.outcome, type(expired_run.error)) == (
        "rejected",
        LogExpiredError,
    )
    assert (current_run.receipt.rows, get_sync_states(control)) == (
        2,
        [(2, "4"), (3, "9")],
    )


def result_of(definition: dict, run: int) -> str:
    return f"""(WITH txns AS (SELECT * EXCLUDE (run_no) FROM txn_states WHERE run_no = {run}),
                merchants AS (SELECT * EXCLUDE (run_no) FROM merchant_states WHERE run_no = {run}),
                payments AS (SELECT * EXCLUDE (first_run) FROM main.payments WHERE first_run <= {run})
                {definition["base_query"]})"""


def expected_run(connection, definition: dict) -> tuple:
    """Compute the expected sync result for one definition, using DuckDB as a reference."""
    subquery_for_run = partial(result_of, definition)
    mode = definition["change_detection_mode"]
    condition = (definition["change_detection_code"] or "").strip()
    cursor = definition["saved_cursor"]
    seq = definition["next_file_sequence"]
    if mode not in ("condition", "only_insert", "comparation") or (
        mode == "condition" and not condition
    ):
        raise ValueError(mode)
    keys = json.loads(definition["unique_keys"])
    timestamp_columns = json.loads(definition["timestamp_keys"])
    timestamp_expr = f"greatest({', '.join(timestamp_columns)})"
    row_count, max_timestamp = connection.execute(
        f"SELECT count(*), max({timestamp_expr}) FROM {subquery_for_run(3)}"
    ).fetchall()[0]
    if not cursor or not seq or seq < 2:
        return "full", 1, row_count, 0, 0, max_timestamp
    if mode == "comparation":
        snapshots = (
            connection.sql(
                f"SELECT {', '.join(keys)}, * FROM {subquery_for_run(n)}"
            ).fetchall()
            for n in (2, 3)
        )
        old, new = ({row[: len(keys)]: row for row in rows} for rows in snapshots)
        n_updates = sum(old[key] != new[key] for key in old.keys() & new.keys())
        return (
            "incremental",
            seq,
            len(old.keys() ^ new.keys()) + n_updates,
            n_updates,
            len(old.keys() - new),
            max_timestamp,
        )
    count_query = f"SELECT count(*), count(*) FILTER ({condition if mode == 'condition' else False}) FROM {subquery_for_run(3)}"
    change_counts = connection.execute(
        f"{count_query} WHERE {timestamp_expr} >= ?", [datetime.fromisoformat(cursor)]
    ).fetchall()[0]
    return "incremental", seq, *change_counts, 0, max_timestamp


def test_cards_project_sync_matches_duckdb_reference(spark, any_dir):
    connection, expected = connect_duckdb(any_dir), []
    definitions = connection.sql("FROM mirror_defs WHERE project_name = 'cards'")
    for definition in (
        dict(zip(definitions.columns, row)) for row in definitions.fetchall()
    ):
        try:
            outcome = (
                expected_run(connection, definition)
                if definition["active"]
                else ("inactive", *[None] * 5)
            )
        except (ValueError, duckdb.CatalogException):
            outcome = ("rejected", *[None] * 5)
        expected.append((definition["def_id"], definition["query_name"], *outcome))
    assert to_multiset(syncs.sync_project(spark, any_dir)) == to_multiset(expected)


def expected_status(connection, definition: dict) -> tuple:
    timestamp_columns = json.loads(definition["timestamp_keys"])
    seq = definition["next_file_sequence"] or 0
    cursor = definition["saved_cursor"] and datetime.fromisoformat(
        definition["saved_cursor"]
    )
    if cursor and not re.fullmatch(r".{19}(\.[0-9]{1,7})?", definition["saved_cursor"]):
        raise ValueError("a cursor has a time of day and at most seven fraction digits")
    timestamp_query = f"SELECT greatest({', '.join(['NULL::TIMESTAMP', *timestamp_columns])}) FROM {result_of(definition, 3)}"
    timestamps = [
        timestamp for (timestamp,) in connection.sql(timestamp_query).fetchall()
    ]
    max_timestamp = max(filter(None, timestamps), default=None)
    if not cursor or seq < 2 or not timestamp_columns:
        return (
            "unstamped" if cursor and seq >= 2 else "needs_load",
            len(timestamps),
            max_timestamp,
            None,
            None,
            None,
        )
    n_pending = sum(timestamp > cursor for timestamp in filter(None, timestamps))
    lag_seconds = int((max_timestamp - cursor).total_seconds()) if n_pending else 0
    return (
        "behind" if n_pending else "current",
        len(timestamps),
        max_timestamp,
        seq - 1,
        n_pending,
        lag_seconds,
    )


def test_status_report_matches_duckdb_reference(spark, any_dir):
    connection, expected = connect_duckdb(any_dir), []
    definitions = connection.sql("FROM mirror_defs")
    for definition in (
        dict(zip(definitions.columns, row)) for row in definitions.fetchall()
    ):
        try:
            status = (
                expected_status(connection, definition)
                if definition["active"]
                else ("inactive", *[None] * 5)
            )
        except (ValueError, duckdb.CatalogException):
            status = ("unreadable", *[None] * 5)
        expected.append(
            (
                definition["def_id"],
                definition["project_name"],
                definition["query_name"],
                *status,
            )
        )
    assert to_multiset(projects.project_status(spark, any_dir)) == to_multiset(expected)


def test_onboarding_registers_each_loaded_table_under_a_new_id(spark, data_dir):
    connection = connect_duckdb(data_dir)
    row_counts = connection.execute("""
        SELECT (SELECT count(*) FROM merchant_states WHERE run_no = 1), (SELECT count_if(first_run <= 1) FROM payments),
               (SELECT count(*) FROM txn_states WHERE run_no = 1)""").fetchall()[0]
    registered = (
        loads.full_load_and_register(spark, data_dir).orderBy("query_name").collect()
    )
    assert [
        (row.query_name, row.key_columns, row.n_rows) for row in registered
    ] == list(
        zip(
            ["merchants", "payments", "txns"],
            [["merchant_id"], [], ["txn_id"]],
            row_counts,
        )
    )
    existing_ids = {
        def_id
        for (def_id,) in connection.sql("SELECT def_id FROM mirror_defs").fetchall()
    }
    assert len({row.def_id for row in registered} - existing_ids) == 3
    for row in registered:
        assert row.base_query == f"SELECT * FROM {row.query_name}"
        assert row.project_name == row.connection_name == "simple_mirroring"
        assert (row.change_detection_mode, row.active) == ("condition", True)
