import re

import pytest

from tablewake import cli
from tablewake.functions.columns import SEQ, create_local_df
from tablewake.operators.catalog import REGISTRY_SCHEMA
from tablewake.plans.text_zone import ZoneReplicas
from tablewake.sinks.publish import write_snapshot
from tablewake.sinks.replica import Replica
from tablewake.sinks.store import Store
from tests.support import to_multiset, simulate_external_reload, make_timestamped_df


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args) -> str:
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_load_sync_apply_repair_and_restart(spark, run, tmp_path):
    root, replica_dir, old_dir, new_dir = (
        tmp_path / name for name in ("zone", "replica", "old", "new")
    )
    current_df = make_timestamped_df(spark, (1, "A", 1, 3), (3, "c", 4, None))
    make_timestamped_df(spark, (1, "a", 1, None), (2, "b", 2, None)).write.parquet(
        f"{old_dir}/items.parquet"
    )
    current_df.write.parquet(f"{new_dir}/items.parquet")

    assert "items: batch 1, 2 rows" in run(
        "load", root, "items:id", "--parquet", old_dir
    )
    assert "items: batch 2, 2 rows, cursor 2024-03-04T" in run(
        "sync", root, "items:id", "--parquet", new_dir
    )
    assert "applied up to batch 2" in run("apply", root / "items", replica_dir)
    assert "1 rows repaired" in run(
        "repair", "items", root / "items", replica_dir, "--parquet", new_dir
    )
    assert to_multiset(Replica(spark, str(replica_dir)).read()) == to_multiset(
        current_df
    )
    run("status", root / "items", "--after", 1, "--output", tmp_path / "status")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "status")).select(SEQ, "n_deletes")
    ) == to_multiset([(2, 0), (3, 1)])
    assert run("apply-all", root, tmp_path / "all") == "items: applied up to batch 3\n"
    run("restart", root / "items")
    assert "items: batch 1, 2 rows" in run(
        "sync", root, "items:id", "--parquet", new_dir
    )
    assert run("retired", root / "items").endswith("zone/_retired/items/1\n")


def test_status_shows_every_batch(run, path):
    simulate_external_reload(path, [[n] for n in range(60)])
    assert len(re.findall(r"(?m)^\|[0-9]+ ", run("status", path))) == 60


def test_delimited_tables_are_applied_and_reported_in_status(spark, run, tmp_path):
    table_dir = tmp_path / "zone" / "items"
    table_dir.mkdir(parents=True)
    (table_dir / "_metadata.json").write_text(
        '{"keyColumns": ["id"], "FileFormat": "DelimitedText"}'
    )
    (table_dir / "00000000000000000001.csv").write_text("id,name\n1,a\n1,b\n,c\n")
    run("apply-text-zone", table_dir.parent, tmp_path / "replica")
    assert to_multiset(
        ZoneReplicas(spark, str(tmp_path / "replica")).read().select("id", "name")
    ) == to_multiset([("1", "b")])
    assert "|1|3|2|0|0|0|1|1|" in run("status", table_dir).replace(" ", "")


def test_register_run_and_edit_a_project(spark, run, tmp_path):
    root = tmp_path / "zone"
    control_dir = tmp_path / "control"
    make_timestamped_df(spark, (1, "a", 1, None)).write.parquet(
        f"{tmp_path}/items.parquet"
    )
    run(
        "load", root, "items:", "--parquet", tmp_path, "--register", control_dir, "shop"
    )
    assert "|current|" in run("overview", control_dir, "--parquet", tmp_path)
    outcomes = []
    for action in ("pause", "resume", "restart", "remove"):
        run("definition", control_dir, 1, action)
        outcomes.append(
            run("project", control_dir, "shop", root, "--parquet", tmp_path).split(",")[
                0
            ]
        )
    assert outcomes == ["items: inactive", "items: incremental", "items: full", ""]


def test_existing_landing_and_control_tables_are_migrated(spark, run, tmp_path):
    root = tmp_path / "zone"
    control_dir = tmp_path / "control"
    items_df = make_timestamped_df(spark, (1, "a", 1, None), (2, "b", 5, None))
    items_df.write.parquet(f"{tmp_path}/items.parquet")
    write_snapshot(items_df.filter("id = 1"), f"{root}/items", ["id"])
    run("take-over", root / "items", "2024-03-01 00:00:00")
    assert "batch 2, 1 rows" in run("sync", root, "items:id", "--parquet", tmp_path)

    spark.sql(
        """
        SELECT 4 AS id, 'shop' AS proyect_name, 'db' AS connection_name, 'copy' AS query_name,
               'SELECT * FROM items' AS base_query, '[]' AS unique_keys, '["created_on"]' AS timestamp_keys,
               'only_insert' AS change_detection_mode, 9L AS next_file_sequence,
               '2024-03-02 00:00:00' AS `current_timestamp`, true AS active"""
    ).write.parquet(f"{tmp_path}/old.parquet")
    run("import-control", "old", control_dir, "--parquet", tmp_path)
    assert "copy: incremental, batch 9, 1 rows" in run(
        "project", control_dir, "shop", root, "--parquet", tmp_path
    )


def test_set_keys_overwrites_previous_key_selection(spark, run, tmp_path):
    entries = [
        (1, "db", "dbo.t", "a", "int", True),
        (2, "db", "dbo.t", "b", "int", None),
    ]
    create_local_df(spark, entries, REGISTRY_SCHEMA).write.parquet(f"{tmp_path}/old")
    for name, options in (("b", ["--start-from", tmp_path / "old"]), ("a", [])):
        key_selection_sql = f"SELECT 'db' AS connection_name, 'dbo.t' AS object_name, array('{name}') AS key_columns"
        spark.sql(key_selection_sql).write.parquet(f"{tmp_path}/{name}")
        run("set-keys", tmp_path / name, tmp_path / "registry", *options)
        registry_df = Store(spark, f"{tmp_path}/registry").read("registry")
        assert to_multiset(
            registry_df.filter("unique_key").select("column_name")
        ) == to_multiset([(name,)])


def test_jobs_are_documented_and_can_be_run_by_name(spark, run, data_dir, tmp_path):
    assert all(job.__doc__ for job in cli.discover_jobs().values())
    run("job", "log_bounds", data_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_user_error_prints_message_instead_of_traceback(run, capsys, tmp_path):
    with pytest.raises(SystemExit):
        run("apply", tmp_path / "nowhere", tmp_path / "replica")
    assert "has no manifest" in capsys.readouterr().err
