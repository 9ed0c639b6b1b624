import json
import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tablewake.errors import DefinitionError, SchemaConflictError, WriteConflictError
from tablewake.functions.columns import MARKER, POS, SEQ, create_local_df
from tablewake.operators.markers import mark_upserts
from tablewake.plans.consume import ApplyOptions, apply_landing
from tablewake.sinks import publish as publishing
from tablewake.sinks.publish import (
    FLAT_LAYOUT,
    append_batch,
    publish,
    reseed,
    stage,
    write_snapshot,
)
from tablewake.sinks.replica import Replica
from tablewake.sources.batches import read_landing_parquet, with_row_numbers
from tablewake.sources.files import Journal, Location, format_sequence_number
from tablewake.sources.landing import LandingTable, table_path
from tests.support import (
    ITEMS_SCHEMA,
    KEY,
    MARKED_ITEMS_SCHEMA,
    to_multiset,
    configured,
    simulate_external_reload,
)


def list_batch_numbers(spark, path):
    return [batch.seq for batch in LandingTable(spark, path).batches()]


def test_snapshot_writes_manifest_and_first_batch_without_markers(spark, path):
    receipt = write_snapshot(
        create_local_df(spark, [(1, "a"), (1, "a")], ITEMS_SCHEMA), path, KEY
    )
    assert (receipt.seq, receipt.rows) == (1, 2)
    assert json.loads(Path(path, "_metadata.json").read_text()) == {
        "keyColumns": ["id"]
    }
    assert (
        pq.read_table(Path(path, "00000000000000000001.parquet")).to_pylist()
        == [{"id": 1, "name": "a"}] * 2
    )
    with pytest.raises(WriteConflictError):
        write_snapshot(create_local_df(spark, [], ITEMS_SCHEMA), path, KEY)


def test_numbers_batches_sequentially_and_skips_empty_batches_by_default(spark, path):
    changes_df = create_local_df(spark, [(1, "a", 0)], MARKED_ITEMS_SCHEMA).select(
        MARKER, "id", "name"
    )
    assert append_batch(changes_df, path, KEY).seq == 1
    assert append_batch(changes_df.limit(0), path) is None
    assert append_batch(changes_df.limit(0), path, skip_empty=False).seq == 2
    assert pq.read_table(
        Path(path, f"{format_sequence_number(1)}.parquet")
    ).column_names == ["id", "name", MARKER]
    assert not list(Path(path, "_staging").iterdir())
    with pytest.raises(DefinitionError, match="needs a reload"):
        append_batch(changes_df, path, ["name"])


def test_does_not_overwrite_published_batch(spark, path):
    write_snapshot(spark.range(3), path, KEY)
    landing = LandingTable(spark, path)
    with pytest.raises(WriteConflictError):
        publish(landing, stage(landing, spark.range(9)), seq=1)
    assert read_landing_parquet(spark, path).count() == 3


def test_reads_external_batches_and_appends_in_same_layout(spark, path):
    folder = Path(path)
    (folder / f"{format_sequence_number(9)}.parquet.tmp").mkdir(parents=True)
    (folder / "_metadata.json").write_text('{"KeyColumns": ["id"]}')
    first_batch = pa.table({"id": pa.array([1], pa.int32()), "name": ["a"]})
    pq.write_table(first_batch, folder / f"{format_sequence_number(1)}.parquet")
    second_batch = pa.table({MARKER: [1, None], "id": [1, 2**40], "note": ["n", None]})
    pq.write_table(second_batch, folder / f"{format_sequence_number(2)}.parquet")
    df = read_landing_parquet(spark, path)
    assert df.columns == ["id", "name", "note", SEQ, POS, MARKER]
    assert to_multiset(df) == to_multiset(
        [
            (1, "a", None, 1, 0, 0),
            (1, None, "n", 2, 0, 1),
            (2**40, None, None, 2, 1, None),
        ]
    )
    append_batch(mark_upserts(spark.range(1).coalesce(1)), path)
    assert (folder / f"{format_sequence_number(3)}.parquet").is_file()


def test_applies_pandas_batches_with_schema_drift(spark, path, target):
    """pandas writes nanosecond timestamps, untyped all-null columns, and doubles for integers with nulls."""
    timestamps = pd.to_datetime(
        ["2024-03-10 02:30:00.123456700", "1969-12-31 23:59:59.999999900"]
    )
    batch_pdfs = [
        pd.DataFrame(
            {"id": [1, 2], "stock": [5, 6], "note": [None, None], "at": timestamps}
        ),
        pd.DataFrame(columns=["id", "stock", "note", "at", MARKER]),
        pd.DataFrame(
            {
                "id": [3, 4],
                "stock": [7, None],
                "note": ["x", None],
                "at": [None, None],
                MARKER: [0, 1],
            }
        ),
    ]
    Path(path).mkdir()
    Path(path, "_metadata.json").write_text('{"keyColumns": ["id"]}')
    for seq, pdf in enumerate(batch_pdfs, 1):
        pdf.to_parquet(
            Path(path, f"{format_sequence_number(seq)}.parquet"), index=False
        )
    apply_landing(spark, path, target, upto_seq=1)
    apply_landing(spark, path, target, upto_seq=2)
    with pytest.raises(SchemaConflictError, match="stock"):
        apply_landing(spark, path, target)
    apply_landing(
        spark, path, target, options=ApplyOptions(StructType.fromDDL("stock bigint"))
    )
    assert to_multiset(
        Replica(spark, target).read().select("id", "stock", "note", "at")
    ) == to_multiset(
        [
            (1, 5, None, datetime(2024, 3, 10, 2, 30, 0, 123456)),
            (2, 6, None, datetime(1969, 12, 31, 23, 59, 59, 999999)),
            (3, 7, "x", None),
            (4, None, None, None),
        ]
    )


def test_ignores_batch_directory_until_success_marker_exists(spark, path):
    write_snapshot(spark.range(1), path, KEY)
    incomplete_dir = Path(path, f"{format_sequence_number(2)}.parquet")
    incomplete_dir.mkdir()
    pq.write_table(pa.table({"id": [5]}), incomplete_dir / "part-0.parquet")
    assert list_batch_numbers(spark, path) == [1]
    (incomplete_dir / "_SUCCESS").touch()
    assert to_multiset(
        read_landing_parquet(spark, path, after_seq=1).select("id", SEQ)
    ) == to_multiset([(5, 2)])


def test_scans_only_batches_in_sequence_range(spark, path):
    for _ in range(3):
        append_batch(spark.range(2).coalesce(1), path, KEY)
    (input_file,) = read_landing_parquet(
        spark, path, after_seq=1, upto_seq=2
    ).inputFiles()
    assert format_sequence_number(2) in input_file
    assert read_landing_parquet(spark, path, after_seq=3).columns == [
        "id",
        SEQ,
        POS,
        MARKER,
    ]


@pytest.mark.parametrize("flat", [False, True])
def test_preserves_row_order_across_part_files(spark, path, flat):
    with configured(spark, {FLAT_LAYOUT: flat, "spark.sql.files.maxRecordsPerFile": 4}):
        receipt = write_snapshot(spark.range(0, 30, numPartitions=3), path, [])
    df = read_landing_parquet(spark, path)
    assert receipt.last_seq == (9 if flat else 1)
    assert [row.id for row in df.orderBy(SEQ, POS).collect()] == list(range(30))
    if not flat:
        assert with_row_numbers(df, "n").where("n != id + 1").isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "part-{:05d}-c0000000-c000-c000-c000-c00000000000-c000.snappy.parquet",
        "part-{:05d}-c0000000-c000-c000-c000-c0000000000a.c000.snappy.parquet",
        "2024 it's+piece {}.parquet",
    ],
)
def test_orders_part_files_numerically_regardless_of_naming_pattern(spark, path, name):
    batch_dir = Path(path, f"{format_sequence_number(1)}.parquet")
    batch_dir.mkdir(parents=True)
    Path(path, "_metadata.json").write_text('{"keyColumns": []}')
    for n, part_number in enumerate([0, 9, 10, 100_000]):
        pq.write_table(
            pa.table({"id": [2 * n + 1, 2 * n + 2]}),
            batch_dir / name.format(part_number),
        )
    (batch_dir / "_SUCCESS").touch()
    numbered_df = with_row_numbers(read_landing_parquet(spark, path), "n")
    assert to_multiset(numbered_df.select("id", "n")) == to_multiset(
        (n, n) for n in range(1, 9)
    )


@pytest.mark.parametrize("flat", [False, True])
def test_next_writer_completes_interrupted_publish(spark, path, monkeypatch, flat):
    with configured(spark, {FLAT_LAYOUT: flat}), monkeypatch.context() as patch:
        patch.setattr(publishing, "_move_into_place", lambda *_: None)
        receipt = write_snapshot(spark.range(0, 9, numPartitions=3), path, [])
    # Simulate a non-atomic object store rename that fails after copying the first file.
    first_part_file = min(Path(path, "_staging", receipt.staging).glob("part-*"))
    destination = Path(path, f"{format_sequence_number(1)}.parquet")
    if not flat:
        destination.mkdir()
    shutil.copy(first_part_file, destination)
    assert list_batch_numbers(spark, path) == ([1] if flat else [])
    append_batch(spark.range(9, 10).coalesce(1), path)
    assert [
        row.id for row in read_landing_parquet(spark, path).orderBy(SEQ, POS).collect()
    ] == list(range(10))


@pytest.mark.parametrize("flat", [False, True])
def test_reseed_replaces_batches_in_place_and_archives_previous_load(spark, path, flat):
    write_snapshot(spark.range(3).coalesce(1), path, KEY, flat=flat)
    append_batch(mark_upserts(spark.range(5)), path)
    Path(path, "notes.txt").write_text("not part of the layout")
    reseed(create_local_df(spark, [(7, "new")], ITEMS_SCHEMA), path, ["name"])
    (batch_path,) = Path(path).rglob("0*.parquet")
    assert (batch_path, batch_path.is_file()) == (
        Path(path, f"{format_sequence_number(1)}.parquet"),
        flat,
    )
    assert pq.read_table(batch_path).to_pylist() == [{"id": 7, "name": "new"}]
    assert (
        LandingTable(spark, path).manifest.keys == ("name",)
        and Path(path, "notes.txt").exists()
    )
    (archive_path,) = LandingTable(spark, path).retired_paths()
    assert read_landing_parquet(spark, archive_path).count() == 8


@pytest.mark.parametrize("is_manifest_kept", [False, True])
@pytest.mark.parametrize("flat", [False, True])
def test_external_reload_with_same_file_names_rebuilds_replica(
    spark, path, target, flat, is_manifest_kept
):
    write_snapshot(
        create_local_df(spark, [(1, "a"), (2, "b")], ITEMS_SCHEMA).coalesce(1),
        path,
        KEY,
        True,
        flat,
    )
    apply_landing(spark, path, target)
    simulate_external_reload(path, [[10, 10], [11]], is_manifest_kept)
    apply_landing(spark, path, target)
    assert to_multiset(Replica(spark, target).read()) == to_multiset([(10,), (11,)])


def test_reload_during_apply_does_not_mix_old_and_new_loads(
    spark, path, target, monkeypatch
):
    simulate_external_reload(path, [[1], [2]])
    apply_landing(spark, path, target, upto_seq=1)

    def prepare_then_reload(replica, *args, **kwargs):
        monkeypatch.undo()
        prepared = replica.prepare(*args, **kwargs)
        simulate_external_reload(path, [[10]])
        return prepared

    monkeypatch.setattr(Replica, "prepare", prepare_then_reload)
    apply_landing(spark, path, target)
    assert (
        Replica(spark, target).version().number,
        to_multiset(Replica(spark, target).read()),
    ) == (2, to_multiset([(10,)]))


def test_deleting_applied_batches_does_not_affect_replica(spark, path, target):
    simulate_external_reload(path, [[1], [2], [3]])
    for seq in (1, 2, 3):
        apply_landing(spark, path, target, upto_seq=seq)
        Path(path, f"{format_sequence_number(seq)}.parquet").unlink()
    assert to_multiset(Replica(spark, target).read()) == to_multiset([(1,), (2,), (3,)])


def test_failed_reseed_preserves_current_load(spark, path):
    write_snapshot(spark.range(3), path, KEY)
    with pytest.raises(Exception, match="source went away"):
        reseed(
            spark.range(1).selectExpr("BIGINT(raise_error('source went away')) AS id"),
            path,
            KEY,
        )
    assert read_landing_parquet(spark, path).count() == 3


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "_staging", "s3:x"])
def test_table_path_rejects_path_traversal_and_invalid_names(name):
    with pytest.raises(DefinitionError):
        table_path("/zone", name)


def test_journal_finds_last_record_and_rejects_conflicting_write(spark, path):
    journal = Journal(Location(spark, path))
    for number in range(1, 12):
        assert journal.last_number() == number - 1
        journal.write(number, {"n": number})
    with pytest.raises(WriteConflictError):
        journal.write(11, {"n": "late"})
    assert journal.read(11) == {"n": 11}
