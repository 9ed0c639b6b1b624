"""Tests for delimited landing tables. All contact records and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tablewake.errors import DefinitionError
from tablewake.functions.columns import MARKER, POS, RAW, REASON, SEQ, create_local_df
from tablewake.functions.json_text import is_json_object
from tablewake.operators.markers import mark_upserts
from tablewake.operators.zone_audit import audit_sequences
from tablewake.plans.consume import apply_landing
from tablewake.plans.text_zone import ACCEPTED, apply_zone, read_zone, screen_zone
from tablewake.sinks.publish import FLAT_LAYOUT, append_batch_csv, reseed
from tablewake.sinks.replica import QUARANTINE, Replica
from tablewake.sources.batches import read_landing_csv
from tablewake.sources.files import format_sequence_number
from tablewake.sources.manifest import Dialect, Manifest
from tablewake.sources.text_zone import (
    FILES_SCHEMA,
    read_zone_files,
    parse_zone_manifests,
)
from tablewake.sources.zone_columns import FOLDER
from tests.support import KEY, to_multiset, configured, day

MANIFEST = {
    "KeyColumns": ["area", "id"],
    "SchemaDefinition": {
        "Columns": [
            {"Name": "area", "DataType": "String"},
            {"Name": "id", "DataType": "Int32"},
            {"Name": "name", "DataType": "String", "IsNullable": True},
        ]
    },
    "FileFormat": "DelimitedText",
    "FileExtension": "csv",
    "FileFormatTypeProperties": {"RowSeparator": "\r\n", "NullValue": "N/A"},
}
BATCHES = [
    "area,id,name\nN,1,Ola\nN,2,Per\nS,1,Kim\n",
    f'area,id,name,{MARKER}\r\nN,3,"Lee, \\"L\\"",0\n\r\nS,1,"",1\r\nS,01,N/A,4\r\n',
    f"{MARKER},id,area\n2,1,N\n2,99,N",
    f"area,id,name,{MARKER}\nN,4\nN,4,a,0,extra\nN,4x,a,0\n,4,a,0\nN,4,a,3\n",
    "area,id,name,seqNum\r\nW,5, Uma ,0400\r\nW,6,Val,\r\n",
]
EXPECTED_CONTACTS = to_multiset(
    [
        ("N", 2, "Per", None),
        ("N", 3, 'Lee, "L"', None),
        ("S", 1, None, None),
        ("W", 5, " Uma ", "0400"),
        ("W", 6, "Val", None),
    ]
)
EXPECTED_REJECT_REASONS = to_multiset(
    zip(["field_count", "field_count", "bad_type", "null_key", "bad_marker"])
)
DIALECTS = [
    Dialect(null_token="N/A"),
    Dialect(row_separator="\n", separator="|", quote="'", escape="'"),
    Dialect(header=False, separator=" ", escape="^", null_token="nil"),
]


def write_folder(folder: Path, batches, manifest=MANIFEST, first: int = 1) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "_metadata.json").write_text(json.dumps(manifest))
    for seq, text in enumerate(batches, first):
        (folder / f"{format_sequence_number(seq)}.csv").write_bytes(text.encode())
    return str(folder)


def generate_edge_case_texts(tokens: list[str]) -> list[str | None]:
    rng = random.Random(2)
    tokens = [
        "a",
        " ",
        '"',
        "'",
        "\\",
        "^",
        ",",
        "|",
        "é",
        "#",
        "\t",
        "\u2028",
        *tokens,
    ]
    random_texts = (
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)
    )
    return [None, "", 'long "' * 20_000, *random_texts]


def test_applies_csv_batches_incrementally(spark, path, target):
    write_folder(Path(path), BATCHES)
    row_counts = []
    for seq in range(1, 6):
        apply_landing(spark, path, target, upto_seq=seq)
        row_counts.append(Replica(spark, target).read().count())
    assert row_counts == [3, 4, 3, 3, 5]
    assert to_multiset(Replica(spark, target).read()) == EXPECTED_CONTACTS
    assert (
        to_multiset(Replica(spark, target).quarantine().select(REASON))
        == EXPECTED_REJECT_REASONS
    )


def test_reads_quoted_last_fields_with_latin1_encoding_and_mixed_line_endings(
    spark, path
):
    write_folder(
        Path(path),
        [],
        {**MANIFEST, "FileFormatTypeProperties": {"Encoding": "ISO-8859-1"}},
    )
    text = 'area,id,"name"\r\nN,1,"Zoë"\r\nN,2,""\r\nN,3,"two\r\nlines"\nN,4,"end "'
    Path(path, f"{format_sequence_number(1)}.csv").write_bytes(text.encode("latin-1"))
    names = read_landing_csv(spark, path).valid.orderBy(POS).select("name").collect()
    assert [name for (name,) in names] == ["Zoë", "", "two\r\nlines", "end "]


def test_apply_zone_builds_expected_replica_and_resumes_per_folder(spark, path, target):
    write_folder(Path(path, "a b+c"), BATCHES[:2])
    write_folder(Path(path, "a b+c"), BATCHES[3:], first=4)
    write_folder(
        Path(path, "keyless"),
        [BATCHES[0], BATCHES[0], BATCHES[2]],
        {**MANIFEST, "KeyColumns": []},
    )
    replica = apply_zone(read_zone_files(spark, path), target)
    assert to_multiset(replica.progress().drop("loaded_at")) == to_multiset(
        [("a b+c", 2), ("keyless", 3)]
    )

    write_folder(Path(path, "a b+c"), BATCHES[2:3], first=3)
    for _ in range(2):
        replica = apply_zone(read_zone_files(spark, path), target)
    assert to_multiset(replica.progress().drop("loaded_at")) == to_multiset(
        [("a b+c", 5), ("keyless", 3)]
    )
    assert (
        to_multiset(
            replica.read()
            .filter(f"{FOLDER} = 'a b+c'")
            .select("area", "id", "name", "seqNum")
        )
        == EXPECTED_CONTACTS
    )
    assert replica.read().filter(f"{FOLDER} = 'keyless'").count() == 6
    assert to_multiset(
        replica.quarantine().select(REASON)
    ) == EXPECTED_REJECT_REASONS + to_multiset(zip(["needs_key"] * 2))


def test_rebuilds_reloaded_folder_and_updates_others_incrementally(spark, target):
    def make_file_rows(folder: str, load_day: int, *ids: int) -> list[tuple]:
        batches = [
            (f"{format_sequence_number(seq)}.csv", f"area,id\nN,{key}")
            for seq, key in enumerate(ids, 1)
        ]
        files = [("_metadata.json", json.dumps(MANIFEST)), *batches]
        return [(folder, file_name, day(load_day), text) for file_name, text in files]

    apply_zone(
        create_local_df(
            spark,
            make_file_rows("a", 1, 1, 2, 3) + make_file_rows("b", 1, 7),
            FILES_SCHEMA,
        ),
        target,
    )
    replica = apply_zone(
        create_local_df(
            spark,
            make_file_rows("a", 2, 2, 9) + make_file_rows("b", 1, 7, 8),
            FILES_SCHEMA,
        ),
        target,
    )
    assert to_multiset(replica.read().select(FOLDER, "id")) == to_multiset(
        [("a", 2), ("a", 9), ("b", 7), ("b", 8)]
    )


@pytest.mark.parametrize("flat", [False, True])
def test_applies_published_zone_from_disk_and_handles_reload(spark, path, target, flat):
    df = spark.range(0, 100, numPartitions=3).selectExpr(
        "id % 40 AS id", r"'line\n' || id AS name"
    )
    with configured(spark, {FLAT_LAYOUT: flat}):
        for name, dialect in zip(("headed", "bare"), DIALECTS[::2], strict=True):
            for batch_df in (df.limit(0), mark_upserts(df)):
                append_batch_csv(
                    batch_df,
                    f"{path}/{name}",
                    Manifest.delimited(df.schema, KEY, dialect),
                )
    incomplete_dir = Path(
        path, "headed", f"{format_sequence_number(5 if flat else 3)}.csv"
    )
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.csv").write_text("id,name\n1,too early")
    replicas = apply_zone(read_zone_files(spark, path), target)
    latest_rows = to_multiset((n % 40, f"line\n{n}") for n in range(60, 100))
    assert (
        to_multiset(replicas.read().select("id", "name")) == latest_rows + latest_rows
        and replicas.quarantine().isEmpty()
    )

    reseed(spark.sql("SELECT 'now text' AS id"), f"{path}/bare", KEY)
    replicas = apply_zone(read_zone_files(spark, path), target)
    assert to_multiset(replicas.read("headed").select("id", "name")) == latest_rows
    assert to_multiset(
        replicas.read().filter(f"{FOLDER} = 'bare'").select("id")
    ) == to_multiset([("now text",)])


def test_preserves_rows_when_new_column_type_conflicts_across_tables(
    spark, path, target
):
    write_folder(Path(path, "typed"), BATCHES[:1])
    write_folder(
        Path(path, "loose"),
        ["area\nN"],
        {"keyColumns": ["area"], "FileFormat": "DelimitedText"},
    )
    apply_zone(read_zone_files(spark, path), target)
    Path(path, "loose", f"{format_sequence_number(2)}.csv").write_text(
        "area,id\nS,not a number"
    )
    replicas = apply_zone(read_zone_files(spark, path), target)
    assert to_multiset(replicas.read("loose").select("area", "id")) == to_multiset(
        [("N", None), ("S", "not a number")]
    )
    assert to_multiset(replicas.read("typed").select("id")) == to_multiset(
        zip([1, 2, 1])
    )
    assert replicas.read().count() == 5 and replicas.progress().count() == 2


def test_accepts_arbitrary_header_names_and_quarantines_unclosed_quotes(
    spark, path, target
):
    write_folder(
        Path(path, "contacts"),
        ['area,id,Name,__seq__,a.b\nN,1,x,y,z\nN,2,x,y,"cut off'],
    )
    replicas = apply_zone(read_zone_files(spark, path), target)
    (row,) = replicas.read().collect()
    assert row[:7] == ("contacts", "N", 1, None, "x", "y", "z")
    assert to_multiset(replicas.quarantine().select(RAW)) == to_multiset(
        [('N,2,x,y,"cut off',)]
    )


def test_reads_zone_with_over_1000_columns(spark):
    manifest = json.dumps({"keyColumns": KEY, "FileFormat": "DelimitedText"})
    files = []
    for table_index in range(11):
        column_names = ",".join(f"c{table_index}_{n}" for n in range(95))
        files += [(f"t{table_index}", "_metadata.json", day(1), manifest)]
        files += [
            (
                f"t{table_index}",
                f"{format_sequence_number(1)}.csv",
                day(1),
                f"id,{column_names}\n7,{column_names}",
            )
        ]
    records_df = read_zone(create_local_df(spark, files, FILES_SCHEMA))
    assert len(records_df.columns) > 1000
    assert to_multiset(
        records_df.select(FOLDER, "id", "c10_94").dropna()
    ) == to_multiset([("t10", "7", "c10_94")])


def test_screen_zone_routes_each_record_to_exactly_one_table(spark, path, target):
    write_folder(Path(path, "contacts"), BATCHES)
    Path(path, "contacts", "stray.zip").write_bytes(b"\xff\xfe\x00")
    store = screen_zone(read_zone_files(spark, path), target)
    accepted, rejected = (
        to_multiset(store.read(name).select(SEQ, POS))
        for name in (ACCEPTED, QUARANTINE)
    )
    lines = [
        (seq, n)
        for seq, text in enumerate(BATCHES, 1)
        for n, line in enumerate(text.splitlines(), 1)
        if line
    ]
    assert accepted + rejected == to_multiset((seq, n) for seq, n in lines if n > 1)
    assert store.read(QUARANTINE).orderBy(POS).first()[RAW] == "N,4"
    assert dict(store.read(ACCEPTED).dtypes)["id"] == "int"


@pytest.mark.parametrize("dialect", DIALECTS)
def test_round_trips_arbitrary_text(spark, path, dialect):
    texts = generate_edge_case_texts(["\n", "\r", "\r\n", "\0", "\ufeff"])
    df = create_local_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "`a, b` string, id int, last string",
    )
    append_batch_csv(df, path, Manifest.delimited(df.schema, KEY, dialect))
    valid_df, rejected_df = read_landing_csv(spark, path)
    assert rejected_df.isEmpty()
    assert to_multiset(valid_df.drop(SEQ, POS, MARKER)) == to_multiset(df)


@pytest.mark.parametrize("dialect", DIALECTS)
def test_round_trips_all_manifest_data_types(spark, path, dialect):
    schema = """id bigint, flag boolean, small smallint, ratio double, price decimal(30,10), on date,
                at timestamp_ntz, blob binary"""
    values = (
        -(2**63),
        True,
        -7,
        0.1 + 0.2,
        Decimal("1E-10"),
        date(1999, 12, 31),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )
    df = create_local_df(
        spark, [(*values, bytes(range(256))), (1, *[None] * 7)], schema
    )
    df = df.selectExpr("*", "TIMESTAMP'2024-11-03 09:30:00.5Z' AS zoned")
    manifest = Manifest.delimited(df.schema, KEY, dialect)
    append_batch_csv(df.limit(0), path, manifest)
    append_batch_csv(mark_upserts(df), path, manifest)
    assert Manifest.from_json(Path(path, "_metadata.json").read_text()) == manifest
    actual_df = read_landing_csv(spark, path).valid.drop(SEQ, POS)
    assert actual_df.dtypes == mark_upserts(df).dtypes
    assert actual_df.exceptAll(mark_upserts(df)).isEmpty() and actual_df.count() == 2


@pytest.mark.parametrize("dialect", DIALECTS)
def test_preserves_all_rows_with_small_max_records_per_file(spark, path, dialect):
    df = spark.range(0, 100, numPartitions=2)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 10}):
        append_batch_csv(df, path, Manifest.delimited(df.schema, KEY, dialect))
    assert to_multiset(read_landing_csv(spark, path).valid.select("id")) == to_multiset(
        df
    )


def test_quotes_fields_only_when_needed(spark, path):
    df = create_local_df(
        spark, [(1, "plain"), (2, 'a "b"'), (3, None)], "id int, name string"
    ).coalesce(1)
    append_batch_csv(
        mark_upserts(df), path, Manifest.delimited(df.schema, KEY, DIALECTS[0])
    )
    (part_file,) = Path(path, f"{format_sequence_number(1)}.csv").glob("part-*")
    assert (
        part_file.read_bytes()
        == b'id,name,__rowMarker__\r\n1,plain,4\r\n2,"a \\"b\\"",4\r\n3,N/A,4\r\n'
    )


def test_parses_multiple_dialects_in_one_plan(spark):
    texts = generate_edge_case_texts(["\n", "\r", "\r\n"])
    files = []
    schema = create_local_df(spark, [], "text string, id int").schema
    for n, dialect in enumerate(DIALECTS):
        escape_map = {
            ord(char): dialect.escape + char for char in (dialect.quote, dialect.escape)
        }
        fields = [
            (
                ""
                if text is None
                else dialect.quote + text.translate(escape_map) + dialect.quote
            )
            for text in texts
        ]
        records = [("text", "id")] * dialect.header + [
            (field, str(key)) for key, field in enumerate(fields)
        ]
        files.append(
            (
                f"f{n}",
                f"{format_sequence_number(1)}.csv",
                day(1),
                "\r\n".join(map(dialect.separator.join, records)),
            )
        )
        files.append(
            (
                f"f{n}",
                "_metadata.json",
                day(1),
                Manifest.delimited(schema, KEY, dialect).to_json(),
            )
        )
    parsed_df = read_zone(create_local_df(spark, files, FILES_SCHEMA)).select(
        "id", "text", REASON
    )
    assert to_multiset(parsed_df) == to_multiset(
        [(key, text, None) for key, text in enumerate(texts)] * len(DIALECTS)
    )


def test_audit_detects_gaps_late_batches_and_unexpected_files(spark):
    arrival_days = {
        format_sequence_number(1): 1,
        format_sequence_number(2): 9,
        format_sequence_number(5): 3,
        "3": 1,
        "9" * 20: 1,
    }
    files = [
        (folder, f"{name}.csv", day(n), "")
        for folder in ("good", "cut")
        for name, n in arrival_days.items()
    ]
    files += [
        ("good", "_metadata.json", day(1), json.dumps(MANIFEST)),
        ("cut", "_metadata.json", day(1), '{"Key'),
    ]
    files_df = create_local_df(spark, files, FILES_SCHEMA)
    assert to_multiset(
        audit_sequences(files_df, parse_zone_manifests(files_df))
    ) == to_multiset(
        [
            ("good", ["area", "id"], 3, 5, 2, 2, 1, 2, format_sequence_number(6)),
            ("cut", None, 0, 0, 0, 0, 0, 5, format_sequence_number(1)),
        ]
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ['{"a": 1}', ' {"a": 1, "a": {"b": []}}\n', "{}"]
    invalid = [
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": 1,}',
        '[{"a": 1}]',
        '{"a": NaN}',
        "",
        '{"a": [1,',
        '{"a": 1}}',
        "{},{}",
    ]
    df = create_local_df(spark, zip(valid + invalid), "text string")
    assert to_multiset(df.filter(is_json_object(df.text))) == to_multiset(zip(valid))


@pytest.mark.parametrize(
    "text",
    ["{", "[]", '{"SchemaDefinition": {"Columns": [{"Name": "a", "DataType": "?"}]}}'],
)
def test_rejects_invalid_manifests(text):
    with pytest.raises(DefinitionError):
        Manifest.from_json(text)
