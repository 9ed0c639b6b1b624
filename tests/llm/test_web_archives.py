"""The pages and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tablewake.functions.columns import create_local_df
from tablewake.llm import queries
from tablewake.llm.storage import CorruptFile
from tablewake.llm.web_archives import (
    index_packages,
    read_records,
    with_revisited_payloads,
    write_packages,
)
from tablewake.llm.zip_directory import members
from tests.llm.corpora import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import to_multiset

CAPTURED_AT = datetime(2024, 3, 1, tzinfo=UTC)
PAGES = [
    (3, "https://example.com/a", "<p>é</p>"),
    (2, "https://example.com/b\r\nWARC-Type: other", "<p>é</p>"),
    (2, "https://example.com/b", "<p>é</p>"),
    (None, "https://example.com/ü", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "no url", f"\r\n\r\nWARC/1.1\r\n{generate_text(1, 50_000)}"),
]


def make_pages_df(spark, rows=PAGES):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def build_external_package(compression: int = zipfile.ZIP_STORED) -> bytes:
    """Build a WACZ package with two uncompressed WARC files and a gzipped index, as a third-party tool might."""
    buffer, index_lines = io.BytesIO(), ["!meta 0 {}"]
    with zipfile.ZipFile(buffer, "w") as package:
        for name in ("one", "two"):
            record = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 8\r\n\r\n{name} body\r\n\r\n"
            package.writestr(f"archive/{name}.warc", "padding" + record, compression)
            entry = {
                "url": name,
                "filename": f"{name}.warc",
                "offset": "7",
                "length": str(len(record)),
            }
            index_lines.append(f"{name} 20240301000000 {json.dumps(entry)}")
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress("\n".join(index_lines).encode())
        )
        package.comment = b"PK\5\6 is not the end record here"
    return buffer.getvalue()


def save(path: str, content: bytes) -> None:
    Path(path).mkdir()
    Path(path, "crawl.wacz").write_bytes(content)


@pytest.mark.parametrize("is_zip64", [False, True])
def test_central_directory_parsing_matches_zipfile(monkeypatch, is_zip64):
    if is_zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    content = build_external_package()
    assert (b"PK\6\6" in content) == is_zip64
    reference_zip = zipfile.ZipFile(
        io.BytesIO(content.replace(b"PK\5\6 is", b"that is"))
    )
    file = pa.BufferReader(content)
    actual = [
        (member.name, member.header_start, member.content(file))
        for member in members(file)
    ]
    assert actual == [
        (entry.filename, entry.header_offset, reference_zip.read(entry))
        for entry in reference_zip.infolist()
    ]


@pytest.mark.parametrize("kept", [slice(0), slice(-60), slice(30, None)])
def test_rejects_truncated_package(kept):
    with pytest.raises(CorruptFile):
        list(members(pa.BufferReader(build_external_package()[kept])))


def test_reads_only_records_in_filtered_index(spark, path):
    save(path, build_external_package().replace(b"WARC/1.0", b"damaged!", 1))
    index_df = index_packages(spark, path)
    selected_df = read_records(index_df.filter("url = 'two'"))
    assert to_multiset(selected_df.select("record_type", "payload")) == to_multiset(
        [("resource", b"two body")]
    )
    with pytest.raises(PythonException, match="not a whole WARC record"):
        read_records(index_df).collect()


def test_rejects_zip_compressed_archives(spark, path):
    save(path, build_external_package(zipfile.ZIP_DEFLATED))
    with pytest.raises(PythonException, match="no stored member"):
        index_packages(spark, path).collect()


@pytest.mark.parametrize(
    "min_revisit_bytes, revisits", [(0, {3: "2", 5: "4"}), (1, {3: "2"})]
)
def test_edge_case_pages_round_trip(spark, path, min_revisit_bytes, revisits):
    write_packages(
        make_pages_df(spark), path, CAPTURED_AT, min_revisit_bytes, package_bytes=8000
    )
    assert all(
        zipfile.ZipFile(file).testzip() is None for file in Path(path).glob("*.wacz")
    )
    records_df = with_revisited_payloads(read_records(index_packages(spark, path)))
    result_df = records_df.selectExpr(
        "bigint(headers['page-id'])", "headers['refers-to-page-id']", "string(payload)"
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, revisits.get(page_id), html or "") for page_id, _, html in PAGES
    )
    assert {row.record_type for row in records_df.collect()} == {"response", "revisit"}


def test_empty_input_returns_no_records(spark, path):
    write_packages(make_pages_df(spark, []), path, CAPTURED_AT)
    assert read_records(index_packages(spark, path)).collect() == []


def test_sample_pages_round_trip(spark, data_dir):
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(
        read_sample_rows(data_dir, "pages", ("page_id", "html"))
    ):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("response", None) if first_id == page_id else ("revisit", first_id)),
            )
        )
    assert to_multiset(
        queries.web_archive_round_trip(spark, data_dir).drop("url")
    ) == to_multiset(expected)
