"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and CDXJ indexes under ``indexes/``.

Archive members are stored without ZIP compression, so each record is a byte range of its package. Reading takes two
steps: ``index_packages`` returns a DataFrame of those ranges, which can be filtered or joined, and ``read_records``
fetches the remaining ranges. Nothing is extracted, and many tasks can read a large package in parallel.
"""

import gzip
import hashlib
import io
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewake.llm import warc
from tablewake.llm.arrays import SLICE_LENGTH
from tablewake.llm.runtime import Scratch, map_partitions, iter_rows
from tablewake.llm.storage import (
    CorruptFile,
    created_whole,
    open_for_ranges,
    part_name,
    read_ranges,
    chunk_by_size,
    require_empty_folder,
)
from tablewake.llm.zip_directory import STORED, members
from tablewake.session import get_parallelism
from tablewake.sources.files import BINARY_FILES, Location, escape_glob

# WARC extension headers that link records to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_INDEX_SCHEMA = "package string, start long, length long, url string, timestamp string, mime string, digest string"
_RECORD_SCHEMA = """
    package string, record_type string, record_id string, url string, payload_digest string, payload binary,
    headers map<string, string>, http_headers map<string, string>"""
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_ROWS_PER_BATCH = 10_000
# Estimated bytes per record on top of its payload. Keeps the index small even when a package holds only revisits.
_RECORD_OVERHEAD = 4096


def index_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per indexed record, with its byte range, for the ``.wacz`` and ``.zip`` files under ``path``.

    Only ZIP directories and indexes are read. Raises ``CorruptFile`` if a package is corrupt, has no index or has
    ZIP-compressed archive members. A directory with no packages produces an empty DataFrame.
    """
    files = spark.read.format("binaryFile").schema(BINARY_FILES)
    files = files.load(
        escape_glob(path), pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for row in iter_rows(batches)
            for entry in _read_index_entries(row["path"])
        )
        for chunk in chunk_by_size(entries, lambda _: 1, _INDEX_ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return map_partitions(files.select("path"), index_partition, _INDEX_SCHEMA)


def read_records(index_df: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Fetch and parse the record for each row from ``index_packages``, verifying its block digest.

    Revisit records have a null ``payload``; see ``with_revisited_payloads``. Header map keys are lowercased.
    """
    ranges_df = index_df.select(
        "package", "start", (col("start") + col("length")).alias("end")
    )
    ranges_df = ranges_df.repartition(
        get_parallelism(index_df.sparkSession),
        "package",
        floor(col("start") / split_bytes),
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            _fetch_records(iter_rows(batches)), _estimate_record_size, 4 * SLICE_LENGTH
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return map_partitions(
        ranges_df.sortWithinPartitions("package", "start"),
        read_partition,
        _RECORD_SCHEMA,
    )


def with_revisited_payloads(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, leaving it null if there is no match."""
    is_revisit = col("record_type").eqNullSafe(warc.REVISIT)
    responses_df = records_df.where(col("record_type") == warc.RESPONSE).select(
        "payload_digest", "payload"
    )
    revisits_df = records_df.where(is_revisit).drop("payload")
    resolved_df = revisits_df.join(
        responses_df.dropDuplicates(["payload_digest"]), "payload_digest", "left"
    )
    return records_df.where(~is_revisit).unionByName(resolved_df)


def write_packages(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> None:
    """Write WACZ packages to a new or empty directory, one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response
    and its duplicates become revisits. Rows tied for the smallest id and rows with a null id are all responses. Null
    html becomes an empty payload, payloads are never split across records, and a missing URL becomes ``about:blank``.
    Other columns are ignored, and empty input produces no packages. A ``_SUCCESS`` file marks the output as complete.
    """
    output_dir = require_empty_folder(pages_df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_number, chunk in enumerate(
            chunk_by_size(iter_rows(batches), _estimate_record_size, package_bytes)
        ):
            _write_package(
                f"{output_dir}/{part_name(part_number)}.wacz",
                chunk,
                captured_at.astimezone(UTC),
                compression_level,
            )
            yield pa.record_batch({"package": [part_number]})

    with Scratch(pages_df.sparkSession) as scratch:
        captures_df = _deduplicate_payloads(
            pages_df, min_revisit_bytes, scratch
        ).sortWithinPartitions("page_id", "content", "url")
        map_partitions(captures_df, write_partition, "package long").write.format(
            "noop"
        ).mode("append").save()
    (Location(pages_df.sparkSession, output_dir) / "_SUCCESS").create("")


def _deduplicate_payloads(
    pages_df: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Tag duplicates with the page id they revisit. Matches on SHA-256 because SHA-1 collisions can be crafted."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    grouped_by_hash = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_ids_df = grouped_by_hash.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    ).where("first < last")
    joined_df = hashed_df.join(
        scratch.lookup(canonical_ids_df.drop("last")), "content", "left"
    )
    return joined_df.select(
        *hashed_df.columns,
        when(col("first") < col("page_id"), col("first")).alias("revisits"),
    )


def _estimate_record_size(record: dict) -> int:
    return len(record["payload"] or b"") + _RECORD_OVERHEAD


def _build_warc_record(
    page: dict, url: str, record_id: str, captured_at: datetime, compression_level: int
) -> tuple[bytes, str]:
    is_revisit = page["revisits"] is not None
    digest = warc.compute_digest(page["payload"])
    headers = {
        "WARC-Type": warc.REVISIT if is_revisit else warc.RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": warc.IDENTICAL_PAYLOAD if is_revisit else None,
        PAGE_ID: page["page_id"],
        REFERS_TO_PAGE_ID: page["revisits"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD.format(len(page["payload"]))
    return (
        warc.format_record(
            headers,
            http_head.encode() + (b"" if is_revisit else page["payload"]),
            compression_level,
        ),
        digest,
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT key used to sort indexes, with the host reversed: ``com,example)/path``."""
    if not (
        parts := re.fullmatch(
            r"https?://(?:www\.)?([^/?#:]*)(:[0-9]+)?/?([^#]*).*", url.lower()
        )
    ):
        return url
    return f"{','.join(reversed(parts[1].split('.')))}{parts[2] or ''})/{parts[3]}"


def _write_package(
    path: str, pages: Iterable[dict], captured_at: datetime, compression_level: int
) -> None:
    index_lines = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = quote(page["url"] or "about:blank", safe=string.punctuation)
            record_id = (
                f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{len(index_lines)}').urn}>"
            )
            record, digest = _build_warc_record(
                page, url, record_id, captured_at, compression_level
            )
            mime = "text/html" if page["revisits"] is None else "warc/revisit"
            entry = {"url": url, "mime": mime, "status": 200, "digest": digest}
            entry |= {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_to_surt_key(url)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record

    with created_whole(path) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _add_member(
                package, "archive/data.warc.gz", generate_records(), zipfile.ZIP_STORED
            ),
            _add_member(
                package, "indexes/index.cdxj", sorted(index_lines), zipfile.ZIP_DEFLATED
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(
            package,
            "datapackage.json",
            [json.dumps(manifest).encode()],
            zipfile.ZIP_DEFLATED,
        )


def _add_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes], compress_type: int
) -> dict:
    entry = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    entry.compress_type = compress_type
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": entry.file_size}
    return {"name": name.rpartition("/")[2], "path": name} | metadata


def _read_index_entries(package_path: str) -> Iterator[dict]:
    with open_for_ranges(package_path) as file:
        zip_members = list(members(file))
        archives = {
            member.name.removeprefix("archive/"): (member.data_start(file), member.size)
            for member in zip_members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member for member in zip_members if _INDEX_NAME.fullmatch(member.name)
        ]
        if not indexes:
            raise CorruptFile("the package has no CDXJ index")
        for member in indexes:
            content = io.BytesIO(member.content(file))
            for line in gzip.open(content) if member.name.endswith(".gz") else content:
                if line.strip() and not line.startswith(b"!"):
                    yield {"package": package_path} | _parse_index_entry(
                        line.decode(), archives
                    )


def _parse_index_entry(line: str, archives: dict[str, tuple[int, int]]) -> dict:
    _, timestamp, entry_json = line.split(" ", 2)
    entry = json.loads(entry_json)
    offset = int(entry["offset"])
    length = int(entry["length"])
    archive_start, archive_size = archives.get(
        entry["filename"].removeprefix("archive/"), (0, 0)
    )
    if not 0 <= offset < offset + length <= archive_size:
        raise CorruptFile(
            f"no stored member {entry['filename']} has {length} bytes at {offset}"
        )
    return entry | {
        "start": archive_start + offset,
        "length": length,
        "timestamp": timestamp,
    }


def _fetch_records(ranges: Iterable[dict]) -> Iterator[dict]:
    for package_path, package_ranges in groupby(ranges, lambda row: row["package"]):
        with open_for_ranges(package_path) as file:
            for raw_record in read_ranges(
                file, ((row["start"], row["end"]) for row in package_ranges)
            ):
                headers, http_headers, payload = warc.parse_record(raw_record)
                yield {
                    "package": package_path,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                    "payload_digest": headers.get("warc-payload-digest"),
                    "payload": (
                        None if headers.get("warc-type") == warc.REVISIT else payload
                    ),
                    "headers": headers,
                    "http_headers": http_headers,
                }
