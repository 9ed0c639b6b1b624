"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib

from tablewake.llm.storage import CorruptFile

RESPONSE, REVISIT = "response", "revisit"
# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP = 16 + zlib.MAX_WBITS


def compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: dict, block: bytes, compression_level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    headers = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP,
    )


def parse_record(raw_record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a plain or gzipped record into WARC headers, HTTP headers and payload. Header names are lowercased."""
    try:
        record = (
            zlib.decompress(raw_record, _GZIP)
            if raw_record.startswith(_GZIP_MAGIC)
            else raw_record
        )
    except zlib.error as error:
        raise CorruptFile("a WARC record cannot be decompressed") from error
    headers, body = _split_message(record)
    length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptFile("these bytes are not a whole WARC record")
    block = body[: int(length)]
    expected_digest = headers.get("warc-block-digest", "")
    if (
        re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and compute_digest(block) != expected_digest
    ):
        raise CorruptFile(f"record {headers.get('warc-record-id')} fails its digest")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, *(_split_message(block) if is_http else ({}, block))


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = re.sub("\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body
