"""List the members of a ZIP or ZIP64 file using range reads, without extracting it."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from tablewake.llm.storage import CorruptFile, read_range

# Record signatures and layouts from the ZIP specification. Unused fields are skipped.
_END = b"PK\5\6", struct.Struct("<4s6xHIIH")
_LOCATOR_64 = b"PK\6\7", struct.Struct("<4s4xQ4x")
_END_64 = b"PK\6\6", struct.Struct("<4s28xQQQ")
_CENTRAL_HEADER = b"PK\1\2", struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\3\4", struct.Struct("<4s22xHH")
_MAX_COMMENT = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_EXTRA_64 = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
STORED, DEFLATED = 0, 8


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_start: int

    def data_start(self, file: pa.NativeFile) -> int:
        """Return the byte offset of the member's data.

        Reads the local header because its name and extra field lengths may differ from the central directory's.
        """
        header_size = _LOCAL_HEADER[1].size
        return (
            self.header_start
            + header_size
            + sum(_read(file, _LOCAL_HEADER, self.header_start))
        )

    def content(self, file: pa.NativeFile) -> bytes:
        if self.method not in (STORED, DEFLATED):
            raise CorruptFile(f"{self.name} is neither stored nor deflated")
        raw_bytes = read_range(file, self.data_start(file), self.stored_size)
        content = (
            raw_bytes
            if self.method == STORED
            else zlib.decompress(raw_bytes, -zlib.MAX_WBITS)
        )
        if zlib.crc32(content) != self.crc32:
            raise CorruptFile(f"{self.name} fails its checksum")
        return content


def _fields(
    record_spec: tuple[bytes, struct.Struct], data: bytes, start: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, start) or start + layout.size > len(data):
        raise CorruptFile(f"a ZIP record {signature!r} is missing")
    return layout.unpack_from(data, start)[1:]


def _read(
    file: pa.NativeFile, record_spec: tuple[bytes, struct.Struct], start: int
) -> tuple[int, ...]:
    return _fields(record_spec, read_range(file, start, record_spec[1].size))


def _find_end_record_offset(file: pa.NativeFile) -> int:
    """Return the offset of the end of central directory record.

    The signature can also appear inside a comment, so only accept a record whose comment ends exactly at EOF.
    """
    signature, layout = _END
    tail_start = max(file.size() - layout.size - _MAX_COMMENT, 0)
    tail = read_range(file, tail_start, file.size() - tail_start)
    offset = len(tail)
    while (offset := tail.rfind(signature, 0, offset)) >= 0:
        comment_size = len(tail) - offset - layout.size
        if comment_size >= 0 and _fields(_END, tail, offset)[-1] == comment_size:
            return tail_start + offset
    raise CorruptFile("the file does not end in a ZIP directory")


def _read_central_directory(file: pa.NativeFile) -> tuple[int, bytes]:
    end_record_offset = _find_end_record_offset(file)
    n_members, size, start, _ = _read(file, _END, end_record_offset)
    locator_offset = end_record_offset - _LOCATOR_64[1].size
    if locator_offset >= 0 and read_range(file, locator_offset, 4) == _LOCATOR_64[0]:
        n_members, size, start = _read(
            file, _END_64, *_read(file, _LOCATOR_64, locator_offset)
        )
    return n_members, read_range(file, start, size)


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield, in order, the 64-bit values of the header fields that overflowed 32 bits."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _EXTRA_64:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
    raise CorruptFile("a ZIP64 field is missing")


def members(file: pa.NativeFile) -> Iterator[Member]:
    n_members, directory = _read_central_directory(file)
    offset = 0
    for _ in range(n_members):
        header = _fields(_CENTRAL_HEADER, directory, offset)
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_start,
        ) = header
        offset += _CENTRAL_HEADER[1].size
        name = directory[offset : offset + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptFile(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[offset + name_len : offset + name_len + extra_len]
        )
        extent = [
            next(zip64_values) if value == _ZIP64_SENTINEL else value
            for value in (size, stored_size, header_start)
        ]
        yield Member(name, method, crc32, *extent)
        offset += name_len + extra_len + comment_len
