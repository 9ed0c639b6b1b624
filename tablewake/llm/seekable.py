"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool can still decompress the file sequentially.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tablewake.llm.arrays import counts_to_offsets
from tablewake.llm.storage import CorruptFile, read_range, read_ranges

# Magic numbers and layouts from the format's specification.
_METADATA_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    def __init__(self, file: pa.NativeFile, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` in a skippable frame, separate from the data frames, followed by the seek table."""
        self._append(
            _pack_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._file.write(
            _pack_skippable_frame(_TABLE_MAGIC, bytes(self._table) + footer)
        )


class FrameReader:
    """Loads the seek table up front, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = file.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            read_range(file, footer_start, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFile("the file does not end in a seek table with checksums")
        seek_table = read_range(
            file, footer_start - n_frames * _ENTRY.size, n_frames * _ENTRY.size
        )
        compressed_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = counts_to_offsets(compressed_sizes).tolist()
        if (
            not n_frames
            or self._offsets[-1] + _SKIPPABLE_HEADER.size + len(seek_table)
            != footer_start
        ):
            raise CorruptFile("the seek table does not add up to the size of the file")
        self.sizes = content_sizes[:-1].astype(np.int64)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile("a frame cannot be decompressed") from error

    def frames(self, indices: Sequence[int]) -> Iterator[bytes]:
        compressed = read_ranges(
            self._file,
            ((self._offsets[index], self._offsets[index + 1]) for index in indices),
        )
        for index, content in zip(
            indices, map(self._decompress, compressed), strict=True
        ):
            if (len(content), _checksum(content)) != (
                self.sizes[index],
                self._checksums[index],
            ):
                raise CorruptFile(f"frame {index} fails its checksum")
            yield content

    def note(self) -> bytes:
        start = self._offsets[-2] + _SKIPPABLE_HEADER.size
        return self._decompress(
            read_range(self._file, start, self._offsets[-1] - start)
        )
