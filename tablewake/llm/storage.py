"""Direct binary file I/O from tasks, in a folder shared by all executors."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tablewake.llm.runtime import get_partition_id
from tablewake.sources.files import Location

T = TypeVar("T")

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_REQUEST_BYTES = 8 << 20


class CorruptFile(ValueError):
    """Raised when a file is truncated, fails a checksum or is not in the expected format."""


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (with a scheme, not percent-encoded) to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def open_for_ranges(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = _resolve_filesystem(path)
    try:
        with filesystem.open_input_file(fs_path) as file:
            yield file
    except CorruptFile as error:
        raise CorruptFile(f"{path}: {error}") from error


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    if start < 0 or length < 0 or start + length > file.size():
        raise CorruptFile(
            f"bytes {start} to {start + length} lie outside a file of {file.size()}"
        )
    return file.read_at(length, start)


def read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each ``(start, end)`` range, coalescing adjacent ranges into reads of a few megabytes."""

    def read_coalesced(bounds: list[int]) -> list[bytes]:
        block = read_range(file, bounds[0], bounds[-1] - bounds[0])
        return [
            block[start - bounds[0] : end - bounds[0]]
            for start, end in pairwise(bounds)
        ]

    bounds = []
    for start, end in ranges:
        if bounds and (start != bounds[-1] or end - bounds[0] > _REQUEST_BYTES):
            yield from read_coalesced(bounds)
            bounds = []
        bounds += [end] if bounds else [start, end]
    if bounds:
        yield from read_coalesced(bounds)


@contextmanager
def created_whole(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so readers never see a failed task's partial output."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)


def require_empty_folder(spark: SparkSession, path: str) -> str:
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.qualified()


def chunk_by_size(
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[Iterator[T]]:
    """Split ``items`` into consecutive chunks with a total size of about ``target_size`` each."""
    total_size = 0

    def assign_chunk(item: T) -> int:
        nonlocal total_size
        chunk_index, total_size = total_size // target_size, total_size + size_of(item)
        return chunk_index

    return (chunk for _, chunk in groupby(items, assign_chunk))


def part_name(file_index: int) -> str:
    """Return a file name that sorts in partition order.

    A task retried on the same sorted rows overwrites the same files.
    """
    return f"part-{get_partition_id():08d}-{file_index:06d}"
