"""Access to small metadata files on any Hadoop-compatible file system. Not used for table data."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tablewake.errors import WriteConflictError

T = TypeVar("T")

# The fixed schema of Spark's binaryFile source. Streaming reads must specify it explicitly.
BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"
# Parses the output of Hadoop's FileStatus.toString() for a file.
_FILE_STATUS = re.compile(
    r"(?s)\{path=(.*); isDirectory=false; length=([0-9]+);.*? modification_time=([0-9]+);"
)


def format_sequence_number(number: int) -> str:
    """Zero-pad a sequence number to 20 digits for use in batch and journal file names."""
    return f"{number:020d}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def url_decode_sql(name: str) -> str:
    """Wrap the SQL expression ``name`` to decode a percent-encoded file name from ``_metadata``."""
    return f"url_decode(replace({name}, '+', '%2B'))"


class ListedFile(NamedTuple):
    """A file listing entry. ``names`` holds its path components relative to the searched directory."""

    names: list[str]
    size: int
    modified_at: int


class Location:
    """A file or directory accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._fs = self._fs
        return child

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.qualified().rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._handle).isDirectory()

    def size(self) -> int:
        return self._fs.getFileStatus(self._handle).getLen()

    def identity(self) -> str | None:
        """Return a fingerprint (modification time and size) for detecting rewrites, or None if the file is missing."""
        status = self.unless_missing(lambda: self._fs.getFileStatus(self._handle))
        return status and f"{status.getModificationTime()}:{status.getLen()}"

    def unless_missing(self, read_fn: Callable[[], T]) -> T | None:
        """Return the result of ``read_fn``, or None if this file is missing or is removed during the read."""
        try:
            return read_fn() if self.exists() else None
        except Py4JJavaError as error:
            if "FileNotFoundException" not in str(error):
                raise
            return None

    def _printed(self, jvm_array) -> list[str]:
        """Convert a JVM array's elements to strings, fetching them in bulk to avoid a Py4J call per element."""
        text = jvm_array and getattr(
            self.spark._jvm, "scala.collection.mutable.ArraySeq"
        ).make(jvm_array).mkString("\0")
        return text.split("\0") if text else []

    def names(self) -> list[str]:
        """List the entry names in this directory, sorted."""
        if not self.exists():
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._handle)
        )
        return sorted(path.rpartition("/")[2] for path in self._printed(paths))

    def find(self, pattern: str) -> list[ListedFile]:
        """List files under this directory that match a glob, including the empty and hidden files Spark scans skip."""
        statuses = self._fs.globStatus(
            Location(self.spark, f"{escape_glob(self.path)}/{pattern}")._handle
        )
        matches = filter(None, map(_FILE_STATUS.search, self._printed(statuses)))
        depth = pattern.count("/") + 1
        return [
            ListedFile(match[1].split("/")[-depth:], int(match[2]), int(match[3]))
            for match in matches
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")
        finally:
            stream.close()

    def tail(self, n_bytes: int) -> bytes:
        stream = self._fs.open(self._handle)
        try:
            stream.seek(self.size() - n_bytes)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def lines(self, encoding: str) -> Iterator[str]:
        """Lazily yield the lines of a text file."""
        io = self.spark._jvm.java.io
        reader = io.BufferedReader(
            io.InputStreamReader(self._fs.open(self._handle), encoding)
        )
        try:
            for line in iter(reader.readLine, None):
                yield line.removeprefix("\ufeff") + "\n"
        finally:
            reader.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def create(self, content: str | bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fail if it already exists."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        temp_file._fs = self._fs
        stream = self._fs.create(temp_file._handle, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except WriteConflictError:
            self._fs.delete(temp_file._handle, False)
            raise

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._handle, target._handle):
            raise WriteConflictError(
                f"{target.path} already exists or cannot be written"
            )


class StagingDirectory(Location):
    """A uniquely named directory owned by the current run, and therefore the only kind it may delete."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self._fs = parent._fs

    def discard(self) -> None:
        self._fs.delete(self._handle, True)


class Journal:
    """An append-only log of immutable JSON records, numbered from 1. Each state change appends a record."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _file(self, number: int) -> Location:
        return self.folder / f"{format_sequence_number(number)}.json"

    def last_number(self) -> int:
        """Return the latest record number, or 0. Numbers are contiguous, so binary search avoids a full listing."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return low

    def read(self, number: int) -> dict:
        return json.loads(self._file(number).read_text())

    def write(self, number: int, record: dict) -> None:
        self._file(number).create(json.dumps(record))
