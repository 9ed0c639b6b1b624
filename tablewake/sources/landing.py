"""Landing table directory layout and discovery of complete batches.

::

    <zone>/
      <table>/
        _metadata.json                 the manifest
        00000000000000000001.parquet   a batch: one file, or a directory of part files completed by _SUCCESS
        _receipts/                     commit records written by this library, named by first batch number
        _staging/                      batches still being written
      _retired/<table>/1/              one archive, with the same layout, per load replaced by a reload

A reload writes its batch 1 to the same path as the old one, as external consumers expect. Nothing is deleted:
the previous load is archived and remains readable as a separate landing table.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablewake.errors import DefinitionError, ManifestUnavailableError
from tablewake.sources.files import Journal, Location, format_sequence_number
from tablewake.sources.manifest import MANIFEST_NAME, Manifest

COMPLETION_MARKER = "_SUCCESS"
# Matches candidate table directories in a landing zone.
TABLE_FOLDER_GLOB = "[^._]*"


@dataclass(frozen=True)
class Receipt:
    """Metadata for one commit, written before its files are moved into place.

    It covers the single batch ``seq``, except in the flat layout, where each part file is a separate
    batch up to ``last_seq``. ``one_row_per_key`` lets consumers skip the deduplication shuffle, and
    ``all_valid`` lets them skip validation. ``notes`` holds the writer's checkpoint state, such as its cursor.
    ``first_file`` and ``first_size`` are used to detect whether the committed files were later replaced.
    """

    seq: int
    last_seq: int
    rows: int
    schema_json: str
    staging: str
    first_file: str
    first_size: int
    flat: bool
    one_row_per_key: bool
    all_valid: bool
    notes: dict


@dataclass(frozen=True)
class Batch:
    """A complete batch. ``parts`` lists its files if it is a directory. External batches have no commit record."""

    seq: int
    path: str
    parts: tuple[str, ...] | None
    receipt: Receipt | None

    @property
    def is_folder(self) -> bool:
        return self.parts is not None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def schema(self) -> StructType | None:
        return self.receipt and StructType.fromJson(
            json.loads(self.receipt.schema_json)
        )


class LoadId(NamedTuple):
    """File fingerprints of the manifest and batch 1. A reload by any tool changes at least one of them."""

    manifest: str | None
    first_batch: str | None

    def continues(self, previous: "LoadId") -> bool:
        """Return whether this is the same load. A missing batch 1, e.g. due to retention, does not imply a reload."""
        return self.manifest == previous.manifest and self.first_batch in (
            None,
            previous.first_batch,
        )


def table_path(root: str, name: str) -> str:
    """Return a table's directory in a landing zone, validating the name to prevent path traversal."""
    if not name or name[0] in "._" or re.search(r"[/\\:\x00-\x1f]", name):
        raise DefinitionError(f"{name!r} cannot be the name of a landing table")
    return f"{root.rstrip('/')}/{name}"


def sort_part_files(names: Iterable[str]) -> list[str]:
    """Sort part file names in partition order, whether or not their numbers are zero-padded."""
    return sorted(names, key=lambda name: (len(name), name))


def list_data_files(folder: Location) -> list[str]:
    return sort_part_files(name for name in folder.names() if name[0] not in "._")


def get_contiguous_batches(batches: Sequence[Batch], after_seq: int) -> list[Batch]:
    """Return the batches following ``after_seq`` up to the first sequence gap. ``batches`` must be sorted."""
    return [
        batch
        for expected_seq, batch in enumerate(batches, after_seq + 1)
        if batch.seq == expected_seq
    ]


def _numbers(names: list[str], pattern: str) -> list[int]:
    return sorted(
        int(match[1]) for name in names if (match := re.fullmatch(pattern, name))
    )


class LandingTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self.staging = self.root / "_staging"
        self._manifest_file = self.root / MANIFEST_NAME
        self._receipts = Journal(self.root / "_receipts")
        self._manifest = None

    def _retired_loads(self) -> tuple[Location, list[int]]:
        archive_root = self.root.parent / "_retired" / self.root.name
        return archive_root, _numbers(archive_root.names(), "([0-9]+)")

    def retired_paths(self) -> list[str]:
        """Return archived load paths, oldest first. They are retained until the owner decides no reader needs them."""
        archive_root, load_numbers = self._retired_loads()
        return [f"{archive_root.path}/{number}" for number in load_numbers]

    def retire(self) -> None:
        """Archive the manifest, batches and commit records. The manifest moves first to stop consumers immediately."""
        names = self.root.names()
        batches = [name for name in reversed(names) if re.match(r"[0-9]{20}\.", name)]
        if to_archive := [
            name
            for name in (MANIFEST_NAME, *batches, self._receipts.folder.name)
            if name in names
        ]:
            archive_root, load_numbers = self._retired_loads()
            archive_dir = archive_root / str(max(load_numbers, default=0) + 1)
            archive_dir.make_folder()
            for name in to_archive:
                (self.root / name).move_to(archive_dir / name)
        self._manifest = None

    def last_manifest(self) -> Manifest | None:
        """Return the current manifest, or the latest archived one if a reload was interrupted."""
        if self.manifest or not self.staging.exists():
            return self.manifest
        archived_manifests = (
            LandingTable(self.spark, path).manifest
            for path in reversed(self.retired_paths())
        )
        return next(filter(None, archived_manifests), None)

    @property
    def manifest(self) -> Manifest | None:
        if self._manifest is None:
            file = self._manifest_file
            self._manifest = file.unless_missing(
                lambda: Manifest.from_json(file.read_text())
            )
        return self._manifest

    @property
    def required_manifest(self) -> Manifest:
        if self.manifest is None:
            raise ManifestUnavailableError(f"{self.root.path} has no manifest")
        return self.manifest

    def ensure_manifest(self, manifest: Manifest) -> None:
        """Write the manifest if it is missing. An existing manifest is kept and must have the same keys."""
        if self.manifest is None:
            self._manifest_file.create(manifest.to_json())
            self._manifest = manifest
        elif self.manifest.keys != manifest.keys:
            raise DefinitionError(
                f"{self.root.path} is keyed on {self.manifest.keys}; changing to {manifest.keys} needs a reload"
            )

    @property
    def load_id(self) -> LoadId:
        manifest_fingerprint = self._manifest_file.identity()
        if manifest_fingerprint is None:
            return LoadId(None, None)
        first_batch = self.batch_location(1)
        return LoadId(
            manifest_fingerprint,
            (first_batch / COMPLETION_MARKER).identity() or first_batch.identity(),
        )

    def batch_location(self, seq: int) -> Location:
        return (
            self.root
            / f"{format_sequence_number(seq)}.{self.required_manifest.extension}"
        )

    def _batch_numbers(self) -> list[int]:
        if self.manifest is None:
            return []
        return _numbers(
            self.root.names(), rf"([0-9]{{20}})\.{re.escape(self.manifest.extension)}"
        )

    def _receipt_numbers(self) -> list[int]:
        return _numbers(self._receipts.folder.names(), r"([0-9]{20})\.json")

    def add_receipt(self, commit: Receipt) -> None:
        self._receipts.write(commit.seq, asdict(commit))

    def last_receipt(self) -> Receipt | None:
        seqs = self._receipt_numbers()
        return Receipt(**self._receipts.read(seqs[-1])) if seqs else None

    def receipts(
        self, after_seq: int = 0, upto_seq: int | None = None
    ) -> list[Receipt]:
        """Return the commit records that cover any batch in the range, oldest first."""
        seqs = self._receipt_numbers()
        start = max(bisect_right(seqs, after_seq + 1) - 1, 0)
        stop = None if upto_seq is None else bisect_right(seqs, upto_seq)
        commits = (Receipt(**self._receipts.read(seq)) for seq in seqs[start:stop])
        return [commit for commit in commits if commit.last_seq > after_seq]

    def last_seq(self) -> int:
        """Return the highest sequence number in use, including incomplete batches, or 0 for an empty table."""
        commit = self.last_receipt()
        return max([commit.last_seq if commit else 0, *self._batch_numbers()])

    def batches(self, after_seq: int = 0, upto_seq: int | None = None) -> list[Batch]:
        """Return the complete batches from ``after_seq`` (exclusive) to ``upto_seq`` (inclusive), in order."""
        seqs = [
            n
            for n in self._batch_numbers()
            if n > after_seq and (upto_seq is None or n <= upto_seq)
        ]
        if not seqs:
            return []
        # Commit records are written before their batches, so listing batches first ensures no record is missed.
        commits_by_seq = {
            seq: commit
            for commit in self.receipts(after_seq, upto_seq)
            if not self._is_replaced(commit)
            for seq in range(commit.seq, commit.last_seq + 1)
        }
        return [
            batch
            for seq in seqs
            if (batch := self._complete_batch(seq, commits_by_seq.get(seq)))
        ]

    def _is_replaced(self, commit: Receipt) -> bool:
        """Return whether an external tool has overwritten this commit's batch, leaving the record stale."""
        batch = self.batch_location(commit.seq)
        if not batch.exists():
            return False
        if commit.flat:
            return batch.is_folder() or batch.size() != commit.first_size
        return not any(
            (location / commit.first_file).exists()
            for location in (batch, self.staging / commit.staging)
        )

    def _complete_batch(self, seq: int, commit: Receipt | None) -> Batch | None:
        location = self.batch_location(seq)
        is_single_file = commit.flat if commit else not location.is_folder()
        if is_single_file:
            return Batch(seq, location.path, None, commit)
        # Directory renames are not atomic on object stores, so an existing directory may still be incomplete.
        if not (location / COMPLETION_MARKER).exists():
            return None
        return Batch(seq, location.path, tuple(list_data_files(location)), commit)
