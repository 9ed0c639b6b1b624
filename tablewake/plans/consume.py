"""Apply batches from a landing table to a stored replica.

The replica's rows, quarantine and last applied sequence number are committed atomically. A run that fails
before the commit has no visible effect, and a rerun after it is a no-op, so each batch is applied exactly
once, even for tables without a key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewake.errors import InvalidRowsError, MirrorError
from tablewake.functions.columns import SEQ
from tablewake.operators.conform import conform_batch
from tablewake.session import run_concurrently
from tablewake.sinks.replica import QUARANTINE, Replica
from tablewake.sinks.store import Stored, Version
from tablewake.sources.batches import read_batches
from tablewake.sources.files import Location
from tablewake.sources.landing import (
    TABLE_FOLDER_GLOB,
    Batch,
    LandingTable,
    LoadId,
    table_path,
    get_contiguous_batches,
)
from tablewake.sources.manifest import MANIFEST_NAME, Manifest


@dataclass(frozen=True)
class ApplyStatus:
    """A replica's last applied sequence number and the complete batches blocked by a sequence gap."""

    applied_seq: int
    waiting: tuple[int, ...] = ()

    @property
    def missing_seq(self) -> int | None:
        return self.applied_seq + 1 if self.waiting else None


@dataclass(frozen=True)
class ApplyOptions:
    """Schema evolution and validation options for applying batches.

    ``schema`` declares the expected columns, and ``new_columns`` sets the policy for any others.
    With ``stop_on_invalid``, batches containing an invalid row raise ``InvalidRowsError`` and are not applied.
    Otherwise, invalid rows go to the replica's quarantine.
    """

    schema: StructType | None = None
    new_columns: str = "add"
    stop_on_invalid: bool = False


def _leading_unique_key_batches(batches: Sequence[Batch]) -> list[Batch]:
    """Return the first commit's batches if its writer guaranteed unique keys, otherwise an empty list."""
    commit = batches[0].receipt
    return (
        [batch for batch in batches if batch.receipt == commit]
        if commit and commit.one_row_per_key
        else []
    )


class Consumer:
    """Applies batches to one replica, pinned to the landing table's load at construction time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        target: str,
        options: ApplyOptions = ApplyOptions(),
    ):
        self.landing = LandingTable(spark, path)
        self._load_id = self.landing.load_id
        manifest = self.landing.required_manifest
        self.replica = Replica(spark, target, manifest.keys)
        self.options = options
        self._schema = options.schema or manifest.schema

    def is_outdated(self) -> bool:
        return self.landing.load_id != self._load_id

    def _start(self) -> Version:
        """Return the latest replica version, or an empty version if the table has since been reloaded."""
        version = self.replica.version()
        applied_load = version.progress.get("load")
        return (
            version
            if applied_load and self._load_id.continues(LoadId(*applied_load))
            else Version(version.number)
        )

    def prepare(self, upto_seq: int | None = None) -> Version | None:
        """Write the next contiguous batches without committing them. Applied batches are not reread."""
        parent = self._start()
        applied_seq = parent.progress.get("applied_seq", 0)
        ready = get_contiguous_batches(
            self.landing.batches(applied_seq, upto_seq), applied_seq
        )
        if not ready:
            return None
        unique_key_batches = _leading_unique_key_batches(ready)
        if unique_key_batches and not applied_seq:
            # The full load is by far the largest batch, and applying it on its own avoids deduplicating it.
            ready = unique_key_batches
        df = read_batches(self.landing, ready, self._schema, self.options.new_columns)
        valid, rejected = conform_batch(df, self.landing.manifest)
        if all(batch.receipt and batch.receipt.all_valid for batch in ready):
            rejected = Stored.empty(rejected.schema)
        progress = {
            "applied_seq": ready[-1].seq,
            "load": parent.progress.get("load", self._load_id),
        }
        n_rows = ready[0].receipt.rows if ready[0].receipt else 0
        prepared = self.replica.prepare(
            parent,
            valid,
            rejected,
            ready == unique_key_batches,
            expected_rows=n_rows,
            **progress,
        )
        if self.is_outdated():
            raise MirrorError(
                f"{self.landing.root.path} was reloaded while it was being read"
            )
        if self.options.stop_on_invalid and prepared.rows(QUARANTINE) > parent.rows(
            QUARANTINE
        ):
            raise InvalidRowsError(
                f"batches {ready[0].seq} to {ready[-1].seq} of {self.landing.root.path} hold invalid rows"
            )
        return prepared

    def apply(self, upto_seq: int | None = None) -> ApplyStatus:
        """Apply the next contiguous batches and record those after a gap as ``waiting`` in the replica's progress."""
        version = self._start()
        applied_seq = version.progress.get("applied_seq", 0)
        pending = self.landing.batches(applied_seq, upto_seq)
        ready_seq = applied_seq + len(get_contiguous_batches(pending, applied_seq))
        while applied_seq < ready_seq and (prepared := self.prepare(ready_seq)):
            version = self.replica.commit(prepared)
            applied_seq = version.progress["applied_seq"]
        waiting = [batch.seq for batch in pending if batch.seq > applied_seq]
        if not applied_seq and self._schema:
            self.replica.declare(self._schema, applied_seq=0)
        elif (
            applied_seq
            and upto_seq is None
            and waiting != version.progress.get("waiting", [])
        ):
            self.replica.store.commit(
                self.replica.store.prepare(version, waiting=waiting)
            )
        return ApplyStatus(applied_seq, tuple(waiting))


def apply_landing(
    spark: SparkSession,
    path: str,
    target: str,
    upto_seq: int | None = None,
    options: ApplyOptions = ApplyOptions(),
) -> ApplyStatus:
    """Apply a landing table's new batches to the replica at ``target``, up to the first sequence gap.

    If the table has been reloaded since the replica last read it, the replica is rebuilt from batch 1.
    """
    while True:
        consumer = Consumer(spark, path, target, options)
        try:
            return consumer.apply(upto_seq)
        except Exception:
            # A concurrent reload deletes files mid-read, which can surface as many different exceptions.
            if not consumer.is_outdated():
                raise


def apply_tables(spark: SparkSession, root: str, target: str) -> dict[str, ApplyStatus]:
    """Concurrently apply each table in the landing zone at ``root`` to the same-named replica under ``target``.

    Tables may be Parquet or delimited, and of any size. For thousands of small tables, see ``plans.text_zone``.
    """
    table_names = [
        file.names[0]
        for file in Location(spark, root).find(f"{TABLE_FOLDER_GLOB}/{MANIFEST_NAME}")
    ]
    tasks = (
        partial(apply_landing, spark, table_path(root, name), table_path(target, name))
        for name in table_names
    )
    return dict(zip(table_names, run_concurrently(spark, tasks), strict=True))


def apply_batches(changes: DataFrame, target: str, keys: Sequence[str]) -> Version:
    """Apply change rows from a table, rather than from batch files, to the replica at ``target``.

    Batches up to the replica's last applied sequence number are skipped, and sequence gaps are ignored.
    """
    replica = Replica(changes.sparkSession, target, keys)
    version = replica.version()
    applied_seq = version.progress.get("applied_seq")
    pending = changes if applied_seq is None else changes.filter(col(SEQ) > applied_seq)
    last_seq = pending.agg(F.max(SEQ)).first()[0]
    if last_seq is None and version.number:
        return version
    valid, rejected = conform_batch(
        pending.filter(col(SEQ) <= last_seq), Manifest(tuple(keys))
    )
    return replica.commit(
        replica.prepare(version, valid, rejected, applied_seq=last_seq)
    )
