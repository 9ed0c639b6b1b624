"""Sync one source table into a landing table that stores its own cursor.

A run stages a batch, publishes it, and only then checkpoints its cursor. Each commit record includes the batch's
cursor, so a run that finds a published batch without a checkpoint only has to save that cursor. No data is lost
or duplicated, regardless of where the previous run was interrupted.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewake.errors import MirrorError
from tablewake.functions.columns import require_columns
from tablewake.functions.stamps import parse_cursor
from tablewake.operators.changelog import DEFAULT_FORMAT, LogFormat
from tablewake.plans.consume import ApplyOptions, apply_landing
from tablewake.plans.detectors import (
    AuditStamps,
    Cursor,
    ChangeDetector,
    Extract,
    LogChanges,
    Reading,
    SyncContext,
)
from tablewake.sinks.publish import (
    StagedBatch,
    recover_interrupted_publish,
    publish,
    publish_load,
    build_reload_manifest,
    stage,
)
from tablewake.sinks.replica import Replica
from tablewake.sources.database import MaxValuesFn
from tablewake.sources.files import Journal
from tablewake.sources.landing import LandingTable, Receipt

# File name and JSON property that external tools use to store a landing table's cursor.
EXTERNAL_CURSOR = ("_current_timestamp.json", "current_timestamp")


@dataclass(frozen=True)
class SyncState:
    """The cursor as of batch ``last_seq``. Both are ``None`` once a restart has been requested."""

    last_seq: int | None
    cursor: Cursor


_RESTART = SyncState(None, None)


class _StoredState:
    """A landing table's sync state with optimistic locking: saving fails if another writer saved since it was read."""

    def __init__(self, landing: LandingTable):
        self._journal = Journal(landing.root / "_sync")
        self._number = self._journal.last_number()
        self.value = (
            SyncState(**self._journal.read(self._number)) if self._number else None
        )

    def save(self, state: SyncState) -> None:
        self._journal.write(self._number + 1, vars(state))
        self._number += 1
        self.value = state


def saved_cursor(spark: SparkSession, path: str) -> Cursor:
    state = _StoredState(LandingTable(spark, path)).value
    return state and state.cursor


def set_cursor(spark: SparkSession, path: str, cursor: Cursor) -> None:
    """Make the next sync resume from ``cursor``, appending after the table's existing batches."""
    landing = LandingTable(spark, path)
    _StoredState(landing).save(SyncState(landing.last_seq(), cursor))


def adopt_cursor(spark: SparkSession, path: str) -> None:
    """Import the cursor an external tool stored with its batches. Without one, the next sync publishes every row.

    The external tool's files are not modified, and an existing tablewake cursor is never overwritten.
    """
    landing, (file_name, cursor_key) = LandingTable(spark, path), EXTERNAL_CURSOR
    if _StoredState(landing).value is None:
        cursor_file = landing.root / file_name
        cursor = (
            json.loads(cursor_file.read_text()).get(cursor_key)
            if cursor_file.exists()
            else None
        )
        set_cursor(spark, path, cursor if parse_cursor(cursor) else None)


def request_restart(spark: SparkSession, path: str) -> None:
    """Clear the sequence number and cursor so that the next run replaces all batches with a new full load."""
    _StoredState(LandingTable(spark, path)).save(_RESTART)


class SyncRun:
    """The steps of a single sync, initialized entirely from persisted state.

    Creating a run completes any work left by an interrupted one. If a batch is recovered, its commit record is
    in ``recovered``. The next batch number is fixed at that point, so if two runs overlap, one of them fails.

    ``maxima`` pushes the cursor computation down to the database; see ``Source.maxima``. For ``flat``, see ``publish``.
    """

    def __init__(
        self,
        source: DataFrame,
        path: str,
        keys: Sequence[str],
        keys_enforced: bool = False,
        maxima: MaxValuesFn | None = None,
        flat: bool | None = None,
    ):
        self.source = source
        self.keys = keys
        self.keys_enforced = keys_enforced
        self.maxima = maxima
        self.flat = flat
        self.landing = LandingTable(source.sparkSession, path)
        self._manifest = build_reload_manifest(self.landing, source, keys)
        recover_interrupted_publish(self.landing)
        self._stored = _StoredState(self.landing)
        self._next_seq = self.landing.last_seq() + 1
        self.recovered = None
        if not self._is_reload:
            self.recovered = self._recover()
            if self._stored.value is None and self._next_seq > 1:
                raise MirrorError(
                    f"{path} has batches but no cursor; use set_cursor or request_restart"
                )
            self.landing.ensure_manifest(self._manifest)

    @property
    def _is_reload(self) -> bool:
        return self._stored.value == _RESTART

    @property
    def state(self) -> SyncState:
        return (
            SyncState(0, None)
            if self._stored.value in (None, _RESTART)
            else self._stored.value
        )

    def _recover(self) -> Receipt | None:
        unrecorded = [
            commit
            for commit in self.landing.receipts(self.state.last_seq)
            if "cursor" in commit.notes
        ]
        if not unrecorded:
            return None
        self.record(unrecorded[-1].last_seq, unrecorded[-1].notes["cursor"])
        return unrecorded[-1]

    def extract(self, detector: ChangeDetector) -> Extract | None:
        is_initial_load = self.state.last_seq == 0
        context = SyncContext(
            self.landing,
            self.keys,
            is_initial_load,
            self.state.cursor,
            self.keys_enforced,
            self.maxima,
        )
        return detector.extract(self.source, context)

    def stage(self, extract: Extract) -> StagedBatch:
        return stage(
            self.landing, extract.rows, self._manifest if self._is_reload else None
        )

    def publish(self, extract: Extract, staged: StagedBatch, **notes) -> Receipt | None:
        # A reload only takes effect with its first batch, so publish that batch even if it is empty.
        if extract.skip_empty and not staged.rows and not self._is_reload:
            staged.draft.discard()
            return None
        notes = {"cursor": extract.cursor, **notes}
        if self._is_reload:
            # Claim the restart request by saving it again; only one of the runs that read it can succeed.
            self._stored.save(_RESTART)
            commit = publish_load(
                self.landing,
                self._manifest,
                staged,
                extract.one_row_per_key,
                notes,
                self.flat,
            )
        else:
            commit = publish(
                self.landing,
                staged,
                self._next_seq,
                extract.one_row_per_key,
                notes,
                self.flat,
            )
        self._next_seq = commit.last_seq + 1
        return commit

    def record(self, last_seq: int, cursor: Cursor) -> None:
        if SyncState(last_seq, cursor) != self.state:
            self._stored.save(SyncState(last_seq, cursor))

    def send(
        self, extract: Extract | None, staged: StagedBatch | None = None, **notes
    ) -> Receipt | None:
        """Stage, publish and checkpoint an extract. ``notes`` are stored as metadata in its commit record."""
        if extract is None:
            return None
        commit = self.publish(extract, staged or self.stage(extract), **notes)
        self.record(commit.last_seq if commit else self.state.last_seq, extract.cursor)
        return commit

    def complete(self, detector: ChangeDetector) -> Receipt | None:
        """Run the sync end to end. If an interrupted run's batch was recovered, return its commit record instead."""
        return self.recovered or self.send(self.extract(detector))


def sync_table(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    detector: ChangeDetector,
    keys_enforced: bool = False,
) -> Receipt | None:
    """Publish any changes found by ``detector`` as the next batch of the landing table at ``path``.

    Set ``keys_enforced`` if the keys are the source's primary key, so that consumers can skip deduplication.
    """
    require_columns(source, keys, "key")
    return SyncRun(source, path, keys, keys_enforced).complete(detector)


def sync_incremental(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    created_col: str = "created_on",
    modified_col: str = "modified_on",
    keys_enforced: bool = False,
) -> Receipt | None:
    """Sync a table incrementally using its audit columns; see ``AuditStamps``."""
    return sync_table(
        source, path, keys, AuditStamps(created_col, modified_col), keys_enforced
    )


def sync_cdc(
    source: DataFrame,
    change_log: DataFrame,
    path: str,
    keys: Sequence[str],
    reading: Reading = "last",
    form: LogFormat = DEFAULT_FORMAT,
    keys_enforced: bool = False,
) -> Receipt | None:
    """Sync a CDC-enabled table from its change log; see ``LogChanges``. Only the first run reads ``source``."""
    return sync_table(
        source, path, keys, LogChanges(change_log, reading, form), keys_enforced
    )


def mirror_table(
    source: DataFrame,
    path: str,
    target: str,
    keys: Sequence[str],
    detector: ChangeDetector = AuditStamps(),
    keys_enforced: bool = False,
) -> Replica:
    """Sync a table, then apply the landed batches to the replica at ``target``."""
    spark = source.sparkSession
    sync_table(source, path, keys, detector, keys_enforced)
    apply_landing(spark, path, target, options=ApplyOptions(source.schema))
    return Replica(spark, target, keys)


def continue_inherited(
    source: DataFrame,
    path: str,
    target: str,
    detector: ChangeDetector = AuditStamps(),
    flat: bool | None = None,
) -> Replica:
    """Like ``mirror_table``, but resume from the keys, cursor and batch number in an external tool's files.

    The replica uses the column types of ``source``, regardless of the types that tool inferred for its batches.
    """
    spark = source.sparkSession
    keys = LandingTable(spark, path).required_manifest.keys
    adopt_cursor(spark, path)
    SyncRun(source, path, keys, flat=flat).complete(detector)
    apply_landing(spark, path, target, options=ApplyOptions(source.schema))
    return Replica(spark, target, keys)
