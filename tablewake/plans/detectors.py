"""Strategies for detecting source changes since the last sync.

=================== ========================= ======= ========================================================
Detector            Reads                     Deletes Misses
=================== ========================= ======= ========================================================
``AuditStamps``     rows after the cursor     no      untimestamped updates, late rows, ties with the cursor
``InclusiveStamps`` rows at or after cursor   no      untimestamped updates, late rows
``Lookback``        rows from cursor - window no      untimestamped updates to older rows, very late rows
``Comparison``      the full table            yes     nothing
``LogChanges``      the change log            yes     only changes that CDC did not capture
=================== ========================= ======= ========================================================

Each detector captures its new cursor before reading any rows and defers rows beyond that cursor to the next
run. No changes are lost if the source keeps committing while its ranges are read in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tablewake.errors import DefinitionError, LogExpiredError, MirrorError
from tablewake.functions.columns import MARKER, quote_identifiers, require_columns
from tablewake.functions.stamps import format_cursor, parse_cursor
from tablewake.operators.changelog import (
    DEFAULT_FORMAT,
    LogFormat,
    LogView,
    Position,
    entries_between,
    get_latest_changes,
    log_to_markers,
    get_net_changes,
    get_latest_position,
    get_view_changes,
)
from tablewake.operators.compare import (
    diff_snapshots,
    with_unique_key_check,
    find_new_or_changed_rows,
)
from tablewake.operators.extract import (
    changed_since,
    changed_since_inclusive,
    created_since,
    filter_up_to_cursor,
    take_cursor,
)
from tablewake.operators.markers import (
    mark_by_condition,
    mark_by_modified,
    mark_only_insert,
    mark_upserts,
)
from tablewake.plans.consume import apply_landing
from tablewake.sinks.replica import Replica
from tablewake.sources.database import MaxValuesFn
from tablewake.sources.landing import LandingTable

Cursor = str | int | None
Reading = Literal["last", "net", "all"]


@dataclass(frozen=True)
class SyncContext:
    """The current sync state. ``keys_enforced`` indicates that the source enforces key uniqueness."""

    landing: LandingTable
    keys: Sequence[str]
    is_first: bool
    cursor: Cursor
    keys_enforced: bool = False
    maxima: MaxValuesFn | None = None

    def newest(
        self,
        df: DataFrame,
        ts_cols: Sequence[str],
        expected_from: datetime | None = None,
    ) -> datetime | None:
        """Return the latest timestamp in the whole source if ``maxima`` is available, otherwise in ``df``."""
        if not (self.maxima and ts_cols):
            return take_cursor(df, ts_cols, expected_from)
        require_columns(df, ts_cols, "timestamp")
        return take_cursor(self.maxima(ts_cols), ts_cols)


@dataclass(frozen=True)
class Extract:
    """The rows to publish, and the cursor to save once they are published."""

    rows: DataFrame
    cursor: Cursor
    one_row_per_key: bool
    skip_empty: bool = False


class ChangeDetector(Protocol):
    def extract(self, source: DataFrame, context: SyncContext) -> Extract | None:
        """Return the next batch, or ``None`` if it is already known that there is nothing to publish."""


def _repartition_changes(
    changes: DataFrame, keys: Sequence[str], ts_cols: Sequence[str]
) -> DataFrame:
    """Rebalance changed rows, which are sparse in the source, to avoid writing one small file per scan task.

    Partitioning by column value sends a row to the same file even if a live source has to be reread.
    """
    partition_cols = [name for name in changes.columns if name in keys] or ts_cols
    return changes.hint("rebalance", *quote_identifiers(partition_cols))


@dataclass(frozen=True)
class FullLoad:
    """Extracts all rows without change markers, with a cursor over any ``stamps``. Reloading requires a restart."""

    stamps: Sequence[str] = ()

    def extract(self, source: DataFrame, context: SyncContext) -> Extract | None:
        if not context.is_first:
            return None
        cursor = context.newest(source, self.stamps) if self.stamps else None
        df = filter_up_to_cursor(source.drop(MARKER), cursor, self.stamps)
        return Extract(df, format_cursor(cursor), context.keys_enforced)


@dataclass(frozen=True)
class AuditStamps:
    """Extracts rows with an audit timestamp strictly after the cursor.

    Tables without the ``modified`` column fall back to ``created``. Every batch has change markers, including
    the first, and a run without changes publishes nothing.
    """

    created: str = "created_on"
    modified: str = "modified_on"

    def stamps_of(self, source: DataFrame) -> list[str]:
        return [
            name for name in (self.created, self.modified) if name in source.columns
        ]

    def extract(self, source: DataFrame, context: SyncContext) -> Extract | None:
        saved_cursor = parse_cursor(context.cursor)
        ts_cols = self.stamps_of(source)
        if self.modified in ts_cols:
            pending = mark_by_modified(
                changed_since(source, saved_cursor, self.created, self.modified),
                self.modified,
            )
        else:
            pending = mark_only_insert(
                created_since(source, saved_cursor, self.created)
            )
        cursor = context.newest(pending, ts_cols)
        if saved_cursor and (cursor is None or cursor <= saved_cursor):
            return None
        df = filter_up_to_cursor(pending, cursor, ts_cols)
        df = _repartition_changes(df, context.keys, ts_cols) if saved_cursor else df
        return Extract(
            df, format_cursor(cursor), context.keys_enforced, skip_empty=True
        )


@dataclass(frozen=True)
class InclusiveStamps:
    """Runs a full load, then extracts rows with any timestamp at or after the cursor.

    Rows are marked as updates where ``condition`` is true, and as inserts otherwise. Every run publishes a batch.
    """

    stamps: Sequence[str]
    condition: Column | str | None = None

    def extract(self, source: DataFrame, context: SyncContext) -> Extract:
        if context.is_first:
            return FullLoad(self.stamps).extract(source, context)
        saved_cursor = parse_cursor(context.cursor, round_up=True)
        pending = changed_since_inclusive(source, saved_cursor, self.stamps)
        marked = (
            mark_only_insert(pending)
            if self.condition is None
            else mark_by_condition(pending, self.condition)
        )
        cursor = context.newest(source, self.stamps, expected_from=saved_cursor)
        df = _repartition_changes(
            filter_up_to_cursor(marked, cursor, self.stamps), context.keys, self.stamps
        )
        return Extract(df, format_cursor(cursor), context.keys_enforced)


@dataclass(frozen=True)
class Lookback:
    """Runs a full load, then extracts rows timestamped at or after the cursor minus ``window`` as upserts.

    The lookback window catches transactions that committed long after their timestamps were set. Rows already
    present in the replica at ``target`` are not republished.
    """

    stamps: Sequence[str]
    window: timedelta
    target: str

    def extract(self, source: DataFrame, context: SyncContext) -> Extract:
        if context.is_first:
            return FullLoad(self.stamps).extract(source, context)
        if not context.keys:
            raise DefinitionError("looking back needs a key by which to recognise rows")
        saved_cursor = parse_cursor(context.cursor)
        window_start = saved_cursor and saved_cursor - self.window
        candidates = changed_since_inclusive(source, window_start, self.stamps)
        cursor = max(
            filter(None, [saved_cursor, context.newest(candidates, self.stamps)]),
            default=None,
        )
        # Update the replica first: a stale one could mask a row that has reverted to its stored value.
        apply_landing(source.sparkSession, context.landing.root.path, self.target)
        # A stored row can only equal a candidate if it passes the same timestamp filter, so join only those rows.
        existing = changed_since_inclusive(
            Replica(source.sparkSession, self.target).read(), window_start, self.stamps
        )
        df = find_new_or_changed_rows(
            filter_up_to_cursor(candidates, cursor, self.stamps), existing, context.keys
        )
        return Extract(mark_upserts(df), format_cursor(cursor), context.keys_enforced)


@dataclass(frozen=True)
class Comparison:
    """Runs a full load, then diffs the source against the last published snapshot. Every run publishes a batch.

    Unless the snapshot is passed as ``baseline``, it is maintained as a replica in the table's ``_published``
    folder. Each run merges only the batches published since the previous run, and shuffles only the source.
    ``stamps`` is used only to compute the cursor, which lets a mirror switch to a timestamp detector later.
    """

    stamps: Sequence[str] = ()
    baseline: DataFrame | None = None

    def extract(self, source: DataFrame, context: SyncContext) -> Extract:
        cursor = (
            format_cursor(context.newest(source, self.stamps))
            if self.stamps
            else context.cursor
        )
        if context.is_first:
            return Extract(source, cursor, context.keys_enforced)
        if not context.keys:
            raise DefinitionError("rows can only be compared by a key")
        published = self.baseline
        if published is None:
            replica = _get_published_replica(context.landing)
            published = replica.read()
            bucketing = replica.bucketing()
            source = bucketing.dealt(source) if bucketing else source
        if not context.keys_enforced:
            source = with_unique_key_check(source, context.keys)
        changes = diff_snapshots(
            published, source, context.keys, null_keys_match=self.baseline is not None
        )
        return Extract(changes, cursor, one_row_per_key=True)


def _get_published_replica(landing: LandingTable) -> Replica:
    target = (landing.root / "_published").path
    applied_seq = apply_landing(landing.spark, landing.root.path, target).applied_seq
    if not applied_seq or applied_seq < landing.last_seq():
        raise MirrorError(
            f"batch {applied_seq + 1} of {landing.root.path} is missing, so its state is unknown"
        )
    return Replica(landing.spark, target)


@dataclass(frozen=True)
class LogChanges:
    """Runs a full load, then extracts change log entries after the saved position.

    ``reading`` selects which entries are published:

    - ``last``: the latest entry per key.
    - ``net``: like ``last``, but omits keys that were inserted and then deleted. This is only safe if the full
      load was a snapshot exactly as of its position, since a later load may have included the row.
    - ``all``: every entry, in log order.

    ``keep`` lists additional log columns to publish. ``pruned_through`` is the position up to which the log has
    been pruned. ``complete_through`` is the position up to which the source guarantees the log is complete, and
    defaults to that of the latest entry. With a ``view``, only its net changes are published. A run without
    changes publishes nothing, or an empty batch if ``skip_empty`` is false.

    ``LogExpiredError`` is raised if the saved position has been pruned. With ``compare_if_expired``, the mirror
    instead falls back to ``Comparison`` for one batch and then resumes from the log, so consumers need not reload.
    """

    log: DataFrame
    reading: Reading = "last"
    form: LogFormat = DEFAULT_FORMAT
    keep: Sequence[str] = ()
    pruned_through: Position | None = None
    complete_through: Position | None = None
    view: LogView | None = None
    skip_empty: bool = True
    compare_if_expired: bool = False

    def _position_after(self, saved_lsn: Position | None) -> Position | None:
        end_lsn = self.complete_through
        return max_position(
            saved_lsn,
            (
                get_latest_position(self.log, saved_lsn, self.form)
                if end_lsn is None
                else end_lsn
            ),
        )

    def extract(self, source: DataFrame, context: SyncContext) -> Extract | None:
        needs_recovery = self.compare_if_expired and _is_expired(
            context.cursor, self.pruned_through
        )
        if not context.is_first and not needs_recovery:
            return self.after(context.cursor, context.keys)
        # Capture the position before reading the rows, so any changes made in between are replayed.
        new_lsn = self._position_after(self.pruned_through)
        df = source.withColumns(
            {name: lit(None).cast(self.log.schema[name].dataType) for name in self.keep}
        )
        df = self.view.of(source) if self.view else df
        if context.is_first:
            return Extract(df, new_lsn, context.keys_enforced)
        return Extract(
            Comparison().extract(df, context).rows, new_lsn, one_row_per_key=True
        )

    def after(self, saved_lsn: Position | None, keys: Sequence[str]) -> Extract | None:
        require_unexpired(saved_lsn, self.pruned_through)
        new_lsn = self._position_after(saved_lsn)
        if new_lsn == saved_lsn and self.skip_empty:
            return None
        entries = (
            self.log.limit(0)
            if new_lsn == saved_lsn
            else entries_between(self.log, saved_lsn, new_lsn, self.form)
        )
        df = (
            get_view_changes(entries, keys, self.view, self.form)
            if self.view
            else self._marked(entries, keys)
        )
        return Extract(
            df,
            new_lsn,
            one_row_per_key=self.reading != "all",
            skip_empty=self.skip_empty,
        )

    def _marked(self, entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self.reading == "net":
            entries = get_net_changes(entries, keys, form=self.form)
        elif self.reading == "last":
            entries = get_latest_changes(entries, keys, form=self.form)
        elif self.reading != "all":
            raise DefinitionError(f"unknown reading {self.reading!r}")
        sort_cols = [name for name in self.form.strict_order if name not in self.keep]
        df = log_to_markers(entries, keys, self.form, keep=[*self.keep, *sort_cols])
        return (
            df.orderBy(*quote_identifiers(self.form.strict_order))
            if self.reading == "all"
            else df
        ).drop(*sort_cols)


def _position_sort_key(position: Position) -> int | bytes:
    return bytes.fromhex(position) if isinstance(position, str) else position


def max_position(*positions: Position | None) -> Position | None:
    return max(
        (position for position in positions if position is not None),
        key=_position_sort_key,
        default=None,
    )


def _is_expired(saved_lsn: Position | None, min_lsn: Position | None) -> bool:
    return min_lsn is not None and (
        saved_lsn is None or _position_sort_key(saved_lsn) < _position_sort_key(min_lsn)
    )


def require_unexpired(saved_lsn: Position | None, min_lsn: Position | None) -> None:
    if _is_expired(saved_lsn, min_lsn):
        raise LogExpiredError(
            f"the log reaches back only to {min_lsn}, but the mirror stands at {saved_lsn}"
        )
