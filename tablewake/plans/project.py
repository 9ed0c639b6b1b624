"""Run a project's mirror definitions, tracking their sequence numbers and cursors in the control table."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewake.errors import DefinitionError, is_non_retryable
from tablewake.functions.columns import MARKER, UPDATE, require_columns, create_local_df
from tablewake.functions.stamps import format_cursor, parse_cursor
from tablewake.operators.changelog import DEFAULT_FORMAT, LogFormat
from tablewake.operators.definitions import (
    CHANGE_LOG,
    COMPARISON,
    CONDITION,
    ONLY_INSERT,
    MirrorSpec,
)
from tablewake.plans.detectors import (
    Comparison,
    ChangeDetector,
    Extract,
    InclusiveStamps,
    SyncContext,
)
from tablewake.plans.log_definitions import LOG_START, extract_from_log
from tablewake.plans.sync import SyncRun, saved_cursor
from tablewake.session import run_concurrently
from tablewake.sinks.control import ControlTable
from tablewake.sinks.publish import (
    recover_interrupted_publish,
    publish,
    publish_load,
    build_reload_manifest,
    stage,
)
from tablewake.sources.database import Source, build_marker_query, scan_query
from tablewake.sources.landing import LandingTable, Receipt, table_path
from tablewake.sources.ranges import ByKey

logger = logging.getLogger(__name__)

# One source for all definitions, or a source per connection name.
Sources = Source | Mapping[str, Source]

# Validation problems that prevent any run. Others matter only when a run uses the affected setting.
FATAL_PROBLEMS = ("bad_keys", "bad_timestamps", "unknown_mode", "no_condition")
# Sentinel cursor for a table loaded without any timestamps. An empty cursor would trigger a full load on every run.
MIN_TIMESTAMP_CURSOR = format_cursor(datetime.min)


@dataclass(frozen=True)
class RunOutcome:
    """A run's result. ``outcome`` is inactive, rejected, full, incremental or failed (error outside the definition)."""

    spec: MirrorSpec
    outcome: str
    landing: LandingTable | None = None
    receipt: Receipt | None = None
    error: Exception | None = None


def resolve_source(spec: MirrorSpec, sources: Sources) -> Source:
    source = sources.get(spec.connection) if isinstance(sources, Mapping) else sources
    if source is None:
        raise DefinitionError(f"unknown connection {spec.connection!r}")
    return source


def _create_query_detector(
    spec: MirrorSpec, baseline: DataFrame | None = None
) -> ChangeDetector:
    if spec.mode == COMPARISON:
        return Comparison(spec.stamps, baseline)
    if spec.mode == ONLY_INSERT:
        return InclusiveStamps(spec.stamps)
    if spec.mode == CONDITION and spec.condition:
        return InclusiveStamps(spec.stamps, col(MARKER) == UPDATE)
    raise DefinitionError(
        f"{spec.name!r} needs the mode {COMPARISON}, {ONLY_INSERT}, or {CONDITION} with a condition"
    )


def _read_base_query(
    spark: SparkSession,
    spec: MirrorSpec,
    source: Source,
    cursor: str | None,
    marked: bool,
) -> DataFrame:
    """Read the base query. If ``marked``, the source evaluates the definition's condition into a marker column."""
    has_condition = marked and spec.mode == CONDITION
    sql = (
        build_marker_query(source, spec.base_query, spec.condition)
        if has_condition
        else spec.base_query
    )
    since = None if spec.mode == COMPARISON else parse_cursor(cursor)
    source_df = scan_query(spark, source, sql, ByKey(spec.keys, spec.stamps, since))
    require_columns(source_df, spec.keys, "key")
    return source_df


def sync_definition(
    spark: SparkSession, spec: MirrorSpec, source: Source, root: str
) -> Receipt:
    """Sync one query-based definition without a control table, storing its state in the landing table."""
    path = table_path(root, spec.name)
    detector = _create_query_detector(spec)
    source_df = _read_base_query(
        spark, spec, source, saved_cursor(spark, path), marked=True
    )
    return SyncRun(
        source_df, path, spec.keys, maxima=source.maxima(spark, spec.base_query)
    ).complete(detector)


@dataclass(frozen=True)
class _Runner:
    spark: SparkSession
    sources: Sources
    root: str
    baseline: Source | None
    form: LogFormat
    skip_empty: bool

    def run(self, spec: MirrorSpec) -> RunOutcome:
        if not spec.active:
            return RunOutcome(spec, "inactive")
        try:
            return RunOutcome(
                spec,
                "full" if spec.needs_full_load else "incremental",
                *self._sync(spec),
            )
        except Exception as error:
            return RunOutcome(
                spec, "rejected" if is_non_retryable(error) else "failed", error=error
            )

    def _sync(self, spec: MirrorSpec) -> tuple[LandingTable, Receipt | None]:
        if fatal_problems := [
            problem for problem in spec.problems if problem in FATAL_PROBLEMS
        ]:
            raise DefinitionError(", ".join(fatal_problems))
        if spec.problems:
            logger.warning(
                "definition %d (%s): %s",
                spec.def_id,
                spec.name,
                ", ".join(spec.problems),
            )
        landing = LandingTable(self.spark, table_path(self.root, spec.name))
        if not spec.needs_full_load and (
            recovered := _recover_unrecorded_batch(spec, landing)
        ):
            return landing, recovered
        extract = self._extract(spec, landing)
        return landing, extract and _publish(spec, landing, extract)

    def _extract(self, spec: MirrorSpec, landing: LandingTable) -> Extract | None:
        source = resolve_source(spec, self.sources)
        is_full_load = spec.needs_full_load
        if spec.mode == CHANGE_LOG:
            return extract_from_log(
                self.spark, spec, source, self.form, self.skip_empty
            )
        cursor = _get_timestamp_cursor(spec)
        source_df = _read_base_query(
            self.spark, spec, source, cursor, marked=not is_full_load
        )
        uses_baseline = self.baseline and spec.mode == COMPARISON and not is_full_load
        baseline_df = (
            scan_query(self.spark, self.baseline, spec.base_query, ByKey(spec.keys))
            if uses_baseline
            else None
        )
        context = SyncContext(
            landing,
            spec.keys,
            is_full_load,
            cursor,
            maxima=source.maxima(self.spark, spec.base_query),
        )
        return _create_query_detector(spec, baseline_df).extract(source_df, context)


def _get_timestamp_cursor(spec: MirrorSpec) -> str | None:
    """Return the timestamp cursor for the definition's next run, or ``None`` if it does not use one."""
    uses_timestamps = spec.mode in (CONDITION, ONLY_INSERT) and not spec.needs_full_load
    return (
        spec.cursor if uses_timestamps and spec.cursor != MIN_TIMESTAMP_CURSOR else None
    )


def _recover_unrecorded_batch(
    spec: MirrorSpec, landing: LandingTable
) -> Receipt | None:
    """Recover a batch that was published but not recorded in the control table. Raise on another writer's batch."""
    last_commit = recover_interrupted_publish(landing)
    writer_id = last_commit and last_commit.notes.get("def_id")
    if writer_id not in (None, spec.def_id):
        raise DefinitionError(
            f"{landing.root.path} holds the rows of definition {writer_id}; rename one of the two"
        )
    if writer_id is not None and last_commit.seq == spec.next_seq:
        return last_commit
    if spec.next_seq <= landing.last_seq():
        raise DefinitionError(
            f"something else has written batch {spec.next_seq} or later to {landing.root.path}"
        )
    return None


def _publish(
    spec: MirrorSpec, landing: LandingTable, extract: Extract
) -> Receipt | None:
    require_columns(extract.rows, spec.keys, "key")
    manifest = build_reload_manifest(landing, extract.rows, spec.keys)
    metadata = {"cursor": extract.cursor, "def_id": spec.def_id}
    if spec.needs_full_load:
        return publish_load(
            landing,
            manifest,
            stage(landing, extract.rows, manifest),
            extract.one_row_per_key,
            metadata,
        )
    landing.ensure_manifest(manifest)
    staged = stage(landing, extract.rows)
    if extract.skip_empty and not staged.rows:
        staged.draft.discard()
        return None
    return publish(landing, staged, spec.next_seq, extract.one_row_per_key, metadata)


def _advance_cursor(spec: MirrorSpec, batch_cursor: str | int | None) -> str | None:
    """Return the next cursor. It never moves backwards and is never empty if the definition can run incrementally."""
    if spec.mode == CHANGE_LOG:
        return LOG_START if batch_cursor is None else str(batch_cursor)
    default_cursor = (
        MIN_TIMESTAMP_CURSOR if spec.stamps or spec.mode == COMPARISON else None
    )
    return max(
        filter(None, [batch_cursor, _get_timestamp_cursor(spec)]),
        key=parse_cursor,
        default=default_cursor,
    )


def _build_state_update(run: RunOutcome) -> tuple:
    spec, commit = run.spec, run.receipt
    return (
        spec.def_id,
        spec.next_seq,
        commit.last_seq + 1,
        _advance_cursor(spec, commit.notes["cursor"]),
    )


def sync_project(
    spark: SparkSession,
    control: ControlTable,
    project: str,
    sources: Sources,
    root: str,
    baseline: Source | None = None,
    form: LogFormat = DEFAULT_FORMAT,
    skip_empty: bool = True,
) -> list[RunOutcome]:
    """Publish a batch for every active definition of a project, then advance the control table.

    Each definition writes to a folder named after it under ``root``. A definition without a sequence number or
    cursor gets a full load, which overwrites that folder. ``baseline`` is a snapshot of the source as last published,
    used by comparison definitions whose earlier batches are no longer in the landing zone. ``form`` is the sources'
    change log format. A log-based definition with no changes publishes nothing unless ``skip_empty`` is false.

    Definitions run concurrently, and a rejected definition does not stop the others. If one fails with an
    external error, the state of the others is saved before that error is raised.
    """
    runner = _Runner(spark, sources, root, baseline, form, skip_empty)
    specs_by_folder = defaultdict(list)
    for spec in control.specs(project):
        specs_by_folder[spec.name].append(spec)

    def run_sequentially(specs: list[MirrorSpec]) -> list[RunOutcome]:
        return [runner.run(spec) for spec in specs]

    results = run_concurrently(
        spark, (partial(run_sequentially, specs) for specs in specs_by_folder.values())
    )
    runs = sorted(
        (run for folder_runs in results for run in folder_runs),
        key=lambda run: run.spec.def_id,
    )
    if state_updates := [_build_state_update(run) for run in runs if run.receipt]:
        schema = (
            "def_id bigint, old_sequence bigint, new_sequence bigint, new_cursor string"
        )
        control.advance(create_local_df(spark, state_updates, schema))
    for run in runs:
        if run.outcome == "failed":
            raise run.error
    return runs
