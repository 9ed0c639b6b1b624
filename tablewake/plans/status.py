"""Read-only reporting of how far each mirror in a control table lags behind its source."""

from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tablewake.errors import DefinitionError, is_non_retryable
from tablewake.functions.columns import create_local_df
from tablewake.functions.stamps import parse_cursor
from tablewake.operators.definitions import CHANGE_LOG, MirrorSpec
from tablewake.operators.extract import backlog_stats
from tablewake.plans.project import Sources, resolve_source
from tablewake.session import run_concurrently
from tablewake.sinks.control import ControlTable
from tablewake.sources.database import scan_query

_STATUS_SCHEMA = """
    def_id bigint, project_name string, query_name string, state string, source_rows bigint,
    newest_stamp timestamp_ntz, last_batch bigint, n_pending bigint, lag_seconds bigint"""


def project_status(
    spark: SparkSession,
    control: ControlTable,
    sources: Sources,
    project: str | None = None,
) -> DataFrame:
    """Return one status row per definition in ``project``, or in all projects. ``state`` is the first match of:

    - ``inactive``;
    - ``unreadable``: its query, timestamp columns or cursor cannot be used;
    - ``needs_load``: its next run is a full load;
    - ``unstamped``: it is not timestamp-based, so its lag cannot be measured;
    - ``behind``: ``n_pending`` rows are newer than its cursor, the latest by ``lag_seconds``;
    - ``current``.

    Definitions with the same query share one scan, and different queries run concurrently.
    """
    specs = control.specs(project)
    specs_by_query = defaultdict(list)
    for spec in specs:
        if spec.active and spec.stamps is not None:
            specs_by_query[spec.connection, spec.base_query].append(spec)
    results = run_concurrently(
        spark,
        (
            partial(_compute_backlogs, spark, sources, group)
            for group in specs_by_query.values()
        ),
    )
    stats_by_id = {
        def_id: stats for result in results for def_id, stats in result.items()
    }
    status_rows = (
        (
            spec.def_id,
            spec.project,
            spec.name,
            *_derive_sync_status(spec, stats_by_id.get(spec.def_id)),
        )
        for spec in specs
    )
    return create_local_df(spark, status_rows, _STATUS_SCHEMA)


def _compute_backlogs(
    spark: SparkSession, sources: Sources, alike: Sequence[MirrorSpec]
) -> dict[int, Row]:
    """Return ``backlog_stats`` by definition ID for definitions that share a query, omitting unreadable ones."""
    try:
        source_df = scan_query(
            spark, resolve_source(alike[0], sources), alike[0].base_query
        )
        agg_exprs = {}
        for spec in alike:
            with suppress(DefinitionError):
                cursor = None if spec.mode == CHANGE_LOG else parse_cursor(spec.cursor)
                agg_exprs[spec.def_id] = backlog_stats(source_df, spec.stamps, cursor)
        return (
            dict(
                zip(agg_exprs, source_df.agg(*agg_exprs.values()).first(), strict=True)
            )
            if agg_exprs
            else {}
        )
    except Exception as error:
        if not is_non_retryable(error):
            raise
        return {}


def _derive_sync_status(spec: MirrorSpec, stats: Row | None) -> tuple:
    if stats is None:
        return "unreadable" if spec.active else "inactive", None, None, None, None, None
    n_rows, max_timestamp, n_pending = stats
    if spec.needs_full_load or not spec.stamps or spec.mode == CHANGE_LOG:
        return (
            "needs_load" if spec.needs_full_load else "unstamped",
            n_rows,
            max_timestamp,
            None,
            None,
            None,
        )
    lag_seconds = (
        (max_timestamp - parse_cursor(spec.cursor, round_up=True))
        // timedelta(seconds=1)
        if n_pending
        else 0
    )
    return (
        "behind" if n_pending else "current",
        n_rows,
        max_timestamp,
        spec.next_seq - 1,
        n_pending,
        lag_seconds,
    )
