"""Run the position, full load and changes queries of a log-based definition; see ``MirrorSpec``."""

import re
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tablewake.errors import DefinitionError
from tablewake.functions.columns import column, require_columns
from tablewake.operators.changelog import LogFormat, LogView, Position
from tablewake.operators.definitions import MirrorSpec
from tablewake.plans.detectors import (
    Extract,
    LogChanges,
    max_position,
    require_unexpired,
)
from tablewake.sources.database import Source, scan_query
from tablewake.sources.ranges import ByKey

# Sentinel cursor for a table that was loaded while its log was empty. It precedes every log entry.
LOG_START = "00"
_PARAMETER = re.compile(r"(?<![:\w]):(saved_lsn|new_lsn)\b")


def _normalize_position(value: bytes | int | None) -> Position | None:
    return value.hex().upper() if isinstance(value, bytes | bytearray) else value


def _parse_position(position: Position, is_binary: bool) -> bytes | int:
    try:
        return bytes.fromhex(position) if is_binary else int(position)
    except ValueError as error:
        raise DefinitionError(
            f"cursor {position!r} is not a position of this log"
        ) from error


def extract_from_log(
    spark: SparkSession,
    spec: MirrorSpec,
    source: Source,
    log_format: LogFormat,
    skip_empty: bool = True,
) -> Extract | None:
    """Extract a full load, or the changes between the saved and latest positions.

    Log positions are always queried before the rows are read.
    """
    if not spec.keys:
        raise DefinitionError("a change log can only be mirrored on a key")
    run_query = partial(scan_query, spark, source)
    view = (
        LogView(spec.columns, spec.condition or None)
        if spec.columns or spec.condition
        else None
    )
    if spec.position_query:
        bounds = run_query(spec.position_query, None)
    else:
        bounds = run_query(spec.changes_query, ByKey(log_format.order)).agg(
            F.max(column(log_format.position))
        )
    max_lsn, min_lsn, *_ = *map(_normalize_position, bounds.first() or ()), None, None

    if spec.needs_full_load:
        df = run_query(spec.base_query, ByKey(spec.keys))
        return Extract(view.of(df) if view else df, max_lsn, one_row_per_key=False)

    is_binary = bounds.schema[0].dataType == BinaryType()
    saved_lsn = (
        None
        if spec.cursor == LOG_START
        else _normalize_position(_parse_position(spec.cursor, is_binary))
    )
    if saved_lsn is not None:
        require_unexpired(saved_lsn, min_lsn)
    new_lsn = max_position(saved_lsn, max_lsn)
    if new_lsn == saved_lsn and skip_empty:
        return None

    def render_lsn_literal(match: re.Match) -> str:
        position = saved_lsn if match[1] == "saved_lsn" else new_lsn
        return source.literal(
            _parse_position(LOG_START if position is None else position, is_binary)
        )

    log = run_query(
        _PARAMETER.sub(render_lsn_literal, spec.changes_query), ByKey(log_format.order)
    )
    require_columns(log, [*log_format.order, log_format.operation, *spec.keys], "log")
    detector = LogChanges(
        log,
        spec.reading or "last",
        log_format,
        complete_through=new_lsn,
        view=view,
        skip_empty=skip_empty,
    )
    return detector.after(saved_lsn, spec.keys)
