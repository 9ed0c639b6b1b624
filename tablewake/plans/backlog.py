"""Process a change log backlog and prune entries that every consumer has read."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewake.functions.columns import column, create_local_df
from tablewake.functions.stamps import timestamp_literal
from tablewake.operators.changelog import (
    DEFAULT_FORMAT,
    LogFormat,
    Position,
    get_all_changes,
    entries_between,
    apply_log,
    get_latest_changes,
    log_to_markers,
    get_latest_position,
    position_output,
    count_transaction_entries,
)
from tablewake.operators.skew import scan_by_key, running_sum
from tablewake.plans.consume import Consumer
from tablewake.plans.detectors import Extract
from tablewake.plans.sync import SyncRun
from tablewake.session import materialize, run_concurrently
from tablewake.sinks.publish import StagedBatch
from tablewake.sinks.replica import Replica
from tablewake.sinks.store import Store, Version
from tablewake.sources.landing import LandingTable, Receipt

# Batches are independent until they are published, so up to this many are staged concurrently.
MAX_PRESTAGED_BATCHES = 5


@dataclass(frozen=True)
class TransactionSpan:
    """An LSN range covering consecutive, complete transactions."""

    first_lsn: Position
    last_lsn: Position
    n_changes: int


def split_into_spans(
    log: DataFrame, limit: int, log_format: LogFormat = DEFAULT_FORMAT
) -> Iterator[TransactionSpan]:
    """Split a log into spans of at most ``limit`` entries. A larger transaction gets its own span.

    Cumulative transaction sizes are computed once and then used to look up each span boundary.
    """
    txn_sizes = materialize(count_transaction_entries(log, log_format))
    running_totals = materialize(
        scan_by_key(
            txn_sizes, (), [log_format.position], reached=running_sum(col("n_entries"))
        )
    )
    bounds = [
        position_output(agg(column(log_format.position)), running_totals, log_format)
        for agg in (F.min, F.max)
    ]
    offset = 0
    while True:
        span_filter = f"reached > {offset} AND (reached <= {offset + limit} OR reached - n_entries = {offset})"
        first_lsn, last_lsn, end_offset = (
            running_totals.filter(span_filter).agg(*bounds, F.max("reached")).first()
        )
        if end_offset is None:
            return
        yield TransactionSpan(first_lsn, last_lsn, end_offset - offset)
        offset = end_offset


def catch_up(
    table: DataFrame,
    log: DataFrame,
    path: str,
    target: str,
    keys: Sequence[str],
    limit: int,
    max_batches: int | None = None,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> int:
    """Publish and apply unconsumed log entries in batches of bounded size, and return the batch count.

    Batches never split a transaction, so the replica stays transactionally consistent. Each batch holds the
    latest entry per key and is followed by a checkpoint of the log position, from which a restart resumes.
    ``table`` is the snapshot before the first log entry, and is loaded if the landing table is empty.
    """
    spark = table.sparkSession
    run = SyncRun(table, path, keys)
    if not run.state.last_seq:
        run.send(Extract(table, None, one_row_per_key=True))
    consumer = Consumer(spark, path, target)
    consumer.apply()

    def stage_span(span: TransactionSpan) -> tuple[Extract, StagedBatch]:
        entries = get_latest_changes(
            log, keys, span.first_lsn, span.last_lsn, log_format
        )
        extract = Extract(
            log_to_markers(entries, keys, log_format),
            span.last_lsn,
            one_row_per_key=True,
        )
        return extract, run.stage(extract)

    pending = get_all_changes(
        entries_between(log, run.state.cursor, None, log_format), form=log_format
    )
    spans = islice(split_into_spans(pending, limit, log_format), max_batches)
    n_published = 0
    while chunk := list(islice(spans, MAX_PRESTAGED_BATCHES)):
        for span, staged in zip(
            chunk,
            run_concurrently(spark, (partial(stage_span, span) for span in chunk)),
        ):
            run.send(*staged, span=vars(span))
            consumer.apply()
            n_published += 1
    return n_published


def catch_up_report(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Report the span, ``n_keys`` and ``replica_rows`` of each ``catch_up`` batch, numbered by ``round_no``.

    ``replica_rows`` is the row count of the replica version produced by applying the batch.
    """
    commits = [
        commit
        for commit in LandingTable(spark, path).receipts()
        if "span" in commit.notes
    ]
    replica = Replica(spark, target)
    versions = map(replica.version, range(1, replica.version().number + 1))
    versions_by_seq = {
        version.progress.get("applied_seq"): version for version in versions
    }

    def build_report_row(round_no: int, commit: Receipt) -> tuple:
        span = TransactionSpan(**commit.notes["span"])
        version = versions_by_seq.get(commit.last_seq)
        replica_rows = version and replica.read(version).count()
        return (
            round_no,
            str(span.first_lsn),
            str(span.last_lsn),
            span.n_changes,
            commit.rows,
            replica_rows,
        )

    report_rows = run_concurrently(
        spark, (partial(build_report_row, *args) for args in enumerate(commits, 1))
    )
    schema = "round_no int, first_lsn string, last_lsn string, n_changes bigint, n_keys bigint, replica_rows bigint"
    return create_local_df(spark, report_rows, schema)


def prune_log(
    table: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    committed_before: datetime,
    target: str,
    log_format: LogFormat = DEFAULT_FORMAT,
) -> Version:
    """Merge old log entries into the table, storing the result as ``base`` and the remaining entries as ``log``.

    The cutoff is the highest position committed before ``committed_before``, so no transaction is split. It is
    stored with both tables as ``pruned_through``, which lets a consumer detect that its position has expired.
    """
    cutoff_ts = timestamp_literal(
        committed_before, log.schema[log_format.committed].dataType
    )
    cutoff_lsn = get_latest_position(
        log.filter(column(log_format.committed) < cutoff_ts), form=log_format
    )
    store = Store(table.sparkSession, target)
    if cutoff_lsn is None:
        return store.save(base=table, log=log)
    base = apply_log(
        table, entries_between(log, None, cutoff_lsn, log_format), keys, log_format
    )
    tables = {"base": base, "log": entries_between(log, cutoff_lsn, None, log_format)}
    return store.commit(
        store.prepare(store.version(), replace=tables, pruned_through=cutoff_lsn)
    )
