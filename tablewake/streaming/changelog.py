"""Streaming consumers of change log entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tablewake.functions.columns import DELETE, INSERT, UPDATE, column
from tablewake.functions.stamps import truncate_to_hour, to_naive_timestamp
from tablewake.operators.changelog import (
    DEFAULT_FORMAT,
    LogFormat,
    get_all_changes,
    log_to_markers,
    position_output,
)
from tablewake.operators.markers import mark_upserts
from tablewake.plans.detectors import LogChanges
from tablewake.plans.sync import SyncRun
from tablewake.sinks.replica import Replica
from tablewake.sources.landing import LandingTable
from tablewake.sources.manifest import Manifest
from tablewake.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch


def publish_log(
    log: DataFrame,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    log_format: LogFormat = DEFAULT_FORMAT,
    keep_columns: Sequence[str] = (),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Publish each micro-batch that contains changes as the next batch of the landing table at ``path``.

    The stream must deliver complete transactions in log order. Only entries after the table's saved log position
    are published, so each change is written exactly once even if the checkpoint is lost.
    """
    LandingTable(log.sparkSession, path).ensure_manifest(Manifest(tuple(keys)))

    def publish_batch(micro_batch: MicroBatch) -> None:
        run = SyncRun(
            log_to_markers(micro_batch.rows, keys, log_format, keep_columns), path, keys
        )
        run.send(
            LogChanges(micro_batch.rows, "all", log_format, keep_columns).after(
                run.state.cursor, keys
            )
        )

    return for_each_micro_batch(log, publish_batch, checkpoint, trigger)


def replicate_log(
    snapshot: DataFrame,
    log: DataFrame,
    target: str,
    keys: Sequence[str],
    checkpoint: str,
    log_format: LogFormat = DEFAULT_FORMAT,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain a replica from log entries that may be out of order or duplicated.

    A new replica is initialized from ``snapshot``. Rows are versioned by log order, so each micro-batch is simply
    appended and an older entry never overwrites a newer one.
    """
    replica = Replica(
        snapshot.sparkSession, target, keys, versioned_by=log_format.order
    )
    if not replica.version().number:
        null_order_columns = {
            name: lit(None).cast(log.schema[name].dataType) for name in log_format.order
        }
        replica.load(snapshot.withColumns(null_order_columns))

    def merge_batch(micro_batch: MicroBatch) -> None:
        if not micro_batch.is_in(replica.version()):
            replica.merge(micro_batch.rows, **micro_batch.progress)

    return for_each_micro_batch(
        log_to_markers(log, keys, log_format, keep=log_format.order),
        merge_batch,
        checkpoint,
        trigger,
    )


def hourly_change_counts(
    log: DataFrame, log_format: LogFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return change counts by operation, ``max_lsn`` and ``last_commit`` for each commit hour (``hour_start``).

    Accepts batch or streaming input.
    """
    commit_time = column(log_format.committed)
    hour = truncate_to_hour(
        to_naive_timestamp(commit_time, log.schema[log_format.committed].dataType)
    )
    marker_by_metric = {"n_inserts": INSERT, "n_updates": UPDATE, "n_deletes": DELETE}
    return (
        get_all_changes(log, form=log_format)
        .groupBy(hour.alias("hour_start"))
        .agg(
            *(
                count_if(log_format.marker == marker).alias(name)
                for name, marker in marker_by_metric.items()
            ),
            position_output(F.max(column(log_format.position)), log, log_format).alias(
                "max_lsn"
            ),
            F.max(commit_time).alias("last_commit"),
        )
    )


def monitor_change_rate(
    log: DataFrame,
    target: str,
    checkpoint: str,
    log_format: LogFormat = DEFAULT_FORMAT,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Continuously upsert ``hourly_change_counts`` into the replica at ``target``.

    There is no watermark, so late entries are always counted. The state holds one row per hour, and each micro-batch
    writes only the hours it updated. Spark keeps one state store per shuffle partition and fixes their number on the
    first run, so start this query in a session with few shuffle partitions.
    """
    counts = hourly_change_counts(log, log_format)
    replica = Replica(log.sparkSession, target, ["hour_start"])
    replica.declare(counts.schema)

    def upsert_counts(micro_batch: MicroBatch) -> None:
        # Spark commits its state only when the rows are read, so replays are merged too. The upsert is idempotent.
        replica.merge(mark_upserts(micro_batch.rows), one_row_per_key=True)

    return for_each_micro_batch(counts, upsert_counts, checkpoint, trigger, "update")
