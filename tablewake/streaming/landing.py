"""Keep a replica up to date as landing batches arrive.

Spark's file source is unsuitable here. It may split a batch or deliver batches out of order, never reports
completion markers or files overwritten in place, and lists every part file on each trigger. Instead, a rate source
acts as a timer, and each trigger compares the table's folder with the replica's stored progress.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewake.errors import ManifestUnavailableError
from tablewake.plans.consume import (
    ApplyOptions,
    ApplyStatus,
    apply_landing,
    apply_tables,
)
from tablewake.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch

logger = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
_POLL_INTERVAL_SECONDS = 0.02


class _PollingQuery(StreamingQuery):
    """A streaming query that calls ``poll`` on every trigger."""

    def __init__(
        self,
        spark: SparkSession,
        poll: Callable[[], object],
        checkpoint: str,
        trigger: Trigger,
    ):
        self._current_as_of = float("-inf")

        def run_poll(micro_batch: MicroBatch) -> None:
            started_at = time.monotonic()
            poll()
            self._current_as_of = started_at

        rate_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        super().__init__(
            for_each_micro_batch(rate_stream, run_poll, checkpoint, trigger)._jsq
        )

    def processAllAvailable(self) -> None:
        """Block until a poll started after this call has finished, since the rate source is never exhausted."""
        requested_at = time.monotonic()
        while self._current_as_of < requested_at and not self.awaitTermination(
            _POLL_INTERVAL_SECONDS
        ):
            continue


def _warn_of_gap(
    table: str, status: ApplyStatus, last_status: ApplyStatus | None
) -> None:
    if status.waiting and status != last_status:
        logger.warning(
            "%s: batch %d is missing, and %s wait for it",
            table,
            status.missing_seq,
            status.waiting,
        )


def stream_apply(
    spark: SparkSession,
    path: str,
    target: str,
    checkpoint: str,
    options: ApplyOptions = ApplyOptions(),
    on_status: Callable[[ApplyStatus], object] | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Poll the landing table at ``path`` and apply its batches to the replica at ``target``.

    Each trigger applies the complete batches after the last applied one, no matter how late they completed.
    Batches after a sequence gap wait until it is filled. After a reload, by this library or any other tool, the
    replica is rebuilt and keeps its old rows until then. ``on_status`` is called with the status on each trigger.
    """
    last_status = None

    def poll() -> None:
        nonlocal last_status
        try:
            status = apply_landing(spark, path, target, options=options)
        except ManifestUnavailableError as error:
            logger.warning("waiting for a reload to finish: %s", error)
            return
        _warn_of_gap(path, status, last_status)
        last_status = status
        if on_status:
            on_status(status)

    # Applies no batches, but fails fast on a missing manifest and makes the replica visible to readers immediately.
    apply_landing(spark, path, target, upto_seq=0, options=options)
    return _PollingQuery(spark, poll, checkpoint, trigger or DEFAULT_TRIGGER)


def stream_apply_tables(
    spark: SparkSession,
    root: str,
    target: str,
    checkpoint: str,
    on_status: Callable[[dict[str, ApplyStatus]], object] | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Like ``stream_apply``, but apply each table in the zone at ``root`` to its own replica under ``target``.

    Replicas are named after their tables. Tables may be added or reloaded while the stream runs, and a sequence gap
    in one table does not block the others.
    """
    last_statuses = {}

    def poll() -> None:
        try:
            statuses = apply_tables(spark, root, target)
        except ManifestUnavailableError as error:
            logger.warning("waiting for a reload to finish: %s", error)
            return
        for name, status in statuses.items():
            _warn_of_gap(name, status, last_statuses.get(name))
        last_statuses.update(statuses)
        if on_status:
            on_status(statuses)

    return _PollingQuery(spark, poll, checkpoint, trigger or DEFAULT_TRIGGER)
