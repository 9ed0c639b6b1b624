"""``foreachBatch`` helpers for processing micro-batches with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewake.sinks.store import Version

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object] | None
AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark may replay the last one with the same batch ID (``number``)."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def progress(self) -> dict:
        """Progress metadata to commit with this micro-batch's output, so that ``is_in`` can detect a replay."""
        return {"query_id": self.query_id, "delivery": self.number}

    def is_in(self, version: Version) -> bool:
        return (
            version.progress.get("query_id") == self.query_id
            and version.progress["delivery"] >= self.number
        )


def for_each_micro_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    checkpoint: str,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it changes exactly when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, query_id or checkpoint, batch_id))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
