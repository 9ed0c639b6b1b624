"""Streaming ingestion of delimited files from multiple landing folders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tablewake.functions.columns import POS, RAW, SEQ
from tablewake.operators.schema import empty_frame
from tablewake.operators.zone_audit import count_records
from tablewake.session import prepare_lookup, materialize
from tablewake.sinks.replica import QUARANTINE
from tablewake.sinks.store import Store, Stored
from tablewake.sources.text_zone import select_batch_files, split_records
from tablewake.streaming.deliveries import MicroBatch, Trigger, for_each_micro_batch

RECORDS = "records"
LEDGER = "ledger"

_FILE = ["folder", "file_name"]
_OUTPUT_COLUMNS = {
    RECORDS: ("folder", SEQ, POS, "marker_text", "header", "fields"),
    QUARANTINE: ("folder", SEQ, POS, RAW),
}


def _decode_batches(batches: DataFrame) -> DataFrame:
    raw_if_malformed = when(~col("is_whole"), col(RAW)).alias(RAW)
    records = split_records(batches, evenly=False)
    return records.select(
        *_OUTPUT_COLUMNS[RECORDS], "file_name", "is_whole", raw_if_malformed
    )


def _filter_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that are not in the ledger, deduplicated.

    Files are matched by folder and name, so file contents are shuffled only for duplicates.
    """
    file_counts = (
        files.groupBy(*_FILE)
        .count()
        .join(ledger.selectExpr(*_FILE, "true AS is_seen"), _FILE, "left")
    )
    seen_or_duplicate = prepare_lookup(file_counts.filter("is_seen OR count > 1"))
    deduplicated = files.join(
        seen_or_duplicate.filter("is_seen IS NULL"), _FILE, "left_semi"
    ).dropDuplicates(_FILE)
    return files.join(seen_or_duplicate, _FILE, "left_anti").union(deduplicated)


def ingest_files(
    files: DataFrame,
    manifests: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Decode a stream of files into three tables at ``target``, using ``parse_zone_manifests`` output as of startup.

    - ``records``: folder, batch, line, marker, header and fields, so all folders share one schema.
    - ``quarantine``: the raw text of malformed records (wrong field count or unclosed quotes).
    - ``ledger``: one row per ingested file, with its ``count_records`` result.

    Each file is decoded once for all three tables, which are appended to in a single commit. Files already in
    the ledger are never re-ingested.
    """
    spark = files.sparkSession
    store = Store(spark, target)
    manifests = materialize(manifests)
    if not store.version().number:
        empty_df = _decode_batches(
            select_batch_files(empty_frame(spark, files.schema), manifests)
        )
        tables = {
            name: Stored.empty(empty_df.schema).select(*columns)
            for name, columns in _OUTPUT_COLUMNS.items()
        }
        store.save(
            **tables, **{LEDGER: Stored.empty(count_records(empty_df, empty_df).schema)}
        )

    def ingest_batch(micro_batch: MicroBatch) -> None:
        parent = store.version()
        if micro_batch.is_in(parent):
            return
        batches = select_batch_files(
            _filter_new_files(micro_batch.rows, store.read(LEDGER, parent)), manifests
        )
        well_formed, malformed = store.write_divided(
            _decode_batches(batches), col("is_whole")
        )
        tables = {
            RECORDS: well_formed.select(*_OUTPUT_COLUMNS[RECORDS]),
            QUARANTINE: malformed.select(*_OUTPUT_COLUMNS[QUARANTINE]),
            LEDGER: count_records(batches, store.scan(well_formed + malformed)),
        }
        store.commit(store.prepare(parent, append=tables, **micro_batch.progress))

    return for_each_micro_batch(files, ingest_batch, checkpoint, trigger)
