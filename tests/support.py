"""Helpers shared by the tests."""

import os
import shutil
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablewake.functions.columns import DELETE, MARKER, POS, SEQ, create_local_df
from tablewake.jobs.tables import SCHEMAS
from tablewake.session import CHECKPOINT_DIR, build_session
from tablewake.sources.files import format_sequence_number

ITEMS_SCHEMA = "id int, name string"
MARKED_ITEMS_SCHEMA = f"{ITEMS_SCHEMA}, {MARKER} int"
ITEM_CHANGES_SCHEMA = f"{ITEMS_SCHEMA}, {SEQ} bigint, {POS} bigint, {MARKER} int"
TIMESTAMPED_ITEMS_SCHEMA = (
    f"{ITEMS_SCHEMA}, created_on timestamp_ntz, modified_on timestamp_ntz"
)
KEY = ["id"]


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a SparkSession with one retry per task, using a DST time zone to expose time zone dependencies."""
    spark = build_session(
        "tablewake-tests",
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    if not spark.conf.get(CHECKPOINT_DIR, None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def configured(spark: SparkSession, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2024, 3, day_of_month)


def make_timestamped_df(spark: SparkSession, *items: tuple) -> DataFrame:
    """Create a DataFrame from ``(id, name, created_day, modified_day)`` tuples."""
    return create_local_df(
        spark,
        [
            (key, name, day(created), day(modified))
            for key, name, created, modified in items
        ],
        TIMESTAMPED_ITEMS_SCHEMA,
    )


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return round(value, 7) if isinstance(value, float) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def replayed(changes, base_rows=()) -> list[tuple]:
    """Apply ``ITEM_CHANGES_SCHEMA`` rows to a dictionary in order, as a reference implementation of replay."""
    state = dict(base_rows)
    for key, name, _, _, marker in sorted(changes, key=lambda change: change[2:4]):
        if marker == DELETE:
            state.pop(key, None)
        else:
            state[key] = name
    return list(state.items())


def simulate_external_reload(
    path: str, batches: list[list[int]], keep_manifest: bool = False
) -> None:
    """Replace a landing table's batches with single Parquet files of IDs, reusing the batch names."""
    Path(path).mkdir(exist_ok=True)
    for batch_path in Path(path).glob("0*"):
        shutil.rmtree(batch_path) if batch_path.is_dir() else batch_path.unlink()
    for checksum in Path(path).glob(".*.crc"):
        checksum.unlink()
    if not keep_manifest:
        Path(path, "_metadata.json").write_text('{"keyColumns": ["id"]}')
    for seq, ids in enumerate(batches, 1):
        pq.write_table(pa.table({"id": ids}), Path(path, ".upload"))
        Path(path, ".upload").rename(
            Path(path, f"{format_sequence_number(seq)}.parquet")
        )


def physical_plan(df: DataFrame) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()
