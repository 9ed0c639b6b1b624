"""Helpers for materializing intermediate tables in the shared folder and running Arrow functions on executors."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, size, zeroifnull
from pyspark.sql.types import ArrayType

from tablewake.llm.arrays import SLICE_LENGTH, bounded_slices
from tablewake.session import shared_folder, new_work_folder
from tablewake.sources.files import StagingDirectory, Location, escape_glob

# Broadcast threshold, in rows plus array elements. Each holds a few numbers, so the hash table is at most ~100 MB.
MAX_LOOKUP_ENTRIES = 1_000_000
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = WeakSet()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, eagerly cleaning up shuffle files that are no longer needed."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_FILE_CLEANUP)
    spark.conf.set(_SHUFFLE_FILE_CLEANUP, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_FILE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a result in the shared folder so that it survives scratch table cleanup and executor loss."""
    return _write_and_read_back(rows, new_work_folder(rows.sparkSession, "result"))


def _broadcast_if_small(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    array_sizes = (
        size(field.name)
        for field in rows.schema
        if isinstance(field.dataType, ArrayType)
    )
    observation = Observation()
    materialized = write(
        rows.observe(
            observation, zeroifnull(F.sum(sum(array_sizes, lit(1)))).alias("entries")
        )
    )
    return (
        broadcast(materialized)
        if observation.get["entries"] <= MAX_LOOKUP_ENTRIES
        else materialized
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table with ``settle``, adding a broadcast hint if the size observed on write is small.

    Larger tables use a shuffle join. Spark can then split skewed keys, which it cannot do next to an aggregate.
    """
    return _broadcast_if_small(rows, settle)


class Scratch:
    """Stores intermediate tables in a new staging directory under the shared folder, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._parent = Location(spark, shared_folder(spark)) / "tablewake"
        self._folder = StagingDirectory(self._parent)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._folder.discard()

    def keep(self, rows: DataFrame) -> DataFrame:
        return _write_and_read_back(rows, f"{self._folder.path}/{next(self._numbers)}")

    def keep_only(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete all earlier scratch tables."""
        previous_folder, self._folder = self._folder, StagingDirectory(self._parent)
        try:
            return self.keep(rows)
        finally:
            previous_folder.discard()

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize a lookup table in the staging directory; see ``materialize_lookup``."""
        return _broadcast_if_small(rows, self.keep)


def _iter_module_sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the Python workers so they can import it even if it is not installed there."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_sources(
            resources.files("tablewake"), "tablewake"
        ):
            archive.writestr(name, source)
    target = Location(spark, f"{new_work_folder(spark, 'library')}.zip")
    target.create(buffer.getvalue())
    context.addPyFile(target.qualified())
    _contexts_with_library.add(context)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library and default to small Arrow batches, because workers hold several of them off-heap."""
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SLICE_LENGTH)


def get_partition_id() -> int:
    return TaskContext.get().partitionId()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    _prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into a few megabytes of ``text`` each, because intermediate arrays are many times that size."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            yield batch[row_slice]


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as an Arrow UDF, slicing its input to a few megabytes of the first argument per call."""
    _prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(columns[0])
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
