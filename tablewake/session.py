"""Session settings, shared working directories, size-checked broadcasts and concurrent Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from tablewake.errors import MirrorError
from tablewake.sources.files import StagingDirectory, Location, escape_glob

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_JOBS = "spark.tablewake.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 << 20
_SPLIT_BYTES = 128 << 20


def build_session(
    name: str = "tablewake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Unspecified settings come from ``spark-submit`` or the cluster defaults."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    # Recording a Python call site for every column costs more than planning a small sync does.
    defaults = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MirrorError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewake-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tablewake/{label}-{uuid.uuid4().hex}"


def _shared_draft(spark: SparkSession) -> StagingDirectory:
    return StagingDirectory(Location(spark, shared_folder(spark)) / "tablewake")


def materialize(
    rows: DataFrame, staging_dir: StagingDirectory | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    path = (
        staging_dir.path
        if staging_dir
        else new_work_folder(rows.sparkSession, "intermediate")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted when the ``with`` block exits."""
    spark = rows.sparkSession
    staging_dir = _shared_draft(spark)
    try:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(escape_glob(staging_dir.path))
    finally:
        staging_dir.discard()


def repartition_if_needed(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before expensive work, unless the input files are numerous or large enough to use all cores."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not files:
        return rows.hint("rebalance", *partition_cols)
    if (
        len(files) >= cores
        or sum(Location(spark, unquote(file)).size() for file in files)
        >= cores * _SPLIT_BYTES
    ):
        return rows
    return rows.repartition(cores, *partition_cols)


def prepare_lookup(rows: DataFrame, write_first: bool = False) -> DataFrame:
    """Materialize a lookup table for later joins, broadcasting it only if it is within the size limits.

    A larger table is written to the shared directory and uses a sort-merge join, where Spark handles skew itself.
    It is then computed twice, because the first pass only checks its size. Pass ``write_first`` when that is
    expensive: the rows are written and counted in one pass, then read back for broadcast if small enough.
    """
    if write_first:
        staging_dir = _shared_draft(rows.sparkSession)
        observation = Observation()
        materialized_df = materialize(
            rows.observe(observation, expr("count(1) AS rows")), staging_dir
        )
        if observation.get["rows"] > MAX_BROADCAST_ROWS:
            return materialized_df.hint("merge")
        try:
            return prepare_lookup(materialized_df)
        finally:
            staging_dir.discard()
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
        return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))
    return materialize(rows).hint("merge")


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    All tasks finish before the first error is raised, so a failure leaves no writes in flight.
    """
    tasks = list(tasks)
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS, str(DEFAULT_CONCURRENT_JOBS)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
