"""Plain Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory breaks its readers and cannot be rolled back after a failure. Data is therefore
always written to a new directory, and a small version record then lists each table's directories and the
writer's progress. Readers see a consistent snapshot from either before or after that commit.
"""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, when
from pyspark.sql.types import NullType, StructType

from tablewake.errors import MirrorError
from tablewake.operators.schema import empty_frame, merge_schemas
from tablewake.session import run_concurrently
from tablewake.sinks.buckets import Bucketing, list_buckets, build_bucket_glob
from tablewake.sources.files import StagingDirectory, Journal, Location, escape_glob


@dataclass(frozen=True)
class Stored:
    """Metadata for a written dataset: its directories, row count and schema.

    For bucketed data, ``partial`` maps each partially included directory to the bucket IDs to read from it.
    """

    folders: tuple[str, ...]
    rows: int
    schema: StructType
    bucketing: Bucketing | None = None
    partial: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def empty(cls, schema: StructType) -> "Stored":
        return cls((), 0, schema.toNullable())

    @classmethod
    def from_record(cls, record: dict) -> "Stored":
        bucketing = record.get("bucketing") and Bucketing(*record["bucketing"])
        schema = StructType.fromJson(record["schema"])
        return cls(
            tuple(record["folders"]),
            record["rows"],
            schema,
            bucketing,
            record.get("partial", {}),
        )

    def to_record(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    def select(self, *columns: str) -> "Stored":
        return dataclasses.replace(
            self, schema=StructType([self.schema[name] for name in columns])
        )

    def __add__(self, other: "Stored") -> "Stored":
        schema = merge_schemas([self.schema, other.schema])
        bucket_specs = [
            table.bucketing for table in (self, other) if table.folders
        ] or [None]
        bucketing = bucket_specs[0] if bucket_specs[0] == bucket_specs[-1] else None
        return Stored(
            self.folders + other.folders,
            self.rows + other.rows,
            schema,
            bucketing,
            {**self.partial, **other.partial},
        )


@dataclass(frozen=True)
class Version:
    """A snapshot of a store's tables and the writer's progress. Version 0 is the empty store."""

    number: int = 0
    tables: Mapping[str, Stored] = field(default_factory=dict)
    progress: Mapping[str, object] = field(default_factory=dict)

    def rows(self, name: str) -> int:
        return self.tables[name].rows if name in self.tables else 0


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self._data = self.root / "data"
        self._versions = Journal(self.root / "_versions")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, by default the latest."""
        number = self._versions.last_number() if number is None else number
        if not number:
            return Version()
        record = self._versions.read(number)
        tables = {
            name: Stored.from_record(table) for name, table in record["tables"].items()
        }
        return Version(number, tables, record["progress"])

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        table = (version or self.version()).tables.get(name)
        if table is None:
            raise MirrorError(
                f"nothing has been written to {name!r} in {self.root.path}"
            )
        return self.scan(table)

    def scan(self, table: Stored) -> DataFrame:
        if not table.folders:
            return empty_frame(self.spark, table.schema)
        if table.bucketing:
            globs = {
                folder: f"{folder}/{build_bucket_glob(ids)}"
                for folder, ids in table.partial.items()
            }
            return table.bucketing.read(
                self._data,
                [globs.get(name, name) for name in table.folders],
                table.schema,
            )
        paths = [escape_glob(f"{self._data.path}/{folder}") for folder in table.folders]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def buckets(self, table: Stored) -> dict[str, set[int]]:
        """Return the bucket IDs in each directory of a bucketed table."""
        return {
            name: set(table.partial.get(name) or list_buckets(self._data / name))
            for name in table.folders
        }

    def narrowed(self, table: Stored, bucket_ids: set[int]) -> Stored:
        """Prune a bucketed table to the given buckets. Its ``rows`` count is not recomputed."""
        selected = {
            folder: sorted(ids & bucket_ids)
            for folder, ids in self.buckets(table).items()
            if ids & bucket_ids
        }
        return dataclasses.replace(table, folders=tuple(selected), partial=selected)

    def write(
        self, data: DataFrame | Stored, bucketing: Bucketing | None = None
    ) -> Stored:
        """Write data without adding it to a table. It can be scanned immediately and committed later."""
        if isinstance(data, Stored):
            return data
        # Parquet cannot store NullType columns. They are added once a later write gives them a concrete type.
        data = data.drop(
            *(column.name for column in data.schema if column.dataType == NullType())
        )
        staging_dir = StagingDirectory(self._data)
        observation = Observation()
        if bucketing:
            bucketing.write(data, staging_dir)
            n_rows = self.scan(Stored((staging_dir.name,), 0, data.schema)).count()
        else:
            data.observe(observation, expr("count(1) AS rows")).write.parquet(
                staging_dir.path
            )
            n_rows = observation.get["rows"]
        if not n_rows:
            staging_dir.discard()
        return Stored(
            (staging_dir.name,) if n_rows else (),
            n_rows,
            data.schema.toNullable(),
            bucketing,
        )

    def write_divided(self, df: DataFrame, condition: Column) -> tuple[Stored, Stored]:
        """Write rows matching ``condition`` and all remaining rows to separate partitions in a single pass."""
        staging_dir = StagingDirectory(self._data)
        observation = Observation()
        tagged_df = df.withColumn(
            "__side__", when(condition, "first").otherwise("second")
        )
        counts = [
            count_if(col("__side__") == side).alias(side)
            for side in ("first", "second")
        ]
        tagged_df.observe(observation, *counts).write.partitionBy("__side__").parquet(
            staging_dir.path
        )
        return tuple(
            Stored(
                (f"{staging_dir.name}/__side__={side}",) if n_rows else (),
                n_rows,
                df.schema.toNullable(),
            )
            for side, n_rows in observation.get.items()
        )

    def prepare(
        self,
        parent: Version,
        replace: Mapping[str, DataFrame | Stored | None] | None = None,
        append: Mapping[str, DataFrame | Stored] | None = None,
        **progress,
    ) -> Version:
        """Write the data for the version after ``parent``. It is not visible to readers until committed.

        Replacing a table with ``None`` drops it. Unspecified tables and progress are inherited from ``parent``.
        """
        replace, append = replace or {}, append or {}
        pending_writes = [
            (name, data)
            for name, data in (*replace.items(), *append.items())
            if data is not None
        ]
        write_results = run_concurrently(
            self.spark, (partial(self.write, data) for _, data in pending_writes)
        )
        tables = {
            name: table for name, table in parent.tables.items() if name not in replace
        }
        for (name, _), stored in zip(pending_writes, write_results):
            tables[name] = tables[name] + stored if name in tables else stored
        return Version(parent.number + 1, tables, {**parent.progress, **progress})

    def commit(self, version: Version) -> Version:
        """Commit a prepared version. This fails if another writer has committed since its parent version."""
        tables = {name: table.to_record() for name, table in version.tables.items()}
        self._versions.write(
            version.number, {"tables": tables, "progress": version.progress}
        )
        return version

    def save(self, **tables: DataFrame | Stored) -> Version:
        """Atomically replace the named tables."""
        return self.commit(self.prepare(self.version(), replace=tables))

    def compact(self, name: str) -> Version:
        """Compact the small files left by repeated appends to a table into evenly sized files."""
        version = self.version()
        return self.commit(
            self.prepare(
                version, replace={name: self.read(name, version).hint("rebalance")}
            )
        )

    def retired_paths(self, keep_versions: int = 2) -> list[str]:
        """List the directories referenced only by expired versions, for a retention job to delete."""
        latest_number = self._versions.last_number()
        folder_sets = [
            {
                folder
                for table in self.version(number).tables.values()
                for folder in table.folders
            }
            for number in range(1, latest_number + 1)
        ]
        n_retained = max(keep_versions, 1)
        expired = (
            self._data / folder
            for folder in sorted(
                set()
                .union(*folder_sets[:-n_retained])
                .difference(*folder_sets[-n_retained:])
            )
        )
        return [folder.path for folder in expired if folder.exists()]
