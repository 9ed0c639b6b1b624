"""The persisted control table. Every update writes a new version, so runs in progress are unaffected."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, when
from pyspark.sql.types import StructType, TimestampType

from tablewake.errors import WriteConflictError
from tablewake.functions.columns import create_local_df
from tablewake.functions.stamps import to_naive_timestamp
from tablewake.operators.definitions import (
    DEFINITION_SCHEMA,
    LOG_QUERY_COLUMNS,
    MirrorSpec,
    check_definitions,
)
from tablewake.operators.schema import align_to_schema, merge_schemas
from tablewake.operators.skew import number_rows
from tablewake.sinks.store import Store, Stored, Version

_TABLE = "definitions"
_MAX_EDIT_ATTEMPTS = 5

# Maps column names in legacy control databases to their current names.
_LEGACY_COLUMN_NAMES = {
    "id": "def_id",
    "proyect_name": "project_name",
    "current_timestamp": "saved_cursor",
    "CreatedAt": "created_at",
}


class ControlTable:
    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    @classmethod
    def create(cls, definitions_df: DataFrame, path: str) -> "ControlTable":
        """Create a control table from existing definitions, such as those in a control database."""
        control = cls(definitions_df.sparkSession, path)
        definitions_df = definitions_df.withColumnsRenamed(_LEGACY_COLUMN_NAMES)
        schema = merge_schemas(
            [StructType.fromDDL(DEFINITION_SCHEMA), definitions_df.schema]
        )
        control.store.save(**{_TABLE: align_to_schema(definitions_df, schema)})
        return control

    def read(self, version: Version | None = None) -> DataFrame:
        tables = (version or self.store.version()).tables
        return self.store.scan(
            tables.get(_TABLE) or Stored.empty(StructType.fromDDL(DEFINITION_SCHEMA))
        )

    def specs(self, project: str | None = None) -> list[MirrorSpec]:
        """Collect the validated definitions for one or all projects: one small record per mirrored table."""
        definitions_df = (
            self.read()
            if project is None
            else self.read().filter(col("project_name") == project)
        )
        rows = check_definitions(definitions_df).collect()
        return sorted(map(MirrorSpec.from_row, rows), key=lambda spec: spec.def_id)

    def _last_id(self, version: Version) -> int:
        return (
            version.rows(_TABLE) and self.read(version).agg(F.max("def_id")).first()[0]
        )

    def _append(self, version: Version, new_df: DataFrame, last_id: int) -> DataFrame:
        new_df = new_df.withColumn(
            "created_at", to_naive_timestamp(current_timestamp(), TimestampType())
        )
        new_df = align_to_schema(
            new_df, merge_schemas([self.read(version).schema, new_df.schema])
        )
        new_version = self.store.commit(
            self.store.prepare(version, append={_TABLE: new_df})
        )
        return self.read(new_version).filter(col("def_id") > last_id)

    def add(self, definitions_df: DataFrame) -> DataFrame:
        """Insert any number of rows as active definitions with new IDs, and return the stored rows."""
        version = self.store.version()
        last_id = self._last_id(version)
        new_df = number_rows(
            definitions_df, definitions_df.columns, "def_id", after=last_id
        )
        return self._append(version, new_df.withColumn("active", lit(True)), last_id)

    def add_specs(self, project: str, specs: Sequence[MirrorSpec]) -> DataFrame:
        """Add definitions with new IDs to a project, and return the stored rows."""
        version = self.store.version()
        last_id = self._last_id(version)
        rows = (
            spec.to_row(def_id, project)
            for def_id, spec in enumerate(specs, last_id + 1)
        )
        new_df = create_local_df(
            self.store.spark, rows, f"{DEFINITION_SCHEMA}, {LOG_QUERY_COLUMNS}"
        )
        return self._append(version, new_df, last_id)

    def _edit(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform``, retrying on write conflicts, as projects share the table and may commit concurrently."""
        for attempts_left in reversed(range(_MAX_EDIT_ATTEMPTS)):
            version = self.store.version()
            try:
                self.store.commit(
                    self.store.prepare(
                        version, replace={_TABLE: transform(self.read(version))}
                    )
                )
                return
            except WriteConflictError:
                if not attempts_left:
                    raise

    def update(self, def_id: int, **values) -> None:
        """Update columns of one definition, for example ``active=False``."""
        assignments = {name: lit(value) for name, value in values.items()}
        self._edit(lambda df: _set_where(df, col("def_id") == def_id, assignments))

    def restart(self, def_id: int) -> None:
        """Clear a definition's sequence and cursor, so that its next run is a full load."""
        self.update(def_id, next_file_sequence=None, saved_cursor=None)

    def remove(self, def_id: int) -> None:
        """Delete a definition without deleting its landing table."""
        self._edit(lambda df: df.filter(col("def_id") != def_id))

    def advance(self, states_df: DataFrame) -> None:
        """Save ``new_sequence`` and ``new_cursor`` per ``def_id`` after a run that started at ``old_sequence``.

        A definition restarted during the run no longer matches that sequence, so its reset is preserved.
        """
        should_advance = expr(
            "new_sequence IS NOT NULL AND next_file_sequence <=> old_sequence"
        )
        assignments = {
            "next_file_sequence": col("new_sequence"),
            "saved_cursor": col("new_cursor"),
        }
        self._edit(
            lambda df: _set_where(
                df.join(states_df, "def_id", "left"), should_advance, assignments
            ).select(df.columns)
        )


def _set_where(
    df: DataFrame, condition: Column, values: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )
