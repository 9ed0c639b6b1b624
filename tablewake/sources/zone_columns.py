"""Resolve the columns of a delimited zone's tables, and group tables with compatible schemas to share a DataFrame."""

import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or
from pyspark.sql.types import DataType, StringType

from tablewake.errors import DefinitionError, SchemaConflictError
from tablewake.functions.columns import METADATA_COLUMNS, MARKER
from tablewake.operators.schema import wider_type
from tablewake.sources.manifest import to_spark_type, to_manifest_type

FOLDER = "__folder__"
KEY = "__key__"
_RESERVED_NAMES = ("", FOLDER, KEY, *METADATA_COLUMNS)
# Every row carries all of its group's columns, so a table that would exceed this limit starts a new group.
MAX_GROUP_COLUMNS = 100


class ZoneColumn(NamedTuple):
    """A column with its source ``name`` and output ``label``, which differ only to avoid a name collision in Spark."""

    name: str
    data_type: DataType
    is_key: bool
    label: str


@dataclass
class Family:
    folders: set[str] = field(default_factory=set)
    columns: dict[str, ZoneColumn] = field(default_factory=dict)

    @classmethod
    def from_record(cls, record: Mapping) -> "Family":
        columns = {
            name: ZoneColumn(name, to_spark_type(type_name), *rest)
            for name, type_name, *rest in record["columns"]
        }
        return cls(set(record["folders"]), columns)

    def to_record(self) -> dict:
        columns = [
            (name, to_manifest_type(data_type), *rest)
            for name, data_type, *rest in self.columns.values()
        ]
        return {"folders": sorted(self.folders), "columns": columns}

    def has_room_for(self, columns: Sequence[ZoneColumn]) -> bool:
        merged_count = len(self.columns.keys() | {column.name for column in columns})
        return merged_count <= MAX_GROUP_COLUMNS or merged_count == len(columns) == len(
            self.columns
        )

    def admit(self, folder: str, columns: Sequence[ZoneColumn]) -> bool:
        """Add a table and merge its schema. Return False, changing nothing, if a column has no common wider type."""
        merged = dict(self.columns)
        used_labels = {
            label.lower()
            for label in (
                *_RESERVED_NAMES,
                *(column.label for column in merged.values()),
            )
        }
        for name, data_type, is_key, _ in columns:
            label = (
                f"{name}_{zlib.crc32(name.encode()):08x}"
                if name.lower() in used_labels
                else name
            )
            column = merged.get(name) or ZoneColumn(name, data_type, is_key, label)
            try:
                common_type = wider_type(name, column.data_type, data_type)
            except SchemaConflictError:
                return False
            merged[name] = column._replace(
                data_type=common_type, is_key=column.is_key or is_key
            )
            used_labels.add(column.label.lower())
        self.folders.add(folder)
        self.columns = merged
        return True


def _declared_type(type_name: str | None) -> DataType:
    try:
        return to_spark_type(type_name or "String")
    except DefinitionError:
        return StringType()


def table_columns(
    manifests: DataFrame, batches: DataFrame | None = None
) -> dict[str, list[ZoneColumn]]:
    """Return each folder's columns: the manifest's declared and key columns, then header-only columns as strings."""
    column_refs = manifests.selectExpr(
        "folder",
        """inline_outer(concat(
            transform(declared, (c, n) -> struct(c.Name AS name, c.DataType AS type, n AS place, false AS is_key)),
            transform(coalesce(key_columns, array()),
                      k -> struct(k AS name, string(NULL) AS type, size(declared) AS place, true AS is_key))))""",
    )
    if batches is not None:
        header_columns = batches.selectExpr(
            "folder", "size(declared) AS n_declared", "posexplode(header) AS (n, name)"
        )
        column_refs = column_refs.union(
            header_columns.selectExpr(
                "folder", "name", "string(NULL)", "n_declared + 1 + n", "false"
            )
        )
    summary = column_refs.groupBy("folder", "name").agg(
        F.min("place"), F.min("type"), bool_or("is_key")
    )
    columns_by_folder = defaultdict(list)
    for folder, name, _, type_name, is_key in sorted(
        summary.collect(), key=lambda row: (row[0], row[2] or 0, row[1] or "")
    ):
        columns_by_folder[folder] += (
            []
            if name in (None, MARKER)
            else [ZoneColumn(name, _declared_type(type_name), is_key, name)]
        )
    return dict(columns_by_folder)


def group_tables_by_schema(
    tables: Mapping[str, Sequence[ZoneColumn]], existing_groups: Sequence[Family] = ()
) -> list[Family]:
    """Assign tables to copies of ``existing_groups``, creating new groups as needed.

    A table stays in its current group as long as its column types remain compatible.
    """
    groups = [Family(set(group.folders), group.columns) for group in existing_groups]
    group_by_folder = {folder: group for group in groups for folder in group.folders}
    for folder, columns in tables.items():
        if folder in group_by_folder:
            if group_by_folder[folder].admit(folder, columns):
                continue
            group_by_folder[folder].folders.remove(folder)
        if not any(
            group.has_room_for(columns) and group.admit(folder, columns)
            for group in groups
        ):
            groups.append(Family())
            groups[-1].admit(folder, columns)
    return groups or [Family()]
