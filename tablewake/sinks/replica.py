"""A merge-on-read replica of a table, kept up to date from change records.

Rewriting a large table for every batch would cause heavy write amplification. A merge therefore writes only
the latest change per key, and reads apply those changes to the base table. Once the changes exceed a fraction
of the base they are compacted into a new one, so merge cost scales with the volume of changes.

Large replicas hash-bucket the base and the changes identically by key. Reads then need no shuffle, lookups
scan only the buckets containing their keys, and compaction rewrites only the buckets that have changes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewake.errors import DefinitionError
from tablewake.functions.columns import (
    BATCH_ORDER,
    POS,
    SEQ,
    quote_identifiers,
    column,
    require_columns,
)
from tablewake.operators.apply import (
    apply_changes,
    latest_per_key,
    drop_deletes,
    anti_join_on_keys,
)
from tablewake.operators.markers import mark_only_insert
from tablewake.operators.schema import align_to_schema, merge_schemas, union_evolving
from tablewake.session import prepare_lookup
from tablewake.sinks.buckets import MAX_BUCKETS, Bucketing
from tablewake.sinks.store import Store, Stored, Version

BASE = "base"
CHANGES = "changes"
QUARANTINE = "quarantine"

# Changes are compacted into the base once they exceed both this fraction of it and the minimum row count.
COMPACTION_RATIO = 0.25
COMPACTION_MIN_ROWS_CONF = "spark.tablewake.replica.foldMinRows"
DEFAULT_COMPACTION_MIN_ROWS = 5_000_000
# Below that threshold, change directories are combined into one when there are this many.
MAX_CHANGE_FOLDERS = 32
# Above this many rows per bucket (or in total, if unbucketed), a replica is rebucketed to about a quarter of the limit.
BUCKET_ROWS_CONF = "spark.tablewake.replica.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000

_MERGE_NO = "__merge__"


class _Layout(NamedTuple):
    keys: list[str]
    versioned_by: list[str]


def _deduplicate_across_merges(
    changes_df: DataFrame, keys: Sequence[str], version: Version
) -> DataFrame:
    is_single_merge = len(version.tables[CHANGES].folders) <= 1
    return (
        changes_df if is_single_merge else latest_per_key(changes_df, keys, [_MERGE_NO])
    ).drop(_MERGE_NO)


def _get_data_tables(version: Version) -> dict[str, Stored]:
    return {
        name: version.tables[name] for name in (BASE, CHANGES) if name in version.tables
    }


def _key_schema(schema: StructType, keys: Sequence[str]) -> StructType:
    return merge_schemas([StructType([schema[key] for key in keys])])


class Replica:
    """A replica keyed on ``keys``. An empty key list makes it append-only.

    By default, merges are applied in commit order. If changes can arrive out of order or more than once,
    pass the columns that define their order as ``versioned_by``. The replica then retains those columns
    and keeps tombstones for deletes, so that an older change never overwrites a newer one.

    Both settings are persisted on the first write and can be omitted afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] | None = None,
        versioned_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.store = Store(spark, path)
        self._declared = (
            None if keys is None else _Layout(list(keys), list(versioned_by))
        )

    def version(self, number: int | None = None) -> Version:
        return self.store.version(number)

    def _layout(self, version: Version) -> _Layout:
        stored_layout = (
            _Layout(**version.progress["layout"])
            if "layout" in version.progress
            else None
        )
        if stored_layout and self._declared and stored_layout != self._declared:
            raise DefinitionError(
                f"{self.store.root.path} was written with {stored_layout}, not {self._declared}"
            )
        if not (stored_layout or self._declared):
            raise DefinitionError(f"{self.store.root.path} holds no replica yet")
        return stored_layout or self._declared

    def read(self, version: Version | None = None, with_seq: bool = False) -> DataFrame:
        """Read a version, by default the latest. ``with_seq`` adds the sequence number of each row's source batch."""
        version = version or self.version()
        df = self._resolved(version)
        if self._layout(version).versioned_by:
            df = drop_deletes(df)
        if with_seq and SEQ not in df.columns:
            return df.withColumn(SEQ, lit(None).cast("bigint"))
        return df if with_seq else df.drop(SEQ)

    def lookup(self, keys_df: DataFrame, version: Version | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``. Versioned replicas include the marker column and tombstones.

        Only the buckets containing those keys are scanned, and rows are filtered before changes are applied.
        """
        version = version or self.version()
        keys, versioned_by = self._layout(version)
        keys_df = keys_df.select(*quote_identifiers(keys)).distinct()
        if bucketing := self.bucketing(version):
            key_schema = _key_schema(version.tables[BASE].schema, keys)
            keys_df = keys_df.select(
                *(column(field.name).try_cast(field.dataType) for field in key_schema)
            )
            keys_df = prepare_lookup(keys_df, write_first=True)
            version = self._narrowed(version, bucketing.buckets_of(keys_df))
        base_df, *change_dfs = (
            df.join(keys_df, keys, "left_semi") for df in self._stored(version)
        )
        if not change_dfs:
            return base_df
        if versioned_by:
            return latest_per_key(
                union_evolving([base_df, *change_dfs]), keys, versioned_by
            )
        return apply_changes(
            base_df, _deduplicate_across_merges(*change_dfs, keys, version), keys
        )

    def quarantine(self, version: Version | None = None) -> DataFrame:
        """Return the rejected rows, each with its ``__reason__``."""
        return self.store.read(QUARANTINE, version)

    def bucketing(self, version: Version | None = None) -> Bucketing | None:
        base_table = (version or self.version()).tables.get(BASE)
        return base_table and base_table.bucketing

    def _bucketing_for(self, n_rows: int, version: Version) -> Bucketing | None:
        """Choose the bucketing for ``n_rows`` rows, keeping the current one while it has capacity."""
        keys = self._layout(version).keys
        current_bucketing = self.bucketing(version)
        max_bucket_rows = int(
            self.spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS))
        )
        if not keys or n_rows <= max_bucket_rows * (
            current_bucketing.n_buckets if current_bucketing else 1
        ):
            return current_bucketing
        return Bucketing(
            keys,
            min(1 << ((4 * n_rows - 1) // max_bucket_rows).bit_length(), MAX_BUCKETS),
        )

    def _narrowed(self, version: Version, bucket_ids: set[int]) -> Version:
        tables = {
            name: self.store.narrowed(table, bucket_ids)
            for name, table in _get_data_tables(version).items()
        }
        return replace(version, tables=tables)

    def _stored(self, version: Version) -> list[DataFrame]:
        """Read the base table and, if present, the changes table."""
        return [
            self.store.read(name, version)
            for name in (BASE, CHANGES)
            if name == BASE or name in version.tables
        ]

    def _resolved(self, version: Version) -> DataFrame:
        keys, versioned_by = self._layout(version)
        stored_dfs = self._stored(version)
        if len(stored_dfs) == 1 or not keys:
            return union_evolving(stored_dfs)
        base_df, changes_df = stored_dfs
        changed_keys_df = changes_df.select(*quote_identifiers(keys))
        if self.bucketing(version):
            # Each bucket's changed keys fit in memory, so use a hash join to avoid sorting the base.
            changed_keys_df = changed_keys_df.hint("shuffle_hash")
        if versioned_by:
            candidates_df = union_evolving(
                [base_df.join(changed_keys_df, keys, "left_semi"), changes_df]
            )
            latest_df = latest_per_key(candidates_df, keys, versioned_by)
        else:
            latest_df = drop_deletes(
                _deduplicate_across_merges(changes_df, keys, version)
            )
        return union_evolving(
            [anti_join_on_keys(base_df, changed_keys_df, keys), latest_df]
        )

    def declare(
        self,
        schema: StructType,
        alongside: Mapping[str, StructType] | None = None,
        **progress,
    ) -> None:
        """Initialize an unwritten replica so it can be read as an empty table. This runs no Spark job."""
        parent = self.version()
        if not parent.number:
            tables = {
                name: Stored.empty(columns)
                for name, columns in {BASE: schema, **(alongside or {})}.items()
            }
            layout = self._layout(parent)
            self.store.commit(
                self.store.prepare(
                    parent, replace=tables, layout=layout._asdict(), **progress
                )
            )

    def load(self, rows: DataFrame, **progress) -> Version:
        """Overwrite the entire replica with ``rows``, which must have unique keys."""
        parent = self.version()
        layout = self._declared or self._layout(parent)
        require_columns(rows, layout.keys, "key")
        base_df = mark_only_insert(rows) if layout.versioned_by else rows
        prepared = self.store.prepare(
            Version(parent.number),
            replace={BASE: base_df},
            layout=layout._asdict(),
            **progress,
        )
        return self.commit(prepared)

    def prepare(
        self,
        parent: Version,
        changes_df: DataFrame,
        rejected: DataFrame | Stored | None = None,
        one_row_per_key: bool = False,
        alongside: Mapping[str, DataFrame | Stored] | None = None,
        expected_rows: int = 0,
        **progress,
    ) -> Version:
        """Write valid changes and any rejected rows as the uncommitted version after ``parent``.

        Unless ``one_row_per_key`` is set, changes must include their ordering columns: ``__seq__`` and ``__pos__``,
        or the replica's ``versioned_by`` columns. Tables in ``alongside`` are replaced in the same version.
        Given ``expected_rows``, an initial load is bucketed on write and needs no rebucketing afterwards.
        """
        layout = self._layout(parent)
        keys, versioned_by = layout
        # Fail fast if a column's type has changed in a way that would make the replica unreadable.
        merged_schema = merge_schemas(
            [
                *(table.schema for table in _get_data_tables(parent).values()),
                changes_df.schema,
            ]
        )
        has_rows = parent.rows(BASE) or parent.rows(CHANGES)
        bucketing = self._bucketing_for(0 if has_rows else expected_rows, parent)
        if bucketing:
            key_schema = _key_schema(merged_schema, keys)
            parent = self._with_wider_keys(parent, key_schema) if has_rows else parent
            changes_df = align_to_schema(
                changes_df, merge_schemas([changes_df.schema, key_schema])
            )
        if keys and not one_row_per_key:
            changes_df = latest_per_key(changes_df, keys, versioned_by or BATCH_ORDER)
        if not versioned_by:
            changes_df = changes_df.drop(POS)
            changes_df = (
                changes_df.withColumn(_MERGE_NO, lit(parent.number))
                if keys and has_rows
                else drop_deletes(changes_df)
            )
        tables = {
            CHANGES if has_rows else BASE: (
                self.store.write(changes_df, bucketing) if bucketing else changes_df
            )
        }
        if rejected is not None:
            tables[QUARANTINE] = rejected
        return self.store.prepare(
            parent,
            replace=alongside,
            append=tables,
            layout=layout._asdict(),
            **progress,
        )

    def _with_wider_keys(self, version: Version, key_schema: StructType) -> Version:
        """Rebucket all rows if a key type was widened, since a key's hash depends on its type."""
        base_table = version.tables[BASE]
        if _key_schema(base_table.schema, key_schema.names) == key_schema:
            return version
        df = self._resolved(version)
        rebucketed = self.store.write(
            align_to_schema(df, merge_schemas([df.schema, key_schema])),
            base_table.bucketing,
        )
        other_tables = {
            name: table for name, table in version.tables.items() if name != CHANGES
        }
        return replace(version, tables=other_tables | {BASE: rebucketed})

    def commit(self, prepared: Version) -> Version:
        """Commit a prepared merge, then compact or rebucket if a threshold is reached."""
        version = self.store.commit(prepared)
        keys, versioned_by = self._layout(version)
        changes_table = version.tables.get(CHANGES)
        min_rows = int(
            self.spark.conf.get(
                COMPACTION_MIN_ROWS_CONF, str(DEFAULT_COMPACTION_MIN_ROWS)
            )
        )
        needs_rebucketing = self._bucketing_for(
            version.rows(BASE), version
        ) != self.bucketing(version)
        if (
            needs_rebucketing
            or keys
            and version.rows(CHANGES)
            > max(min_rows, COMPACTION_RATIO * version.rows(BASE))
        ):
            return self.compact()
        if not keys and version.rows(CHANGES) > min_rows:
            # Metadata-only commit: add the appended rows to the base without rewriting their files.
            return self.store.commit(
                self.store.prepare(
                    version, replace={CHANGES: None}, append={BASE: changes_table}
                )
            )
        if changes_table and len(changes_table.folders) >= MAX_CHANGE_FOLDERS:
            changes_df = self.store.scan(changes_table)
            order_by = versioned_by or [_MERGE_NO]
            compacted = (
                latest_per_key(changes_df, keys, order_by)
                if keys
                else changes_df.hint("rebalance")
            )
            compacted = self.store.write(compacted, changes_table.bucketing)
            return self.store.commit(
                self.store.prepare(version, replace={CHANGES: compacted})
            )
        return version

    def merge(
        self,
        changes_df: DataFrame,
        rejected: DataFrame | None = None,
        one_row_per_key: bool = False,
        **progress,
    ) -> Version:
        """Merge changes into the latest version by calling ``prepare`` and then ``commit``."""
        return self.commit(
            self.prepare(
                self.version(), changes_df, rejected, one_row_per_key, **progress
            )
        )

    def compact(self) -> Version:
        """Compact all changes into a new base table, so that reads become a plain scan."""
        version = self.version()
        bucketing = self._bucketing_for(
            version.rows(BASE) + version.rows(CHANGES), version
        )
        if bucketing and bucketing == self.bucketing(version):
            base_table = self._with_touched_buckets_folded(version, bucketing)
        elif bucketing or CHANGES in version.tables:
            base_table = self.store.write(self._resolved(version), bucketing)
        else:
            return self.store.compact(BASE)
        return self.store.commit(
            self.store.prepare(version, replace={BASE: base_table, CHANGES: None})
        )

    def _with_touched_buckets_folded(
        self, version: Version, bucketing: Bucketing
    ) -> Stored:
        base_table = version.tables[BASE]
        if not version.rows(CHANGES):
            return base_table
        changed_buckets = set().union(
            *self.store.buckets(version.tables[CHANGES]).values()
        )
        pruned_version = self._narrowed(version, changed_buckets)
        unchanged_base = self.store.narrowed(
            base_table, set(range(bucketing.n_buckets)) - changed_buckets
        )
        unchanged_base = replace(
            unchanged_base,
            rows=base_table.rows - self.store.read(BASE, pruned_version).count(),
        )
        return unchanged_base + self.store.write(
            self._resolved(pruned_version), bucketing
        )
