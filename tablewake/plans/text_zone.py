"""Consume all tables of a delimited landing zone at once; see ``sources.text_zone`` for the input format.

Tables with compatible schemas form a family, which is decoded and stored as one relation with ``__folder__``
identifying each table. Work is therefore partitioned by key rather than folder, regardless of folder count or skew.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tablewake.errors import MirrorError, SchemaConflictError
from tablewake.functions.columns import (
    DELETE,
    INSERT,
    MARKER,
    POS,
    RAW,
    REASON,
    SEQ,
    column,
    create_local_df,
)
from tablewake.operators.schema import union_evolving
from tablewake.operators.zone_audit import find_ready_sequences
from tablewake.session import prepare_lookup, computed_once, run_concurrently
from tablewake.sinks.replica import QUARANTINE, Replica
from tablewake.sinks.store import Store, Version
from tablewake.sources.files import Location
from tablewake.sources.text_zone import (
    select_batch_files,
    decode_records,
    parse_zone_manifests,
)
from tablewake.sources.zone_columns import (
    FOLDER,
    KEY,
    Family,
    group_tables_by_schema,
    table_columns,
)

ACCEPTED = "accepted"
PROGRESS = "progress"

_PROGRESS_SCHEMA = "folder string, loaded_at timestamp_ntz, applied_seq bigint"
_REJECT_COLUMNS = (FOLDER, SEQ, POS, REASON, RAW)


def _union_families(family_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the families' DataFrames by name, casting columns with conflicting types to string."""
    types_by_column = defaultdict(set)
    for name, dtype in (field for df in family_dfs for field in df.dtypes):
        types_by_column[name].add(dtype)

    def align_types(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: column(name).cast("string")
                for name in df.columns
                if len(types_by_column[name]) > 1
            }
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, family_dfs),
    )


def _raw_if_rejected() -> Column:
    return when(col(REASON).isNotNull(), col(RAW))


def read_zone(files_df: DataFrame) -> DataFrame:
    """Decode all batch files with ``decode_records``, including every column from a manifest or header."""
    manifests_df = parse_zone_manifests(files_df)
    batches_df = select_batch_files(files_df, manifests_df)
    return _union_families(
        [
            decode_records(batches_df, family)
            for family in group_tables_by_schema(
                table_columns(manifests_df, batches_df)
            )
        ]
    )


def screen_zone(files_df: DataFrame, target: str) -> Store:
    """Write valid, typed records to ``accepted`` and invalid ones to ``quarantine`` with their reason and raw text."""
    records_df = read_zone(files_df).drop(KEY).withColumn(RAW, _raw_if_rejected())
    store = Store(files_df.sparkSession, target)
    valid, rejected = store.write_divided(records_df, col(REASON).isNull())
    accepted_cols = records_df.drop(REASON, RAW).columns
    store.save(
        **{
            ACCEPTED: valid.select(*accepted_cols),
            QUARANTINE: rejected.select(*_REJECT_COLUMNS),
        }
    )
    return store


class ZoneReplicas:
    """The stored replicas of a zone's tables: one ``Replica`` per family, each tracking its tables' progress."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def replica(self, family_index: int) -> Replica:
        return Replica(
            self.root.spark, (self.root / f"family-{family_index}").path, [FOLDER, KEY]
        )

    def families(self) -> list[Family]:
        families = []
        while record := self.replica(len(families)).version().progress.get("family"):
            families.append(Family.from_record(record))
        return families

    def _replicas(self, folder: str | None = None) -> list[Replica]:
        indexed_families = enumerate(self.families())
        return [
            self.replica(i)
            for i, family in indexed_families
            if folder is None or folder in family.folders
        ]

    def read(self, folder: str | None = None, with_seq: bool = False) -> DataFrame:
        """Read one table using its family's schema, or all tables if ``folder`` is omitted."""
        replicas = self._replicas(folder)
        if not replicas:
            raise MirrorError(
                f"{self.root.path} holds no replica of {folder or 'any table'}"
            )
        df = _union_families([replica.read(with_seq=with_seq) for replica in replicas])
        return df if folder is None else df.filter(col(FOLDER) == folder)

    def quarantine(self) -> DataFrame:
        return _union_families([replica.quarantine() for replica in self._replicas()])

    def progress(self) -> DataFrame:
        """Return the arrival time of the last applied full load and the ``applied_seq`` for each ``folder``."""
        return _union_families(
            [replica.store.read(PROGRESS) for replica in self._replicas()]
        )


def apply_zone(files_df: DataFrame, target: str) -> ZoneReplicas:
    """Apply each folder's new batches, up to its first sequence gap, to the replicas at ``target``.

    A folder whose manifest or batch 1 was rewritten is treated as reloaded and is rebuilt. Columns that appear only
    in a header are added as strings. A folder without a key accepts only inserts.
    """
    spark = files_df.sparkSession
    replicas = ZoneReplicas(spark, target)
    known_families = replicas.families()
    applied_df = (
        replicas.progress()
        if known_families
        else create_local_df(spark, [], _PROGRESS_SCHEMA)
    )
    pending_df, batches_df, families = _plan_zone_updates(
        files_df, applied_df, known_families
    )
    updates = [(replicas.replica(i), family) for i, family in families.items()]
    versions = run_concurrently(
        spark,
        (
            partial(_prepare_version, replica, family, batches_df, pending_df)
            for replica, family in updates
        ),
    )
    # Families are discovered by consecutive index, so they must be committed in ascending order.
    for (replica, _), version in zip(updates, versions, strict=True):
        replica.commit(version)
    return replicas


def _plan_zone_updates(
    files_df: DataFrame, applied_df: DataFrame, known_families: Sequence[Family]
) -> tuple[DataFrame, DataFrame, dict[int, Family]]:
    """Return the folders from ``_find_pending_folders``, their batch files, and the affected families by index.

    A table whose types are no longer compatible with its family moves to another and is replayed from batch 1.
    """
    replay_folders = set()
    while True:
        pending_df = _find_pending_folders(
            files_df, applied_df.filter(~col("folder").isin(replay_folders))
        )
        batches_df = select_batch_files(files_df, pending_df).filter(
            f"{SEQ} > applied_seq AND {SEQ} <= ready_seq"
        )
        tables = table_columns(pending_df, batches_df)
        if unreplayable_folders := replay_folders - tables.keys():
            raise SchemaConflictError(
                f"the columns of {sorted(unreplayable_folders)} have changed in a way that needs a reload"
            )
        families = group_tables_by_schema(tables, known_families)
        previous_folders = [
            *(family.folders for family in known_families),
            *[set()] * (len(families) - len(known_families)),
        ]
        moved_folders = set().union(
            *(
                folders - family.folders
                for folders, family in zip(previous_folders, families, strict=True)
            )
        )
        if moved_folders <= replay_folders:
            break
        replay_folders |= moved_folders
    needs_update = [
        i >= len(known_families)
        or (previous_folders[i] | family.folders) & tables.keys()
        for i, family in enumerate(families)
    ]
    return (
        pending_df,
        batches_df,
        {i: family for i, family in enumerate(families) if needs_update[i]},
    )


def _find_pending_folders(files_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return each pending folder's manifest and batch range, materialized so that new files cannot change them."""
    manifests_df = parse_zone_manifests(files_df)
    batches_df = select_batch_files(files_df, manifests_df)
    loaded_at = expr(
        f"max(greatest(manifest_at, IF({SEQ} = 1, landed_at, NULL))) AS loaded_at"
    )
    loads_df = batches_df.groupBy("folder").agg(loaded_at)
    same_load_df = applied_df.join(loads_df.toDF("folder", "current"), "folder").filter(
        "current <= loaded_at"
    )
    ranges_df = find_ready_sequences(
        batches_df, same_load_df.select("folder", "applied_seq")
    ).filter("ready_seq > applied_seq")
    return prepare_lookup(
        manifests_df.join(ranges_df.join(loads_df, "folder"), "folder")
    )


def _prepare_version(
    replica: Replica, family: Family, batches: DataFrame, due: DataFrame
) -> Version:
    """Write a family's next version, decoding its files once for both valid changes and rejected records."""
    parent = replica.version()
    is_member = col("folder").isin(family.folders)
    progress_df = due.filter(is_member).selectExpr(
        "folder", "loaded_at", "ready_seq AS applied_seq"
    )
    is_keyless = col(KEY).isNull()
    records_df = decode_records(batches, family).withColumns(
        {
            KEY: coalesce(KEY, expr("uuid()")),
            REASON: coalesce(
                REASON, when(is_keyless & (col(MARKER) != INSERT), "needs_key")
            ),
        }
    )
    with computed_once(records_df.withColumn(RAW, _raw_if_rejected())) as decoded_df:
        changes_df = decoded_df.filter(f"{REASON} IS NULL").drop(REASON, RAW)
        rejected_df = (
            decoded_df.filter(f"{REASON} IS NOT NULL")
            .select(*_REJECT_COLUMNS)
            .hint("rebalance")
        )
        if parent.number:
            applied_df = replica.store.read(PROGRESS, parent)
            progress_df = progress_df.union(
                applied_df.filter(is_member).join(due, "folder", "left_anti")
            )
            reset_folders_df = (
                applied_df.select("folder")
                .join(due, "folder")
                .filter(expr("applied_seq = 0") | ~is_member)
            )
            reset_folders_df = prepare_lookup(
                reset_folders_df.selectExpr(f"folder AS {FOLDER}")
            )
            stale_df = replica.read(parent).join(reset_folders_df, FOLDER, "left_semi")
            deletes_df = stale_df.selectExpr(
                FOLDER, KEY, f"0L AS {SEQ}", f"0L AS {POS}", f"{DELETE} AS {MARKER}"
            )
            changes_df = union_evolving([changes_df, deletes_df])
        return replica.prepare(
            parent,
            changes_df,
            rejected_df,
            alongside={PROGRESS: progress_df},
            family=family.to_record(),
        )
