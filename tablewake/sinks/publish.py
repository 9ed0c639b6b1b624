"""Publish batches to a landing table. Each table supports a single writer at a time.

A batch is written under ``_staging``, logged in a commit record, and then moved to its final path. Writing
the record is the commit point: a failure before it leaves the table unchanged, and after it the next writer
completes the move. A batch is therefore published once or not at all, and is never overwritten.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tablewake.errors import DefinitionError, WriteConflictError
from tablewake.functions.columns import (
    MARKER,
    quote_identifiers,
    any_null,
    column,
    data_columns,
    require_columns,
)
from tablewake.functions.delimited import DialectColumns, encode_field, format_field
from tablewake.operators.conform import is_valid
from tablewake.operators.schema import align_to_schema
from tablewake.sources.files import StagingDirectory
from tablewake.sources.formats import ROW_MASK
from tablewake.sources.landing import (
    COMPLETION_MARKER,
    LandingTable,
    Receipt,
    list_data_files,
)
from tablewake.sources.manifest import Dialect, Manifest, is_utf8

# Set this for consumers that accept only plain files. Each part file then becomes a separate batch, so
# the write stays parallel. A table that already has batches keeps its existing layout.
FLAT_LAYOUT = "spark.tablewake.landing.flatLayout"

_NUMBER_AND_TIMESTAMP_CHARS = r"[A-Za-z0-9 .:+-]"


@dataclass(frozen=True)
class StagedBatch:
    """A batch that is fully written to staging but not yet visible to readers."""

    draft: StagingDirectory
    rows: int
    schema: StructType
    all_valid: bool


def _to_csv_lines(rows: DataFrame, dialect: Dialect) -> DataFrame:
    """Serialize rows as delimited text. Spark's CSV writer would rewrite line breaks inside values."""
    if not is_utf8(dialect.encoding):
        raise DefinitionError(
            f"delimited batches are written in UTF-8, not {dialect.encoding}"
        )
    special_chars = (dialect.separator, dialect.quote, dialect.escape)
    dialect_cols = DialectColumns(*map(lit, (*special_chars, dialect.null_token or "")))
    only_text_needs_escaping = not re.search(
        _NUMBER_AND_TIMESTAMP_CHARS, "".join(special_chars)
    )

    def encode_column(field: StructField) -> Column:
        text = format_field(column(field.name), field.dataType)
        is_text = isinstance(field.dataType, StringType | BinaryType)
        if only_text_needs_escaping and not is_text:
            return coalesce(text, dialect_cols.null_token)
        return encode_field(text, dialect_cols)

    line = concat_ws(dialect.separator, *map(encode_column, rows.schema)).alias("line")
    if not dialect.header:
        return rows.select(line)
    header_fields = transform(
        lit(rows.columns), lambda name: encode_field(name, dialect_cols)
    )
    with_header = concat(
        array_join(header_fields, dialect.separator), lit(dialect.row_separator), "line"
    )
    is_first_row = expr(
        f"(monotonically_increasing_id() & {ROW_MASK}) = 0 AS starts_file"
    )
    return rows.select(line, is_first_row).select(
        when(col("starts_file"), with_header).otherwise(col("line"))
    )


def _write(rows: DataFrame, dialect: Dialect | None, path: str) -> None:
    """Write data files without a completion marker, so the marker cannot reach the final path before the data."""
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    if dialect is None:
        rows.write.options(**options).parquet(path)
    else:
        # Each task emits the header only once, so a task must not roll over into a second file.
        _to_csv_lines(rows, dialect).write.options(**options, maxRecordsPerFile=0).text(
            path, lineSep=dialect.row_separator
        )


def stage(
    landing: LandingTable, rows: DataFrame, manifest: Manifest | None = None
) -> StagedBatch:
    """Stage rows in the table's format, with the marker column last. Row order is preserved across part files.

    Rows are counted and validated during the write to avoid a second pass. For a reload, pass the
    ``manifest`` that will replace the current one.
    """
    manifest = manifest or landing.required_manifest
    marker_cols = [MARKER] if MARKER in rows.columns else []
    if manifest.dialect and not manifest.dialect.header:
        rows = align_to_schema(
            rows,
            StructType(
                [*manifest.schema, *(rows.schema[name] for name in marker_cols)]
            ),
        )
    rows = rows.select(*quote_identifiers(data_columns(rows)), *marker_cols)
    if manifest.schema or not set(manifest.keys) <= set(rows.columns):
        is_known_valid = lit(False)
    else:
        is_known_valid = (
            is_valid(manifest.keys) if marker_cols else ~any_null(manifest.keys)
        )
    observation = Observation()
    rows = rows.observe(
        observation, count("*").alias("rows"), count_if(is_known_valid).alias("valid")
    )
    staging_dir = StagingDirectory(landing.staging)
    try:
        _write(rows, manifest.dialect, staging_dir.path)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise DefinitionError(error.getMessageParameters()["errorMessage"]) from error
    counts = observation.get
    return StagedBatch(
        staging_dir,
        counts["rows"],
        rows.schema,
        all_valid=counts["valid"] == counts["rows"],
    )


def _uses_flat_layout(landing: LandingTable, last_seq: int) -> bool:
    latest_batches = landing.batches(last_seq - 1) if last_seq else []
    if latest_batches:
        return not latest_batches[0].is_folder
    return landing.spark.conf.get(FLAT_LAYOUT, "false").lower() == "true"


def _move_into_place(landing: LandingTable, commit: Receipt) -> None:
    """Move a commit's remaining staged files to their final paths. This operation is idempotent."""
    staging_dir = landing.staging / commit.staging
    target = landing.batch_location(commit.seq)
    if not commit.flat and staging_dir.exists() and not target.exists():
        staging_dir.move_to(target)
    remaining_files = list_data_files(staging_dir)
    for seq, name in enumerate(
        remaining_files, commit.last_seq - len(remaining_files) + 1
    ):
        destination = landing.batch_location(seq) if commit.flat else target / name
        if not destination.exists():
            (staging_dir / name).move_to(destination)
    if (
        not commit.flat
        and not (target / COMPLETION_MARKER).exists()
        and (target / commit.first_file).exists()
    ):
        (target / COMPLETION_MARKER).create("")


def recover_interrupted_publish(landing: LandingTable) -> Receipt | None:
    """Complete the latest publish in case it was interrupted, and return its commit record."""
    commit = landing.manifest and landing.last_receipt()
    if commit:
        _move_into_place(landing, commit)
    return commit


def publish(
    landing: LandingTable,
    staged_batch: StagedBatch,
    seq: int | None = None,
    one_row_per_key: bool = False,
    notes: dict | None = None,
    flat: bool | None = None,
) -> Receipt:
    """Publish staged rows as batch ``seq``, which defaults to the highest sequence number plus one.

    ``one_row_per_key`` declares that keys are unique, which lets consumers avoid shuffling the batch.
    ``flat`` overrides the layout, which otherwise comes from the table or, failing that, the session config.
    """
    recover_interrupted_publish(landing)
    last_seq = landing.last_seq()
    seq = seq or last_seq + 1
    flat = _uses_flat_layout(landing, last_seq) if flat is None else flat
    files = list_data_files(staged_batch.draft)
    commit = Receipt(
        seq=seq,
        last_seq=seq + len(files) - 1 if flat else seq,
        rows=staged_batch.rows,
        schema_json=staged_batch.schema.toNullable().json(),
        staging=staged_batch.draft.name,
        first_file=files[0],
        first_size=(staged_batch.draft / files[0]).size(),
        flat=flat,
        one_row_per_key=one_row_per_key,
        all_valid=staged_batch.all_valid,
        notes=notes or {},
    )
    if any(
        landing.batch_location(n).exists()
        for n in range(seq, min(commit.last_seq, last_seq) + 1)
    ):
        raise WriteConflictError(
            f"batch {seq} of {landing.root.path} is already published"
        )
    landing.add_receipt(commit)
    _move_into_place(landing, commit)
    return commit


def publish_load(
    landing: LandingTable,
    manifest: Manifest,
    staged_batch: StagedBatch,
    one_row_per_key: bool = False,
    notes: dict | None = None,
    flat: bool | None = None,
) -> Receipt:
    """Publish a staged full load as batch 1 under ``manifest``, defaulting to the previous load's layout, if any.

    The previous load stays in place until the new one is fully written. If interrupted, rerun the load.
    """
    recover_interrupted_publish(landing)
    last_seq = landing.last_seq()
    flat = _uses_flat_layout(landing, last_seq) if flat is None else flat
    if last_seq or landing.manifest != manifest:
        landing.retire()
    landing.ensure_manifest(manifest)
    return publish(landing, staged_batch, 1, one_row_per_key, notes, flat)


def _append(
    landing: LandingTable,
    changes_df: DataFrame,
    skip_empty: bool,
    one_row_per_key: bool,
) -> Receipt | None:
    require_columns(changes_df, landing.required_manifest.keys, "key")
    staged_batch = stage(landing, changes_df)
    if skip_empty and not staged_batch.rows:
        staged_batch.draft.discard()
        return None
    return publish(landing, staged_batch, one_row_per_key=one_row_per_key)


def append_batch(
    changes_df: DataFrame,
    path: str,
    keys: Sequence[str] | None = None,
    skip_empty: bool = True,
    one_row_per_key: bool = False,
) -> Receipt | None:
    """Publish rows as the table's next batch. ``keys`` are needed only if it has no manifest yet."""
    landing = LandingTable(changes_df.sparkSession, path)
    if keys is not None:
        require_columns(changes_df, keys, "key")
        landing.ensure_manifest(Manifest(tuple(keys)))
    return _append(landing, changes_df, skip_empty, one_row_per_key)


def append_batch_csv(
    changes_df: DataFrame, path: str, manifest: Manifest, skip_empty: bool = False
) -> Receipt | None:
    """Publish rows as the next batch of a delimited table, writing ``manifest`` if the table has none yet."""
    if manifest.dialect is None:
        raise DefinitionError(
            "a delimited table needs a manifest with a dialect; see Manifest.delimited"
        )
    landing = LandingTable(changes_df.sparkSession, path)
    landing.ensure_manifest(manifest)
    return _append(landing, changes_df, skip_empty, one_row_per_key=False)


def write_snapshot(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    one_row_per_key: bool = False,
    flat: bool | None = None,
) -> Receipt:
    """Initialize a landing table with a manifest and all rows as batch 1, without a marker column; see ``publish``."""
    landing = LandingTable(rows.sparkSession, path)
    if landing.last_seq():
        raise WriteConflictError(
            f"{path} already has batches; reseed it to load it again"
        )
    require_columns(rows, keys, "key")
    landing.ensure_manifest(Manifest(tuple(keys)))
    return publish(
        landing, stage(landing, rows.drop(MARKER)), 1, one_row_per_key, flat=flat
    )


def build_reload_manifest(
    landing: LandingTable, rows: DataFrame, keys: Sequence[str]
) -> Manifest:
    """Build the manifest for a full reload. Keys and columns may change, but the file format is preserved."""
    previous_manifest = landing.last_manifest()
    if previous_manifest and previous_manifest.dialect:
        return Manifest.delimited(
            rows.schema, keys, previous_manifest.dialect, previous_manifest.extension
        )
    return Manifest(tuple(keys))


def reseed(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    one_row_per_key: bool = False,
    flat: bool | None = None,
) -> Receipt:
    """Replace a landing table's contents with a new batch 1. Consumers detect the reload and rebuild."""
    require_columns(rows, keys, "key")
    landing = LandingTable(rows.sparkSession, path)
    manifest = build_reload_manifest(landing, rows, keys)
    return publish_load(
        landing,
        manifest,
        stage(landing, rows.drop(MARKER), manifest),
        one_row_per_key,
        flat=flat,
    )
