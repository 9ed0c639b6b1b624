"""Audit reports for the files in a delimited landing zone; see ``sources.text_zone`` for the input DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, expr, inline

from tablewake.functions.columns import MARKER, REASON, SEQ
from tablewake.operators.quality import MARKER_COUNTS
from tablewake.operators.skew import scan_by_key, previous_row, running_min
from tablewake.sources.manifest import MANIFEST_NAME
from tablewake.sources.text_zone import (
    IS_PART,
    select_batch_files,
    classify_files,
    decode_records,
)
from tablewake.sources.zone_columns import FOLDER, group_tables_by_schema, table_columns


def find_ready_sequences(batches: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each folder's ``ready_seq``, the last contiguous sequence number after ``applied_seq``.

    ``applied`` holds each folder's ``applied_seq``; missing folders default to 0. Each batch marks the previous
    sequence number as having a successor, so the contiguous range ends at the lowest number without one.
    """
    sequences = (
        batches.select("folder", SEQ)
        .join(applied, "folder", "left")
        .fillna(0, "applied_seq")
    )
    candidates = sequences.filter(f"{SEQ} > applied_seq").selectExpr(
        "folder",
        "applied_seq",
        f"stack(3, {SEQ} - 1, true, {SEQ}, false, applied_seq, false) AS (after, answered)",
    )
    successor_flags = candidates.groupBy("folder", "applied_seq", "after").agg(
        bool_or("answered").alias("answered")
    )
    return (
        successor_flags.filter("NOT answered")
        .groupBy("folder", "applied_seq")
        .agg(F.min("after").alias("ready_seq"))
    )


def audit_sequences(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Report each folder's keys, sequence progress, missing and late batches, unexpected files and next file name.

    A batch is late if one with a higher sequence number arrived before it. ``n_strays`` counts files that are
    neither batches nor named like the manifest.
    """
    listing = files.filter(f"NOT {IS_PART}").select("folder", "file_name", "landed_at")
    classified = classify_files(listing, manifests.select("folder", "extension"))
    files_by_seq_desc = scan_by_key(
        classified.withColumn("descending", -col(SEQ)),
        ["folder"],
        ["descending", "file_name"],
        higher=previous_row(SEQ),
        earliest_from_here=running_min(expr(f"IF({SEQ} IS NULL, NULL, landed_at)")),
    )
    is_range_end = f"{SEQ} >= 1 AND NOT (higher.{SEQ} - 1 <=> {SEQ})"
    folder_stats = files_by_seq_desc.groupBy("folder").agg(
        expr(f"count({SEQ}) AS n_batches"),
        expr(f"coalesce(max({SEQ}), 0) AS last_seq"),
        expr(
            f"IF(bool_or({SEQ} = 1), min({SEQ}) FILTER (WHERE {is_range_end}), 0) AS ready_seq"
        ),
        expr(f"coalesce(max({SEQ}), 0) - count_if({SEQ} >= 1) AS n_missing"),
        expr("count_if(landed_at > earliest_from_here) AS n_late"),
        expr(f"count_if({SEQ} IS NULL AND file_name != '{MANIFEST_NAME}') AS n_strays"),
    )
    return folder_stats.join(manifests, "folder", "left").selectExpr(
        "folder",
        "key_columns",
        *folder_stats.columns[1:],
        "lpad(string(CAST(last_seq AS DECIMAL(20)) + 1), 20, '0') AS next_name",
    )


def detect_header_drift(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Report the batch count and sequence range of each manifest or header column, per folder.

    ``declared_type`` is null for columns not declared in the manifest, and ``n_without`` is positive for
    columns missing from some headers.
    """
    header_columns = select_batch_files(files, manifests).selectExpr(
        "folder",
        "explode(array_distinct(header)) AS column_name",
        "string(NULL) AS declared_type",
        SEQ,
    )
    declared = manifests.select("folder", inline("declared")).selectExpr(
        "folder", "Name", "DataType", "BIGINT(NULL)"
    )
    column_stats = (
        header_columns.union(declared)
        .filter(col("column_name") != MARKER)
        .groupBy("folder", "column_name")
        .agg(
            F.max("declared_type").alias("declared_type"),
            count_distinct(SEQ).alias("n_with"),
            F.min(SEQ).alias("first_seq"),
            F.max(SEQ).alias("last_seq"),
        )
    )
    batch_counts = (
        select_batch_files(files, manifests)
        .groupBy("folder")
        .agg(count_distinct(SEQ).alias("n_batches"))
    )
    return column_stats.join(batch_counts, "folder", "left").selectExpr(
        "folder",
        "column_name",
        "declared_type",
        "n_with",
        "coalesce(n_batches, 0) - n_with AS n_without",
        "first_seq",
        "last_seq",
    )


def count_records(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Count total, malformed and per-marker well-formed records in each batch file, including empty files.

    ``records`` has the columns ``folder``, ``file_name``, ``__seq__``, ``is_whole`` and ``marker_text``.
    """
    valid_markers = ", ".join(f"'{marker}'" for marker in MARKER_COUNTS.values())
    keys = ["folder", "file_name", SEQ]
    df = records.select(*keys, "is_whole", "marker_text").unionByName(
        batches.select(*keys), allowMissingColumns=True
    )
    return df.groupBy(*keys).agg(
        expr("count(is_whole) AS n_records"),
        expr("count_if(NOT is_whole) AS n_malformed"),
        *(
            expr(f"count_if(is_whole AND marker_text = '{code}') AS {name}")
            for name, code in MARKER_COUNTS.items()
        ),
        expr(
            f"count_if(is_whole AND (marker_text IN ({valid_markers})) IS NOT TRUE) AS n_bad_markers"
        ),
    )


def profile_batches(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count each batch file's records (``n_records``), valid records by marker, and all rejects (``n_rejects``)."""
    batches = select_batch_files(files, manifests)
    select_exprs = [
        f"{FOLDER} AS folder",
        SEQ,
        f"{REASON} IS NULL AS is_usable",
        MARKER,
    ]
    schema_groups = group_tables_by_schema(table_columns(manifests))
    df = reduce(
        DataFrame.union,
        (
            decode_records(batches, group).selectExpr(*select_exprs)
            for group in schema_groups
        ),
    )
    df = df.unionByName(batches.select("folder", SEQ), allowMissingColumns=True)
    return df.groupBy("folder", SEQ).agg(
        expr("count(is_usable) AS n_records"),
        *(
            expr(f"count_if(is_usable AND {MARKER} = {code}) AS {name}")
            for name, code in MARKER_COUNTS.items()
        ),
        expr("count_if(NOT is_usable) AS n_rejects"),
    )
