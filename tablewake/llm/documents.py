"""Helpers for splitting documents into words and lines, and for joining annotations back to their rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("row_id", "text_hash")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column_name: str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(column_name, lit(""))).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), body)[0]


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def row_key(*scope_cols: Column) -> list[Column]:
    """Return the join key for annotations, which distinguishes texts even when ids are null or duplicated.

    Annotations depend only on the text and ``scope_cols``. Including the id prevents a large group of duplicates
    from becoming a hot key.
    """
    return [
        coalesce(doc_id(), lit(0)).alias("row_id"),
        xxhash64("text", *scope_cols).alias("text_hash"),
    ]


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, *scope_cols: Column
) -> DataFrame:
    """Left join ``annotations_df``, which must have at most one row per ``row_key``. Unmatched documents get nulls."""
    join_key = f"key_{uuid.uuid4().hex}"
    annotation_cols = [name for name in annotations_df.columns if name not in ROW_KEY]
    keyed_df = docs_df.withColumn(join_key, struct(*row_key(*scope_cols))).drop(
        *annotation_cols
    )
    return keyed_df.join(
        annotations_df.select(struct(*ROW_KEY).alias(join_key), *annotation_cols),
        join_key,
        "left",
    ).drop(join_key)


def explode_lines(docs_df: DataFrame, *scope_cols: Column) -> DataFrame:
    """Return one row per non-blank line, with ``row_key``, the scope columns, a zero-based ``line_no`` and ``line``."""
    lines = posexplode(split(sanitize_text(), "\n")).alias("line_no", "line")
    keyed_df = docs_df.select(*row_key(*scope_cols), *scope_cols, "text")
    return keyed_df.select("*", lines).drop("text").filter(col("line").rlike(WORD))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text. The text is unchanged if ``line_numbers`` is null or empty."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
