"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous one. All but the last return ``DOCUMENT_COLUMNS``, with ``n_chars``
recomputed, and drop any other column. Nulls in ``lang`` and ``source`` are preserved, texts are never truncated,
and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tablewake.llm.documents import WORD
from tablewake.llm.jaccard import drop_near_duplicates
from tablewake.llm.line_templates import drop_template_lines
from tablewake.llm.pii import find_pii, redact
from tablewake.llm.quality import apply_quality_rules
from tablewake.llm.queries import load, packed_pieces
from tablewake.llm.runtime import Scratch, settle
from tablewake.llm.tokens import sort_by_doc_id

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _to_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumns(
        {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate lines and drop null, short, repetitive or mostly boilerplate documents.

    Duplicate documents are retained.
    """
    return _to_documents(apply_quality_rules(docs).filter("kept"), "clean_text")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates.

    A document is dropped only if the removal leaves it with no words. Duplicate documents are retained.
    """
    cleaned_df = drop_template_lines(docs)
    return _to_documents(
        cleaned_df.filter((size("removed_lines") == 0) | col("clean_text").rlike(WORD)),
        "clean_text",
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Rows with a null id or no words are retained."""
    return _to_documents(drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS)))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _to_documents(redact(find_pii(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token stream into sequences and return the segments with their ids. Null text is treated as empty.

    Documents are packed by ascending id, so the result does not depend on the file layout of earlier stages.
    """
    return packed_pieces(sort_by_doc_id(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is materialized as Parquet and deleted once the next stage completes.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep_only(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))
