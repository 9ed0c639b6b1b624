"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with checksums."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
    zeroifnull,
)

from tablewake.llm import (
    bpe,
    jaccard,
    line_templates,
    packing,
    pii,
    quality,
    substrings,
    token_shards,
    web_archives,
)
from tablewake.llm.tokens import TextEncoder, ids_crc32, resolve_tokenizer_path
from tablewake.session import new_work_folder
from tablewake.sources.files import escape_glob

VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 1
SHARD_END_ID = 2


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_components(load(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and whether it is kept after removing its host's frequent lines."""
    annotated = quality.apply_quality_rules(load(spark, data_dir))
    return annotated.select(
        "doc_id",
        *quality.STATISTICS,
        "base_failed",
        "kept",
        "depleted",
        "removed_lines",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in each document and count the pattern-based ones by kind."""

    def format_spans(spans):
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.find_pii(load(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*pii.SEED_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE token ids and decode them back to text."""
    model = bpe.BytePairModel(resolve_tokenizer_path(VOCABULARY))
    return bpe.round_trip(load(spark, data_dir), model).select(
        "doc_id",
        expr("length(coded.packed) DIV 4").alias("n_tokens"),
        sha2("coded.packed", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack(
        docs, TextEncoder(resolve_tokenizer_path(VOCABULARY)), PACKING_END_ID
    )
    checksum = ids_crc32(docs.sparkSession, "ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position of each piece."""
    return packed_pieces(load(spark, data_dir)).drop("ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines whose template repeats across documents."""
    return line_templates.drop_template_lines(load(spark, data_dir)).select(
        "doc_id",
        col("clean_text").alias("text"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages with deduplicated payloads, then read every record back."""
    folder = new_work_folder(spark, "web-archives")
    web_archives.write_packages(
        load(spark, data_dir, "pages"), folder, datetime.now(UTC)
    )
    records = web_archives.read_records(web_archives.index_packages(spark, folder))
    headers = col("headers")
    content_length = col("http_headers")["content-length"].cast("long")
    return records.select(
        headers[web_archives.PAGE_ID.lower()].cast("long").alias("page_id"),
        coalesce(length("payload"), content_length).alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        headers[web_archives.REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
        "url",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to seekable shards, then read every document back."""
    folder = new_work_folder(spark, "token-shards")
    encoder = TextEncoder(resolve_tokenizer_path(VOCABULARY))
    token_shards.write_token_shards(
        load(spark, data_dir), folder, encoder, SHARD_END_ID
    )
    stored_docs = token_shards.read_token_shards(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", ids_crc32(spark, "ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte covered by a 200-byte substring that occurs more than once in the corpus."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return substrings.remove_duplicate_substrings(load(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
