"""Sequence packing: concatenate all documents and split the token stream into fixed-length sequences."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
)

from tablewake.functions.columns import create_local_df
from tablewake.llm.arrays import to_binary_array
from tablewake.llm.documents import doc_id, sanitize_text
from tablewake.llm.runtime import (
    make_arrow_udf,
    map_partitions,
    settle,
    get_partition_id,
    split_text_batches,
)
from tablewake.llm.tokens import TextEncoder, ids_from_bytes

SEQUENCE_LENGTH = 2048


def pack(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, seq_len: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into fixed-length sequences, returning one row per document segment.

    The columns are ``doc_id``; ``start``, the segment's token offset in the document; ``length``; ``doc_tokens``;
    ``sequence_id``; ``offset`` within the sequence; and the segment's token ``ids``. Only the last sequence can be
    partially filled.

    Documents are concatenated in input order, each terminated by ``eos_id``, so neither texts nor token ids are
    shuffled. Sort the input if the result must not depend on file layout. Every row is packed, including duplicates
    and rows with a null id. A null or empty text produces only the EOS token, and a long one spans as many
    sequences as needed. Other columns are ignored, and empty input gives empty output.
    """
    if seq_len < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = settle(_tokenize_documents(docs, encoder, eos_id))
    with_offsets = tokenized.join(
        broadcast(_compute_partition_offsets(tokenized)), "part"
    )
    with_offsets = with_offsets.withColumn(
        "first", col("part_start") + col("local_start")
    )

    doc_start = col("first")
    doc_end = col("first") + col("doc_tokens")
    sequence_id = col("sequence_id")
    sequence_ids = expr(
        f"sequence(first DIV {seq_len}, (first + doc_tokens - 1) DIV {seq_len})"
    )
    segment_start = greatest(doc_start, sequence_id * seq_len)
    segment_length = least(doc_end, (sequence_id + 1) * seq_len) - segment_start
    storage_dtype = encoder.storage_type(eos_id)
    segment_bytes = substring(
        "packed",
        (segment_start - doc_start) * storage_dtype.itemsize + 1,
        segment_length * storage_dtype.itemsize,
    )
    segments = with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        segment_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start % seq_len).alias("offset"),
        # The generator forces the slice to be evaluated here, so segments do not each carry the whole document.
        explode(array(segment_bytes)).alias("ids"),
    )
    unpack_udf = make_arrow_udf(
        docs.sparkSession,
        partial(ids_from_bytes, stored_as=storage_dtype),
        "array<int>",
    )
    return segments.withColumn("ids", unpack_udf("ids"))


def assemble_sequences(
    segments: DataFrame, pad_id: int, seq_len: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build training rows from the output of ``pack``: ``sequence_id``, padded ``input_ids`` and ``boundaries``."""
    boundary = struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(boundary, "ids"))).alias("all")
    )
    token_ids = flatten("all.ids")
    padded_ids = concat(token_ids, array_repeat(lit(pad_id), seq_len - size(token_ids)))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("input_ids"),
        col("all.boundary").alias("boundaries"),
    )


def _tokenize_documents(
    docs: DataFrame, encoder: TextEncoder, eos_id: int
) -> DataFrame:
    """Tokenize each document and record its token offset within its partition (first pass)."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in split_text_batches(batches):
            token_ids, offsets = broadcast_encoder.value.encode_documents(
                batch["text"], eos_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), get_partition_id()),
                    "local_start": batch_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "packed": to_binary_array(token_ids, offsets * token_ids.itemsize),
                }
            )
            batch_offset += len(token_ids)

    schema = "doc_id long, part long, local_start long, doc_tokens long, packed binary"
    return map_partitions(docs.select(doc_id(), sanitize_text()), tokenize, schema)


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute prefix sums of the partition token counts (second pass). Collects one row per first-pass task."""
    token_counts = dict(
        sorted(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    offsets = zip(
        token_counts, accumulate(token_counts.values(), initial=0), strict=False
    )
    return create_local_df(
        tokenized.sparkSession, offsets, "part long, part_start long"
    )
