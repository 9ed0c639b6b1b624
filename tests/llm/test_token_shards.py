import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from tablewake.functions.columns import create_local_df
from tablewake.llm import queries
from tablewake.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, configured

EOS_TOKEN_ID = 2
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_doc_ids_df(spark, *doc_ids):
    return create_local_df(spark, zip(doc_ids), "doc_id long")


@pytest.mark.parametrize("end_id, stored_as", [(EOS_TOKEN_ID, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_in_order_as_standard_zstd_frames(
    spark, path, encoder, ids_of, end_id, stored_as
):
    rows = make_document_rows(generate_text(n, 40) for n in range(60)) + EDGE_CASE_ROWS
    with configured(spark, NO_COALESCE_CONF):
        write_token_shards(
            make_documents_df(spark, rows), path, encoder, end_id, shard_bytes=2000
        )
    stored_rows = read_token_shards(spark, path).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (doc_id, [*ids_of(text), end_id]) for doc_id, text, _ in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) for row in stored_rows)
    )

    compressed = b"".join(
        file.read_bytes() for file in sorted(Path(path).glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, stored_as).tolist() == [
        token for row in stored_rows for token in row.ids
    ]

    requested_ids = (0, 17, 17, 2**40, 999, None)
    selected_df = read_token_shards(spark, path, make_doc_ids_df(spark, *requested_ids))
    assert to_multiset(selected_df) == to_multiset(
        row for row in stored_rows if row.doc_id in requested_ids[:-1]
    )


def test_decompresses_only_requested_frames_and_detects_corruption(
    spark, path, encoder
):
    write_token_shards(
        make_documents_df(
            spark, make_document_rows(generate_text(n, 40) for n in range(3))
        ),
        path,
        encoder,
        EOS_TOKEN_ID,
    )
    shard = min(Path(path).glob("*.zst"))
    # Flip a bit to corrupt the first frame.
    content = bytearray(shard.read_bytes())
    content[40] ^= 1
    shard.write_bytes(content)
    assert read_token_shards(spark, path, make_doc_ids_df(spark, 2, 3)).count() == 2
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_shards(spark, path, make_doc_ids_df(spark, 1)).collect()


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, path, encoder):
    write_token_shards(make_documents_df(spark, []), path, encoder, EOS_TOKEN_ID)
    assert (
        read_token_shards(spark, path).collect()
        == read_token_shards(spark, path, make_doc_ids_df(spark, 1)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, []), path, encoder, EOS_TOKEN_ID)


def test_sample_documents_match_tokenizers_library(spark, data_dir, ids_of):
    expected, start = [], 0
    for doc_id, text, _ in sorted(read_sample_rows(data_dir)):
        token_ids = [*ids_of(text), EOS_TOKEN_ID]
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        start += len(token_ids)
    assert to_multiset(queries.token_shard_round_trip(spark, data_dir)) == to_multiset(
        expected
    )
