import struct
import zlib

import pytest

from tablewake.llm import queries
from tablewake.llm.packing import SEQUENCE_LENGTH, assemble_sequences, pack
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    read_sample_rows,
)
from tests.support import to_multiset

END, PAD = 1, 0


def sort_and_assert_contiguous(segments_df, length: int) -> list:
    """Return the sorted segments, asserting that they fill the sequences from position 0 without gaps or overlaps."""
    segments = segments_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, length)
        assert 0 < segment.length <= length - segment.offset
        position += segment.length
    return segments


@pytest.mark.parametrize("length, end_id", [(SEQUENCE_LENGTH, END), (97, 70_000)])
def test_segments_reconstruct_edge_case_documents(
    spark, encoder, ids_of, length, end_id
):
    reconstructed = []
    for segment in sort_and_assert_contiguous(
        pack(make_documents_df(spark, EDGE_CASE_ROWS), encoder, end_id, length), length
    ):
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start, segment.length) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
            len(segment.ids),
        )
        reconstructed[-1][2].extend(segment.ids)
    assert to_multiset(reconstructed) == to_multiset(
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), end_id])
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_assembly_preserves_document_order_and_pads_only_last_sequence(
    spark, encoder, ids_of
):
    docs_df = make_documents_df(
        spark, make_document_rows(["a b c", None, "d e f g h"])
    ).orderBy("doc_id")
    sequences = (
        assemble_sequences(pack(docs_df, encoder, END, 4), PAD, 4)
        .orderBy("sequence_id")
        .collect()
    )
    expected_ids = [*ids_of("a b c"), END, END, *ids_of("d e f g h"), END, PAD]
    assert [row.input_ids for row in sequences] == [
        expected_ids[:4],
        expected_ids[4:8],
        expected_ids[8:],
    ]
    assert [row.boundaries for row in sequences] == [
        [(0, 1, 0, 4)],
        [(0, 2, 0, 1), (1, 3, 0, 3)],
        [(0, 3, 3, 3)],
    ]


def test_empty_input_returns_no_segments(spark, encoder):
    assert pack(make_documents_df(spark, []), encoder, END).collect() == []


def test_sample_document_tokens_are_packed_exactly_once(spark, data_dir, ids_of):
    tokens_by_doc = {
        doc_id: [*ids_of(text), END] for doc_id, text, _ in read_sample_rows(data_dir)
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for segment in sort_and_assert_contiguous(
        queries.sequence_packing(spark, data_dir), SEQUENCE_LENGTH
    ):
        expected_ids = tokens_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *expected_ids)
        )
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
