import hashlib
import random
import struct

import pyarrow as pa
import pytest

from tablewake.functions.columns import create_local_df
from tablewake.llm import queries
from tablewake.llm.bpe import BytePairModel, MergeTable, decode, encode, round_trip
from tablewake.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import to_multiset, physical_plan


@pytest.fixture(scope="module")
def model():
    return BytePairModel(resolve_tokenizer_path(queries.VOCABULARY))


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(4)
    fragments = [
        *"ab  \n\t\r'sS1.é😀日  　\u0085\x1ć²",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|",
        "aaaa",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(8000)]


def test_merge_table_matches_naive_leftmost_lowest_rank_merge():
    rng, merges = random.Random(2), {}
    while len(merges) < 40:
        merges.setdefault(
            tuple(rng.choices(range(3 + len(merges) // 3), k=2)), 3 + len(merges)
        )
    table = MergeTable([(*pair, merged_id) for pair, merged_id in merges.items()])
    for length in [*range(70)] * 10:
        word = rng.choices(range(3), k=length)
        actual = table.apply(word)
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            merged_id, i = min(candidates)
            word[i : i + 2] = [merged_id]
        assert actual == word


@pytest.mark.parametrize("kind", [BytePairModel, TextEncoder])
def test_edge_case_token_ids_match_tokenizers_library_when_cache_overflows(
    kind, ids_of, monkeypatch
):
    monkeypatch.setattr("tablewake.llm.tokens.MEMO_BYTES", 100_000)
    text_encoder = kind(resolve_tokenizer_path(queries.VOCABULARY))
    texts = generate_edge_case_texts()
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        assert text_encoder.encode(pa.array(batch)).to_pylist() == list(
            map(ids_of, batch)
        )


def test_round_trip_preserves_edge_case_rows(spark, model, ids_of):
    result_df = round_trip(
        decode(encode(make_documents_df(spark, EDGE_CASE_ROWS), model), model), model
    )
    expected = [
        (doc_id, ids_of(text), text or "", text or "", "other")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        result_df.select("doc_id", "ids", "decoded", "coded.decoded", "key")
    ) == to_multiset(expected)
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []


def test_decode_handles_invalid_ids_and_partial_characters(
    spark, model, tokenizer, ids_of
):
    partial_char_ids = ids_of("😀")[:1]
    df = create_local_df(
        spark,
        zip([None, [64, None, -1, 10**6, 65], partial_char_ids]),
        "ids array<int>",
    )
    assert [row.decoded for row in decode(df, model).collect()] == [
        "",
        "ab",
        tokenizer.decode(partial_char_ids),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_documents_match_tokenizers_library_in_single_pass(
    spark, data_dir, ids_of
):
    def compute_count_and_digests(text: str) -> tuple:
        ids = ids_of(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    result_df = queries.bpe_round_trip(spark, data_dir)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("in_slices(") == 1
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text, _ in read_sample_rows(data_dir)
    )
