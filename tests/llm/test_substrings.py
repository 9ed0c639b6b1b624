import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewake.llm import queries
from tablewake.llm.arrays import counts_to_offsets, run_indices, positions_in_run
from tablewake.llm.prefix_free import Parser
from tablewake.llm.substrings import REPEAT_BYTES, remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_sample_data_dir


def brute_force(rows, length: int = REPEAT_BYTES) -> list[tuple]:
    def get_windows(data: bytes) -> list[bytes]:
        return [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]

    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    counts = Counter(window for _, data in texts for window in get_windows(data))
    results = []
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(get_windows(data)):
            if counts[window] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return results


@pytest.mark.parametrize("length", [3, 12, 40, REPEAT_BYTES])
def test_prefix_free_parse_covers_and_sorts_all_windows(length):
    rng = random.Random(length)
    parser = Parser(length)
    blocks = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 2 * length))) for _ in range(6)
    ] + [b"a" * length]
    texts = [b"".join(rng.choices(blocks, k=rng.randint(0, 9))) for _ in range(30)]
    corpus = b"".join(texts)
    offsets = counts_to_offsets(list(map(len, texts)))
    data = np.frombuffer(corpus, np.uint8)
    steps = parser.parse(data, offsets)
    starts = steps.first_window[run_indices(steps.n_windows)] + positions_in_run(
        steps.n_windows
    )
    assert starts.tolist() == [
        offset
        for start, end in zip(offsets, offsets[1:])
        for offset in range(start, end - length + 1)
    ]

    order, equals_next = parser.suffix_order(
        data, steps.first_window, steps.n_windows, steps.phrase_start
    )
    windows = [corpus[offset : offset + length] for offset in starts[order]]
    assert windows == sorted(windows)
    assert equals_next.tolist() == [a == b for a, b in zip(windows, windows[1:])]


@pytest.mark.parametrize("block_steps", [4000, 3])
def test_shared_passages_duplicates_and_edge_cases_match_brute_force_across_block_sizes(
    spark, block_steps
):
    passage = generate_text(1, 80)
    min_repeat = "".join(random.Random(1).choices("klmn", k=REPEAT_BYTES))
    texts = [
        f"{generate_text(n, n)} {passage[n:]} {generate_text(n + 50, 20)}"
        for n in range(30)
    ]
    texts += [replace_random_words(generate_text(2, 300), n, n % 4) for n in range(12)]
    texts += [
        f"é{min_repeat}é",
        f"ĩ{min_repeat}è",
        f"<{min_repeat[1:]}>",
        min_repeat[:100],
        min_repeat[100:],
    ]
    texts += [
        f"{generate_text(3, 50)} | {generate_text(3, 50)}",
        "z" * 200,
        "y" * 201,
        "ab" * 300,
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), block_steps=block_steps
    )
    assert to_multiset(result_df.select("doc_id", "removed", "kept")) == to_multiset(
        brute_force(rows)
    )


def test_short_repeats_in_small_alphabet_match_brute_force(spark):
    rng = random.Random(6)
    rows = make_document_rows(
        "".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(80)
    )
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), length=16, block_steps=20
    )
    assert to_multiset(result_df.select("doc_id", "removed", "kept")) == to_multiset(
        brute_force(rows, 16)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.001")
    expected = []
    for doc_id, spans, retained_bytes in brute_force(read_sample_rows(data_dir)):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert to_multiset(queries.substring_dedup(spark, data_dir)) == to_multiset(
        expected
    )
