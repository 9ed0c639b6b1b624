"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablewake.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    run_indices,
    positions_in_run,
    run_starts,
    mix64,
)

SHINGLE_WORDS = 5
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return hashes[words.indices.to_numpy()], counts


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> pa.ListArray:
    """Return each text's distinct shingles as signed 64-bit hashes in ascending order.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``width`` words has
    one shingle, and a text with no words has none.
    """
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    starts = counts_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(word_hashes)) + (width - 1) * run_indices(n_words)] = (
        word_hashes
    )
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_indices = run_indices(counts)
    shingles = mix64(
        window_hashes[starts[text_indices] + positions_in_run(counts)]
    ).view(np.int64)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles, text_indices)
    return to_list_array(
        shingles[distinct_mask],
        np.bincount(text_indices[distinct_mask], minlength=len(texts)),
    )
