"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge."""

import json
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewake.llm.arrays import flatten_bytes, counts_to_offsets
from tablewake.llm.documents import sanitize_text
from tablewake.llm.runtime import make_arrow_udf
from tablewake.llm.tokens import TextEncoder, ids_as_bytes

# Tree keys pack the merge rank above the pair's position, so the minimum is the leftmost highest-priority merge.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = 1 << 62

# Vocabulary files map printable bytes to their own code points, and all others, in order, to code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class MergeTable:
    """BPE merge rules in rank order, each given as the ids of its left, right and merged tokens."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._keys = {
            (left, right): rank << _POSITION_BITS
            for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [result for _, _, result in merges]

    def apply(self, word: Iterable[int]) -> list[int]:
        """Merge a word's symbols until no pair can be merged, in O(n log n).

        Leaf n + i of the tree holds the key of the pair that starts at position i, and each internal node holds
        the minimum of its children. A merge updates three leaves: those of both merged symbols and their predecessor.
        """
        symbols = [*word, None]
        n, get_key = len(symbols) - 1, self._keys.get
        tree = [_NO_MERGE] * n + [
            get_key(pair, _NO_MERGE) + i for i, pair in enumerate(pairwise(symbols))
        ]
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        # Doubly linked list of positions. Both directions end at the None sentinel, which never merges.
        next_positions = list(range(1, n + 1))
        prev_positions = list(range(-1, n))

        def update(position: int, key: int) -> None:
            node = n + position
            while node and tree[node] != key:
                tree[node] = key
                if tree[node ^ 1] < key:
                    key = tree[node ^ 1]
                node >>= 1

        while n > 1 and tree[1] < _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            merged = symbols[left] = self._results[tree[1] >> _POSITION_BITS]
            right = next_positions[left]
            predecessor = prev_positions[left]
            successor = next_positions[left] = next_positions[right]
            symbols[right], prev_positions[successor] = None, left
            update(right, _NO_MERGE + right)
            if predecessor >= 0:
                update(
                    predecessor,
                    get_key((symbols[predecessor], merged), _NO_MERGE) + predecessor,
                )
            update(left, get_key((merged, symbols[successor]), _NO_MERGE) + left)
        return [symbol for symbol in symbols if symbol is not None]


class BytePairModel(TextEncoder):
    """A byte-level BPE model loaded from the JSON format of the tokenizers library.

    The library is used only for pre-tokenization, because word splitting depends on its version of the Unicode tables.
    """

    def __init__(self, path: str):
        super().__init__(path)
        config = json.loads(self.definition)
        model = config["model"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported_options += [
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            not self.is_byte_level
            or model["type"] != "BPE"
            or model.get("ignore_merges")
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        vocab = self._vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_chunks(self, chunks: list[str]) -> Iterable[list[int]]:
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        token_to_id = self._vocabulary.__getitem__
        for chunk in chunks:
            ids = []
            for segment in self._added.split(chunk):
                if segment in self.added_tokens:
                    ids.append(self.added_tokens[segment])
                else:
                    for word, _ in pre_tokenize(segment):
                        ids += self._merges.apply(map(token_to_id, word))
            yield ids

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        bytes_by_id = {
            token_id: bytes(_CHAR_TO_BYTE.get(c, 0) for c in token)
            for token, token_id in self._vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added_tokens.items()
        }
        return pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self.n_ids + 1)],
            pa.large_binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        counts = ids.value_lengths().fill_null(0).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.n_ids), flat_ids, self.n_ids
        ).astype(np.int32)
        data, offsets = flatten_bytes(self._token_bytes.take(lookup_ids))
        bounds = pairwise(offsets[counts_to_offsets(counts)].tolist())
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in bounds],
            pa.string(),
        )


def encode(
    docs_df: DataFrame, model: BytePairModel, output_col: str = "ids"
) -> DataFrame:
    """Add a column with each row's token ids, without a shuffle.

    Added tokens that appear in the text map to their ids; none are inserted automatically. Null or empty text
    yields an empty list. Texts and words are never truncated, and ties between equal pairs go to the leftmost.
    All rows are preserved, including duplicates. An existing ``output_col`` is overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    encode_udf = make_arrow_udf(
        docs_df.sparkSession,
        lambda texts: broadcast_model.value.encode(texts),
        "array<int>",
    )
    return docs_df.withColumn(output_col, encode_udf(sanitize_text()))


def decode(
    df: DataFrame,
    model: BytePairModel,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, including added tokens.

    A null list decodes to an empty string, null or unknown ids are skipped, and invalid UTF-8 bytes become
    replacement characters. An existing ``output_col`` is overwritten.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda id_lists: broadcast_model.value.decode(id_lists),
        "string",
    )
    return df.withColumn(output_col, decode_udf(col(ids_col)))


def round_trip(
    docs_df: DataFrame, model: BytePairModel, output_col: str = "coded"
) -> DataFrame:
    """Encode and decode in one pass, adding a struct of ``packed`` (from ``ids_as_bytes``) and ``decoded``.

    Chaining ``encode`` and ``decode`` instead makes Spark re-encode each text for every reference to its ids.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids_as_bytes(ids), broadcast_model.value.decode(ids)],
            ["packed", "decoded"],
        )

    round_trip_udf = make_arrow_udf(
        docs_df.sparkSession,
        encode_and_decode,
        "struct<packed: binary, decoded: string>",
    )
    return docs_df.withColumn(output_col, round_trip_udf(sanitize_text()))
