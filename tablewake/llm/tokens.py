"""Corpus tokenization. Words repeat often, so each worker encodes a word once and caches its token ids."""

import json
import os
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tablewake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    counts_to_offsets,
)
from tablewake.llm.documents import doc_id, sanitize_text
from tablewake.llm.runtime import make_arrow_udf

MEMO_BYTES = 48 << 20
_CHUNKS_PER_CALL = 1000


def _byte_class(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_class(string.ascii_letters.encode())
_OTHER_ASCII = _byte_class(bytes(range(128))) & ~_LETTER
# Leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = _byte_class(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text to the same ids as the tokenizers library, without adding special tokens, truncating or padding.

    The encoder is built once from the vocabulary file and then broadcast, so executors do not need the file.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.n_ids = (
            max([len(config["model"]["vocab"]) - 1, *self.added_tokens.values()]) + 1
        )
        self.is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def storage_type(self, eos_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if max(self.n_ids - 1, eos_id) < 1 << 16 else "<u4")

    def encode_chunks(self, chunks: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``eos_id`` after each document, and the document offsets."""
        ids, counts = flatten_lists(self.encode(texts))
        return np.insert(
            ids.astype(self.storage_type(eos_id)), np.cumsum(counts), eos_id
        ), counts_to_offsets(counts + 1)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that no token can span: after a run of letters and before a word's leading space."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level:
            is_boundary[1:-1] = _LETTER[data[:-1]] & _OTHER_ASCII[data[1:]]
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
            for token in self.added_tokens:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._forget()
        chunk_indices = pc.index_in(self._known, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = np.flatnonzero(
            chunk_indices.is_valid()
        )
        uncached_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_chunks)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *self._encoded(uncached_chunks.cast(pa.string()))]
        )
        self._known = pa.concat_arrays([self._known, uncached_chunks])
        return self._known_ids.take(cache_indices)

    def _encoded(self, chunks: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            ids = self.encode_chunks(
                chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            )
            yield pa.array(list(ids), pa.list_(pa.int32()))


def sort_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return document ids and texts in global ascending id order, with nulls first and ties broken by text hash."""
    return docs_df.select(doc_id(), sanitize_text()).orderBy("doc_id", xxhash64("text"))


def ids_from_bytes(packed: pa.Array, stored_as: np.dtype) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    return to_list_array(
        data.view(stored_as).astype(np.int32), np.diff(offsets) // stored_as.itemsize
    )


def ids_as_bytes(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    values, counts = flatten_lists(ids)
    return to_binary_array(values.astype("<u4"), 4 * counts_to_offsets(counts))


def _checksums(ids: pa.ListArray) -> pa.Array:
    data, offsets = flatten_bytes(ids_as_bytes(ids))
    return pa.array(
        [zlib.crc32(data[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )


def ids_crc32(spark: SparkSession, ids: str) -> Column:
    """Return the CRC-32 of each token id list in a column, as serialized by ``ids_as_bytes``."""
    return make_arrow_udf(spark, _checksums, "long")(ids)
