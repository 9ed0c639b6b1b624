"""Read and write token ids as a folder of seekable Zstandard shards, with one frame per document.

Each frame holds little-endian unsigned token ids, and each shard's metadata lists its document ids.
``manifest.json`` is written last and lists the shards in order with their document and token ranges.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewake.llm.arrays import SLICE_LENGTH, counts_to_offsets
from tablewake.llm.documents import doc_id
from tablewake.llm.runtime import map_partitions, iter_rows, split_text_batches
from tablewake.llm.seekable import FrameReader, FrameWriter
from tablewake.llm.storage import (
    created_whole,
    open_for_ranges,
    part_name,
    chunk_by_size,
    require_empty_folder,
)
from tablewake.llm.tokens import TextEncoder, ids_from_bytes, sort_by_doc_id
from tablewake.sources.files import Location

MANIFEST = "manifest.json"
_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>"
# Assumed per-frame overhead in bytes, which keeps the seek table small even for a shard of tiny documents.
_FRAME_OVERHEAD = 128


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    shard_bytes: int = 128 << 20,
    level: int = 3,
) -> None:
    """Write each row's token ids followed by ``end_id`` to a new or empty folder, in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``, and every text is one frame regardless of length. Null ids
    sort first. Rows with duplicate ids are all written, in a deterministic order based on their text. Other columns
    are ignored, and empty input produces a manifest with no shards. ``shard_bytes`` is the approximate uncompressed
    size of each shard.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, path)
    stored_as = encoder.storage_type(end_id)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in split_text_batches(batches):
            token_ids, offsets = broadcast_encoder.value.encode_documents(
                batch["text"], end_id
            )
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
                strict=True,
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_by_size(
            encode_batches(batches),
            lambda doc: doc[1].nbytes + _FRAME_OVERHEAD,
            shard_bytes,
        )
        for index, documents in enumerate(chunks):
            yield _write_shard(folder, f"{part_name(index)}.zst", documents, level)

    # Only one row per shard is collected, and sorting by file name puts the shards in document order.
    shard_rows = sorted(
        map_partitions(sort_by_doc_id(docs), write_partition, _SHARD_SCHEMA).collect()
    )
    starts = counts_to_offsets([shard.n_tokens for shard in shard_rows]).tolist()
    shards = [
        shard.asDict() | {"start": start}
        for shard, start in zip(shard_rows, starts, strict=False)
    ]
    manifest = {
        "dtype": stored_as.str,
        "end_id": end_id,
        "n_tokens": starts[-1],
        "shards": shards,
    }
    (Location(spark, folder) / MANIFEST).create(json.dumps(manifest))


def read_token_shards(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    If ``requested_ids`` is given, only the matching shards are opened and only the matching frames are decompressed.
    Null, duplicate and unknown ids in it are ignored. A corrupt frame raises ``CorruptFile``.
    """
    location = Location(spark, path)
    folder = location.qualified()
    manifest = json.loads((location / MANIFEST).read_text())
    stored_as = np.dtype(manifest["dtype"])
    n_shards = len(manifest["shards"])
    shards = spark.sparkContext.broadcast(manifest["shards"])

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield from _read_shard(folder, shards.value[row["id"]], stored_as, None)

    def find_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                (index, key)
                for key in batch[0].to_pylist()
                for index in _find_shards_for_key(key, shards.value)
            ]
            yield pa.record_batch(
                list(np.array(matches, np.int64).reshape(-1, 2).T), ["shard", "doc_id"]
            )

    def read_requested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, rows in groupby(iter_rows(batches), lambda row: row["shard"]):
            yield from _read_shard(
                folder, shards.value[index], stored_as, {row["doc_id"] for row in rows}
            )

    if requested_ids is None:
        return map_partitions(
            spark.range(n_shards, numPartitions=max(n_shards, 1)),
            read_all,
            _DOCUMENT_SCHEMA,
        )
    requests = map_partitions(
        requested_ids.select(doc_id()).dropna().distinct(),
        find_shards,
        "shard long, doc_id long",
    )
    return map_partitions(
        requests.repartition("shard").sortWithinPartitions("shard"),
        read_requested,
        _DOCUMENT_SCHEMA,
    )


def _find_shards_for_key(key: int, shards: list[dict]) -> range:
    def make_sort_key(field: str):
        return lambda shard: -np.inf if shard[field] is None else shard[field]

    first = bisect_left(shards, key, key=make_sort_key("last_doc_id"))
    return range(first, bisect_right(shards, key, key=make_sort_key("first_doc_id")))


def _write_shard(
    folder: str, name: str, documents: Iterable[tuple], level: int
) -> pa.RecordBatch:
    keys, n_tokens = [], 0
    with created_whole(f"{folder}/{name}") as file:
        writer = FrameWriter(file, level)
        for key, token_ids in documents:
            writer.add(token_ids.tobytes())
            keys.append(key)
            n_tokens += len(token_ids)
        writer.finish(json.dumps(keys).encode())
    stats = {
        "first_doc_id": keys[0],
        "last_doc_id": keys[-1],
        "n_documents": len(keys),
        "n_tokens": n_tokens,
    }
    return pa.record_batch(
        {"file": [name]}
        | {field: pa.array([value], pa.int64()) for field, value in stats.items()}
    )


def _read_shard(
    folder: str, shard: dict, stored_as: np.dtype, requested_ids: set[int] | None
) -> Iterator[pa.RecordBatch]:
    with open_for_ranges(f"{folder}/{shard['file']}") as file:
        reader = FrameReader(file)
        keys = json.loads(reader.note())
        n_tokens = reader.sizes // stored_as.itemsize
        starts = shard["start"] + counts_to_offsets(n_tokens)
        selected_indices = (
            index
            for index, key in enumerate(keys)
            if requested_ids is None or key in requested_ids
        )
        for indices in map(
            list, chunk_by_size(selected_indices, reader.sizes.item, SLICE_LENGTH)
        ):
            yield pa.record_batch(
                {
                    "doc_id": pa.array([keys[index] for index in indices], pa.int64()),
                    "start": starts[indices],
                    "n_tokens": n_tokens[indices],
                    "ids": ids_from_bytes(
                        pa.array(reader.frames(indices), pa.binary()), stored_as
                    ),
                }
            )
