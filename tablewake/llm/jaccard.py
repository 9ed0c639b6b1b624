"""Exact self-join of documents on the Jaccard similarity of their word shingles, using PartEnum signatures.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Representatives that share too few signatures to match anything are pruned. The rest are bucketed by signature,
   and a *pivot* is selected for each bucket. All buckets with the same pivot are merged into one *pivot group*, so
   a pair that shares hundreds of signatures is still compared only a few times.
3. Each member is compared with its pivot. This alone resolves a cluster of near-duplicates of any size.
4. A group with members dissimilar to its pivot is split into blocks of bounded size, and pairs are compared within
   each block. This fully resolves a small group, and connects most of a large one in linear time.
5. In a large group, members are compared across blocks only if they are still in different components and are not
   pruned by count filtering.

There are no false negatives or false positives, barring a collision of 64-bit shingle hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tablewake.llm.arrays import (
    flatten_lists,
    in_duplicate_run,
    counts_to_offsets,
    run_starts,
)
from tablewake.llm.circles import PivotGroups
from tablewake.llm.components import connected_components
from tablewake.llm.documents import doc_id, sanitize_text
from tablewake.llm.partenum import PartEnum
from tablewake.llm.runtime import (
    Scratch,
    make_arrow_udf,
    map_partitions,
    settle,
    materialize_lookup,
    get_partition_id,
    split_text_batches,
)
from tablewake.llm.shingles import SHINGLE_WORDS, shingle_sets


@dataclass(frozen=True)
class JaccardOptions:
    scheme: PartEnum = PartEnum(threshold=0.8)
    shingle_words: int = SHINGLE_WORDS
    # Approximate number of shingles per block in pairwise block comparisons. Does not affect the result.
    block_shingles: int = 150_000


def jaccard_components(
    docs: DataFrame, options: JaccardOptions = JaccardOptions()
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``class_id`` (the smallest id with an identical shingle set).

    The similarity threshold is inclusive. A text that is null or has no words matches nothing. Texts are never
    truncated. Rows that share an id are treated as one document, linked to the matches of any of its texts. Rows
    with a null id are excluded from matching and get null ids. Other columns are ignored, and empty input gives
    empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        classes = _assign_equivalence_classes(docs, options, scratch)
        pivot_groups = _build_pivot_groups(docs, classes, options, scratch)
        candidates = pivot_groups.candidates(settled=col("like_pivot"))
        links = pivot_groups.pivot_links().union(
            pivot_groups.links_within_blocks(candidates)
        )
        components = connected_components(
            links.union(classes.select("class_id", "doc_id")), scratch
        )
        multi_block_candidates = candidates.filter("n_blocks > 1")
        if not multi_block_candidates.isEmpty():
            links = pivot_groups.links_across_components(
                _with_component(multi_block_candidates, components)
            )
            components = connected_components(links.union(components), scratch)
        labeled_docs = _with_component(classes, components)
        return settle(
            labeled_docs.selectExpr(
                "doc_id", "n_shingles", "component AS component_id", "class_id"
            )
        )


def jaccard_links(
    docs: DataFrame, options: JaccardOptions = JaccardOptions()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (``left_id`` < ``right_id``), and each row's ``doc_id``, size and ``class_id``.

    Edge cases are handled as in ``jaccard_components``. Prefer that function when near-duplicates form large
    clusters, because the number of links is quadratic in the cluster size.
    """
    with Scratch(docs.sparkSession) as scratch:
        classes = _assign_equivalence_classes(docs, options, scratch)
        pivot_groups = _build_pivot_groups(docs, classes, options, scratch)
        member_links = pivot_groups.all_links(
            pivot_groups.candidates(settled=lit(False))
        )
        links = (
            pivot_groups.pivot_links().union(member_links).filter("left_id != right_id")
        )
        canonical_links = links.select(
            least(*links.columns), greatest(*links.columns)
        ).toDF(*links.columns)
        return settle(canonical_links.distinct()), settle(classes.drop("min_shared"))


def drop_near_duplicates(
    docs: DataFrame, options: JaccardOptions = JaccardOptions()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    id_counts = (
        jaccard_components(docs, options).groupBy("doc_id", "component_id").count()
    )
    duplicate_ids = materialize_lookup(
        id_counts.filter("doc_id != component_id OR count > 1").select("doc_id")
    )
    repeated_root_ids = materialize_lookup(
        id_counts.filter("doc_id = component_id AND count > 1").select("doc_id")
    )
    deduplicated_roots = docs.join(
        repeated_root_ids, docs["doc_id"] == repeated_root_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).union(deduplicated_roots)


def _assign_equivalence_classes(
    docs: DataFrame, options: JaccardOptions, scratch: Scratch
) -> DataFrame:
    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, sizes = flatten_lists(
                shingle_sets(batch["text"], options.shingle_words)
            )
            digests = [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(counts_to_offsets(sizes))
            ]
            columns = {
                "n_shingles": sizes,
                "min_shared": options.scheme.min_shared(sizes),
                "digest": digests,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    texts = docs.select(doc_id(), sanitize_text())
    doc_digests = scratch.keep(
        map_partitions(
            texts,
            compute_digests,
            "doc_id long, n_shingles long, min_shared long, digest binary",
        )
    )
    representatives = scratch.keep(
        doc_digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id")).alias(
        "class_id"
    )
    return scratch.keep(
        doc_digests.join(representatives, "digest", "left").select(
            "doc_id", "n_shingles", "min_shared", class_id
        )
    )


def _find_shared_signatures(texts: DataFrame, options: JaccardOptions) -> DataFrame:
    """Return ``signature`` and ``doc_id`` for signatures that occur more than once, using a single shuffle.

    The ``lane`` column salts the shuffle key. Each batch emits a signature once with salt 0. If the signature
    repeats within the batch, all its occurrences are also emitted with a partition-specific salt, so that very
    common signatures do not cause skew.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            signatures, row_indices = options.scheme.signatures(
                shingle_sets(batch["text"], options.shingle_words)
            )
            order = np.argsort(signatures)
            signatures = signatures[order]
            doc_ids = batch["doc_id"].to_numpy()[row_indices[order]]
            is_first = run_starts(signatures)
            for salt, mask in (
                (0, is_first),
                (get_partition_id() + 1, in_duplicate_run(is_first)),
            ):
                salts = np.full(np.count_nonzero(mask), salt, np.int32)
                yield pa.record_batch(
                    {
                        "signature": signatures[mask],
                        "doc_id": doc_ids[mask],
                        "lane": salts,
                    }
                )

    doc_signatures = map_partitions(
        texts, compute_signatures, "signature long, doc_id long, lane int"
    )
    signature_counts = doc_signatures.selectExpr(
        "signature", "doc_id", "count(*) OVER (PARTITION BY signature, lane) AS n"
    )
    return signature_counts.filter("n > 1").drop("n")


def _select_pivots(
    shared_signatures: DataFrame, classes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair each ``pivot``, the bucket member with the most shared signatures, with each other member's ``doc_id``."""
    representatives = (
        classes.filter("doc_id = class_id")
        .groupBy("doc_id")
        .agg(F.min("min_shared").alias("needed"))
    )
    eligible_docs = (
        shared_signatures.groupBy("doc_id")
        .count()
        .join(representatives, "doc_id")
        .filter("count >= needed")
        .drop("needed")
    )
    buckets = scratch.keep(
        shared_signatures.join(scratch.lookup(eligible_docs), "doc_id")
    )
    pivots = buckets.groupBy("signature").agg(
        F.max(struct("count", "doc_id"))["doc_id"].alias("pivot"),
        expr("min(doc_id) != max(doc_id) AS has_pair"),
    )
    pivot_assignments = buckets.join(
        scratch.keep(pivots.filter("has_pair")), "signature"
    )
    return scratch.lookup(
        pivot_assignments.filter("doc_id != pivot").select("pivot", "doc_id").distinct()
    )


def _build_pivot_groups(
    docs: DataFrame, classes: DataFrame, options: JaccardOptions, scratch: Scratch
) -> PivotGroups:
    """Group the representatives that share enough signatures by pivot, and compare each with its pivots."""
    texts = docs.select(doc_id(), sanitize_text()).filter("doc_id IS NOT NULL")
    pivot_assignments = _select_pivots(
        scratch.keep(_find_shared_signatures(texts, options)), classes, scratch
    )

    shingles_udf = make_arrow_udf(
        docs.sparkSession,
        partial(shingle_sets, width=options.shingle_words),
        "array<long>",
    )
    roles = pivot_assignments.selectExpr(
        "stack(2, pivot, true, doc_id, false) AS (doc_id, is_pivot)"
    )
    candidate_ids = scratch.lookup(
        roles.groupBy("doc_id").agg(bool_or("is_pivot").alias("is_pivot"))
    )
    sets = (
        texts.join(candidate_ids, "doc_id")
        .distinct()
        .select("doc_id", "is_pivot", shingles_udf("text").alias("shingles"))
    )
    sets = scratch.keep(sets.withColumn("set_hash", xxhash64("shingles")))

    # A pivot id with multiple texts gets a separate group for each distinct shingle set.
    pivots = sets.filter("is_pivot").selectExpr(
        "doc_id AS pivot",
        "xxhash64(doc_id, set_hash) AS circle",
        "shingles AS pivot_shingles",
    )
    members = (
        pivot_assignments.join(sets, "doc_id")
        .join(pivots, "pivot")
        .selectExpr(
            "circle",
            "pivot",
            "doc_id",
            "set_hash",
            "bigint(size(shingles)) AS size",
            "bigint(size(pivot_shingles)) AS pivot_size",
            "array_except(shingles, pivot_shingles) AS extra",
        )
    )
    matches_pivot = options.scheme.similar(
        col("size") - size("extra"), col("pivot_size") + size("extra")
    )
    members = scratch.keep(members.withColumn("like_pivot", matches_pivot))
    return PivotGroups(
        sets.drop("is_pivot"), members, options.scheme, options.block_shingles, scratch
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
