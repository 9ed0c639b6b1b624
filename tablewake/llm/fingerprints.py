"""Bottom-k sketches: the k smallest shingle hashes of a text, which are a uniform sample of its shingles.

A sketch is an ascending ``array<long>``. A sketch with fewer than k hashes contains the whole set and gives exact
estimates. Otherwise the standard error is about 1/sqrt(k) relative to a count, and at most half that for a ratio.
Sketches that are merged or compared must have been built with the same k. A null sketch gives a null estimate.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    lpad,
    pmod,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from tablewake.functions.columns import column, struct_of
from tablewake.llm.documents import let, sanitize_text
from tablewake.llm.runtime import make_arrow_udf
from tablewake.llm.shingles import SHINGLE_WORDS, shingle_sets
from tablewake.session import get_parallelism

SKETCH_SIZE = 128
_MAX_HASH = 2**63 - 1
# For rank limits up to this threshold, Spark applies the limit within each task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_sketch(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a bottom-k sketch of each row's full text, without a shuffle.

    Identical texts get identical sketches, and a text that is null or has no words gets an empty one. All rows are
    preserved, including duplicates, and only ``text_col`` is read. An existing ``output_col`` is overwritten.
    """
    if k < 2:
        raise ValueError("a sketch needs at least two hashes")

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pc.list_slice(shingle_sets(texts, shingle_words), 0, k)

    return docs.withColumn(
        output_col,
        make_arrow_udf(docs.sparkSession, compute_sketches, "array<long>")(
            sanitize_text(text_col)
        ),
    )


def merge_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge each group's sketches into a sketch of the union of their shingles. Null keys also form a group.

    Text chunks that overlap by one word less than a shingle merge into exactly the sketch of the full text. Null
    and duplicate sketches have no effect. Each task keeps k hashes per group, so groups may be of any size.
    """
    hashes = df.select(
        struct_of(group_cols).alias("key"),
        explode_outer(column(sketch_col)).alias("hash"),
    ).distinct()
    if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        hashes = _bottom_k(
            hashes, k, "key", pmod("hash", lit(get_parallelism(df.sparkSession)))
        )
    merged = (
        _bottom_k(hashes, k, "key")
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("hashes"))
    )
    return merged.select("key.*", col("hashes").alias(sketch_col))


def _bottom_k(hashes: DataFrame, k: int, *partition_cols: Column | str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("hash"))
    )
    return hashes.withColumn("rank", rank).filter(col("rank") <= k).drop("rank")


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """Return the hash value up to which the sketch contains every hash of its set."""
    return coalesce(get(sketch, k - 1), lit(_MAX_HASH))


def _compare_sketches(
    a: Column, b: Column, k: int, estimator: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``estimator`` to the sizes of ``a``, ``b`` and their intersection, up to the lower sketch threshold."""

    def estimate_at_threshold(threshold: Column) -> Column:
        n_a, n_b = (
            size(F.filter(sketch, lambda value: value <= threshold))
            for sketch in (a, b)
        )
        return estimator(n_a, n_b, size(array_intersect(a, b)))

    return when(
        a.isNotNull() & b.isNotNull(),
        let(
            least(_sketch_threshold(a, k), _sketch_threshold(b, k)),
            estimate_at_threshold,
        ),
    )


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketches. Returns 1 if both are empty."""

    def intersection_over_union(n_a: Column, n_b: Column, n_shared: Column) -> Column:
        return let(
            n_shared,
            lambda overlap: coalesce(
                try_divide(overlap, n_a + n_b - overlap), lit(1.0)
            ),
        )

    return _compare_sketches(a, b, k, intersection_over_union)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``a`` that are also in ``b``.

    Returns 1 if ``a`` is empty, and null if the set of ``b`` is so much larger that its sketch threshold is below
    every hash in ``a``.
    """
    return _compare_sketches(
        a,
        b,
        k,
        lambda n_a, _, n_shared: when(size(a) == 0, 1.0).otherwise(
            try_divide(n_shared, n_a)
        ),
    )


def estimate_cardinality(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality from the fraction of the hash range covered by its k smallest hashes."""
    range_fraction = _sketch_threshold(sketch, k) / 2.0**64 + 0.5
    return when(array_size(sketch) >= k, (k - 1) / range_fraction).otherwise(
        array_size(sketch)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
