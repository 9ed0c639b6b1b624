"""Compare the candidate sets that share a pivot (a pivot group, keyed by ``circle``) in tiles of bounded size.

A pivot group may hold much of the corpus, so a naive all-pairs comparison is avoided. Overlap bounds prune members
that cannot match, and a large, already connected component (keyed by ``party``) is never compared with itself.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from tablewake.llm.arrays import (
    flatten_lists,
    in_duplicate_run,
    run_indices,
    run_starts,
)
from tablewake.llm.components import local_components
from tablewake.llm.partenum import PartEnum
from tablewake.llm.runtime import Scratch

_EDGE_SCHEMA = "left_id long, right_id long"
# Each set counts as at least this many shingles when sizing blocks, which also bounds the row count of a tile.
_MIN_WEIGHT = 256
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class PivotGroups:
    """Shingle sets grouped by pivot. ``sets`` has the columns ``doc_id``, ``set_hash`` and ``shingles``.

    ``members`` has one row per group (``circle``) and member set, with ``pivot``, ``doc_id``, ``set_hash``, ``size``,
    ``extra`` (the shingles not in the pivot) and ``like_pivot`` (whether the set is similar to the pivot).
    """

    sets: DataFrame
    members: DataFrame
    scheme: PartEnum
    block_shingles: int
    scratch: Scratch

    def pivot_links(self) -> DataFrame:
        return self.members.filter("like_pivot").selectExpr(
            "pivot AS left_id", "doc_id AS right_id"
        )

    def candidates(self, settled: Column) -> DataFrame:
        """Return the members that could match another, skipping groups where every member is ``settled``.

        ``inside`` counts the shingles a member shares with the pivot, and ``outside`` is an upper bound on the
        remaining shingles it can share with another member.
        """
        groups_df = self.members.groupBy("circle").agg(
            ((count("*") > 1) & ~bool_and(settled)).alias("is_open"),
            F.min("size").alias("smallest"),
            self._n_blocks(),
        )
        members_df = self.members.join(
            self.scratch.lookup(groups_df.filter("is_open")), "circle"
        )
        extra_shingles_df = members_df.filter("n_blocks > 1").select(
            "circle", "set_hash", explode("extra").alias("shingle")
        )
        shingle_counts_df = extra_shingles_df.groupBy("circle", "shingle").agg(
            F.min("set_hash").alias("set_hash"), count("*").alias("n")
        )
        unique_counts_df = (
            shingle_counts_df.filter("n = 1")
            .groupBy("circle", "set_hash")
            .agg(count("*").alias("n_private"))
        )

        overlap_cols = {
            "inside": col("size") - size("extra"),
            "outside": size("extra") - zeroifnull("n_private"),
        }
        overlap_df = members_df.join(
            unique_counts_df, ["circle", "set_hash"], "left"
        ).withColumns(overlap_cols)
        candidates_df = overlap_df.filter(
            self._could_link(col("inside") + col("outside"))
        )
        return self.scratch.lookup(
            candidates_df.select(
                "circle", "doc_id", "set_hash", "size", *overlap_cols, "n_blocks"
            )
        )

    def links_within_blocks(self, candidates_df: DataFrame) -> DataFrame:
        """Return edges connecting similar sets within each block. This fully resolves single-block groups."""
        block = pmod("set_hash", "n_blocks")
        blocks_df = self.sets.join(candidates_df, ["doc_id", "set_hash"]).withColumns(
            {"block": block, "other": block}
        )
        return self._compared(blocks_df, every_link=False)

    def links_across_components(self, candidates_df: DataFrame) -> DataFrame:
        """Return edges connecting the remaining similar sets, given each candidate's current ``component``."""
        candidates_df = self.scratch.keep(candidates_df)
        large_components_df = (
            candidates_df.groupBy("circle", "component")
            .agg(self._n_blocks())
            .filter("n_blocks > 1")
        )
        subgroups_df = self.scratch.lookup(
            large_components_df.select(
                "circle", "component", col("component").alias("leader")
            )
        )
        labeled_df = self.scratch.lookup(
            candidates_df.join(subgroups_df, ["circle", "component"], "left")
        )
        return self._compared(self._paired(labeled_df), every_link=False)

    def all_links(self, candidates_df: DataFrame) -> DataFrame:
        return self._compared(
            self._paired(candidates_df.withColumn("leader", lit(None).cast("long"))),
            every_link=True,
        )

    def _n_blocks(self) -> Column:
        return ceil(
            F.sum(greatest("size", lit(_MIN_WEIGHT))) / self.block_shingles
        ).alias("n_blocks")

    def _could_link(self, max_overlap: Column) -> Column:
        """Check whether a set of ``size`` shingles could be similar to one with at least ``smallest`` shingles."""
        return self.scheme.similar(
            max_overlap, col("size") + greatest("smallest", max_overlap) - max_overlap
        )

    def _paired(self, candidates_df: DataFrame) -> DataFrame:
        """Assign each set to a ``block`` and replicate it for every ``other`` block of the subgroups it could match.

        Candidates with the same ``leader`` form a subgroup (``party``). Those with a null leader form one more,
        which is the only subgroup compared with itself.
        """
        candidates_df = candidates_df.drop("n_blocks").withColumn(
            "party", xxhash64("leader")
        )
        bound_exprs = map(
            expr,
            (
                "min(size) smallest",
                "max(inside) most_inside",
                "max(outside) most_outside",
            ),
        )
        subgroups_df = self.scratch.lookup(
            candidates_df.groupBy("circle", "party").agg(self._n_blocks(), *bound_exprs)
        )

        sets_df = self.sets.join(candidates_df, ["doc_id", "set_hash"])
        sets_df = sets_df.join(
            subgroups_df.selectExpr("circle", "party", "n_blocks AS n_own"),
            ["circle", "party"],
        )
        pairs_df = sets_df.join(
            subgroups_df.withColumnRenamed("party", "other_party"), "circle"
        )
        max_overlap = least("inside", "most_inside") + least("outside", "most_outside")
        pairs_df = pairs_df.filter("leader IS NULL OR party != other_party").filter(
            self._could_link(max_overlap)
        )
        return pairs_df.withColumn(
            "number", expr("explode(sequence(0L, n_blocks - 1))")
        ).withColumns(
            {
                "block": xxhash64("party", pmod("set_hash", "n_own")),
                "other": xxhash64("other_party", "number"),
            }
        )

    def _compared(self, blocks_df: DataFrame, every_link: bool) -> DataFrame:
        scheme = self.scheme

        def compare(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, scheme, every_link)

        tile_keys = {
            "low_block": least("block", "other"),
            "high_block": greatest("block", "other"),
        }
        tiles_df = blocks_df.withColumns(tile_keys).select(
            "circle", *tile_keys, "block", "doc_id", "shingles"
        )
        return tiles_df.groupBy("circle", *tile_keys).applyInArrow(
            compare, _EDGE_SCHEMA
        )


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every pair of ``left`` and ``right`` rows using matrix multiplication."""
    elements, sizes = flatten_lists(sets)
    order = np.argsort(elements)
    is_start = run_starts(elements[order])
    is_duplicate = in_duplicate_run(is_start)
    row = run_indices(sizes)[order][is_duplicate]
    column = np.cumsum(is_start[is_duplicate]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(column // _MATRIX_COLUMNS)), len(column)]
    ):
        incidence = np.zeros(
            (len(sizes), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - column[start]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _compare_tile(tile: pa.Table, scheme: PartEnum, every_link: bool) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    block = tile["block"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    sizes = flatten_lists(sets)[1]
    overlaps = _intersection_sizes(sets, left, right)
    left_matches, right_matches = np.nonzero(
        scheme.similar(overlaps, sizes[left, None] + sizes[right] - overlaps)
    )
    left = left[left_matches]
    right = right[right_matches]
    if not every_link:
        left = local_components(left, right, len(ids))
        right = np.arange(len(ids))
    return pa.table(
        {"left_id": ids[left[left != right]], "right_id": ids[right[left != right]]}
    )
