"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from tablewake.llm.runtime import Scratch


def _min_parents(edges_df: DataFrame, key_alias: str, scratch: Scratch) -> DataFrame:
    return scratch.lookup(
        edges_df.groupBy(col("node").alias(key_alias)).agg(
            F.min("parent").alias("lowest")
        )
    )


def _large_star(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined_df = edges_df.join(
        _min_parents(edges_df, "parent", scratch), "parent", "left"
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        edges_df.join(_min_parents(edges_df, "node", scratch), "node")
        .select(child, "lowest")
        .toDF("node", "parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    return (
        roles_df.groupBy("node")
        .agg(expr("sum(is_child) + max(is_parent) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def connected_components(pairs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable id), given a two-column edge list.

    The smallest node of each component is omitted. Iterations use only min aggregations and joins, so no task
    holds all neighbours of a node. The iteration count is logarithmic in the length of the longest path.
    """
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("parent"),
    )
    edges_df = scratch.keep(edges_df.filter("node != parent").distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.keep(
            _small_star(_large_star(edges_df, scratch), scratch).distinct()
        )
    return edges_df.toDF("node", "component")


def local_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in a task with its smallest reachable node, so the task need not emit every edge."""
    labels = np.arange(n_nodes)
    while (is_cross_edge := labels[left] != labels[right]).any():
        left = labels[left[is_cross_edge]]
        right = labels[right[is_cross_edge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels
