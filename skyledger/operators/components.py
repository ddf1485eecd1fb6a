"""Connected components using alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each pass shortens
paths by a constant factor and never adds edges, so even long chains converge in a few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from skyledger.operators.joins import skew_aware_join
from skyledger.session import ScratchScope, materialize


def with_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the minimum ``key`` in the node's connected component) and ``component_size``.

    ``edges`` must have two columns of node keys. An isolated node forms its own component.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    with ScratchScope(keep_latest=True) as scratch:
        parent_edges = materialize(
            directed_edges.filter(col("child") != col("parent")).distinct()
        )
        while not _is_star_forest(parent_edges):
            parent_edges = materialize(_small_star(_large_star(parent_edges)))
            scratch.release_earlier()
    roots = parent_edges.select(
        col("child").alias(key), col("parent").alias("component")
    )
    sizes = roots.groupBy("component").agg((count("*") + 1).alias("component_size"))
    labelled = skew_aware_join(nodes, roots, [key], "left").withColumn(
        "component", coalesce("component", key)
    )
    return skew_aware_join(labelled, sizes, ["component"], "left").fillna(
        1, "component_size"
    )


def star_edges(df: DataFrame, key: str, group_by: list[str]) -> DataFrame:
    """Connect each row to its group's minimum ``key``, producing one edge per row instead of one per pair."""
    centres = df.groupBy(*group_by).agg(F.min(key).alias("centre"))
    return skew_aware_join(df, centres, group_by, nulls_match=True).select(
        key, "centre"
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = skew_aware_join(edges, grandparents, ["parent"], "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = skew_aware_join(edges, _min_parents(edges), ["child"])
    child = when(col("parent") == col("least"), col("child")).otherwise(col("parent"))
    return joined.select(child.alias("child"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("as_child").alias("parents"), F.max("as_parent").alias("is_parent")
    )
    return node_stats.filter(col("parents") + col("is_parent") > 1).count() == 0
