"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from emberfit.operators.joins import join_salted
from emberfit.workspace import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into ``roots`` in place, within a task. ``roots`` maps each node to its component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbor, if it has a smaller one."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_salted(edges, min_roots, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_salted(edges, min_roots, ["node"])
        .select(src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    Component roots have no output row. The edge count never grows, and neighbors are reduced to their minimum rather
    than collected, so a high-degree node costs one partial aggregate per task. Joins on its edges are salted.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges
