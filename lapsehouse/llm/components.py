"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsehouse.operators.materialize import materialize


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Connect each node's neighbours to the least node among them and itself.

    ``larger_only`` moves the neighbours above the node and else those below it,
    with the node itself. Alternating the two leaves one star for each component.
    """
    if larger_only:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    else:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = near.join(least, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = moved.select(F.col("m").alias("a"), F.col("v").alias("b")).union(
            least.select(F.col("m").alias("a"), F.col("u").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``edges(a, b)`` but the least of each component.

    ``component_id`` is the least node that can be reached. A node left out of
    the result, or without edges, is its own component. Hubs are safe: a node's
    neighbours are only ever reduced to their minimum, never gathered.
    """
    stars = materialize(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        parents = stars.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("n"))
        chained = parents.join(stars.select(F.col("a").alias("node")), "node", "left_semi")
        tangled = parents.where("n > 1").union(chained)
        if tangled.isEmpty():
            return stars.select(F.col("b").alias("node"), F.col("a").alias("component_id"))
        stars = materialize(_hang_on_least(_hang_on_least(stars, True), False))
