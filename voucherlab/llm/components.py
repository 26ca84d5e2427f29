"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlab.llm.tables import staged


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    roots = _smallest_neighbour(both).select("a", F.least("a", "root").alias("root"))
    return both.where("b > a").join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    roots = _smallest_neighbour(edges)
    moved = edges.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(roots.select("a", F.col("root").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two columns of comparable keys; rows with a null and loops are
    ignored, order and repetition do not matter. Returns ``node`` and
    ``component``, the smallest node that can be reached. Each round is written
    to the shared workspace; neither nodes nor components pass through the driver.
    """
    a, b = edges.columns
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        stars = staged(stars, "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = state
        stars = _small_star(_large_star(stars).distinct()).distinct()
