"""Connected components of a link table that no single task or the driver ever holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.plans.common import materialize


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: point the neighbours of each node at the smallest node among them.

    With ``larger_only`` the neighbours above the node are re-pointed, else the
    node itself and its neighbours below.
    """
    if larger_only:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = near.join(lowest, "a").select(F.col("a").alias("node"), "b", "low")
    if larger_only:
        moved = moved.where("b > node").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; the component is its smallest node.

    ``links`` has the columns ``a`` and ``b`` in any order; repeated links,
    links of a node to itself and links with a null end are ignored.  Each
    round shortens every path by about half, and its result is kept in the
    shared checkpoint folder.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if not now[0] or now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
        links = materialize(_towards_smallest(_towards_smallest(links, True), False))
