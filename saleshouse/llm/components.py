"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleshouse.llm.storage import Scratch


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node it knows.

    ``edges`` hold each link once, ``a`` above ``b``.  With ``larger_only`` a
    node moves its larger neighbours, otherwise itself and its smaller ones.
    """
    links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = smallest.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns node, root: every linked node with the smallest node it can reach.

    ``edges`` has the columns a and b of any sortable type; direction, repeats
    and loops don't matter, and links with NULL are none.  In turns, nodes hand
    their larger and then their smaller neighbours to the smallest node they
    know, until every component is a star.  The number of turns grows with the
    logarithm of a component's width.  Each turn is stored and counted; links
    never come to the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen, turn = scratch.save(links.where("a > b").distinct(), "links-0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, turn = state, turn + 1
        stars = _towards_smallest(_towards_smallest(current, larger_only=True), larger_only=False)
        current = scratch.save(stars, f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
