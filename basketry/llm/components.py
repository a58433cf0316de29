"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import saved


def _point_to_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it.

    ``upwards`` moves the neighbours above a node (a large star), otherwise those
    below it and the node itself (a small star).  Both keep the components.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if upwards else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if upwards:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b): the least node it is connected with.

    Alternates large and small stars until nothing moves, which takes a number
    of rounds that grows with the logarithm of the input, and never holds a
    component in one place.
    """
    current = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
        current = saved(_point_to_least(_point_to_least(current, True), False), "links")
