"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Point every ``b`` of a node ``a``, and the node itself, at the smallest of them."""
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
    return pairs.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node of ``links``, which has the columns ``a`` and ``b``.

    The component is named after its smallest node. Both steps keep the graph connected and move links towards the
    smallest node; when nothing changes, each component is a star around it. A node with many links is reduced
    to its minimum before it is shuffled, and no neighbourhood is held in one place. Links to itself and null ends
    are ignored; no links give no rows.
    """
    edges = stored(links.select("a", "b").filter("a != b").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).filter("a != b")
        # Now every link leads from the larger node to the smaller.
        small = _to_smallest(large)
        moved = small.select(F.col("b").alias("a"), F.col("to").alias("b")).unionByName(
            small.select("a", F.col("to").alias("b"))
        )
        edges = stored(moved.filter("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
