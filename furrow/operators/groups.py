"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import saved


def linked_groups(links: DataFrame) -> DataFrame:
    """One row (``node``, ``group_id``) per node of ``links``, which has the columns ``a`` and ``b``.

    A group is named after its smallest node.  In each pass every group joins
    the smallest group next to it, and at once the one which that joins, so a
    long chain needs few passes.  Links are spread by node and reduced in
    every task before they are shuffled.
    """
    there, back = links.selectExpr("a AS node", "b AS other"), links.selectExpr("b AS node", "a AS other")
    both = saved(there.unionByName(back).filter("node != other").distinct())
    groups = both.groupBy("node").agg(F.least("node", F.min("other")).alias("group_id"))
    while True:
        groups = saved(groups)
        near = both.join(groups.selectExpr("node AS other", "group_id AS near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        joins = groups.join(near, "node").groupBy("group_id").agg(F.least("group_id", F.min("near")).alias("next"))
        joins = saved(joins)
        if joins.filter("next != group_id").isEmpty():
            return groups
        # A group that has no members of its own any more has moved on as a node.
        further = groups.selectExpr("node AS next", "group_id AS moved").join(joins.selectExpr("group_id AS moved", "next AS top"), "moved")
        moves = joins.join(further, "next").select("group_id", F.least("next", "top").alias("to"))
        groups = groups.join(moves, "group_id").selectExpr("node", "to AS group_id")
