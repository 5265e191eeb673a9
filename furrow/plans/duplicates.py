"""Farms that are probably registered under several supplier ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.groups import linked_groups


def plain_text(col: str) -> Column:
    """Letters and digits of any script in lower case; both forms of the Greek small sigma count as one."""
    return F.regexp_replace(F.translate(F.lower(col), "ς", "σ"), r"[^\p{L}\p{Nd}]", "")


#: What a name shares with each name one letter away: the name with a letter left open is shared by names that differ
#: there, and the name without a letter is the other name itself.  Only an ``own`` form makes a link.
_FORMS = r"""
CASE WHEN at = 0 THEN array(struct(name AS form, true AS own))
     WHEN substring(name, at, 1) RLIKE '\\p{L}' THEN array(
       struct(concat(left(name, at - 1), '*', substring(name, at + 1)) AS form, true AS own),
       struct(concat(left(name, at - 1), substring(name, at + 1)) AS form, false AS own))
END"""


def duplicate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Suppliers of one region whose names are equal or one letter apart, directly or through others.

    Names are compared by ``plain_text``.  A differing digit keeps them apart,
    and a name without letters and digits is like no other.  Names never meet
    in pairs: each is looked up by the forms that it shares with its
    neighbours, and the names that share one are at most as many as there are
    letters and places for them.
    """
    rows = suppliers.withColumns({"area": plain_text("region"), "name": plain_text("farm_name")}).filter("name != ''")
    names = rows.groupBy("area", "name").agg(F.min("supplier_id").alias("node"))
    places = names.withColumn("at", F.expr("explode(sequence(0, char_length(name)))"))
    forms = places.select("area", "node", F.expr(f"inline({_FORMS})"))
    shared = forms.groupBy("area", "form").agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"), F.bool_or("own").alias("own"))
    close = shared.filter("own AND size(nodes) > 1").select("a", F.explode("nodes").alias("b"))
    equal = rows.join(names, ["area", "name"]).selectExpr("node AS a", "supplier_id AS b")
    groups = linked_groups(close.unionByName(equal))
    return groups.join(suppliers, F.col("node") == F.col("supplier_id")).select("group_id", "supplier_id", "farm_name", "region")
