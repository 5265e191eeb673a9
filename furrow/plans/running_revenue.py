"""Revenue per supplier and quarter, kept up to date as deliveries add to the stored orders.

Every load adds its new orders in a folder of its own, which never changes afterwards.  ``quarter_revenue`` holds the
sums of each such folder as a part of the same name, so an update reads only orders that came since the last one, and
drops the sums of folders that a later load replaced.  It makes no difference which load or stream stored the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.quarters import quarter_label
from furrow.sources.store import Store

QUARTER_REVENUE = "quarter_revenue"


def update_revenue(store: Store) -> list[str]:
    """Bring the revenue table in line with the stored orders; returns the order folders that were read."""
    folders = {folder.rsplit("/", 1)[1]: folder for folder in store.folders("orders")}
    new = sorted(folders.keys() - store.part_names(QUARTER_REVENUE))
    with store.one_commit():
        store.keep_parts(QUARTER_REVENUE, set(folders))
        for name in new:
            orders = store.spark.read.parquet(folders[name])
            sums = orders.groupBy("supplier_id", quarter_label(F.col("order_date")).alias("quarter")).agg(
                F.sum("total_price").alias("total_revenue"), F.count(F.lit(1)).alias("order_count")
            )
            store.write_part(QUARTER_REVENUE, name, sums)
    return [folders[name] for name in new]


def supplier_revenue(store: Store, quarter: str | None = None) -> DataFrame:
    """Revenue and orders of each supplier by quarter, or in one, without reading the stored orders."""
    sums = store.read(QUARTER_REVENUE)
    sums = sums if quarter is None else sums.filter(F.col("quarter") == quarter)
    totals = sums.groupBy("supplier_id", "quarter").agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"), F.sum("order_count").alias("order_count")
    )
    named = totals.join(store.read("suppliers"), "supplier_id")
    return named.select("supplier_id", "quarter", "region", "farm_name", "total_revenue", "order_count")
