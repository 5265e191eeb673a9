"""Per-quarter, per-region revenue kept up to date as orders are stored.

Reads the files of the stored orders as a stream (each order is in exactly one
of them, see ``furrow.streaming.ingest``), joins the stored suppliers for the
region, and keeps a running ``sum`` and ``count`` per (quarter, region) in
Spark's checkpointed state store.  There is no watermark: a line dated in an
old quarter updates that quarter whenever it arrives.  The state holds one row
per (quarter, region), so it stays small however many orders stream through.
When a load has replaced the orders table, counting starts anew on its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.reports import region_quarter_revenue
from furrow.sources.store import SCHEMAS, Store
from furrow.streaming.ingest import BatchFunction

REGION_REVENUE = "region_revenue_live"


def track_region_revenue(
    spark: SparkSession,
    store: Store,
    checkpoint: str,
    files_per_trigger: int = 1000,
    wrap: Callable[[BatchFunction], BatchFunction] | None = None,
) -> DataFrame:
    """Run the revenue stream over everything stored so far; returns the current result."""
    # Only committed folders are read. The first is new after every load that replaces the table.
    first, *_ = names = [folder.rsplit("/", 1)[1] for folder in store.folders("orders")]
    stream = spark.readStream.schema(SCHEMAS["orders"]).option("maxFilesPerTrigger", files_per_trigger)
    orders = stream.parquet(f"{store.root}/orders/{{{','.join(names)}}}").join(store.read("suppliers").select("supplier_id", "region"), "supplier_id")

    def write(result: DataFrame, epoch: int) -> None:
        store.replace(REGION_REVENUE, result)

    query = (
        region_quarter_revenue(orders)
        .writeStream.queryName("region_revenue")
        .outputMode("complete")
        .foreachBatch(wrap(write) if wrap else write)
        .option("checkpointLocation", f"{checkpoint}/{first}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(store.path(REGION_REVENUE)).select("quarter", "region", "revenue", "order_count")
