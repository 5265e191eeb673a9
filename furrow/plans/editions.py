"""Monthly editions of the performance report, each as the buyer would have seen it after that month's deliveries.

All editions come from one pass over the feeds.  An order line counts from the
delivery in which both the line and its supplier have arrived.  It stops to
count when an earlier line of the same order, which had waited for its
supplier, begins to.  So each line has one interval of editions, and an
edition's revenue is the running sum of what begins and ends up to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.quarters import quarter_bounds
from furrow.operators.conform import typed_feed
from furrow.plans import accepted as acc
from furrow.plans.reference_sql import percent_sql, quarter_window, statement
from furrow.plans.reports import REGIONAL_PERFORMANCE_COLUMNS, in_quarter, targets_for, with_percent
from furrow.sources.feeds import ORDERS, SUPPLIERS, TARGETS, Feeds
from furrow.sources.store import Store

EDITIONS = "performance_editions"
#: Which editions were published: one row per quarter and delivery, also for editions without rows.
PUBLISHED = "published_editions"


def order_intervals(feeds: Feeds) -> DataFrame:
    """Each order line that ever counts, with the first delivery ``since`` and the first ``until`` which it doesn't.

    ``until`` is null for lines that still count.  Has region, order_date and total_price.
    """
    suppliers = acc.supplier_winners(feeds).select("supplier_id", "region", F.col("batch_no").alias("registered"))
    lines = typed_feed(feeds[ORDERS], ORDERS).filter("valid").join(suppliers, "supplier_id")
    lines = lines.withColumn("since", F.greatest("batch_no", "registered"))
    # Of the lines that begin to count together, the first to arrive wins; few are left for each order.
    first = F.min(F.struct("batch_no", "line_no", "region", "order_date", "total_price")).alias("line")
    starts = lines.groupBy("order_id", "since").agg(first)
    earlier = Window.partitionBy("order_id").orderBy("line.batch_no", "line.line_no").rowsBetween(Window.unboundedPreceding, -1)
    ended = starts.withColumn("until", F.min("since").over(earlier))
    return ended.filter("until IS NULL OR until > since").select("since", "until", "line.region", "line.order_date", "line.total_price")


def deliveries(feeds: Feeds) -> list[int]:
    """Numbers of all deliveries of suppliers, orders or targets, in order."""
    numbers = reduce(DataFrame.union, [feeds[n].select("batch_no") for n in (SUPPLIERS, ORDERS, TARGETS)])
    return sorted(r[0] for r in numbers.distinct().collect())


def report_editions(feeds: Feeds, quarter: str, editions: list[int]) -> DataFrame:
    """The performance report of ``quarter`` after each of the deliveries ``editions``, tagged with ``batch_no``."""
    quarter_bounds(quarter)
    orders = in_quarter(order_intervals(feeds), quarter)
    begun = orders.groupBy("region", F.col("since").alias("batch_no")).agg(F.sum("total_price").alias("revenue"), F.count("*").alias("n"))
    ended = orders.filter("until IS NOT NULL").groupBy("region", F.col("until").alias("batch_no"))
    ended = ended.agg((-F.sum("total_price")).alias("revenue"), (-F.count("*")).alias("n"))

    later = F.filter(F.lit(editions).cast("array<int>"), lambda b: b >= F.col("batch_no"))
    targets = targets_for(acc.target_winners(feeds), quarter).select("region", "target_amount", F.explode(later).alias("batch_no"))
    asked = targets.select("region", "batch_no", F.lit(0).alias("revenue"), F.lit(0).alias("n"))
    changes = begun.union(ended).union(asked).groupBy("region", "batch_no").agg(F.sum("revenue").alias("revenue"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("region").orderBy("batch_no")
    totals = changes.select("region", "batch_no", F.sum("revenue").over(so_far).cast("decimal(22,2)").alias("actual_revenue"), F.sum("n").over(so_far).alias("n"))
    return with_percent(totals.filter("n > 0"), targets, ["region", "batch_no"]).select("batch_no", *REGIONAL_PERFORMANCE_COLUMNS)


def publish_editions(store: Store, feeds: Feeds, quarter: str) -> DataFrame:
    """Store the editions of ``quarter`` that deliveries since the last call have made; returns all of them.

    Published editions are never written again.
    """
    published = set()
    if store.exists(PUBLISHED):
        published = {r[0] for r in store.read(PUBLISHED).filter(F.col("quarter") == quarter).select("batch_no").collect()}
    new = [b for b in deliveries(feeds) if b not in published]
    with store.one_commit():
        store.create_if_missing(EDITIONS)
        if new:
            store.append(EDITIONS, report_editions(feeds, quarter, new).withColumn("quarter", F.lit(quarter)))
            store.append(PUBLISHED, store.spark.createDataFrame([(quarter, b) for b in new], "quarter string, batch_no int"))
    return store.read(EDITIONS).filter(F.col("quarter") == quarter).drop("quarter")


# Reference statement (DuckDB): every edition worked out from the lines up to it, used by the tests.
_ACTUAL = "CAST(sum(o.total_price) AS DECIMAL(22,2))"
MONTHLY_REPORT_EDITIONS_SQL = statement(
    f""", editions AS (
  SELECT DISTINCT batch_no AS edition FROM (SELECT batch_no FROM farm_registry UNION ALL SELECT batch_no FROM order_feed UNION ALL SELECT batch_no FROM target_feed)),
known AS (
  SELECT e.edition, o.order_id, o.order_date, o.total_price, s.region FROM editions e
  JOIN typed_orders o ON o.valid AND o.batch_no <= e.edition
  JOIN sup s ON s.supplier_id = o.supplier_id AND s.batch_no <= e.edition
  QUALIFY row_number() OVER (PARTITION BY e.edition, o.order_id ORDER BY o.batch_no, o.line_no) = 1)
SELECT o.edition AS batch_no, o.region, {_ACTUAL} AS actual_revenue, t.target_amount, {percent_sql(_ACTUAL, 't.target_amount')} AS percent_of_target
FROM known o JOIN tgt t ON t.region = o.region AND t.quarter = '2025-Q4' AND t.batch_no <= o.edition
WHERE {quarter_window('2025-Q4')} GROUP BY o.edition, o.region, t.target_amount"""
)
