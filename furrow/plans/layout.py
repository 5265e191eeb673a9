"""Stored layouts that make quarterly reports cheap.

* Orders partitioned by calendar quarter: a one-quarter report filters on the
  partition column and reads only that quarter's folder.
* Revenue per supplier and quarter: both quarterly reports can be derived
  from this small aggregate for any quarter, without touching order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.quarters import quarter_label
from furrow.plans.reference_sql import statement
from furrow.plans.reports import supplier_quarter_revenue
from furrow.sources.store import Store

ORDERS_BY_QUARTER = "orders_by_quarter"
SUPPLIER_QUARTER_REVENUE = "supplier_quarter_revenue"


def write_orders_by_quarter(store: Store, orders: DataFrame) -> None:
    with_q = orders.withColumn("quarter", quarter_label(F.col("order_date")))
    # Ranges of (quarter, order_id): few files for each quarter, and several tasks for a large one.
    store.replace(ORDERS_BY_QUARTER, with_q.repartitionByRange("quarter", "order_id"), partition_by=["quarter"])


def read_quarter(store: Store, quarter: str) -> DataFrame:
    """One quarter of the partitioned orders; the filter prunes every other folder."""
    return store.spark.read.parquet(store.path(ORDERS_BY_QUARTER)).filter(F.col("quarter") == quarter)


def quarter_partitions(store: Store) -> DataFrame:
    stored = store.spark.read.parquet(store.path(ORDERS_BY_QUARTER))
    return stored.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def write_supplier_quarter_revenue(store: Store, order_facts: DataFrame) -> DataFrame:
    store.replace(SUPPLIER_QUARTER_REVENUE, supplier_quarter_revenue(order_facts))
    return store.spark.read.parquet(store.path(SUPPLIER_QUARTER_REVENUE))


# Reference statements (DuckDB) of the stored layouts' contents, used by the tests.
ORDERS_BY_QUARTER_LAYOUT_SQL = statement(
    """SELECT quarter, count(*) AS order_count, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM ordq GROUP BY quarter"""
)
SUPPLIER_QUARTER_REVENUE_SQL = statement(
    """SELECT supplier_id, quarter, region, farm_name, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS order_count
FROM ordq GROUP BY supplier_id, quarter, region, farm_name"""
)
