"""Reviews of suppliers across the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.quarters import quarter_bounds, quarter_label
from furrow.operators.ranking import rank_within
from furrow.plans.reference_sql import statement
from furrow.plans.reports import in_period, in_quarter
from furrow.sources.store import Store

ACTIVITY = "supplier_activity"
#: Sketches of 2^14 registers estimate a distinct count with a standard error of 0.8 %.
SKETCH_BITS = 14


def supplier_scorecard(suppliers: DataFrame, orders: DataFrame, harvests: DataFrame, certifications: DataFrame, quarter: str) -> DataFrame:
    """One row per supplier: revenue, orders, rank in its region, harvested kilograms and certification in ``quarter``.

    Orders, harvests and certificates are put one below the other and summed together once, so that several of one
    kind never multiply those of another.  Suppliers without orders have no rank.
    """
    start, end = quarter_bounds(quarter)
    held = certifications.filter(F.col("issue_date") <= F.lit(end)).filter(F.col("valid_until").isNull() | (F.col("valid_until") >= F.lit(end)))
    facts = [
        in_quarter(orders, quarter).select("supplier_id", "total_price", F.lit(1).alias("orders")),
        in_period(harvests, "harvest_date", start, end).select("supplier_id", "quantity_kg"),
        held.select("supplier_id", F.lit(True).alias("certified")),
    ]
    activity = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).groupBy("supplier_id")
    sums = activity.agg(
        F.sum("total_price").alias("total_revenue"),
        F.count("orders").alias("order_count"),
        F.sum("quantity_kg").cast("decimal(20,2)").alias("harvested_kg"),
        F.bool_or("certified").alias("certified"),
    )
    all_suppliers = suppliers.join(sums, "supplier_id", "left").fillna(0, ["order_count"]).fillna(False, ["certified"])
    zero = {c: F.coalesce(c, F.lit(0).cast(all_suppliers.schema[c].dataType)) for c in ("total_revenue", "harvested_kg")}
    all_suppliers = all_suppliers.withColumns(zero)
    # Suppliers without orders rank in a group of their own, which is then dropped.
    ranked = rank_within(all_suppliers.withColumn("active", F.col("order_count") > 0), ["region", "active"], "total_revenue", rank_col="place")
    return ranked.select(
        "supplier_id", "farm_name", "region", "total_revenue", "order_count", F.when(F.col("active"), F.col("place")).alias("regional_rank"), "harvested_kg", "certified"
    )


def store_activity(store: Store, order_facts: DataFrame) -> None:
    """Store one sketch of the active suppliers per quarter and region."""
    sketch = F.hll_sketch_agg("supplier_id", SKETCH_BITS).alias("suppliers")
    store.replace(ACTIVITY, order_facts.groupBy(quarter_label(F.col("order_date")).alias("quarter"), "region").agg(sketch))


def _quarter_number(label: F.Column) -> F.Column:
    return F.substring(label, 1, 4).cast("int") * 4 + F.substring(label, 7, 1).cast("int") - 1


def _label_of(number: str) -> F.Column:
    return F.format_string("%04d-Q%d", F.expr(f"{number} div 4"), F.expr(f"{number} % 4 + 1"))


def active_suppliers_any_period(store: Store) -> DataFrame:
    """Estimated distinct suppliers with orders per region, for every run of quarters, from the stored sketches alone."""
    stored = store.spark.read.parquet(store.path(ACTIVITY)).withColumn("n", _quarter_number(F.col("quarter")))
    first, last = stored.agg(F.min("n"), F.max("n")).first()
    if first is None:
        first = last = 0
    # Each sketch joins every period that holds its quarter.
    periods = stored.withColumn("a", F.explode(F.sequence(F.lit(first), "n"))).withColumn("b", F.explode(F.sequence("n", F.lit(last))))
    merged = periods.groupBy("a", "b", "region").agg(F.hll_sketch_estimate(F.hll_union_agg("suppliers")).cast("double").alias("active_suppliers"))
    return merged.select(_label_of("a").alias("from_quarter"), _label_of("b").alias("to_quarter"), "region", "active_suppliers")


# Reference statement (DuckDB) for the default quarter, used by the tests.
SUPPLIER_SCORECARD_SQL = statement(
    """, rev AS (
  SELECT supplier_id, region, sum(total_price) AS total_revenue, count(*) AS order_count,
         rank() OVER (PARTITION BY region ORDER BY sum(total_price) DESC) AS regional_rank
  FROM ordq WHERE quarter = '2025-Q4' GROUP BY supplier_id, region),
kg AS (SELECT supplier_id, sum(quantity_kg) AS kg FROM typed_harvests
       WHERE valid AND harvest_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY supplier_id)
SELECT s.supplier_id, s.farm_name, s.region, CAST(coalesce(r.total_revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       coalesce(r.order_count, 0) AS order_count, r.regional_rank, CAST(coalesce(k.kg, 0) AS DECIMAL(20,2)) AS harvested_kg,
       EXISTS (SELECT 1 FROM typed_certs c WHERE c.valid AND c.supplier_id = s.supplier_id AND c.issue_date <= DATE '2025-12-31'
               AND (c.valid_until IS NULL OR c.valid_until >= DATE '2025-12-31')) AS certified
FROM sup s LEFT JOIN rev r USING (supplier_id) LEFT JOIN kg k USING (supplier_id)"""
)
