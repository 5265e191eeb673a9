"""Quarterly revenue reports.

Every report starts from *order facts*: accepted orders with their supplier's
region and farm name (``order_id, supplier_id, order_date, total_price,
region, farm_name``), either derived from the feeds or read from the stored
tables.  Revenue is summed per group before any join with targets, so the
join handles one row per region instead of one per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.money import percent_of
from furrow.functions.quarters import label_end, label_start, quarter_bounds, quarter_label
from furrow.operators.ranking import rank_within, top_k
from furrow.plans.reference_sql import percent_sql, quarter_window, statement

REGIONAL_PERFORMANCE_COLUMNS = ["region", "actual_revenue", "target_amount", "percent_of_target"]
TOP_SUPPLIER_COLUMNS = ["region", "farm_name", "total_revenue", "regional_rank"]


def in_period(df: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both days included."""
    return df.filter(F.col(date_col).between(F.lit(start), F.lit(end)))


def in_quarter(orders: DataFrame, quarter: str) -> DataFrame:
    start, end = quarter_bounds(quarter)
    return in_period(orders, "order_date", start, end)


def targets_for(targets: DataFrame, quarter: str) -> DataFrame:
    """Targets whose label equals ``quarter`` exactly (no trimming, no case folding)."""
    return targets.filter(F.col("quarter") == F.lit(quarter))


def label_bounds(labels: DataFrame, label_col: str = "quarter") -> DataFrame:
    """Each label with its quarter's first and last day (null for malformed labels)."""
    q = F.col(label_col)
    return labels.select(q, label_start(q).alias("start_date"), label_end(q).alias("end_date"))


def revenue_by_region(orders: DataFrame, quarter: str) -> DataFrame:
    return (
        in_quarter(orders, quarter)
        .groupBy("region")
        .agg(F.sum("total_price").alias("actual_revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def revenue_by_supplier(orders: DataFrame, quarter: str) -> DataFrame:
    """Revenue per supplier id, so suppliers sharing a farm name stay apart."""
    return (
        in_quarter(orders, quarter)
        .groupBy("supplier_id", "region", "farm_name")
        .agg(F.sum("total_price").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def rank_in_region(orders: DataFrame, quarter: str) -> DataFrame:
    revenue = revenue_by_supplier(orders, quarter).drop("order_count")
    ranked = rank_within(revenue, "region", "total_revenue", rank_col="regional_rank")
    return ranked.select("supplier_id", "region", "farm_name", "total_revenue", "regional_rank")


def top_k_suppliers(orders: DataFrame, quarter: str, k: int = 3) -> DataFrame:
    revenue = revenue_by_supplier(orders, quarter).drop("order_count")
    best = top_k(revenue, "region", "total_revenue", k, rank_col="regional_rank")
    return best.select(
        "supplier_id", "region", "farm_name", "total_revenue", "regional_rank"
    ).orderBy("region", "regional_rank")


def top_suppliers(orders: DataFrame, quarter: str, k: int = 3) -> DataFrame:
    """The report: best k suppliers per region, ties kept, sorted by region then rank."""
    best = top_k_suppliers(orders, quarter, k)
    return best.select(*TOP_SUPPLIER_COLUMNS)


def with_percent(revenue: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    joined = revenue.join(targets, keys, "inner")
    return joined.withColumn(
        "percent_of_target", percent_of(F.col("actual_revenue"), F.col("target_amount"))
    )


def regional_performance(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    """Each region's revenue in ``quarter`` against its target, with percent reached.

    Regions without a target and targets without orders give no row; a zero
    target for a region with orders fails the job.
    """
    revenue = revenue_by_region(orders, quarter).drop("order_count")
    quarter_targets = targets_for(targets, quarter).select("region", "target_amount")
    return with_percent(revenue, quarter_targets, ["region"]).select(*REGIONAL_PERFORMANCE_COLUMNS)


def quarterly_reports(orders: DataFrame, targets: DataFrame, quarter: str) -> tuple[DataFrame, DataFrame]:
    """The performance report and the top suppliers, both from one sum per supplier, so that orders are read once."""
    return reports_on_revenue(revenue_by_supplier(orders, quarter), targets, quarter)


def reports_on_revenue(revenue: DataFrame, targets: DataFrame, quarter: str) -> tuple[DataFrame, DataFrame]:
    """Both reports from the revenue of each supplier in ``quarter``."""
    revenue = revenue.select("supplier_id", "region", "farm_name", "total_revenue")
    by_region = revenue.groupBy("region").agg(F.sum("total_revenue").cast("decimal(22,2)").alias("actual_revenue"))
    quarter_targets = targets_for(targets, quarter).select("region", "target_amount")
    performance = with_percent(by_region, quarter_targets, ["region"]).select(*REGIONAL_PERFORMANCE_COLUMNS)
    best = top_k(revenue, "region", "total_revenue", 3, rank_col="regional_rank")
    return performance, best.select(*TOP_SUPPLIER_COLUMNS)


def target_progress(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    """Each region's revenue from the first day of ``quarter`` to each day of it, and what its target still lacks.

    Every target of the quarter has a row for every day, with or without orders.
    """
    start, end = quarter_bounds(quarter)
    daily = in_quarter(orders, quarter).groupBy("region", F.col("order_date").alias("day")).agg(F.sum("total_price").alias("revenue"))
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    rows = targets_for(targets, quarter).select("region", "target_amount", days).join(daily, ["region", "day"], "left")
    to_date = F.sum("revenue").over(Window.partitionBy("region").orderBy("day"))
    rows = rows.withColumn("revenue_to_date", F.coalesce(to_date, F.lit(0)).cast("decimal(22,2)"))
    remaining = (F.col("target_amount") - F.col("revenue_to_date")).cast("decimal(23,2)").alias("remaining")
    return rows.select("region", "day", "revenue_to_date", "target_amount", remaining)


def with_quarter(orders: DataFrame) -> DataFrame:
    return orders.withColumn("quarter", quarter_label(F.col("order_date")))


def region_quarter_revenue(orders: DataFrame) -> DataFrame:
    return (
        with_quarter(orders)
        .groupBy("quarter", "region")
        .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def supplier_quarter_revenue(orders: DataFrame) -> DataFrame:
    return (
        with_quarter(orders)
        .groupBy("supplier_id", "quarter", "region", "farm_name")
        .agg(F.sum("total_price").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def supplier_revenue_trend(orders: DataFrame, quarter: str) -> DataFrame:
    """Revenue of each supplier in ``quarter`` and the three before it, with the change from one to the next.

    Every supplier with an order in that year has four rows; a quarter without orders counts as 0.00.
    """
    start, end = quarter_bounds(quarter)
    last = start.year * 4 + (start.month - 1) // 3
    labels = [f"{n // 4:04d}-Q{n % 4 + 1}" for n in range(last - 3, last + 1)]
    first, _ = quarter_bounds(labels[0])
    sums = [
        f"CAST(coalesce(sum(total_price) FILTER (WHERE quarter = '{label}'), 0) AS DECIMAL(22,2)) AS q{i}"
        for i, label in enumerate(labels)
    ]
    totals = (
        with_quarter(in_period(orders, "order_date", first, end))
        .groupBy("supplier_id", "farm_name", "region")
        .agg(*(F.expr(s) for s in sums))
    )
    rows = [
        f"'{label}', q{i}, " + (f"CAST(q{i} - q{i - 1} AS DECIMAL(23,2))" if i else "CAST(NULL AS DECIMAL(23,2))")
        for i, label in enumerate(labels)
    ]
    return totals.selectExpr(
        "supplier_id", "farm_name", "region", f"stack(4, {', '.join(rows)}) AS (quarter, total_revenue, change)"
    )


def regional_performance_all_quarters(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """The performance report for every well-formed target quarter, tagged with it."""
    good = targets.filter(label_start(F.col("quarter")).isNotNull()).select(
        "quarter", "region", "target_amount"
    )
    revenue = region_quarter_revenue(orders).withColumnRenamed("revenue", "actual_revenue")
    return with_percent(revenue.drop("order_count"), good, ["quarter", "region"]).select(
        "quarter", *REGIONAL_PERFORMANCE_COLUMNS
    )


def top_suppliers_all_quarters(orders: DataFrame, k: int = 3) -> DataFrame:
    revenue = supplier_quarter_revenue(orders).drop("order_count")
    best = top_k(revenue, ["quarter", "region"], "total_revenue", k, rank_col="regional_rank")
    return best.select(
        "quarter", "region", "supplier_id", "farm_name", "total_revenue", "regional_rank"
    )


def orders_with_targets(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    quarter_targets = targets_for(targets, quarter).select("region", "target_amount")
    return in_quarter(orders, quarter).join(quarter_targets, "region", "inner").select(
        "order_id", "supplier_id", "region", "order_date", "total_price", "target_amount"
    )


def targets_without_revenue(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    """Targets of ``quarter`` whose region has no order in it."""
    active = in_quarter(orders, quarter).select("region").distinct()
    return (
        targets_for(targets, quarter)
        .join(active, "region", "left_anti")
        .select("region", "target_amount")
    )


def revenue_without_target(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    """Regions with orders in ``quarter`` but no target for it."""
    revenue = (
        in_quarter(orders, quarter)
        .groupBy("region")
        .agg(
            F.sum("total_price").alias("actual_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("supplier_id").alias("supplier_count"),
        )
    )
    return revenue.join(targets_for(targets, quarter).select("region"), "region", "left_anti")


def report_reconciliation(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    """Per region: region revenue, the sum of all its suppliers' revenue, the report's figure."""
    region = revenue_by_region(orders, quarter).select(
        "region", F.col("actual_revenue").alias("region_revenue")
    )
    suppliers = (
        revenue_by_supplier(orders, quarter)
        .groupBy("region")
        .agg(F.sum("total_revenue").cast("decimal(22,2)").alias("supplier_revenue"))
    )
    report = regional_performance(orders, targets, quarter).select(
        "region", F.col("actual_revenue").alias("report_revenue")
    )
    out = region.join(suppliers, "region", "left").join(report, "region", "left")
    return out.select(
        "region",
        "region_revenue",
        "supplier_revenue",
        "report_revenue",
        (F.col("region_revenue") - F.col("supplier_revenue")).alias("difference"),
    )


def active_suppliers_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct suppliers with orders per (quarter, region), HyperLogLog++."""
    return (
        with_quarter(orders)
        .groupBy("quarter", "region")
        .agg(F.approx_count_distinct("supplier_id", rsd).cast("double").alias("active_suppliers"))
    )


def order_value_quantiles(orders: DataFrame, quarter: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order value per region.

    ``percentile_approx`` keeps a mergeable sketch per region, so the work is
    spread over all map tasks; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    agg = (
        in_quarter(orders, quarter)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
    )
    return agg.select(
        "region",
        "order_count",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def harvest_volume_by_quarter(harvests: DataFrame) -> DataFrame:
    """Harvested kilograms and harvest count per calendar quarter, region and crop.

    ``harvests`` are the rows of the harvest log (every logged harvest counts)
    with their supplier's region; crops are grouped by their stored text, so
    spellings that differ in case or spacing stay apart, as the log keeps them.
    """
    return (
        harvests.withColumn("quarter", quarter_label(F.col("harvest_date")))
        .groupBy("quarter", "region", "crop_type")
        .agg(F.count(F.lit(1)).alias("harvests"), F.sum("quantity_kg").alias("quantity_kg"))
    )


# Reference statements (DuckDB) for the default quarter, used by the tests.
_Q = "2025-Q4"
_IN_Q = quarter_window(_Q)

ORDERS_IN_PERIOD_SQL = statement(
    "SELECT order_id, supplier_id, order_date, total_price FROM ord "
    "WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'"
)
TARGETS_FOR_QUARTER_SQL = statement(f"SELECT region, quarter, target_amount FROM tgt WHERE quarter = '{_Q}'")
TARGET_PROGRESS_SQL = statement(
    f""", progress AS (
  SELECT t.region, CAST(d.day AS DATE) AS day, t.target_amount,
         CAST(coalesce((SELECT sum(o.total_price) FROM ord o WHERE o.region = t.region AND {_IN_Q} AND o.order_date <= d.day), 0) AS DECIMAL(22,2)) AS revenue_to_date
  FROM tgt t, (SELECT unnest(generate_series(DATE '2025-10-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS day) d WHERE t.quarter = '{_Q}')
SELECT region, day, revenue_to_date, target_amount, CAST(target_amount - revenue_to_date AS DECIMAL(23,2)) AS remaining FROM progress"""
)
QUARTER_BOUNDS_SQL = statement(
    """SELECT quarter,
       CASE WHEN regexp_full_match(quarter, '[0-9]{4}-Q[1-4]')
            THEN make_date(CAST(substr(quarter, 1, 4) AS INT), 3 * CAST(substr(quarter, 7, 1) AS INT) - 2, 1) END
         AS start_date,
       CASE WHEN regexp_full_match(quarter, '[0-9]{4}-Q[1-4]')
            THEN last_day(make_date(CAST(substr(quarter, 1, 4) AS INT), 3 * CAST(substr(quarter, 7, 1) AS INT), 1)) END
         AS end_date
FROM (SELECT DISTINCT quarter FROM target_feed WHERE quarter IS NOT NULL AND quarter <> '')"""
)
SUPPLIER_ORDERS_SQL = statement(
    "SELECT order_id, supplier_id, farm_name, region, order_date, total_price FROM ord"
)
ORDERS_WITH_TARGETS_SQL = statement(
    f"""SELECT o.order_id, o.supplier_id, o.region, o.order_date, o.total_price, t.target_amount
FROM ord o JOIN tgt t ON t.region = o.region AND t.quarter = '{_Q}' WHERE {_IN_Q}"""
)
REVENUE_BY_REGION_SQL = statement(
    f"""SELECT region, CAST(sum(total_price) AS DECIMAL(22,2)) AS actual_revenue, count(*) AS order_count
FROM ord WHERE {_IN_Q} GROUP BY region"""
)
REVENUE_BY_SUPPLIER_SQL = statement(
    f"""SELECT supplier_id, region, farm_name, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS order_count
FROM ord WHERE {_IN_Q} GROUP BY supplier_id, region, farm_name"""
)
_RANKED = f"""rs AS (
  SELECT supplier_id, region, farm_name, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_revenue
  FROM ord WHERE {_IN_Q} GROUP BY supplier_id, region, farm_name),
rk AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS regional_rank FROM rs)
"""
RANK_IN_REGION_SQL = statement(
    ", " + _RANKED + "SELECT supplier_id, region, farm_name, total_revenue, regional_rank FROM rk"
)
TOP_K_SUPPLIERS_SQL = statement(
    ", " + _RANKED + "SELECT supplier_id, region, farm_name, total_revenue, regional_rank FROM rk "
    "WHERE regional_rank <= 3 ORDER BY region, regional_rank"
)
TOP_SUPPLIERS_SQL = statement(
    ", " + _RANKED + "SELECT region, farm_name, total_revenue, regional_rank FROM rk "
    "WHERE regional_rank <= 3 ORDER BY region, regional_rank"
)
REGION_QUARTER_REVENUE_SQL = statement(
    """SELECT quarter, region, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue, count(*) AS order_count
FROM ordq GROUP BY quarter, region"""
)
REGIONAL_PERFORMANCE_SQL = statement(
    f""", rev AS (SELECT region, CAST(sum(total_price) AS DECIMAL(22,2)) AS actual_revenue
             FROM ord WHERE {_IN_Q} GROUP BY region)
SELECT r.region, r.actual_revenue, t.target_amount, {percent_sql('r.actual_revenue', 't.target_amount')} AS percent_of_target
FROM rev r JOIN tgt t ON t.region = r.region AND t.quarter = '{_Q}'"""
)
REGIONAL_PERFORMANCE_ALL_QUARTERS_SQL = statement(
    f""", rev AS (SELECT quarter, region, CAST(sum(total_price) AS DECIMAL(22,2)) AS actual_revenue
             FROM ordq GROUP BY quarter, region)
SELECT r.quarter, r.region, r.actual_revenue, t.target_amount,
       {percent_sql('r.actual_revenue', 't.target_amount')} AS percent_of_target
FROM rev r JOIN tgt t ON t.region = r.region AND t.quarter = r.quarter
WHERE regexp_full_match(t.quarter, '[0-9]{{4}}-Q[1-4]')"""
)
TOP_SUPPLIERS_ALL_QUARTERS_SQL = statement(
    """, rs AS (SELECT quarter, supplier_id, region, farm_name,
                  CAST(sum(total_price) AS DECIMAL(22,2)) AS total_revenue
           FROM ordq GROUP BY quarter, supplier_id, region, farm_name),
rk AS (SELECT *, rank() OVER (PARTITION BY quarter, region ORDER BY total_revenue DESC) AS regional_rank FROM rs)
SELECT quarter, region, supplier_id, farm_name, total_revenue, regional_rank FROM rk WHERE regional_rank <= 3"""
)
TARGETS_WITHOUT_REVENUE_SQL = statement(
    f"""SELECT t.region, t.target_amount FROM tgt t
WHERE t.quarter = '{_Q}' AND NOT EXISTS (SELECT 1 FROM ord o WHERE o.region = t.region AND {_IN_Q})"""
)
REVENUE_WITHOUT_TARGET_SQL = statement(
    f"""SELECT region, CAST(sum(total_price) AS DECIMAL(22,2)) AS actual_revenue, count(*) AS order_count,
       count(DISTINCT supplier_id) AS supplier_count
FROM ord o WHERE {_IN_Q}
  AND NOT EXISTS (SELECT 1 FROM tgt t WHERE t.region = o.region AND t.quarter = '{_Q}')
GROUP BY region"""
)
REPORT_RECONCILIATION_SQL = statement(
    f""", rr AS (SELECT region, CAST(sum(total_price) AS DECIMAL(22,2)) AS region_revenue
            FROM ord WHERE {_IN_Q} GROUP BY region),
sr AS (SELECT region, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS supplier_revenue FROM
         (SELECT supplier_id, region, sum(total_price) AS total_revenue FROM ord WHERE {_IN_Q}
          GROUP BY supplier_id, region) GROUP BY region)
SELECT rr.region, rr.region_revenue, sr.supplier_revenue,
       CASE WHEN t.region IS NOT NULL THEN rr.region_revenue END AS report_revenue,
       CAST(rr.region_revenue - sr.supplier_revenue AS DECIMAL(23,2)) AS difference
FROM rr JOIN sr USING (region) LEFT JOIN tgt t ON t.region = rr.region AND t.quarter = '{_Q}'"""
)
HARVEST_VOLUME_BY_QUARTER_SQL = statement(
    """, kept AS (SELECT h.*, s.region FROM typed_harvests h JOIN sup s ON h.supplier_id = s.supplier_id WHERE h.valid)
SELECT strftime(harvest_date, '%Y') || '-Q' || CAST(quarter(harvest_date) AS VARCHAR) AS quarter, region, crop_type,
       count(*) AS harvests, CAST(sum(quantity_kg) AS DECIMAL(20,2)) AS quantity_kg
FROM kept GROUP BY ALL"""
)
