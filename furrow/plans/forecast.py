"""Revenue expected in a coming quarter, against the target already set for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.money import percent_of
from furrow.functions.quarters import quarter_bounds, quarter_number
from furrow.plans.reports import targets_for


def _number(day: dt.date) -> int:
    return day.year * 4 + (day.month - 1) // 3


def revenue_forecast(orders: DataFrame, targets: DataFrame, quarter: str) -> DataFrame:
    """One row per region with orders before ``quarter``: the expected revenue, how sure it is, and the target.

    Four rules compete in each region: the latest quarter again
    (``latest_quarter``), the same quarter of the latest year
    (``year_earlier``), that quarter moved by the growth between the last two
    years (``year_earlier_with_growth``), and the mean of the last four
    quarters (``yearly_mean``).  Each rule is tried on every past quarter that
    all of them can forecast, from as far ahead as ``quarter`` is now, and the
    one with the smallest mean error decides.  ``mean_error`` is that error
    and ``tested_quarters`` how often it was measured.  A region with too
    little history for a test has no error, and repeats the same quarter of
    the latest year or else the latest quarter.

    Orders are summed per region and quarter first; all else handles one row
    for each of these.  A quarter without orders counts as zero revenue.
    """
    start, _ = quarter_bounds(quarter)
    wanted = _number(start)
    past = orders.filter(F.col("order_date") < F.lit(start))
    sums = past.groupBy("region", quarter_number(F.col("order_date")).alias("n")).agg(F.sum("total_price").cast("double").alias("revenue"))
    latest = sums.agg(F.max("n")).first()[0]
    ahead = wanted - (wanted - 1 if latest is None else latest)
    years = -(-ahead // 4)

    spans = sums.groupBy("region").agg(F.min("n").alias("first"))
    known = F.explode(F.sequence("first", F.lit(wanted))).alias("n")
    series = spans.select("region", known).join(sums, ["region", "n"], "left")
    series = series.withColumn("revenue", F.when(F.col("n") <= wanted - ahead, F.coalesce("revenue", F.lit(0.0))))

    order = Window.partitionBy("region").orderBy("n")
    year, before = order.rowsBetween(-ahead - 3, -ahead), order.rowsBetween(-ahead - 7, -ahead - 4)
    season, growth = F.lag("revenue", 4 * years).over(order), F.sum("revenue").over(year) / F.nullif(F.sum("revenue").over(before), F.lit(0.0))
    rules = {
        "year_earlier": season,
        "latest_quarter": F.lag("revenue", ahead).over(order),
        "year_earlier_with_growth": F.when((F.count("revenue").over(before) == 4) & (growth > 0), season * F.pow(growth, F.lit(years))),
        "yearly_mean": F.when(F.count("revenue").over(year) == 4, F.avg("revenue").over(year)),
    }
    tried = series.withColumns(rules)
    comparable = " AND ".join(f"{rule} IS NOT NULL" for rule in rules)
    errors = {rule: F.expr(f"avg(CASE WHEN {comparable} THEN abs({rule} - revenue) END)") for rule in rules}
    tested = F.expr(f"count(CASE WHEN {comparable} THEN revenue END)")
    now = {f"{rule}_now": F.expr(f"max(CASE WHEN n = {wanted} THEN {rule} END)") for rule in rules}
    found = tried.groupBy("region").agg(*(c.alias(name) for name, c in (errors | now).items()), tested.alias("tested_quarters"))
    # The smallest error comes first; without a test, the order of the rules decides.
    choices = [
        f"CASE WHEN {rule}_now IS NOT NULL THEN struct(coalesce({rule}, double('infinity')) AS error, {i} AS place, '{rule}' AS rule, {rule}_now AS revenue) END"
        for i, rule in enumerate(rules)
    ]
    best = found.withColumn("best", F.expr(f"array_min(filter(array({', '.join(choices)}), x -> x IS NOT NULL))"))
    expected = best.select(
        "region",
        F.lit(quarter).alias("quarter"),
        F.col("best.revenue").cast("decimal(22,2)").alias("expected_revenue"),
        F.col("best.rule").alias("rule"),
        F.when(F.col("tested_quarters") > 0, F.col("best.error")).cast("decimal(22,2)").alias("mean_error"),
        "tested_quarters",
    )
    aims = targets_for(targets, quarter).select("region", "target_amount")
    percent = F.when(F.col("target_amount") != 0, percent_of(F.col("expected_revenue"), F.col("target_amount")))
    return expected.join(aims, "region", "left").withColumn("percent_of_target", percent)
