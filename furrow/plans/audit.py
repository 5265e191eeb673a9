"""Audits of a row-level load: what was refused, skipped or late, and why.

All of them are derived from the same per-line problems and per-key winners
that decide what the load stores, so an audit can never disagree with the
stored tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.quarters import label_end, quarter_bounds, quarter_label, utc_date
from furrow.operators.conform import typed_feed
from furrow.operators.checks import LINE, all_line_problems, gate_report, refused_lines, violations
from furrow.plans import accepted as acc
from furrow.plans.reference_sql import check_catalog_values, first_problem, problem_rows, statement
from furrow.plans.reports import in_quarter
from furrow.sources.feeds import CERTS, HARVESTS, ORDERS, SUPPLIERS, TARGETS, Feeds


def missing_values(feeds: Feeds) -> DataFrame:
    found = violations(feeds, None).filter(F.col("rule") == "missing")
    return found.select(*LINE, "column_name")


def unparsable_values(feeds: Feeds) -> DataFrame:
    found = violations(feeds, None).filter(F.col("rule") == "unparsable")
    return found.select(*LINE, "column_name", "value")


def overlong_values(feeds: Feeds) -> DataFrame:
    names = (SUPPLIERS, TARGETS, CERTS, HARVESTS)
    found = violations(feeds, None, names).filter(F.col("rule") == "too_long")
    return found.select(*LINE, "column_name", "length")


def orphan_rows(feeds: Feeds) -> DataFrame:
    names = (ORDERS, CERTS, HARVESTS)
    found = violations(feeds, acc.accepted_suppliers(feeds), names).filter(F.col("rule") == "unknown_supplier")
    return found.select(*LINE, "supplier_id")


def load_gate_report(spark: SparkSession, feeds: Feeds) -> DataFrame:
    return gate_report(spark, violations(feeds, acc.accepted_suppliers(feeds)))


def rejected_rows(feeds: Feeds) -> DataFrame:
    return refused_lines(feeds, acc.accepted_suppliers(feeds))


def _winner_lines(feeds: Feeds, suppliers: DataFrame) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """Per keyed feed: winners, key columns and compared data columns."""
    return {
        SUPPLIERS: (acc.supplier_winners(feeds), ["supplier_id"], ["farm_name", "region"]),
        ORDERS: (
            acc.order_winners(feeds, suppliers),
            ["order_id"],
            ["supplier_id", "order_date", "total_price"],
        ),
        TARGETS: (acc.target_winners(feeds), ["region", "quarter"], ["target_amount"]),
    }


def skipped_conflicts(feeds: Feeds) -> DataFrame:
    """Valid lines that lost to an earlier line of the same key, with the winner's line."""
    suppliers = acc.accepted_suppliers(feeds)
    parts = []
    for name, (winners, keys, data) in _winner_lines(feeds, suppliers).items():
        lines = acc.valid_lines(feeds, name)
        if name == ORDERS:
            lines = lines.join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
        kept = winners.select(
            *keys,
            F.col("batch_no").alias("kept_batch_no"),
            F.col("line_no").alias("kept_line_no"),
            *[F.col(c).alias(f"kept_{c}") for c in data],
        )
        joined = lines.select(*keys, "batch_no", "line_no", *data).join(kept, keys)
        losers = joined.filter(
            (F.col("batch_no") != F.col("kept_batch_no")) | (F.col("line_no") != F.col("kept_line_no"))
        )
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in data])
        parts.append(
            losers.select(
                F.lit(name).alias("table_name"),
                "batch_no",
                "line_no",
                "kept_batch_no",
                "kept_line_no",
                same.alias("same_values"),
            )
        )
    return reduce(DataFrame.unionByName, parts).dropDuplicates(LINE)


def batch_intake_summary(feeds: Feeds) -> DataFrame:
    """Per feed and delivery file: rows stored, refused and skipped."""
    suppliers = acc.accepted_suppliers(feeds)
    lines = all_line_problems(feeds, suppliers)
    per_batch = lines.groupBy("table_name", "batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("problems") > 0).alias("rejected_rows"),
    )
    winners = _winner_lines(feeds, suppliers)
    stored = [
        winners[name][0].groupBy("batch_no").agg(F.count(F.lit(1)).alias("accepted_rows")).withColumn(
            "table_name", F.lit(name)
        )
        for name in (SUPPLIERS, ORDERS, TARGETS)
    ]
    stored += [
        kept.groupBy("batch_no").agg(F.count(F.lit(1)).alias("accepted_rows")).withColumn("table_name", F.lit(name))
        for name, kept in ((CERTS, acc.kept_certifications(feeds, suppliers)), (HARVESTS, acc.kept_harvests(feeds, suppliers)))
    ]
    accepted = reduce(DataFrame.unionByName, stored)
    out = per_batch.join(accepted, ["table_name", "batch_no"], "left").withColumn(
        "accepted_rows", F.coalesce(F.col("accepted_rows"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "table_name",
        "batch_no",
        "rows",
        "accepted_rows",
        "rejected_rows",
        (F.col("rows") - F.col("accepted_rows") - F.col("rejected_rows")).alias("skipped_rows"),
    )


def late_order_lines(feeds: Feeds) -> DataFrame:
    """Per quarter and region: accepted orders, how many arrived after the quarter closed, their revenue."""
    orders = acc.order_winners(feeds, with_receipt=True).withColumn("quarter", quarter_label(F.col("order_date")))
    late = utc_date(F.col("received_at")) > label_end(F.col("quarter"))
    zero = F.lit(0).cast("decimal(12,2)")
    return orders.groupBy("quarter", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.col("total_price")).otherwise(zero)).alias("late_revenue"),
    )


def revenue_restatement(feeds: Feeds, quarter: str, grace_days: int = 0) -> DataFrame:
    """Each region's revenue in ``quarter`` as known at close versus as known now.

    At close counts only order lines received (UTC) up to and including the
    day ``grace_days`` after the quarter's last day, choosing orders among
    them exactly as the load does.
    """
    _, end = quarter_bounds(quarter)
    after = end + dt.timedelta(days=grace_days + 1)
    cutoff = int(dt.datetime(after.year, after.month, after.day, tzinfo=dt.timezone.utc).timestamp())
    suppliers = acc.accepted_suppliers(feeds)
    early = feeds[ORDERS].filter(F.col("received_at") < F.timestamp_seconds(F.lit(cutoff)))
    at_close = acc.order_winners(feeds.replace(**{ORDERS: early}), suppliers)
    now = acc.order_winners(feeds, suppliers)

    def revenue(orders: DataFrame, name: str) -> DataFrame:
        return in_quarter(orders, quarter).groupBy("region").agg(F.sum("total_price").alias(name))

    joined = revenue(at_close, "revenue_at_close").join(revenue(now, "revenue_now"), "region", "full")
    zero = F.lit(0).cast("decimal(22,2)")
    close = F.coalesce(F.col("revenue_at_close"), zero)
    current = F.coalesce(F.col("revenue_now"), zero)
    return joined.select(
        "region",
        close.alias("revenue_at_close"),
        current.alias("revenue_now"),
        (current - close).cast("decimal(23,2)").alias("change"),
    )


def correction_impact(feeds: Feeds) -> DataFrame:
    """Revenue per quarter and region as stored, and as it would be if the last valid line of each order counted."""
    suppliers = acc.accepted_suppliers(feeds)
    lines = acc.with_known_supplier(typed_feed(feeds[ORDERS], ORDERS), suppliers, columns=())
    line = "CASE WHEN valid THEN struct(batch_no, line_no, supplier_id, order_date, total_price) END"
    versions = lines.groupBy("order_id").agg(F.expr(f"min({line})").alias("stored"), F.expr(f"max({line})").alias("corrected"))
    differs = " OR ".join(f"stored.{c} != corrected.{c}" for c in ("supplier_id", "order_date", "total_price"))
    # Two rows per order: what is stored, and what would replace it.
    sides = versions.filter("stored IS NOT NULL").selectExpr(
        f"stack(2, stored, true, {differs}, corrected, false, false) AS (version, is_stored, is_corrected)"
    )
    sides = sides.selectExpr("version.*", "is_stored", "is_corrected")
    sides = acc.with_known_supplier(sides, suppliers, columns=("region",))
    revenue = "CAST(coalesce(sum(total_price) FILTER (WHERE {}), 0) AS DECIMAL(22,2)) AS {}"
    return (
        sides.groupBy(quarter_label(F.col("order_date")).alias("quarter"), "region")
        .agg(
            F.expr(revenue.format("is_stored", "revenue_stored")),
            F.expr(revenue.format("NOT is_stored", "revenue_corrected")),
            F.count_if("is_corrected").alias("corrected_orders"),
        )
        .selectExpr(
            "quarter", "region", "revenue_stored", "revenue_corrected",
            "CAST(revenue_corrected - revenue_stored AS DECIMAL(23,2)) AS change", "corrected_orders",
        )
    )


# Reference statements (DuckDB), used by the tests.
MISSING_VALUES_SQL = statement("SELECT DISTINCT * FROM (" + problem_rows("missing") + ")")
UNPARSABLE_VALUES_SQL = statement(
    "SELECT DISTINCT * FROM ("
    + problem_rows("unparsable", ", CAST(raw_{column} AS VARCHAR) AS value")
    + ")"
)
OVERLONG_VALUES_SQL = statement(
    """SELECT DISTINCT * FROM (
SELECT 'farm_registry' AS table_name, batch_no, line_no, 'farm_name' AS column_name, CAST(length(farm_name) AS INT) AS length
  FROM farm_registry WHERE length(rtrim(farm_name, ' ')) > 255
UNION ALL SELECT 'farm_registry', batch_no, line_no, 'region', length(region) FROM farm_registry WHERE length(rtrim(region, ' ')) > 100
UNION ALL SELECT 'target_feed', batch_no, line_no, 'region', length(region) FROM target_feed WHERE length(rtrim(region, ' ')) > 100
UNION ALL SELECT 'target_feed', batch_no, line_no, 'quarter', length(quarter) FROM target_feed WHERE length(rtrim(quarter, ' ')) > 10
UNION ALL SELECT 'cert_feed', batch_no, line_no, 'cert_name', length(cert_name) FROM cert_feed WHERE length(rtrim(cert_name, ' ')) > 100
UNION ALL SELECT 'harvest_feed', batch_no, line_no, 'crop_type', length(crop_type) FROM harvest_feed WHERE length(rtrim(crop_type, ' ')) > 100)"""
)
ORPHAN_ROWS_SQL = statement(
    """SELECT DISTINCT * FROM (
SELECT 'order_feed' AS table_name, batch_no, line_no, supplier_id FROM order_feed
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM sup)
UNION ALL SELECT 'cert_feed', batch_no, line_no, supplier_id FROM cert_feed
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM sup)
UNION ALL SELECT 'harvest_feed', batch_no, line_no, supplier_id FROM harvest_feed
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM sup))"""
)
DUPLICATE_KEYS_SQL = """
SELECT 'farm_registry' AS table_name, CAST(supplier_id AS VARCHAR) AS key_value, count(*) AS row_count
  FROM farm_registry WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'order_feed', CAST(order_id AS VARCHAR), count(*)
  FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'target_feed', region || '|' || quarter, count(*)
  FROM target_feed WHERE region IS NOT NULL AND quarter IS NOT NULL GROUP BY region, quarter HAVING count(*) > 1
"""
LOAD_GATE_REPORT_SQL = statement(
    f""", found AS (SELECT DISTINCT * FROM (
  SELECT *, 'missing' AS rule FROM ({problem_rows('missing')})
  UNION ALL SELECT *, 'unparsable' FROM ({problem_rows('unparsable')})
  UNION ALL SELECT *, 'too_long' FROM ({problem_rows('too_long')})
  UNION ALL SELECT *, 'unknown_supplier' FROM ({problem_rows('unknown_supplier')}))),
catalog(table_name, rule, column_name) AS ({check_catalog_values()})
SELECT c.table_name, c.rule, c.column_name, count(f.line_no) AS violations, count(f.line_no) = 0 AS passed
FROM catalog c LEFT JOIN found f USING (table_name, rule, column_name)
GROUP BY c.table_name, c.rule, c.column_name"""
)


def rejected_union_sql() -> str:
    parts = []
    for feed, cte in (
        ("farm_registry", "typed_suppliers"),
        ("order_feed", "typed_orders"),
        ("target_feed", "typed_targets"),
        ("cert_feed", "typed_certs"),
        ("harvest_feed", "typed_harvests"),
    ):
        reason, column, anyp = first_problem(feed)
        parts.append(
            f"SELECT '{feed}' AS table_name, batch_no, line_no, {reason} AS reason, {column} AS column_name, "
            f"received_at, {anyp} AS refused FROM {cte}"
        )
    return "\nUNION ALL ".join(parts)


REJECTED_ROWS_SQL = statement(
    ", lines AS (" + rejected_union_sql() + ")\n"
    "SELECT DISTINCT table_name, batch_no, line_no, reason, column_name, received_at FROM lines WHERE refused"
)
SKIPPED_CONFLICTS_SQL = statement(
    """SELECT DISTINCT * FROM (
SELECT 'farm_registry' AS table_name, l.batch_no, l.line_no, w.batch_no AS kept_batch_no, w.line_no AS kept_line_no,
       (l.farm_name IS NOT DISTINCT FROM w.farm_name AND l.region IS NOT DISTINCT FROM w.region) AS same_values
  FROM typed_suppliers l JOIN sup w ON l.supplier_id = w.supplier_id
  WHERE l.valid AND (l.batch_no, l.line_no) <> (w.batch_no, w.line_no)
UNION ALL
SELECT 'order_feed', l.batch_no, l.line_no, w.batch_no, w.line_no,
       (l.supplier_id IS NOT DISTINCT FROM w.supplier_id AND l.order_date IS NOT DISTINCT FROM w.order_date
        AND l.total_price IS NOT DISTINCT FROM w.total_price)
  FROM typed_orders l JOIN ord w ON l.order_id = w.order_id
  WHERE l.valid AND l.supplier_id IN (SELECT supplier_id FROM sup) AND (l.batch_no, l.line_no) <> (w.batch_no, w.line_no)
UNION ALL
SELECT 'target_feed', l.batch_no, l.line_no, w.batch_no, w.line_no, l.target_amount IS NOT DISTINCT FROM w.target_amount
  FROM typed_targets l JOIN tgt w ON l.region = w.region AND l.quarter = w.quarter
  WHERE l.valid AND (l.batch_no, l.line_no) <> (w.batch_no, w.line_no))"""
)
BATCH_INTAKE_SUMMARY_SQL = statement(
    ", lines AS (" + rejected_union_sql() + "),\n"
    """per_batch AS (SELECT table_name, batch_no, count(*) AS rows, count(*) FILTER (WHERE refused) AS rejected_rows
               FROM lines GROUP BY table_name, batch_no),
stored AS (
  SELECT 'farm_registry' AS table_name, batch_no, count(*) AS n FROM sup GROUP BY batch_no
  UNION ALL SELECT 'order_feed', batch_no, count(*) FROM ord GROUP BY batch_no
  UNION ALL SELECT 'target_feed', batch_no, count(*) FROM tgt GROUP BY batch_no
  UNION ALL SELECT 'cert_feed', batch_no, count(*) FROM typed_certs
    WHERE valid AND supplier_id IN (SELECT supplier_id FROM sup) GROUP BY batch_no
  UNION ALL SELECT 'harvest_feed', batch_no, count(*) FROM typed_harvests
    WHERE valid AND supplier_id IN (SELECT supplier_id FROM sup) GROUP BY batch_no)
SELECT p.table_name, p.batch_no, p.rows, coalesce(s.n, 0) AS accepted_rows, p.rejected_rows,
       p.rows - coalesce(s.n, 0) - p.rejected_rows AS skipped_rows
FROM per_batch p LEFT JOIN stored s USING (table_name, batch_no)"""
)
LATE_ORDER_LINES_SQL = statement(
    """, flagged AS (
  SELECT quarter, region, total_price,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE)
           > last_day(make_date(year(order_date), quarter(order_date) * 3, 1)) AS late
  FROM ordq)
SELECT quarter, region, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       CAST(coalesce(sum(total_price) FILTER (WHERE late), 0) AS DECIMAL(22,2)) AS late_revenue
FROM flagged GROUP BY quarter, region"""
)
REVENUE_RESTATEMENT_SQL = statement(
    """, early AS (
  SELECT o.order_id, o.total_price, o.order_date, s.region
  FROM typed_orders o JOIN sup s ON o.supplier_id = s.supplier_id
  WHERE o.valid AND o.received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY o.batch_no, o.line_no) = 1),
c AS (SELECT region, sum(total_price) AS v FROM early
      WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY region),
n AS (SELECT region, sum(total_price) AS v FROM ord
      WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY region)
SELECT coalesce(c.region, n.region) AS region,
       CAST(coalesce(c.v, 0) AS DECIMAL(22,2)) AS revenue_at_close,
       CAST(coalesce(n.v, 0) AS DECIMAL(22,2)) AS revenue_now,
       CAST(coalesce(n.v, 0) - coalesce(c.v, 0) AS DECIMAL(23,2)) AS change
FROM c FULL JOIN n ON c.region = n.region"""
)
