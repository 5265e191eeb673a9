"""SQL over the stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from furrow.plans.reference_sql import statement
from furrow.sources.store import Store

#: How much of the revenue of 2025-Q4 came from suppliers that held each certificate on the order date.
REVENUE_BY_CERTIFICATE = """
SELECT region, cert_name, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS order_count
FROM (
  SELECT DISTINCT s.region, c.cert_name, o.order_id, o.total_price
  FROM orders o
  JOIN suppliers s ON s.supplier_id = o.supplier_id
  JOIN certifications c ON c.supplier_id = o.supplier_id
    AND c.issue_date <= o.order_date AND (c.valid_until IS NULL OR c.valid_until >= o.order_date)
  WHERE o.order_date BETWEEN DATE'2025-10-01' AND DATE'2025-12-31')
GROUP BY region, cert_name
"""


def run_statement(store: Store, query: str = REVENUE_BY_CERTIFICATE) -> DataFrame:
    """The result of a query over suppliers, orders, sales_targets, certifications and harvest_log, as committed now.

    The tables are temporary views of the store's session, which keep these names until the next call.
    """
    store.create_views()
    return store.spark.sql(query)


# Reference statement (DuckDB) of the default query, used by the tests.
REVENUE_BY_CERTIFICATE_SQL = statement(
    """SELECT o.region, n.cert_name, CAST(sum(o.total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS order_count
FROM ordq o, (SELECT DISTINCT cert_name FROM typed_certs WHERE valid) n
WHERE o.quarter = '2025-Q4' AND EXISTS (
  SELECT 1 FROM typed_certs c WHERE c.valid AND c.cert_name = n.cert_name AND c.supplier_id = o.supplier_id
  AND c.issue_date <= o.order_date AND (c.valid_until IS NULL OR c.valid_until >= o.order_date))
GROUP BY o.region, n.cert_name"""
)
