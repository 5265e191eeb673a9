"""The stored form of each feed: which lines a load keeps.

* suppliers, orders, targets: per key, the first valid line to arrive
  (insert if absent);
* certifications, harvests: every valid line, numbered 1, 2, 3 ... in
  arrival order.

Lines that refer to a supplier must name a stored supplier.  The supplier
check is an inner join on ``supplier_id`` taken *before* choosing the first
arrival, because an order line with an unknown supplier is invalid and a
later valid line of the same order id is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.conform import typed_feed
from furrow.operators.first_wins import first_arrival
from furrow.operators.ids import assign_ids
from furrow.plans.reference_sql import statement
from furrow.sources.feeds import CERTS, HARVESTS, ORDERS, SUPPLIERS, TARGETS, Feeds

SUPPLIER_COLUMNS = ["supplier_id", "farm_name", "region"]
ORDER_COLUMNS = ["order_id", "supplier_id", "order_date", "total_price"]
TARGET_COLUMNS = ["region", "quarter", "target_amount"]
CERT_COLUMNS = ["cert_id", "supplier_id", "cert_name", "issue_date", "valid_until"]
HARVEST_COLUMNS = ["harvest_id", "supplier_id", "crop_type", "quantity_kg", "harvest_date"]


def valid_lines(feeds: Feeds, name: str) -> DataFrame:
    """Typed lines of a feed that pass every per-line check (supplier aside)."""
    return typed_feed(feeds[name], name).filter(F.col("valid"))


def supplier_winners(feeds: Feeds) -> DataFrame:
    """First valid register line per supplier id, with its arrival position."""
    lines = typed_feed(feeds[SUPPLIERS], SUPPLIERS)
    return first_arrival(lines, ["supplier_id"], ["farm_name", "region"], where="valid")


def accepted_suppliers(feeds: Feeds) -> DataFrame:
    return supplier_winners(feeds).select(*SUPPLIER_COLUMNS)


def with_known_supplier(lines: DataFrame, suppliers: DataFrame, columns=("region", "farm_name")) -> DataFrame:
    """Lines whose supplier is stored, with the supplier's columns attached.

    ``suppliers`` has one row per ``supplier_id``, so the inner join keeps
    each line at most once.  Spark broadcasts the supplier side when its
    measured size is under the broadcast threshold (adaptive execution checks
    the real size at run time) and shuffles both sides otherwise; a supplier
    holding a large share of the lines is split by adaptive skew handling.
    """
    side = suppliers.select("supplier_id", *columns)
    return lines.join(side, "supplier_id", "inner")


def order_winners(
    feeds: Feeds, suppliers: DataFrame | None = None, with_receipt: bool = False, columns=("region", "farm_name")
) -> DataFrame:
    """Accepted orders with their winning line and the given supplier columns.

    Has order_id, batch_no, line_no, supplier_id, order_date, total_price,
    the supplier columns, and received_at with ``with_receipt``.  Supplier
    text is joined to the winners, so it stays out of the shuffle of all lines.
    Fields inside the winner struct cannot be pruned later, so the receipt
    time is only carried (and read) when asked for.
    """
    suppliers = accepted_suppliers(feeds) if suppliers is None else suppliers
    lines = with_known_supplier(typed_feed(feeds[ORDERS], ORDERS), suppliers, columns=())
    receipt = ["received_at"] if with_receipt else []
    winners = first_arrival(
        lines, ["order_id"], ["supplier_id", "order_date", "total_price", *receipt], where="valid"
    )
    return with_known_supplier(winners, suppliers, columns) if columns else winners


def accepted_orders(feeds: Feeds) -> DataFrame:
    return order_winners(feeds, columns=()).select(*ORDER_COLUMNS)


def target_winners(feeds: Feeds) -> DataFrame:
    lines = typed_feed(feeds[TARGETS], TARGETS)
    return first_arrival(lines, ["region", "quarter"], ["target_amount"], where="valid")


def accepted_targets(feeds: Feeds) -> DataFrame:
    return target_winners(feeds).select(*TARGET_COLUMNS)


def kept_certifications(feeds: Feeds, suppliers: DataFrame | None = None) -> DataFrame:
    """Valid certification lines of stored suppliers, copies included."""
    suppliers = accepted_suppliers(feeds) if suppliers is None else suppliers
    return with_known_supplier(valid_lines(feeds, CERTS), suppliers, columns=())


def accepted_certifications(feeds: Feeds, start: int | F.Column = 1) -> DataFrame:
    numbered = assign_ids(kept_certifications(feeds), "cert_id", start=start)
    return numbered.select(*CERT_COLUMNS)


def kept_harvests(feeds: Feeds, suppliers: DataFrame | None = None) -> DataFrame:
    """Valid harvest lines of stored suppliers; nothing is de-duplicated."""
    suppliers = accepted_suppliers(feeds) if suppliers is None else suppliers
    return with_known_supplier(valid_lines(feeds, HARVESTS), suppliers, columns=())


def accepted_harvests(feeds: Feeds, start: int | F.Column = 1) -> DataFrame:
    numbered = assign_ids(kept_harvests(feeds), "harvest_id", start=start)
    return numbered.select(*HARVEST_COLUMNS)


# Reference statements (DuckDB) of the stored forms, used by the tests.
ACCEPTED_SUPPLIERS_SQL = statement("SELECT supplier_id, farm_name, region FROM sup")
ACCEPTED_ORDERS_SQL = statement("SELECT order_id, supplier_id, order_date, total_price FROM ord")
ACCEPTED_TARGETS_SQL = statement("SELECT region, quarter, target_amount FROM tgt")
ACCEPTED_CERTIFICATIONS_SQL = statement(
    """SELECT row_number() OVER (ORDER BY c.batch_no, c.line_no) AS cert_id,
       c.supplier_id, c.cert_name, c.issue_date, c.valid_until
FROM typed_certs c WHERE c.valid AND c.supplier_id IN (SELECT supplier_id FROM sup)"""
)
ACCEPTED_HARVESTS_SQL = statement(
    """SELECT row_number() OVER (ORDER BY h.batch_no, h.line_no) AS harvest_id,
       h.supplier_id, h.crop_type, h.quantity_kg, h.harvest_date
FROM typed_harvests h WHERE h.valid AND h.supplier_id IN (SELECT supplier_id FROM sup)"""
)
