"""Revenue that follows the stored orders without summing them again."""

import os
from decimal import Decimal as D

from furrow.plans import accepted as acc
from furrow.plans import reports as rep
from furrow.plans.loads import insert_if_absent, rewrite
from furrow.plans.running_revenue import supplier_revenue, update_revenue
from furrow.sources.feeds import ORDERS, Feeds
from furrow.sources.store import Store

from .builders import empty, feed

FIRST = [(10, 1, "2025-10-05", "100.00"), (11, 2, "2025-11-06", "50.00"), (12, 2, "2025-07-01", "1.00")]
# A correction that comes too late, a refund, and an order of an earlier quarter.
LATER = [(10, 1, "2025-10-05", "999.00"), (13, 1, "2025-12-31", "-4.50"), (14, 2, "2025-07-02", "2.00")]


def sums(store, quarter=None):
    return {(r.supplier_id, r.quarter): (r.total_revenue, r.order_count) for r in supplier_revenue(store, quarter).collect()}


def test_only_new_orders_are_added(spark, scratch):
    registry = feed(spark, "farm_registry", [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "South")])
    feeds = Feeds(spark, farm_registry=registry, order_feed=feed(spark, "order_feed", FIRST))
    store = Store(spark, os.path.join(scratch, "running-revenue"))
    store.replace("suppliers", acc.accepted_suppliers(feeds))
    rewrite(store, feeds, ORDERS)
    assert update_revenue(store) == store.folders("orders") and update_revenue(store) == []
    assert sums(store, "2025-Q4") == {(1, "2025-Q4"): (D("100.00"), 1), (2, "2025-Q4"): (D("50.00"), 1)}

    old = store.folders("orders")
    for _ in range(2):  # The second time, the delivery adds nothing.
        insert_if_absent(store, feeds, ORDERS, feed(spark, "order_feed", LATER, batch=2))
        assert update_revenue(store) == store.folders("orders")[len(old) :]
        old = store.folders("orders")
        assert sums(store) == {(1, "2025-Q4"): (D("95.50"), 2), (2, "2025-Q4"): (D("50.00"), 1), (2, "2025-Q3"): (D("3.00"), 2)}

    targets = spark.createDataFrame([("North", "2025-Q4", D("200.00"))], "region string, quarter string, target_amount decimal(12,2)")
    facts = store.read("orders").join(store.read("suppliers"), "supplier_id")
    got = rep.reports_on_revenue(supplier_revenue(store, "2025-Q4"), targets, "2025-Q4")
    assert [g.collect() for g in got] == [w.collect() for w in rep.quarterly_reports(facts, targets, "2025-Q4")]
    assert got[0].collect()[0].percent_of_target == D("72.75")

    # A load that replaces the orders replaces their sums.
    rewrite(store, feeds.replace(order_feed=empty(spark, "order_feed")), ORDERS)
    assert len(update_revenue(store)) == 1 and sums(store) == {}
