"""Monthly editions, the supplier scorecard and queries by table name, on hand-worked rows."""

import os
from decimal import Decimal as D

import pytest

from furrow.plans import accepted as acc
from furrow.plans import editions, stored_sql
from furrow.plans import suppliers as sup
from furrow.sources.feeds import Feeds
from furrow.sources.store import Store

from .builders import feed

REGISTER = [(1, "Alder", "North", 1, 1), (2, "Birch", "North", 3, 1), (3, "Cedar", "South", 1, 2)]
# Order 10 arrives first with supplier 2, who is registered in delivery 3 only; until then its second line counts.
ORDERS = [
    (10, 2, "2024-01-05", "100.00", 1, 1),
    (10, 1, "2024-01-06", "30.00", 2, 1),
    (11, 1, "2024-02-06", "5.00", 1, 2),
    (12, 3, "2024-02-06", "8.00", 4, 1),
    (13, 1, "2024-04-01", "900.00", 1, 3),
]
TARGETS = [("North", "2024-Q1", "50.00", 1, 1), ("South", "2024-Q1", "80.00", 5, 1), ("East", "2024-Q1", "0.00", 1, 2)]


def feeds_until(spark, batch):
    rows = {"farm_registry": REGISTER, "order_feed": ORDERS, "target_feed": TARGETS}
    return Feeds(spark, None, **{n: feed(spark, n, r).filter(f"batch_no <= {batch}") for n, r in rows.items()})


def test_editions_follow_the_deliveries_and_stay_as_published(spark, scratch):
    store = Store(spark, os.path.join(scratch, "stores", "editions"))
    want = {1: [("North", "5.00", "10.00")], 2: [("North", "35.00", "70.00")], 3: [("North", "105.00", "210.00")]}
    want[4], want[5] = want[3], [*want[3], ("South", "8.00", "10.00")]
    for batch in (2, 2, 5):
        got = editions.publish_editions(store, feeds_until(spark, batch), "2024-Q1").collect()
        rows = sorted((r.batch_no, r.region, str(r.actual_revenue), str(r.percent_of_target)) for r in got)
        assert rows == [(b, *r) for b in range(1, batch + 1) for r in want[b]]
    with pytest.raises(ValueError):
        editions.publish_editions(store, feeds_until(spark, 1), "2024Q1")


def test_scorecard_never_multiplies_sums(spark):
    feeds = feeds_until(spark, 5).replace(
        harvest_feed=feed(spark, "harvest_feed", [(1, "Figs", "2.50", "2024-03-31")] * 3 + [(1, "Figs", "9", "2024-04-01")]),
        cert_feed=feed(spark, "cert_feed", [(1, "Organic", "2024-01-01", "")] * 2 + [(2, "Organic", "2024-01-01", "2024-03-30")]),
    )
    rows = [acc.accepted_suppliers(feeds), acc.accepted_orders(feeds), acc.accepted_harvests(feeds), acc.accepted_certifications(feeds)]
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in sup.supplier_scorecard(*rows, "2024-Q1").collect())
    assert got == [(1, D("5.00"), 1, 2, D("7.50"), True), (2, D("100.00"), 1, 1, D("0.00"), False), (3, D("8.00"), 1, 1, D("0.00"), False)]
    idle = sup.supplier_scorecard(*rows, "2025-Q1").filter("supplier_id = 3").first()
    assert (idle.total_revenue, idle.order_count, idle.regional_rank) == (D("0.00"), 0, None)


def test_stored_tables_answer_sql_by_name(spark, scratch):
    store = Store(spark, os.path.join(scratch, "stores", "by-name"))
    feeds = feeds_until(spark, 5)
    store.replace("suppliers", acc.accepted_suppliers(feeds))
    store.replace("orders", acc.accepted_orders(feeds))
    for table in ("sales_targets", "certifications", "harvest_log"):
        store.create_if_missing(table)
    query = "SELECT s.region, sum(o.total_price) FROM Suppliers s JOIN ORDERS o USING (supplier_id) GROUP BY s.region"
    assert sorted(map(tuple, stored_sql.run_statement(store, query).collect())) == [("North", D("1005.00")), ("South", D("8.00"))]
    with pytest.raises(Exception, match="(?i)not_found"):
        stored_sql.run_statement(store, "SELECT * FROM no_such_table")


def test_periods_are_answered_from_stored_summaries(spark, scratch):
    store = Store(spark, os.path.join(scratch, "stores", "activity"))
    sup.store_activity(store, acc.order_winners(feeds_until(spark, 5)))
    got = {tuple(r) for r in sup.active_suppliers_any_period(store).collect()}
    assert got == {
        ("2024-Q1", "2024-Q1", "North", 2.0),
        ("2024-Q1", "2024-Q1", "South", 1.0),
        ("2024-Q2", "2024-Q2", "North", 1.0),
        ("2024-Q1", "2024-Q2", "North", 2.0),
        ("2024-Q1", "2024-Q2", "South", 1.0),
    }
    sup.store_activity(store, acc.order_winners(feeds_until(spark, 5)).limit(0))
    assert sup.active_suppliers_any_period(store).count() == 0
