"""Quarterly reports on a hand-made register covering ties, namesakes, boundary days,
refunds, regions without targets and exact percentages."""

from decimal import Decimal as D

import pytest

from furrow.plans import accepted as acc
from furrow.plans import reports as rep
from furrow.sources.feeds import Feeds

from .builders import feed

SUPPLIERS = [
    (1, "Alder", "North"),
    (2, "Birch", "North"),
    (3, "Cedar", "North"),
    (4, "Dogwood", "North"),
    (5, "Elm", "North"),
    (6, "Fir", "South"),
    (7, "Fir", "South"),
    (8, "Gum", "South"),
    (9, "Hazel", "South"),
    (10, "Ivy", "East"),
    (11, "Juniper", "West"),
]
ORDERS = [
    (1, 1, "2024-01-01", "300.00"),
    (2, 1, "2024-03-31", "200.00"),
    (3, 2, "2024-02-29", "400.00"),
    (4, 3, "2024-02-10", "300.00"),
    (5, 4, "2024-02-11", "300.00"),
    (6, 5, "2024-02-12", "100.00"),
    (7, 5, "2023-12-31", "9000.00"),
    (8, 5, "2024-04-01", "9000.00"),
    (9, 6, "2024-01-15", "100.00"),
    (10, 7, "2024-01-16", "100.00"),
    (11, 8, "2024-01-17", "6.00"),
    (12, 8, "2024-01-18", "-5.00"),
    (13, 10, "2024-03-01", "50.00"),
    (14, 11, "2024-04-02", "70.00"),
]
TARGETS = [
    ("North", "2024-Q1", "2400.00"),
    ("North", "2024-Q2", "1.00"),
    ("South", "2024-Q1", "20000.00"),
    ("West", "2024-Q1", "0.00"),
    ("West", "2024-Q2", "0.00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    feeds = Feeds(
        spark,
        None,
        farm_registry=feed(spark, "farm_registry", SUPPLIERS),
        order_feed=feed(spark, "order_feed", ORDERS),
        target_feed=feed(spark, "target_feed", TARGETS),
    )
    orders = acc.order_winners(feeds).select(
        "order_id", "supplier_id", "order_date", "total_price", "region", "farm_name"
    )
    return orders, acc.accepted_targets(feeds)


def test_regional_performance(tables):
    orders, targets = tables
    got = sorted(tuple(r) for r in rep.regional_performance(orders, targets, "2024-Q1").collect())
    assert got == [
        ("North", D("1600.00"), D("2400.00"), D("66.67")),
        ("South", D("201.00"), D("20000.00"), D("1.01")),
    ]


def test_top_suppliers_keeps_ties_and_namesakes_in_order(tables):
    orders, _ = tables
    got = [tuple(r) for r in rep.top_suppliers(orders, "2024-Q1").collect()]
    assert got[:3] == [("East", "Ivy", D("50.00"), 1), ("North", "Alder", D("500.00"), 1), ("North", "Birch", D("400.00"), 2)]
    assert sorted(got[3:5]) == [("North", "Cedar", D("300.00"), 3), ("North", "Dogwood", D("300.00"), 3)]
    assert got[5:] == [("South", "Fir", D("100.00"), 1), ("South", "Fir", D("100.00"), 1), ("South", "Gum", D("1.00"), 3)]


def test_rank_in_region_ranks_everyone(tables):
    orders, _ = tables
    got = {r["supplier_id"]: r["regional_rank"] for r in rep.rank_in_region(orders, "2024-Q1").collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 1, 7: 1, 8: 3, 10: 1}


def test_zero_target_with_orders_fails(tables):
    orders, targets = tables
    with pytest.raises(Exception, match="target_amount is zero"):
        rep.regional_performance(orders, targets, "2024-Q2").collect()


def test_malformed_quarter_parameter_fails(tables):
    orders, targets = tables
    with pytest.raises(ValueError):
        rep.regional_performance(orders, targets, "2024Q1")


def test_gaps_between_reports(tables):
    orders, targets = tables
    assert [tuple(r) for r in rep.targets_without_revenue(orders, targets, "2024-Q1").collect()] == [
        ("West", D("0.00"))
    ]
    missing = rep.revenue_without_target(orders, targets, "2024-Q1").collect()
    assert [(r["region"], r["actual_revenue"], r["order_count"], r["supplier_count"]) for r in missing] == [
        ("East", D("50.00"), 1, 1)
    ]


def test_reconciliation_adds_up(tables):
    orders, targets = tables
    rows = {r["region"]: r for r in rep.report_reconciliation(orders, targets, "2024-Q1").collect()}
    assert set(rows) == {"North", "South", "East"}
    assert all(r["difference"] == 0 for r in rows.values())
    assert rows["East"]["report_revenue"] is None
    assert rows["North"]["report_revenue"] == rows["North"]["region_revenue"] == D("1600.00")


def test_every_quarter_at_once_equals_each_quarter(tables):
    orders, targets = tables
    everything = rep.top_suppliers_all_quarters(orders).collect()
    for quarter in {r["quarter"] for r in everything}:
        one = sorted(tuple(r) for r in rep.top_suppliers(orders, quarter).collect())
        tagged = sorted(
            (r["region"], r["farm_name"], r["total_revenue"], r["regional_rank"])
            for r in everything
            if r["quarter"] == quarter
        )
        assert one == tagged


def test_quantiles_and_distinct_estimates(tables):
    orders, _ = tables
    q = {r["region"]: r for r in rep.order_value_quantiles(orders, "2024-Q1").collect()}
    assert q["North"]["order_count"] == 6
    assert q["North"]["p50"] == D("300.00") and q["North"]["p99"] == D("400.00")
    active = {(r["quarter"], r["region"]): r["active_suppliers"] for r in rep.active_suppliers_approx(orders).collect()}
    assert active[("2024-Q1", "North")] == 5.0 and active[("2024-Q1", "South")] == 3.0
