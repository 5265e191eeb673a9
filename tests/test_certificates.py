"""Certificates, ignored corrections and revenue trends, worked by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from furrow.plans import accepted as acc
from furrow.plans import audit
from furrow.plans import reports as rep
from furrow.sources.feeds import Feeds

from .builders import feed


@pytest.fixture()
def feeds(spark):
    orders = [
        (1, 1, "2025-01-10", "10.00", 1, 1),
        (2, 1, "2025-02-01", "20.00", 1, 2),
        (3, 1, "2025-02-02", "30.00", 1, 3),
        (4, 2, "2025-03-01", "40.00", 1, 4),
        (5, 3, "2025-12-31", "-5.00", 1, 5),
        (4, 3, "2025-04-01", "41.00", 2, 1),
        (4, 2, "2025-03-32", "99.00", 2, 2),
    ]
    certs = [
        (1, "Organic", "2025-01-11", "2025-02-01"),
        (1, "Organic", "2025-01-11", "2025-02-01"),
        (1, "Fair", "2025-01-20", "2025-01-15"),
        (2, "Fair", "2025-03-01", None),
    ]
    return Feeds(
        spark,
        farm_registry=feed(spark, "farm_registry", [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "South")]),
        order_feed=feed(spark, "order_feed", orders),
        cert_feed=feed(spark, "cert_feed", certs),
    )


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_correction_can_move_an_order(feeds):
    assert rows(audit.correction_impact(feeds)) == [
        ("2025-Q1", "North", D("100.00"), D("60.00"), D("-40.00"), 1),
        ("2025-Q2", "South", D("0.00"), D("41.00"), D("41.00"), 0),
        ("2025-Q4", "South", D("-5.00"), D("-5.00"), D("0.00"), 0),
    ]


def test_trend_has_four_quarters_across_a_year_end(feeds):
    got = rows(rep.supplier_revenue_trend(acc.order_winners(feeds), "2025-Q2"))
    assert [r[3:] for r in got if r[0] == 1] == [
        ("2024-Q3", D("0.00"), None),
        ("2024-Q4", D("0.00"), D("0.00")),
        ("2025-Q1", D("60.00"), D("60.00")),
        ("2025-Q2", D("0.00"), D("-60.00")),
    ]
    assert {r[0] for r in got} == {1, 2}
