"""Revenue known at quarter close, with late corrections, worked by hand."""

from decimal import Decimal as D

import pytest

from furrow.plans import audit
from furrow.sources.feeds import Feeds

from .builders import feed


@pytest.mark.parametrize(
    ("grace", "at_close"),
    [(0, {"North": "0.00", "South": "0.00"}), (1, {"North": "0.00", "South": "0.00"}), (2, {"North": "10.00", "South": "0.00"})],
)
def test_lines_count_through_the_last_day_of_grace(spark, grace, at_close):
    # Delivery 1 is received on 2 January 2024, delivery 2 a day later.
    orders = [(1, 1, "2023-12-30", "10.00", 1, 1), (1, 1, "2023-12-30", "99.00", 2, 1), (2, 2, "2023-12-31", "4.00", 2, 2)]
    feeds = Feeds(
        spark,
        farm_registry=feed(spark, "farm_registry", [(1, "Alder", "North"), (2, "Birch", "South")]),
        order_feed=feed(spark, "order_feed", orders),
    )
    now = {"North": D("10.00"), "South": D("4.00")}
    got = {r["region"]: r for r in audit.revenue_restatement(feeds, "2023-Q4", grace).collect()}
    expected = {region: D(value) for region, value in at_close.items()}
    assert {k: r["revenue_at_close"] for k, r in got.items()} == expected
    assert {k: r["change"] for k, r in got.items()} == {k: now[k] - expected[k] for k in now}
