"""Approximate jobs stay within their stated error of the exact answer."""

import math

import pytest

from furrow import jobs
from furrow.plans.reference_sql import statement

from .compare import duck


@pytest.fixture(scope="module", params=["small", "odd"])
def feeds_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_quantiles_are_within_one_percent_of_positions(spark, feeds_dir):
    got = {r["region"]: r for r in jobs.order_value_quantiles(spark, feeds_dir).collect()}
    con = duck(feeds_dir)
    values = {}
    sql = statement(
        "SELECT region, total_price FROM ord WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'"
    )
    for region, price in con.execute(sql).fetchall():
        values.setdefault(region, []).append(price)
    assert set(got) == set(values)
    for region, v in values.items():
        v.sort()
        n = len(v)
        assert got[region]["order_count"] == n
        slack = math.ceil(0.01 * n)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            allowed = {v[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got[region][col] in allowed, (region, col)


def test_distinct_supplier_estimates_are_within_five_percent(spark, feeds_dir):
    got = {(r["quarter"], r["region"]): r["active_suppliers"] for r in jobs.active_suppliers_approx(spark, feeds_dir).collect()}
    exact = dict(
        ((q, region), n)
        for q, region, n in duck(feeds_dir)
        .execute(statement("SELECT quarter, region, count(DISTINCT supplier_id) FROM ordq GROUP BY ALL"))
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
