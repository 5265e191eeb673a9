"""Suppliers registered twice, against a comparison of all pairs, and forecasts on hand-worked revenue."""

import datetime as dt
import unicodedata
from decimal import Decimal as D

import pytest

from furrow import jobs
from furrow.operators.groups import linked_groups
from furrow.plans.duplicates import duplicate_suppliers
from furrow.plans.forecast import revenue_forecast


def plain(text):
    return "".join(c for c in text.lower().replace("ς", "σ") if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def alike(a, b):
    if len(a) > len(b):
        a, b = b, a
    if not a or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        other = [(x, y) for x, y in zip(a, b, strict=True) if x != y]
        return len(other) <= 1 and all(x.isalpha() and y.isalpha() for x, y in other)
    return any(b[i].isalpha() and b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_groups(rows):
    rows = [(i, plain(n), plain(r)) for i, n, r in rows]
    group, changed = {i: i for i, _, _ in rows}, True
    links = [(i, j) for i, n, r in rows for j, m, q in rows if i < j and r == q and alike(n, m)]
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != group[j]
            group[i] = group[j] = low
    linked = {x for pair in links for x in pair}
    return {i: group[i] for i in linked}


def test_duplicates_equal_a_comparison_of_all_pairs(spark):
    names = ["Oak Farm", "oak-farm", "OAK FARMS", "Oak Farmer", "Unit 3", "Unit 4", "Unit", "Unitt", "--", "...", "A", "b", "ΟΔΟΣ Α", "οδοσα", "Elm", "Lme", "ab", "ba", "İl", "il"]
    rows = [(i, n, r) for i, (n, r) in enumerate((n, r) for r in ("North", "NORTH ", "South") for n in names)]
    got = duplicate_suppliers(spark.createDataFrame(rows, "supplier_id long, farm_name string, region string")).collect()
    assert {r.supplier_id: r.group_id for r in got} == brute_groups(rows) and len(got) == len({r.supplier_id for r in got})
    assert duplicate_suppliers(spark.createDataFrame([], "supplier_id long, farm_name string, region string")).count() == 0


def test_duplicates_of_the_register(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [tuple(r) for r in jobs.accepted_suppliers(spark, folder).select("supplier_id", "farm_name", "region").collect()]
        assert {r.supplier_id: r.group_id for r in jobs.duplicate_suppliers(spark, folder).collect()} == brute_groups(rows)


def test_long_chains_are_one_group(spark):
    links = spark.range(300).selectExpr("id * 7919 % 301 AS a", "(id + 1) * 7919 % 301 AS b")
    assert {tuple(r) for r in linked_groups(links).collect()} == {(n, 0) for n in range(301)}


def orders(spark, series):
    """One order in the middle of each quarter from 2023-Q1 on; no order where the amount is None."""
    rows = [(region, dt.date(2023 + q // 4, q % 4 * 3 + 2, 1), D(v)) for region, values in series.items() for q, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, "region string, order_date date, total_price decimal(10,2)")


def test_the_rule_with_the_smallest_past_error_forecasts(spark):
    seasons = [100, 200, 300, 400]
    table = orders(
        spark,
        {
            "Seasonal": seasons * 3,
            "Growing": [v * 2**y for y in range(3) for v in seasons],
            "Steps": [10] * 9 + [50] * 3,
            "New": [None] * 10 + [5, 7],
            "Gaps": [8, None, None, None] * 3,
        },
    )
    targets = spark.createDataFrame([("Seasonal", "2026-Q1", D(50)), ("Growing", "2026-Q1", D(0)), ("New", "2025-Q4", D(1))], "region string, quarter string, target_amount decimal(10,2)")
    got = {r.region: r for r in revenue_forecast(table, targets, "2026-Q1").collect()}
    assert {k: (r.expected_revenue, r.rule) for k, r in got.items()} == {
        "Seasonal": (D(100), "year_earlier"),
        "Growing": (D(800), "year_earlier_with_growth"),
        "Steps": (D(50), "latest_quarter"),
        "New": (D(7), "latest_quarter"),
        "Gaps": (D(8), "year_earlier"),
    }
    assert (got["Seasonal"].mean_error, got["Seasonal"].tested_quarters, got["Seasonal"].percent_of_target) == (0, 4, D(200))
    assert (got["New"].mean_error, got["New"].tested_quarters, got["New"].target_amount) == (None, 0, None)
    assert got["Growing"].percent_of_target is None


def test_forecasts_use_only_what_was_known_before_the_quarter(spark):
    table = orders(spark, {"North": [100, 200, 300, 400] * 3})
    none = spark.createDataFrame([], "region string, quarter string, target_amount decimal(10,2)")
    early = revenue_forecast(table, none, "2025-Q2").first()
    assert (early.expected_revenue, early.tested_quarters) == (D(200), 1)
    # Two quarters after the latest order, past quarters are forecast from as far ahead.
    later = revenue_forecast(table, none, "2026-Q2").first()
    assert (later.expected_revenue, later.rule, later.tested_quarters) == (D(200), "year_earlier", 3)
    assert revenue_forecast(table.limit(0), none, "2026-Q1").count() == 0
    with pytest.raises(ValueError):
        revenue_forecast(table, none, "2026Q1")
