"""Operators against brute-force versions on random rows with copies and ties."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from furrow.operators.conform import typed_feed
from furrow.operators.first_wins import first_arrival, new_rows
from furrow.operators.ids import assign_ids
from furrow.operators.ranking import rank_within, top_k

from .builders import feed


def random_lines(spark, n=400, seed=7, partitions=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        batch, line = rnd.randint(1, 5), rnd.randint(1, 60)
        rows.append((batch, line, rnd.randint(1, 40), rnd.randint(-5, 50)))
    # Copies of a line must be identical, as in the feeds.
    by_line = {}
    for b, line, key, v in rows:
        by_line.setdefault((b, line), (key, v))
    out = [(b, line, *by_line[(b, line)]) for b, line, _, _ in rows]
    return spark.createDataFrame(out, "batch_no int, line_no bigint, k int, v int").repartition(partitions), out


def test_first_arrival_matches_brute_force(spark):
    df, rows = random_lines(spark)
    want = {}
    for b, line, k, v in sorted(rows):
        want.setdefault(k, (b, line, v))
    got = {r["k"]: (r["batch_no"], r["line_no"], r["v"]) for r in first_arrival(df, ["k"], ["v"]).collect()}
    assert got == want


def test_first_arrival_does_not_depend_on_partitioning(spark):
    df, _ = random_lines(spark)
    a = first_arrival(df.repartition(1), ["k"], ["v"])
    b = first_arrival(df.repartition(13, "v"), ["k"], ["v"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_new_rows_skip_stored_keys_and_replays(spark):
    df, _ = random_lines(spark)
    stored = first_arrival(df.filter("k <= 20"), ["k"], ["v"])
    fresh = new_rows(stored, df, ["k"], ["v"])
    assert {r["k"] for r in fresh.collect()} == {r["k"] for r in df.filter("k > 20").collect()}
    both = stored.unionByName(fresh)
    assert new_rows(both, df, ["k"], ["v"]).count() == 0


def test_ids_are_gap_free_in_arrival_order(spark):
    df, rows = random_lines(spark, n=500)
    for block in (1, 7, 1000):
        got = assign_ids(df, "id", start=11, block=block).collect()
        ids = sorted(r["id"] for r in got)
        assert ids == list(range(11, 11 + len(rows)))
        by_arrival = sorted(got, key=lambda r: (r["batch_no"], r["line_no"], r["id"]))
        assert [r["id"] for r in by_arrival] == ids


def test_rank_within_matches_window_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ABCD"), i, Decimal(rnd.randint(-20, 60)) / 4) for i in range(600)]
    rows += [("E", 1000 + i, Decimal("7.50")) for i in range(30)]  # one value shared by a whole group
    df = spark.createDataFrame(rows, "g string, id int, m decimal(12,2)")
    want = {
        r["id"]: r["r"]
        for r in df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("m").desc()))).collect()
    }
    for ranges in (1, 4, 64):
        got = {r["id"]: r["rank"] for r in rank_within(df, "g", "m", ranges=ranges).collect()}
        assert got == want


def test_top_k_keeps_all_ties_at_the_cut(spark):
    df = spark.createDataFrame(
        [("A", 1, 10), ("A", 2, 9), ("A", 3, 8), ("A", 4, 8), ("A", 5, 1), ("B", 6, 3)], "g string, id int, m int"
    )
    got = sorted((r["id"], r["rank"]) for r in top_k(df, "g", "m", 3).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 3), (6, 1)]


def test_a_key_holding_a_third_of_the_rows(spark):
    rnd = random.Random(11)
    rows = []
    for line in range(1, 3001):
        key = 7 if line % 3 == 0 else rnd.randint(100, 400)
        rows.append((1 + line % 4, line, key, rnd.randint(1, 9)))
    df = spark.createDataFrame(rows, "batch_no int, line_no bigint, k int, v int").repartition(9)
    want = {}
    for b, line, k, v in sorted(rows):
        want.setdefault(k, (b, line, v))
    winners = first_arrival(df, ["k"], ["v"], where="v > 0")
    assert "partial_min" in winners._jdf.queryExecution().toString()
    assert {r["k"]: (r["batch_no"], r["line_no"], r["v"]) for r in winners.collect()} == want
    ids = sorted(r["id"] for r in assign_ids(df.filter("k = 7"), "id", block=50).collect())
    assert ids == list(range(1, 1001))


def test_each_date_and_amount_is_parsed_once_per_line(spark):
    orders = feed(spark, "order_feed", [(10, 1, "2024-01-05", "1.00", 1, 1)])
    plan = typed_feed(orders, "order_feed")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2
