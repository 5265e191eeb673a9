"""Loads into a store: all-or-nothing, row-level with rejects, later deliveries, restarts."""

import os
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from furrow.operators import checks
from furrow.plans import accepted as acc
from furrow.plans import audit, loads
from furrow.sources.csv_files import read_feed_files, write_feed_files
from furrow.sources.feeds import Feeds
from furrow.sources.store import Store

from .builders import empty, feed
from .test_reports import ORDERS, SUPPLIERS, TARGETS


@pytest.fixture()
def store(spark, scratch, request):
    return Store(spark, os.path.join(scratch, "stores", re.sub(r"\W", "-", request.node.name)))


def base_feeds(spark, **override):
    frames = {
        "farm_registry": feed(spark, "farm_registry", SUPPLIERS),
        "order_feed": feed(spark, "order_feed", ORDERS),
        "target_feed": feed(spark, "target_feed", TARGETS),
        "cert_feed": empty(spark, "cert_feed"),
        "harvest_feed": empty(spark, "harvest_feed"),
    }
    frames.update(override)
    return Feeds(spark, None, **frames)


def table(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def test_clean_batch_loads_and_bad_batch_changes_nothing(spark, store):
    feeds = base_feeds(spark, harvest_feed=feed(spark, "harvest_feed", [(1, "Quinces", "73.25", "2024-05-03")] * 2))
    result = {r["table_name"]: (r["status"], r["rows_written"]) for r in loads.full_load(spark, feeds, store).collect()}
    assert result == {
        "suppliers": ("loaded", 11),
        "orders": ("loaded", 14),
        "sales_targets": ("loaded", 5),
        "certifications": ("loaded", 0),
        "harvest_log": ("loaded", 2),
    }
    assert [r[0] for r in store.read("harvest_log").orderBy("harvest_id").collect()] == [1, 2]
    assert store.read("certifications").schema.fieldNames()[0] == "cert_id"
    before = {t: table(store, t) for t in ("suppliers", "orders", "sales_targets", "harvest_log")}
    bad = [
        (20, 99, "2024-01-05", "5.00"),  # unknown supplier
    ]
    rejected = loads.full_load(spark, base_feeds(spark, order_feed=feed(spark, "order_feed", ORDERS + bad)), store)
    assert {r["status"] for r in rejected.collect()} == {"rejected"}
    assert {t: table(store, t) for t in before} == before


@pytest.mark.parametrize("table_name", ["suppliers", "orders", "sales_targets", "certifications", "harvest_log"])
def test_a_write_that_fails_at_any_table_leaves_all_as_they_were(spark, store, monkeypatch, table_name):
    first, tables = base_feeds(spark), ("suppliers", "orders", "sales_targets", "certifications", "harvest_log")
    loads.full_load(spark, first, store)
    before = {t: table(store, t) for t in tables}
    more = base_feeds(
        spark,
        farm_registry=feed(spark, "farm_registry", [*SUPPLIERS, (70, "Yew", "North")]),
        order_feed=feed(spark, "order_feed", [*ORDERS, (70, 70, "2024-01-09", "8.00")]),
    )
    write = Store._write

    def fail(self, name, df, partition_by=None):
        if name == table_name:
            df = self.spark.range(1).select(*(F.expr("raise_error('disk full')").alias(c) for c in df.columns))
        return write(self, name, df, partition_by)

    monkeypatch.setattr(Store, "_write", fail)
    for load in (loads.full_load, loads.quarantine_load) if table_name == "orders" else (loads.full_load,):
        with pytest.raises(Exception, match="disk full"):
            load(spark, more, store)
        assert {t: table(store, t) for t in tables} == before
    monkeypatch.undo()
    loads.full_load(spark, more, store)
    assert store.count("suppliers") == len(before["suppliers"]) + 1 and store.count("orders") == len(before["orders"]) + 1


def test_of_two_commits_at_one_time_the_later_fails(spark, store):
    other = Store(spark, store.root)
    rows = spark.createDataFrame([(1, "Alder", "North")], "supplier_id long, farm_name string, region string")
    with pytest.raises(Exception, match="(?i)exists"), store.one_commit():
        store.replace("suppliers", rows)
        other.replace("suppliers", rows.limit(0))
    assert store.count("suppliers") == other.count("suppliers") == 0


@pytest.mark.parametrize(
    "bad_line",
    [
        (1, 1, "2024-02-30", "10.00"),
        (30, 1, "2024-03", "10.00"),
        (31, 1, "2024-03-01", "NaN"),
        (32, 1, "2024-03-01", "10000000000"),
        (33, None, "2024-03-01", "1.00"),
    ],
)
def test_any_bad_value_rejects_the_whole_load(spark, store, bad_line):
    feeds = base_feeds(spark, order_feed=feed(spark, "order_feed", ORDERS + [bad_line]))
    assert {r["status"] for r in loads.full_load(spark, feeds, store).collect()} == {"rejected"}
    assert not store.exists("orders")


def test_repeated_keys_are_not_violations(spark, store):
    repeated = ORDERS + [(1, 1, "2024-01-02", "999.00")]
    feeds = base_feeds(spark, order_feed=feed(spark, "order_feed", repeated))
    assert {r["status"] for r in loads.full_load(spark, feeds, store).collect()} == {"loaded"}
    assert store.read("orders").filter("order_id = 1").first()["total_price"] == D("300.00")


def test_first_arrival_wins_within_and_across_deliveries(spark, store):
    feeds = base_feeds(spark)
    loads.full_load(spark, feeds, store)
    later = feed(
        spark,
        "order_feed",
        [
            (1, 1, "2024-01-01", "777.00", 5, 1),  # stored id: skipped
            (20, 1, "2024-01-02", "9.00", 5, 2),
            (20, 1, "2024-01-02", "1.00", 5, 3),  # same id later in the file
            (21, 99, "2024-01-02", "4.00", 5, 4),  # unknown supplier: refused
            (1, 99, "2024-01-02", "4.00", 5, 5),  # stored id, unknown supplier: not stored
        ],
    )
    loads.insert_if_absent(store, feeds, "order_feed", later)
    loads.insert_if_absent(store, feeds, "order_feed", later)  # replay
    rows = {r["order_id"]: r["total_price"] for r in store.read("orders").collect()}
    assert rows[1] == D("300.00") and rows[20] == D("9.00") and 21 not in rows
    assert len(rows) == 15


def test_targets_insert_only_new_pairs(spark, store):
    feeds = base_feeds(spark)
    loads.full_load(spark, feeds, store)
    later = feed(spark, "target_feed", [("North", "2024-Q1", "1.00", 3, 1), ("North", "2024-Q3", "5.00", 3, 2)])
    loads.insert_if_absent(store, feeds, "target_feed", later)
    rows = {(r[0], r[1]): r[2] for r in store.read("sales_targets").collect()}
    assert rows[("North", "2024-Q1")] == D("2400.00") and rows[("North", "2024-Q3")] == D("5.00")


def test_appends_continue_ids_without_deduplication(spark, store):
    feeds = base_feeds(spark, harvest_feed=feed(spark, "harvest_feed", [(1, "Fennel", "41.75", "2024-06-11")]))
    loads.full_load(spark, feeds, store)
    again = feed(spark, "harvest_feed", [(2, "Sorrel", "12.50", "2024-07-02", 2, 1)] * 2)
    loads.append_numbered(store, feeds, "harvest_feed", again)
    assert [(r[0], r[1]) for r in store.read("harvest_log").orderBy("harvest_id").collect()] == [(1, 1), (2, 2), (3, 2)]


def test_incremental_load_equals_one_load_for_every_split(spark, store, small_dir):
    feeds = Feeds(spark, small_dir)
    want = sorted(tuple(r) for r in acc.accepted_targets(feeds).collect())
    for first in (0, 1, 5):
        got = loads.incremental_load(spark, feeds, store, "target_feed", first)
        assert sorted(tuple(r) for r in got.collect()) == want


def test_quarantine_load_stores_valid_rows_and_rejects_the_rest(spark, store, small_dir):
    feeds = Feeds(spark, small_dir)
    summary = {r["table_name"]: r for r in loads.quarantine_load(spark, feeds, store).collect()}
    for name in ("farm_registry", "order_feed", "target_feed", "cert_feed", "harvest_feed"):
        t = loads.TABLE_OF[name]
        r = summary[t]
        assert r["accepted_rows"] + r["rejected_rows"] + r["skipped_rows"] == feeds[name].count()
    assert summary["orders"]["accepted_rows"] == acc.accepted_orders(feeds).count()
    assert summary["harvest_log"]["skipped_rows"] == 0
    rejects = store.read("rejected_rows")
    assert rejects.count() == rejects.dropDuplicates(["table_name", "batch_no", "line_no"]).count()


def test_restart_after_a_stop_equals_one_run(spark, scratch, small_dir):
    feeds = Feeds(spark, small_dir)
    whole = Store(spark, os.path.join(scratch, "stores", "whole"))
    loads.quarantine_load(spark, feeds, whole, run_id="a")
    stopped = Store(spark, os.path.join(scratch, "stores", "stopped"))

    def stop_after_orders(table):
        if table == "orders":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        loads.quarantine_load(spark, feeds, stopped, run_id="b", on_table_written=stop_after_orders)
    # A half-written next table that was never logged.
    stopped.replace("sales_targets", acc.accepted_targets(feeds).limit(2))
    loads.quarantine_load(spark, feeds, stopped, run_id="b")
    for t in ("suppliers", "orders", "sales_targets", "certifications", "harvest_log", "rejected_rows"):
        a, b = whole.read(t), stopped.read(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def test_manual_rows_load_after_every_file(spark, store):
    feeds = base_feeds(spark)
    rows = [
        ("40", "1", "2024-01-10", "12.00"),
        ("1", "1", "2024-01-10", "1.00"),  # stored id
        ("41", "99", "2024-01-10", "1.00"),  # unknown supplier
        ("42", "1", "2024-02-30", "1.00"),  # impossible date
        ("4x", "1", "2024-01-10", "1.00"),  # not an id
        ("40", "1", "2024-01-11", "13.00"),  # later repeat of a listed id
    ]
    orders = {r["order_id"]: r["total_price"] for r in loads.load_manual_orders(spark, feeds, store, rows).collect()}
    assert orders[40] == D("12.00") and orders[1] == D("300.00") and 41 not in orders and 42 not in orders
    reasons = sorted(r["reason"] for r in store.read("rejected_rows").collect())
    assert reasons == ["unknown_supplier", "unparsable", "unparsable"]


def test_checks_report_every_fault(spark):
    faults = Feeds(
        spark,
        None,
        farm_registry=feed(
            spark,
            "farm_registry",
            [(1, "A" * 255 + "  ", "North"), (2, "B" * 256, "North"), (3, "", "North"), (1, "Again", "South")],
        ),
        order_feed=feed(spark, "order_feed", [(1, 1, "2024-02-30", "1.005"), (2, 99, "2024-01-01", "R5")]),
        target_feed=feed(spark, "target_feed", [("North", "2024-Q1", "5"), ("North", "2024-Q1", "6")]),
        cert_feed=feed(spark, "cert_feed", [(1, "Organic", "2024-01-01", ""), (1, "Organic", "2024-01-01", "2024-13-01")]),
        harvest_feed=feed(spark, "harvest_feed", [(1, "x" * 101, "5kg", "2024-01-01")]),
    )
    gate = {(r[0], r[1], r[2]): r[3] for r in audit.load_gate_report(spark, faults).collect()}
    assert len(gate) == 33
    assert gate[("farm_registry", "too_long", "farm_name")] == 1
    assert gate[("farm_registry", "missing", "farm_name")] == 1
    assert gate[("order_feed", "unparsable", "order_date")] == 1
    assert gate[("order_feed", "unparsable", "total_price")] == 1
    assert gate[("order_feed", "unknown_supplier", "supplier_id")] == 1
    assert gate[("cert_feed", "unparsable", "valid_until")] == 1
    assert gate[("harvest_feed", "too_long", "crop_type")] == 1
    assert gate[("harvest_feed", "unparsable", "quantity_kg")] == 1
    assert sum(gate.values()) == 8
    dup = {(r[0], r[1]): r[2] for r in checks.duplicate_keys(faults).collect()}
    assert dup == {("farm_registry", "1"): 2, ("target_feed", "North|2024-Q1"): 2}
    first = {(r["table_name"], r["line_no"]): (r["reason"], r["column_name"]) for r in audit.rejected_rows(faults).collect()}
    assert first[("order_feed", 2)] == ("unparsable", "total_price")
    assert first[("harvest_feed", 1)] == ("unparsable", "quantity_kg")


def test_a_load_without_a_run_to_resume_rewrites_every_table(spark, store):
    first = base_feeds(spark)
    more = base_feeds(spark, order_feed=feed(spark, "order_feed", [*ORDERS, (990, 1, "2024-02-03", "6.40")]))
    loads.quarantine_load(spark, first, store)
    before = store.count("orders")
    loads.quarantine_load(spark, more, store)
    assert store.count("orders") == before + 1
    for run, feeds, rows in (("a", first, before), ("b", more, before + 1), ("a", first, before)):
        loads.quarantine_load(spark, feeds, store, run_id=run)
        assert store.count("orders") == rows


def test_delivered_files_keep_the_order_of_lines(spark, scratch, small_dir):
    path, orders = os.path.join(scratch, "deliveries"), Feeds(spark, small_dir)["order_feed"]
    write_feed_files(orders, path, "order_feed")
    back = read_feed_files(spark, path, "order_feed")
    assert back.columns == orders.columns
    back = back.select(*(F.col(name).cast(kind) for name, kind in orders.dtypes))
    rank = "SELECT batch_no, order_id, row_number() OVER (PARTITION BY batch_no ORDER BY line_no, order_id) AS place FROM {t}"
    want, got = (spark.sql(rank.format(t="{t}"), t=t) for t in (orders, back))
    assert want.exceptAll(got).isEmpty() and back.count() == orders.count()
    accepted = acc.accepted_orders(Feeds(spark, small_dir, order_feed=back))
    assert accepted.exceptAll(acc.accepted_orders(Feeds(spark, small_dir))).isEmpty()


def test_listed_harvests_are_appended_and_bad_ones_refused(spark, store):
    # Made-up harvests.
    feeds = base_feeds(spark, harvest_feed=feed(spark, "harvest_feed", [(1, "Fennel", "41.75", "2024-06-11")]))
    listed = [("2", "Sorrel", "7.5", "2024-07-30"), ("x", "Sorrel", "7.5", "2024-07-30")]
    got = loads.load_manual_rows(spark, feeds, store, "harvest_feed", listed).orderBy("harvest_id").collect()
    assert [(r.harvest_id, r.supplier_id) for r in got] == [(1, 1), (2, 2)]
    assert store.read("rejected_rows").count() == 1


def test_delivered_files_load_by_position_with_rejects(spark, scratch, store):
    # Made-up deliveries. The first order file is split in two, and the headers name other columns.
    files = {
        "farm_registry/batch_no=1/a.csv": 'id,name,area\n1,"Smith, ""Jr""",North\n2,,South\n3x,Cedar,North\n',
        "order_feed/batch_no=1/a.csv": "a,b,c,d\n10,1,2024-01-05,5\n",
        "order_feed/batch_no=1/b.csv": "a,b,c,d\n10,1,2024-01-05,7\n11,one,2024-01-05,7\n,1,2024-01-05,7\n",
        "order_feed/batch_no=2/a.csv": "a,b,c,d\n12,1,2024-02-30,7\n13,9,2024-02-03,7\n14,1,2024-02-03,-2.5\n",
        "target_feed/batch_no=1/a.csv": "a,b,c\nNorth,2024-Q1,10\n",
        "cert_feed/batch_no=1/a.csv": "a,b,c,d\n1,Organic,2024-01-01,\n",
        "harvest_feed/batch_no=1/a.csv": "a,b,c,d\n1,Figs,2,2024-01-01\n1,Figs,2,2024-01-01\n",
    }
    path = os.path.join(scratch, "delivered")
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(path, name)), exist_ok=True)
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    summary = {r[0]: tuple(r)[1:] for r in loads.load_delivered_files(spark, path, store).collect()}
    assert summary == {"suppliers": (1, 2, 0), "orders": (2, 4, 1), "sales_targets": (1, 0, 0), "certifications": (1, 0, 0), "harvest_log": (2, 0, 0)}
    assert table(store, "suppliers") == [(1, 'Smith, "Jr"', "North")]
    assert [(r[0], r[3]) for r in table(store, "orders")] == [(10, D("5.00")), (14, D("-2.50"))]
    rejects = store.read("rejected_rows").select("table_name", "batch_no", "line_no", "reason", "column_name")
    assert sorted(map(tuple, rejects.collect())) == [
        ("farm_registry", 1, 2, "missing", "farm_name"),
        ("farm_registry", 1, 3, "unparsable", "supplier_id"),
        ("order_feed", 1, 3, "unparsable", "supplier_id"),
        ("order_feed", 1, 4, "missing", "order_id"),
        ("order_feed", 2, 1, "unparsable", "order_date"),
        ("order_feed", 2, 2, "unknown_supplier", "supplier_id"),
    ]
