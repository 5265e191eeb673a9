"""Loading months of deliveries, with lines that wait for their supplier."""

import os

import pytest

from furrow.plans import accepted as acc
from furrow.plans import monthly
from furrow.plans.loads import TABLE_OF
from furrow.sources.feeds import LOAD_ORDER, Feeds
from furrow.sources.store import Store

from .builders import feed


def made_up_feeds(spark):
    """Supplier 2 registers in month 3, after an order, a certificate and a harvest of theirs."""
    return Feeds(
        spark,
        None,
        farm_registry=feed(spark, "farm_registry", [(1, "Alder", "North", 1, 1), (2, "Birch", "North", 3, 1)]),
        order_feed=feed(
            spark,
            "order_feed",
            [
                (10, 2, "2024-01-05", "1.00", 1, 1),
                (10, 2, "2024-01-05", "1.00", 1, 1),
                (11, 2, "2024-01-05", "2.00", 1, 2),
                (11, 1, "2024-01-06", "3.00", 2, 1),
                (12, 9, "2024-01-06", "4.00", 2, 2),
                (13, 1, "2024-02-30", "5.00", 2, 3),
            ],
        ),
        target_feed=feed(spark, "target_feed", [("North", "2024-Q1", "5", 2, 1)]),
        cert_feed=feed(spark, "cert_feed", [(2, "Organic", "2024-01-01", "", 2, 1)]),
        harvest_feed=feed(spark, "harvest_feed", [(2, "Figs", "1", "2024-01-01", 1, 1), (1, "Figs", "2", "2024-01-01", 1, 2)] * 2),
    )


def counts(report):
    return {(r.batch_no, r.table_name): (r.new_rows, r.released_rows, r.waiting_rows) for r in report.collect()}


def test_waiting_lines_load_with_their_supplier_however_months_are_grouped(spark, scratch):
    feeds, tables = made_up_feeds(spark), {}
    want = {
        **{(m, t): (0, 0, 0) for m in (1, 2, 3) for t in TABLE_OF.values()},
        (1, "suppliers"): (1, 0, 0),
        (3, "suppliers"): (1, 0, 0),
        (1, "orders"): (0, 0, 3),
        (2, "orders"): (1, 0, 4),
        (3, "orders"): (1, 1, 1),
        (2, "sales_targets"): (1, 0, 0),
        (2, "certifications"): (0, 0, 1),
        (3, "certifications"): (1, 1, 0),
        (1, "harvest_log"): (2, 0, 2),
        (2, "harvest_log"): (0, 0, 2),
        (3, "harvest_log"): (2, 2, 0),
    }
    for steps in ((None,), (1, 2, 2, None)):
        store = Store(spark, os.path.join(scratch, "stores", f"monthly-{len(steps)}"))
        for through in steps:
            report = monthly.load_months(store, feeds, through)
        assert counts(report) == want
        tables[steps] = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in (*TABLE_OF.values(), "rejected_rows")}
        assert [(r[0], str(r[3])) for r in tables[steps]["orders"]] == [(10, "1.00"), (11, "3.00")]
        assert [r[:2] for r in tables[steps]["harvest_log"]] == [(1, 1), (2, 1), (3, 2), (4, 2)]
        assert [r[:4] for r in tables[steps]["rejected_rows"]] == [("order_feed", 2, 3, "unparsable")]
    first, second = tables.values()
    assert first == second


def test_lines_are_read_for_the_months_the_rows_and_what_is_set_apart_only(spark, scratch):
    feeds, read = made_up_feeds(spark), spark.sparkContext.accumulator(0)
    orders = feeds["order_feed"]

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monthly.load_months(Store(spark, os.path.join(scratch, "stores", "monthly-read")), feeds.replace(order_feed=orders.mapInArrow(count, orders.schema)))
    assert 0 < read.value <= 3 * orders.count()


def test_a_failed_month_leaves_all_tables_and_loads_again(spark, scratch, monkeypatch):
    store, feeds = Store(spark, os.path.join(scratch, "stores", "monthly-failed")), made_up_feeds(spark)
    monthly.load_months(store, feeds, 1)
    before = {t: store.folders(t) for t in TABLE_OF.values()}
    write = Store._write

    def fail(self, name, df, partition_by=None):
        if name == "rejected_rows":
            raise OSError("disk full")
        return write(self, name, df, partition_by)

    monkeypatch.setattr(Store, "_write", fail)
    with pytest.raises(OSError, match="disk full"):
        monthly.load_months(store, feeds)
    assert {t: store.folders(t) for t in TABLE_OF.values()} == before
    monkeypatch.undo()
    assert len(counts(monthly.load_months(store, feeds))) == 15


def test_monthly_tables_hold_as_many_rows_as_one_load(spark, scratch, small_dir):
    store, feeds = Store(spark, os.path.join(scratch, "stores", "monthly-small")), Feeds(spark, small_dir)
    monthly.load_months(store, feeds, 20)
    monthly.load_months(store, feeds)
    accepted = [acc.accepted_suppliers, acc.accepted_orders, acc.accepted_targets, acc.accepted_certifications, acc.accepted_harvests]
    assert [store.count(TABLE_OF[n]) for n in LOAD_ORDER] == [f(feeds).count() for f in accepted]
