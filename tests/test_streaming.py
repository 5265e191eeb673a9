"""Streaming ingestion survives a stop and ends equal to the batch load."""

import os

import pytest
from pyspark.sql import functions as F

from furrow.plans import accepted as acc
from furrow.plans import reports as rep
from furrow.sources.feeds import Feeds
from furrow.sources.store import Store
from furrow.streaming import ingest, region_revenue
from furrow.streaming.landing import land_deliveries

from .builders import feed

REGISTER = [(1, "Alder", "North"), (2, "Birch", "North"), (3, "Cedar", "South")]
# Order lines over three deliveries: corrections, a repeated line, a refund,
# an unknown supplier and a bad date; one late line for an old quarter.
ORDER_LINES = [
    (10, 1, "2024-01-05", "100.00", 1, 1),
    (11, 2, "2024-01-06", "50.00", 1, 2),
    (11, 2, "2024-01-06", "50.00", 1, 2),
    (12, 3, "2024-02-30", "9.00", 1, 3),
    (10, 1, "2024-01-05", "999.00", 2, 1),
    (12, 3, "2024-02-03", "9.00", 2, 2),
    (13, 9, "2024-02-03", "5.00", 2, 3),
    (14, 3, "2024-04-02", "-4.50", 3, 1),
    (15, 1, "2023-12-30", "7.00", 3, 2),
]


def stop_once_at(epoch):
    state = {"fired": False}

    def wrap(write):
        def wrapped(df, e):
            write(df, e)
            if e == epoch and not state["fired"]:
                state["fired"] = True
                raise RuntimeError("stopped")

        return wrapped

    return wrap


@pytest.fixture()
def setup(spark, scratch, request):
    root = os.path.join(scratch, "streams", request.node.name)
    feeds = Feeds(
        spark,
        None,
        farm_registry=feed(spark, "farm_registry", REGISTER),
        order_feed=feed(spark, "order_feed", ORDER_LINES),
    )
    store = Store(spark, os.path.join(root, "store"))
    store.replace("suppliers", acc.accepted_suppliers(feeds))
    landing = os.path.join(root, "landing")
    land_deliveries(feeds["order_feed"], landing)
    return root, feeds, store, landing


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_order_ingest_and_revenue_resume_after_a_stop(spark, setup):
    root, feeds, store, landing = setup
    checkpoint, revenue_checkpoint = os.path.join(root, "checkpoint"), os.path.join(root, "checkpoint-revenue")
    with pytest.raises(Exception):
        ingest.ingest_orders(spark, landing, store, checkpoint, wrap=stop_once_at(1))
    # Revenue runs while ingest is stopped, and is itself stopped, before both go on.
    with pytest.raises(Exception):
        region_revenue.track_region_revenue(spark, store, revenue_checkpoint, 1, wrap=stop_once_at(0))
    region_revenue.track_region_revenue(spark, store, revenue_checkpoint, 1)
    got = ingest.ingest_orders(spark, landing, store, checkpoint)
    assert rows(got) == rows(acc.accepted_orders(feeds))
    rejects = store.read("rejected_rows").select("batch_no", "line_no", "reason")
    assert rows(rejects) == [(1, 3, "unparsable"), (2, 3, "unknown_supplier")]
    want = rows(rep.region_quarter_revenue(acc.order_winners(feeds)))
    assert rows(region_revenue.track_region_revenue(spark, store, revenue_checkpoint)) == want
    # A load replaces the table: revenue is counted anew, not added to.
    store.replace("orders", acc.accepted_orders(feeds))
    assert rows(region_revenue.track_region_revenue(spark, store, revenue_checkpoint)) == want


def test_order_ingest_without_suppliers_fails_and_keeps_its_place(spark, setup):
    root, feeds, store, landing = setup
    bare = Store(spark, os.path.join(root, "bare"))
    checkpoint = os.path.join(root, "checkpoint")
    with pytest.raises(Exception, match="suppliers"):
        ingest.ingest_orders(spark, landing, bare, checkpoint)
    bare.replace("suppliers", acc.accepted_suppliers(feeds))
    assert rows(ingest.ingest_orders(spark, landing, bare, checkpoint)) == rows(acc.accepted_orders(feeds))


def test_harvest_append_continues_the_stored_ids_across_a_stop(spark, setup):
    root, feeds, store, _ = setup
    harvests = feed(
        spark,
        "harvest_feed",
        [
            (1, "Apples", "10.00", "2024-01-01", 1, 1),
            (1, "Apples", "10.00", "2024-01-01", 1, 1),
            (9, "Pears", "1.00", "2024-01-01", 1, 2),
            (2, "Wool", "5.5", "2024-01-02", 2, 1),
            (3, "Olives", "1.005", "2024-01-03", 3, 1),
        ],
    )
    want = acc.accepted_harvests(feeds.replace(harvest_feed=harvests))
    store.replace("harvest_log", want.filter("harvest_id <= 2"))
    landing, checkpoint = os.path.join(root, "harvest-landing"), os.path.join(root, "harvest-checkpoint")
    land_deliveries(harvests.filter("batch_no > 1"), landing)
    with pytest.raises(Exception):
        ingest.append_harvests(spark, landing, store, checkpoint, wrap=stop_once_at(0))
    assert rows(ingest.append_harvests(spark, landing, store, checkpoint)) == rows(want)


def test_a_failed_write_keeps_the_earlier_rows(spark, setup):
    _, _, store, _ = setup
    before = rows(store.read("suppliers"))
    with pytest.raises(Exception):
        store.replace("suppliers", store.read("suppliers").withColumn("region", F.expr("raise_error('stopped')")))
    assert rows(store.read("suppliers")) == before
    with pytest.raises(LookupError):
        store.read("orders")
