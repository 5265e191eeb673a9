"""Streaming ingestion of landed deliveries into the stored tables.

Each micro-batch is a few whole deliveries (see ``furrow.streaming.landing``)
and is written by ``foreachBatch``.  After a restart Spark replays an
unfinished micro-batch with the same number and the same deliveries, and
writing it again changes nothing.  Rows and rejects of a micro-batch appear in
one commit:

* Orders are inserted if absent, so ids that the first attempt stored are
  skipped.
* Harvests and refused lines are a named part of their table, which a replay
  replaces.  Harvest ids continue above the highest id outside that part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.checks import refused_lines
from furrow.operators.ids import assign_ids
from furrow.plans import accepted as acc
from furrow.plans.loads import insert_if_absent
from furrow.sources.feeds import HARVESTS, ORDERS, Feeds
from furrow.sources.store import SCHEMAS, Store
from furrow.streaming.landing import announced_lines, announcements

BatchFunction = Callable[[DataFrame, int], None]


def _part(checkpoint: str, epoch: int) -> str:
    """A name for what one micro-batch of one stream writes."""
    return f"stream-{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{epoch}"


def order_batch_writer(store: Store, landing: str, checkpoint: str) -> BatchFunction:
    """The ``foreachBatch`` function that inserts the order lines of a micro-batch."""

    def write(announced: DataFrame, epoch: int) -> None:
        lines = announced_lines(announced, landing, ORDERS)
        feeds = Feeds(store.spark, **{ORDERS: lines})
        with store.one_commit():
            insert_if_absent(store, feeds, ORDERS, lines)
            refused = refused_lines(feeds, store.read("suppliers"), names=(ORDERS,))
            store.write_part("rejected_rows", _part(checkpoint, epoch), refused)

    return write


def harvest_batch_writer(store: Store, landing: str, checkpoint: str) -> BatchFunction:
    """The ``foreachBatch`` function that appends the harvest lines of a micro-batch."""

    def write(announced: DataFrame, epoch: int) -> None:
        part = _part(checkpoint, epoch)
        feeds = Feeds(store.spark, **{HARVESTS: announced_lines(announced, landing, HARVESTS)})
        suppliers = store.read("suppliers")
        top = store.read_without_part("harvest_log", part).agg(F.max("harvest_id")).first()[0] or 0
        numbered = assign_ids(acc.kept_harvests(feeds, suppliers), "harvest_id", start=top + 1)
        with store.one_commit():
            store.write_part("harvest_log", part, numbered.select(*SCHEMAS["harvest_log"].fieldNames()))
            store.write_part("rejected_rows", part, refused_lines(feeds, suppliers, names=(HARVESTS,)))

    return write


def run_to_end(stream: DataFrame, write: BatchFunction, checkpoint: str, name: str) -> None:
    """Process everything available (micro-batch by micro-batch) and stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_orders(
    spark: SparkSession,
    landing: str,
    store: Store,
    checkpoint: str,
    per_trigger: int = 1,
    wrap: Callable[[BatchFunction], BatchFunction] | None = None,
) -> DataFrame:
    """Ingest all landed order deliveries; returns the stored orders table.

    ``store`` must hold the suppliers table; without it the stream fails and
    keeps its place.  ``wrap`` may decorate the batch function (for metrics or
    alerts).
    """
    store.create_if_missing("orders")
    write = order_batch_writer(store, landing, checkpoint)
    run_to_end(announcements(spark, landing, per_trigger), wrap(write) if wrap else write, checkpoint, "order_ingest")
    return store.read("orders")


def append_harvests(
    spark: SparkSession,
    landing: str,
    store: Store,
    checkpoint: str,
    per_trigger: int = 1,
    wrap: Callable[[BatchFunction], BatchFunction] | None = None,
) -> DataFrame:
    """Append all landed harvest deliveries; returns the stored harvest log."""
    store.create_if_missing("harvest_log")
    write = harvest_batch_writer(store, landing, checkpoint)
    run_to_end(announcements(spark, landing, per_trigger), wrap(write) if wrap else write, checkpoint, "harvest_append")
    return store.read("harvest_log")
