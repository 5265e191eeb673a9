"""Loading the feeds into the store.

* ``full_load``: all-or-nothing.  Every check runs before any write; if one
  fails nothing is written, otherwise all five tables are replaced, parents
  first, in one commit.
* ``quarantine_load``: row-level.  Valid lines are stored, refused lines go to
  the reject table with their reason, all in one commit.  Restartable by
  ``run_id``.
* ``insert_if_absent`` / ``append_numbered``: later deliveries added to a
  populated table.  Keyed tables gain only keys they do not hold (stored rows
  win, replays insert nothing); append-only tables continue their ids above
  the stored maximum.

Children are derived against the *stored* suppliers, so what a load keeps is
exactly what a reader of the store sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.checks import all_line_problems, refused_lines
from furrow.operators.first_wins import new_rows
from furrow.operators.ids import assign_ids
from furrow.plans import accepted as acc
from furrow.plans import audit
from furrow.plans.audit import rejected_union_sql
from furrow.plans.reference_sql import statement
from furrow.sources.csv_files import read_feed_files
from furrow.sources.feeds import CERTS, FEEDS, HARVESTS, LOAD_ORDER, ORDERS, SUPPLIERS, TARGETS, Feeds
from furrow.sources.store import SCHEMAS, Store

TABLE_OF = {name: FEEDS[name].table for name in LOAD_ORDER}
FEED_OF = {table: name for name, table in TABLE_OF.items()}


def stored_form(feeds: Feeds, name: str, suppliers: DataFrame | None) -> DataFrame:
    """The stored rows of one feed, given the stored suppliers (not used for the suppliers themselves)."""
    if name == SUPPLIERS:
        return acc.accepted_suppliers(feeds)
    if name == ORDERS:
        return acc.order_winners(feeds, suppliers, columns=()).select(*acc.ORDER_COLUMNS)
    if name == TARGETS:
        return acc.accepted_targets(feeds)
    if name == CERTS:
        return assign_ids(acc.kept_certifications(feeds, suppliers), "cert_id").select(*acc.CERT_COLUMNS)
    if name == HARVESTS:
        return assign_ids(acc.kept_harvests(feeds, suppliers), "harvest_id").select(*acc.HARVEST_COLUMNS)
    raise ValueError(name)


def rewrite(store: Store, feeds: Feeds, name: str) -> str:
    """Replace the table of one feed by its stored form; returns the folder written."""
    suppliers = None if name == SUPPLIERS else store.read("suppliers")
    return store.replace(TABLE_OF[name], stored_form(feeds, name, suppliers))


def full_load(spark: SparkSession, feeds: Feeds, store: Store) -> DataFrame:
    """All-or-nothing load: (table_name, status, rows_written) for the five tables.

    A refused line, or a write that fails at any table, leaves all five as they were.
    """
    gate = audit.load_gate_report(spark, feeds)
    failed = gate.filter(~F.col("passed")).limit(1).count() > 0
    rows = []
    if failed:
        rows = [(TABLE_OF[n], "rejected", 0) for n in LOAD_ORDER]
    else:
        with store.one_commit():
            for name in LOAD_ORDER:
                rewrite(store, feeds, name)
                rows.append((TABLE_OF[name], "loaded", store.count(TABLE_OF[name])))
    return spark.createDataFrame(rows, "table_name string, status string, rows_written bigint")


def quarantine_load(
    spark: SparkSession,
    feeds: Feeds,
    store: Store,
    run_id: str | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Row-level load into the five tables plus the reject table.

    Returns (table_name, accepted_rows, rejected_rows, skipped_rows) per
    stored table.  Every table is rewritten, unless the latest run stopped part
    way and is resumed by its explicit ``run_id``.  That keeps the tables that run finished and rewrites the rest; tables are
    deterministic functions of the feeds, so the result equals one
    uninterrupted run, generated ids included.
    """
    run_id = run_id or uuid.uuid4().hex
    with store.one_commit():
        done = store.take_over(run_id, last="rejected_rows")

        def finish(name: str, folder: str | None) -> None:
            table = TABLE_OF[name]
            if folder:
                store.log_finished(run_id, table, store.count(table), folder)
            if on_table_written:
                on_table_written(table)

        def load(name: str) -> str | None:
            return None if TABLE_OF[name] in done else rewrite(store, feeds, name)

        parent, children = LOAD_ORDER[0], LOAD_ORDER[1:]
        finish(parent, load(parent))
        # The child tables depend only on the stored suppliers, so they are written side by side.
        with ThreadPoolExecutor(max_workers=len(children)) as pool:
            for name, written in [(name, pool.submit(load, name)) for name in children]:
                finish(name, written.result())

        # Only refused lines are kept for the summary, with the number of their copies.
        refused = refused_lines(feeds, store.read("suppliers"), copies=True).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            folder = store.replace("rejected_rows", refused)
            copies = {r[0]: r[1] for r in refused.groupBy("table_name").agg(F.sum("copies")).collect()}
        finally:
            refused.unpersist()
        store.log_finished(run_id, "rejected_rows", store.count("rejected_rows"), folder)

    rows = []
    for name in LOAD_ORDER:
        accepted, rejected = store.count(TABLE_OF[name]), copies.get(name, 0)
        rows.append((TABLE_OF[name], accepted, rejected, feeds[name].count() - accepted - rejected))
    return spark.createDataFrame(rows, "table_name string, accepted_rows bigint, rejected_rows bigint, skipped_rows bigint")


# --- later deliveries -------------------------------------------------------------

KEYED = {
    SUPPLIERS: (["supplier_id"], ["farm_name", "region"]),
    ORDERS: (["order_id"], ["supplier_id", "order_date", "total_price"]),
    TARGETS: (["region", "quarter"], ["target_amount"]),
}


def insert_if_absent(store: Store, feeds: Feeds, name: str, delivery: DataFrame) -> None:
    """Add a delivery's valid lines for keys the stored table does not hold.

    The first arrival within the delivery wins; a line whose key is stored is
    skipped without error, so loading a delivery again inserts nothing.
    """
    keys, payload = KEYED[name]
    table = TABLE_OF[name]
    lines = acc.valid_lines(feeds.replace(**{name: delivery}), name)
    if name == ORDERS:
        lines = lines.join(store.read("suppliers").select("supplier_id"), "supplier_id", "left_semi")
    fresh = new_rows(store.read(table), lines, keys, payload).select(*SCHEMAS[table].fieldNames())
    store.append(table, fresh)


def append_numbered(store: Store, feeds: Feeds, name: str, delivery: DataFrame) -> None:
    """Append a delivery's valid lines (copies included), ids continuing above the stored maximum."""
    table = TABLE_OF[name]
    id_col = SCHEMAS[table].fieldNames()[0]
    top = store.read(table).agg(F.max(id_col)).first()[0] or 0
    kept_of = acc.kept_certifications if name == CERTS else acc.kept_harvests
    kept = kept_of(feeds.replace(**{name: delivery}), store.read("suppliers"))
    numbered = assign_ids(kept, id_col, start=top + 1).select(*SCHEMAS[table].fieldNames())
    store.append(table, numbered)


def deliveries_after(feed: DataFrame, batch: int) -> list[int]:
    """Delivery file numbers after ``batch``, in order (one entry per file)."""
    later = feed.filter(F.col("batch_no") > batch).select("batch_no").distinct()
    return sorted(r[0] for r in later.collect())


def incremental_load(
    spark: SparkSession,
    feeds: Feeds,
    store: Store,
    name: str,
    first_batches: int,
    replay_last: bool = True,
) -> DataFrame:
    """Build a table from deliveries ``<= first_batches``, then add the later ones in order.

    With ``replay_last`` the last delivery is loaded a second time: keyed
    tables must not change.  Returns the stored table.
    """
    table = TABLE_OF[name]
    feed = feeds[name]
    if name != SUPPLIERS:
        store.replace("suppliers", acc.accepted_suppliers(feeds))
    initial = feeds.replace(**{name: feed.filter(F.col("batch_no") <= first_batches)})
    rewrite(store, initial, name)
    add = insert_if_absent if name in KEYED else append_numbered
    later = deliveries_after(feed, first_batches)
    if replay_last and name in KEYED:
        later += later[-1:]
    for batch in later:
        add(store, feeds, name, feed.filter(F.col("batch_no") == batch))
    return store.read(table)


# --- delivered files ----------------------------------------------------------------

def load_delivered_files(spark: SparkSession, path: str, store: Store) -> DataFrame:
    """Row-level load of all tables from CSV deliveries, ``path/<feed>/batch_no=N/`` for each feed.

    The lines are numbered by their position in the delivery and kept as read, as the tables ``delivered_<feed>``;
    these are what the checks and loads read.  Returns the summary of the load.
    """
    with store.one_commit():
        for name in LOAD_ORDER:
            store.replace(f"delivered_{name}", read_feed_files(spark, f"{path}/{name}", name))
        delivered = {name: spark.read.parquet(store.path(f"delivered_{name}")) for name in LOAD_ORDER}
        return quarantine_load(spark, Feeds(spark, **delivered), store)


# --- a short list of records supplied with a job ------------------------------------

def manual_delivery(spark: SparkSession, feed: DataFrame, rows: list[tuple[str, ...]], name: str = ORDERS) -> DataFrame:
    """Listed records as one more delivery after every file of ``feed``.

    Each record has the data columns of the feed ``name`` as text, in file
    order; list position is the line number.
    """
    next_batch = (feed.agg(F.max("batch_no")).first()[0] or 0) + 1
    columns = FEEDS[name].columns
    listed = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)], ", ".join(["line_no bigint", *(f"{c} string" for c in columns)])
    )
    return listed.selectExpr(
        *columns,
        f"CAST({next_batch} AS INT) AS batch_no",
        "line_no",
        "current_timestamp() AS received_at",
    )


def load_manual_rows(spark: SparkSession, feeds: Feeds, store: Store, name: str, rows: list[tuple[str, ...]]) -> DataFrame:
    """Load listed records of the feed ``name`` into its stored table.

    Keyed tables take only new keys; harvests and certifications are appended
    with ids that continue the stored ones.  The table is (re)built from the
    feeds first when the store lacks it.  Refused records are appended to the
    reject table.  Returns the stored table.
    """
    if not store.exists("suppliers"):
        store.replace("suppliers", acc.accepted_suppliers(feeds))
    if not store.exists(TABLE_OF[name]):
        rewrite(store, feeds, name)
    delivery = manual_delivery(spark, feeds[name], rows, name)
    add = insert_if_absent if name in KEYED else append_numbered
    add(store, feeds, name, delivery)
    refused = refused_lines(feeds.replace(**{name: delivery}), store.read("suppliers"), names=(name,))
    store.append("rejected_rows", refused)
    return store.read(TABLE_OF[name])


def load_manual_orders(
    spark: SparkSession, feeds: Feeds, store: Store, rows: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Load listed order records into the stored orders, insert-if-absent."""
    return load_manual_rows(spark, feeds, store, ORDERS, rows)


# Reference statements (DuckDB) of the load summaries, used by the tests.
_PER_TABLE = ", lines AS (" + rejected_union_sql() + "),\n" + """
per_feed AS (SELECT table_name AS feed, count(*) AS rows, count(*) FILTER (WHERE refused) AS rejected_rows
             FROM lines GROUP BY table_name),
stored AS (
  SELECT 'farm_registry' AS feed, 'suppliers' AS table_name, (SELECT count(*) FROM sup) AS accepted_rows
  UNION ALL SELECT 'order_feed', 'orders', (SELECT count(*) FROM ord)
  UNION ALL SELECT 'target_feed', 'sales_targets', (SELECT count(*) FROM tgt)
  UNION ALL SELECT 'cert_feed', 'certifications',
    (SELECT count(*) FROM typed_certs WHERE valid AND supplier_id IN (SELECT supplier_id FROM sup))
  UNION ALL SELECT 'harvest_feed', 'harvest_log',
    (SELECT count(*) FROM typed_harvests WHERE valid AND supplier_id IN (SELECT supplier_id FROM sup)))
"""
QUARANTINE_LOAD_SQL = statement(
    _PER_TABLE
    + """SELECT s.table_name, s.accepted_rows, p.rejected_rows, p.rows - s.accepted_rows - p.rejected_rows AS skipped_rows
FROM stored s JOIN per_feed p USING (feed)"""
)
FULL_LOAD_SQL = statement(
    _PER_TABLE
    + """, any_refused AS (SELECT count(*) FILTER (WHERE refused) > 0 AS rejected FROM lines)
SELECT s.table_name, CASE WHEN a.rejected THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN a.rejected THEN 0 ELSE s.accepted_rows END AS rows_written
FROM stored s, any_refused a"""
)
