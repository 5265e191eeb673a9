"""Loading new months of deliveries into all five stored tables at once.

A line whose supplier is not registered yet waits, and is loaded with the month that registers it.  Every valid line
thus has one month in which it is loaded, so any number of new months is loaded in one pass and one commit, with the
same tables as one load for each month.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.checks import refused_lines
from furrow.operators.conform import typed_feed
from furrow.operators.first_wins import new_rows
from furrow.operators.ids import assign_ids
from furrow.plans.loads import KEYED, TABLE_OF
from furrow.plans.reference_sql import statement
from furrow.sources.feeds import FEEDS, LOAD_ORDER, SUPPLIERS, Feeds, feed_schema
from furrow.sources.store import SCHEMAS, Store

REPORT = "monthly_loads"


def _new_months(store: Store, feeds: Feeds, through: int | None) -> tuple[int, list[int]]:
    """The last month loaded, and those delivered since (up to ``through``)."""
    last = (store.read(REPORT).agg(F.max("batch_no")).first()[0] if store.exists(REPORT) else None) or 0
    months = reduce(DataFrame.union, [feeds[n].select("batch_no") for n in LOAD_ORDER]).distinct()
    months = months.filter(F.col("batch_no") > last)
    if through is not None:
        months = months.filter(F.col("batch_no") <= through)
    return last, sorted(r[0] for r in months.collect())


def _stored(store: Store, table: str) -> DataFrame:
    store.create_if_missing(table)
    return store.read(table)


def _counts(rows: DataFrame, table: str) -> DataFrame:
    """Rows by the month that loads them, and how many of them had waited."""
    counted = rows.groupBy(F.col("month").alias("batch_no"))
    return counted.agg(F.count("*").alias("new_rows"), F.count_if(F.col("batch_no") < F.col("month")).alias("released_rows")).withColumn("table_name", F.lit(table))


def _waiting(lines: DataFrame, table: str, months: list[int]) -> DataFrame:
    """How many of ``lines`` still waited for their supplier after each month."""
    late = lines.filter("month IS NULL OR month > batch_no").groupBy("batch_no", "month").agg(F.count("*").alias("n"))
    after = F.explode(F.filter(F.lit(months).cast("array<int>"), lambda m: (m >= F.col("batch_no")) & (F.col("month").isNull() | (m < F.col("month")))))
    return late.select(after.alias("batch_no"), "n").groupBy("batch_no").agg(F.sum("n").alias("waiting_rows")).withColumn("table_name", F.lit(table))


def load_months(store: Store, feeds: Feeds, through: int | None = None) -> DataFrame:
    """Load the months delivered since the last call; returns the report of all months loaded so far.

    The report has one row per month (``batch_no``) and stored table: ``new_rows``, ``released_rows``, those whose line
    had waited since an earlier month, and ``waiting_rows``, feed rows that still wait.  A month is loaded once.  Where
    a key is stored already, a line is skipped.  A write that fails at any table leaves all as they were.
    """
    last, months = _new_months(store, feeds, through)
    if not months:
        return _stored(store, REPORT)
    new = feeds.replace(**{n: feeds[n].filter(F.col("batch_no").between(last + 1, months[-1])) for n in LOAD_ORDER})
    kept: list[DataFrame] = []
    counts: list[DataFrame] = []
    refused: dict[str, DataFrame] = {}

    def add(name: str, rows: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        table = TABLE_OF[name]
        kept.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        counts.append(_counts(rows, table))
        store.append(table, finish(rows))

    with store.one_commit():
        try:
            suppliers = _stored(store, "suppliers").select("supplier_id", F.lit(0).alias("registered"))
            for name in LOAD_ORDER:
                table, spec = TABLE_OF[name], FEEDS[name]
                if spec.references_supplier:
                    waiting = f"waiting_{name}"
                    raw = new[name].select(*feed_schema(name).fieldNames())
                    if store.exists(waiting):
                        raw = raw.union(store.spark.read.schema(feed_schema(name)).parquet(store.path(waiting)))
                    lines = typed_feed(raw, name).join(suppliers, "supplier_id", "left")
                    lines = lines.withColumn("month", F.when(F.col("registered").isNotNull(), F.greatest("batch_no", "registered")))
                    # Refused and late lines are few, and are needed several times.
                    apart = lines.filter("NOT valid OR month IS NULL OR month > batch_no")
                    apart = apart.select(*(F.col(f"raw_{c}").alias(c) for c in spec.columns), "batch_no", "line_no", "received_at", "valid", "month")
                    kept.append(apart.persist(StorageLevel.MEMORY_AND_DISK))
                    late = apart.filter("valid")
                    counts.append(_waiting(late, table, months))
                    store.replace(waiting, late.filter("month IS NULL").drop("valid", "month"))
                    refused[name] = apart.filter("NOT valid").drop("valid", "month")
                else:
                    lines = typed_feed(new[name], name).withColumn("month", F.col("batch_no"))
                loaded = "valid AND month IS NOT NULL"
                if spec.key:
                    keys, payload = KEYED[name]
                    add(name, new_rows(_stored(store, table), lines, keys, payload, arrival=("month", "batch_no", "line_no"), where=loaded))
                else:
                    id_col = SCHEMAS[table].fieldNames()[0]
                    top = _stored(store, table).agg(F.max(id_col)).first()[0] or 0
                    in_order = F.struct("month", "batch_no")
                    add(name, lines.filter(loaded), lambda df, c=id_col, t=top, o=in_order: assign_ids(df.withColumn("batch_no", o), c, start=t + 1))
                if name == SUPPLIERS:
                    suppliers = suppliers.union(kept[0].select("supplier_id", "month"))
            store.append("rejected_rows", refused_lines(new.replace(**refused), None))

            tables = [TABLE_OF[n] for n in LOAD_ORDER]
            grid = store.spark.createDataFrame([(m, t, 0, 0, 0) for m in months for t in tables], SCHEMAS[REPORT])
            report = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts, grid).groupBy("batch_no", "table_name")
            store.append(REPORT, report.agg(*(F.sum(c).alias(c) for c in ("new_rows", "released_rows", "waiting_rows"))))
        finally:
            for rows in kept:
                rows.unpersist()
    return store.read(REPORT)


# Reference statement (DuckDB), used by the tests.
def _child_sql(table: str, typed: str) -> str:
    return f"""SELECT '{table}' AS table_name, l.batch_no, l.line_no, s.batch_no AS registered, greatest(l.batch_no, s.batch_no) AS month, {'l.order_id' if table == 'orders' else 'NULL'} AS order_id
  FROM {typed} l LEFT JOIN sup s ON s.supplier_id = l.supplier_id WHERE l.valid"""


MONTHLY_LOAD_SQL = statement(
    f""", months AS (
  SELECT batch_no FROM farm_registry UNION SELECT batch_no FROM order_feed UNION SELECT batch_no FROM target_feed
  UNION SELECT batch_no FROM cert_feed UNION SELECT batch_no FROM harvest_feed),
children AS ({_child_sql('orders', 'typed_orders')} UNION ALL {_child_sql('certifications', 'typed_certs')} UNION ALL {_child_sql('harvest_log', 'typed_harvests')}),
loaded AS (
  SELECT 'suppliers' AS table_name, batch_no, batch_no AS month FROM sup
  UNION ALL SELECT 'sales_targets', batch_no, batch_no FROM tgt
  UNION ALL SELECT table_name, batch_no, month FROM children WHERE table_name <> 'orders' AND registered IS NOT NULL
  UNION ALL (SELECT table_name, batch_no, month FROM children WHERE table_name = 'orders' AND registered IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY month, batch_no, line_no) = 1))
SELECT m.batch_no, t.table_name,
       (SELECT count(*) FROM loaded l WHERE l.table_name = t.table_name AND l.month = m.batch_no) AS new_rows,
       (SELECT count(*) FROM loaded l WHERE l.table_name = t.table_name AND l.month = m.batch_no AND l.batch_no < l.month) AS released_rows,
       (SELECT count(*) FROM children c WHERE c.table_name = t.table_name AND c.batch_no <= m.batch_no
        AND (c.registered IS NULL OR c.registered > m.batch_no)) AS waiting_rows
FROM months m, (VALUES ('suppliers'), ('orders'), ('sales_targets'), ('certifications'), ('harvest_log')) t(table_name)"""
)
