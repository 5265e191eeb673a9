"""Entry points: each job takes a SparkSession and the folder holding the feeds.

These are what a scheduler or a notebook calls.  Parameters have the
defaults the business uses (the current reporting quarter is 2025-Q4) and
every job returns a DataFrame; jobs that write tables take the store folder
as an argument (see ``furrow.sources.store``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import checks
from furrow.operators.conform import conform
from furrow.plans import audit, certificates, duplicates, editions, export, forecast, layout, loads, monthly, running_revenue, stored_sql
from furrow.plans import accepted as acc
from furrow.plans import reports as rep
from furrow.plans import suppliers as sup
from furrow.sources.feeds import CERTS, HARVESTS, LOAD_ORDER, ORDERS, SUPPLIERS, TARGETS, Feeds
from furrow.sources import csv_files
from furrow.sources.store import STORED_TABLES, Store, default_store_root

DEFAULT_QUARTER = "2025-Q4"
COMING_QUARTER = "2026-Q1"


def order_facts(feeds: Feeds) -> DataFrame:
    """Accepted orders with supplier region and farm name, derived from the feeds."""
    return acc.order_winners(feeds).select(
        "order_id", "supplier_id", "order_date", "total_price", "region", "farm_name"
    )


# --- typing -----------------------------------------------------------------

def conform_suppliers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return conform(Feeds(spark, feeds_dir)[SUPPLIERS], SUPPLIERS)


def conform_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return conform(Feeds(spark, feeds_dir)[ORDERS], ORDERS)


def conform_targets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return conform(Feeds(spark, feeds_dir)[TARGETS], TARGETS)


def conform_certifications(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return conform(Feeds(spark, feeds_dir)[CERTS], CERTS)


def conform_harvests(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return conform(Feeds(spark, feeds_dir)[HARVESTS], HARVESTS)


# --- stored forms -------------------------------------------------------------

def accepted_suppliers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return acc.accepted_suppliers(Feeds(spark, feeds_dir))


def accepted_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return acc.accepted_orders(Feeds(spark, feeds_dir))


def accepted_targets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return acc.accepted_targets(Feeds(spark, feeds_dir))


def accepted_certifications(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return acc.accepted_certifications(Feeds(spark, feeds_dir))


def accepted_harvests(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return acc.accepted_harvests(Feeds(spark, feeds_dir))


# --- selections and joins ---------------------------------------------------------

def orders_in_period(
    spark: SparkSession,
    feeds_dir: str,
    start: dt.date = dt.date(2025, 10, 1),
    end: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    return rep.in_period(acc.accepted_orders(Feeds(spark, feeds_dir)), "order_date", start, end)


def targets_for_quarter(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.targets_for(acc.accepted_targets(Feeds(spark, feeds_dir)), quarter)


def quarter_label_bounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each distinct quarter label of the target feed, as given, with its first and last day."""
    raw = Feeds(spark, feeds_dir)[TARGETS].select("quarter")
    labels = raw.filter(F.col("quarter").isNotNull() & (F.col("quarter") != "")).distinct()
    return rep.label_bounds(labels)


def supplier_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return order_facts(Feeds(spark, feeds_dir)).select(
        "order_id", "supplier_id", "farm_name", "region", "order_date", "total_price"
    )


def orders_with_targets(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return rep.orders_with_targets(order_facts(feeds), acc.accepted_targets(feeds), quarter)


# --- revenue ------------------------------------------------------------------

def revenue_by_region(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.revenue_by_region(order_facts(Feeds(spark, feeds_dir)), quarter)


def revenue_by_supplier(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.revenue_by_supplier(order_facts(Feeds(spark, feeds_dir)), quarter)


def rank_in_region(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.rank_in_region(order_facts(Feeds(spark, feeds_dir)), quarter)


def top_k_suppliers(
    spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER, k: int = 3
) -> DataFrame:
    return rep.top_k_suppliers(order_facts(Feeds(spark, feeds_dir)), quarter, k)


def region_quarter_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return rep.region_quarter_revenue(order_facts(Feeds(spark, feeds_dir)))


def regional_performance(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Flagship report: each region's quarterly revenue against its sales target."""
    feeds = Feeds(spark, feeds_dir)
    return rep.regional_performance(order_facts(feeds), acc.accepted_targets(feeds), quarter)


def top_suppliers(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.top_suppliers(order_facts(Feeds(spark, feeds_dir)), quarter)


def regional_performance_all_quarters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return rep.regional_performance_all_quarters(order_facts(feeds), acc.accepted_targets(feeds))


def top_suppliers_all_quarters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return rep.top_suppliers_all_quarters(order_facts(Feeds(spark, feeds_dir)))


def targets_without_revenue(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return rep.targets_without_revenue(order_facts(feeds), acc.accepted_targets(feeds), quarter)


def revenue_without_target(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return rep.revenue_without_target(order_facts(feeds), acc.accepted_targets(feeds), quarter)


def report_reconciliation(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return rep.report_reconciliation(order_facts(feeds), acc.accepted_targets(feeds), quarter)


def target_progress(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Each region's revenue towards its target, day by day."""
    feeds = Feeds(spark, feeds_dir)
    return rep.target_progress(order_facts(feeds), acc.accepted_targets(feeds), quarter)


def active_suppliers_approx(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return rep.active_suppliers_approx(order_facts(Feeds(spark, feeds_dir)))


def harvest_volume_by_quarter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Kilograms harvested per quarter, region and crop, from the accepted harvest log."""
    feeds = Feeds(spark, feeds_dir)
    kept = acc.with_known_supplier(acc.valid_lines(feeds, HARVESTS), acc.accepted_suppliers(feeds), columns=("region",))
    return rep.harvest_volume_by_quarter(kept)


def order_value_quantiles(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.order_value_quantiles(order_facts(Feeds(spark, feeds_dir)), quarter)


# --- checks and audits ----------------------------------------------------------

def missing_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.missing_values(Feeds(spark, feeds_dir))


def unparsable_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.unparsable_values(Feeds(spark, feeds_dir))


def overlong_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.overlong_values(Feeds(spark, feeds_dir))


def duplicate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return checks.duplicate_keys(Feeds(spark, feeds_dir))


def orphan_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.orphan_rows(Feeds(spark, feeds_dir))


def load_gate_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.load_gate_report(spark, Feeds(spark, feeds_dir))


def rejected_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.rejected_rows(Feeds(spark, feeds_dir))


def skipped_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.skipped_conflicts(Feeds(spark, feeds_dir))


def batch_intake_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.batch_intake_summary(Feeds(spark, feeds_dir))


def late_order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.late_order_lines(Feeds(spark, feeds_dir))


def revenue_restatement(
    spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER, grace_days: int = 0
) -> DataFrame:
    return audit.revenue_restatement(Feeds(spark, feeds_dir), quarter, grace_days)


# --- loads into the store -----------------------------------------------------------
# Each load job writes to ``store`` (a folder); by default a folder in the
# session's warehouse, one per feeds folder.

def _store(spark: SparkSession, feeds_dir: str, store: str | None, job: str) -> Store:
    """The given store, or this job's own folder in the default store location.

    Separate default folders keep one job's rewrite from replacing files that
    a lazily evaluated result of another job still reads.
    """
    return Store(spark, store or f"{default_store_root(spark, feeds_dir)}/{job}")


def full_load(spark: SparkSession, feeds_dir: str, store: str | None = None) -> DataFrame:
    return loads.full_load(spark, Feeds(spark, feeds_dir), _store(spark, feeds_dir, store, "full_load"))


def quarantine_load(
    spark: SparkSession, feeds_dir: str, store: str | None = None, run_id: str | None = None
) -> DataFrame:
    st = _store(spark, feeds_dir, store, "quarantine_load")
    return loads.quarantine_load(spark, Feeds(spark, feeds_dir), st, run_id)


def monthly_load(spark: SparkSession, feeds_dir: str, through: int | None = None, store: str | None = None) -> DataFrame:
    """Load the months delivered since the last call into all tables; without a ``store``, all months into a new one."""
    st = _store(spark, feeds_dir, store, f"monthly_load/{uuid.uuid4().hex}")
    return monthly.load_months(st, Feeds(spark, feeds_dir), through)


def incremental_order_load(
    spark: SparkSession, feeds_dir: str, first_batches: int = 36, store: str | None = None
) -> DataFrame:
    st = _store(spark, feeds_dir, store, "incremental_order_load")
    return loads.incremental_load(spark, Feeds(spark, feeds_dir), st, ORDERS, first_batches)


def revenue_after_deliveries(
    spark: SparkSession, feeds_dir: str, first_batches: int = 36, store: str | None = None
) -> DataFrame:
    """Revenue per supplier and quarter, updated with the orders of each later delivery instead of summed anew."""
    st = _store(spark, feeds_dir, store, "revenue_after_deliveries")
    loads.incremental_load(spark, Feeds(spark, feeds_dir), st, ORDERS, first_batches)
    running_revenue.update_revenue(st)
    return running_revenue.supplier_revenue(st)


def target_incremental_load(
    spark: SparkSession, feeds_dir: str, first_batches: int = 1, store: str | None = None
) -> DataFrame:
    st = _store(spark, feeds_dir, store, "target_incremental_load")
    return loads.incremental_load(spark, Feeds(spark, feeds_dir), st, TARGETS, first_batches)


def supplier_incremental_load(
    spark: SparkSession, feeds_dir: str, first_batches: int = 1, store: str | None = None
) -> DataFrame:
    st = _store(spark, feeds_dir, store, "supplier_incremental_load")
    return loads.incremental_load(spark, Feeds(spark, feeds_dir), st, SUPPLIERS, first_batches)


def harvest_append(
    spark: SparkSession, feeds_dir: str, first_batches: int = 36, store: str | None = None
) -> DataFrame:
    st = _store(spark, feeds_dir, store, "harvest_append")
    return loads.incremental_load(spark, Feeds(spark, feeds_dir), st, HARVESTS, first_batches)


def certification_append(
    spark: SparkSession, feeds_dir: str, first_batches: int = 36, store: str | None = None
) -> DataFrame:
    st = _store(spark, feeds_dir, store, "certification_append")
    return loads.incremental_load(spark, Feeds(spark, feeds_dir), st, CERTS, first_batches)


# --- certificates, corrections and trends ------------------------------------------

def uncertified_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return certificates.uncertified_orders(acc.accepted_orders(feeds), acc.kept_certifications(feeds))


def certification_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    return certificates.certification_coverage(order_facts(feeds), acc.kept_certifications(feeds))


def certified_periods(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each supplier's unbroken periods of certification, with the revenue taken in each."""
    feeds = Feeds(spark, feeds_dir)
    return certificates.certified_periods(acc.accepted_suppliers(feeds), acc.accepted_orders(feeds), acc.valid_lines(feeds, CERTS))


def correction_impact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return audit.correction_impact(Feeds(spark, feeds_dir))


def supplier_revenue_trend(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    return rep.supplier_revenue_trend(order_facts(Feeds(spark, feeds_dir)), quarter)


def supplier_scorecard(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER) -> DataFrame:
    """Quarterly review of every supplier."""
    feeds = Feeds(spark, feeds_dir)
    harvests, certificates = acc.valid_lines(feeds, HARVESTS), acc.valid_lines(feeds, CERTS)
    return sup.supplier_scorecard(acc.accepted_suppliers(feeds), acc.accepted_orders(feeds), harvests, certificates, quarter)


def duplicate_suppliers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Farms that are probably registered under several supplier ids."""
    return duplicates.duplicate_suppliers(acc.accepted_suppliers(Feeds(spark, feeds_dir)))


def revenue_forecast(spark: SparkSession, feeds_dir: str, quarter: str = COMING_QUARTER) -> DataFrame:
    """Each region's expected revenue in a coming quarter against its target."""
    feeds = Feeds(spark, feeds_dir)
    return forecast.revenue_forecast(order_facts(feeds), acc.accepted_targets(feeds), quarter)


def active_suppliers_any_period(spark: SparkSession, feeds_dir: str, store: str | None = None) -> DataFrame:
    """Active suppliers per region over any run of quarters, from summaries stored per quarter."""
    st = _store(spark, feeds_dir, store, "active_suppliers_any_period")
    sup.store_activity(st, order_facts(Feeds(spark, feeds_dir)))
    return sup.active_suppliers_any_period(st)


def monthly_report_editions(spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER, store: str | None = None) -> DataFrame:
    """Every monthly edition of the performance report; with a ``store``, new editions join those it holds."""
    st = _store(spark, feeds_dir, store, f"monthly_report_editions/{uuid.uuid4().hex}")
    return editions.publish_editions(st, Feeds(spark, feeds_dir), quarter)


# --- exports, delivery files and layouts ------------------------------------------

def stored_order_facts(store: Store) -> DataFrame:
    """Order facts from the stored tables (stored orders with their stored supplier)."""
    suppliers = store.read("suppliers").select("supplier_id", "region", "farm_name")
    return store.read("orders").join(suppliers, "supplier_id")


def _loaded_store(spark: SparkSession, feeds_dir: str, store: str | None, job: str) -> Store:
    """The caller's store, loaded from the feeds if it lacks a table; without one, a store loaded anew."""
    st = _store(spark, feeds_dir, store, job)
    if store is None or not all(st.exists(t) for t in STORED_TABLES):
        loads.quarantine_load(spark, Feeds(spark, feeds_dir), st)
    return st


def sql_on_stored_tables(
    spark: SparkSession, feeds_dir: str, statement: str = stored_sql.REVENUE_BY_CERTIFICATE, store: str | None = None
) -> DataFrame:
    """The result of any SQL query over the five stored tables by name."""
    return stored_sql.run_statement(_loaded_store(spark, feeds_dir, store, "sql_on_stored_tables"), statement)


def quarterly_report_export(
    spark: SparkSession,
    feeds_dir: str,
    quarter: str = DEFAULT_QUARTER,
    output_path: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Both reports on the stored tables, exported as one two-section CSV file.

    They read the stored revenue of each supplier, to which only orders stored since the last report are added first.
    """
    st = _loaded_store(spark, feeds_dir, store, "quarterly_report_export")
    path = output_path or f"{st.root}/exports/quarterly_report"
    running_revenue.update_revenue(st)
    revenue = running_revenue.supplier_revenue(st, quarter)
    return export.export_reports(spark, *rep.reports_on_revenue(revenue, st.read("sales_targets"), quarter), path)


def regional_performance_csv(
    spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER, output_path: str | None = None
) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    path = output_path or f"{default_store_root(spark, feeds_dir)}/regional_performance_csv/export"
    return export.regional_performance_csv(spark, order_facts(feeds), acc.accepted_targets(feeds), quarter, path)


def top_suppliers_csv(
    spark: SparkSession, feeds_dir: str, quarter: str = DEFAULT_QUARTER, output_path: str | None = None
) -> DataFrame:
    feeds = Feeds(spark, feeds_dir)
    path = output_path or f"{default_store_root(spark, feeds_dir)}/top_suppliers_csv/export"
    return export.top_suppliers_csv(spark, order_facts(feeds), quarter, path)


def order_file_roundtrip(spark: SparkSession, feeds_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the order feed as CSV delivery folders and read them back as text."""
    columns = ["order_id", "supplier_id", "order_date", "total_price"]
    path = output_path or f"{default_store_root(spark, feeds_dir)}/order_file_roundtrip/{ORDERS}"
    csv_files.write_delivery_files(Feeds(spark, feeds_dir)[ORDERS], path, columns)
    return csv_files.read_delivery_files(spark, path, columns)


def orders_from_files(spark: SparkSession, feeds_dir: str, output_path: str | None = None) -> DataFrame:
    """Orders accepted from CSV deliveries, which are first written from the order feed."""
    path = output_path or f"{default_store_root(spark, feeds_dir)}/orders_from_files/{ORDERS}"
    csv_files.write_feed_files(Feeds(spark, feeds_dir)[ORDERS], path, ORDERS)
    return acc.accepted_orders(Feeds(spark, feeds_dir, order_feed=csv_files.read_feed_files(spark, path, ORDERS)))


def csv_delivery_load(spark: SparkSession, feeds_dir: str, store: str | None = None) -> DataFrame:
    """Stored orders with their supplier, after all tables were loaded from CSV deliveries written from the feeds."""
    st = _store(spark, feeds_dir, store, "csv_delivery_load")
    path = f"{st.root}/deliveries/{uuid.uuid4().hex}"
    for name in LOAD_ORDER:
        csv_files.write_feed_files(Feeds(spark, feeds_dir)[name], f"{path}/{name}", name)
    loads.load_delivered_files(spark, path, st)
    return stored_order_facts(st).select("order_id", "supplier_id", "farm_name", "region", "order_date", "total_price")


def registry_file_roundtrip(spark: SparkSession, feeds_dir: str, output_path: str | None = None) -> DataFrame:
    columns = ["supplier_id", "farm_name", "region"]
    path = output_path or f"{default_store_root(spark, feeds_dir)}/registry_file_roundtrip/{SUPPLIERS}"
    csv_files.write_delivery_files(Feeds(spark, feeds_dir)[SUPPLIERS], path, columns)
    return csv_files.read_delivery_files(spark, path, columns)


def orders_by_quarter_layout(spark: SparkSession, feeds_dir: str, store: str | None = None) -> DataFrame:
    st = _store(spark, feeds_dir, store, "orders_by_quarter_layout")
    layout.write_orders_by_quarter(st, acc.accepted_orders(Feeds(spark, feeds_dir)))
    return layout.quarter_partitions(st)


def supplier_quarter_revenue(spark: SparkSession, feeds_dir: str, store: str | None = None) -> DataFrame:
    st = _store(spark, feeds_dir, store, "supplier_quarter_revenue")
    return layout.write_supplier_quarter_revenue(st, order_facts(Feeds(spark, feeds_dir)))
