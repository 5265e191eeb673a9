"""Physical plan shape: no Python evaluation, pruned scans, partial top-k, partition pruning."""

import os

from furrow import jobs
from furrow.plans import layout
from furrow.sources.store import Store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_and_read_only_needed_columns(spark, small_dir):
    for name in ("regional_performance", "top_suppliers", "load_gate_report", "rejected_rows", "rank_in_region"):
        df = getattr(jobs, name)(spark, small_dir)
        text = df._jdf.queryExecution().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    text = jobs.revenue_by_region(spark, small_dir)._jdf.queryExecution().toString()
    assert (
        "ReadSchema: struct<order_id:bigint,supplier_id:bigint,order_date:string,total_price:string,"
        "batch_no:int,line_no:bigint>" in text
    )
    assert "ReadSchema: struct<supplier_id:bigint,farm_name:string,region:string,batch_no:int,line_no:bigint>" in text


def test_top_k_limits_each_group_before_the_shuffle(spark, small_dir):
    df = jobs.top_suppliers(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_first_arrival_aggregates_partially_before_the_shuffle(spark, small_dir):
    text = jobs.accepted_orders(spark, small_dir)._jdf.queryExecution().toString()
    assert "partial_min" in text


def test_one_quarter_reads_one_partition(spark, scratch, small_dir):
    store = Store(spark, os.path.join(scratch, "layout"))
    layout.write_orders_by_quarter(store, jobs.accepted_orders(spark, small_dir))
    q = layout.read_quarter(store, "2025-Q4")
    text = q._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(quarter" in text and "2025-Q4" in text
    want = jobs.orders_in_period(spark, small_dir).count()
    assert q.count() == want


def test_a_large_quarter_is_written_by_several_tasks(spark, scratch):
    store = Store(spark, os.path.join(scratch, "large-quarter"))
    orders = spark.range(200_000).selectExpr("id AS order_id", "1L AS supplier_id", "DATE '2025-11-03' AS order_date", "1.00BD AS total_price")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layout.write_orders_by_quarter(store, orders)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(layout.read_quarter(store, "2025-Q4").inputFiles()) > 2


def test_supplier_text_stays_out_of_the_order_shuffle(spark, small_dir):
    text = jobs.accepted_orders(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    winners = next(line for line in text.splitlines() if "order_id" in line and "Aggregate" in line)
    assert "farm_name" not in winners
