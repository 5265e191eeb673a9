"""Report exports as comma-separated text.

Display exports use the dialect of the buyer's spreadsheet: a title line,
a header of display names, amounts with exactly two decimals and no currency
sign, CR LF line ends, and a field quoted only when it holds a comma, double
quote or line break.  Lines are built with column
expressions and written by Spark's text writer; each report is aggregated
and small (bounded by regions times ranks), so it is written as one file.

A report is fully computed before its output folder is replaced, so a
failing report (a zero target, say) leaves the previous file untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.csvtext import amount_text, csv_line
from furrow.plans.reference_sql import percent_sql, statement
from furrow.plans.reports import quarterly_reports, regional_performance, top_suppliers
from furrow.sources.csv_files import CSV_OPTIONS

PERFORMANCE_TITLE = "Regional Performance vs Target"
PERFORMANCE_HEADER = ("Region", "Actual Revenue", "Target Amount", "% of Target")
TOP_TITLE = "Top 3 Suppliers per Region"
TOP_HEADER = ("Region", "Farm Name", "Total Revenue", "Rank")


def performance_lines(report: DataFrame) -> DataFrame:
    """Data lines of the performance report, with their sort key."""
    return report.select(
        F.col("region").alias("_k1"),
        F.lit(0).cast("bigint").alias("_k2"),
        F.lit("").alias("_k3"),
        csv_line(
            F.col("region"),
            amount_text(F.col("actual_revenue")),
            amount_text(F.col("target_amount")),
            amount_text(F.col("percent_of_target")),
        ).alias("line"),
    )


def top_lines(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("region").alias("_k1"),
        F.col("regional_rank").alias("_k2"),
        F.col("farm_name").alias("_k3"),
        csv_line(
            F.col("region"),
            F.col("farm_name"),
            amount_text(F.col("total_revenue")),
            F.col("regional_rank").cast("string"),
        ).alias("line"),
    )


def _fixed(spark: SparkSession, section: int, lines: list[tuple[int, str]]) -> DataFrame:
    rows = [(section, part, None, 0, "", text) for part, text in lines]
    return spark.createDataFrame(rows, "section int, _part int, _k1 string, _k2 bigint, _k3 string, line string")


def _section(spark, section: int, title: str, header: tuple[str, ...], data: DataFrame, blank_after: bool):
    head = _fixed(spark, section, [(0, title), (1, ",".join(header))])
    body = data.select(F.lit(section).alias("section"), F.lit(2).alias("_part"), "_k1", "_k2", "_k3", "line")
    parts = [head, body]
    if blank_after:
        parts.append(_fixed(spark, section, [(3, "")]))
    return reduce(DataFrame.unionByName, parts)


def report_lines(spark: SparkSession, performance: DataFrame, top: DataFrame) -> DataFrame:
    """The two-section report as (section, line_no, line), line_no counting from 1 in file order."""
    lines = _section(spark, 1, PERFORMANCE_TITLE, PERFORMANCE_HEADER, performance_lines(performance), True).unionByName(
        _section(spark, 2, TOP_TITLE, TOP_HEADER, top_lines(top), False)
    )
    # The report is aggregated (regions times ranks), so one ordered window is small.
    order = Window.orderBy("section", "_part", "_k1", "_k2", "_k3", "line")
    return lines.select("section", F.row_number().over(order).cast("int").alias("line_no"), "line")


def _materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, so that errors surface before any output is touched."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ordered lines as one CR LF text file in ``path``, replacing earlier output."""
    ordered = lines.coalesce(1).sortWithinPartitions("line_no").select("line")
    ordered.write.mode("overwrite").option("lineSep", "\r\n").text(path)


def quarterly_report_export(spark: SparkSession, orders: DataFrame, targets: DataFrame, quarter: str, path: str) -> DataFrame:
    """Both quarterly reports in one file at ``path``; returns the written lines."""
    return export_reports(spark, *quarterly_reports(orders, targets, quarter), path)


def export_reports(spark: SparkSession, performance: DataFrame, top: DataFrame, path: str) -> DataFrame:
    lines = _materialized(report_lines(spark, performance, top))
    write_lines(lines, path)
    return lines


def _single_report(spark: SparkSession, data: DataFrame, header: tuple[str, ...], path: str) -> None:
    head = spark.createDataFrame([(0, None, 0, "", ",".join(header))], "_part int, _k1 string, _k2 bigint, _k3 string, line string")
    body = data.select(F.lit(1).alias("_part"), "_k1", "_k2", "_k3", "line")
    order = Window.orderBy("_part", "_k1", "_k2", "_k3", "line")
    lines = head.unionByName(body).select(F.row_number().over(order).alias("line_no"), "line")
    write_lines(_materialized(lines), path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Data lines of an exported report, parsed back as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def regional_performance_csv(spark: SparkSession, orders: DataFrame, targets: DataFrame, quarter: str, path: str) -> DataFrame:
    _single_report(spark, performance_lines(regional_performance(orders, targets, quarter)), PERFORMANCE_HEADER, path)
    return read_back(spark, path, ["region", "actual_revenue", "target_amount", "percent_of_target"])


def top_suppliers_csv(spark: SparkSession, orders: DataFrame, quarter: str, path: str) -> DataFrame:
    _single_report(spark, top_lines(top_suppliers(orders, quarter)), TOP_HEADER, path)
    return read_back(spark, path, ["region", "farm_name", "total_revenue", "regional_rank"])


# Reference statements (DuckDB) of the exported data lines, used by the tests.
REGIONAL_PERFORMANCE_CSV_SQL = statement(
    f""", rev AS (SELECT region, CAST(sum(total_price) AS DECIMAL(22,2)) AS actual_revenue
             FROM ord WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' GROUP BY region)
SELECT r.region, CAST(r.actual_revenue AS VARCHAR) AS actual_revenue, CAST(t.target_amount AS VARCHAR) AS target_amount,
       CAST({percent_sql('r.actual_revenue', 't.target_amount')} AS VARCHAR) AS percent_of_target
FROM rev r JOIN tgt t ON t.region = r.region AND t.quarter = '2025-Q4'"""
)
TOP_SUPPLIERS_CSV_SQL = statement(
    """, rs AS (SELECT supplier_id, region, farm_name, CAST(sum(total_price) AS DECIMAL(22,2)) AS total_revenue
           FROM ord WHERE order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
           GROUP BY supplier_id, region, farm_name),
rk AS (SELECT *, rank() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS regional_rank FROM rs)
SELECT region, farm_name, CAST(total_revenue AS VARCHAR) AS total_revenue, CAST(regional_rank AS VARCHAR) AS regional_rank
FROM rk WHERE regional_rank <= 3"""
)
