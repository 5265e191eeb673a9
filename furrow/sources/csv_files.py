"""Comma-separated delivery files.

Feeds arrive as CSV files, one folder per delivery.  Writing uses Spark's
CSV writer (parallel part files per folder) with every field quoted, inner
quotes doubled and white space kept, so names with commas, quotes, line
breaks, padding or any Unicode letter survive.  Reading uses a declared
all-text schema (never type inference) and fails on a line with too few or
too many fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from furrow.functions.text import missing_to_null
from furrow.sources.feeds import FEEDS, feed_schema

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_delivery_files(df: DataFrame, path: str, columns: list[str], batch_col: str = "batch_no") -> None:
    """Write ``columns`` as CSV under ``path/<batch_col>=N/``, replacing what was there."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col(batch_col))
    writer = text.write.mode("overwrite").partitionBy(batch_col).options(**CSV_OPTIONS)
    writer.option("quoteAll", "true").csv(path)


def text_schema(columns: list[str], batch_col: str | None = "batch_no") -> StructType:
    fields = [StructField(c, StringType(), True) for c in columns]
    if batch_col:
        fields.append(StructField(batch_col, IntegerType(), True))
    return StructType(fields)


def _delivered(spark: SparkSession, path: str, columns: list[str], batch_col: str | None = "batch_no") -> DataFrame:
    reader = spark.read.schema(text_schema(columns, batch_col)).options(**CSV_OPTIONS)
    return reader.option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def read_delivery_files(
    spark: SparkSession, path: str, columns: list[str], batch_col: str | None = "batch_no"
) -> DataFrame:
    """Read delivery folders back with every field as text; empty fields become null."""
    keep = [batch_col] if batch_col else []
    return _delivered(spark, path, columns, batch_col).selectExpr(*keep, *[f"{missing_to_null(f'`{c}`')} AS {c}" for c in columns])


def write_feed_files(feed: DataFrame, path: str, name: str) -> None:
    """Write a feed as delivery folders whose files, by name, hold the lines in order of arrival."""
    arrival = ["batch_no", "line_no"]
    ordered = feed.repartitionByRange(*arrival).sortWithinPartitions(*arrival)
    write_delivery_files(ordered, path, list(FEEDS[name].columns))


def read_feed_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Delivery folders ``path/batch_no=N/`` as the feed ``name``, ready for every load.

    Lines are numbered through the files of a delivery in order of file name. A file's modification time stands for
    the receipt time. All data columns are text, ids included, and are taken by position whatever the header says.
    """
    # Each file is read in order by one task, so ids that rise within a task number its lines.
    lines = _delivered(spark, path, list(FEEDS[name].columns)).select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("place"),
    )
    files = lines.groupBy("batch_no", "file").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("batch_no").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(files, ["batch_no", "file"]).withColumn("line_no", F.expr("place - first + before + 1"))
    return numbered.select(*feed_schema(name).fieldNames())


# Reference statements (DuckDB) of what reading the written delivery files gives back.
ORDER_FILE_ROUNDTRIP_SQL = """
SELECT batch_no, CAST(order_id AS VARCHAR) AS order_id, CAST(supplier_id AS VARCHAR) AS supplier_id,
       nullif(order_date, '') AS order_date, nullif(total_price, '') AS total_price
FROM order_feed
"""
REGISTRY_FILE_ROUNDTRIP_SQL = """
SELECT batch_no, CAST(supplier_id AS VARCHAR) AS supplier_id, nullif(farm_name, '') AS farm_name,
       nullif(region, '') AS region
FROM farm_registry
"""
