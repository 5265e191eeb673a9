"""Landed deliveries: the lines of each delivery as Parquet files, and one small announcement once they are complete.

A stream reads the announcements, so its progress is counted in whole deliveries however many files hold their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from furrow.sources.feeds import feed_schema

ANNOUNCEMENT = StructType([StructField("delivery", LongType())])
#: Lines of one delivery that a single task writes.
LINES_PER_FILE = 1_000_000


def land_deliveries(feed: DataFrame, landing: str) -> None:
    """Write the deliveries that ``feed`` holds, then announce them in ``batch_no`` order."""
    spark = feed.sparkSession
    lines = feed.withColumn("delivery", F.col("batch_no"))
    lines = lines.repartition("delivery", F.expr(f"line_no div {LINES_PER_FILE}"))
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery")
    writer.parquet(f"{landing}/lines")
    for (delivery,) in sorted(feed.select("batch_no").distinct().collect()):
        announced = spark.range(delivery, delivery + 1, numPartitions=1).toDF("delivery")
        announced.write.mode("append").parquet(f"{landing}/announced")


def announcements(spark: SparkSession, landing: str, per_trigger: int = 1) -> DataFrame:
    """Announced deliveries as a stream, oldest first, at most ``per_trigger`` in a micro-batch."""
    stream = spark.readStream.schema(ANNOUNCEMENT).option("maxFilesPerTrigger", per_trigger)
    return stream.parquet(f"{landing}/announced")


def announced_lines(announced: DataFrame, landing: str, name: str) -> DataFrame:
    """The lines of feed ``name`` in the deliveries of one micro-batch."""
    folders = [f"{landing}/lines/delivery={row.delivery}" for row in announced.collect()]
    spark = announced.sparkSession
    return spark.read.schema(feed_schema(name)).parquet(*folders) if folders else spark.createDataFrame([], feed_schema(name))
