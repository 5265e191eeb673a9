"""Small feed tables built in the tests, in the raw delivery layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMAS = {
    "farm_registry": "supplier_id bigint, farm_name string, region string",
    "order_feed": "order_id bigint, supplier_id bigint, order_date string, total_price string",
    "target_feed": "region string, quarter string, target_amount string",
    "cert_feed": "supplier_id bigint, cert_name string, issue_date string, valid_until string",
    "harvest_feed": "supplier_id bigint, crop_type string, quantity_kg string, harvest_date string",
}
ARRIVAL_SCHEMA = "batch_no int, line_no bigint, received_at timestamp"


def feed(spark: SparkSession, name: str, rows: list[tuple], batch: int = 1) -> DataFrame:
    """Rows of data values; each may end with (batch_no, line_no) to set its arrival."""
    width = len(FEED_SCHEMAS[name].split(","))
    out = []
    for i, r in enumerate(rows):
        data = tuple(r[:width])
        b, line = (r[width], r[width + 1]) if len(r) > width else (batch, i + 1)
        out.append((*data, b, line, dt.datetime(2024, 1, 1) + dt.timedelta(days=b, seconds=line)))
    return spark.createDataFrame(out, f"{FEED_SCHEMAS[name]}, {ARRIVAL_SCHEMA}")


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], f"{FEED_SCHEMAS[name]}, {ARRIVAL_SCHEMA}")
