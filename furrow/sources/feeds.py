"""The five raw delivery feeds.

Each feed is one row per delivered file line, with the delivery file number
(``batch_no``), the line within it (``line_no``) and the receipt time
(``received_at``).  Arrival order is ``(batch_no, line_no)``; a file delivered
twice gives identical copies of its lines.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

SUPPLIERS = "farm_registry"
ORDERS = "order_feed"
TARGETS = "target_feed"
CERTS = "cert_feed"
HARVESTS = "harvest_feed"

ARRIVAL = ("batch_no", "line_no")


@dataclass(frozen=True)
class FeedSpec:
    """Layout and storage rules of one feed.

    ``columns`` are the data columns in file order; ``required`` those that
    must be present; ``limits`` the stored text lengths; ``parsed`` the date
    and amount columns that must convert; ``key`` the insert-if-absent key
    (empty for append-only feeds); ``table`` the stored table it loads into.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    parsed: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    references_supplier: bool = False


FEEDS: dict[str, FeedSpec] = {
    SUPPLIERS: FeedSpec(
        name=SUPPLIERS,
        table="suppliers",
        columns=("supplier_id", "farm_name", "region"),
        required=("supplier_id", "farm_name", "region"),
        limits={"farm_name": 255, "region": 100},
        key=("supplier_id",),
    ),
    ORDERS: FeedSpec(
        name=ORDERS,
        table="orders",
        columns=("order_id", "supplier_id", "order_date", "total_price"),
        required=("order_id", "supplier_id", "order_date", "total_price"),
        parsed=("order_date", "total_price"),
        key=("order_id",),
        references_supplier=True,
    ),
    TARGETS: FeedSpec(
        name=TARGETS,
        table="sales_targets",
        columns=("region", "quarter", "target_amount"),
        required=("region", "quarter", "target_amount"),
        limits={"region": 100, "quarter": 10},
        parsed=("target_amount",),
        key=("region", "quarter"),
    ),
    CERTS: FeedSpec(
        name=CERTS,
        table="certifications",
        columns=("supplier_id", "cert_name", "issue_date", "valid_until"),
        required=("supplier_id", "cert_name", "issue_date"),
        limits={"cert_name": 100},
        parsed=("issue_date", "valid_until"),
        references_supplier=True,
    ),
    HARVESTS: FeedSpec(
        name=HARVESTS,
        table="harvest_log",
        columns=("supplier_id", "crop_type", "quantity_kg", "harvest_date"),
        required=("supplier_id", "crop_type", "quantity_kg", "harvest_date"),
        limits={"crop_type": 100},
        parsed=("quantity_kg", "harvest_date"),
        references_supplier=True,
    ),
}

# Stored tables are loaded parents first, so a reader never sees an order
# whose supplier is not yet stored.
LOAD_ORDER = (SUPPLIERS, ORDERS, TARGETS, CERTS, HARVESTS)


# Column types as delivered: ids are integers, everything else is text.
ID_COLUMNS = {"supplier_id", "order_id"}
_ARRIVAL_FIELDS = [
    StructField("batch_no", IntegerType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
]


def feed_schema(name: str) -> StructType:
    """The declared layout of a feed: its data columns, then the arrival columns."""
    data = [StructField(c, LongType() if c in ID_COLUMNS else StringType()) for c in FEEDS[name].columns]
    return StructType(data + _ARRIVAL_FIELDS)


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one feed table (``<feeds_dir>/<name>.parquet``) under its declared schema."""
    return spark.read.schema(feed_schema(name)).parquet(os.path.join(feeds_dir, f"{name}.parquet"))


class Feeds:
    """Lazily read feeds of one folder, so each job reads only what it needs.

    Any feed may be replaced by a DataFrame (``Feeds(spark, dir, order_feed=df)``),
    which is how a job runs on a later delivery, a cleaned copy or a test batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds_dir: str | None = None,
        **frames: DataFrame,
    ):
        self.spark = spark
        self.feeds_dir = feeds_dir
        unknown = set(frames) - set(FEEDS)
        if unknown:
            raise ValueError(f"unknown feeds: {sorted(unknown)}")
        self._frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.feeds_dir is None:
                raise KeyError(f"feed {name} was not given and no feeds folder is set")
            self._frames[name] = read_feed(self.spark, self.feeds_dir, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Feeds":
        merged = {k: v for k, v in self._frames.items()}
        merged.update(frames)
        return Feeds(self.spark, self.feeds_dir, **merged)
