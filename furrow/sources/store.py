"""Stored tables: Parquet folders under one store folder, and a record of which folders count.

A store is what the buyer's database was: ``suppliers``, ``orders``,
``sales_targets``, ``certifications``, ``harvest_log`` and the reject table
``rejected_rows``, each with a declared schema that holds even when a table
is empty.  Tables are plain Parquet folders, so they can live on any shared
file system and be read by any engine.

Every write goes to a new folder.  It counts once a *commit record* lists it:
a small table with the folders of all stored tables.  Readers use the newest
complete record.  Changes made in one ``one_commit`` block share a record, so
they become visible together or, if any write fails, not at all.  Folders that
no record lists any more stay until storage retention removes them.

The load log (``_load_log``) has one row per table that a load finished, with
its folder.  A load that stopped part way is resumed by running it again with
the same ``run_id``: finished folders are taken over, the others are written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "decimal(12,2)": DecimalType(12, 2),
    "decimal(10,2)": DecimalType(10, 2),
    "decimal(20,2)": DecimalType(20, 2),
    "decimal(22,2)": DecimalType(22, 2),
}


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type"`` text, built without a session."""
    fields = []
    for part in columns.split(", "):
        name, kind = part.split(" ", 1)
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "suppliers": _schema("supplier_id bigint, farm_name string, region string"),
    "orders": _schema("order_id bigint, supplier_id bigint, order_date date, total_price decimal(12,2)"),
    "sales_targets": _schema("region string, quarter string, target_amount decimal(12,2)"),
    "certifications": _schema(
        "cert_id bigint, supplier_id bigint, cert_name string, issue_date date, valid_until date"
    ),
    "harvest_log": _schema(
        "harvest_id bigint, supplier_id bigint, crop_type string, quantity_kg decimal(10,2), harvest_date date"
    ),
    "rejected_rows": _schema(
        "table_name string, batch_no int, line_no bigint, reason string, column_name string, received_at timestamp"
    ),
    "performance_editions": _schema(
        "quarter string, batch_no int, region string, actual_revenue decimal(22,2), target_amount decimal(12,2), percent_of_target decimal(20,2)"
    ),
    "monthly_loads": _schema("batch_no int, table_name string, new_rows bigint, released_rows bigint, waiting_rows bigint"),
    "quarter_revenue": _schema("supplier_id bigint, quarter string, total_revenue decimal(22,2), order_count bigint"),
    "published_editions": _schema("quarter string, batch_no int"),
}
LOAD_LOG = _schema("run_id string, table_name string, rows_written bigint, folder string, finished_at timestamp")

STORED_TABLES = ("suppliers", "orders", "sales_targets", "certifications", "harvest_log")


def default_store_root(spark: SparkSession, feeds_dir: str) -> str:
    """A store folder in the session's warehouse, one per feeds folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    digest = hashlib.sha1(os.path.abspath(feeds_dir).encode()).hexdigest()[:10]
    return f"{warehouse.rstrip('/')}/furrow_{digest}.db"


class Part(NamedTuple):
    """A folder with rows of a stored table; ``name`` lets a later write replace it."""

    table: str
    name: str
    folder: str


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: tuple[str | None, list[Part]] = (None, [])
        self._open: list[Part] | None = None
        self._changing = threading.RLock()

    # --- commits ------------------------------------------------------------

    def _records(self, pattern: str) -> list[str]:
        """Names of the commit records that hold a file like ``pattern``, oldest first."""
        context = self.spark.sparkContext
        files = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/commit-*{pattern}")
        found = files.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(files)
        return sorted({part for f in found or [] for part in f.getPath().toString().split("/") if part.startswith("commit-")})

    def _parts(self) -> list[Part]:
        """All parts that count now, those of an open ``one_commit`` block included."""
        if self._open is not None:
            return self._open
        latest = (self._records("/_SUCCESS") or [None])[-1]
        if latest != self._known[0]:
            rows = self.spark.read.schema(", ".join(f"{c} string" for c in Part._fields)).json(f"{self.root}/_commits/{latest}")
            self._known = latest, [Part(*r) for r in rows.collect()]
        return self._known[1]

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Make all changes inside the block visible together when it ends, or none if it fails.

        Reads inside the block see its changes.  A block within another belongs to the outer one.  Of two commits
        made at the same time from one earlier state, the later fails and leaves the store as it was.
        """
        if self._open is not None:
            yield
            return
        started = self._records("")
        number = int(started[-1].rsplit("-", 1)[1]) + 1 if started else 1
        self._open = list(self._parts())
        try:
            yield
            if self._open != self._known[1]:
                record = self.spark.createDataFrame(self._open, list(Part._fields))
                record.coalesce(1).write.json(f"{self.root}/_commits/commit-{number:08d}")
        finally:
            self._open = None

    def _put(self, table: str, part: str, folder: str, keep: bool) -> None:
        """List a written folder; with ``keep``, beside the table's other parts."""
        with self._changing, self.one_commit():
            self._open[:] = [p for p in self._open if p.table != table or keep and p.name != part] + [Part(table, part, folder)]

    # --- reading ------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return any(p.table == table for p in self._parts())

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table's current rows; fails if it was never written."""
        found = [p.folder for p in self._parts() if p.table == table]
        if not found:
            raise LookupError(f"table {table} was never written to {self.root}")
        return found

    def part_names(self, table: str) -> set[str]:
        return {p.name for p in self._parts() if p.table == table}

    def path(self, table: str) -> str:
        """The folder of a table that is only ever replaced as a whole."""
        (folder,) = self.folders(table)
        return folder

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(*folders)

    def read(self, table: str) -> DataFrame:
        """The stored table; fails if it was never written."""
        return self._read_folders(table, self.folders(table))

    def read_without_part(self, table: str, part: str) -> DataFrame:
        return self._read_folders(table, [p.folder for p in self._parts() if p.table == table and p.name != part])

    def count(self, table: str) -> int:
        return self.read(table).count()

    def create_views(self, tables: tuple[str, ...] = STORED_TABLES) -> None:
        """Name the tables, as they are committed now, in the session's SQL."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    # --- writing ------------------------------------------------------------

    def _write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df``, cast to the declared schema, to a new folder."""
        if table in SCHEMAS:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(folder)
        return folder

    def create_if_missing(self, table: str) -> None:
        """Write an empty table unless there is one."""
        if not self.exists(table):
            self.replace(table, self.spark.createDataFrame([], SCHEMAS[table]))

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Make ``df`` the table's rows; returns the folder written."""
        folder = self._write(table, df, partition_by)
        self._put(table, "", folder, keep=False)
        return folder

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table, which is created if missing."""
        self.write_part(table, uuid.uuid4().hex, df)

    def write_part(self, table: str, part: str, df: DataFrame) -> None:
        """Add rows under a name of their own; writing the same part again replaces it."""
        self._put(table, part, self._write(table, df), keep=True)

    def keep_parts(self, table: str, names: set[str]) -> None:
        """Take the rows of all parts but ``names`` out of a table."""
        with self._changing, self.one_commit():
            self._open[:] = [p for p in self._open if p.table != table or p.name in names]

    # --- load log -----------------------------------------------------------

    def log_finished(self, run_id: str, table: str, rows: int, folder: str) -> None:
        row = [(run_id, table, int(rows), folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, LOAD_LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_load_log")

    def take_over(self, run_id: str, last: str) -> set[str]:
        """Make the tables that a stopped run finished current again, and name them.

        Only the latest run can be resumed, and only if it stopped before table ``last``.
        """
        context = self.spark.sparkContext
        log_path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_load_log")
        if not log_path.getFileSystem(context._jsc.hadoopConfiguration()).exists(log_path):
            return set()
        log = self.spark.read.schema(LOAD_LOG).parquet(f"{self.root}/_load_log")
        ended = log.filter((F.col("run_id") != run_id) | (F.col("table_name") == last)).agg(F.max("finished_at")).first()[0]
        log = log.filter(F.col("run_id") == run_id)
        log = log if ended is None else log.filter(F.col("finished_at") > F.lit(ended))
        found = log.select("table_name", "folder").collect()
        for table, folder in found:
            self._put(table, "", folder, keep=False)
        return {table for table, _ in found}
