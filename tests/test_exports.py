"""CSV exports and delivery files: dialect, round trips, replacement, failure safety."""

import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from furrow.plans import export
from furrow.sources import csv_files

from .builders import feed


def facts(spark, rows):
    return spark.createDataFrame(
        rows, "order_id bigint, supplier_id bigint, order_date date, total_price decimal(12,2), region string, farm_name string"
    )


def file_bytes(path):
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part, "rb") as f:
        return f.read()


# Farm names with commas, quotes, padding and non-Latin letters (made up for the test).
NAMES = ['Smith, Jones & Co', 'The "Best" Farm', "Trailing  ", " Leading", "Ферма Сонце", "農場"]


@pytest.fixture()
def odd_facts(spark):
    import datetime as dt

    rows = [(i, i, dt.date(2025, 11, 1), D(f"{100 - i}.50"), "North", n) for i, n in enumerate(NAMES)]
    return facts(spark, rows)


def test_top_suppliers_csv_round_trips_odd_names(spark, scratch, odd_facts):
    path = os.path.join(scratch, "exports", "top")
    back = export.top_suppliers_csv(spark, odd_facts, "2025-Q4", path)
    assert [r["farm_name"] for r in back.collect()] == NAMES[:3]
    raw = file_bytes(path)
    assert raw.startswith(b"Region,Farm Name,Total Revenue,Rank\r\n")
    assert b'North,"Smith, Jones & Co",100.50,1\r\n' in raw
    assert b'North,"The ""Best"" Farm",99.50,2\r\n' in raw
    assert b"\n" not in raw.replace(b"\r\n", b"")


def test_export_replaces_earlier_output_and_survives_a_failing_report(spark, scratch, odd_facts):
    import datetime as dt

    path = os.path.join(scratch, "exports", "both")
    targets = spark.createDataFrame([("North", "2025-Q4", D("100.00"))], "region string, quarter string, target_amount decimal(12,2)")
    lines = export.quarterly_report_export(spark, odd_facts, targets, "2025-Q4", path).orderBy("line_no").collect()
    text = file_bytes(path).decode("utf-8")
    assert text.split("\r\n")[:4] == [
        "Regional Performance vs Target",
        "Region,Actual Revenue,Target Amount,% of Target",
        "North,588.00,100.00,588.00",
        "",
    ]
    assert text.split("\r\n")[4:6] == ["Top 3 Suppliers per Region", "Region,Farm Name,Total Revenue,Rank"]
    assert [r["section"] for r in lines][:4] == [1, 1, 1, 1] and lines[4]["section"] == 2
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    zero = spark.createDataFrame([("North", "2025-Q4", D("0.00"))], "region string, quarter string, target_amount decimal(12,2)")
    with pytest.raises(Exception):
        export.quarterly_report_export(spark, odd_facts, zero, "2025-Q4", path)
    assert file_bytes(path).decode("utf-8") == text
    more = odd_facts.unionByName(facts(spark, [(99, 99, dt.date(2025, 12, 1), D("1.00"), "South", "Solo")]))
    export.quarterly_report_export(spark, more, targets, "2025-Q4", path)
    assert "South,Solo,1.00,1" in file_bytes(path).decode("utf-8")


def test_delivery_files_round_trip_every_value(spark, scratch):
    # Made-up register lines, including padding, quotes, commas, line breaks and empties.
    rows = [(i + 1, n, "North", 1 + i % 2, i + 1) for i, n in enumerate(NAMES)]
    rows += [(9, "two\nlines", " padded ", 2, 50), (10, None, "", 2, 51), (11, "x" * 1200, "North", 3, 1)]
    register = feed(spark, "farm_registry", rows)
    path = os.path.join(scratch, "deliveries", "registry")
    columns = ["supplier_id", "farm_name", "region"]
    csv_files.write_delivery_files(register, path, columns)
    assert sorted(d for d in os.listdir(path) if d.startswith("batch_no=")) == ["batch_no=1", "batch_no=2", "batch_no=3"]
    back = csv_files.read_delivery_files(spark, path, columns)
    want = register.select(
        "batch_no",
        F.col("supplier_id").cast("string").alias("supplier_id"),
        F.when(F.col("farm_name") != "", F.col("farm_name")).alias("farm_name"),
        F.when(F.col("region") != "", F.col("region")).alias("region"),
    )
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0


def test_a_line_with_the_wrong_field_count_fails(spark, scratch):
    path = os.path.join(scratch, "deliveries", "broken", "batch_no=1")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("supplier_id,farm_name,region\n1,Alder,North\n2,Birch\n")
    with pytest.raises(Exception):
        csv_files.read_delivery_files(spark, os.path.dirname(path), ["supplier_id", "farm_name", "region"]).collect()
