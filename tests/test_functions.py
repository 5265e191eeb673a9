"""Column rules: strict parsing, stored text, quarters, exact percentages, CSV fields."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from furrow.functions.csvtext import csv_line
from furrow.functions.money import percent_of
from furrow.functions.parse import parse_flag, strict_date, strict_decimal
from furrow.functions.quarters import label_end, label_start, quarter_bounds, quarter_label, utc_date
from furrow.functions.text import missing_to_null, stored_text


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_amounts_round_half_away_and_reject_other_layouts(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "5200": Decimal("5200.00"),
        "5200.0": Decimal("5200.00"),
        " 12 ": Decimal("12.00"),
        "+5": Decimal("5.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "10000000000.00": None,
        "NaN": None,
        "R 12.00": None,
        "12kg": None,
        "1e5": None,
        "12.": None,
        ".5": None,
        "1,000.00": None,
        "12\n": None,
    }
    df = one_column(spark, list(cases))
    got = dict(df.select("v", F.expr(strict_decimal(missing_to_null("v"), 12)).alias("d")).collect())
    assert got == cases


def test_amount_limit_depends_on_precision(spark):
    df = one_column(spark, ["99999999.99", "99999999.995", "123456789.00"])
    got = [r[0] for r in df.select(F.expr(strict_decimal("v", 10))).collect()]
    assert got == [Decimal("99999999.99"), None, None]


def test_dates_are_strict_iso_calendar_days(spark):
    cases = {
        "2024-02-29": dt.date(2024, 2, 29),
        " 2025-10-01 ": dt.date(2025, 10, 1),
        "2025-02-30": None,
        "2025-10": None,
        "2025": None,
        "05/10/2025": None,
        "2025-1-05": None,
    }
    df = one_column(spark, list(cases))
    got = dict(df.select("v", F.expr(strict_date("v")).alias("d")).collect())
    assert got == cases


def test_flags_separate_missing_from_invalid(spark):
    df = one_column(spark, ["", None, "   ", "2025-01-01", "bad"])
    text = missing_to_null("v")
    rows = df.select(F.expr(parse_flag(text, strict_date(text)))).collect()
    assert [r[0] for r in rows] == [None, None, False, True, False]


def test_stored_text_cuts_only_trailing_space_excess(spark):
    name = "A" * 255
    df = one_column(spark, [name + "    ", "B" * 256, "", "   ", " x ", "C" * 250 + " " * 10])
    value, ok = stored_text("v", 255)
    rows = df.select(F.expr(value).alias("value"), F.expr(ok).alias("ok")).collect()
    assert (rows[0]["value"], rows[0]["ok"]) == (name, True)
    assert (rows[1]["value"], rows[1]["ok"]) == ("B" * 256, False)
    assert (rows[2]["value"], rows[2]["ok"]) == (None, None)
    assert (rows[3]["value"], rows[3]["ok"]) == ("   ", True)
    assert (rows[4]["value"], rows[4]["ok"]) == (" x ", True)
    assert (rows[5]["value"], rows[5]["ok"]) == ("C" * 250 + " " * 5, True)


def test_lengths_count_characters_not_bytes(spark):
    df = one_column(spark, ["Ферма" * 51, "Ферма" * 52])
    _, ok = stored_text("v", 255)
    assert [r[0] for r in df.select(F.expr(ok)).collect()] == [True, False]


@pytest.mark.parametrize(
    "actual,target,expected",
    [
        ("1600.00", "2400.00", "66.67"),
        ("201.00", "20000.00", "1.01"),
        ("21200.00", "20000.00", "106.00"),
        ("29900.00", "30000.00", "99.67"),
        ("9000449800.00", "8999999800.01", "100.00"),
        ("-201.00", "20000.00", "-1.01"),
        ("201.00", "-20000.00", "-1.01"),
        ("0.00", "5.00", "0.00"),
        ("1.00", "0.03", "3333.33"),
        ("2.00", "0.03", "6666.67"),
    ],
)
def test_percent_is_exact_and_rounded_once(spark, actual, target, expected):
    df = spark.createDataFrame([(Decimal(actual), Decimal(target))], "a decimal(22,2), t decimal(12,2)")
    got = df.select(percent_of(F.col("a"), F.col("t"))).first()[0]
    assert got == Decimal(expected)


def test_percent_of_zero_target_fails(spark):
    df = spark.createDataFrame([(Decimal("5.00"), Decimal("0.00"))], "a decimal(22,2), t decimal(12,2)")
    with pytest.raises(Exception, match="target_amount is zero"):
        df.select(percent_of(F.col("a"), F.col("t"))).collect()


def test_quarter_labels_and_bounds(spark):
    assert quarter_bounds("2024-Q1") == (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert quarter_bounds("2025-Q4") == (dt.date(2025, 10, 1), dt.date(2025, 12, 31))
    for bad in ["2025Q3", "2025-q3", "2024-Q4 ", "2025-Q10", "2025-Q0", "2025-Quarter4"]:
        with pytest.raises(ValueError):
            quarter_bounds(bad)
    labels = one_column(spark, ["2024-Q1", "2025-Q4", "2025Q3", "2025-q3", "2024-Q4 ", "2025-Q10"])
    rows = labels.select("v", label_start(F.col("v")), label_end(F.col("v"))).collect()
    assert rows[0][1:] == (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert rows[1][1:] == (dt.date(2025, 10, 1), dt.date(2025, 12, 31))
    assert all(r[1] is None and r[2] is None for r in rows[2:])
    dates = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2025, 12, 31),)], "d date")
    assert [r[0] for r in dates.select(quarter_label(F.col("d"))).collect()] == ["2024-Q1", "2025-Q4"]


def test_utc_date_ignores_session_time_zone(spark):
    ts = spark.createDataFrame([(dt.datetime(2025, 12, 31, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Johannesburg")
        shifted = spark.createDataFrame([(1767223800,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert shifted.select(utc_date(F.col("t"))).first()[0] == dt.date(2025, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2025, 12, 31)


def test_csv_fields_are_quoted_only_when_needed(spark):
    df = spark.createDataFrame(
        [("plain", 'say "hi"', "a,b", " lead", "trail ", None, "Ферма")], "a string, b string, c string, d string, e string, f string, g string"
    )
    line = df.select(csv_line(*[F.col(c) for c in df.columns])).first()[0]
    assert line == 'plain,"say ""hi""","a,b", lead,trail ,,Ферма'


def test_percentages_of_very_large_amounts_are_exact(spark):
    amounts = spark.createDataFrame([(Decimal("1234567890123.67"), Decimal("1.00"))], "a decimal(17,2), t decimal(12,2)")
    assert amounts.select(percent_of(F.col("a"), F.col("t"))).first()[0] == Decimal("123456789012367.00")
