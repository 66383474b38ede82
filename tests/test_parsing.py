"""Vendor number, date and series-name parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comove.functions.parsing import abbreviated_number, iso_date_prefix, quote_date, series_slug, us_date

# Vendor number and date texts below are made up for the test.
NUMBERS = [
    ("1,234.5", 1234.5),
    ("950.5K", 950_500.0),
    ("31.88M", 31_880_000.0),
    ("1.2B", 1_200_000_000.0),
    ("5k", 5.0),
    ("2T", 2.0),
    ("12%", 12.0),
    ("1.5 M", 1_500_000.0),
    ("-5", -5.0),
    ("1e5", 100_000.0),
    ("1.2E7", 12_000_000.0),
    ("-1.5M", -1_500_000.0),
    (" 1,089.00 ", 1089.0),
    ("-", None),
    ("1.2.3", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("NaN", None),
    ("abc", None),
    (".5", 0.5),
]


def test_abbreviated_numbers(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBERS], "raw string")
    got = {r["raw"]: r["value"] for r in df.select("raw", abbreviated_number("raw").alias("value")).collect()}
    for raw, expected in NUMBERS:
        if expected is None:
            assert got[raw] is None, raw
        else:
            assert got[raw] == pytest.approx(expected), raw


DATES = [
    ("2020-01-06", dt.date(2020, 1, 6)),
    ("2020-01-06 00:00:00", dt.date(2020, 1, 6)),
    ("2020-01-06T12:30:00", dt.date(2020, 1, 6)),
    ("01/06/2020", dt.date(2020, 1, 6)),
    ("1/6/2020", dt.date(2020, 1, 6)),
    (" 1/6/2020 ", dt.date(2020, 1, 6)),
    ("02/30/2020", None),
    ("13/01/2020", None),
    ("2020-1-6", None),
    ("1/6/20", None),
    ("garbage", None),
]


def test_quote_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATES], "raw string")
    got = {r["raw"]: r["d"] for r in df.select("raw", quote_date("raw").alias("d")).collect()}
    for raw, expected in DATES:
        assert got[raw] == expected, raw


def test_dialect_specific_dates(spark):
    df = spark.createDataFrame([("2020-01-06 00:00:00", "1/6/2020"), ("2020-02-30", "2/30/2020")], "a string, b string")
    rows = df.select(iso_date_prefix("a").alias("iso"), us_date("b").alias("us")).collect()
    assert rows[0]["iso"] == dt.date(2020, 1, 6) and rows[0]["us"] == dt.date(2020, 1, 6)
    assert rows[1]["iso"] is None and rows[1]["us"] is None


def test_series_slug_keeps_symbols_and_double_spaces(spark):
    names = ["S&P 500", "Mid & Small 400", "Zikénéru  Industrial", "ÉCLAIR 30"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(series_slug("name")).collect()]
    assert got == ["s&p_500", "mid_&_small_400", "zikénéru__industrial", "éclair_30"]


def test_parsing_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1.5M",)], "raw string").select(abbreviated_number("raw").alias("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.where(F.col("v") > 0).count() == 1
