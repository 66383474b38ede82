"""Ingestion, date bounds, previews and model returns on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from comove.operators import calendar as C
from comove.operators import panels as P
from comove.plans import outputs

D = dt.date
NAN = float("nan")


def test_ingestion_takes_the_latest_file_of_catalog_tickers(spark, tmp_path):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("raw/a/1.csv", early, "^A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 5),
        ("raw/a/2.csv", late, "^A", "2024-01-02 00:00:00", 2.0, NAN, 2.0, 2.0, 2.0, None),
        ("raw/a/0.csv", late, "^A", "2024-01-02", 3.0, 3.0, 3.0, 3.0, 3.0, 5),
        ("raw/a/1.csv", early, "^A", "2023-12-31", 1.0, 1.0, 1.0, 1.0, 1.0, 5),
        ("raw/a/1.csv", early, "^A", "2024-03-01", 1.0, 1.0, 1.0, 1.0, 1.0, 5),
        ("raw/b/1.csv", early, "^B", "2024-01-03", 4.0, 4.0, 4.0, 4.0, 4.0, 6),
        ("raw/x/1.csv", early, "^UNKNOWN", "2024-01-03", 4.0, 4.0, 4.0, 4.0, 4.0, 6),
        ("raw/x/1.csv", early, None, "2024-01-03", 4.0, 4.0, 4.0, 4.0, 4.0, 6),
    ]
    quotes = spark.createDataFrame(
        rows,
        "file_path string, file_modified timestamp_ntz, ticker string, quote_date string, adj_close double, "
        "close double, high double, low double, open double, volume long",
    )
    catalog = spark.createDataFrame(
        [("^A", "Index A", "local", None), ("^B", "Index B", "global", None), ("^C", "Index C", "global", None)],
        "ticker string, index_name string, market_group string, pair string",
    )
    found = outputs.ingest_quotes(quotes, catalog, "2024-01-01", "2024-03-01")
    expected = {("^A", D(2024, 1, 2), 2.0, None, None), ("^B", D(2024, 1, 3), 4.0, 4.0, 6.0)}
    values = lambda df: {(r.ticker, r.date, r.adj_close, r.close, r.volume) for r in df.collect()}
    assert found.count() == 2 and values(found) == expected

    outputs.write_raw_folders(found, f"{tmp_path}/raw")
    assert values(outputs.read_raw_folders(spark, f"{tmp_path}/raw")) == expected
    # A later write with fewer series leaves nothing of the others to be read.
    outputs.write_raw_folders(found.where("ticker = '^B'"), f"{tmp_path}/raw")
    assert {r.ticker for r in outputs.read_raw_folders(spark, f"{tmp_path}/raw").collect()} == {"^B"}


def test_bounds_and_first_rows_per_series(spark):
    days = [("a", D(2024, 1, d)) for d in (9, 3, 3, 5, 7)] + [("b", D(2024, 2, 1))]
    rows = spark.createDataFrame(days, "series string, date date")
    bounds = {r.series: tuple(r)[1:] for r in C.date_bounds(rows).collect()}
    assert bounds == {"a": (D(2024, 1, 3), D(2024, 1, 9), 4, 5), "b": (D(2024, 2, 1), D(2024, 2, 1), 1, 1)}
    first = {(r.series, r.pos, r.date.day) for r in C.first_rows(rows.distinct(), 2).collect()}
    assert first == {("a", 1, 3), ("a", 2, 5), ("b", 1, 1)}


def test_model_returns_leave_out_each_members_first_day(spark):
    returns = [("p", "a", D(2024, 1, 1), 0.0), ("p", "a", D(2024, 1, 4), 0.01), ("p", "a", D(2024, 1, 5), None),
               ("q", "a", D(2024, 1, 4), 0.0), ("q", "a", D(2024, 1, 5), -0.02)]
    frame = spark.createDataFrame(returns, "panel string, series string, date date, ret double")
    found = {(r.panel, r.date.day): r.r for r in P.prepare_model_returns(frame).collect()}
    assert found == {("p", 4): pytest.approx(3.0), ("p", 5): None, ("q", 5): pytest.approx(-6.0)}
