"""Worked examples on tiny tables built in the tests, with hand-computed results.

Every quote, rate and file name here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from comove.operators import calendar as C
from comove.operators import cleaning as K
from comove.operators import currency as X
from comove.operators import panels as P
from comove.operators import statistics as S
from comove.operators.features import assemble_features, lag_features, min_max_scale, train_test_split
from comove.operators.regression import regression_metrics
from comove.sources.vendor_rows import scan_raw_tree

D = dt.date
TS = dt.datetime


def _numeric_rows(spark, rows):
    schema = (
        "file_path string, file_modified timestamp_ntz, ticker string, quote_date string, adj_close double, "
        "close double, high double, low double, open double, volume long"
    )
    return spark.createDataFrame(rows, schema)


def _text_rows(spark, rows):
    schema = (
        "file_path string, file_modified timestamp_ntz, date_text string, price string, open string, "
        "high string, low string, vol string, change_pct string"
    )
    return spark.createDataFrame(rows, schema)


def test_both_dialects_clean_to_the_same_bars(spark):
    t0 = TS(2024, 1, 1)
    numeric = _numeric_rows(
        spark,
        [
            ("raw/a/x.csv", t0, None, "2020-01-02", 1.0, 1100.5, 1110.0, 1090.0, 1095.0, 31880000),
            ("raw/a/x.csv", t0, None, "2020-01-03", 1.0, 1120.0, 1125.0, 1099.0, 1100.5, None),
            ("raw/a/x.csv", t0, None, "2020-01-06", 1.0, 1089.0, 1121.0, 1080.0, 1120.0, 950500),
        ],
    )
    text = _text_rows(
        spark,
        [
            ("raw/b/B Historical Data.csv", t0, "01/06/2020", "1,089.00", "1,120.00", "1,121.00", "1,080.00", "950.5K", "-2.77%"),
            ("raw/b/B Historical Data.csv", t0, "01/03/2020", "1,120.00", "1,100.50", "1,125.00", "1,099.00", "", "1.77%"),
            ("raw/b/B Historical Data.csv", t0, "01/02/2020", "1,100.50", "1,095.00", "1,110.00", "1,090.00", "31.88M", "0.50%"),
        ],
    )
    clean = K.clean_quotes(scan_raw_tree(numeric, text))
    by_series = {}
    for r in clean.collect():
        by_series.setdefault(r["series"], []).append((r["date"], r["open"], r["high"], r["low"], r["close"], r["volume"]))
    a, b = sorted(by_series["a"]), sorted(by_series["b"])
    assert [x[0] for x in a] == [D(2020, 1, 2), D(2020, 1, 6)]
    for ra, rb in zip(a, b):
        assert ra[0] == rb[0]
        assert ra[1:] == pytest.approx(rb[1:], rel=1e-12)
    filled = C.forward_fill(K.dedup_quotes(clean).where("series = 'a'").select("series", "date", "open", "high", "low", "close", "volume"))
    rows = sorted(filled.collect(), key=lambda r: r["date"])
    assert len(rows) == 5
    assert [r["close"] for r in rows] == [1100.5, 1100.5, 1100.5, 1100.5, 1089.0]
    assert [r["is_filled"] for r in rows] == [False, True, True, True, False]


def test_latest_delivery_wins_and_incomplete_rows_never_win(spark):
    old, new = TS(2024, 1, 1), TS(2024, 2, 1)
    numeric = _numeric_rows(
        spark,
        [
            ("raw/a/1.csv", old, None, "2020-01-02", 1.0, 10.0, 11.0, 9.0, 10.0, 5),
            ("raw/a/1.csv", old, None, "2020-01-02", 1.0, 10.0, 11.0, 9.0, 10.0, 5),
            ("raw/a/2.csv", new, None, "2020-01-02", 1.0, 12.0, 13.0, 11.0, 12.0, 6),
            ("raw/a/1.csv", old, None, "2020-01-03", 1.0, 20.0, 21.0, 19.0, 20.0, 7),
            ("raw/a/2.csv", new, None, "2020-01-03", 1.0, float("nan"), 21.0, 19.0, 20.0, 7),
            ("raw/a/backup/3.csv", TS(2025, 1, 1), None, "2020-01-03", 1.0, 99.0, 99.0, 99.0, 99.0, 9),
            ("raw/a/notes.txt", TS(2025, 1, 1), None, "2020-01-03", 1.0, 99.0, 99.0, 99.0, 99.0, 9),
        ],
    )
    text = _text_rows(spark, [])
    clean = K.clean_quotes(scan_raw_tree(numeric, text))
    current = {r["date"]: r for r in K.dedup_quotes(clean).collect()}
    assert current[D(2020, 1, 2)]["close"] == 12.0 and current[D(2020, 1, 2)]["source_file"] == "raw/a/2.csv"
    assert current[D(2020, 1, 3)]["close"] == 20.0 and current[D(2020, 1, 3)]["source_file"] == "raw/a/1.csv"
    revisions = K.revision_log(clean).collect()
    assert len(revisions) == 1
    assert revisions[0]["first_close"] == 10.0 and revisions[0]["current_close"] == 12.0
    assert revisions[0]["n_files"] == 2 and revisions[0]["n_versions"] == 2
    early = {r["date"]: r["close"] for r in K.quotes_as_of(clean, "2024-01-15 00:00:00").collect()}
    assert early == {D(2020, 1, 2): 10.0, D(2020, 1, 3): 20.0}
    bad = K.quarantine_bad_rows(numeric, text).collect()
    assert [(r["raw_date"], r["reason"]) for r in bad] == [("2020-01-03", "missing_value")]


def test_quarantine_reasons_in_order(spark):
    t0 = TS(2024, 1, 1)
    text = _text_rows(
        spark,
        [
            ("raw/b/B.csv", t0, "02/30/2020", "1", "1", "1", "1", "1K", "0%"),
            ("raw/b/B.csv", t0, "01/02/2020", "-", "", "1", "1", "1K", "0%"),
            ("raw/b/B.csv", t0, "01/03/2020", "1.2.3", "1", "1", "1", "1K", "0%"),
            ("raw/b/B.csv", t0, "01/06/2020", "1", "1", "1", "1", "1K", "0%"),
        ],
    )
    numeric = _numeric_rows(spark, [])
    reasons = sorted((r["raw_date"], r["reason"]) for r in K.quarantine_bad_rows(numeric, text).collect())
    assert reasons == [("01/02/2020", "missing_value"), ("01/03/2020", "bad_number"), ("02/30/2020", "bad_date")]
    kept = K.clean_quotes(scan_raw_tree(numeric, text)).count()
    assert kept + len(reasons) == 4


def _two_series(spark):
    rows = [
        ("A", D(2020, 1, 2), 100.0),
        ("A", D(2020, 1, 3), 110.0),
        ("A", D(2020, 1, 6), 99.0),
        ("B", D(2020, 1, 3), 50.0),
        ("B", D(2020, 1, 5), 55.0),
        ("B", D(2020, 1, 6), 44.0),
    ]
    df = spark.createDataFrame(rows, "series string, date date, close double")
    return df.select(
        "series", "date", F.col("close").alias("open"), F.col("close").alias("high"),
        F.col("close").alias("low"), "close", F.lit(1.0).alias("volume"),
    )


def test_two_short_series(spark):
    bars = C.forward_fill(_two_series(spark)).drop("is_filled")
    a = sorted((r["date"], r["close"]) for r in bars.where("series = 'A'").collect())
    assert [c for _, c in a] == [100.0, 110.0, 110.0, 110.0, 99.0]

    scaled = {r["date"]: r["scaled_close"] for r in min_max_scale(bars).where("series = 'A'").collect()}
    assert scaled[D(2020, 1, 2)] == pytest.approx(1 / 11)
    assert scaled[D(2020, 1, 3)] == 1.0 and scaled[D(2020, 1, 6)] == 0.0
    assert {r["scaled_volume"] for r in min_max_scale(bars).collect()} == {0.5}

    vol = {r["date"]: r["close_vol"] for r in S.rolling_std(bars.where("series = 'A'"), ("series",), ("close",), 3).collect()}
    assert vol[D(2020, 1, 2)] is None and vol[D(2020, 1, 3)] is None
    assert vol[D(2020, 1, 4)] == pytest.approx(5.773503, abs=1e-6)
    assert vol[D(2020, 1, 5)] == pytest.approx(0.0, abs=1e-9)
    assert vol[D(2020, 1, 6)] == pytest.approx(6.350853, abs=1e-6)

    dow = {r["date"]: r["day_of_week"] for r in C.calendar_features(bars).where("series = 'A'").collect()}
    assert [dow[D(2020, 1, d)] for d in range(2, 7)] == [5, 6, 7, 1, 2]

    stats = S.summary_stats(bars.where("series = 'A'"), ("series",), ("close",)).collect()[0]
    assert stats["mean"] == pytest.approx(105.8)
    assert stats["stddev"] == pytest.approx(5.761944, abs=1e-6)
    assert stats["skewness"] == pytest.approx(-0.419752, abs=1e-6)

    panels = spark.createDataFrame([("p", "TA", "target"), ("p", "TB", "driver"), ("p", "TB", "driver")],
                                   "panel string, ticker string, role string")
    catalog = spark.createDataFrame([("TA", "A", "local", None), ("TB", "B", "global", None)],
                                    "ticker string, index_name string, market_group string, pair string")
    bars_lower = bars.withColumn("series", F.lower("series"))
    members = P.panel_members(panels, catalog, bars_lower)
    assert sorted((r["series"], r["is_target"], r["n_series"]) for r in members.collect()) == [("a", True, 2), ("b", False, 2)]
    aligned = sorted(r["date"] for r in P.align_series(members, bars_lower, panels).collect())
    assert aligned == [D(2020, 1, 3), D(2020, 1, 4), D(2020, 1, 5), D(2020, 1, 6)]
    rets = {(r["series"], r["date"]): r["ret"] for r in P.daily_returns(members, bars_lower, panels).collect()}
    assert [rets[("a", D(2020, 1, d))] for d in (3, 4, 5, 6)] == pytest.approx([0, 0, 0, -0.1])
    assert [rets[("b", D(2020, 1, d))] for d in (3, 4, 5, 6)] == pytest.approx([0, 0, 0.1, -0.2])
    closes = P.aligned_member_bars(members, bars_lower, panels).select("panel", "series", "date", "close")
    corr = {(r["series_a"], r["series_b"]): r["corr"] for r in S.correlation_matrix(closes).collect()}
    assert corr[("a", "b")] == pytest.approx(0.851852, abs=1e-6) and corr[("b", "a")] == corr[("a", "b")]
    assert corr[("a", "a")] == 1.0

    rows = lag_features(assemble_features(min_max_scale(bars))).where("series = 'A'").collect()
    assert sorted(r["lag_3"][0] for r in rows) == pytest.approx([1 / 11, 1.0])


def test_conversion_uses_latest_rate_on_or_before_the_day(spark):
    bars = C.forward_fill(_two_series(spark).where("series = 'A'")).drop("is_filled")
    catalog = spark.createDataFrame([("TA", "A", "local", "XUSD=X")], "ticker string, index_name string, market_group string, pair string")
    fx = spark.createDataFrame(
        [
            ("XUSD=X", TS(2020, 1, 3), 0.06, 0.06, 0.06, 0.06),
            ("XUSD=X", TS(2020, 1, 3, 12), float("nan"), None, 0.07, None),
            ("XUSD=X", TS(2020, 1, 6), 0.05, 0.05, 0.05, 0.05),
            ("XUSD=X", TS(2020, 1, 6), 0.05, 0.05, 0.05, 0.05),
        ],
        "pair string, rate_time timestamp_ntz, rate_open double, rate_high double, rate_low double, rate_close double",
    )
    out = {r["date"]: r for r in X.convert_currency(bars.withColumn("series", F.lit("a")), catalog, fx).collect()}
    assert out[D(2020, 1, 2)]["close"] is None
    assert out[D(2020, 1, 3)]["close"] == pytest.approx(6.6)
    assert out[D(2020, 1, 3)]["low"] == pytest.approx(110 * 0.07)
    assert out[D(2020, 1, 5)]["close"] == pytest.approx(6.6)
    assert out[D(2020, 1, 6)]["close"] == pytest.approx(4.95)
    assert out[D(2020, 1, 6)]["volume"] == 1.0
    cal = X.fx_rate_calendar(fx, "2020-01-08").collect()
    assert len(cal) == 6 and len({r["date"] for r in cal}) == 6


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("s", 1.0, 1.0), ("s", 2.0, 3.0), ("s", 3.0, 2.0), ("s", 4.0, 6.0)],
                               "series string, label double, prediction double")
    r = regression_metrics(df, ("series",)).collect()[0]
    assert r["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert r["mae"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(-0.2)
    const = spark.createDataFrame([("s", 1.0, 1.0), ("s", 1.0, 2.0)], "series string, label double, prediction double")
    assert regression_metrics(const, ("series",)).collect()[0]["r2"] is None


def test_split_is_reproducible_and_order_free(spark):
    rows = [Row(series=s, date=D(2020, 1, 1) + dt.timedelta(days=i)) for s in ("x", "y") for i in range(2000)]
    df = spark.createDataFrame(rows)
    a = {(r["series"], r["date"]): r["split"] for r in train_test_split(df).collect()}
    b = {(r["series"], r["date"]): r["split"] for r in train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.17 < share < 0.23


def test_histogram_bins_and_constant_series(spark):
    values = spark.createDataFrame(
        [("s", float(v)) for v in range(21)] + [("c", 3.0), ("c", 3.0), ("n", None)], "k string, value double"
    )
    h = {(r["k"], r["bin"]): r for r in S.histogram(values, ("k",), 20).collect()}
    assert sum(r["count"] for (k, _), r in h.items() if k == "s") == 21
    assert h[("s", 20)]["count"] == 2 and h[("s", 1)]["count"] == 1
    assert h[("c", 1)]["count"] == 2 and h[("c", 1)]["bin_lo"] == 3.0 and ("c", 2) not in h
    assert not any(k == "n" for k, _ in h)


def test_weekly_and_monthly_bars(spark):
    # Friday, Monday and Tuesday across a month's end, then a day without a price and one two weeks later.
    days = [(D(2024, 5, 31), 1, 9, 1, 4, 10), (D(2024, 6, 3), 5, 6, 4, 5, 1), (D(2024, 6, 4), 6, 7, 2, 6, 2),
            (D(2024, 6, 5), None, 99, 0, 99, 99), (D(2024, 6, 17), 3, 3, 3, 3, 3)]
    bars = spark.createDataFrame([("a", d, *[None if v is None else float(v) for v in values]) for d, *values in days],
                                 "series string, date date, open double, high double, low double, close double, volume double")
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in C.resample_bars(bars).collect()}
    assert found == {
        ("week", D(2024, 5, 27)): (1, 9, 1, 4, 10, 1, None),
        ("week", D(2024, 6, 3)): (5, 7, 2, 6, 3, 2, 0.5),
        ("week", D(2024, 6, 17)): (3, 3, 3, 3, 3, 1, -0.5),
        ("month", D(2024, 5, 1)): (1, 9, 1, 4, 10, 1, None),
        ("month", D(2024, 6, 1)): (5, 7, 2, 3, 6, 3, -0.25),
    }
