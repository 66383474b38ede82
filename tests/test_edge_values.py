"""Results where inputs are extreme: late dates, large values, dependent designs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from comove.functions import volatility_models as VM
from comove.functions.parsing import quote_date
from comove.operators import comovement, currency, statistics
from comove.operators.causality import granger_tests


def test_conversion_uses_rates_after_the_study_period(spark):
    rates = [("P", dt.datetime(2023, 12, 29), 1.0), ("P", dt.datetime(2024, 3, 1), 2.0), ("Q", dt.datetime(2024, 2, 1), 3.0)]
    fx = spark.createDataFrame([(p, t, r, r, r, r) for p, t, r in rates],
                               "pair string, rate_time timestamp_ntz, rate_open double, rate_high double, rate_low double, rate_close double")
    catalog = spark.createDataFrame([("A", "a", "local", "P"), ("B", "b", "local", "Q")],
                                    "ticker string, index_name string, market_group string, pair string")
    days = [("a", dt.date(2024, 2, 1)), ("a", dt.date(2024, 6, 1)), ("b", dt.date(2024, 6, 1)), ("b", dt.date(2024, 1, 1))]
    bars = spark.createDataFrame([(s, d, 100.0, 100.0, 100.0, 100.0, 5.0) for s, d in days],
                                 "series string, date date, open double, high double, low double, close double, volume double")
    found = {(r.series, r.date): r.close for r in currency.convert_currency(bars, catalog, fx).collect()}
    assert [found[d] for d in days] == [100.0, 200.0, 300.0, None]


def test_rolling_deviation_recovers_after_a_large_value(spark):
    values = [1e9, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0, 0.1, 0.1, 0.1]
    rows = spark.createDataFrame([("a", dt.date(2020, 1, i + 1), v) for i, v in enumerate(values)], "series string, date date, close double")
    found = [r.close_vol for r in statistics.rolling_std(rows, ("series",), ("close",), 3).orderBy("date").collect()]
    expected = [np.std(values[i - 2 : i + 1], ddof=1) for i in range(2, len(values))]
    assert found[:2] == [None, None] and found[2:] == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert found[7] == found[10] == 0.0


def test_log_variance_stays_finite_after_a_large_shock():
    path = VM.egarch_log_variance(np.array([0.1, 1e5, 0.1, 0.1]), 0.0, 0.1, 0.9, 0.0)
    assert np.isfinite(path).all() and path[2] > 700


def test_dependent_designs_give_no_granger_statistic():
    rng = np.random.default_rng(0)
    for _ in range(20):
        effect = rng.normal(size=400) * 0.01
        late = np.concatenate([[0.0], effect[:-1]])
        assert all(r[2] is None for r in granger_tests(effect * 3.7, effect, 5))
        assert all(r[2] is None for r in granger_tests(late, effect, 5)[1:])
        assert all(r[2] is not None for r in granger_tests(rng.normal(size=400), effect, 5))


def test_only_a_time_may_follow_a_date(spark):
    texts = ["2020-01-01 junk", "2020-01-01 00:00:00", "2020-01-01T09:30", "2020-01-01"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(quote_date("t")).collect()] == [None] + [dt.date(2020, 1, 1)] * 3


def test_nearly_equal_series_have_a_granger_statistic():
    """The design has full rank, so the statistic is that of least squares."""
    rng = np.random.default_rng(4)
    effect = rng.normal(size=300) * 0.01
    cause = effect * (1 + 1e-5 * rng.normal(size=300))
    for lag, n, chi2, _ in granger_tests(cause, effect, 4):
        own, other = (np.column_stack([s[lag - k : 300 - k] for k in range(1, lag + 1)]) for s in (effect, cause))
        y, ones = effect[lag:], np.ones((n, 1))
        design = np.hstack([ones, own]), np.hstack([ones, own, (other - own) * 1e5])
        left = [np.sum((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2) for x in design]
        assert chi2 == pytest.approx(n * (left[0] - left[1]) / left[1], rel=1e-5)


def test_constant_series_have_no_correlation(spark):
    rng = np.random.default_rng(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(int(d)) for d in range(60)]
    series = {"flat": np.full(60, 100.1), "tiny": np.full(60, 0.01)} | {f"s{i}": 1e4 + rng.normal(size=60) for i in range(7)}
    rows = [("p", name, day, float(v)) for name, values in series.items() for day, v in zip(days, values)]
    closes = spark.createDataFrame(rows, "panel string, series string, date date, close double")
    for block_size in (2, 128):
        found = {(r.series_a, r.series_b): (r.n, r.corr) for r in statistics.correlation_matrix(closes, block_size=block_size).collect()}
        assert len(found) == len(series) ** 2
        for (a, b), (n, corr) in found.items():
            expected = 1.0 if a == b else None if {a, b} & {"flat", "tiny"} else pytest.approx(np.corrcoef(series[a], series[b])[0, 1], abs=1e-9)
            assert n == 60 and corr == expected
    partners = comovement.top_partners(closes.withColumnRenamed("close", "value"), len(series), k=20, min_common=10).collect()
    assert {r.series for r in partners} == {f"s{i}" for i in range(7)} and len(partners) == 42
    pairs = closes.where("series = 'flat'").selectExpr("panel", "close AS x", "day(date) / 7 AS y")
    assert statistics.pair_correlation(pairs, ("panel",)).first().corr is None


def test_every_lag_of_a_short_panel_is_there(spark):
    rows = [("p", s, dt.date(2020, 1, d), s == "t", float(d * d)) for s in ("t", "d") for d in (1, 2, 3)]
    returns = spark.createDataFrame(rows, "panel string, series string, date date, is_target boolean, ret double")
    found = statistics.pair_correlation(statistics.lead_lag_pairs(returns), ("panel", "driver", "lag")).orderBy("lag").collect()
    assert [(r.lag, r.n) for r in found] == [(0, 3), (1, 2), (2, 1), (3, 0), (4, 0), (5, 0)]
    assert [r.corr is None for r in found] == [False, False, True, True, True, True]


def test_no_join_has_the_currency_pair_alone_as_key(spark, monkeypatch):
    """A third of all bars may share a pair, also where nothing is small enough to be sent to all executors."""
    monkeypatch.setattr(currency, "broadcast_if_small", lambda side, **_: side)
    fx = spark.createDataFrame([("P", dt.datetime(2024, 1, 1), 2.0, 2.0, 2.0, 2.0)],
                               "pair string, rate_time timestamp_ntz, rate_open double, rate_high double, rate_low double, rate_close double")
    catalog = spark.createDataFrame([("A", "a", "local", "P")], "ticker string, index_name string, market_group string, pair string")
    bars = spark.createDataFrame([("a", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 5.0)],
                                 "series string, date date, open double, high double, low double, close double, volume double")
    converted = currency.convert_currency(bars, catalog, fx)
    assert converted.first().close == 2.0
    plan = converted._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "pair" in line]
    assert any("_rate_day" in line for line in joins)
    assert not any("volume" in line for line in joins if "_rate_day" not in line)
