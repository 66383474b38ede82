"""Drivers, influence, stress, back-tests, rate moves and forecasts on small series made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from comove.functions.numeric import chi2_sf
from comove.functions.volatility_models import garch_variance
from comove.operators import causality as G
from comove.operators import currency as X
from comove.operators import regression as M
from comove.operators import volatility as VO
from comove.operators.features import assemble_features, lag_features, min_max_scale
from comove.plans.reports import panel_overview

START = dt.date(2024, 1, 1)
BAR = "series string, date date, open double, high double, low double, close double, volume double"


def _day(i: int) -> dt.date:
    return START + dt.timedelta(days=int(i))


def _returns(spark, members: dict[str, np.ndarray], value: str = "r"):
    frames = [
        pd.DataFrame({"panel": "p", "series": s, "date": [_day(i) for i in range(len(r))], value: r})
        for s, r in members.items()
    ]
    return spark.createDataFrame(pd.concat(frames), f"panel string, series string, date date, {value} double")


def _bars(spark, closes: dict[str, list]):
    rows = [(s, _day(i), c, c, c, c, 1.0) for s, values in closes.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, BAR)


def test_sharp_rate_moves_reach_the_converted_series(spark):
    ts = lambda i: dt.datetime.combine(_day(i), dt.time(9))
    rates = [("A", 0, 1.0), ("A", 1, None), ("A", 3, 0.5), ("A", 3, 0.5), ("A", 4, 0.52), ("B", 0, 0.0), ("B", 1, 2.0), ("C", 0, 1.0), ("C", 2, 1.2)]
    fx = spark.createDataFrame(
        [(p, ts(i), r, r, r, r) for p, i, r in rates],
        "pair string, rate_time timestamp, rate_open double, rate_high double, rate_low double, rate_close double",
    )
    catalog = spark.createDataFrame(
        [("t1", "Uno", "local", "A"), ("t2", "Due", "local", "A"), ("t3", "Tre", "global", None)],
        "ticker string, index_name string, market_group string, pair string",
    )
    # "due" starts on the day of the move, so it has no day before.
    filled = _bars(spark, {"uno": [10.0, 10.0, 10.0, 11.0, 11.0], "tre": [1.0] * 5}).union(
        _bars(spark, {"due": [5.0, 5.0]}).selectExpr("series", "date_add(date, 3)", "open", "high", "low", "close", "volume")
    )
    found = {(r.pair, r.date, r.series): r for r in X.devaluation_events(filled, catalog, fx).collect()}
    assert set(found) == {("A", _day(3), "uno"), ("C", _day(2), None)}
    row = found["A", _day(3), "uno"]
    assert (row.rate_before, row.rate_after, row.rate_change) == (1.0, 0.5, -0.5)
    assert (row.local_return, row.converted_return) == (pytest.approx(0.1), pytest.approx(-0.45))


def test_best_predictors_equal_plain_regressions(spark):
    rng = np.random.default_rng(3)
    n, lags = 400, 3
    x = {f"d{i}": rng.normal(size=n) for i in range(6)}
    y = rng.normal(size=n)
    for i, name in enumerate(list(x)[:4]):
        y[2:] += 0.3 * (i + 1) * x[name][:-2]
    y[50] = np.nan
    series = {**x, "t": y, "copy": y}
    roles = spark.createDataFrame([(s, s == "t") for s in series], "series string, is_target boolean")
    found = G.best_predictors(_returns(spark, series, "ret"), roles, len(series), k=3, lags=lags, block_size=3).collect()

    def statistic(cause):
        rows = [t for t in range(lags, n) if not np.isnan(y[t - lags : t + 1]).any()]
        past = lambda v: np.array([v[t - lags : t] for t in rows])
        own = np.column_stack([np.ones(len(rows)), past(y)])
        ssr = lambda d: np.sum((y[rows] - d @ np.linalg.lstsq(d, y[rows], rcond=None)[0]) ** 2)
        unrestricted = ssr(np.column_stack([own, past(cause)]))
        return len(rows), len(rows) * (ssr(own) - unrestricted) / unrestricted

    expected = sorted(((*statistic(x[s]), s) for s in x), key=lambda e: -e[1])[:3]
    for rank, (row, (rows, chi2, driver)) in enumerate(zip(sorted(found, key=lambda r: r.rank), expected), 1):
        assert (row.target, row.rank, row.driver, row.n) == ("t", rank, driver, rows)
        assert (row.chi2, row.p_value) == (pytest.approx(chi2), pytest.approx(chi2_sf(chi2, lags)))
    assert len(found) == 3


def test_influence_follows_the_simulated_direction(spark):
    rng = np.random.default_rng(4)
    shocks = rng.normal(size=(3000, 2))
    a, b = shocks[:, 0], shocks[:, 1].copy()
    b[1:] += 2 * a[:-1]
    shares = {(r.series, r.source): r.share for r in G.variance_decomposition(_returns(spark, {"a": a, "b": b})).collect()}
    # b = own shock + twice yesterday's a: a fifth of its variance is its own.
    assert shares["b", "a"] == pytest.approx(0.8, abs=0.02) and shares["a", "b"] < 0.02
    assert shares["b", "a"] + shares["b", "b"] == pytest.approx(1.0)
    for odd in (2 * a, np.zeros(3000), np.full(3000, np.nan)):
        rows = G.variance_decomposition(_returns(spark, {"a": a, "b": odd})).collect()
        assert len(rows) == 4 and all(r.share is None for r in rows)


def test_stress_and_backtest_follow_from_their_estimates(spark):
    rng = np.random.default_rng(6)
    r = rng.normal(size=500)
    r[200:230] *= 6
    returns = _returns(spark, {"a": r, "b": rng.normal(size=500), "flat": np.zeros(500), "short": rng.normal(size=4)})
    members = spark.createDataFrame([("p", 4)] * 4, "panel string, n_series int")
    stressed = [s for s in VO.stress_periods(returns, members).collect() if s.series == "a"]
    fit = stressed[0]
    h = garch_variance(r - fit.mu, fit.omega, fit.alpha, fit.beta, np.var(r, ddof=1))
    limit = 2 * fit.omega / (1 - fit.alpha - fit.beta)
    assert {s.date for s in stressed} == {_day(i) for i in np.flatnonzero(h > limit)}
    assert all(s.n_series == 4 and s.n_stressed >= 1 for s in stressed)

    tests = {t.series: t for t in VO.backtest_garch(returns).collect()}
    t, train, test = tests["a"], r[:400], r[400:]
    h = garch_variance(r - t.mu, t.omega, t.alpha, t.beta, np.var(train, ddof=1))[400:]
    assert (t.n_train, t.n_test, t.breaches) == (400, 100, np.sum(test < t.mu - 1.645 * np.sqrt(h)))
    assert t.score == pytest.approx(np.mean(np.log(h) + (test - t.mu) ** 2 / h))
    v = np.var(train, ddof=1)
    assert t.constant_score == pytest.approx(np.mean(np.log(v) + (test - train.mean()) ** 2 / v))
    assert (tests["short"].n_train, tests["short"].n_test, tests["short"].breaches) == (3, 1, None)
    assert tests["flat"].mu is None and tests["flat"].score is None


def test_next_closes_come_from_the_last_three_days(spark):
    closes = [100 + 10 * math.sin(i / 9) for i in range(300)]
    scaled = min_max_scale(_bars(spark, {"wave": closes, "untrained": [1.0, 2.0, 3.0, None]}))
    models = M.fit_series_models(lag_features(assemble_features(scaled)).where("series = 'wave'"))
    found = sorted(M.forecast_closes(scaled, models).collect(), key=lambda r: r.horizon)
    assert [(r.series, r.horizon, r.date) for r in found] == [("wave", k, _day(299 + k)) for k in (1, 2, 3)]
    for r in found:
        assert r.last_close == closes[-1]
        assert r.forecast_close == pytest.approx(min(closes) + r.forecast_scaled * (max(closes) - min(closes)))
        assert r.forecast_close == pytest.approx(100 + 10 * np.sin((299 + r.horizon) / 9), abs=1.5)


def test_overview_keeps_members_without_values(spark):
    frame = spark.createDataFrame
    tables = {
        "aligned_dates": frame([("p", _day(0)), ("p", _day(1))], "panel string, date date"),
        "granger": frame([("p", "d", "t", 1, 0.01, True), ("p", "t", "d", 1, 0.5, False)],
                         "panel string, cause string, effect string, lag int, p_value double, significant boolean"),
        "target_correlation": frame([("p", "d", 0.5)], "panel string, series string, corr double"),
        "rolling_volatility": frame([("p", "t", _day(0), 1.0), ("p", "t", _day(1), 2.0)],
                                    "panel string, series string, date date, close_vol double"),
        "egarch": frame([("p", "t", 0.9), ("p", "d", None)], "panel string, series string, beta double"),
        "dcc_forecast": frame([("p", 1, "d", "t", 0.4), ("p", 2, "d", "t", 0.3), ("p", 1, "d", "d", 1.0)],
                              "panel string, horizon int, series_a string, series_b string, corr double"),
    }
    members = frame([("p", "t", True), ("p", "d", False), ("p", "e", False), ("gone", "t", True)],
                    "panel string, series string, is_target boolean")
    (row,) = panel_overview(tables, members).collect()
    assert tuple(row) == (
        "p", "t", 2, _day(0), _day(1), {"d": 0.5, "e": None}, {"d": 1, "e": None}, 2.0,
        {"t": 0.9, "d": None, "e": None}, {"d": 0.4, "e": None},
    )
