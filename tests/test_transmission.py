"""Shocks, long-run ties, turbulence and forecasts between markets, on series simulated for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from comove.functions.numeric import chi2_sf
from comove.operators import transmission as T
from comove.operators import volatility as VO
from comove.operators.panels import target_driver_pairs

START = dt.date(2020, 1, 1)


def _day(i: int) -> dt.date:
    return START + dt.timedelta(days=int(i))


def _panel(spark, values: dict[str, np.ndarray], column: str):
    """Rows of panel "p", whose target is "t", and its members."""
    frames = [
        pd.DataFrame({"panel": "p", "series": s, "is_target": s == "t", "date": [_day(i) for i in range(len(v))], column: v})
        for s, v in values.items()
    ]
    rows = spark.createDataFrame(pd.concat(frames), f"panel string, series string, is_target boolean, date date, {column} double")
    return rows, rows.select("panel", "series", "is_target").distinct()


def _days(spark, values, gone=()):
    return spark.createDataFrame(
        [(s, _day(i)) for s, v in values.items() for i in range(len(v)) if i not in gone], "series string, date date"
    )


def test_responses_to_shocks_equal_a_plain_loop(spark):
    rng = np.random.default_rng(1)
    closes = {s: 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 120))) for s in "td"} | {"flat": np.full(120, 7.0)}
    closes["d"][60:] *= 0.8
    closes["d"][118:] *= 1.3
    closes["t"][59] = 0.0
    bars, members = _panel(spark, closes, "close")
    found = {(r.driver, r.shock, r.day): r for r in T.shock_responses(bars, members).collect()}
    assert len(found) == 2 * 2 * 6
    t, ret = closes["t"], closes["d"][1:] / closes["d"][:-1] - 1
    away = np.append(0.0, (ret - ret.mean()) / ret.std(ddof=1))
    assert 60 in np.flatnonzero(away < -2) and 118 in np.flatnonzero(away > 2)
    for k in range(6):
        move = {i: t[i + k] / t[i - 1] - 1 for i in range(1, 120 - k) if t[i - 1] != 0}
        for shock, at in (("drop", np.flatnonzero(away < -2)), ("jump", np.flatnonzero(away > 2))):
            row, some = found["d", shock, k], [move[i] for i in at if i in move]
            assert row.n == len(some) and row.usual_response == pytest.approx(np.mean(list(move.values())))
            assert row.mean_response == (pytest.approx(np.mean(some)) if some else None)
            assert row.stddev_response == (pytest.approx(np.std(some, ddof=1)) if len(some) > 1 else None)
            assert found["flat", shock, k].n == 0


def test_long_run_ties_follow_the_simulated_levels(spark):
    rng = np.random.default_rng(2)
    walk = np.cumsum(rng.normal(0, 0.01, 900))
    target = 100 * np.exp(1.5 * walk + rng.normal(0, 0.01, 900))
    values = {"t": target, "tied": 50 * np.exp(walk), "other": 50 * np.exp(np.cumsum(rng.normal(0, 0.01, 900))),
              "copy": 3 * target, "flat": np.full(900, 5.0), "below": np.full(900, -1.0)}
    values["tied"][10] = 0.0
    bars, members = _panel(spark, values, "close")
    found = {r.driver: r for r in T.cointegration_tests(target_driver_pairs(bars, "close"), members).collect()}
    assert found["tied"].cointegrated and found["tied"].slope == pytest.approx(1.5, abs=0.05) and found["tied"].n == 899
    assert not found["other"].cointegrated
    assert all(found[s].tau is None and found[s].cointegrated is None for s in ("copy", "flat", "below"))
    assert (found["flat"].n, found["below"].n) == (900, 0)

    # The same test by plain least squares; scaled closes change nothing.
    x, y = np.log(values["other"]), np.log(target)
    line = np.column_stack([np.ones(900), x])
    left = y - line @ np.linalg.lstsq(line, y, rcond=None)[0]
    d = np.diff(left)
    design = np.array([[left[i], *d[i - 5 : i][::-1]] for i in range(5, 899)])
    b, ssr = np.linalg.lstsq(design, d[5:], rcond=None)[:2]
    tau = b[0] / np.sqrt(ssr[0] / (900 - 12) * np.linalg.inv(design.T @ design)[0, 0])
    assert found["other"].tau == pytest.approx(tau, rel=1e-8)
    assert T.long_run_tie(1000 * values["other"], target / 7) == pytest.approx((found["other"].slope, tau), rel=1e-8)
    assert T.long_run_tie(target[:12], values["other"][:12]) is None


def test_turbulence_is_tested_in_both_directions(spark):
    rng = np.random.default_rng(3)
    calm = rng.normal(size=(2, 600))
    calm[0, 1:] *= np.where(np.abs(calm[1, :-1]) > 1.5, 4, 1)
    values = {"t": calm[0], "d": calm[1], "flat": np.zeros(600)}
    returns, members = _panel(spark, values, "r")
    margins = VO.garch_margins(returns).cache()
    rows = T.volatility_transmission(margins, members, _days(spark, values, gone={5, 77})).collect()
    found = {(r.cause, r.effect, r.lag): r for r in rows}
    assert len(rows) == len(found) == 50 and {r.cause for r in rows} == {"t", "d"}
    assert found["d", "t", 1].p_value < 1e-6 < found["t", "d", 1].p_value
    state = {s: margins.where(f"series = '{s}'").orderBy("date").toPandas().drop([5, 77]) for s in "td"}
    u = {s: (m["e"] ** 2 / m["h"]).to_numpy() for s, m in state.items()}
    a, b = u["t"] - u["t"].mean(), u["d"] - u["d"].mean()
    c = [sum(a[t] * b[t - k] for t in range(k, 598)) / np.sqrt(np.sum(a**2) * np.sum(b**2)) for k in (1, 2, 3)]
    row, chi2 = found["d", "t", 3], 598 * np.sum(np.square(c))
    assert (row.n, row.chi2, row.p_value) == (598, pytest.approx(chi2), pytest.approx(chi2_sf(chi2, 3)))
    assert row.cause_fit == pytest.approx(state["d"][["mu", "omega", "alpha", "beta"]].iloc[0].tolist())
    assert T.carry_over_tests(a[:2], b[:2], 2)[1] == (2, 2, None, None)


def test_yearly_forecasts_equal_plain_regressions(spark):
    rng = np.random.default_rng(4)
    n = 1000
    d, t = rng.normal(size=n), rng.normal(size=n)
    t[1:] += 0.5 * d[:-1]
    d[400] = np.nan
    values = {"t": t, "d": d}
    returns, members = _panel(spark, values, "r")
    gone = set(range(3, n, 7))
    (row,) = T.driver_forecast_gain(returns.drop("is_target"), members, _days(spark, values, gone)).collect()
    usable = [i for i in range(5, n) if i not in gone and not 400 < i <= 405]
    errors = {}
    for year in (2021, 2022):
        before, now = ([i for i in usable if test(_day(i).year)] for test in (lambda y: y < year, lambda y: y == year))
        for name, past in (("own", [t]), ("full", [t, d])):
            design = lambda at: np.array([[1.0, *(v[i - k] for v in past for k in range(1, 6))] for i in at])
            errors[name, year] = t[now] - design(now) @ np.linalg.lstsq(design(before), t[before], rcond=None)[0]
    own, full = (np.concatenate([errors[name, year] for year in (2021, 2022)]) for name in ("own", "full"))
    f = own**2 - full**2 + (own - full) ** 2
    assert (row.panel, row.target, row.n_test) == ("p", "t", len(own))
    assert row.rmse_own == pytest.approx(np.sqrt(np.mean(own**2))) and row.rmse_full == pytest.approx(np.sqrt(np.mean(full**2)))
    assert row.gain == pytest.approx(1 - np.sum(full**2) / np.sum(own**2)) and row.gain > 0.1
    assert row.t_stat == pytest.approx(f.mean() * np.sqrt(len(f)) / f.std(ddof=1))
    assert row.gain_by_year == {y: pytest.approx(1 - np.sum(errors["full", y] ** 2) / np.sum(errors["own", y] ** 2)) for y in (2021, 2022)}

    short, members = _panel(spark, {"t": t[:100], "d": t[:100]}, "r")
    (row,) = T.driver_forecast_gain(short.drop("is_target"), members, _days(spark, {"t": t[:100]})).collect()
    assert (row.n_test, row.rmse_own, row.gain, row.t_stat, row.gain_by_year) == (0, None, None, None, {})
